"""Operators that look at one text at a time, against the libraries they must agree with,
exact round trips and held-out rows.  All texts are made up for the tests."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
import tiktoken
from tokenizers import Tokenizer

from adlens.llm import byte_bpe, language, main_text, quality, token_counts

SPECIMENS = [
    "a", "e", " ", "   ", "\n", "\t", " \n", "é", "é", "ß", "日本", "😀", "aaaa", "the", "'s", "'re", "1", "23", "!!", "--",
    "\x1f", "\xa0", "<|endoftext|>", "İ", " ",
]


def mixtures(n, seed=4):
    rng = random.Random(seed)
    return ["", " ", *("".join(rng.choices(SPECIMENS, k=rng.randint(1, 40))) for _ in range(n))]


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_bpe_ids_equal_those_of_the_library_and_decode_to_the_text():
    bpe = byte_bpe.load_bpe(tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    ranks = {token: i for i, token in enumerate(bpe.tokens)}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for text in [*mixtures(1500), "ab" * 20_000]:
        ids = np.frombuffer(bpe.encode(text), "<u4").tolist()
        assert ids == library.encode_ordinary(text), repr(text)[:80]
        assert "".join(bpe.decode_stream([i] for i in ids)) == text


@pytest.mark.parametrize("huge,chunk,overlap", [(10**9, 1, 1), (10, 12, 3), (0, 30, 5), (0, 5, 1)])
def test_token_counts_equal_those_of_the_library_however_texts_are_cut(huge, chunk, overlap):
    path = tokenizer_path("word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        counter = token_counts.TokenCounter(f.read(), huge, chunk, overlap)
    texts = [*mixtures(400), "x" * 300]
    library = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [counter.count(t) for t in texts] == [len(e) for e in library]


def test_quality_network_tells_made_up_spam_from_prose_in_any_chunk():
    rng = random.Random(1)
    words = ["river", "stone", "under", "light", "seven", "garden", "walked", "quiet", "morning", "letter"]
    prose = [" ".join(rng.choices(words, k=rng.randint(20, 400))) for _ in range(160)]
    spam = [t.replace(" ", "$$$ ") for t in prose[:80]]
    network = quality.train(spam[:60] + prose[80:140], np.repeat([0, 1], 60), epochs=15)
    assert all(network.score(t) < 0.5 for t in spam[60:]) and all(network.score(t) > 0.5 for t in prose[140:])
    assert all(0 <= network.score(t) <= 1 for t in (None, "", "\0" * 5))
    assert quality.train([], np.array([])).score("x") == 0.5
    long = "abc" * 5000
    assert b"".join([bytes(c[: quality.STEP]) for c in quality.chunks_of(long)[:-1]]) == long.encode()[: quality.STEP * (len(quality.chunks_of(long)) - 1)]


def test_language_mixtures(spark):
    english = "the cat sat on the mat and then it went to the house with the others because of the weather "
    german = "der hund lief durch den wald und dann ging er nach hause weil es schon dunkel wurde über nacht "
    rows = [(english, "en"), (german, "de"), (None, "de"), ("text", None)]
    model = language.train_on(spark.createDataFrame(rows, "text string, lang string"))
    assert model.names == ["de", "en"]
    assert model.detect(english)[:1] == ("en",) and model.detect(german)[0] == "de"
    name, share, found, shares = model.detect(english * 6 + german * 3)
    assert name == "en" and set(found) == {"en", "de"} and share == pytest.approx(2 / 3, abs=0.1) and sum(shares) == pytest.approx(1)
    assert [model.detect(t)[0] for t in (None, "", "12 %%")] == ["und"] * 3
    assert language.train_on(spark.createDataFrame([], "text string, lang string")).detect("abc")[0] == "und"


def test_a_text_may_hold_more_than_four_languages(spark):
    """Made-up languages, each with an alphabet of its own."""
    alphabets = [[chr(first + i) for i in range(8)] for first in (0x61, 0x69, 0x71, 0x3B1, 0x430, 0x5D0)]
    texts = [" ".join("".join(letters[(i * j) % 8] for j in range(1, 6)) for i in range(200)) for letters in alphabets]
    model = language.train_on(spark.createDataFrame([(t, f"l{i}") for i, t in enumerate(texts)], "text string, lang string"))
    for n in (1, 5, 6):
        _, _, found, shares = model.detect(" ".join(texts[:n]))
        assert set(found) == {f"l{i}" for i in range(n)} and sum(shares) == pytest.approx(1)


def test_quality_model_learns_from_whole_texts_cut_on_the_way(spark):
    docs = [(i, ("buy now! " if i % 2 else "a quiet day at the lake ") * (1 + i % 900)) for i in range(120)] + [(500, None), (501, "")]
    labels = [(i, i % 2) for i, _ in docs] + [(900, 1)]
    tables = spark.createDataFrame(docs, "doc_id long, text string").withColumn("label", F.lit("x")), spark.createDataFrame(labels, "doc_id long, quality int")
    network = quality.train_on(*tables)
    direct = quality.train([t for _, t in docs], np.array([i % 2 for i, _ in docs]))
    assert network.score("a quiet day at the lake " * 50) < 0.5 < network.score("buy now! " * 50)
    assert network.score("buy now! ") == pytest.approx(direct.score("buy now! "), abs=1e-5)


def test_rare_languages_are_learned_and_take_nothing_from_common_ones(spark, monkeypatch):
    english = "the cat sat on the mat and then it went to the house with the others because of the weather "
    finnish = "kissa istui matolla ja sitten se meni taloon muiden kanssa koska ulkona oli huono sää "
    rows = [(f"{english}{i}", "en") for i in range(1000)] + [(finnish, "fi")]
    model = language.train_on(spark.createDataFrame(rows, "text string, lang string"))
    assert model.names == ["en", "fi"]
    odd = english + "qzx#9vk "
    assert [model.detect(t)[0] for t in (finnish, english, odd)] == ["fi", "en", "en"]
    whole = model.windows(english * 9)
    monkeypatch.setattr(language, "CELLS_AT_ONCE", 100)
    assert (model.windows(english * 9) == whole).all()


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><div class="cookie-notice"><p>%s</p></div>
<nav><ul><li><a href="/">Home</a></ul></nav>%s<h1>A title &amp; more</h1><p>First <a href="x">linked</a>
<i>para</i>graph %s</p><p>Short one.</p><p>%s<br>end</p>%s<section id="comments"><p>%s</p></section>
<form><label>Name</label></form><footer>&copy; Some Company</footer><script>if(a<b){}"""
LONG = " ".join(["many words stand here"] * 8)


@pytest.mark.parametrize("begin,end", [("<article>", "</article>"), ("<div>", "</div>"), ("<main><div>", "</div></main>")])
def test_main_text_of_a_page(begin, end):
    got = main_text.main_text(PAGE % (LONG, begin, LONG, LONG, end, LONG))
    assert got == f"A title & more\n\nFirst linked paragraph {LONG}\n\nShort one.\n\n{LONG} end"


def test_odd_pages():
    assert [main_text.main_text(p) for p in (None, "", "<p></p>", "<!-- only", "<script>x")] == [""] * 5
    assert main_text.main_text("no markup at all") == "no markup at all"
    assert main_text.main_text("<div>" * 3000 + "deep") == "deep"


def test_text_behind_a_self_closed_drawing_stays():
    page = f'<article><p>{LONG}</p><svg class="icon"/><p>behind {LONG}</p><svg id="a/b"><text>drawn</text></svg><p>end {LONG}</p></article>'
    assert main_text.main_text(page) == f"{LONG}\n\nbehind {LONG}\n\nend {LONG}"


@pytest.mark.parametrize("body,wrapper,article", [
    ("single no-sidebar", "page", "div"), ("cookies-not-set", "page", "article"), ("modal social", "page", "div"),
    ("single", "content-with-sidebar", "div"), ("single", "content-sidebar-wrap", "article"), ("single", "sidebar-left", "main"),
])
def test_names_of_a_layout_do_not_hide_the_article(body, wrapper, article):
    comment = "<article class='comment'><p>a reader says this and that</p></article>"
    page = (
        f'<html><body class="{body}"><div class="{wrapper}"><{article}><p>{LONG}</p><p>{LONG} end</p></{article}>'
        f'<div class="sidebar"><p>{LONG} aside</p></div></div><div id="comments">{comment * 3}</div></body></html>'
    )
    assert main_text.main_text(page) == f"{LONG}\n\n{LONG} end"


def page_builder(text):
    return f'<div class="elementor-widget"><div class="widget-container">{text}</div></div>'


@pytest.mark.parametrize("element", ["article", "div"])
@pytest.mark.parametrize("part", [
    page_builder(f"<p>{LONG} more</p>"), f'<p aria-hidden="false">{LONG} more</p>', f'<p title="hidden truth" data-state=hidden>{LONG} more</p>',
    f'<p data-id="share-1">{LONG} more</p>', f'<p data-class="comments">{LONG} more</p>',
])
def test_attributes_and_names_that_do_not_hide_text(element, part):
    page = f"<nav><a href='/'>Home</a></nav><{element}><p>{LONG}</p>{part}<p>Only five words stand here.</p></{element}><div>&copy; Some Company</div>"
    assert main_text.main_text(page) == f"{LONG}\n\n{LONG} more\n\nOnly five words stand here."


def test_length_and_links_tell_within_an_article():
    """Parts named like side matter stay if they read like text; adverts and comments go."""
    parts = f"""<div class="related"><p>{LONG} related</p></div><div class="share-bar">Share this</div>
    <div class="related"><a href="a">{LONG} elsewhere</a></div><div class="ad-slot">{LONG} buy</div><div hidden>{LONG}</div>
    <div id="comments"><p>{LONG} says a reader</p></div>"""
    assert main_text.main_text(f"<article><p>{LONG}</p>{parts}<p>The end.</p></article>") == f"{LONG}\n\n{LONG} related\n\nThe end."


def test_a_page_made_of_widgets_only():
    page = "<body>" + page_builder("<h2>Title</h2>") + page_builder(f"<p>{LONG}</p><p>{LONG}</p><p>The end.</p>") + "</body>"
    assert main_text.main_text(page) == f"Title\n\n{LONG}\n\n{LONG}\n\nThe end."
