"""Spelling variants against a comparison of all words with all words."""

import random

from adlens.llm import spelling

WORDS = "word string, n long"


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    first = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[first + 1 :] == b[first + 1 :] if len(a) == len(b) else a[first:] == b[first + 1 :]


def brute_force(words, times=10):
    near = {a: [b for b in words if one_edit(a, b)] for a in words}
    best = {a: min(near[a], key=lambda b: (-words[b], b), default=None) for a in words}
    form = {a: b if b is not None and words[b] >= times * words[a] else None for a, b in best.items()}

    def root(a):
        return a if form[a] is None else root(form[a])

    return {(a, form[a], root(a), words[a], len(near[a]), words.get(form[a])) for a in words}


def rows(found):
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    return {tuple(r) for r in found.collect()}


def made_words(seed=2):
    """Stems with misspellings of misspellings, anagrams and letters beyond ASCII and the BMP."""
    rng, words = random.Random(seed), {}
    for stem in ["analysis", "language", "señorita", "größter", "aaaaaaaa", "ababababab", "𝒳yzzyxyz", "conversation"]:
        words[stem] = 5000
        level = [stem]
        for n in (400, 30, 2):
            level = [w[:i] + rng.choice(["", "a", "é", w[i : i + 1] + "b"]) + w[i + 1 :] for w in level for i in rng.sample(range(len(w)), 5)]
            words |= {w: n + rng.randrange(3) for w in level if w not in words}
    for _ in range(150):
        words.setdefault("".join(rng.sample("aabbccdd", 8)), rng.choice([2, 2, 30]))
    return words


def test_variants_match_brute_force_in_one_share_and_in_many(spark):
    words = made_words()
    table = spark.createDataFrame(list(words.items()), WORDS).selectExpr("'x' as root", "*", "1 as share")
    expected = brute_force(words)
    assert len({root for _, _, root, *_ in expected}) < len(expected) and any(form != root for _, form, root, *_ in expected if form)
    assert rows(spelling.variants(table)) == expected
    assert rows(spelling.variants(table, share_words=20)) == expected


def test_words_missing_in_the_sample_are_found_too(spark, monkeypatch):
    monkeypatch.setattr(spelling, "SAMPLE", 5)
    words = made_words(3)
    assert rows(spelling.variants(spark.createDataFrame(list(words.items()), WORDS), share_words=50)) == brute_force(words)


def test_very_long_null_empty_and_single_words(spark):
    long = "ab" * 3000
    words = {long: 50, long[:-1]: 2, long + "c": 2, "b": 4, "": 9, None: 3}
    kept = {w: n for w, n in words.items() if w}
    assert rows(spelling.variants(spark.createDataFrame(list(words.items()), WORDS))) == brute_force(kept)
    assert rows(spelling.variants(spark.createDataFrame([], WORDS))) == set()


def test_word_counts(spark):
    docs = spark.createDataFrame([(["a", "b", "a"],), (["b", None],), (None,), ([],)], "words array<string>")
    assert sorted(map(tuple, spelling.word_counts(docs["words"], docs).collect())) == [("a", 2), ("b", 2)]
