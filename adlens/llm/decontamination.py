"""Finding benchmark passages in training documents although some words were changed.

A hash of ten consecutive words misses a passage in which every tenth word differs.
Spaced seeds hash only some of the words in a window and ignore those at fixed other
places, so a changed word does no harm there.  Windows of benchmark items and of
documents with the same seed hash are joined; around each such hit the item is laid
over the document and compared word by word.  Short items have no words to spare: they
are found by the hash of all their words.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.session import ensure_rdd_checkpoint_dir

#: An overlap is a leak if this share of words agrees in a stretch of this many words,
#: or in the whole item if that is shorter.
STRETCH, AGREEMENT = 16, 0.75
#: In items of fewer words all must agree: with another word they say something else.
LEAST_CHANGEABLE = 9
#: Places of a window that count (1) and that are ignored (0), by the number of words
#: from which an item is looked for with them.  However the changes that ``AGREEMENT``
#: allows are spread, one window under one of the masks has none of them.
MASKS = {n: ("1" * n,) for n in range(1, LEAST_CHANGEABLE)} | {
    9: ("111011", "1001111", "11010011", "111101"),
    12: ("111011", "110100011", "10010111", "1110011"),
    16: ("110100010011", "1010010000111", "1110111", "1101001011", "1110010101"),
}
#: Bits of the filter that tells tasks which hashes cannot occur in the benchmark.
FILTER_BITS = 24
#: Items compared with a document in one go, on average.
ITEMS_AT_ONCE = 64
#: Characters hashed together, which bounds memory on long texts.
CHARS_AT_ONCE = 1 << 20

#: Letters of scripts that put no spaces between words: Thai and Lao, Burmese, Khmer, Tai
#: scripts, Balinese, Javanese, kana, Chinese characters, Yi, Tangut and Nushu.
_WITHOUT_SPACES = [
    (0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19FF), (0x1A20, 0x1AAF), (0x1B00, 0x1B7F), (0x2E80, 0x312F),
    (0x3190, 0xA4CF), (0xA980, 0xA9FF), (0xAA60, 0xAADF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x16FE0, 0x18DFF), (0x1AFF0, 0x1B2FF),
    (0x20000, 0x3FFFF),
]
_SEPARATOR, _IN_WORD, _ALONE, _MARK = range(4)


def _kinds_of_characters() -> np.ndarray:
    kinds = np.full(0x110000, _IN_WORD, np.uint8)
    for first, last in _WITHOUT_SPACES:
        kinds[first : last + 1] = _ALONE
    for code in range(0x40000):
        category = unicodedata.category(chr(code))
        if category[0] in "PZ" or category in ("Cc", "Cf", "Sk") or code < 128 and category[0] == "S":
            kinds[code] = _SEPARATOR
        elif category[0] == "M":
            kinds[code] = _MARK
        elif category[0] == "S":
            kinds[code] = _ALONE
    return kinds


_KINDS = _kinds_of_characters()
_WEIGHTS = np.random.default_rng(1).integers(0, 1 << 63, 4096, np.uint64) * np.uint64(2) + np.uint64(1)


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word.  Words are runs of letters and digits in lower case;
    punctuation and white space only separate them.  In scripts without spaces each
    character counts as a word, as do symbols outside ASCII."""
    text, parts, at = (text or "").lower(), [], 0
    while at < len(text):
        end = at + CHARS_AT_ONCE
        while end < len(text) and _KINDS[ord(text[end])] in (_IN_WORD, _MARK):
            end += 1
        parts.append(_hashed(text[at:end]))
        at = end
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def _hashed(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    kinds = _KINDS[codes]
    inside = kinds != _SEPARATOR
    before = np.concatenate([[np.uint8(_SEPARATOR)], kinds[:-1]])
    begins = inside & ((before == _SEPARATOR) | (kinds == _ALONE) | (before == _ALONE) & (kinds == _IN_WORD))
    firsts = np.flatnonzero(begins[inside])
    if not len(firsts):
        return np.zeros(0, np.uint64)
    n = np.count_nonzero(inside)
    place = np.arange(n) - np.repeat(firsts, np.diff(firsts, append=n))
    sums = np.add.reduceat((codes[inside] + np.uint64(1)) * _WEIGHTS[place % len(_WEIGHTS)], firsts)
    return sums ^ (sums >> np.uint64(29))


def masks_for(n_words: int) -> int:
    """The key in ``MASKS`` of the masks that find an item of so many words."""
    return max((n for n in MASKS if n <= n_words), default=0)


def seeds(words: np.ndarray, masks: int) -> tuple[np.ndarray, np.ndarray]:
    """The seed hash of each window under each of the masks, and the window's first word."""
    hashes, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for k, mask in enumerate(MASKS.get(masks, ())):
        n = len(words) - len(mask) + 1
        if n > 0:
            weights = _WEIGHTS[(masks * 8 + k) * STRETCH :]
            hashes.append(sum(words[i : i + n] * weights[i] for i, counts in enumerate(mask) if counts == "1"))
            places.append(np.arange(n))
    return np.concatenate(hashes).view(np.int64), np.concatenate(places)


def _slots(hashes: np.ndarray) -> list[np.ndarray]:
    """The two places of each hash in the filter."""
    bits = hashes.view(np.uint64)
    return [bits >> np.uint64(64 - FILTER_BITS), bits >> np.uint64(63 - 2 * FILTER_BITS) & np.uint64((1 << FILTER_BITS) - 1)]


def _seed_hits(text: str | None, keep: np.ndarray | None = None, used: list[int] | None = None) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Seed hashes and the places of their windows for each key of masks in ``used``, by
    default the one for the text's length.  ``keep`` leaves out hashes that the filter lacks."""
    words = word_hashes(text)
    for masks in [masks_for(len(words))] if used is None else used:
        hashes, places = seeds(words, masks)
        if keep is not None:
            first, second = _slots(hashes)
            at = np.flatnonzero(keep[first] & keep[second])
            if masks < LEAST_CHANGEABLE:  # the first of equal passages says it all
                at = at[np.unique(hashes[at], return_index=True)[1]]
            hashes, places = hashes[at], places[at]
        if len(hashes):
            yield hashes, places, masks


def item_seeds(items: DataFrame) -> DataFrame:
    """The seeds of all windows of the items: ``seed``, ``item``, ``place``, the number of the
    window's first word, and ``masks``, their key."""

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for item, text in zip(batch["item"], batch["text"]):
                for hashes, places, masks in _seed_hits(text):
                    yield pd.DataFrame({"seed": hashes, "item": item, "place": places, "masks": masks})

    return items.mapInPandas(found, "seed long, item long, place int, masks int")


def documents_with_hits(texts: DataFrame, keep: np.ndarray, used: list[int]) -> DataFrame:
    """The documents that share a seed with the benchmark, going by the filter, with these
    ``hits``.  Most documents have none and go no further."""

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hits = [list(_seed_hits(text, keep, used)) for text in batch["text"]]
            if any(hits):
                yield batch[[bool(h) for h in hits]].assign(
                    seeds=[np.concatenate([h[0] for h in one]) for one in hits if one],
                    places=[np.concatenate([h[1] for h in one]).astype(np.int32) for one in hits if one],
                )

    hits = texts.mapInPandas(found, "doc long, text string, seeds array<long>, places array<int>")
    return hits.select("doc", "text", F.arrays_zip(F.col("seeds").alias("seed"), F.col("places").alias("place")).alias("hits"))


def is_leak(size: int, agreeing: int) -> bool:
    """Whether so many agreeing words in a stretch of ``size`` words are a leak."""
    return agreeing >= (size if size < LEAST_CHANGEABLE else AGREEMENT * size)


def overlap(document: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int]:
    """Lays an item's words over a document from word ``shift`` on.  Returns where its
    best stretch begins in the document, the stretch's length, and how many words agree."""
    low, high = max(0, -shift), min(len(item), len(document) - shift)
    size = min(STRETCH, len(item))
    if high - low < size:
        return shift + low, size, 0
    agree = np.concatenate([[0], np.cumsum(document[shift + low : shift + high] == item[low:high])])
    sums = agree[size:] - agree[:-size]
    best = int(sums.argmax())
    return shift + low + best, size, int(sums[best])


def leaks(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    item_column: str = "item_id", item_text_column: str = "text", least_words: int = 1,
) -> DataFrame:
    """Every document and benchmark item that share a passage, changed words allowed.

    Returns one row for each such pair with the id columns, ``first_word`` (where the
    best stretch begins, counted in the document's words), ``n_words`` and
    ``n_agreeing``.  Documents without a leak have no row.  Items of fewer than
    ``LEAST_CHANGEABLE`` words are reported where they stand unchanged, and those of fewer
    than ``least_words`` not at all: everyday words are in documents that never saw the
    benchmark.  Null and empty texts have no words.  Repeated rows count once.
    """
    ensure_rdd_checkpoint_dir(docs.sparkSession)
    items = benchmark.select(F.col(item_column).cast("long").alias("item"), F.col(item_text_column).alias("text")).where("item is not null")
    known = item_seeds(items).where(F.col("masks") >= min(least_words, LEAST_CHANGEABLE))
    keep = np.zeros(1 << FILTER_BITS, bool)
    # At most as many distinct slots as the filter has bits, however large the benchmark.
    top, low = F.shiftrightunsigned("seed", 64 - FILTER_BITS), F.shiftrightunsigned("seed", 63 - 2 * FILTER_BITS)
    slots = known.select(F.explode(F.array(top, low.bitwiseAND(F.lit((1 << FILTER_BITS) - 1)))).alias("slot")).distinct()
    keep[slots.toPandas()["slot"].to_numpy(np.int64)] = True

    texts = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"))
    used = sorted(r["masks"] for r in known.select("masks").distinct().collect())
    found = documents_with_hits(texts, keep, used).checkpoint()
    hits = found.select("doc", F.inline("hits"))
    at = hits.join(known.select("seed", "item", F.col("place").alias("item_place")), "seed")
    placed = at.select("doc", "item", (F.col("place") - F.col("item_place")).alias("shift")).distinct()
    # A document may share a passage with very many items, so they come in groups of a bounded size.
    pairs = placed.groupBy("doc", "item").agg(F.collect_list("shift").alias("shifts"))
    groups = F.ceil(F.count("*").over(Window.partitionBy("doc")) / ITEMS_AT_ONCE)
    pairs = pairs.withColumn("group", F.pmod(F.xxhash64("item"), groups))
    pairs = pairs.join(items.withColumnRenamed("text", "item_text"), "item")
    laid = pairs.groupBy("doc", "group").agg(F.collect_set(F.struct("item", "shifts", "item_text")).alias("laid"))

    def verified(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text, candidates in zip(batch["doc"], batch["text"], batch["laid"]):
                words = word_hashes(text)
                for one in candidates:
                    item = word_hashes(one["item_text"])
                    if len(item) < least_words:
                        continue
                    where = max((overlap(words, item, shift) for shift in one["shifts"]), key=lambda w: (w[2], -w[0]))
                    if is_leak(*where[1:]):
                        rows.append((doc, one["item"], *where))
            yield pd.DataFrame(rows, columns=["doc", "item", "first_word", "n_words", "n_agreeing"])

    out = found.select("doc", "text").join(laid, "doc").mapInPandas(verified, "doc long, item long, first_word int, n_words int, n_agreeing int")
    return out.distinct().withColumnsRenamed({"doc": id_column, "item": item_column})
