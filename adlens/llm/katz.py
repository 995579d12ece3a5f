"""Log probabilities of whole texts under a Katz backoff model of word pairs.

Good-Turing takes a little off every count; what that frees is given to the words that
never followed, in proportion to their single-word probability, with a weight that makes
each word's followers sum to exactly one.  For a token ``w`` after ``h``:

    P(w | h) = (count(h, w) - taken off) / count(h)   if the pair was seen
             = backoff(h) * P(w)                      otherwise

Texts are staged in blocks of about a million tokens.  A block asks for each of its
distinct words and pairs once, in one shuffle that also adds up the counts; the table of
counts is stored by ranges of hashes.  The counts go back to the blocks in the order in
which they were asked for, so no text is shuffled by the word and no table has to fit into
one task.  Each block then evaluates its tokens; only pairs that back off look up their
weight in a table of contexts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.session import new_path

#: Good-Turing estimates are used up to this count; higher ones lose as much as it does.
DISCOUNTED = 5
#: Stand for the beginning and the end of a text; words are known by their 64-bit hash.
BEGIN, END = 1, 2
#: The added count of the plain single-word score.
ADDED = 0.5
#: Tokens in a block, and how many a range of hashes holds at most on average.
BLOCK_TOKENS = 1 << 20
#: The fewest ranges of hashes, as a power of two.
LEAST_RANGE_BITS = 10
#: Bytes of a text that are split into words at a time.
PIECE = 1 << 22


def token_hashes(text: str | None) -> np.ndarray:
    """Hashes of a text's words in lower case (ASCII letters only), between the marks for
    its beginning and end.  Words end at ASCII white space; null is an empty text."""
    data, start, found = (text or "").encode("utf-8", "replace").lower(), 0, [np.array([BEGIN], np.uint64)]
    while start < len(data):
        piece = data[start : start + PIECE]
        if start + PIECE < len(data) and not piece[-1:].isspace():  # the last word may go on
            piece = piece[: len(piece) - len(piece.split()[-1])] or data[start:]
        words = piece.split()
        found.append(np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)))
        start += len(piece)
    return np.concatenate([*found, np.array([END], np.uint64)])


def pack(values: np.ndarray) -> bytes:
    """An array as compressed bytes, those of equal weight side by side."""
    return zstandard.compress(np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def unpack(packed: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(size, -1).T.tobytes(), kind)


def stage_blocks(docs: DataFrame) -> DataFrame:
    """Tokens of many documents a row.  ``docs`` has ``doc``, ``text`` and ``learn``."""

    def block(held: list[tuple]) -> pd.DataFrame:
        ids, learn, tokens = zip(*held)
        words, places = np.unique(np.concatenate(tokens), return_inverse=True)
        known = np.array([i is not None and i == i for i in ids])
        columns = {
            "docs": np.array([i if k else 0 for i, k in zip(ids, known)], np.int64), "known": known, "learn": np.array(learn, bool),
            "sizes": np.array([len(t) for t in tokens], np.int64), "words": np.diff(words, prepend=np.uint64(0)), "tokens": places.astype(np.uint32),
        }
        return pd.DataFrame({name: [pack(values)] for name, values in columns.items()} | {"n": [len(places)]})

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for doc, text, learn in zip(batch["doc"].astype(object), batch["text"], batch["learn"]):
                held.append((doc, learn, token_hashes(text)))
                size += len(held[-1][2])
                if size >= BLOCK_TOKENS:
                    yield block(held)
                    held, size = [], 0
        if held:
            yield block(held)

    names = ("docs", "known", "learn", "sizes", "words", "tokens")
    return docs.mapInPandas(blocks, ", ".join(f"{n} binary" for n in names) + ", n long").withColumn("block", F.monotonically_increasing_id())


def _keys(before: np.ndarray, word: np.ndarray, pair: int) -> np.ndarray:
    """One number for each word or pair of words; the lowest bit tells which it is."""
    mixed = before * np.uint64(0x9E3779B97F4A7C15) ^ word
    for factor in (0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F):
        mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(factor)
    return (mixed ^ mixed >> np.uint64(29)) & ~np.uint64(1) | np.uint64(pair)


class Block:
    """The distinct words and pairs of a staged block, and where its tokens have them."""

    def __init__(self, row: NamedTuple):
        self.words, tokens = np.cumsum(unpack(row.words, np.uint64), dtype=np.uint64), unpack(row.tokens, np.uint32).astype(np.int64)
        sizes, learn = unpack(row.sizes, np.int64), unpack(row.learn, bool)
        doc = np.repeat(np.arange(len(sizes)), sizes)
        inner = np.ones(len(tokens), bool)
        inner[np.cumsum(sizes) - 1] = False  # the end of a text comes before nothing
        at = np.flatnonzero(inner)
        self.doc, self.word, self.n_docs = doc[at], tokens[at + 1], len(sizes)
        pairs, self.pair = np.unique(tokens[at] * len(self.words) + self.word, return_inverse=True)
        self.pair_before, self.pair_word = np.divmod(pairs, len(self.words))
        counts = [np.bincount(tokens, learn[doc], len(self.words)), np.bincount(self.pair, learn[self.doc], len(pairs))]
        keys = np.concatenate([_keys(np.uint64(0), self.words, 0), _keys(self.words[self.pair_before], self.words[self.pair_word], 1)])
        self.order = np.argsort(keys)
        self.keys, self.counts = keys[self.order], np.concatenate(counts).astype(np.int64)[self.order]


def ask(blocks: DataFrame, range_bits: int) -> DataFrame:
    """What each block asks of each range of hashes: its keys there and their counts."""

    def asked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                block = Block(row)
                at = (block.keys >> np.uint64(64 - range_bits)).astype(np.int64)
                first = np.flatnonzero(np.diff(at, prepend=-1))
                cells = [
                    (at[a], row.block, pack(np.diff(block.keys[a:b], prepend=np.uint64(0))), pack(block.counts[a:b]))
                    for a, b in zip(first, [*first[1:], len(at)])
                ]
                yield pd.DataFrame(cells, columns=["range", "block", "keys", "counts"])

    return blocks.select("block", "learn", "sizes", "words", "tokens").mapInPandas(asked, "range long, block long, keys binary, counts binary")


def count(asked: DataFrame) -> DataFrame:
    """Adds up the counts in each range of hashes.

    Returns one row with ``keys`` and ``counts`` of what was learned, how many words and
    pairs have each low count (``of_words``, ``of_pairs``; the last number is of all) and
    ``n_tokens``; and for every block that asked, ``counts`` in its order, doubled, plus
    one in the first block that learned from the pair.
    """
    begin = _keys(np.uint64(0), np.array([BEGIN], np.uint64), 0)[0]

    def counted(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values("block")
        parts = [np.cumsum(unpack(k, np.uint64), dtype=np.uint64) for k in cells["keys"]]
        given = np.concatenate([unpack(c, np.int64) for c in cells["counts"]])
        keys, at = np.unique(np.concatenate(parts), return_inverse=True)
        total = np.bincount(at, given).astype(np.int64)
        learned = np.flatnonzero(given)
        answer = 2 * total[at]
        answer[learned[np.unique(at[learned], return_index=True)[1]]] += 1
        answers = np.split(answer, np.cumsum([len(p) for p in parts])[:-1])
        pair, real = keys & np.uint64(1) == 1, (total > 0) & (keys != begin)
        low = [[*np.bincount(np.minimum(total[x], DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1:-1], x.sum()] for x in (real & ~pair, real & pair)]
        rows = [(cells["range"].iloc[0], None, pack(np.diff(keys[total > 0], prepend=np.uint64(0))), pack(total[total > 0]), *low, total[real & ~pair].sum())]
        rows += [(cells["range"].iloc[0], b, None, pack(a), None, None, None) for b, a in zip(cells["block"], answers)]
        return pd.DataFrame(rows, columns=["range", "block", "keys", "counts", "of_words", "of_pairs", "n_tokens"]).astype({"block": "Int64", "n_tokens": "Int64"})

    schema = "range long, block long, keys binary, counts binary, of_words array<long>, of_pairs array<long>, n_tokens long"
    return asked.groupBy("range").applyInPandas(counted, schema)


def taken_off(counts_of_counts: list[int]) -> np.ndarray:
    """What Good-Turing takes off the counts 0, 1, ... ``DISCOUNTED`` and off all higher
    ones, which lose as much as the last.  Half a count where the estimate is not
    between nothing and the whole count, as happens in small corpora."""
    off = [0.0]
    for r in range(1, DISCOUNTED + 1):
        n, more = counts_of_counts[r - 1 : r + 1]
        less = r - (r + 1) * more / n if n else 0.5
        off.append(less if 0 < less < r else 0.5)
    return np.array([*off, off[-1]])


class Totals(NamedTuple):
    """What evaluating a text needs to know of the whole corpus."""

    n_tokens: int
    n_words: int
    off_words: np.ndarray
    off_pairs: np.ndarray
    unknown: float


def totals(counts: DataFrame) -> Totals:
    """Sums over the stored table of counts."""
    learned = counts.where("block is null")
    sums = [F.coalesce(F.sum(F.col(name)[i]), F.lit(0)) for name in ("of_words", "of_pairs") for i in range(DISCOUNTED + 2)]
    *found, n_tokens = learned.agg(*sums, F.coalesce(F.sum("n_tokens"), F.lit(0))).first()
    words, pairs = found[: DISCOUNTED + 2], found[DISCOUNTED + 2 :]
    off = taken_off(words)
    freed = np.dot(words[:DISCOUNTED], off[1:-1]) + (words[-1] - sum(words[:DISCOUNTED])) * off[-1]
    return Totals(n_tokens, words[-1], off, taken_off(pairs), float(freed / n_tokens) if n_tokens else 1.0)


def evaluate(blocks: DataFrame, counts: DataFrame, model: Totals) -> DataFrame:
    """Evaluates the tokens of each block.  Returns three kinds of rows: a document with
    its sums (``at`` and ``n_tokens``), a word whose followers a document has ``n`` times
    without the pair being known (``at`` and ``before``), and a block's share of what a
    word's followers leave free and cover (``before`` and ``freed``)."""

    def evaluated(block: pd.DataFrame, cells: pd.DataFrame) -> pd.DataFrame:
        row = next(block.itertuples())
        b, answer = Block(row), np.concatenate([unpack(c, np.int64) for c in cells.sort_values("range")["counts"]])
        found = np.empty_like(answer)
        found[b.order] = answer
        c_word, c_pair, own = found[: len(b.words)] >> 1, found[len(b.words) :] >> 1, found[len(b.words) :] & 1 == 1
        n = max(model.n_tokens, 1)
        single = np.where(c_word > 0, (c_word - model.off_words[np.minimum(c_word, DISCOUNTED + 1)]) / n, model.unknown)
        off, before, seen = model.off_pairs[np.minimum(c_pair, DISCOUNTED + 1)], b.pair_before, c_pair > 0
        p = np.where(seen, (c_pair - off) / np.maximum(c_word[before], 1), single[b.pair_word])
        base = np.log10((c_word + ADDED) / (model.n_tokens + ADDED * (model.n_words + 1)))
        per_doc = lambda values=None: np.bincount(b.doc, values, b.n_docs)
        docs = pd.DataFrame({
            "at": np.arange(b.n_docs), "doc": pd.Series(unpack(row.docs, np.int64), dtype="Int64").where(unpack(row.known, bool)), "n_tokens": per_doc(),
            "n_known": per_doc(c_word[b.word] > 0).astype(np.int64), "base_score": per_doc(base[b.word]), "score": per_doc(np.log10(p)[b.pair]),
        })
        off_to = np.flatnonzero(~seen[b.pair] & (c_word[before[b.pair]] > 0))
        asks, times = np.unique(b.doc[off_to] * len(b.words) + before[b.pair[off_to]], return_counts=True)
        at, word = np.divmod(asks, len(b.words))
        asks = pd.DataFrame({"at": at, "before": b.words[word].view(np.int64), "n": times})
        sums = [np.bincount(before[own], x[own], len(b.words)) for x in (off, single[b.pair_word])]
        had = np.flatnonzero(sums[0])
        contexts = pd.DataFrame({"before": b.words[had].view(np.int64), "freed": sums[0][had] / c_word[had], "covered": sums[1][had]})
        whole = ["at", "doc", "n_tokens", "n_known", "before", "n"]
        parts = [part.astype({c: "Int64" for c in whole if c in part}) for part in (docs, asks, contexts)]
        return pd.concat(parts).assign(block=row.block)[["block", *whole, "base_score", "score", "freed", "covered"]]

    schema = "block long, at long, doc long, n_tokens long, n_known long, before long, n long, base_score double, score double, freed double, covered double"
    answers = counts.where("block is not null").select("block", "range", "counts")
    return blocks.drop("n").groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(evaluated, schema)


def backoff_weights(evaluated: DataFrame) -> DataFrame:
    """``backoff`` of each word ``before`` others: what its followers leave free, shared
    among all words that never followed it."""
    sums = evaluated.where("freed is not null").groupBy("before").agg(F.sum("freed").alias("freed"), F.sum("covered").alias("covered"))
    return sums.select("before", (F.col("freed") / (1 - F.col("covered"))).alias("backoff"))


def likelihoods(docs: DataFrame, learn: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The log10 probability of every whole text, learning from the rows where ``learn``.

    Returns for each row the id column (a long), ``n_tokens`` (words and one end),
    ``n_known`` (those learned), ``train_tokens`` (all learned from), ``base_score``
    (single words with half a count added to each) and ``score``.  Null and empty texts
    have one token, the end.  A word never learned has the probability of all such words
    together.  If there is nothing to learn from, every ``score`` is 0.  Repeated rows are
    counted and returned as often as given, and other columns are not looked at.
    """
    spark, path = docs.sparkSession, new_path(docs.sparkSession, "models/katz")

    def stored(table: DataFrame, name: str) -> DataFrame:
        # Rows are large: look at the size after each, not after a hundred.
        table.write.option("compression", "zstd").option("parquet.page.size.row.check.min", 1).option("parquet.block.size.row.check.min", 1).parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    texts = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    blocks = stored(stage_blocks(texts), "blocks")
    size = blocks.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    counts = stored(count(ask(blocks, max(LEAST_RANGE_BITS, (size // BLOCK_TOKENS).bit_length()))), "counts")
    model = totals(counts)
    found = stored(evaluate(blocks, counts, model), "evaluated")
    columns = ("doc", "n_tokens", "n_known", "base_score", "score")
    rows = found.where("n_tokens is not null").select("block", "at", *columns)
    none = F.lit(None)
    backed = found.where("n is not null").join(backoff_weights(found), "before").select(
        "block", "at", none, none, none, none, (F.col("n") * F.log10("backoff")).alias("score")
    )
    sums = rows.union(backed).groupBy("block", "at").agg(F.max("doc").alias(id_column), *[F.sum(c).alias(c) for c in columns[1:]])
    return sums.select(id_column, "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")
