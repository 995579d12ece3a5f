"""Spelling variants: words that differ from a far more frequent one by a single letter.

One edit adds at most one letter to a word's letter counts and takes at most one away, so
near words have letter-count vectors at an L1 distance of at most two.  For every word
length, k-d trees over these vectors find the few candidates whose boxes an edit can reach;
only their letters are then compared in order.  A coarse tree, fitted on a sample of the
words, deals all words to tasks; each task builds a fine tree over its own share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.session import ensure_rdd_checkpoint_dir

#: Letters whose code points share their last five bits share a count.
LETTERS = 32
#: Words that the coarse trees are fitted on, give or take a few by chance.
SAMPLE = 100_000
#: Words in a task's share on average, and in a leaf of its own tree at most.
SHARE_WORDS, LEAF_WORDS = 20_000, 128
#: Letters compared at once, which bounds memory.
COMPARED = 1 << 24


def letters(words: np.ndarray, length: int) -> np.ndarray:
    """The code points of words of one length, a row each."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(words), length)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often each row holds each letter, in a type that keeps sums of squares exact."""
    counts = np.zeros((len(codes), LETTERS), np.float32 if codes.shape[1] < 2048 else np.float64)
    for column in codes.T:
        counts[np.arange(len(codes)), column % LETTERS] += 1
    return counts


class LetterTree:
    """A k-d tree over letter counts, split at medians until a leaf holds ``leaf`` rows or
    rows with equal counts.  ``leaves`` lists the rows of each."""

    def __init__(self, counts: np.ndarray, leaf: int) -> None:
        self.splits: list[tuple[int, int, float]] = []
        self.leaves: list[np.ndarray] = []
        self.root = self._grow(counts, np.arange(len(counts)), leaf)

    def _grow(self, counts: np.ndarray, rows: np.ndarray, leaf: int) -> int:
        """The node's number; leaves count down from -1."""
        own = counts[rows]
        letter = int(own.var(axis=0).argmax()) if len(rows) > leaf else 0
        highest = own[:, letter].max(initial=0)
        if len(rows) <= leaf or own[:, letter].min() == highest:
            self.leaves.append(rows)
            return -len(self.leaves)
        most = min(np.floor(np.median(own[:, letter])), highest - 1)
        low = own[:, letter] <= most
        node = len(self.splits)
        self.splits.append((0, 0, 0.0))
        self.splits[node] = (self._grow(counts, rows[low], leaf), self._grow(counts, rows[~low], leaf), letter + most * LETTERS)
        return node

    def reached(self, counts: np.ndarray, added: int, removed: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf with the rows of ``counts`` that get into its box by adding and
        removing so many letters at most."""
        none = np.zeros(len(counts), np.float32)
        boxes = [(self.root, np.arange(len(counts)), none, none, {})]
        while boxes:
            node, rows, more, fewer, bounds = boxes.pop()
            if not len(rows):
                continue
            if node < 0:
                yield -node - 1, rows
                continue
            low, high, split = self.splits[node]
            most, letter = divmod(split, LETTERS)
            own = counts[rows, int(letter)]
            least, largest = bounds.get(letter, (-np.inf, np.inf))
            less = fewer + np.maximum(own - most, 0) - np.maximum(own - largest, 0)
            gain = more + np.maximum(most + 1 - own, 0) - np.maximum(least - own, 0)
            a, b = less <= removed, gain <= added
            boxes.append((low, rows[a], more[a], less[a], bounds | {letter: (least, most)}))
            boxes.append((high, rows[b], gain[b], fewer[b], bounds | {letter: (most + 1, largest)}))


def one_edit(shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Which pairs of code-point rows differ by exactly one replaced letter or, where
    ``longer`` has one column more, by one inserted letter."""
    length = shorter.shape[1]
    if longer.shape[1] == length:
        return (shorter != longer).sum(axis=1) == 1
    start = np.cumprod(shorter == longer[:, :length], axis=1, dtype=np.uint8).sum(axis=1, dtype=np.int64)
    end = np.cumprod((shorter == longer[:, 1:])[:, ::-1], axis=1, dtype=np.uint8).sum(axis=1, dtype=np.int64)
    return start + end >= length


def near_pairs(asking: np.ndarray, words: np.ndarray, tree: LetterTree, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in both arrays of code points of all pairs that differ by one edit.  ``words``
    is as long as ``asking`` or one letter longer; ``tree`` and ``counts`` belong to it."""
    longer = words.shape[1] - asking.shape[1]
    own = letter_counts(asking)
    step = max(1, COMPARED // (LEAF_WORDS * words.shape[1]))
    for leaf, reached in tree.reached(own, 1, 1 - longer):
        members = tree.leaves[leaf]
        for first in range(0, len(members), LEAF_WORDS):
            some = members[first : first + LEAF_WORDS]
            for at in range(0, len(reached), step):
                rows = reached[at : at + step]
                # Counts of words whose lengths differ by one at most lie within an L1
                # distance of two just if their squared distance is two at most.
                squares = (own[rows] ** 2).sum(1)[:, None] + (counts[some] ** 2).sum(1) - 2 * own[rows] @ counts[some].T
                a, b = np.nonzero(squares <= 2 - longer)
                near = one_edit(asking[rows[a]], words[some[b]])
                yield rows[a[near]], some[b[near]]


class Shares:
    """Deals words to shares of about ``size`` words that lie close together."""

    def __init__(self, sample: pd.Series, total: int, size: int) -> None:
        self.trees: dict[int, tuple[LetterTree, np.ndarray]] = {}
        every = max(1.0, total / max(1, len(sample)))  # words that one of the sample stands for
        first = 0
        for length, words in sample.groupby(sample.str.len()):
            tree = LetterTree(letter_counts(letters(words.to_numpy(), length)), max(1, int(size / every)))
            # A leaf of equal counts can't be split by them, so hashes deal it on.
            blocks = np.array([max(1, round(len(leaf) * every / size)) for leaf in tree.leaves])
            self.trees[length] = tree, first + np.concatenate([[0], np.cumsum(blocks)])
            first = int(self.trees[length][1][-1])
            tree.leaves = []

    def deal(self, words: np.ndarray, length: int) -> pd.DataFrame:
        """For words of one length their ``row``, the ``share`` they go to, and how much
        ``longer`` that share's words are: -1 in the word's own share."""
        codes = letters(words, length)
        counts, hashes = letter_counts(codes), (codes * np.arange(1, 2 * length, 2, dtype=np.uint32)).sum(axis=1).astype(np.int64)
        everyone, home = np.arange(len(words)), np.full(len(words), -length)
        visits: list[tuple[np.ndarray, int, int]] = []
        for longer in (0, 1):
            if length + longer not in self.trees:  # a length that the sample lacks is one share
                visits += [(everyone, -length - longer, longer)] if longer else []
                continue
            tree, firsts = self.trees[length + longer]
            if not longer:
                for leaf, rows in tree.reached(counts, 0, 0):
                    home[rows] = firsts[leaf] + hashes[rows] % (firsts[leaf + 1] - firsts[leaf])
            for leaf, rows in tree.reached(counts, 1, 1 - longer):
                # Of two shares of one length, the words of the first visit the second.
                visits += [(rows if longer else rows[home[rows] < n], n, longer) for n in range(firsts[leaf], firsts[leaf + 1])]
        sizes = [len(rows) for rows, _, _ in visits]
        return pd.DataFrame({
            "row": np.concatenate([everyone, *[rows for rows, _, _ in visits]]),
            "share": np.concatenate([home, np.repeat([n for _, n, _ in visits], sizes)]).astype(np.int64),
            "longer": np.concatenate([np.full(len(words), -1), np.repeat([n for _, _, n in visits], sizes)]).astype(np.int32),
        })


def _best_near(found: pd.DataFrame) -> pd.DataFrame:
    """Near words within one share: for each word how many and the most frequent."""
    found = found.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)  # a smaller row is the better form
    words = found["word"].to_numpy()
    near, best = np.zeros(len(found), np.int64), np.full(len(found), len(found))
    own = np.flatnonzero(found["longer"] == -1)
    if len(own):
        length = len(words[own[0]])
        codes = letters(words[own], length)
        counts = letter_counts(codes)
        tree = LetterTree(counts, LEAF_WORDS)
        for longer in (-1, 0, 1):
            rows = np.flatnonzero(found["longer"] == longer)
            asking = letters(words[rows], length - max(0, longer))
            for a, b in near_pairs(asking, codes, tree, counts):
                a, b = rows[a], own[b]
                near += np.bincount(a, minlength=len(near))
                np.minimum.at(best, a, b)
                if longer >= 0:  # words of the share meet each other from both sides
                    near += np.bincount(b, minlength=len(near))
                    np.minimum.at(best, b, a)
    some = (near > 0) | (found["longer"] == -1).to_numpy()
    form = np.append(words, None)[best]
    form_n = np.append(found["n"].to_numpy(), 0)[best]
    return pd.DataFrame({"word": words, "n": found["n"], "n_near": near, "form": form, "form_n": form_n})[some]


def near_words(words: DataFrame, share_words: int = SHARE_WORDS) -> DataFrame:
    """For each distinct ``word`` with its frequency ``n``, the number of words one edit
    away, ``n_near``, and the most frequent of them, ``near`` with ``near_n`` (ties: first
    in code-point order; null if there is none).  Null and empty words are left out."""
    words = words.where("length(word) > 0").select("word", F.col("n").cast("long")).checkpoint()
    total = words.count()
    sample = words.select("word").where(F.pmod(F.xxhash64("word"), F.lit(max(1, total))) < SAMPLE).toPandas()["word"]
    shares = Shares(sample.astype(object), total, share_words)

    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, some in batch.groupby(batch["word"].str.len()):
                places = shares.deal(some["word"].to_numpy(), length)
                yield some.iloc[places["row"]].assign(share=places["share"].to_numpy(), longer=places["longer"].to_numpy())

    placed = words.mapInPandas(dealt, "word string, n long, share long, longer int")
    found = placed.groupBy("share").applyInPandas(_best_near, "word string, n long, n_near long, form string, form_n long")
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("n"), F.col("form").alias("word"))))
    return found.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n", "n_near", F.col("best.word").alias("near"), (-F.col("best.n")).alias("near_n")
    )


def variants(words: DataFrame, times: int = 10, share_words: int = SHARE_WORDS) -> DataFrame:
    """Groups spelling variants under the form they come from.

    ``words`` has distinct words as ``word`` and their frequency as ``n``.  A word's
    ``form`` is its most frequent near word, if that is at least ``times`` as frequent, and
    its ``root`` the last word reached by going from form to form, the word itself without
    one.  Returns ``word, form, root, n, n_near, form_n``.
    """
    if times < 2:
        raise ValueError("a form must be more frequent than its variant")
    ensure_rdd_checkpoint_dir(words.sparkSession)
    is_form = F.col("near_n") >= F.col("n") * times
    found = near_words(words, share_words).select(
        "word", "n", "n_near", F.when(is_form, F.col("near")).alias("form"), F.when(is_form, F.col("near_n")).alias("form_n")
    ).checkpoint()
    # Each round doubles the steps taken; frequencies grow at each, so the steps soon end.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def word_counts(words: Column, docs: DataFrame, least: int = 2) -> DataFrame:
    """Every distinct word of the array column ``words`` of ``docs`` that occurs at least
    ``least`` times, with its frequency ``n``."""
    return docs.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)
