"""The languages of a document and their proportions, by expectation-maximisation.

Each language is known by how often byte triples occur in its texts.  A document is cut
into short windows, and each window has a likelihood in each language.  The proportions
that make the whole document likeliest are found by expectation-maximisation.  More
languages always fit a little better, so a further one is only accepted if it raises
the log likelihood by more than a penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
#: Byte triples are counted in this many hashed slots (a power of two).
SLOT_BITS = 15
SLOTS = 1 << SLOT_BITS
#: Probability that a triple is any one at random.  It is the same in each language, so
#: odd text does not fall to the one with the fewest texts.
ANY_TRIPLE = 1e-3
#: Triples in a window, and rounds of expectation-maximisation.
WINDOW, ROUNDS = 32, 15
#: Neighbouring triples overlap, so their log likelihoods count for a third.
OVERLAP = 3
#: What a further language must gain in log likelihood, per logarithm of the windows.
PENALTY = 8.0
#: Characters looked at together, which bounds memory on long texts.
CHARS_AT_ONCE = 1 << 20
#: Triples x languages looked at together, which bounds memory with many languages.
CELLS_AT_ONCE = 1 << 23


def slots(text: str) -> np.ndarray:
    """The slot of each byte triple of a text in lower case, a space before and behind."""
    b = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    return ((b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761)) >> np.uint32(32 - SLOT_BITS)


def _parts(text: str) -> Iterator[str]:
    return (text[i : i + CHARS_AT_ONCE] for i in range(0, len(text), CHARS_AT_ONCE))


@dataclass
class LanguageModel:
    """The log likelihoods of the byte triples that were seen in each language, by slot:
    those of slot ``s`` are ``seen[starts[s] : starts[s + 1]]``, in the languages
    ``names[i]`` for ``i`` in the same part of ``languages``."""

    names: list[str]
    starts: np.ndarray
    languages: np.ndarray
    seen: np.ndarray

    def likelihoods(self, found: np.ndarray) -> np.ndarray:
        """A row for each slot in ``found`` and a column for each language."""
        used = np.flatnonzero(np.bincount(found, minlength=SLOTS))
        sizes = self.starts[used + 1] - self.starts[used]
        row = np.repeat(np.arange(len(used)), sizes)
        at = np.arange(len(row)) + (self.starts[used] - np.cumsum(sizes) + sizes)[row]
        table = np.full((len(used), len(self.names)), np.log(ANY_TRIPLE / SLOTS), np.float32)
        table[row, self.languages[at]] = self.seen[at]
        place = np.zeros(SLOTS, np.int64)
        place[used] = np.arange(len(used))
        return table[place[found]]

    def windows(self, text: str) -> np.ndarray:
        """The log likelihood of each window of the whole text in each language."""
        found, step = [], WINDOW * max(1, CELLS_AT_ONCE // (WINDOW * len(self.names)))
        for part in _parts(text):
            triples = slots(part)
            for at in range(0, len(triples), step):
                each = self.likelihoods(triples[at : at + step])
                found.append(np.add.reduceat(each, np.arange(0, len(each), WINDOW), axis=0) / OVERLAP)
        return np.concatenate(found)

    def detect(self, text: str | None) -> tuple[str, float, list[str], list[float]]:
        """Main language, its score, and all languages found with their proportions.

        The score is the language's proportion; if it is the only one, how sure that
        is against each other single language.  Null and texts without any letter are
        undetermined with score 0, as is everything if no language was learned.
        """
        if not text or not self.names or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, [], []
        windows = self.windows(text)
        alone = windows.sum(axis=0, dtype=np.float64)
        best = int(alone.argmax())
        sure = float(1 / np.exp(np.maximum(alone - alone[best], -700)).sum())
        # From the likeliest language of each window down, as far as 32-bit numbers hold it.
        behind = np.maximum(windows - windows.max(axis=1, keepdims=True), -80)
        chosen, shares, fit = [best], np.ones(1), behind[:, best].sum(dtype=np.float64)
        if -fit > PENALTY:  # else no mixture can gain enough
            likelihood = np.exp(behind)
            order = np.argsort(-self._proportions(likelihood)[0], kind="stable")
            for n in range(2, len(order) + 1):
                found, gained = self._proportions(likelihood[:, order[:n]])
                if gained - fit <= PENALTY * (n - len(chosen)) * np.log(len(windows) + 1):
                    break
                chosen, shares, fit = order[:n].tolist(), found, gained
        main = int(shares.argmax())
        score = sure if len(chosen) == 1 else float(shares[main])
        return self.names[chosen[main]], score, [self.names[i] for i in chosen], shares.tolist()

    @staticmethod
    def _proportions(likelihood: np.ndarray) -> tuple[np.ndarray, float]:
        """The likeliest proportions of the languages, and their log likelihood."""
        shares = np.full(likelihood.shape[1], 1 / likelihood.shape[1])
        for _ in range(ROUNDS):
            total = likelihood @ shares + 1e-300
            shares = shares * (likelihood.T @ (1 / total)) / len(likelihood)
        return shares, float(np.log(likelihood @ shares + 1e-300).sum())


def train_on(labelled: DataFrame, text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """Counts the byte triples of all labelled texts by language.

    Every row with a label and a text counts in full, and every label is a language,
    however rare.  Each task adds up its rows before anything is shuffled, so what meets
    is the triples seen in each language, not texts.
    """
    rows = labelled.select(F.col(language_column).alias("lang"), F.col(text_column).alias("text")).where("lang is not null and text is not null")
    names = sorted(r["lang"] for r in rows.select("lang").distinct().collect())
    number = {name: i for i, name in enumerate(names)}

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, texts in batch.groupby("lang")["text"]:
                counts = np.zeros(SLOTS, np.int64)
                for text in texts:
                    for part in _parts(text):
                        counts += np.bincount(slots(part), minlength=SLOTS)
                used = np.flatnonzero(counts)
                yield pd.DataFrame({"slot": used, "lang": number[name], "n": counts[used]})

    counts = rows.mapInPandas(counted, "slot int, lang int, n long").groupBy("slot", "lang").agg(F.sum("n").alias("n"))
    found = counts.toPandas().sort_values(["slot", "lang"])
    slot, lang, n = (found[c].to_numpy() for c in ("slot", "lang", "n"))
    share = n / np.bincount(lang, n, len(names))[lang]
    seen = np.log((1 - ANY_TRIPLE) * share + ANY_TRIPLE / SLOTS).astype(np.float32)
    return LanguageModel(names, np.searchsorted(slot, np.arange(SLOTS + 1)), lang, seen)


def language_column(text: Column | str, model: LanguageModel) -> Column:
    """For each text a struct of ``lang``, ``score``, ``languages`` and ``proportions``."""

    @F.pandas_udf("lang string, score double, languages array<string>, proportions array<double>")
    def detected(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([model.detect(t) for t in texts], columns=["lang", "score", "languages", "proportions"])

    return detected(text)
