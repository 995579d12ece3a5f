"""Exact token counts of whole texts, however long, with bounded memory.

Tokenizer libraries take a text in one piece and hold an entry for every token.  Huge
documents are therefore encoded in overlapping chunks.  Where two chunks overlap, both
give token offsets; the counts are joined at a place where both begin a token right
behind white space.  Such a place is stable for tokenizers that never join characters
across white space: nothing before it can change a token behind it.  If the overlap has
no such place, as inside a very long word, it is widened.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters from which a text is huge, and of one chunk and its first overlap.
HUGE_CHARS = 50_000
CHUNK_CHARS = 20_000
OVERLAP_CHARS = 200
#: White space that every tokenizer takes for such.
WHITE_SPACE = " \t\n\r"
#: Words whose counts one worker process keeps; beyond that it starts afresh.
MAX_KEPT = 300_000


class TokenCounter:
    """Counts tokens as the tokenizer described by ``definition`` (JSON) gives them,
    without begin, end or other added tokens.  The tokenizer must drop white space and
    never join characters across it."""

    def __init__(self, definition: str, huge: int = HUGE_CHARS, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS):
        self.definition, self.huge, self.chunk, self.overlap = definition, huge, chunk, overlap
        self.tokenizer, self.words = None, {}

    def __reduce__(self):
        return _kept, (self.definition, self.huge, self.chunk, self.overlap)

    def _encode(self, texts: list[str]) -> list:
        if self.tokenizer is None:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one worker a core
            from tokenizers import Tokenizer

            self.tokenizer = Tokenizer.from_str(self.definition)
            self.tokenizer.no_truncation()
            self.tokenizer.no_padding()
        return self.tokenizer.encode_batch(texts, add_special_tokens=False)

    def count(self, text: str) -> int:
        return self._resynchronised(text) if len(text) > self.huge else self._by_word(text)

    def _by_word(self, text: str) -> int:
        """Sums the counts of the words between spaces and line ends, each encoded once."""
        words, kept = text.replace("\n", " ").split(" "), self.words
        if len(kept) > MAX_KEPT:
            kept.clear()
        if new := list(set(words).difference(kept)):
            kept.update(zip(new, map(len, self._encode(new))))
        return sum(map(kept.__getitem__, words))

    def _starts(self, text: str, at: int, end: int) -> list[int]:
        """Where the tokens of ``text[at:end]`` begin, as places in ``text``."""
        return [at + start for start, _ in self._encode([text[at:end]])[0].offsets]

    def _resynchronised(self, text: str) -> int:
        """Counts chunk by chunk.  ``begin`` is the stable place from which tokens are
        still to be counted; ``starts`` are those of the chunk that holds it."""
        total, begin, end = 0, 0, min(self.chunk, len(text))
        starts = self._starts(text, begin, end)
        while end < len(text):
            overlap = self.overlap
            while True:
                # Widening beyond the chunk lets it grow to the right instead.
                ahead = max(begin, end - overlap)
                upto = min(len(text), end + max(self.chunk, overlap))
                following = self._starts(text, ahead, upto)
                if (splice := self._stable(text, starts, following, ahead, end)) is not None:
                    break
                if ahead == begin:
                    starts, end = following, upto
                    if end == len(text):
                        return total + len(starts)
                overlap *= 2
            total += sum(begin <= s < splice for s in starts)
            begin, end = splice, upto
            starts = [s for s in following if s >= splice]
        return total + len(starts)

    @staticmethod
    def _stable(text: str, before: list[int], after: list[int], ahead: int, end: int) -> int | None:
        """The last place in the overlap behind white space where both begin a token."""
        both = set(before).intersection(after)
        return max((s for s in both if ahead < s < end and text[s - 1] in WHITE_SPACE and text[s] not in WHITE_SPACE), default=None)


@lru_cache(maxsize=2)
def _kept(definition: str, huge: int, chunk: int, overlap: int) -> TokenCounter:
    """One counter for all tasks that a worker process runs."""
    return TokenCounter(definition, huge, chunk, overlap)


def load_counter(path: str) -> TokenCounter:
    """The tokenizer in a JSON file.  The driver reads it; tasks get it with their code."""
    with open(path, encoding="utf-8") as f:
        return TokenCounter(f.read())


def token_count_column(text: Column | str, counter: TokenCounter) -> Column:
    """The number of tokens of each whole text; 0 for null and empty texts."""

    @F.pandas_udf("long")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([counter.count(t or "") for t in texts], dtype="int64")

    return counts(text)
