"""Byte-level BPE token ids and back, by a finite-state transducer.

Merging pairs in rank order looks at a whole piece of text before it can name the first
token.  The transducer reads the piece byte by byte instead.  A run of tokens is what
merging yields exactly if each two neighbours would stay apart when merged alone, so
every prefix of the text has one way of ending in a token.  A state holds the places
from which a longer token may still grow, each with the tokens up to it; what all places
agree on is emitted.  States and steps are worked out when text first needs them and
kept, and ids of words already seen are kept as well.
"""

from __future__ import annotations

import base64
import codecs
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How text is cut into pieces that are merged separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words and steps kept by one worker process, some hundred bytes each; beyond that it
#: starts afresh.
MAX_WORDS, MAX_STEPS = 300_000, 350_000
#: Ids handed to the streaming decoder at a time.
DECODED_AT_ONCE = 1 << 16


def read_ranks(data: bytes) -> tuple[bytes, ...]:
    """The tokens of a rank file (base64 token, space, rank on each line) by rank."""
    ranked = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, data.splitlines()) if token}
    return tuple(ranked[i] for i in range(len(ranked)))


class Merges:
    """Which two tokens each token was merged from, and which pairs stay apart."""

    def __init__(self, tokens: tuple[bytes, ...]):
        self.tokens = tokens
        self.ids = {token: i for i, token in enumerate(tokens)}
        self.halves = [self._halves(token, i) for i, token in enumerate(tokens)]

    def _halves(self, token: bytes, rank: int) -> tuple[int, int] | None:
        """The last merge of a token; None for a byte.  (-1, -1) if no merges make it."""
        if len(token) == 1:
            return None
        parts = self.merged(token, below=rank)
        return (self.ids[parts[0]], self.ids[parts[1]]) if len(parts) == 2 else (-1, -1)

    def merged(self, piece: bytes, below: int | None = None) -> list[bytes]:
        """Merges by rank, the leftmost of equals first, using only ranks under ``below``."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        limit = len(self.tokens) if below is None else below
        while len(parts) > 1:
            rank, at = min((self.ids.get(a + b, limit), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank >= limit:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the text of both tokens gives these two tokens.

        Goes back in time: undoes the later of the two tokens' merges and asks whether,
        while its halves were still there, a merge across the border came first.
        """
        tokens, ids, halves = self.tokens, self.ids, self.halves
        limit = len(tokens)
        while True:
            if ids.get(tokens[left] + tokens[right], limit) < limit:
                return False
            if left > right and halves[left]:
                limit, left = left, halves[left][1]
            elif halves[right]:
                # Of merges with one rank the leftmost is first: here, the one across.
                limit, right = right + 1, halves[right][0]
            elif halves[left]:
                limit, left = left, halves[left][1]
            else:
                return True


class Transducer:
    """Bytes in, token ids out.  States are numbers; 0 is the start of a piece."""

    def __init__(self, tokens: tuple[bytes, ...]):
        self.merges = Merges(tokens)
        self.steps_of: list[dict[int, tuple[int, int]]] = [{}]  # by node of the token tree: byte -> next node, token or -1
        for i, token in enumerate(tokens):
            if self.merges.halves[i] == (-1, -1):
                continue
            node = 0
            for byte in token[:-1]:
                node = self._child(node, byte)
            after, _ = self.steps_of[node].get(token[-1], (0, -1))
            self.steps_of[node][token[-1]] = (after, i)
        self.forget()

    def _child(self, node: int, byte: int) -> int:
        after, token = self.steps_of[node].get(byte, (0, -1))
        if not after:
            self.steps_of.append({})
            after = len(self.steps_of) - 1
            self.steps_of[node][byte] = (after, token)
        return after

    def forget(self) -> None:
        start = (-1, ((0, ()),))
        self.numbers, self.states, self.known = {start: 0}, [start], {}

    def _step(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        """The next state and the tokens that are certain by then."""
        before, places = self.states[state]
        steps_of, stay_apart = self.steps_of, self.merges.stay_apart
        grown, ended = [], None
        for node, run in places:
            step = steps_of[node].get(byte)
            if step is None:
                continue
            after, token = step
            if token >= 0 and ended is None:
                last = run[-1] if run else before
                if last < 0 or stay_apart(last, token):
                    ended = (*run, token)
            if after:
                grown.append((after, run))
        grown.append((0, ended))
        # The first place lies furthest back: where it has no tokens, none are certain.
        sure = len(ended) if grown[0][1] else 0
        if sure:
            for _, run in grown:  # how far all runs agree
                while run[:sure] != ended[:sure]:
                    sure -= 1
        out = ended[:sure]
        if sure:
            before, grown = out[-1], [(node, run[sure:]) for node, run in grown]
        # The last emitted token only matters to a place right behind it.
        after = (-1 if grown[0][1] else before, tuple(grown))
        number = self.numbers.setdefault(after, len(self.states))
        if number == len(self.states):
            self.states.append(after)
        return number, out

    def encode(self, piece: bytes) -> list[int]:
        state, out, known = 0, [], self.known
        for byte in piece:
            key = state << 8 | byte
            step = known.get(key)
            if step is None:
                step = known[key] = self._step(state, byte)
            state, sure = step
            if sure:
                out += sure
        out += self.states[state][1][-1][1]  # the place at the end of the piece
        if len(known) > MAX_STEPS:
            self.forget()
        return out


class ByteBpe:
    """Encodes and decodes texts with one vocabulary."""

    def __init__(self, tokens: tuple[bytes, ...], pattern: str = SPLIT_PATTERN):
        self.tokens, self.pattern = tokens, pattern
        self._ready = False

    def __reduce__(self):
        return _kept, (self.tokens, self.pattern)

    def _prepare(self) -> None:
        self.split = regex.compile(self.pattern).findall
        self.transducer = Transducer(self.tokens)
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        self._ready = True

    def _piece(self, piece: str) -> bytes:
        data = piece.encode("utf-8", "replace")
        token = self.transducer.merges.ids.get(data)
        ids = self.transducer.encode(data) if token is None else [token]
        packed = self.pieces[piece] = struct.pack(f"<{len(ids)}I", *ids)
        return packed

    def _ids(self, text: str) -> bytes:
        kept = self.pieces
        if len(kept) > MAX_WORDS:
            kept.clear()
        return b"".join([kept.get(piece) or self._piece(piece) for piece in self.split(text)])

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers.

        A space or line end between two characters that are no white space always begins
        a piece, so the words between them are encoded separately and remembered.
        """
        if not self._ready:
            self._prepare()
        if _TWO_SPACES.search(text):
            first, *rest = _BEFORE_WORD.split(text)
        else:
            first, *rest = text.replace("\n", " \n").split(" ")
        words = self.words
        if len(words) > MAX_WORDS:
            words.clear()
        for word in set(rest).difference(words):
            words[word] = self._ids(word if word[:1] == "\n" else " " + word)
        return self._ids(first) + b"".join(map(words.__getitem__, rest))

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def decode_stream(self, ids: Iterable[Iterable[int]]) -> Iterator[str]:
        """Text for each batch of ids as they arrive.  A character whose bytes lie in
        several batches comes out with the last: the decoder's state keeps its start.
        Bytes that are not UTF-8 come out as replacement characters."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for batch in ids:
            yield state.decode(self.decode(batch))
        yield state.decode(b"", final=True)


_TWO_SPACES = regex.compile(r"\s\s")
_BEFORE_WORD = regex.compile(r"(?<=\S) (?=\S)")


@lru_cache(maxsize=2)
def _kept(tokens: tuple[bytes, ...], pattern: str) -> ByteBpe:
    """One encoder for all tasks that a worker process runs, with what it has learned."""
    return ByteBpe(tokens, pattern)


def load_bpe(path: str, pattern: str = SPLIT_PATTERN) -> ByteBpe:
    """The vocabulary in a rank file.  The driver reads it; tasks get it with their code."""
    with open(path, "rb") as f:
        return ByteBpe(read_ranks(f.read()), pattern)


def round_trip_column(text: Column | str, bpe: ByteBpe) -> Column:
    """For each text a struct of ``ids``, the token ids packed as little-endian unsigned
    32-bit integers, and ``decoded``, the text that decoding those ids as a stream gives.
    Null is encoded like an empty text: no ids."""

    @F.pandas_udf("ids binary, decoded string")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            ids = [bpe.encode(t or "") for t in texts]
            decoded = ["".join(bpe.decode_stream(_in_batches(i))) for i in ids]
            yield pd.DataFrame({"ids": ids, "decoded": decoded})

    return both(text)


def _in_batches(packed: bytes) -> Iterator[list[int]]:
    ids = np.frombuffer(packed, "<u4")
    return (ids[at : at + DECODED_AT_ONCE].tolist() for at in range(0, len(ids), DECODED_AT_ONCE))


def encode_documents(docs: DataFrame, bpe: ByteBpe, text_column: str = "text") -> DataFrame:
    """Adds ``token_ids`` (packed as in ``round_trip_column``), ``n_tokens`` and
    ``decoded`` to every row, replacing columns that have these names already."""
    both = round_trip_column(F.col(text_column), bpe)
    return docs.withColumn("token_ids", both["ids"]).withColumns(
        {"n_tokens": (F.octet_length("token_ids") / 4).cast("long"), "decoded": both["decoded"]}
    )
