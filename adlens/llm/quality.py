"""Document quality from raw bytes, by a small convolutional network in numpy.

A document's UTF-8 bytes are cut into overlapping chunks of one length that cover all of
it.  Learned filters slide over each chunk; a filter's largest response in a chunk is
kept (max-pooling).  The responses, averaged over the chunks, give one probability.  No
words or language are looked at, so spam marks, repetition and broken markup count in
any language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents to learn from at most, of each label, and chunks taken from each.
TRAIN_DOCS = 1500
TRAIN_CHUNKS = 8
#: Bytes in a chunk, from one chunk to the next, and from one filter place to the next.
CHUNK, STEP, STRIDE = 512, 448, 4
#: Bytes a filter sees, and number of filters.
WIDTH, FILTERS = 6, 32
#: Chunks scored at once, which bounds memory on long texts.
CHUNKS_AT_ONCE = 16


def chunks_of(text: str | None) -> np.ndarray:
    """All bytes of a text as rows of ``CHUNK`` bytes that overlap.  The last row ends
    with the text; a text shorter than a chunk is one row filled up with zeros."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    if len(data) <= CHUNK:
        return np.pad(data, (0, CHUNK - len(data)))[None]
    starts = np.append(np.arange(0, len(data) - CHUNK, STEP), len(data) - CHUNK)
    return np.lib.stride_tricks.sliding_window_view(data, CHUNK)[starts]


@dataclass
class ByteNetwork:
    """``filters[k, b]`` is what byte b at place k of a window adds to each response."""

    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: float

    def responses(self, chunks: np.ndarray) -> np.ndarray:
        """Every filter's response at every place of every chunk."""
        last = CHUNK - WIDTH + 1
        total = self.filters[0][chunks[:, 0:last:STRIDE]]
        for k in range(1, WIDTH):
            total += self.filters[k][chunks[:, k : last + k : STRIDE]]
        return total

    def pooled(self, chunks: np.ndarray) -> np.ndarray:
        """The mean over chunks of the filters' positive largest responses."""
        parts = (chunks[i : i + CHUNKS_AT_ONCE] for i in range(0, len(chunks), CHUNKS_AT_ONCE))
        return sum(np.maximum(self.responses(p).max(axis=1) + self.bias, 0).sum(axis=0) for p in parts) / len(chunks)

    def score(self, text: str | None) -> float:
        """The probability of label 1, for any text, null and empty ones included."""
        return float(_sigmoid(self.pooled(chunks_of(text)) @ self.weights + self.offset))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def training_chunks(text: str | None) -> np.ndarray:
    """Evenly spaced chunks of a text, all of them if there are few."""
    chunks = chunks_of(text)
    return chunks[np.linspace(0, len(chunks) - 1, min(len(chunks), TRAIN_CHUNKS)).astype(int)]


def train(texts: list[str | None] | list[np.ndarray], labels: np.ndarray, epochs: int = 10, rate: float = 0.01, seed: int = 7) -> ByteNetwork:
    """Fits the network by gradient steps on one document's chunks after another.

    Both labels weigh the same.  Documents are given as texts or as their
    ``training_chunks``; scoring uses all chunks.  With one label only, or no rows, the network
    gives that label's share (a half without rows) for every text.
    """
    rng = np.random.default_rng(seed)
    net = ByteNetwork(
        rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32),
        np.zeros(FILTERS, np.float32), rng.normal(0, 0.3, FILTERS).astype(np.float32), 0.0,
    )
    labels = np.asarray(labels, np.float32)
    if len(set(labels.tolist())) < 2:
        net.weights[:] = 0
        net.offset = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
        return net
    chunks = [t if isinstance(t, np.ndarray) else training_chunks(t) for t in texts]
    weigh = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    params = [net.filters, net.bias, net.weights, np.zeros(1, np.float32)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    steps = 0
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for batch in (order[i : i + 32] for i in range(0, len(order), 32)):
            steps += 1
            doc = np.repeat(np.arange(len(batch)), [len(chunks[i]) for i in batch])
            share = 1 / np.bincount(doc)[doc]
            rows = np.concatenate([chunks[i] for i in batch])
            places = net.responses(rows)
            at = places.argmax(axis=1)
            top = np.take_along_axis(places, at[:, None], 1)[:, 0] + net.bias
            features = np.zeros((len(batch), FILTERS), np.float32)
            np.add.at(features, doc, np.maximum(top, 0) * share[:, None])
            error = (_sigmoid(features @ net.weights + params[3]) - labels[batch]) * weigh[batch] / len(batch)
            back = error[doc, None] * net.weights * share[:, None] * (top > 0)
            slopes = [np.zeros_like(net.filters), back.sum(axis=0), features.T @ error, error.sum(keepdims=True)]
            for k in range(WIDTH):
                seen = rows[np.arange(len(rows))[:, None], at * STRIDE + k]
                np.add.at(slopes[0], (k, seen, np.arange(FILTERS)), back)
            for p, g, (m, v) in zip(params, slopes, moments):  # Adam
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= rate * (m / (1 - 0.9**steps)) / (np.sqrt(v / (1 - 0.99**steps)) + 1e-6)
    net.offset = float(params[3][0])
    return net


def train_on(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality"
) -> ByteNetwork:
    """Fits the network to a bounded sample of the documents that ``labels`` marks 0 or 1.

    Of each label the ``TRAIN_DOCS`` rows whose ids hash lowest are used, so the same
    tables always give the same model.  Only these few ids are sent to the documents, and
    only the chunks used, at most 4 KB each, come back.
    """

    @F.pandas_udf("binary")
    def cut(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: training_chunks(text).tobytes())

    named = labels.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"))
    samples = [named.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(TRAIN_DOCS) for label in (0, 1)]
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sampled = texts.join(F.broadcast(samples[0].union(samples[1])), "id").select("id", "label", cut("text").alias("chunks"))
    rows = sorted(sampled.collect(), key=lambda r: (r["id"], r["label"], r["chunks"]))
    return train([np.frombuffer(r["chunks"], np.uint8).reshape(-1, CHUNK) for r in rows], np.array([r["label"] for r in rows]))


def quality_column(text: Column | str, network: ByteNetwork) -> Column:
    """The probability that a text is good, from 0 to 1, over all of its bytes."""

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([network.score(t) for t in texts], dtype="float64")

    return scores(text)
