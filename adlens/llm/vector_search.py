"""Approximate nearest neighbours by learned partitions.

A sample of the vectors is joined to a graph of near neighbours.  The graph is cut into
partitions of equal size that few edges leave, and a small network learns which
partitions a vector's neighbours lie in.  Every vector is filed under the partition the
network finds likeliest; a query looks into the few likeliest ones and ranks what it
finds there exactly.  How many that must be is measured on the sample.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.session import ensure_rdd_checkpoint_dir

#: Vectors that the index is fitted on, at least and for each partition, and of them how
#: many measure its recall.
SAMPLE, SAMPLE_OF_PARTITION, PROBES = 8000, 32, 1000
#: Vectors in a partition on average; fewest and most partitions.  Up to four million vectors
#: the work grows in proportion; beyond, partitions get larger.
PARTITION_ROWS, MIN_PARTITIONS, MAX_PARTITIONS = 4000, 8, 1024
#: Vectors that a partition of a small table holds at least.
LEAST_PARTITION_ROWS = 60
#: Neighbours of each vector in the graph.
GRAPH_NEIGHBOURS = 12
#: Share of true neighbours that the probed partitions of sample queries must hold.
TARGET_RECALL = 0.97
#: Vectors compared with each other in one call; larger partitions are dealt in blocks.
BLOCK_ROWS = 4096
#: Pairs of vectors ranked exactly in one step, which bounds memory if many tie.
PAIRS_AT_ONCE = 1 << 15


@dataclass
class Router:
    """Which partitions a vector belongs to and which ones a query should look into."""

    longest: float
    layers: list[np.ndarray]
    mass: float = 1.0
    sizes: np.ndarray | None = None

    def base(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors with one more component that makes all equally long, so that the
        largest inner product with a query is also the smallest angle."""
        scaled = vectors / self.longest
        return np.hstack([scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1, keepdims=True)))])

    @staticmethod
    def query(vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        return np.pad(scaled / np.linalg.norm(scaled, axis=1, keepdims=True), ((0, 0), (0, 1)))

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        z = np.maximum(rows @ w1 + b1, 0) @ w2 + b2
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)

    def partition(self, vectors: np.ndarray) -> np.ndarray:
        return self.probabilities(self.base(vectors)).argmax(axis=1)

    def probe(self, vectors: np.ndarray, least: int) -> list[np.ndarray]:
        """For each query the likeliest partitions that together reach the measured
        probability and hold at least ``least`` vectors."""
        likely = self.probabilities(self.query(vectors))
        order = np.argsort(-likely, axis=1, kind="stable")
        before = np.cumsum(np.take_along_axis(likely, order, 1), axis=1) - np.take_along_axis(likely, order, 1)
        held = np.cumsum(self.sizes[order], axis=1) - self.sizes[order]
        return [o[(b < self.mass) | (h < least)] for o, b, h in zip(order, before, held)]


def neighbour_graph(rows: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` nearest other rows of each row."""
    near = []
    for at in range(0, len(rows), 128):
        scores = rows[at : at + 128] @ rows.T
        scores[np.arange(len(scores)), at + np.arange(len(scores))] = -np.inf
        near.append(np.argpartition(-scores, k - 1, axis=1)[:, :k])
    return np.concatenate(near)


def balanced_partitions(near: np.ndarray, parts: int, seed: int = 3) -> np.ndarray:
    """Cuts the graph in half again and again, each time across few edges.

    The nodes are put in a line such that neighbours stand close (the second
    eigenvector of the graph) and the line is cut in the middle, so partitions differ
    by one row at most.  ``parts`` is a power of two.
    """
    rng, label = np.random.default_rng(seed), np.zeros(len(near), int)
    source, target = np.repeat(np.arange(len(near)), near.shape[1]), near.ravel()
    edges = np.concatenate([[source, target], [target, source]], axis=1)
    for _ in range(int(np.log2(parts))):
        a, b = edges[:, label[edges[0]] == label[edges[1]]]
        degree = np.bincount(a, minlength=len(near)) + 1e-9
        size = np.bincount(label)
        line = rng.normal(size=len(near))
        for _ in range(60):
            line -= (np.bincount(label, line * degree) / np.bincount(label, degree))[label]
            line = 0.5 * line + 0.5 * np.bincount(a, line[b], len(near)) / degree
            line /= np.sqrt(np.bincount(label, line**2) / size + 1e-30)[label]
        order = np.lexsort([line, label])
        place = np.empty(len(near), int)
        place[order] = np.arange(len(near)) - np.repeat(np.cumsum(size) - size, size)
        label = 2 * label + (place >= size[label] / 2)
    return label


def partitions_for(total: int) -> int:
    """How many partitions, a power of two, a table of so many vectors gets."""
    fewest = min(MIN_PARTITIONS, max(1, total // LEAST_PARTITION_ROWS))
    return 1 << int(np.log2(np.clip(total / PARTITION_ROWS * 2**0.5, fewest, MAX_PARTITIONS)))


def fit(sample: np.ndarray, longest: float, parts: int, k: int, seed: int = 5) -> Router:
    """Cuts the sample's graph, trains the network on it and measures ``mass`` by the
    partitions that hold the ``k`` nearest of the sample."""
    rng = np.random.default_rng(seed)
    hidden = 128
    dims = sample.shape[1] + 1
    layers = [rng.normal(0, dims**-0.5, (dims, hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, (hidden, parts)), np.zeros(parts)]
    router = Router(longest, layers, sizes=np.ones(parts))
    if parts == 1:
        return router
    base, query = router.base(sample), router.query(sample)
    near = neighbour_graph(base, min(GRAPH_NEIGHBOURS, len(sample) - 1))
    label = balanced_partitions(near, parts)
    around = np.hstack([label[near], label[:, None]])
    rows = np.vstack([base, query])
    moments, steps = [(np.zeros_like(p), np.zeros_like(p)) for p in layers], 0
    for _ in range(25):
        order = rng.permutation(len(rows))
        for pick in (order[i : i + 128] for i in range(0, len(order), 128)):
            steps += 1
            x, inner = rows[pick], np.maximum(rows[pick] @ layers[0] + layers[1], 0)
            error = router.probabilities(x) / len(pick)
            np.subtract.at(error, (np.arange(len(pick))[:, None], around[pick % len(sample)]), 1 / around.shape[1] / len(pick))
            back = (error @ layers[2].T) * (inner > 0)
            for p, g, (m, v) in zip(layers, (x.T @ back, back.sum(axis=0), inner.T @ error, error.sum(axis=0)), moments):  # Adam
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= 0.003 * (m / (1 - 0.9**steps)) / (np.sqrt(v / (1 - 0.99**steps)) + 1e-8)
    filed = router.partition(sample)
    tested = rng.choice(len(sample), min(PROBES, len(sample)), replace=False)
    scores = query[tested] @ base.T
    scores[np.arange(len(tested)), tested] = -np.inf
    count = min(k, len(sample) - 1)
    best = np.argpartition(scores, len(sample) - count, axis=1)[:, -count:]
    likely = router.probabilities(query[tested])
    # The probability that comes before a neighbour's partition is what a query must pass to reach it.
    needed = np.array([[p[p > p[filed[n]]].sum() for n in row] for p, row in zip(likely, best)])
    router.mass = float(np.quantile(needed, TARGET_RECALL)) + 1e-9
    return router


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor zero and all its components are finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def exact_best(queries: np.ndarray, vectors: np.ndarray, nodes: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``count`` vectors with the largest inner product with each query, the smaller
    node first if they tie: numbers of the queries and of the vectors, and the products."""
    rough, count = queries @ vectors.T, min(count, len(vectors))
    last = np.partition(rough, -count, axis=1)[:, -count]
    # Whatever rounding could put among the best is compared exactly.
    longest = np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max()
    rounding = 4 * vectors.shape[1] * np.finfo(rough.dtype).eps * longest
    query, best = np.nonzero(rough >= (last - rounding)[:, None])
    # Summed in one order wherever a vector stands, so equal scores stay equal.
    steps = [slice(i, i + PAIRS_AT_ONCE) for i in range(0, len(query), PAIRS_AT_ONCE)]
    exact = np.concatenate([(queries[query[i]] * vectors[best[i]]).sum(axis=1) for i in steps])
    order = np.lexsort((nodes[best], -exact, query))
    first = order[np.arange(len(order)) - np.searchsorted(query, query) < count]
    return query[first], best[first], exact[first]


def nearest(vectors: DataFrame, queries: Column, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` found nearest others of each row for which ``queries`` holds.

    Nearness is the inner product in double precision, ties going to the smaller id.
    Returns ``query_id``, ``rank`` from 1, the id column and ``score``.  Rows that are
    not ``usable`` neither ask nor answer; all vectors must have one length.  Equal
    vectors are searched once, so a vector that very many rows share costs no more than
    another; each id counts as a neighbour of its own.
    """
    ensure_rdd_checkpoint_dir(vectors.sparkSession)
    vector = F.col(vector_column)
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), vector.cast("array<double>").alias("v"), queries.alias("asks")).where(usable(F.col("v")))
    alike = Window.partitionBy("v").orderBy("id")
    # Of equal vectors only the first k + 1 can be anyone's neighbours.
    members = rows.select("id", "v", F.row_number().over(alike).alias("n")).where(F.col("n") <= k + 1)
    classes = members.groupBy("v").agg(F.min("id").alias("node"), F.sort_array(F.collect_list("id")).alias("ids")).checkpoint()
    asking = rows.where("asks").select("id", "v")
    total, longest = classes.agg(F.count("*"), F.sqrt(F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)))).first()
    schema = f"query_id long, rank int, {id_column} long, score double"
    if not total:
        return vectors.sparkSession.createDataFrame([], schema)
    parts = partitions_for(total)
    size = max(SAMPLE, parts * SAMPLE_OF_PARTITION)
    # The sample holds only its share of a query's nearest vectors; the next ones lie further off.
    share = -(-k * min(size, total) // total)

    def fitted(rows: pd.DataFrame) -> pd.DataFrame:
        ordered = rows.sort_values("node")["v"]
        return pd.DataFrame({"router": [pickle.dumps(fit(np.vstack(ordered.to_numpy()), longest, parts, share))]})

    # The sample has a fixed bound, so one task holds it; only the network comes back.
    sample = classes.select("node", "v").orderBy(F.xxhash64("node"), "node").limit(size)
    router = pickle.loads(sample.groupBy().applyInPandas(fitted, "router binary").first()["router"])

    @F.pandas_udf("int")
    def partition_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(router.partition(np.vstack(batch.to_numpy())), dtype="int32")

    filed = classes.select("node", "v", partition_of("v").alias("part")).checkpoint()
    sizes = {r["part"]: r["count"] for r in filed.groupBy("part").count().collect()}
    router.sizes = np.array([sizes.get(p, 0) for p in range(parts)])

    @F.pandas_udf("array<int>")
    def probed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(router.probe(np.vstack(batch.to_numpy()), k + 1))

    asked = classes.join(asking.select("v").distinct(), "v").select("node", "v", F.explode(probed("v")).alias("part")).checkpoint()
    queries_in = {r["part"]: r["count"] for r in asked.groupBy("part").count().collect()}

    def blocks(counts: dict[int, int]) -> Column:
        return F.element_at(F.array(*[F.lit(-(-counts.get(p, 0) // BLOCK_ROWS)) for p in range(parts)]), F.col("part") + 1)

    def dealt(table: DataFrame, own: str, own_counts: dict[int, int], other: str, other_counts: dict[int, int]) -> DataFrame:
        """Deals each partition into blocks and repeats a row for each block it must meet."""
        block = F.pmod(F.xxhash64("node"), blocks(own_counts)).cast("int").alias(own)
        met = table.where(blocks(other_counts) > 0)
        return met.select("*", block, F.explode(F.sequence(F.lit(0), blocks(other_counts) - 1)).alias(other))

    def ranked(asked: pd.DataFrame, filed: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or filed.empty:
            return pd.DataFrame({"query": [], "node": [], "score": []})
        q, v = np.vstack(asked["v"].to_numpy()), np.vstack(filed["v"].to_numpy())
        out = []
        for at in range(0, len(q), 256):
            query, best, exact = exact_best(q[at : at + 256], v, filed["node"].to_numpy(), k + 1)
            out.append(pd.DataFrame({
                "query": asked["node"].to_numpy()[at + query], "node": filed["node"].to_numpy()[best], "score": exact,
            }))
        return pd.concat(out)

    keys = ["part", "query_block", "block"]
    met = dealt(asked, "query_block", queries_in, "block", sizes).groupBy(*keys).cogroup(dealt(filed, "block", sizes, "query_block", queries_in).groupBy(*keys))
    found = met.applyInPandas(ranked, "query long, node long, score double")
    first = Window.partitionBy("query").orderBy(F.desc("score"), "node")
    found = found.withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1)
    found = found.join(classes.select("node", "ids"), "node").select("query", F.explode("ids").alias("id"), "score")
    lists = found.groupBy("query").agg(F.collect_list(F.struct((-F.col("score")).alias("far"), "id")).alias("found"))
    lists = lists.select("query", F.slice(F.sort_array("found"), 1, k + 1).alias("found"))
    named = asking.join(classes.select("v", F.col("node").alias("query")), "v").select("query", F.col("id").alias("query_id"))
    others = F.slice(F.filter("found", lambda x: x["id"] != F.col("query_id")), 1, k)
    return named.join(lists, "query").select("query_id", F.posexplode(others).alias("place", "one")).select(
        "query_id", (F.col("place") + 1).alias("rank"), F.col("one.id").alias(id_column), (-F.col("one.far")).alias("score")
    )
