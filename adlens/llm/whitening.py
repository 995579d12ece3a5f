"""Whitening: vectors turned and scaled so that their directions are uncorrelated and equally strong.

Centred rows are reduced to one small triangle R by QR, block by block on the executors and
then triangle by triangle.  A covariance matrix, which would square the rounding errors, is
never formed.  R is brought to two diagonals by Householder reflections; the differential
quotient-difference algorithm with shifts (dqds) finds its singular values to nearly full
precision, and twisted factorisations give the directions that belong to them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.session import ensure_rdd_checkpoint_dir

#: Triangles merged in one call.
MERGED = 64
#: Singular values closer than this, relative to each other, share their directions' plane.
CLOSE = 1e-3
EPS = np.finfo(float).eps


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal ``a``, superdiagonal ``b`` and an orthogonal ``right`` such that ``matrix``
    has the singular values of the bidiagonal matrix B and the right singular vectors
    ``right @ v`` for those ``v`` of B.  ``matrix`` is square."""
    work, size = matrix.astype(float), len(matrix)
    right = np.eye(size)

    def reflector(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(v)
        return v / length if length else v

    for k in range(size):
        v = reflector(work[k:, k])
        work[k:, k:] -= 2 * np.outer(v, v @ work[k:, k:])
        if k < size - 2:
            v = reflector(work[k, k + 1 :])
            work[k:, k + 1 :] -= 2 * np.outer(work[k:, k + 1 :] @ v, v)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return np.diag(work).copy(), np.diag(work, 1).copy(), right


def squared_singular_values(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix, largest first, by dqds.

    A transform without shift also gives the trace of the inverse matrix, whose reciprocal
    is below the smallest value left: a shift that is always safe and soon very close.
    """
    q, e, shifted, found = a**2, b**2, 0.0, []
    floor = np.finfo(float).tiny * 1e8 + EPS**2 * (q.sum() + e.sum())
    while len(q):
        if len(q) == 1 or e[-1] <= EPS**2 * (shifted + q[-1]) + floor * EPS:
            found.append(shifted + q[-1])
            q, e = q[:-1], e[:-1]
            continue
        small = np.flatnonzero(e <= EPS**2 * (shifted + q[1:]) + floor * EPS)
        if len(small):  # two independent parts
            cut = small[-1] + 1
            below = squared_singular_values(np.sqrt(q[cut:]), np.sqrt(e[cut:]))
            found += list(shifted + below)
            q, e = q[:cut], e[: cut - 1]
            continue
        q, e, left = _transformed(q, e, 0.0)
        shift = 0.0 if left.min() <= floor else (1 - 8 * EPS * len(q)) / (1 / left).sum()
        if shift > EPS * shifted:
            moved = _transformed(q, e, shift)
            if moved[2].min() >= 0:
                q, e, shifted = moved[0], moved[1], shifted + shift
    return np.sort(np.maximum(found, 0))[::-1]


def _transformed(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One dqds step: the squares of the next matrix, and the differences ``d``."""
    new_q, new_e, left = np.empty_like(q), np.empty_like(e), np.empty_like(q)
    d = q[0] - shift
    for i in range(len(e)):
        left[i] = d
        new_q[i] = d + e[i]
        ratio = q[i + 1] / new_q[i] if new_q[i] else 0.0
        new_e[i] = e[i] * ratio
        d = d * ratio - shift
    left[-1] = new_q[-1] = d
    return new_q, new_e, left


def singular_vectors(a: np.ndarray, b: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Right singular vectors of a bidiagonal matrix as columns, for falling ``squares``.

    For each value, factorisations from the top and from the bottom meet at a twist; the
    vector that starts there needs no further iteration.  Among close values the part along
    earlier vectors is taken out and the twist is the one that leaves least error.
    """
    size, tiny = len(a), 1e-100
    scale = np.abs(np.concatenate([a, b])).max(initial=0) or 1.0
    a, b = np.where(np.abs(a) < 1e-30 * scale, 1e-30, a / scale), b / scale  # no zeros to divide by
    d, off, step = a**2, a[:-1] * b, b / a[:-1]  # the squared matrix is L D L' with step below L's diagonal
    out = np.zeros((size, len(squares)))
    for n, value in enumerate(squares / scale**2):
        s, p = np.empty(size), np.empty(size)
        top, bottom = np.empty(size - 1), np.empty(size - 1)
        s[0], p[-1] = -value, d[-1] - value
        for i in range(size - 1):
            pivot = s[i] + d[i] or tiny
            top[i] = off[i] / pivot
            s[i + 1] = top[i] * step[i] * s[i] - value
        for i in range(size - 2, -1, -1):
            pivot = d[i] * step[i] ** 2 + p[i + 1] or tiny
            bottom[i] = off[i] / pivot
            p[i] = p[i + 1] * d[i] / pivot - value
        twist = np.abs(s + p + value)
        close = out[:, :n][:, np.abs(squares[:n] - squares[n]) <= 2 * CLOSE * squares[:n] + size * EPS**2 * squares[0]]
        best, least = None, np.inf
        for k in np.argsort(twist, kind="stable")[: None if close.size else 1]:
            v = np.zeros(size)
            v[k] = 1
            for i in range(k - 1, -1, -1):
                v[i] = -top[i] * v[i + 1]
            for i in range(k + 1, size):
                v[i] = -bottom[i - 1] * v[i - 1]
            length = np.linalg.norm(v)
            v /= length
            for _ in range(2):
                v -= close @ (close.T @ v)
            rest = np.linalg.norm(v)
            if rest > 1e-8 and twist[k] / length / rest < least:
                best, least = v / rest, twist[k] / length / rest
        out[:, n] = best
    return out


@dataclass
class Whitening:
    """How vectors are whitened: ``directions`` has a column per component, longest spread
    first, and is null where the vectors do not spread.  ``totals`` are the exact sums."""

    count: int
    totals: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    directions: np.ndarray
    identity_error: float | None

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """``count`` times the distance of integer rows from the mean, without rounding."""
        return rows * self.count - self.totals

    def deviations(self, rows: np.ndarray) -> pd.Series:
        """Squared lengths of ``centred`` rows; null where 64 bits don't hold them."""
        far = self.centred(rows)
        fits = (far.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
        return pd.Series((far**2).sum(axis=1), dtype="Int64").where(fits)


def _stacked(vectors: pd.Series) -> np.ndarray:
    return np.vstack(vectors.to_numpy()).astype(np.int64)


def fit(vectors: DataFrame, column: str, components: int) -> Whitening | None:
    """Learns from all rows of an integer array ``column``, which must have one length and
    no nulls.  Returns nothing for an empty table."""
    rows = vectors.select(F.col(column).alias("v"))

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"n": [len(batch)], "totals": [_stacked(batch["v"]).sum(axis=0)]})

    sums = rows.mapInPandas(summed, "n long, totals array<long>").select("n", F.posexplode("totals").alias("place", "total"))
    by_place = sums.groupBy("place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("place").collect()
    if not by_place:
        return None
    count, totals = by_place[0]["n"], np.array([r["total"] for r in by_place])

    def triangle(blocks: list[np.ndarray]) -> np.ndarray:
        r = np.linalg.qr(np.vstack(blocks), mode="r")
        return np.pad(r, ((0, len(totals) - len(r)), (0, 0)))

    def reduced(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        r = None
        for batch in batches:
            if len(batch):
                centred = (_stacked(batch["v"]) * count - totals) / count
                r = triangle([centred] if r is None else [r, centred])
        if r is not None:
            yield pd.DataFrame({"r": [r.ravel()]})

    def merged(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"r": [triangle([r.reshape(len(totals), -1) for r in group["r"]]).ravel()]})

    triangles = rows.mapInPandas(reduced, "r array<double>").checkpoint()
    while (left := triangles.count()) > 1:
        group = F.pmod(F.xxhash64("r"), F.lit(-(-left // MERGED)))
        triangles = triangles.groupBy(group.alias("group")).applyInPandas(merged, "r array<double>").checkpoint()
    return solve(np.array(triangles.first()["r"]).reshape(len(totals), -1), count, totals, components)


def solve(r: np.ndarray, count: int, totals: np.ndarray, components: int) -> Whitening:
    """Components of rows whose QR triangle is ``r``."""
    a, b, right = bidiagonal(r)
    squares = squared_singular_values(a, b)[:components]
    vectors = right @ singular_vectors(a, b, squares)
    variances, trace = squares / count, (r**2).sum() / count
    spread = variances > trace * (len(r) * EPS) ** 2
    directions = np.where(spread, vectors / np.sqrt(np.where(spread, variances, 1)), np.nan)
    whitened = r @ directions[:, spread]
    error = float(np.abs(whitened.T @ whitened / count - np.eye(spread.sum())).max()) if spread.any() else None
    return Whitening(count, totals, variances, variances / (trace or np.nan), directions, error)


def is_finite(vector: Column) -> Column:
    """Whether a vector of doubles is not null and holds neither nulls nor NaN or infinities."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def whiten(vectors: DataFrame, id_column: str, vector_column: str, components: int = 32) -> DataFrame:
    """Each vector's whitened coordinates, one row per vector and component.

    ``vector_column`` holds arrays of whole numbers, so that sums are exact; scale other
    vectors first.  Vectors that are null or hold a null are left out, as are those of
    another length than the most common one (ties: the longest).  Returns the id, ``component`` from 1 by
    falling variance, the number ``n`` of vectors, ``deviation`` (squared distance from the
    mean, times n squared), ``whitened``, the share of all variance ``explained``, and
    ``identity_error``, by how much the covariance of the whitened vectors misses the
    identity at most.  Components without any variance have a null ``whitened``.  Rows that
    repeat an id are kept; an empty table gives an empty result.
    """
    ensure_rdd_checkpoint_dir(vectors.sparkSession)
    vector = F.col(vector_column).cast("array<long>")
    rows = vectors.select(F.col(id_column).alias("id"), vector.alias("v")).where(vector.isNotNull() & ~F.exists(vector, lambda x: x.isNull()))
    length = rows.groupBy(F.size("v").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    schema = f"{id_column} {vectors.schema[id_column].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not length or not length["length"]:
        return vectors.sparkSession.createDataFrame([], schema)
    rows = rows.where(F.size("v") == length["length"])
    model = fit(rows, "v", components)

    @F.pandas_udf("deviation long, whitened array<double>")
    def projected(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                yield pd.DataFrame({"deviation": [], "whitened": []})
                continue
            found = _stacked(batch)
            coordinates = model.centred(found) / model.count @ model.directions
            yield pd.DataFrame({"deviation": model.deviations(found), "whitened": list(coordinates)})

    explained = F.element_at(F.array(*[F.lit(float(x)) for x in model.explained]), F.col("place") + 1)
    placed = rows.select("id", projected("v").alias("found")).select("id", "found.deviation", F.posexplode("found.whitened").alias("place", "whitened"))
    return placed.select(
        F.col("id").alias(id_column),
        (F.col("place") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        F.nanvl("whitened", F.lit(None).cast("double")).alias("whitened"),
        F.nanvl(explained, F.lit(None).cast("double")).alias("explained"),
        F.lit(model.identity_error).cast("double").alias("identity_error"),
    )
