"""Seasonality, changepoints and cycles of daily KPI series.

Series are first reduced to one row per key and day (``kpis.daily_kpis``), so a
series is bounded by the calendar span, however many fact rows feed it.  The weekly
decomposition is pure window functions partitioned by the series key.  Changepoints
and the periodogram are sequential per series and run as grouped pandas functions,
one series per call, spread over the executors by key.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MIN_POINTS = 14
PERIOD = 7


def _keyed(keys: Sequence[str]):
    return [F.col(k) for k in keys] if keys else [F.lit(0)]


def decompose(
    daily: DataFrame, value: str = "cac", keys: Sequence[str] = (), phase: str = "position"
) -> DataFrame:
    """Multiplicative weekly decomposition: value = trend x seasonal x residual.

    The series is ``value`` with null days removed, in date order.  With
    ``phase='position'`` the trend is the centred mean of seven kept points and the
    phase is the kept point's position mod 7, so gaps shift the weekly phase.  With
    ``phase='calendar'`` the trend is the mean over the seven calendar days around the
    date (null unless all seven have a value) and the phase is the weekday, Monday 0.
    The seasonal index of a phase is the mean of value / trend over it, divided by the
    mean of the indices.  A series with fewer than 14 points or any value <= 0 gets
    null components.
    """
    keys = list(keys)
    part = _keyed(keys)
    series = daily.where(F.col(value).isNotNull()).select(*keys, "date", F.col(value).alias("v"))
    by_date = Window.partitionBy(*part).orderBy("date")
    whole = Window.partitionBy(*part)
    series = series.withColumns(
        {
            "position": (F.row_number().over(by_date) - 1).cast("int"),
            "_n": F.count(F.lit(1)).over(whole),
            "_bad": F.max(F.when(F.col("v") <= 0, 1).otherwise(0)).over(whole),
        }
    )
    if phase == "position":
        frame = by_date.rowsBetween(-3, 3)
        series = series.withColumn("_phase", F.col("position") % PERIOD)
    else:
        day = F.unix_date(F.col("date"))
        frame = Window.partitionBy(*part).orderBy(day).rangeBetween(-3, 3)
        series = series.withColumn("_phase", F.weekday("date"))
    ok = (F.col("_n") >= MIN_POINTS) & (F.col("_bad") == 0)
    trend = F.when(ok & (F.count(F.lit(1)).over(frame) == PERIOD), F.avg("v").over(frame))
    series = series.withColumn("trend", trend)
    by_phase = Window.partitionBy(*part, "_phase")
    series = series.withColumn("_s", F.avg(F.col("v") / F.col("trend")).over(by_phase))
    # Mean of the per-phase means: average the first row of each phase only.
    first_of_phase = F.row_number().over(by_phase.orderBy("date")) == 1
    series = series.withColumn("_s_first", F.when(first_of_phase, F.col("_s")))
    series = series.withColumn("_s_mean", F.avg("_s_first").over(whole))
    seasonal = F.when(ok, F.col("_s") / F.col("_s_mean"))
    series = series.withColumn("seasonal", seasonal)
    residual = F.col("v") / (F.col("trend") * F.col("seasonal"))
    series = series.withColumn("residual", F.when(F.col("trend").isNotNull(), residual))
    cols = [*keys, "date"]
    cols += ["position"] if phase == "position" else [F.col("_phase").alias("weekday")]
    return series.select(*cols, F.col("v").alias(value), "trend", "seasonal", "residual")


# ---------------------------------------------------------------------------
# Changepoints: penalised least squares, exact
# ---------------------------------------------------------------------------


def optimal_segments(values: np.ndarray, penalty: float = 10.0, min_size: int = 2, jump: int = 5) -> list[int]:
    """Exclusive segment ends minimising the within-segment squared deviations plus
    ``penalty`` per interior end, with interior ends on multiples of ``jump`` and
    every segment at least ``min_size`` long.  Ties go to fewer segments, then to
    smaller ends.  Returns [] for fewer than ``min_size`` points.
    """
    x = np.asarray(values, dtype=float)
    n = len(x)
    if n < min_size:
        return []
    x = x - x.mean()
    s1 = np.concatenate([[0.0], np.cumsum(x)])
    s2 = np.concatenate([[0.0], np.cumsum(x * x)])

    def sse(a: int, b: int) -> float:
        m = b - a
        tot = s1[b] - s1[a]
        return max(s2[b] - s2[a] - tot * tot / m, 0.0)

    bounds = [0] + list(range(jump, n, jump)) + [n]
    scale = max(1.0, float(s2[n]))
    tol = 1e-9 * scale
    best: dict[int, tuple[float, int, tuple[int, ...]]] = {0: (0.0, 0, ())}
    for b in bounds[1:]:
        choice = None
        for a in bounds:
            if a >= b:
                break
            if b - a < min_size or a not in best:
                continue
            cost, nseg, ends = best[a]
            cand = (cost + sse(a, b) + (penalty if nseg > 0 else 0.0), nseg + 1, ends + (b,))
            if choice is None or _better(cand, choice, tol):
                choice = cand
        if choice is not None:
            best[b] = choice
    return list(best[n][2]) if n in best else []


def _better(a, b, tol: float) -> bool:
    if a[0] < b[0] - tol:
        return True
    if a[0] > b[0] + tol:
        return False
    return (a[1], a[2]) < (b[1], b[2])


SEGMENT_FIELDS = "segment int, start_pos int, end_pos int, start_date date, end_date date, n_days int"


def changepoints(
    daily: DataFrame,
    value: str = "cac",
    keys: Sequence[str] = (),
    penalty: float = 10.0,
    min_size: int = 2,
    jump: int = 5,
) -> DataFrame:
    """Segments between mean shifts of each series, one row per segment, with the
    segment's mean in ``mean_<value>``."""
    keys = list(keys)
    mean_col = f"mean_{value}"
    series = daily.where(F.col(value).isNotNull()).select(*keys, "date", F.col(value).cast("double").alias("v"))
    key_schema = ", ".join(f"{k} {daily.schema[k].dataType.simpleString()}" for k in keys)
    fields = f"{SEGMENT_FIELDS}, {mean_col} double"
    schema = f"{key_schema}, {fields}" if keys else fields

    def segment(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date", kind="mergesort").reset_index(drop=True)
        ends = optimal_segments(pdf["v"].to_numpy(), penalty, min_size, jump)
        rows, start = [], 0
        for i, end in enumerate(ends):
            chunk = pdf["v"].iloc[start:end]
            rows.append(
                {
                    "segment": i + 1,
                    "start_pos": start,
                    "end_pos": end,
                    "start_date": pdf["date"].iloc[start],
                    "end_date": pdf["date"].iloc[end - 1],
                    "n_days": end - start,
                    mean_col: float(chunk.mean()),
                }
            )
            start = end
        columns = ["segment", "start_pos", "end_pos", "start_date", "end_date", "n_days", mean_col]
        out = pd.DataFrame(rows, columns=columns)
        for k in keys:
            out.insert(keys.index(k), k, pdf[k].iloc[0] if len(pdf) else None)
        return out

    if keys:
        return series.groupBy(*keys).applyInPandas(segment, schema)
    series = series.withColumn("_all", F.lit(0))
    return series.groupBy("_all").applyInPandas(lambda pdf: segment(pdf.drop(columns="_all")), schema)


# ---------------------------------------------------------------------------
# Periodogram
# ---------------------------------------------------------------------------

PERIODOGRAM_FIELDS = "series string, k int, frequency double, period_days double, power double"


def _spectrum(pdf: pd.DataFrame, keys: Sequence[str]) -> pd.DataFrame:
    columns = [*keys, "series", "k", "frequency", "period_days", "power"]
    pdf = pdf.sort_values("date", kind="mergesort")
    x = pdf["v"].to_numpy(dtype=float)
    n = len(x)
    k = np.arange(1, n // 2 + 1)
    if n == 0 or len(k) == 0:
        return pd.DataFrame(columns=columns)
    spectrum = np.fft.fft(x - x.mean())
    power = np.abs(spectrum[k]) ** 2 / n
    out = pd.DataFrame({"k": k.astype("int32"), "frequency": k / n, "period_days": n / k, "power": power})
    for name in [*keys, "series"]:
        out[name] = pdf[name].iloc[0]
    return out[columns]


def periodogram(daily: DataFrame, values: Sequence[str] = ("cac", "roas"), keys: Sequence[str] = ()) -> DataFrame:
    """Power of each frequency k/n (k = 1 .. n/2) of each mean-removed daily series,
    with null days removed, per key of ``keys``.  One series per call of a
    vectorised FFT; a series is one key's days, bounded by the calendar span."""
    keys = list(keys)
    long = daily.select(
        *keys,
        "date",
        F.explode(
            F.array(*[F.struct(F.lit(v).alias("series"), F.col(v).cast("double").alias("v")) for v in values])
        ).alias("p"),
    ).select(*keys, "date", "p.series", "p.v")
    long = long.where(F.col("v").isNotNull())
    key_schema = "".join(f"{k} {daily.schema[k].dataType.simpleString()}, " for k in keys)
    return long.groupBy(*keys, "series").applyInPandas(
        lambda pdf: _spectrum(pdf, keys), f"{key_schema}{PERIODOGRAM_FIELDS}"
    )
