"""Which series really changed between two periods, and which moved within their noise.

Every series gets a t-test of its daily values that allows for unequal variances.  Among
many series some look changed by chance alone, so the p-values are adjusted to keep the
share of false findings down.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from adlens.operators.joins import attach_row
from adlens.operators.kpis import daily_kpis
from adlens.operators.ordering import number_rows, running
from adlens.operators.periods import DEFAULT_PERIODS, in_either_range, period_label
from adlens.session import ensure_rdd_checkpoint_dir

#: Share of false findings that is accepted among the series called changed.
FALSE_FINDINGS = 0.05


def _beta_fraction(x: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Continued fraction of the incomplete beta function, for x below (a + 1) / (a + b + 2)."""
    tiny = 1e-300
    keep = lambda v: np.where(np.abs(v) < tiny, tiny, v)
    c, d = np.ones_like(x), 1 / keep(1 - (a + b) * x / (a + 1))
    value = d
    for m in range(1, 10_000):
        for term in (
            m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)),
            -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1)),
        ):
            d, c = 1 / keep(1 + term * d), keep(1 + term / c)
            value = value * d * c
        if np.all(np.abs(d * c - 1) < 1e-15):
            break
    return value


def two_sided_p(t: np.ndarray, freedom: np.ndarray) -> np.ndarray:
    """Probability of a value at least as far from 0 as ``t`` under Student's distribution."""
    t, freedom = np.asarray(t, float), np.asarray(freedom, float)
    a, b = freedom / 2, np.full_like(freedom, 0.5)
    x, rest = freedom / (freedom + t * t), t * t / (freedom + t * t)
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    with np.errstate(divide="ignore"):
        front = np.exp(log_gamma(a + b) - log_gamma(a) - log_gamma(b) + a * np.log(x) + b * np.log(rest))
    direct = x < (a + 1) / (a + b + 2)
    fraction = _beta_fraction(np.where(direct, x, rest), np.where(direct, a, b), np.where(direct, b, a))
    return np.where(direct, front * fraction / a, 1 - front * fraction / b)


@F.pandas_udf(DoubleType())
def _p_value(t: pd.Series, freedom: pd.Series) -> pd.Series:
    known = (t.notna() & freedom.notna()).to_numpy()
    out = np.full(len(t), np.nan)
    if known.any():
        out[known] = two_sided_p(t[known], freedom[known])
    return pd.Series(out).astype("Float64").mask(~known)


def adjust_p_values(tests: DataFrame, p: str = "p_value", name: str = "adjusted_p") -> DataFrame:
    """Adds ``name``: the smallest share of false findings at which a test counts as one,
    over all tests with a p-value; null for the others.

    Tests are ranked by a distributed sort, so there may be any number of them.
    """
    ensure_rdd_checkpoint_dir(tests.sparkSession)
    tests = tests.checkpoint()
    ranked = number_rows(tests.where(F.col(p).isNotNull()), [F.col(p).desc()], "_place")
    ranked = attach_row(ranked, ranked.agg(F.count(F.lit(1)).alias("_k")))
    scaled = ranked.withColumn("_scaled", F.col(p) * F.col("_k") / (F.col("_k") - F.col("_place")))
    adjusted = running(scaled, {name: ("min", "_scaled")}, "_place").select(*tests.columns, name)
    return adjusted.unionByName(tests.where(F.col(p).isNull()).withColumn(name, F.lit(None).cast("double")))


def significant_changes(
    facts: DataFrame,
    first_start=DEFAULT_PERIODS[0],
    first_end=DEFAULT_PERIODS[1],
    second_start=DEFAULT_PERIODS[2],
    second_end=DEFAULT_PERIODS[3],
    by: str = "campaign",
) -> DataFrame:
    """Per series of ``by``, whether the mean of its daily ROAS changed between two periods.

    Days without spend have no ROAS and are left out.  A series with fewer than two days
    in a period, or the same value on all days of each, can't be tested: its p-values and
    ``changed`` are null.  On overlap a day belongs to the first period.
    """
    bounds = (first_start, first_end, second_start, second_end)
    daily = daily_kpis(facts.where(in_either_range(*bounds)), by=[by]).where("roas is not null")
    daily = daily.select(by, "roas", period_label(*bounds).alias("_period"))
    value = {p: F.when(F.col("_period") == p, F.col("roas")) for p in ("first", "second")}
    sums = daily.groupBy(by).agg(
        *[F.count(v).alias(f"days_{p}") for p, v in value.items()],
        *[F.avg(v).alias(f"mean_roas_{p}") for p, v in value.items()],
        *[F.var_pop(v).alias(f"_v_{p}") for p, v in value.items()],
    )
    # Variance of each mean: the sample variance over the number of days.
    testable = (F.col("days_first") >= 2) & (F.col("days_second") >= 2) & (F.col("_v_first") + F.col("_v_second") > 0)
    e1, e2 = (F.when(testable, F.col(f"_v_{p}") / (F.col(f"days_{p}") - 1)) for p in value)
    t = (F.col("mean_roas_second") - F.col("mean_roas_first")) / F.sqrt(e1 + e2)
    # Shares of the variance, so that tiny ones don't vanish when squared.
    s1, s2 = e1 / (e1 + e2), e2 / (e1 + e2)
    freedom = F.when(testable, 1 / (s1 * s1 / (F.col("days_first") - 1) + s2 * s2 / (F.col("days_second") - 1)))
    columns = [by, "days_first", "days_second", "mean_roas_first", "mean_roas_second"]
    tests = sums.select(*columns, t.alias("_t"), freedom.alias("_f")).select(*columns, _p_value("_t", "_f").alias("p_value"))
    return adjust_p_values(tests).withColumn("changed", F.col("adjusted_p") <= FALSE_FINDINGS)
