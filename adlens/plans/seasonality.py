"""Seasonality, changepoint and cycle reports of daily CAC and ROAS over a warehouse
folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators import kpis, timeseries
from adlens.sources import tables


def seasonal_decompose(spark: SparkSession, base_dir: str) -> DataFrame:
    return timeseries.decompose(kpis.daily_kpis(tables.facts(spark, base_dir)), "cac")


def seasonal_decompose_by_campaign(spark: SparkSession, base_dir: str) -> DataFrame:
    daily = kpis.daily_kpis(tables.facts(spark, base_dir), by=["campaign"])
    return timeseries.decompose(daily, "cac", keys=["campaign"])


def calendar_phase_decompose(spark: SparkSession, base_dir: str) -> DataFrame:
    return timeseries.decompose(kpis.daily_kpis(tables.facts(spark, base_dir)), "cac", phase="calendar")


def changepoints(spark: SparkSession, base_dir: str) -> DataFrame:
    return timeseries.changepoints(kpis.daily_kpis(tables.facts(spark, base_dir)), "cac")


def changepoints_by_campaign(spark: SparkSession, base_dir: str) -> DataFrame:
    daily = kpis.daily_kpis(tables.facts(spark, base_dir), by=["campaign"])
    return timeseries.changepoints(daily, "cac", keys=["campaign"])


def changepoints_roas_by_campaign(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean shifts of daily ROAS per campaign: the efficiency side of the CAC search."""
    daily = kpis.daily_kpis(tables.facts(spark, base_dir), by=["campaign"])
    return timeseries.changepoints(daily, "roas", keys=["campaign"])


def periodogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return timeseries.periodogram(kpis.daily_kpis(tables.facts(spark, base_dir)), ["cac", "roas"])


def periodogram_by_campaign(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cycle strength of daily CAC and ROAS for every campaign at once."""
    daily = kpis.daily_kpis(tables.facts(spark, base_dir), by=["campaign"])
    return timeseries.periodogram(daily, ["cac", "roas"], keys=["campaign"])


# ---------------------------------------------------------------------------
# The same results in plain SQL (DuckDB dialect).
# ---------------------------------------------------------------------------

_DAILY = """
SELECT {key} date,
  COALESCE(SUM(spend), 0)::DOUBLE / NULLIF(COALESCE(SUM(conversions), 0), 0) AS cac,
  COALESCE(SUM(conversions), 0) * 100.0 / NULLIF(COALESCE(SUM(spend), 0)::DOUBLE, 0) AS roas
FROM spend_facts WHERE date IS NOT NULL GROUP BY {key} date
"""

_POSITIONAL = """
WITH d AS ({daily}),
s AS (
  SELECT {key} date, cac, CAST(ROW_NUMBER() OVER w - 1 AS INTEGER) AS position,
    COUNT(*) OVER p AS n, MIN(cac) OVER p AS lo,
    CASE WHEN COUNT(*) OVER f = 7 THEN AVG(cac) OVER f END AS t
  FROM d WHERE cac IS NOT NULL
  WINDOW w AS (PARTITION BY {part} ORDER BY date), p AS (PARTITION BY {part}),
         f AS (PARTITION BY {part} ORDER BY date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
),
g AS (SELECT *, CASE WHEN n >= 14 AND lo > 0 THEN t END AS trend FROM s),
ph AS (SELECT {key} position % 7 AS phase, AVG(cac / trend) AS sp FROM g GROUP BY {key} position % 7),
pm AS (SELECT {key} AVG(sp) AS m FROM ph GROUP BY {group_all})
SELECT {gkey} g.date, g.position, g.cac, g.trend,
  CASE WHEN g.n >= 14 AND g.lo > 0 THEN ph.sp / pm.m END AS seasonal,
  CASE WHEN g.trend IS NOT NULL THEN g.cac / (g.trend * (ph.sp / pm.m)) END AS residual
FROM g JOIN ph ON g.position % 7 = ph.phase {join_ph} JOIN pm ON TRUE {join_pm}
"""

SEASONAL_DECOMPOSE_SQL = _POSITIONAL.format(
    daily=_DAILY.format(key=""), key="", part="1", group_all="()", gkey="", join_ph="", join_pm=""
).replace("SELECT  AVG(sp) AS m FROM ph GROUP BY ()", "SELECT AVG(sp) AS m FROM ph")

SEASONAL_DECOMPOSE_BY_CAMPAIGN_SQL = _POSITIONAL.format(
    daily=_DAILY.format(key="campaign,"),
    key="campaign,",
    part="campaign",
    group_all="campaign",
    gkey="g.campaign,",
    join_ph="AND g.campaign IS NOT DISTINCT FROM ph.campaign",
    join_pm="AND g.campaign IS NOT DISTINCT FROM pm.campaign",
)

CALENDAR_PHASE_DECOMPOSE_SQL = (
    """
WITH d AS ("""
    + _DAILY.format(key="")
    + """),
s AS (
  SELECT date, cac, isodow(date) - 1 AS weekday,
    COUNT(*) OVER () AS n, MIN(cac) OVER () AS lo,
    CASE WHEN COUNT(*) OVER f = 7 THEN AVG(cac) OVER f END AS t
  FROM d WHERE cac IS NOT NULL
  WINDOW f AS (ORDER BY date RANGE BETWEEN INTERVAL 3 DAY PRECEDING AND INTERVAL 3 DAY FOLLOWING)
),
g AS (SELECT *, CASE WHEN n >= 14 AND lo > 0 THEN t END AS trend FROM s),
ph AS (SELECT weekday, AVG(cac / trend) AS sp FROM g GROUP BY weekday),
pm AS (SELECT AVG(sp) AS m FROM ph)
SELECT g.date, g.weekday, g.cac, g.trend,
  CASE WHEN g.n >= 14 AND g.lo > 0 THEN ph.sp / pm.m END AS seasonal,
  CASE WHEN g.trend IS NOT NULL THEN g.cac / (g.trend * (ph.sp / pm.m)) END AS residual
FROM g JOIN ph USING (weekday) CROSS JOIN pm
"""
)

_PERIODOGRAM = """
WITH d AS ({daily}),
l AS (
  SELECT {key} 'cac' AS series, date, cac AS v FROM d WHERE cac IS NOT NULL
  UNION ALL SELECT {key} 'roas', date, roas FROM d WHERE roas IS NOT NULL
),
x AS (
  SELECT {key} series, ROW_NUMBER() OVER (PARTITION BY {key} series ORDER BY date) - 1 AS t,
    v - AVG(v) OVER (PARTITION BY {key} series) AS v, COUNT(*) OVER (PARTITION BY {key} series) AS n
  FROM l
),
k AS (SELECT {key} series, n, UNNEST(range(1, n // 2 + 1)) AS k FROM (SELECT DISTINCT {key} series, n FROM x))
SELECT {kkey} k.series, CAST(k.k AS INTEGER) AS k, k.k / k.n AS frequency, k.n / k.k AS period_days,
  (POWER(SUM(x.v * COS(2 * PI() * k.k * x.t / k.n)), 2) + POWER(SUM(x.v * SIN(2 * PI() * k.k * x.t / k.n)), 2)) / k.n
    AS power
FROM k JOIN x ON k.series = x.series {join}
GROUP BY {kkey} k.series, k.k, k.n
"""

PERIODOGRAM_SQL = _PERIODOGRAM.format(daily=_DAILY.format(key=""), key="", kkey="", join="")

PERIODOGRAM_BY_CAMPAIGN_SQL = _PERIODOGRAM.format(
    daily=_DAILY.format(key="campaign,"),
    key="campaign,",
    kkey="k.campaign,",
    join="AND k.campaign IS NOT DISTINCT FROM x.campaign",
)
