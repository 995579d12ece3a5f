"""Period comparison reports over a warehouse folder.

Each function takes a SparkSession and the folder that holds the tables and returns a
lazy DataFrame.  The ``*_SQL`` constants state the same results in plain SQL over the
tables as views; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators import kpis, periods, significance
from adlens.sources import tables


def compare_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """May against June 2025 in one wide row with percentage changes."""
    return periods.compare_periods(tables.facts(spark, base_dir), *periods.DEFAULT_PERIODS)


def period_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """May against June 2025 in long form, unrounded, all metrics."""
    return periods.period_metrics(tables.facts(spark, base_dir), *periods.DEFAULT_PERIODS, metrics="all")


def month_over_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """June 2025 against May 2025, as the saved monthly report does."""
    return periods.month_over_month(tables.facts(spark, base_dir), "2025-06")


def month_over_month_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monthly report per platform."""
    return periods.month_over_month(tables.facts(spark, base_dir), "2025-06", by=["platform"])


def period_metrics_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """May against June 2025 in long form per platform, unrounded, all metrics."""
    return periods.period_metrics(
        tables.facts(spark, base_dir), *periods.DEFAULT_PERIODS, metrics="all", by=["platform"]
    )


def roas_change_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which segments moved overall ROAS from May to June 2025: by budget or by return."""
    return periods.roas_change_drivers(tables.facts(spark, base_dir))


def significant_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Campaigns whose daily ROAS really changed from May to June 2025."""
    return significance.significant_changes(tables.facts(spark, base_dir))


def compare_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """May against June 2025 per platform, country and device."""
    return periods.compare_periods(
        tables.facts(spark, base_dir), *periods.DEFAULT_PERIODS, by=["platform", "country", "device"]
    )


def validate_period_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return periods.validate_period_pairs(tables.period_pairs(spark, base_dir))


def compare_many(spark: SparkSession, base_dir: str) -> DataFrame:
    return periods.compare_many(tables.period_pairs(spark, base_dir), tables.facts(spark, base_dir))


def period_metrics_many(spark: SparkSession, base_dir: str) -> DataFrame:
    return periods.period_metrics_many(tables.period_pairs(spark, base_dir), tables.facts(spark, base_dir))


def comparison_json(spark: SparkSession, base_dir: str) -> DataFrame:
    return periods.comparison_json(tables.period_pairs(spark, base_dir), tables.facts(spark, base_dir))


def available_months(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.available_months(tables.facts(spark, base_dir))


# ---------------------------------------------------------------------------
# The same results in plain SQL (DuckDB dialect), over the tables as views.
# ---------------------------------------------------------------------------

_WIDE_SELECT = """
SELECT {by_out}
  CAST(s2 AS DECIMAL(38,9)) AS spend_{s}, CAST(s1 AS DECIMAL(38,9)) AS spend_{f},
  CAST(c2 AS BIGINT) AS conv_{s}, CAST(c1 AS BIGINT) AS conv_{f},
  CAST(c2 * 100 AS BIGINT) AS revenue_{s}, CAST(c1 * 100 AS BIGINT) AS revenue_{f},
  ROUND(CAST(s2::DOUBLE / NULLIF(c2, 0) AS DECIMAL(38,12)), 2)::DOUBLE AS CAC_{s},
  ROUND(CAST(s1::DOUBLE / NULLIF(c1, 0) AS DECIMAL(38,12)), 2)::DOUBLE AS CAC_{f},
  ROUND(CAST(c2 * 100.0 / NULLIF(s2::DOUBLE, 0) AS DECIMAL(38,12)), 2)::DOUBLE AS ROAS_{s},
  ROUND(CAST(c1 * 100.0 / NULLIF(s1::DOUBLE, 0) AS DECIMAL(38,12)), 2)::DOUBLE AS ROAS_{f},
  ROUND(CAST((s2::DOUBLE - s1::DOUBLE) / NULLIF(s1::DOUBLE, 0) * 100 AS DECIMAL(38,12)), 2)::DOUBLE AS spend_delta_pct,
  ROUND(CAST((c2 - c1)::DOUBLE / NULLIF(c1, 0) * 100 AS DECIMAL(38,12)), 2)::DOUBLE AS conversions_delta_pct,
  ROUND(CAST((c2 - c1) * 100.0 / NULLIF(c1 * 100.0, 0) * 100 AS DECIMAL(38,12)), 2)::DOUBLE AS revenue_delta_pct,
  ROUND(CAST((s2::DOUBLE / NULLIF(c2, 0) - s1::DOUBLE / NULLIF(c1, 0)) / NULLIF(s1::DOUBLE / NULLIF(c1, 0), 0) * 100
        AS DECIMAL(38,12)), 2)::DOUBLE AS CAC_delta_pct,
  ROUND(CAST((c2 * 100.0 / NULLIF(s2::DOUBLE, 0) - c1 * 100.0 / NULLIF(s1::DOUBLE, 0))
        / NULLIF(c1 * 100.0 / NULLIF(s1::DOUBLE, 0), 0) * 100 AS DECIMAL(38,12)), 2)::DOUBLE AS ROAS_delta_pct
FROM (
  SELECT {by_in}
    COALESCE(SUM(CASE WHEN date BETWEEN DATE '{fs}' AND DATE '{fe}' THEN spend END), 0) AS s1,
    COALESCE(SUM(CASE WHEN date NOT BETWEEN DATE '{fs}' AND DATE '{fe}'
                       AND date BETWEEN DATE '{ss}' AND DATE '{se}' THEN spend END), 0) AS s2,
    COALESCE(SUM(CASE WHEN date BETWEEN DATE '{fs}' AND DATE '{fe}' THEN conversions END), 0) AS c1,
    COALESCE(SUM(CASE WHEN date NOT BETWEEN DATE '{fs}' AND DATE '{fe}'
                       AND date BETWEEN DATE '{ss}' AND DATE '{se}' THEN conversions END), 0) AS c2
  FROM spend_facts
  WHERE date BETWEEN DATE '{fs}' AND DATE '{fe}' OR date BETWEEN DATE '{ss}' AND DATE '{se}'
  {group}
) t
"""


def _wide_sql(fs, fe, ss, se, by=(), f="first", s="second") -> str:
    by_cols = ", ".join(by)
    return _WIDE_SELECT.format(
        by_out=f"{by_cols}," if by else "",
        by_in=f"{by_cols}," if by else "",
        group=f"GROUP BY {by_cols}" if by else "",
        fs=fs,
        fe=fe,
        ss=ss,
        se=se,
        f=f,
        s=s,
    )


COMPARE_PERIODS_SQL = _wide_sql("2025-05-01", "2025-05-31", "2025-06-01", "2025-06-30")

MONTH_OVER_MONTH_SQL = _wide_sql("2025-05-01", "2025-05-31", "2025-06-01", "2025-06-30", f="prev", s="last")

MONTH_OVER_MONTH_BY_SEGMENT_SQL = _wide_sql(
    "2025-05-01", "2025-05-31", "2025-06-01", "2025-06-30", by=["platform"], f="prev", s="last"
)

COMPARE_BY_SEGMENT_SQL = _wide_sql(
    "2025-05-01", "2025-05-31", "2025-06-01", "2025-06-30", by=["platform", "country", "device"]
)

PERIOD_METRICS_SQL = """
SELECT period, CAST(SUM(spend) AS DECIMAL(38,9)) AS spend, CAST(SUM(conversions) AS BIGINT) AS conversions,
  CAST(SUM(conversions) * 100 AS BIGINT) AS revenue,
  SUM(spend)::DOUBLE / NULLIF(SUM(conversions), 0) AS CAC,
  SUM(conversions) * 100.0 / NULLIF(SUM(spend)::DOUBLE, 0) AS ROAS
FROM (
  SELECT CASE WHEN date BETWEEN DATE '2025-05-01' AND DATE '2025-05-31' THEN 'first'
              WHEN date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30' THEN 'second' END AS period,
         spend, conversions
  FROM spend_facts
) t WHERE period IS NOT NULL GROUP BY period
"""

PERIOD_METRICS_BY_SEGMENT_SQL = """
SELECT platform, period, CAST(SUM(spend) AS DECIMAL(38,9)) AS spend, CAST(SUM(conversions) AS BIGINT) AS conversions,
  CAST(SUM(conversions) * 100 AS BIGINT) AS revenue,
  SUM(spend)::DOUBLE / NULLIF(SUM(conversions), 0) AS CAC,
  SUM(conversions) * 100.0 / NULLIF(SUM(spend)::DOUBLE, 0) AS ROAS
FROM (
  SELECT platform,
         CASE WHEN date BETWEEN DATE '2025-05-01' AND DATE '2025-05-31' THEN 'first'
              WHEN date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30' THEN 'second' END AS period,
         spend, conversions
  FROM spend_facts
) t WHERE period IS NOT NULL GROUP BY platform, period
"""

AVAILABLE_MONTHS_SQL = """
SELECT CAST(date_trunc('month', date) AS DATE) AS data_month, MIN(date) AS month_start, MAX(date) AS month_end,
  COUNT(*) AS record_count, COUNT(*) OVER () AS total_months
FROM spend_facts GROUP BY 1
"""

VALIDATE_PERIOD_PAIRS_SQL = """
WITH p AS (
  SELECT pair_id,
    CASE WHEN regexp_full_match(first_start, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN TRY_CAST(try_strptime(first_start, '%Y-%m-%d') AS DATE) END AS fs,
    CASE WHEN regexp_full_match(first_end, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN TRY_CAST(try_strptime(first_end, '%Y-%m-%d') AS DATE) END AS fe,
    CASE WHEN regexp_full_match(second_start, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN TRY_CAST(try_strptime(second_start, '%Y-%m-%d') AS DATE) END AS ss,
    CASE WHEN regexp_full_match(second_end, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN TRY_CAST(try_strptime(second_end, '%Y-%m-%d') AS DATE) END AS se
  FROM period_pairs
)
SELECT pair_id, fs AS first_start, fe AS first_end, ss AS second_start, se AS second_end,
  CASE WHEN fs IS NULL OR fe IS NULL OR ss IS NULL OR se IS NULL THEN 'invalid_date'
       WHEN fs > fe THEN 'first_start_after_end'
       WHEN ss > se THEN 'second_start_after_end' END AS error
FROM p
"""

COMPARE_MANY_SQL = """
WITH v AS (""" + VALIDATE_PERIOD_PAIRS_SQL + """),
sums AS (
  SELECT v.pair_id,
    COALESCE(SUM(CASE WHEN f.date BETWEEN v.first_start AND v.first_end THEN f.spend END), 0) AS s1,
    COALESCE(SUM(CASE WHEN NOT (f.date BETWEEN v.first_start AND v.first_end)
                       AND f.date BETWEEN v.second_start AND v.second_end THEN f.spend END), 0) AS s2,
    COALESCE(SUM(CASE WHEN f.date BETWEEN v.first_start AND v.first_end THEN f.conversions END), 0) AS c1,
    COALESCE(SUM(CASE WHEN NOT (f.date BETWEEN v.first_start AND v.first_end)
                       AND f.date BETWEEN v.second_start AND v.second_end THEN f.conversions END), 0) AS c2
  FROM v LEFT JOIN spend_facts f
    ON f.date BETWEEN v.first_start AND v.first_end OR f.date BETWEEN v.second_start AND v.second_end
  WHERE v.error IS NULL
  GROUP BY v.pair_id
)
SELECT v.pair_id,
  CAST(s2 AS DECIMAL(38,9)) AS spend_second, CAST(s1 AS DECIMAL(38,9)) AS spend_first,
  CAST(c2 AS BIGINT) AS conv_second, CAST(c1 AS BIGINT) AS conv_first,
  CAST(c2 * 100 AS BIGINT) AS revenue_second, CAST(c1 * 100 AS BIGINT) AS revenue_first,
  ROUND(CAST(s2::DOUBLE / NULLIF(c2, 0) AS DECIMAL(38,12)), 2)::DOUBLE AS CAC_second,
  ROUND(CAST(s1::DOUBLE / NULLIF(c1, 0) AS DECIMAL(38,12)), 2)::DOUBLE AS CAC_first,
  ROUND(CAST(c2 * 100.0 / NULLIF(s2::DOUBLE, 0) AS DECIMAL(38,12)), 2)::DOUBLE AS ROAS_second,
  ROUND(CAST(c1 * 100.0 / NULLIF(s1::DOUBLE, 0) AS DECIMAL(38,12)), 2)::DOUBLE AS ROAS_first,
  ROUND(CAST((s2::DOUBLE - s1::DOUBLE) / NULLIF(s1::DOUBLE, 0) * 100 AS DECIMAL(38,12)), 2)::DOUBLE AS spend_delta_pct,
  ROUND(CAST((c2 - c1)::DOUBLE / NULLIF(c1, 0) * 100 AS DECIMAL(38,12)), 2)::DOUBLE AS conversions_delta_pct,
  ROUND(CAST((c2 - c1) * 100.0 / NULLIF(c1 * 100.0, 0) * 100 AS DECIMAL(38,12)), 2)::DOUBLE AS revenue_delta_pct,
  ROUND(CAST((s2::DOUBLE / NULLIF(c2, 0) - s1::DOUBLE / NULLIF(c1, 0)) / NULLIF(s1::DOUBLE / NULLIF(c1, 0), 0) * 100
        AS DECIMAL(38,12)), 2)::DOUBLE AS CAC_delta_pct,
  ROUND(CAST((c2 * 100.0 / NULLIF(s2::DOUBLE, 0) - c1 * 100.0 / NULLIF(s1::DOUBLE, 0))
        / NULLIF(c1 * 100.0 / NULLIF(s1::DOUBLE, 0), 0) * 100 AS DECIMAL(38,12)), 2)::DOUBLE AS ROAS_delta_pct,
  v.error
FROM v LEFT JOIN sums USING (pair_id)
"""

PERIOD_METRICS_MANY_SQL = """
WITH v AS (""" + VALIDATE_PERIOD_PAIRS_SQL + """),
p AS (
  SELECT v.pair_id, v.first_start, v.first_end, v.second_start, v.second_end,
    CASE WHEN pp.metrics IS NULL OR lower(pp.metrics) = 'all'
         THEN ['spend', 'conversions', 'revenue', 'CAC', 'ROAS']
         ELSE list_transform(string_split(pp.metrics, ','), lambda x: regexp_replace(x, '^[\\s\\x{85}\\p{Z}\\x{FEFF}]+|[\\s\\x{85}\\p{Z}\\x{FEFF}]+$', '', 'g')) END AS wanted
  FROM v JOIN period_pairs pp USING (pair_id)
  WHERE v.error IS NULL OR v.error <> 'invalid_date'
),
lab AS (
  SELECT p.pair_id, p.wanted,
    CASE WHEN f.date BETWEEN p.first_start AND p.first_end THEN 'first' ELSE 'second' END AS period,
    f.spend, f.conversions
  FROM p JOIN spend_facts f
    ON f.date BETWEEN p.first_start AND p.first_end OR f.date BETWEEN p.second_start AND p.second_end
),
agg AS (
  SELECT pair_id, any_value(wanted) AS wanted, period, SUM(spend)::DOUBLE AS s, SUM(conversions)::DOUBLE AS c
  FROM lab GROUP BY pair_id, period
),
vals AS (
  SELECT pair_id, wanted, period, 'spend' AS metric, s AS value FROM agg
  UNION ALL SELECT pair_id, wanted, period, 'conversions', c FROM agg
  UNION ALL SELECT pair_id, wanted, period, 'revenue', c * 100 FROM agg
  UNION ALL SELECT pair_id, wanted, period, 'CAC', s / NULLIF(c, 0) FROM agg
  UNION ALL SELECT pair_id, wanted, period, 'ROAS', c * 100 / NULLIF(s, 0) FROM agg
)
SELECT pair_id, period, metric, value FROM vals WHERE list_contains(wanted, metric)
"""

ROAS_CHANGE_DRIVERS_SQL = """
WITH s AS (
  SELECT platform, country, device,
    COALESCE(SUM(spend) FILTER (date < DATE '2025-06-01'), 0)::DOUBLE AS s1,
    COALESCE(SUM(spend) FILTER (date >= DATE '2025-06-01'), 0)::DOUBLE AS s2,
    100.0 * COALESCE(SUM(conversions) FILTER (date < DATE '2025-06-01'), 0)::DOUBLE AS r1,
    100.0 * COALESCE(SUM(conversions) FILTER (date >= DATE '2025-06-01'), 0)::DOUBLE AS r2
  FROM spend_facts WHERE date BETWEEN DATE '2025-05-01' AND DATE '2025-06-30' GROUP BY ALL),
t AS (SELECT *, NULLIF(SUM(s1) OVER (), 0) AS t1, NULLIF(SUM(s2) OVER (), 0) AS t2, SUM(r1) OVER () AS a1 FROM s)
SELECT platform, country, device, s1 / t1 AS share_first, s2 / t2 AS share_second,
  r1 / NULLIF(s1, 0) AS roas_first, r2 / NULLIF(s2, 0) AS roas_second,
  CASE WHEN t1 IS NOT NULL AND t2 IS NOT NULL THEN
    ROUND(CASE WHEN s1 = 0 THEN 0 ELSE (s2 / t2 - s1 / t1) * (r1 / s1 - a1 / t1) END, 9) END AS shift_effect,
  CASE WHEN t1 IS NOT NULL AND t2 IS NOT NULL THEN
    ROUND(CASE WHEN s1 = 0 THEN r2 / t2 - r1 / t1 - s2 / t2 * a1 / t1 ELSE r2 / t2 - s2 / t2 * r1 / s1 END, 9) END AS own_effect
FROM t
"""
