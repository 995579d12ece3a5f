"""Feature, split, evaluation and scoring-request reports over a warehouse folder.

The evaluation reports use a stand-in predictor (the mean train label), so that the
metric machinery is checked independently of any model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from adlens.operators import drift, evaluation, features, quality, scoring
from adlens.schema import DATA_COLUMNS, DIMENSIONS, SERVING_CATEGORICALS
from adlens.sources import tables

GUARD_MAX_TEST_ROWS = 50


def training_set(spark: SparkSession, base_dir: str, dropped: Observation | None = None) -> DataFrame:
    """Serving model rows.  Pass an ``Observation`` to read from it, once the result is
    computed, how many rows were dropped for missing features."""
    return features.training_set(tables.facts(spark, base_dir), observation=dropped)


def calendar_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.with_calendar(quality.clean_dataset(tables.facts(spark, base_dir)))


def category_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.label_codes(features.training_set(tables.facts(spark, base_dir)), SERVING_CATEGORICALS)


def one_hot_features(spark: SparkSession, base_dir: str) -> DataFrame:
    clean = quality.clean_dataset(tables.facts(spark, base_dir)).select(*DATA_COLUMNS)
    return features.one_hot_positions(clean, DIMENSIONS).select(*DATA_COLUMNS, "size", "hot")


def _ranked(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.chronological_positions(features.training_set(tables.facts(spark, base_dir)))


def chronological_position(spark: SparkSession, base_dir: str) -> DataFrame:
    return _ranked(spark, base_dir)


def random_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.random_split(features.training_set(tables.facts(spark, base_dir)), 0.1, seed=42)


def time_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.time_split(_ranked(spark, base_dir), 0.8)


def guarded_time_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.time_split(_ranked(spark, base_dir), 0.8, max_test_rows=GUARD_MAX_TEST_ROWS)


def time_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.time_folds(_ranked(spark, base_dir), 5)


def _stand_in(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluation.mean_predictor(time_split(spark, base_dir), "roas")


def regression_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluation.regression_metrics(_stand_in(spark, base_dir))


def residuals(spark: SparkSession, base_dir: str) -> DataFrame:
    test = _stand_in(spark, base_dir).where(F.col("split") == "test")
    return evaluation.residual_table(test)


def residual_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluation.histogram(residuals(spark, base_dir), "residual", 30)


def validate_score_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return scoring.validate_requests(tables.score_payloads(spark, base_dir))


def scoring_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distance between the serving model's training rows and the valid items sent to it."""
    items = validate_score_requests(spark, base_dir).where("valid")
    return drift.scoring_drift(features.training_set(tables.facts(spark, base_dir)), items)


def encode_for_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    codes = features.label_codes(features.training_set(tables.facts(spark, base_dir)), SERVING_CATEGORICALS)
    return scoring.encode_valid_items(validate_score_requests(spark, base_dir), codes)


def ensure_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    return scoring.numeric_fields(tables.score_payloads(spark, base_dir))


# ---------------------------------------------------------------------------
# The same results in plain SQL (DuckDB dialect).
# ---------------------------------------------------------------------------

TRAINING_SET_SQL = """
SELECT date, platform, account, country, device, spend::DOUBLE AS spend, impressions::DOUBLE AS impressions,
  conversions, (conversions * 100 / spend)::DOUBLE AS roas
FROM spend_facts
WHERE date >= (SELECT MAX(date) FROM spend_facts) - 90 AND spend > 0 AND conversions IS NOT NULL AND conversions > 0
  AND platform IS NOT NULL AND account IS NOT NULL AND country IS NOT NULL AND device IS NOT NULL
  AND spend IS NOT NULL AND impressions IS NOT NULL
"""

CHRONOLOGICAL_POSITION_SQL = f"""
SELECT ROW_NUMBER() OVER (ORDER BY date, platform, account, country, device, spend, impressions, conversions) - 1
    AS position, *
FROM ({TRAINING_SET_SQL}) t
"""

TIME_SPLIT_SQL = f"""
SELECT *, CASE WHEN position < FLOOR(0.8 * COUNT(*) OVER ()) THEN 'train' ELSE 'test' END AS split
FROM ({CHRONOLOGICAL_POSITION_SQL}) r
"""

GUARDED_TIME_SPLIT_SQL = f"""
SELECT *, CASE WHEN position < LEAST(GREATEST(FLOOR(0.8 * COUNT(*) OVER ()), COUNT(*) OVER () - 50),
                                     COUNT(*) OVER () - 1) THEN 'train' ELSE 'test' END AS split
FROM ({CHRONOLOGICAL_POSITION_SQL}) r
"""

TIME_FOLDS_SQL = f"""
WITH r AS ({CHRONOLOGICAL_POSITION_SQL}),
n AS (SELECT COUNT(*) AS n, COUNT(*) // 6 AS s FROM r),
f AS (SELECT CAST(i AS INTEGER) AS fold, n - (5 - i + 1) * s AS test_start, n - (5 - i) * s AS test_end, s AS test_rows
      FROM n, range(1, 6) t(i) WHERE s > 0)
SELECT fold, test_start AS train_rows, test_start, test_end, test_rows,
  (SELECT date FROM r WHERE position = f.test_start - 1) AS last_train_date,
  (SELECT date FROM r WHERE position = f.test_start) AS first_test_date
FROM f
"""

CATEGORY_CODES_SQL = f"""
WITH t AS ({TRAINING_SET_SQL}),
l AS (
  SELECT DISTINCT 'platform' AS column_name, platform AS label FROM t
  UNION SELECT DISTINCT 'account', account FROM t
  UNION SELECT DISTINCT 'country', country FROM t
  UNION SELECT DISTINCT 'device', device FROM t
)
SELECT column_name, label, CAST(ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY label) - 1 AS INTEGER) AS code
FROM l
"""


def _clean_sql() -> str:
    from adlens.plans.profiling import CLEAN_DATASET_SQL

    return CLEAN_DATASET_SQL


CALENDAR_FEATURES_SQL = f"""
SELECT *, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
  CAST(isodow(date) - 1 AS INTEGER) AS dow
FROM ({_clean_sql()}) c
"""

ONE_HOT_FEATURES_SQL = f"""
WITH c AS ({_clean_sql()}),
l AS (
  SELECT 0 AS blk, 'platform' AS column_name, platform AS label FROM c
  UNION SELECT 1, 'account', account FROM c UNION SELECT 2, 'campaign', campaign FROM c
  UNION SELECT 3, 'country', country FROM c UNION SELECT 4, 'device', device FROM c
),
codes AS (SELECT blk, column_name, label, ROW_NUMBER() OVER (PARTITION BY blk ORDER BY label) - 1 AS code FROM l),
sizes AS (SELECT blk, COUNT(*) AS n FROM codes GROUP BY blk),
offs AS (SELECT blk, COALESCE(SUM(n) OVER (ORDER BY blk ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off,
                SUM(n) OVER () AS size FROM sizes),
pos AS (SELECT codes.column_name, codes.label, CAST(code + off AS INTEGER) AS p, CAST(size AS INTEGER) AS size
        FROM codes JOIN offs USING (blk))
SELECT c.date, c.platform, c.account, c.campaign, c.country, c.device, c.spend, c.clicks, c.impressions,
  c.conversions, p1.size,
  list_sort([p1.p, p2.p, p3.p, p4.p, p5.p]) AS hot
FROM c
JOIN pos p1 ON p1.column_name = 'platform' AND p1.label = c.platform
JOIN pos p2 ON p2.column_name = 'account' AND p2.label = c.account
JOIN pos p3 ON p3.column_name = 'campaign' AND p3.label = c.campaign
JOIN pos p4 ON p4.column_name = 'country' AND p4.label = c.country
JOIN pos p5 ON p5.column_name = 'device' AND p5.label = c.device
"""

_STAND_IN = f"""
WITH s AS ({TIME_SPLIT_SQL}),
m AS (SELECT AVG(roas) AS predicted FROM s WHERE split = 'train'),
p AS (SELECT s.*, roas AS actual, m.predicted FROM s, m)
"""

REGRESSION_METRICS_SQL = (
    _STAND_IN
    + """
SELECT split, COUNT(*) AS n, SQRT(AVG((actual - predicted) ^ 2)) AS rmse, AVG(ABS(actual - predicted)) AS mae,
  CASE WHEN COUNT(*) >= 2 AND VAR_POP(actual) * COUNT(*) > 1e-12
       THEN 1 - SUM((actual - predicted) ^ 2) / (VAR_POP(actual) * COUNT(*)) END AS r2,
  100 * AVG(CASE WHEN ABS(actual) >= 1e-12 THEN ABS(actual - predicted) / ABS(actual) END) AS mape_pct
FROM p GROUP BY split
"""
)

RESIDUALS_SQL = (
    _STAND_IN
    + """
SELECT position, date, actual, predicted, actual - predicted AS residual FROM p WHERE split = 'test'
"""
)

RESIDUAL_HISTOGRAM_SQL = (
    "WITH r AS ("
    + RESIDUALS_SQL
    + """),
b0 AS (SELECT MIN(residual) AS lo0, MAX(residual) AS hi0 FROM r),
b AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM b0),
c AS (SELECT LEAST(CAST(FLOOR((residual - lo) / ((hi - lo) / 30)) AS INTEGER), 29) AS bin, COUNT(*) AS n
      FROM r, b GROUP BY 1)
SELECT CAST(i AS INTEGER) AS bin, lo + i * (hi - lo) / 30 AS lower, lo + (i + 1) * (hi - lo) / 30 AS upper,
  COALESCE(c.n, 0) AS count
FROM range(30) t(i) CROSS JOIN b LEFT JOIN c ON c.bin = t.i
WHERE lo IS NOT NULL
"""
)
