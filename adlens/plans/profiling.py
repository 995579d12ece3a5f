"""KPI tables, cleaning and profiling reports over a warehouse folder.

Each function takes a SparkSession and the folder holding the tables.  The ``*_SQL``
constants state the same results in plain SQL (DuckDB dialect) over the tables as
views; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession

from adlens.operators import kpis, quality
from adlens.schema import DATA_COLUMNS, FACT_COLUMNS, MEASURES
from adlens.session import new_path
from adlens.sources import exports, tables


def row_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.with_row_kpis(tables.facts(spark, base_dir))


def funnel_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.with_funnel_ratios(tables.facts(spark, base_dir).select(*DATA_COLUMNS))


def daily_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.daily_kpis(tables.facts(spark, base_dir))


def daily_kpis_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.daily_kpis(tables.facts(spark, base_dir), by=["campaign"])


def segment_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.segment_kpis(tables.facts(spark, base_dir))


def monthly_kpi_cube(spark: SparkSession, base_dir: str, table: str = "monthly_kpi_cube") -> DataFrame:
    """The monthly KPI table that dashboards read, saved as the catalog table ``table``.

    Every run writes its rows to a new folder and then points the table at it, so a rerun
    replaces them and readers never see two copies or half a table.
    """
    path = new_path(spark, "tables/monthly_kpi_cube")
    kpis.monthly_cube(tables.facts(spark, base_dir)).write.parquet(path)
    saved = spark.read.parquet(path)
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in saved.schema)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    spark.catalog.refreshTable(table)
    return saved


def clean_export_files(
    spark: SparkSession, base_dir: str, distinct: Observation | None = None, complete: Observation | None = None
) -> DataFrame:
    """Modelling-ready rows straight from the delivered export files.  The observations
    report the rows left without repeats and without incomplete records."""
    return quality.clean_export_records(exports.parse_exports(tables.export_files(spark, base_dir)), distinct, complete)


def trend_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.trend_table(kpis.daily_kpis(tables.facts(spark, base_dir)))


def clean_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.clean_dataset(tables.facts(spark, base_dir))


def dedupe_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.dedupe(tables.facts(spark, base_dir))


def duplicate_count(spark: SparkSession, base_dir: str) -> DataFrame:
    facts = quality.duplicate_count(tables.facts(spark, base_dir), tables.FACTS)
    lines = quality.duplicate_count(tables.raw_lines(spark, base_dir), tables.RAW_LINES)
    return facts.unionByName(lines)


def null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.null_counts(tables.facts(spark, base_dir))


def cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.cardinality(tables.facts(spark, base_dir))


def approx_cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.cardinality(tables.facts(spark, base_dir), approximate=True)


def summary_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.summary_stats(tables.facts(spark, base_dir))


def approx_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.approx_quartiles(tables.facts(spark, base_dir))


def table_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.table_shape(tables.facts(spark, base_dir))


def profile_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.profile_report(tables.facts(spark, base_dir))


def first_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.first_rows(tables.facts(spark, base_dir))


def standardize_features(spark: SparkSession, base_dir: str) -> DataFrame:
    clean = quality.clean_dataset(tables.facts(spark, base_dir)).select(*DATA_COLUMNS)
    return quality.standardize(clean)


# ---------------------------------------------------------------------------
# The same results in plain SQL (DuckDB dialect).
# ---------------------------------------------------------------------------

_TEXT = ["platform", "account", "campaign", "country", "device", "source_file_name"]
_TRIMMED = "regexp_replace({c}, '^[\\s\\x{{85}}\\p{{Z}}\\x{{FEFF}}]+|[\\s\\x{{85}}\\p{{Z}}\\x{{FEFF}}]+$', '', 'g')"

ROW_KPIS_SQL = """
SELECT *, CAST(conversions * 100 AS BIGINT) AS revenue,
  spend::DOUBLE / NULLIF(conversions, 0) AS cac,
  conversions * 100.0 / NULLIF(spend::DOUBLE, 0) AS roas
FROM spend_facts
"""

FUNNEL_RATIOS_SQL = """
SELECT date, platform, account, campaign, country, device, spend, clicks, impressions, conversions,
  clicks::DOUBLE / NULLIF(impressions, 0) AS ctr,
  spend::DOUBLE / NULLIF(clicks, 0) AS cpc,
  conversions::DOUBLE / NULLIF(clicks, 0) AS cvr,
  spend::DOUBLE / NULLIF(impressions / 1000.0, 0) AS cpm
FROM spend_facts
"""

_DAILY = """
SELECT {by} date, CAST(COALESCE(SUM(spend), 0) AS DECIMAL(38,9)) AS spend,
  CAST(COALESCE(SUM(conversions), 0) AS BIGINT) AS conversions,
  CAST(COALESCE(SUM(conversions), 0) * 100 AS BIGINT) AS revenue,
  COALESCE(SUM(spend), 0)::DOUBLE / NULLIF(COALESCE(SUM(conversions), 0), 0) AS cac,
  COALESCE(SUM(conversions), 0) * 100.0 / NULLIF(COALESCE(SUM(spend), 0)::DOUBLE, 0) AS roas
FROM spend_facts WHERE date IS NOT NULL GROUP BY {by} date
"""

DAILY_KPIS_SQL = _DAILY.format(by="")
DAILY_KPIS_BY_SEGMENT_SQL = _DAILY.format(by="campaign,")

TREND_TABLE_SQL = (
    "WITH d AS (" + DAILY_KPIS_SQL + ")"
    + " SELECT date, 'cac' AS metric, cac AS value FROM d"
    + " UNION ALL SELECT date, 'roas', roas FROM d"
    + " UNION ALL SELECT date, 'spend', spend::DOUBLE FROM d"
    + " UNION ALL SELECT date, 'conversions', conversions::DOUBLE FROM d"
)

SEGMENT_KPIS_SQL = """
WITH s AS (
  SELECT platform, country, device,
    CAST(COALESCE(SUM(spend), 0) AS DECIMAL(38,9)) AS spend,
    CAST(COALESCE(SUM(clicks), 0) AS BIGINT) AS clicks,
    CAST(COALESCE(SUM(impressions), 0) AS BIGINT) AS impressions,
    CAST(COALESCE(SUM(conversions), 0) AS BIGINT) AS conversions
  FROM spend_facts GROUP BY platform, country, device
)
SELECT platform, country, device, spend, clicks, impressions, conversions,
  CAST(conversions * 100 AS BIGINT) AS revenue,
  spend::DOUBLE / NULLIF(conversions, 0) AS cac,
  conversions * 100.0 / NULLIF(spend::DOUBLE, 0) AS roas,
  clicks::DOUBLE / NULLIF(impressions, 0) AS ctr,
  spend::DOUBLE / NULLIF(clicks, 0) AS cpc,
  conversions::DOUBLE / NULLIF(clicks, 0) AS cvr,
  spend::DOUBLE / NULLIF(impressions / 1000.0, 0) AS cpm
FROM s
"""

CLEAN_DATASET_SQL = """
WITH d AS (SELECT DISTINCT date, platform, account, campaign, country, device, spend, clicks, impressions, conversions
           FROM spend_facts),
c AS (
  SELECT date, platform,
    CASE WHEN account IS NULL OR {acc} = '' THEN 'unknown' ELSE account END AS account,
    campaign,
    CASE WHEN country IS NULL OR {cty} = '' THEN 'unknown' ELSE country END AS country,
    CASE WHEN device IS NULL OR {dev} = '' THEN 'unknown' ELSE device END AS device,
    spend, COALESCE(clicks, 0) AS clicks, COALESCE(impressions, 0) AS impressions, conversions
  FROM d
  WHERE date IS NOT NULL AND platform IS NOT NULL AND {plat} <> '' AND campaign IS NOT NULL AND {camp} <> ''
    AND spend IS NOT NULL AND conversions IS NOT NULL
)
SELECT *, CAST(conversions * 100 AS BIGINT) AS revenue, spend::DOUBLE / conversions AS cac,
  conversions * 100.0 / spend::DOUBLE AS roas
FROM c WHERE conversions > 0 AND spend > 0
""".format(
    acc=_TRIMMED.format(c="account"),
    cty=_TRIMMED.format(c="country"),
    dev=_TRIMMED.format(c="device"),
    plat=_TRIMMED.format(c="platform"),
    camp=_TRIMMED.format(c="campaign"),
)

DEDUPE_ROWS_SQL = "SELECT DISTINCT * FROM spend_facts"

DUPLICATE_COUNT_SQL = """
SELECT 'spend_facts' AS table_name, (SELECT COUNT(*) FROM spend_facts) AS rows,
  (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM spend_facts)) AS distinct_rows,
  (SELECT COUNT(*) FROM spend_facts) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM spend_facts)) AS duplicate_rows
UNION ALL
SELECT 'spend_csv', (SELECT COUNT(*) FROM spend_csv),
  (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM spend_csv)),
  (SELECT COUNT(*) FROM spend_csv) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM spend_csv))
"""

NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    + (
        f"COUNT(*) FILTER (WHERE {c} IS NOT NULL AND {_TRIMMED.format(c=c)} = '')"
        if c in _TEXT
        else "CAST(0 AS BIGINT)"
    )
    + " AS blank_count FROM spend_facts"
    for c in FACT_COLUMNS
)

CARDINALITY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT(DISTINCT {c}) AS distinct_count FROM spend_facts" for c in _TEXT
)

_SPARK_TYPES = {
    "date": "date",
    "spend": "decimal(38,9)",
    "clicks": "bigint",
    "impressions": "bigint",
    "conversions": "bigint",
    "load_date": "timestamp",
}

TABLE_SHAPE_SQL = "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS position, '{c}' AS column_name, '{_SPARK_TYPES.get(c, 'string')}' AS data_type, "
    "(SELECT COUNT(*) FROM spend_facts) AS row_count, 12 AS column_count"
    for i, c in enumerate(FACT_COLUMNS)
)

SUMMARY_STATS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT({c}) AS count, AVG({c}::DOUBLE) AS mean, STDDEV_SAMP({c}::DOUBLE) AS std, "
    f"MIN({c})::DOUBLE AS min, QUANTILE_CONT({c}::DOUBLE, 0.25) AS q25, QUANTILE_CONT({c}::DOUBLE, 0.5) AS q50, "
    f"QUANTILE_CONT({c}::DOUBLE, 0.75) AS q75, MAX({c})::DOUBLE AS max FROM spend_facts"
    for c in MEASURES
)

FIRST_ROWS_SQL = """
SELECT * FROM spend_facts
ORDER BY date ASC NULLS LAST, platform ASC NULLS FIRST, account ASC NULLS FIRST, campaign ASC NULLS FIRST,
  country ASC NULLS FIRST, device ASC NULLS FIRST, spend ASC NULLS FIRST, clicks ASC NULLS FIRST,
  impressions ASC NULLS FIRST, conversions ASC NULLS FIRST, load_date ASC NULLS FIRST,
  source_file_name ASC NULLS FIRST
LIMIT 5
"""

PROFILE_REPORT_SQL = (
    "WITH n AS (" + NULL_COUNTS_SQL + "),\n"
    + "d AS ("
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, COUNT(DISTINCT {c}) AS distinct_count FROM spend_facts" for c in FACT_COLUMNS
    )
    + "),\n"
    + "t AS (" + TABLE_SHAPE_SQL + ")\n"
    + "SELECT t.column_name, t.data_type, n.null_count, d.distinct_count, t.row_count,\n"
    + "  t.row_count - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM spend_facts)) AS duplicate_rows\n"
    + "FROM t JOIN n USING (column_name) JOIN d USING (column_name)"
)

STANDARDIZE_FEATURES_SQL = (
    "WITH c AS (" + CLEAN_DATASET_SQL + "),\n"
    + "s AS (SELECT "
    + ", ".join(f"AVG({c}::DOUBLE) AS m_{c}, STDDEV_POP({c}::DOUBLE) AS s_{c}" for c in MEASURES)
    + " FROM c)\n"
    + "SELECT date, platform, account, campaign, country, device, spend, clicks, impressions, conversions, "
    + ", ".join(f"CASE WHEN s_{c} = 0 THEN 0.0 ELSE ({c}::DOUBLE - m_{c}) / s_{c} END AS z_{c}" for c in MEASURES)
    + " FROM c, s"
)

MONTHLY_KPI_CUBE_SQL = """
SELECT month, CONCAT_WS(',', CASE WHEN GROUPING(platform) = 0 THEN 'platform' END,
    CASE WHEN GROUPING(country) = 0 THEN 'country' END, CASE WHEN GROUPING(device) = 0 THEN 'device' END) AS grouped_by,
  platform, country, device, CAST(COALESCE(SUM(spend), 0) AS DECIMAL(38,9)) AS spend,
  COALESCE(SUM(clicks), 0)::BIGINT AS clicks, COALESCE(SUM(impressions), 0)::BIGINT AS impressions,
  COALESCE(SUM(conversions), 0)::BIGINT AS conversions, COALESCE(SUM(conversions), 0)::BIGINT * 100 AS revenue,
  COALESCE(SUM(spend), 0)::DOUBLE / NULLIF(SUM(conversions), 0) AS cac,
  COALESCE(SUM(conversions), 0) * 100.0 / NULLIF(SUM(spend)::DOUBLE, 0) AS roas,
  COALESCE(SUM(clicks), 0)::DOUBLE / NULLIF(SUM(impressions), 0) AS ctr,
  COALESCE(SUM(spend), 0)::DOUBLE / NULLIF(SUM(clicks), 0) AS cpc,
  COALESCE(SUM(conversions), 0)::DOUBLE / NULLIF(SUM(clicks), 0) AS cvr,
  COALESCE(SUM(spend), 0)::DOUBLE / NULLIF(SUM(impressions) / 1000.0, 0) AS cpm
FROM (SELECT DATE_TRUNC('month', date)::DATE AS month, * FROM spend_facts WHERE date IS NOT NULL) f
GROUP BY month, CUBE (platform, country, device)
"""
