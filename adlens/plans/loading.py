"""Raw export line reports and table status over a warehouse folder.

Each function takes a SparkSession and the folder holding the tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators import ingest, monthly
from adlens.session import new_path
from adlens.sources import exports, tables


def normalize_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.normalize_raw(tables.raw_lines(spark, base_dir))


def rejected_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.rejected_rows(tables.raw_lines(spark, base_dir))


def row_fingerprint(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.row_fingerprint(tables.raw_lines(spark, base_dir))


def raw_csv_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.raw_csv_profile(tables.raw_lines(spark, base_dir))


def infer_column_types(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.infer_column_types(tables.raw_lines(spark, base_dir))


def compact_fact_table(spark: SparkSession, base_dir: str, root: str | None = None, rows_per_file: int = 1_000_000) -> DataFrame:
    """Stores the fact table by month in few files under ``root`` (by default a new folder)
    and reports each month.  Run again with the same ``root``, it writes changed months only."""
    return monthly.compact(tables.facts(spark, base_dir), root or new_path(spark, "tables/monthly_facts"), rows_per_file)


def table_status(
    spark: SparkSession, base_dir: str, names: Sequence[str] = (tables.FACTS, "spend_archive")
) -> DataFrame:
    """Whether each named table can be read, and its row count."""
    parts = []
    for name in names:
        try:
            counted = tables.read_table(spark, base_dir, name).agg(F.count(F.lit(1)).alias("num_rows"))
            parts.append(counted.select(F.lit(name).alias("table_name"), F.lit(True).alias("exists"), "num_rows"))
        except AnalysisException:
            parts.append(
                spark.createDataFrame([(name, False, None)], "table_name string, exists boolean, num_rows bigint")
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def catalog_table_status(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """The same report for catalog tables ('db.name'): existence from the catalog,
    row counts by a scan of each existing table."""
    parts = []
    for name in names:
        if spark.catalog.tableExists(name):
            counted = spark.table(name).agg(F.count(F.lit(1)).alias("num_rows"))
            parts.append(counted.select(F.lit(name).alias("table_name"), F.lit(True).alias("exists"), "num_rows"))
        else:
            parts.append(
                spark.createDataFrame([(name, False, None)], "table_name string, exists boolean, num_rows bigint")
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# The same results in plain SQL (DuckDB dialect).
# ---------------------------------------------------------------------------

_WS = "'^[\\s\\x{85}\\p{Z}\\x{FEFF}]+|[\\s\\x{85}\\p{Z}\\x{FEFF}]+$'"
_NUMBER = "'^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _trim(c: str) -> str:
    return f"regexp_replace({c}, {_WS}, '', 'g')"


def _date(c: str) -> str:
    t = _trim(c)
    return (
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
        f"THEN TRY_CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END"
    )


def _count(c: str) -> str:
    d = f"regexp_extract(replace({c}, ',', ''), '^[\\s\\x{{85}}\\p{{Z}}\\x{{FEFF}}]*([+-]?[0-9]+)', 1)"
    return f"CASE WHEN {d} <> '' THEN TRY_CAST({d} AS BIGINT) END"


def _amount(c: str) -> str:
    t = _trim(c)
    eu = f"replace(replace({t}, '.', ''), ',', '.')"
    plain = f"replace({t}, ',', '')"
    cand = f"(CASE WHEN regexp_full_match({t}, '[0-9]{{1,3}}(\\.[0-9]{{3}})+,[0-9]+') THEN {eu} ELSE {plain} END)"
    return (
        f"CASE WHEN {c} IS NULL OR {c} = '' THEN NULL WHEN {cand} = '' THEN CAST(0 AS DECIMAL(38,9)) "
        f"WHEN regexp_matches({cand}, {_NUMBER}) THEN COALESCE(TRY_CAST({cand} AS DECIMAL(38,9)), TRY_CAST(TRY_CAST({cand} AS DOUBLE) AS DECIMAL(38,9))) END"
    )


NORMALIZE_RAW_SQL = f"""
SELECT file_name, line_no, {_date('date')} AS date,
  COALESCE({_trim('platform')}, '') AS platform, COALESCE({_trim('account')}, '') AS account,
  COALESCE({_trim('campaign')}, '') AS campaign, COALESCE({_trim('country')}, '') AS country,
  COALESCE({_trim('device')}, '') AS device,
  {_amount('spend')} AS spend, {_count('clicks')} AS clicks, {_count('impressions')} AS impressions,
  {_count('conversions')} AS conversions,
  (date IS NULL OR date = '' OR {_date('date')} IS NOT NULL) AS valid
FROM spend_csv
"""

REJECTED_ROWS_SQL = f"""
SELECT file_name, line_no, date AS raw_date, 'invalid_date' AS reason
FROM spend_csv WHERE NOT (date IS NULL OR date = '' OR {_date('date')} IS NOT NULL)
"""


def _unparseable(c: str) -> str:
    if c == "date":
        return f"{_date(c)} IS NULL"
    if c == "spend":
        return f"({_amount(c)}) IS NULL"
    if c in ("clicks", "impressions", "conversions"):
        return f"({_count(c)}) IS NULL"
    return "FALSE"


RAW_CSV_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS n_null, "
    f"COUNT(*) FILTER (WHERE {c} IS NOT NULL AND {_trim(c)} = '') AS n_blank, "
    f"COUNT(*) FILTER (WHERE {c} IS NOT NULL AND {_trim(c)} <> '' AND {_trim(c)} <> {c}) AS n_padded, "
    f"COUNT(*) FILTER (WHERE {c} IS NOT NULL AND {_trim(c)} <> '' AND {_unparseable(c)}) AS n_unparseable "
    "FROM spend_csv"
    for c in ["date", "platform", "account", "campaign", "country", "device", "spend", "clicks", "impressions", "conversions"]
)

INFER_COLUMN_TYPES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name,
  CASE WHEN COUNT(*) = 0 THEN 'string'
       WHEN COUNT(*) FILTER (WHERE regexp_full_match({c}, '[+-]?[0-9]+') AND TRY_CAST({c} AS BIGINT) IS NOT NULL) = COUNT(*) THEN 'bigint'
       WHEN COUNT(*) FILTER (WHERE regexp_matches({c}, {_NUMBER})) = COUNT(*) THEN 'double'
       WHEN COUNT(*) FILTER (WHERE regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                              AND try_strptime({c}, '%Y-%m-%d') IS NOT NULL) = COUNT(*) THEN 'date'
       ELSE 'string' END AS inferred_type,
  COUNT(*) AS n_nonempty
FROM spend_csv WHERE {c} IS NOT NULL AND {c} <> ''"""
    for c in ["date", "platform", "account", "campaign", "country", "device", "spend", "clicks", "impressions", "conversions"]
)

TABLE_STATUS_SQL = """
SELECT 'spend_facts' AS table_name, TRUE AS exists, COUNT(*) AS num_rows FROM spend_facts
UNION ALL SELECT 'spend_archive', FALSE, NULL
"""


def csv_export_read(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record of the delivered export files as a raw line, numbered in its file."""
    return exports.parse_exports(tables.export_files(spark, base_dir))

COMPACT_FACT_TABLE_SQL = """
SELECT CAST(date_trunc('month', date) AS DATE) AS month, COUNT(*) AS n_rows,
  CAST(COALESCE(SUM(spend), 0) AS DECIMAL(38,9)) AS spend,
  CAST(COALESCE(SUM(conversions), 0) AS BIGINT) AS conversions, CAST(1 AS INTEGER) AS files
FROM spend_facts GROUP BY 1
"""
