"""Tables stored by calendar month of ``date``, so that jobs touch only the months they need.

Loads append to a table partitioned by ``month`` and look for known rows in the months of
their batch alone.  Compaction writes such a table anew in few files: each run adds the
changed months in a new folder and then one small list of which folder holds which month.
Readers follow the newest list, so a stop midway leaves the earlier table as it was.
"""

from __future__ import annotations

import itertools
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.schema import FACT_SCHEMA, MONEY

#: The partition column: the first day of the month.
MONTH = "month"
_NO_DATE = "__HIVE_DEFAULT_PARTITION__"
_LIST_SCHEMA = "version long, month string, n_rows long, digest decimal(38,0), spend decimal(38,9), conversions long, files int, folder string"


def month_of(date: str = "date") -> Column:
    return F.trunc(date, "month")


def months_in(rows: DataFrame) -> list[int | None]:
    """The months in which ``rows`` are dated, counted from year 0; null for no date.  The
    calendar bounds their number."""
    number = F.year("date") * 12 + F.month("date") - 1
    return sorted({r[0] for r in rows.select(number).distinct().collect()}, key=lambda n: (n is not None, n))


def in_months(table: DataFrame, months: list[int | None]) -> DataFrame:
    """The rows of ``table`` dated in ``months``.

    The months are given as ranges of days, so that a scan skips all other row groups, and
    also by ``month`` where the table has it, so that it does not open their files.
    """

    def first_day(number: int) -> Column:
        return F.make_date(F.lit(number // 12), F.lit(number % 12 + 1), F.lit(1))

    dated = [n for n in months if n is not None]
    wanted = F.col("date").isNull() if None in months else F.lit(False)
    for _, run in itertools.groupby(enumerate(dated), key=lambda pair: pair[1] - pair[0]):
        run = [number for _, number in run]
        wanted |= (F.col("date") >= first_day(run[0])) & (F.col("date") < first_day(run[-1] + 1))
    if MONTH in table.columns:
        partition = F.col(MONTH).isin(*[first_day(n) for n in dated]) if dated else F.lit(False)
        table = table.where(partition | F.col(MONTH).isNull() if None in months else partition)
    return table.where(wanted)


def append_by_month(rows: DataFrame, path: str) -> None:
    """Appends to a table partitioned by month.  Small months share a task, large ones are cut."""
    rows.withColumn(MONTH, month_of()).hint("rebalance", MONTH).write.partitionBy(MONTH).mode("append").parquet(path)


def _lists(spark: SparkSession, root: str) -> DataFrame:
    """The newest list of a compacted table; empty before its first run."""
    try:
        lists = spark.read.schema(_LIST_SCHEMA).parquet(f"{root}/lists")
    except AnalysisException:
        return spark.createDataFrame([], _LIST_SCHEMA)
    return lists.where(F.col("version") == lists.agg(F.max("version")).first()[0])


def compact(facts: DataFrame, root: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """Brings the compacted table under ``root`` to the state of ``facts``.

    Months whose rows are the same as before, by number and sum of hashes, are left alone.
    A month gets one file and one more for every ``rows_per_file`` rows at most.  Returns
    ``month, n_rows, spend, conversions, files`` of every month.
    """
    spark = facts.sparkSession
    rows = facts.withColumn(MONTH, month_of())
    digest = F.sum(F.xxhash64(*facts.columns).cast("decimal(38,0)"))
    found = {r["m"]: r for r in rows.groupBy(F.col(MONTH).cast("string").alias("m")).agg(F.count("*").alias("n"), digest.alias("digest")).collect()}
    held = {r["month"]: r for r in _lists(spark, root).collect()}
    kept = [r for m, r in held.items() if m in found and (found[m]["n"], found[m]["digest"]) == (r["n_rows"], r["digest"])]
    changed = [(m, r["digest"], 1 + r["n"] // rows_per_file) for m, r in found.items() if m not in {r["month"] for r in kept}]
    if changed or len(kept) < len(held):
        folder = f"{root}/data/{uuid.uuid4().hex}"
        version = 1 + max((r["version"] for r in held.values()), default=0)
        following = spark.createDataFrame([(version, *r[1:]) for r in kept], _LIST_SCHEMA)
        if changed:
            targets = F.broadcast(spark.createDataFrame(changed, "m string, digest decimal(38,0), most int"))
            text = F.col(MONTH).cast("string")
            numbers = [None if m is None else int(m[:-6]) * 12 + int(m[-5:-3]) - 1 for m, *_ in changed]
            moving = in_months(facts, sorted(numbers, key=lambda n: (n is not None, n))).withColumn(MONTH, month_of())
            moving = moving.join(targets, text.eqNullSafe(F.col("m")))
            file = F.pmod(F.xxhash64(*facts.columns), F.col("most"))
            moving.repartition(MONTH, file).select(*facts.columns, MONTH).write.partitionBy(MONTH).parquet(folder)
            # Given as strings, so that the read does not guess the type of the months.
            written = spark.read.schema(f"{MONTH} string, spend {MONEY.simpleString()}, conversions long").parquet(folder)
            written = written.groupBy(MONTH).agg(
                F.count("*").alias("n_rows"),
                F.coalesce(F.sum("spend"), F.lit(0)).cast(MONEY).alias("spend"),
                F.coalesce(F.sum("conversions"), F.lit(0)).alias("conversions"),
                F.count_distinct("_metadata.file_path").cast("int").alias("files"),
            )
            following = following.unionByName(
                written.join(targets, F.col(MONTH).eqNullSafe(F.col("m"))).select(
                    F.lit(version).cast("long").alias("version"), MONTH, "n_rows", "digest", "spend", "conversions", "files",
                    F.concat(F.lit(f"{folder}/{MONTH}="), F.coalesce(MONTH, F.lit(_NO_DATE))).alias("folder"),
                )
            )
        following.coalesce(1).write.mode("append").parquet(f"{root}/lists")
    return _lists(spark, root).select(F.col(MONTH).cast("date").alias(MONTH), "n_rows", "spend", "conversions", "files")


def read_compacted(spark: SparkSession, root: str, first: str | None = None, last: str | None = None) -> DataFrame:
    """The fact rows of a compacted table, or only those of the months from ``first`` to
    ``last`` (both as yyyy-MM-01, rows without a date left out)."""
    months = _lists(spark, root)
    if first or last:
        months = months.where(F.col(MONTH).between(first or "0000-01-01", last or "9999-12-01"))
    folders = [r["folder"] for r in months.select("folder").collect()]
    return spark.read.schema(FACT_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], FACT_SCHEMA)
