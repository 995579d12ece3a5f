"""Jobs that write to the warehouse: load export lines, create-and-load, and load
then retrain the serving model.

Tables are Parquet folders (or catalog tables for ``load_if_empty``).  Every job is
safe to run again: it only appends tuples the target lacks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from adlens.models import serving
from adlens.operators import features, file_loads, ingest
from adlens.schema import FACT_SCHEMA
from adlens.session import new_path, shared_dir

LOAD_SUMMARY_SCHEMA = "target string, created boolean, rows_before bigint, rows_loaded bigint, rows_rejected bigint"


def csv_ingest(
    spark: SparkSession,
    lines: DataFrame,
    target_path: str,
    staging_root: str | None = None,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Loads raw export lines into the fact table at ``target_path``.

    Lines are parsed by the loader's rules; lines with an invalid date are kept out and
    recorded in the quarantine table with reason 'invalid_date' (by default
    ``<target>_quarantine``); repeats collapse; tuples already in the target are
    skipped; the rest are stamped with this job's start time and appended.  Returns
    the appended rows.
    """
    staging = staging_root or f"{shared_dir(spark)}/staging"
    held = quarantine_path or f"{target_path.rstrip('/')}_quarantine"
    return ingest.append_new(spark, lines, target_path, staging, quarantine_path=held)


def load_export_files(
    spark: SparkSession, files: DataFrame, target_path: str, staging_root: str | None = None, quarantine_path: str | None = None
) -> DataFrame:
    """Loads delivered CSV files into the fact table at ``target_path`` and reports per file
    what became of its records: refused, known before, repeated within the load, or appended.

    Refused records go to ``quarantine_path`` (by default ``<target>_refused_records``).
    See ``adlens.operators.file_loads`` for which of several equal records counts as new.
    """
    staging = staging_root or f"{shared_dir(spark)}/staging"
    held = quarantine_path or f"{target_path.rstrip('/')}_refused_records"
    return file_loads.load_export_files(spark, files, target_path, staging, held)


def _ddl() -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in FACT_SCHEMA.fields)


def load_if_empty(spark: SparkSession, lines: DataFrame, table: str, location: str | None = None) -> DataFrame:
    """Creates the namespace and fact table ``table`` ('db.name') when missing, and
    loads the distinct valid tuples of ``lines`` only when the table holds no rows.

    Returns one row: target, created, rows_before, rows_loaded, rows_rejected.
    """
    namespace = table.split(".")[0] if "." in table else None
    created = not spark.catalog.tableExists(table)
    if namespace:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({_ddl()}) USING parquet{where}")
    target = spark.table(table)
    rows_before = target.count()
    rejected = ingest.rejected_rows(lines).count()
    loaded = 0
    if rows_before == 0:
        batch = ingest.stamp(ingest.batch_tuples(lines))
        staging = new_path(spark, "staging")
        batch.write.mode("overwrite").parquet(staging)
        staged = spark.read.parquet(staging)
        loaded = staged.count()
        staged.select(*target.columns).write.insertInto(table)
    return spark.createDataFrame([(table, created, rows_before, loaded, rejected)], LOAD_SUMMARY_SCHEMA)


def ingest_then_retrain(spark: SparkSession, lines: DataFrame, target_path: str, model_root: str | None = None) -> DataFrame:
    """Loads ``lines`` into the target, then retrains the serving ROAS model on the
    whole updated table with as_of its latest date, whether or not anything was
    appended.  Returns the training summary."""
    csv_ingest(spark, lines, target_path)
    facts = spark.read.parquet(target_path)
    rows = features.training_set(facts)
    path = f"{model_root.rstrip('/')}/roas-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}" if model_root else new_path(
        spark, "models/roas"
    )
    return serving.train_and_save(rows, path)
