"""Loading delivered CSV files with an account of every record.

Several files may carry the same record, written in other ways, and the fact table may hold
it already.  A record new to the table belongs to its first delivery: the earliest by time of
delivery, file and line.  One grouped minimum finds that, so no global order is needed, and
the report adds up whatever order the files come in.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators.ingest import INVALID_DATE, append_missing, append_rows, missing_from, normalize_raw, null_safe_key, stamp
from adlens.schema import DATA_COLUMNS
from adlens.sources.exports import parse_exports


def load_export_files(spark: SparkSession, files: DataFrame, target_path: str, staging_root: str, quarantine_path: str) -> DataFrame:
    """Appends the records that the table at ``target_path`` lacks, once each, and returns
    one row per file: ``file_id, file_name, records, rejected, known, repeated, appended``.

    ``files`` has a unique ``file_id``, ``delivered_at``, ``file_name`` and ``content``; a
    file without records counts zero.  Records are parsed once and staged.  Refused ones go
    to the table at ``quarantine_path`` before the rest is appended, each once by file and
    line, so a load that was stopped can be run again.
    """
    started = F.lit(dt.datetime.now(dt.timezone.utc))
    staging = f"{staging_root.rstrip('/')}/staging-{uuid.uuid4().hex}"

    def staged(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{staging}/{name}")
        return spark.read.parquet(f"{staging}/{name}")

    parsed = parse_exports(files, keep=["file_id", "delivered_at"]).withColumn("raw_date", F.col("date"))
    records = staged(normalize_raw(parsed, keep=["file_id", "delivered_at", "raw_date"]), "records")
    refused = records.where("not valid").select("file_id", "file_name", "line_no", "raw_date", F.lit(INVALID_DATE).alias("reason"))
    append_missing(spark, refused, quarantine_path, ["file_id", "line_no"])

    # Equal records merge before the shuffle, so one that fills many files stays small.
    order = F.struct("delivered_at", "file_id", "line_no", "file_name")
    per_file = records.where("valid").groupBy("file_id", *DATA_COLUMNS).agg(F.count("*").alias("n"), F.min(order).alias("first"))
    per_file = staged(per_file, "tuples")
    firsts = per_file.groupBy(*DATA_COLUMNS).agg(F.min("first").alias("first"))
    target = spark.read.parquet(target_path)
    new = staged(missing_from(firsts, target), "new")
    append_rows(stamp(new.withColumn("source_file_name", F.col("first.file_name")), started), target_path, target)

    found = new.select(*DATA_COLUMNS, F.col("first.file_id").alias("first_file"))
    met = per_file.join(found, null_safe_key(per_file, found, DATA_COLUMNS), "left")
    is_new, is_first = F.col("first_file").isNotNull(), F.col("first_file") == F.col("file_id")
    counts = met.groupBy("file_id").agg(
        F.sum(F.when(~is_new, F.col("n"))).alias("known"),
        F.sum(F.when(is_new, F.col("n") - F.when(is_first, 1).otherwise(0))).alias("repeated"),
        F.count_if(is_first).alias("appended"),
    )
    rejected = records.where("not valid").groupBy("file_id").agg(F.count("*").alias("rejected"))
    kinds = ["rejected", "known", "repeated", "appended"]
    report = files.select("file_id", "file_name").join(rejected, "file_id", "left").join(counts, "file_id", "left").na.fill(0, kinds)
    return report.select("file_id", "file_name", sum(F.col(k) for k in kinds).alias("records"), *kinds)
