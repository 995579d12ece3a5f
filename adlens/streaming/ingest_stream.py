"""Continuous loading of export files as they arrive.

New files in a landing folder are read as a stream with an explicit all-text schema.
Each micro-batch is parsed by the loader's rules, invalid-date lines are left out,
repeats collapse, and the tuples that the fact table lacks are appended to the loads, a
table partitioned by month.  The fact table is the base table plus the loads.

A batch looks for known tuples in its own months of both, so one that is retried after a
failure, or re-run after a restart from the checkpoint, appends what is still missing and
nothing twice.  The months bound the folders it opens, however many batches went before.
No watermark is used: late rows for old days load like any other.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructField, StructType

from adlens.operators.ingest import batch_tuples, missing_from, quarantine, stamp
from adlens.operators.monthly import MONTH, append_by_month
from adlens.schema import FACT_COLUMNS, FACT_SCHEMA, RAW_LINE_SCHEMA


def read_loaded(spark: SparkSession, loads_root: str) -> DataFrame:
    """Every row the stream has appended, across all batches."""
    return _loads(spark, loads_root).select(*FACT_COLUMNS)


def _loads(spark: SparkSession, loads_root: str) -> DataFrame:
    return spark.read.schema(StructType([*FACT_SCHEMA.fields, StructField(MONTH, DateType())])).parquet(loads_root)


def incremental_ingest(
    spark: SparkSession,
    landing_dir: str,
    base_table: str,
    loads_root: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    source_format: str = "parquet",
    quarantine_root: str | None = None,
):
    """Starts the stream; processes every available file, then stops.

    Refused lines go to the table at ``quarantine_root`` (by default beside the loads), each
    once.  Returns the finished ``StreamingQuery``.  ``read_loaded`` gives what it wrote.
    """
    reader = spark.readStream.schema(RAW_LINE_SCHEMA).format(source_format)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = reader.load(landing_dir)
    held_root = quarantine_root or f"{loads_root.rstrip('/')}_quarantine"

    append_by_month(spark.createDataFrame([], FACT_SCHEMA), loads_root)  # a table to read from the first batch on

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        quarantine(spark, batch, held_root)
        # The batch's tuples feed the lists of months and days and the anti join: parse
        # them once.  A lost cached block is recomputed from the batch's files.
        tuples = batch_tuples(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            append_by_month(stamp(missing_from(tuples, spark.read.parquet(base_table), _loads(spark, loads_root))), loads_root)
        finally:
            tuples.unpersist()

    query = (
        lines.writeStream.foreachBatch(load_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query
