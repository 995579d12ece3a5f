"""Daily KPIs maintained over export lines as they stream in.

Lines are parsed by the loader's rules, invalid-date lines left out, and tuples
deduplicated across the whole stream, so a line or file that arrives twice counts
once.  The deduplication and the per-day sums are stateful operators whose state is
kept in the checkpoint (RocksDB when the session does not choose a store), so a
restart resumes without counting anything twice.  There is no watermark: a late row
updates its own old day however late it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.ratios import cac, revenue, roas
from adlens.operators.ingest import normalize_raw
from adlens.schema import DATA_COLUMNS, MONEY, RAW_LINE_SCHEMA

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def daily_sums(lines: DataFrame) -> DataFrame:
    """Per-day sums of the distinct valid tuples of ``lines`` (a stream or a table)."""
    tuples = normalize_raw(lines).where("valid").select(*DATA_COLUMNS).dropDuplicates(DATA_COLUMNS)
    return (
        tuples.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(
            F.coalesce(F.sum("spend"), F.lit(0)).cast(MONEY).alias("spend"),
            F.coalesce(F.sum("conversions"), F.lit(0)).cast("long").alias("conversions"),
        )
    )


def with_daily_ratios(sums: DataFrame) -> DataFrame:
    out = sums.withColumn("revenue", revenue("conversions"))
    return out.select(
        "date", "spend", "conversions", "revenue", cac("spend", "conversions").alias("cac"),
        roas("revenue", "spend").alias("roas"),
    )


def run_daily_kpis(
    spark: SparkSession,
    landing_dir: str,
    output_path: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    source_format: str = "parquet",
):
    """Processes every available file, rewriting the daily table after each batch,
    then stops.  Returns the finished query; ``read_daily`` reads the result."""
    if not spark.conf.get(STATE_STORE_CONF, None):
        spark.conf.set(STATE_STORE_CONF, ROCKSDB)
    reader = spark.readStream.schema(RAW_LINE_SCHEMA).format(source_format)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    sums = daily_sums(reader.load(landing_dir))

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Complete mode hands over the whole daily table: overwrite it as a unit.
        batch.write.mode("overwrite").parquet(output_path)

    query = (
        sums.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def read_daily(spark: SparkSession, output_path: str) -> DataFrame:
    return with_daily_ratios(spark.read.parquet(output_path))
