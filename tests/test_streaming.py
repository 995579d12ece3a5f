"""Streaming loads and daily KPIs: results do not depend on batch boundaries, on a
file arriving twice, or on a restart from the checkpoint."""

import os
import tempfile

from pyspark.sql import functions as F

from adlens.operators import ingest
from adlens.schema import DATA_COLUMNS, FACT_SCHEMA, RAW_LINE_SCHEMA
from adlens.streaming import daily_stream, ingest_stream

# Made-up export lines for the test: repeats, a late row, a blank dimension, a bad date.
ROWS = [
    ("f1.csv", 2, "2025-05-01", "Google", "A", "c1", "MX", "Desktop", "100", "50", "1000", "4"),
    ("f1.csv", 3, "2025-05-01", " Google", "A", "c1", "MX", "Desktop", "100.00", "50", "1,000", "4"),
    ("f2.csv", 2, "2024-01-15", "Meta", "", "c2", "US", "Mobile", "1.200,50", "300", "12000", "16"),
    ("f2.csv", 3, "2025-05-02", "Meta", "B", "c2", "US", "Mobile", "20", "3", "90", "1"),
    ("f3.csv", 2, "bad", "Meta", "B", "c2", "US", "Mobile", "20", "3", "90", "1"),
    ("f3.csv", 3, "2025-05-03", "TikTok", "B", "c3", "BR", "Mobile", "7", "1", "10", "0"),
    ("f4.csv", 2, "2025-05-01", "Google", "A", "c9", "MX", "Desktop", "1", "1", "1", "1"),
]
EXISTING = [("2025-05-03", "TikTok", "B", "c3", "BR", "Mobile", "7", 1, 10, 0)]


def land(spark, folder, rows, name):
    """New files arrive in the landing folder (``name`` only documents the delivery)."""
    spark.createDataFrame(rows, RAW_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def base_table(spark, root):
    path = os.path.join(root, "base")
    rows = [(r[0], *r[1:6], r[6], *r[7:]) for r in EXISTING]
    df = spark.createDataFrame(rows, "date string, platform string, account string, campaign string, country string, "
                                     "device string, spend string, clicks long, impressions long, conversions long")
    df = df.select(*[F.col(f.name).cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
                     for f in FACT_SCHEMA.fields])
    df.write.parquet(path)
    return path


def expected(spark, root):
    lines = spark.createDataFrame(ROWS, RAW_LINE_SCHEMA)
    return ingest.missing_from(ingest.batch_tuples(lines), spark.read.parquet(os.path.join(root, "base"))).select(*DATA_COLUMNS)


def test_stream_load_survives_restart_and_repeats(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, loads, ckpt = (os.path.join(root, n) for n in ("landing", "loads", "checkpoint"))
    base = base_table(spark, root)
    land(spark, landing, ROWS[:3], "part1")
    ingest_stream.incremental_ingest(spark, landing, base, loads, ckpt, files_per_batch=1)
    # New files arrive, one of them a second delivery of the first; the stream restarts.
    land(spark, landing, ROWS[3:], "part2")
    land(spark, landing, ROWS[:3], "part1_again")
    ingest_stream.incremental_ingest(spark, landing, base, loads, ckpt, files_per_batch=1)
    got = ingest_stream.read_loaded(spark, loads).select(*DATA_COLUMNS)
    want = expected(spark, root)
    assert got.count() == want.count() == 4
    assert got.exceptAll(want).count() == 0
    held = spark.read.parquet(loads + "_quarantine").collect()
    assert [r["raw_date"] for r in held] == ["bad"]


def test_stream_batch_retry_writes_the_same_rows(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, loads = os.path.join(root, "landing"), os.path.join(root, "loads")
    base = base_table(spark, root)
    land(spark, landing, ROWS, "all")
    ingest_stream.incremental_ingest(spark, landing, base, loads, os.path.join(root, "c1"))
    first = ingest_stream.read_loaded(spark, loads).select(*DATA_COLUMNS).collect()
    # Running the same batch again (as after a failure before the commit) rewrites
    # its own folder with the same tuples.
    ingest_stream.incremental_ingest(spark, landing, base, loads, os.path.join(root, "c2"))
    again = ingest_stream.read_loaded(spark, loads).select(*DATA_COLUMNS).collect()
    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, again), key=str)


def test_daily_stream_counts_each_tuple_once_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, out, ckpt = (os.path.join(root, n) for n in ("landing", "daily", "checkpoint"))
    land(spark, landing, ROWS[:4], "part1")
    daily_stream.run_daily_kpis(spark, landing, out, ckpt, files_per_batch=1)
    land(spark, landing, ROWS[4:] + ROWS[:2], "part2")
    daily_stream.run_daily_kpis(spark, landing, out, ckpt, files_per_batch=1)
    got = {r["date"].isoformat(): r for r in daily_stream.read_daily(spark, out).collect()}
    want = {
        r["date"].isoformat(): r
        for r in daily_stream.with_daily_ratios(daily_stream.daily_sums(spark.createDataFrame(ROWS, RAW_LINE_SCHEMA))).collect()
    }
    assert set(got) == set(want) == {"2024-01-15", "2025-05-01", "2025-05-02", "2025-05-03"}
    for d in want:
        assert got[d]["spend"] == want[d]["spend"] and got[d]["conversions"] == want[d]["conversions"]
    assert float(got["2025-05-01"]["spend"]) == 101.0


def test_streamed_lines_are_parsed_by_every_core(spark):
    """A batch of few files would otherwise be parsed by as few tasks."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    land(spark, folder, ROWS, "all")
    parsed = ingest.normalize_raw(spark.readStream.schema(RAW_LINE_SCHEMA).parquet(folder))
    plan = parsed._jdf.queryExecution().analyzed().toString()
    assert f"Repartition {spark.sparkContext.defaultParallelism}, true" in plan
