"""The broadcast side of a lookup is hinted only when its row count is checked small,
and a one-row aggregate reaches every row."""

from pyspark.sql import functions as F

from adlens.operators import features
from adlens.operators.joins import attach_row, broadcast_if_small


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_is_broadcast_only_under_the_row_bound(spark):
    facts = spark.range(1000).withColumn("k", F.col("id") % 5)
    lookup = spark.range(5).withColumnRenamed("id", "k")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small = facts.join(broadcast_if_small(lookup, max_rows=5), "k")
        large = facts.join(broadcast_if_small(lookup, max_rows=4), "k")
        assert "BroadcastHashJoin" in _plan(small)
        assert "BroadcastHashJoin" not in _plan(large)
        assert small.count() == large.count() == 1000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_attach_row_adds_the_aggregate_to_every_row(spark):
    rows = spark.createDataFrame([(1,), (2,), (None,), (3,)], "x int")
    out = attach_row(rows, rows.agg(F.max("x").alias("top"), F.count("x").alias("n"))).collect()
    assert len(out) == 4 and {(r["top"], r["n"]) for r in out} == {(3, 3)}


def test_long_labels_are_not_forced_into_a_broadcast(spark, monkeypatch):
    rows = spark.createDataFrame([("x" * 50,), ("y",), (None,)], "device string")
    codes = spark.createDataFrame([("device", "x" * 50, 0)], "column_name string, label string, code int")
    for limit, hinted in ((50, True), (49, False)):
        monkeypatch.setattr(features, "MAX_BROADCAST_BYTES", limit)
        coded = features.encode_labels(rows, codes, ["device"])
        assert ("strategy=broadcast" in coded._jdf.queryExecution().optimizedPlan().toString()) == hinted
        assert sorted(r["device_code"] for r in coded.collect()) == [-1, -1, 0]
