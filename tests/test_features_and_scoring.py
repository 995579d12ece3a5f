"""Splits, folds, metrics, histograms, dictionaries and scoring-request checks."""

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from adlens.operators import features


def ranked_rows(spark, n):
    rows = [(dt.date(2024, 1, 1) + dt.timedelta(days=i // 3), "Meta", "a", "US", "Mobile", float(i + 1), 10.0, 1, 1.0) for i in range(n)]
    schema = "date date, platform string, account string, country string, device string, spend double, impressions double, conversions long, roas double"
    return features.chronological_positions(spark.createDataFrame(rows, schema))


@pytest.mark.parametrize("n,train,test", [(1200, 960, 240), (100, 80, 20), (5, 4, 1)])
def test_time_split(spark, n, train, test):
    counts = dict(features.time_split(ranked_rows(spark, n), 0.8).groupBy("split").count().collect())
    assert counts.get("train", 0) == train and counts.get("test", 0) == test


@pytest.mark.parametrize("n,train,test", [(1200, 1150, 50), (100, 80, 20), (5, 4, 1)])
def test_guarded_time_split(spark, n, train, test):
    counts = dict(features.time_split(ranked_rows(spark, n), 0.8, max_test_rows=50).groupBy("split").count().collect())
    assert counts["train"] == train and counts["test"] == test


def test_positions_are_a_permutation_in_order(spark):
    ranked = ranked_rows(spark, 997).orderBy("position").collect()
    assert [r["position"] for r in ranked] == list(range(997))
    assert [r["spend"] for r in ranked] == sorted(r["spend"] for r in ranked)


def test_time_folds(spark):
    folds = features.time_folds(ranked_rows(spark, 12), 5).orderBy("fold").collect()
    assert [(f["test_start"], f["test_end"]) for f in folds] == [(2, 4), (4, 6), (6, 8), (8, 10), (10, 12)]
    assert [f["train_rows"] for f in folds] == [2, 4, 6, 8, 10]
    assert all(f["last_train_date"] <= f["first_test_date"] for f in folds)
    assert features.time_folds(ranked_rows(spark, 5), 5).count() == 0


def test_random_split_share_and_stability(spark):
    rows = spark.range(20000).select(F.col("id"), (F.col("id") % 7).alias("k"))
    a = features.random_split(rows, 0.1, seed=42)
    share = a.where("split = 'test'").count() / 20000
    assert abs(share - 0.1) <= 3 * math.sqrt(0.09 / 20000)
    b = features.random_split(rows.repartition(5), 0.1, seed=42)
    assert a.exceptAll(b).count() == 0


def test_label_codes_sorted_by_code_point(spark):
    df = spark.createDataFrame([("b",), ("B",), ("",), ("a",), (None,), ("b",)], "platform string")
    codes = {r["label"]: r["code"] for r in features.label_codes(df, ["platform"]).collect()}
    assert codes == {"": 0, "B": 1, "a": 2, "b": 3}


# Made-up scoring payloads for the test: good items, a blank platform, a one-letter
# country, negative impressions, text amounts, broken JSON and odd shapes.
PAYLOADS = [
    (1, json.dumps({"platform": "Google", "account": "acc1", "country": "MX", "device": "mobile", "spend": 120, "impressions": 4000})),
    (2, json.dumps({"instances": [
        {"platform": "Meta", "account": "acc2", "country": " US ", "device": "desktop", "spend": "200", "impressions": "8000"},
        {"platform": "  ", "account": "acc2", "country": "M", "device": "desktop", "spend": "abc", "impressions": -1},
        {"platform": "Meta", "account": "acc2", "country": "USA", "device": "desktop", "spend": "$120", "impressions": 1.5},
        7,
        {"platform": "Meta", "country": "US", "device": "x", "spend": 1.0, "impressions": 10.0, "extra": True},
    ]})),
    (3, json.dumps({"instances": []})),
    (4, json.dumps({"instances": {"platform": "Meta"}})),
    (5, "{\"platform\": \"Meta\", \"spend\": 1"),
    (6, None),
    (7, "null"),
    (8, "[1, 2]"),
    (9, "{}"),
]


@pytest.fixture()
def payloads(spark):
    return spark.createDataFrame(PAYLOADS, "request_id long, payload string")
