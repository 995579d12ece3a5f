"""Model mechanics on a planted signal, and the shape of the physical plans."""

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F
from adlens.operators import ingest, periods, quality
from adlens.plans import comparisons, modelling, profiling
from adlens.schema import DATA_COLUMNS
from adlens.sources import tables


@pytest.fixture(scope="module")
def planted(spark):
    """Made-up training rows whose ROAS depends on platform and spend."""
    rnd = random.Random(7)
    rows = []
    for i in range(600):
        platform = rnd.choice(["Google", "Meta", "TikTok"])
        spend = rnd.uniform(10, 500)
        base = {"Google": 2.0, "Meta": 4.0, "TikTok": 8.0}[platform]
        rows.append(
            (dt.date(2025, 1, 1) + dt.timedelta(days=i % 90), platform, rnd.choice(["a", "b"]), "US", "Mobile",
             spend, float(rnd.randint(100, 5000)), 1, base + spend / 250 + rnd.gauss(0, 0.1))
        )
    schema = ("date date, platform string, account string, country string, device string, spend double, "
              "impressions double, conversions long, roas double")
    return spark.createDataFrame(rows, schema)


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_period_filter_reaches_the_scan(spark, small_dir):
    text = plan_text(comparisons.compare_periods(spark, small_dir))
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(date,2025-05-01)" in text
    assert "ReadSchema: struct<date:date,spend:decimal(38,9),conversions:bigint>" in text


def test_no_row_at_a_time_python_in_table_queries(spark, small_dir):
    for fn in (comparisons.compare_many, comparisons.period_metrics_many, profiling.daily_kpis, profiling.clean_dataset):
        text = plan_text(fn(spark, small_dir))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def groups_before_shuffle(df):
    """Whether a task groups rows as it reads them, which takes memory for a whole file split."""
    return "HashAggregate" in plan_text(df).rsplit("Exchange", 1)[1]


def test_repeated_rows_are_removed_after_the_shuffle(spark, small_dir):
    assert not groups_before_shuffle(profiling.dedupe_rows(spark, small_dir))


def test_repeated_rows_are_counted_after_the_shuffle(spark, small_dir):
    assert not groups_before_shuffle(profiling.duplicate_count(spark, small_dir))


def test_cleaning_removes_repeats_after_the_shuffle(spark, small_dir):
    assert not groups_before_shuffle(modelling.calendar_features(spark, small_dir))
    assert not groups_before_shuffle(profiling.clean_dataset(spark, small_dir))
    assert not groups_before_shuffle(profiling.standardize_features(spark, small_dir))


def test_daily_rollup_aggregates_before_the_shuffle(spark, small_dir):
    text = plan_text(profiling.daily_kpis(spark, small_dir))
    assert text.count("HashAggregate") >= 2


def test_many_requests_read_the_facts_once(spark, small_dir):
    # The running-totals calendar is built by one job over the facts and materialised;
    # the answering plan itself only joins requests to that small table.
    df = comparisons.compare_many(spark, small_dir)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "spend_facts" not in final
    assert final.count("BroadcastHashJoin") >= 6


def test_wide_comparison_is_one_row_even_when_empty(spark, small_dir):
    facts = tables.facts(spark, small_dir)
    rows = periods.compare_periods(facts, "1990-01-01", "1990-01-31", "1990-02-01", "1990-02-28").collect()
    assert len(rows) == 1 and rows[0]["spend_first"] == 0 and rows[0]["CAC_first"] is None


def test_more_rows_are_grouped_in_more_tasks(spark, small_dir, monkeypatch):
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 100)
    facts = tables.facts(spark, small_dir)
    assert quality.clean_dataset(facts).rdd.getNumPartitions() == facts.count() // 100 + 1
    assert profiling.standardize_features(spark, small_dir).rdd.getNumPartitions() == facts.count() // 100 + 1


def test_rows_are_not_sorted_to_be_gathered(spark, small_dir, monkeypatch):
    """Beyond 200 partitions a task sorts the rows it writes and holds a whole file split."""
    facts = tables.facts(spark, small_dir)
    monkeypatch.setattr(quality, "ROWS_PER_TASK", facts.count() // 300)
    assert profiling.standardize_features(spark, small_dir).rdd.getNumPartitions() == 200
    monkeypatch.setattr(quality, "MOST_ROWS_PER_TASK", facts.count() // 250)
    assert quality.clean_dataset(facts).rdd.getNumPartitions() > 200


def test_known_rows_are_found_without_sorting_the_whole_target(spark, small_dir):
    facts = tables.facts(spark, small_dir)
    some = facts.select(*DATA_COLUMNS).distinct().limit(50)
    batch = some.union(some.withColumn("campaign", F.lit(None))).distinct().persist()
    new = ingest.missing_from(batch, facts)
    assert "ShuffledHashJoin" in plan_text(new)
    assert new.count() == batch.exceptAll(facts.select(*DATA_COLUMNS).distinct()).count()
