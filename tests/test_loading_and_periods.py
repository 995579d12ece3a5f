"""A small dirty export loaded end to end, then compared by period."""

import datetime as dt
import os
import tempfile

import pytest

from adlens.operators import ingest, periods
from adlens.plans import warehouse
from adlens.schema import FACT_SCHEMA, RAW_LINE_SCHEMA

# A made-up export file for the test: an exact repeat, a repeat after normalising,
# European and grouped numbers, blank fields and an invalid date.
LINES = [
    ("2025-05-01", "Google", "AcctA", "Brand_Search", "MX", "Desktop", "100", "50", "1000", "4"),
    ("2025-05-01", "Google", "AcctA", "Brand_Search", "MX", "Desktop", "100", "50", "1000", "4"),
    ("2025-05-01", " Google ", "AcctA", "Brand_Search", "MX", "Desktop", "100.00", "50", "1,000", "4"),
    ("2025-05-15", "Meta", "AcctB", "Prospecting", "US", "Mobile", "1.200,50", "300", "12,000", "16"),
    ("2025-05-31", "TikTok", "AcctA", "Prospecting", "BR", "Mobile", "199.50", "0", "0", "0"),
    ("2025-06-01", "Google", "AcctA", "Brand_Search", "MX", "Desktop", "1,000.00", "200", "8000", "25"),
    ("2025-06-15", "Meta", "", "Prospecting", "", "Mobile", "0", "10", "500", "5"),
    ("2025-06-30", "TikTok", "AcctB", "Brand_Search", "CA", "Desktop", "200", "40", "abc", ""),
    ("not-a-date", "Meta", "AcctB", "Prospecting", "US", "Mobile", "50", "5", "100", "1"),
    ("2025-07-01", "Google", "AcctB", "Prospecting", "US", "Desktop", "75", "15", "900", "3"),
]


@pytest.fixture()
def lines(spark):
    rows = [("export_2025_07_02.csv", i + 2, *r) for i, r in enumerate(LINES)]
    return spark.createDataFrame(rows, RAW_LINE_SCHEMA)


@pytest.fixture()
def loaded(spark, lines):
    target = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "facts")
    spark.createDataFrame([], FACT_SCHEMA).write.parquet(target)
    appended = warehouse.csv_ingest(spark, lines, target)
    return target, appended


def test_load_keeps_seven_of_ten_and_is_idempotent(spark, lines, loaded):
    target, appended = loaded
    assert appended.count() == 7
    assert ingest.rejected_rows(lines).count() == 1
    again = warehouse.csv_ingest(spark, lines, target)
    assert again.count() == 0
    assert spark.read.parquet(target).count() == 7
    blank = spark.read.parquet(target).where("date = DATE'2025-06-15'").first()
    assert blank["account"] == "" and blank["country"] == ""


def test_load_marks_repeats_with_equal_fingerprints(spark, lines):
    ids = [r["insert_id"] for r in ingest.row_fingerprint(lines).orderBy("line_no").collect()]
    assert ids[0] == ids[1] == ids[2] == "-912351610"
    assert len(set(ids)) == 8


@pytest.mark.parametrize(
    "fs,fe,ss,se,expected",
    [
        # (spend first, spend second, conv first, conv second, CAC first, CAC second, ROAS first, ROAS second)
        ("2025-05-01", "2025-05-31", "2025-06-01", "2025-06-30", (1500, 1200, 20, 30, 75.0, 40.0, 1.33, 2.5)),
        ("2025-04-01", "2025-04-30", "2025-05-01", "2025-05-31", (0, 1500, 0, 20, None, 75.0, None, 1.33)),
        ("2025-07-01", "2025-07-31", "2025-08-01", "2025-08-31", (75, 0, 3, 0, 25.0, None, 4.0, None)),
        ("2025-05-01", "2025-06-01", "2025-06-01", "2025-06-30", (2500, 200, 45, 5, 55.56, 40.0, 1.8, 2.5)),
        ("2025-06-01", "2025-06-30", "2025-05-01", "2025-05-31", (1200, 1500, 30, 20, 40.0, 75.0, 2.5, 1.33)),
    ],
)
def test_compare_periods_on_loaded_rows(spark, loaded, fs, fe, ss, se, expected):
    target, _ = loaded
    row = periods.compare_periods(spark.read.parquet(target), fs, fe, ss, se).first()
    got = (
        row["spend_first"], row["spend_second"], row["conv_first"], row["conv_second"],
        row["CAC_first"], row["CAC_second"], row["ROAS_first"], row["ROAS_second"],
    )
    assert [None if g is None else float(g) for g in got] == [None if e is None else float(e) for e in expected]


def test_delta_uses_unrounded_ratios(spark, loaded):
    target, _ = loaded
    row = periods.compare_periods(spark.read.parquet(target)).first()
    assert row["ROAS_delta_pct"] == 87.5
    assert row["spend_delta_pct"] == -20.0 and row["conversions_delta_pct"] == 50.0
    assert row["CAC_delta_pct"] == -46.67


def test_long_form_skips_empty_periods_and_filters_metrics(spark, loaded):
    target, _ = loaded
    facts = spark.read.parquet(target)
    rows = periods.period_metrics(facts, "2025-04-01", "2025-04-30", "2025-05-01", "2025-05-31", " ROAS , CAC").collect()
    assert [r.asDict() for r in rows] == [{"period": "second", "CAC": 75.0, "ROAS": 2000 / 1500}]


def test_many_pairs_equal_single_comparisons(spark, loaded):
    target, _ = loaded
    facts = spark.read.parquet(target)
    pairs = spark.createDataFrame(
        [
            (1, "2025-05-01", "2025-05-31", "2025-06-01", "2025-06-30", "all"),
            (2, "2025-05-01", "2025-06-01", "2025-06-01", "2025-06-30", "all"),
            (3, "2025-06-31", "2025-07-01", "2025-06-01", "2025-06-30", "all"),
            (4, "2025-07-01", "2025-06-01", "2025-06-01", "2025-06-30", "all"),
            (5, "2020-01-01", "2030-12-31", "2031-01-01", "2031-01-02", "all"),
        ],
        "pair_id long, first_start string, first_end string, second_start string, second_end string, metrics string",
    )
    many = {r["pair_id"]: r for r in periods.compare_many(pairs, facts).collect()}
    assert many[3]["error"] == "invalid_date" and many[3]["spend_first"] is None
    assert many[4]["error"] == "first_start_after_end"
    for pid, dates in [(1, ("2025-05-01", "2025-05-31", "2025-06-01", "2025-06-30")), (2, ("2025-05-01", "2025-06-01", "2025-06-01", "2025-06-30")), (5, ("2020-01-01", "2030-12-31", "2031-01-01", "2031-01-02"))]:
        single = periods.compare_periods(facts, *dates).first().asDict()
        got = many[pid].asDict()
        assert got.pop("error") is None and got.pop("pair_id") == pid
        assert got == single


def test_month_bounds():
    assert periods.month_bounds("2025-01") == (dt.date(2024, 12, 1), dt.date(2024, 12, 31), dt.date(2025, 1, 1), dt.date(2025, 1, 31))
    assert periods.month_bounds("2024-03")[1] == dt.date(2024, 2, 29)


def test_refused_lines_are_quarantined_once(spark, lines):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    target = os.path.join(root, "facts")
    spark.createDataFrame([], FACT_SCHEMA).write.parquet(target)
    warehouse.csv_ingest(spark, lines, target)
    warehouse.csv_ingest(spark, lines, target)
    held = spark.read.parquet(target + "_quarantine").collect()
    assert [(r["raw_date"], r["reason"]) for r in held] == [("not-a-date", "invalid_date")]
