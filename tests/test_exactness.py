"""Results that must hold on any valid input, with values worked out by hand."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from adlens.functions import parsing
from adlens.functions.text import fold_text
from adlens.operators import features, ingest, kpis, periods, quality, questions
from adlens.schema import FACT_SCHEMA, RAW_FIELDS
from adlens.sources import exports
from adlens.streaming import ingest_stream
from tests.test_streaming import ROWS, base_table, land


def fact(day, spend, conversions, platform="Google", country="US", device="Mobile"):
    return (day, platform, "a", "c", country, device, Decimal(spend), 10, 100, conversions, None, None)


def test_a_new_checkpoint_keeps_earlier_loads(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    base, loads = base_table(spark, root), os.path.join(root, "loads")
    for name, rows in (("one", ROWS[:1]), ("two", ROWS[3:4])):
        land(spark, os.path.join(root, name), rows, name)
        ingest_stream.incremental_ingest(spark, os.path.join(root, name), base, loads, os.path.join(root, f"checkpoint-{name}"))
    assert {r["campaign"] for r in ingest_stream.read_loaded(spark, loads).collect()} == {"c1", "c2"}


def test_refused_lines_without_numbers_are_kept_once_each(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "held")
    schema = "file_name string, line_no int, " + ", ".join(f"{c} string" for c in RAW_FIELDS)
    bad = [("f.csv", None, day, *["x"] * 9) for day in ("no", "no", "never", "2025-02-30")] + [("f.csv", 7, "no", *["x"] * 9)]
    for _ in range(2):
        ingest.quarantine(spark, spark.createDataFrame(bad, schema), path)
    assert spark.read.parquet(path).count() == 5


def test_training_window_reaches_the_scan_and_roas_is_a_double_ratio(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "facts")
    days = [dt.date(2025, 6, 30), dt.date(2025, 4, 1), dt.date(2025, 3, 31)]
    spark.createDataFrame([fact(d, "700000.1", 1) for d in days], FACT_SCHEMA).write.parquet(path)
    rows = features.training_set(spark.read.parquet(path))
    assert "GreaterThanOrEqual(date,2025-04-01)" in rows._jdf.queryExecution().executedPlan().toString()
    assert {r["date"] for r in rows.collect()} == set(days[:2])
    assert rows.first()["roas"] == 100 / 700000.1


@pytest.mark.parametrize("partitions", [1, 7])
def test_approximate_cardinality_counts_empty_text_and_ignores_order(spark, partitions):
    rows = [("" if i % 7 == 0 else f"v{i % 7}", f"n{i}") for i in range(3000)]
    df = spark.createDataFrame(rows if partitions == 1 else rows[::-1], "few string, many string").repartition(partitions)
    got = {r["column_name"]: r["approx_distinct"] for r in quality.cardinality(df, approximate=True).collect()}
    assert got["few"] == 7
    assert got["many"] == df.select(F.approx_count_distinct("many", 0.01)).first()[0]


def test_a_huge_day_count_leaves_other_questions_answered(spark):
    log = [(1, "last 1500000000 days vs prior 1500000000 days"), (2, "LÁST 7 days vs prior 7 days"), (3, None)]
    df = spark.createDataFrame(log, "question_id long, question string").withColumn("as_of", F.lit("2025-06-30").cast("date"))
    got = {r["question_id"]: r["kind"] for r in questions.resolve_questions(df).collect()}
    assert got == {1: None, 2: "rolling_days", 3: None}
    assert df.select(fold_text(F.lit("¿ÉXITO Ñandú?"))).first()[0] == "¿exito nandu?"


def test_nine_decimals_survive_range_sums(spark):
    facts = spark.createDataFrame([fact(dt.date(2025, 5, 1), "5.1", 1), fact(dt.date(2025, 5, 2), "0.123456789", 1)], FACT_SCHEMA)
    asked = spark.createDataFrame([(1, *["2025-05-02"] * 2, *["2025-05-01"] * 2)], "id int, a string, b string, c string, d string")
    asked = asked.select("id", *[F.col(x).cast("date").alias(n) for x, n in zip("abcd", ["first_start", "first_end", "second_start", "second_end"])])
    row = periods.period_totals(asked, periods.running_totals(facts)).first()
    assert (row["first_spend"], row["second_spend"]) == (Decimal("0.123456789"), Decimal("5.1"))


def test_trailing_line_ends_are_no_digits_and_zero_is_plain(spark):
    values = spark.createDataFrame([("12\n",), ("12",)], "x string")
    assert [r[0] for r in values.select(F.col("x").rlike(parsing.INTEGER_PATTERN)).collect()] == [False, True]
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        plain = spark.range(1).select(*[parsing.plain_number_text(F.lit(Decimal(x)).cast("decimal(38,9)")) for x in ("0", "120", "1234.56")])
        assert tuple(plain.first()) == ("0", "120", "1234.56")
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_export_files_of_every_shape(spark):
    # Made-up export files for the test.
    files = [
        ("a.csv", '\ufeffspend,date,extra,campaign\r\n"1,5",2025-05-01,x,"two\nlines ""q"" \\"\r\n\r\n,"",,last'),
        ("b.csv", None), ("c.csv", ""), ("d.csv", "date,spend\n"),
    ]
    got = exports.parse_exports(spark.createDataFrame(files, "file_name string, content string")).orderBy("line_no").collect()
    assert [(r["line_no"], r["date"], r["spend"], r["campaign"], r["platform"]) for r in got] == [
        (2, "2025-05-01", "1,5", 'two\nlines "q" \\', None), (3, "", None, "last", None),
    ]


def test_cleaned_export_records_are_finite(spark):
    def record(**fields):
        return tuple({**dict.fromkeys(RAW_FIELDS, "x"), "date": "2025-05-01", "spend": "2", "conversions": " 1e1 ", "account": None, **fields}[c] for c in RAW_FIELDS)

    rows = [record(), record(account=""), record(spend="-Infinity"), record(spend="1e999"), record(spend="NaN"), record(clicks="inf"), record(date="2025-02-30")]
    got = quality.clean_export_records(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_FIELDS))).collect()
    assert [(r["spend"], r["clicks"], r["conversions"], r["revenue"], r["cac"], r["roas"], r["account"]) for r in got] == [
        (2.0, 0.0, 10.0, 1000.0, 0.2, 500.0, "unknown")
    ]


def test_drivers_add_up_to_the_change(spark):
    facts = [fact(dt.date(2025, 5, 3), "100", 5), fact(dt.date(2025, 5, 4), "300", 3, "Meta"), fact(dt.date(2025, 6, 3), "300", 12), fact(dt.date(2025, 6, 4), "100", 4, None)]
    got = periods.roas_change_drivers(spark.createDataFrame(facts, FACT_SCHEMA)).collect()
    assert sum(r["shift_effect"] + r["own_effect"] for r in got) == pytest.approx(1600 / 400 - 800 / 400)


def test_cube_tells_totals_from_null_labels(spark):
    facts = [fact(dt.date(2025, 5, 3), "1", 1, country=None), fact(dt.date(2025, 5, 4), "2", 1), fact(None, "9", 9)]
    got = kpis.monthly_cube(spark.createDataFrame(facts, FACT_SCHEMA)).collect()
    by_country = {r["country"]: float(r["spend"]) for r in got if r["grouped_by"] == "country"}
    assert by_country == {None: 1.0, "US": 2.0}
    assert [float(r["spend"]) for r in got if r["grouped_by"] == ""] == [3.0]


def test_quantiles_with_a_common_value_equal_those_of_sorted_values(spark):
    common = [3.0] * 500 + [float(i % 97) for i in range(300)] + [None] * 7
    rows = [(x, float(i) if i < 2 else None, None) for i, x in enumerate(common)]
    df = spark.createDataFrame(rows, "many double, two double, none double").repartition(5)
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    found = {r["column_name"]: list(r)[1:] for r in quality.exact_quantiles(df, df.columns, probs).collect()}
    assert found.keys() == {"many", "two"}
    assert found["many"] == pytest.approx(np.quantile([x for x in common if x is not None], probs))
    assert found["two"] == pytest.approx(probs)
