"""Month-partitioned loads and the compacted fact table."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from adlens.operators import ingest, monthly
from adlens.plans import warehouse
from adlens.schema import FACT_SCHEMA, RAW_LINE_SCHEMA


def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def fact(day, campaign="c", spend="1.5"):
    return (day and dt.date.fromisoformat(day), "Google", "a", campaign, "US", "Mobile", Decimal(spend), 1, 2, 3, None, None)


FACTS = [fact(d, c) for d in ("2023-01-31", "2024-02-29", "2025-05-01", "2025-05-31", None) for c in "abcde"]


def scanned(df):
    return df._jdf.queryExecution().executedPlan().toString()


def files_opened(df):
    return {os.path.basename(os.path.dirname(p)) for p in df.inputFiles()}


def test_a_load_reads_its_own_months_even_with_a_very_late_line(spark):
    target = os.path.join(folder(), "facts")
    monthly.append_by_month(spark.createDataFrame(FACTS, FACT_SCHEMA), target)
    held = spark.read.parquet(target)
    months = monthly.months_in(spark.createDataFrame([fact("2023-01-02"), fact("2025-05-09"), fact(None)], FACT_SCHEMA))
    cut = monthly.in_months(held, months)
    assert "PartitionFilters: [(month" in scanned(cut) and "GreaterThanOrEqual(date,2023-01-01)" in scanned(cut)
    read = cut.select("_metadata.file_path", "month").distinct().collect()
    assert {str(r["month"]) for r in read} == {"2023-01-01", "2025-05-01", "None"} and cut.count() == 20

    lines = [("f", n, day, "Google", "a", c, "US", "Mobile", "1.50", "1", "2", "3") for n, (day, c) in enumerate([("2023-01-31", "a"), ("2025-05-31", "a"), ("2025-05-31", "new"), ("", "a"), ("", "new")])]
    for expected in (2, 0):
        assert warehouse.csv_ingest(spark, spark.createDataFrame(lines, RAW_LINE_SCHEMA), target).count() == expected
    again = spark.read.parquet(target)
    assert again.count() == 27 and again.where("campaign = 'new'").select("month").distinct().count() == 2


def test_months_next_to_each_other_are_one_range(spark):
    table = spark.createDataFrame([fact(f"{y}-{m:02}-15") for y in (2023, 2024) for m in range(1, 13)], FACT_SCHEMA)
    wanted = table.where("date between '2023-11-01' and '2024-02-28' or date > '2024-12-01'")
    found = monthly.in_months(table, monthly.months_in(wanted))
    assert scanned(found).count(">=") == 2 and found.exceptAll(wanted).count() == 0 and found.count() == 5
    assert monthly.in_months(table, []).count() == 0


@pytest.mark.parametrize("rows_per_file,most", [(1_000_000, 1), (3, 4)])
def test_compaction_keeps_every_row_and_rewrites_changed_months_only(spark, rows_per_file, most):
    root = folder()
    rows = FACTS + FACTS[:3]
    report = monthly.compact(spark.createDataFrame(rows, FACT_SCHEMA), root, rows_per_file).collect()
    assert {str(r["month"]): r["n_rows"] for r in report} == {"2023-01-01": 8, "2024-02-01": 5, "2025-05-01": 10, "None": 5}
    assert all(r["files"] <= 1 + r["n_rows"] // rows_per_file <= most and r["spend"] == Decimal("1.5") * r["n_rows"] for r in report)
    table = monthly.read_compacted(spark, root)
    assert sorted(table.collect(), key=str) == sorted(spark.createDataFrame(rows, FACT_SCHEMA).collect(), key=str)
    before = set(table.inputFiles())

    monthly.compact(spark.createDataFrame(rows[::-1], FACT_SCHEMA), root, rows_per_file)
    assert set(monthly.read_compacted(spark, root).inputFiles()) == before

    more = [r for r in rows if str(r[0]) != "2023-01-31"] + [fact("2024-02-01"), fact("2026-01-01")]
    monthly.compact(spark.createDataFrame(more, FACT_SCHEMA), root, rows_per_file)
    table = monthly.read_compacted(spark, root)
    assert sorted(table.collect(), key=str) == sorted(spark.createDataFrame(more, FACT_SCHEMA).collect(), key=str)
    assert files_opened(spark.read.parquet(*(set(table.inputFiles()) - before))) == {"month=2024-02-01", "month=2026-01-01"}
    assert monthly.read_compacted(spark, root, "2025-01-01", "2025-12-01").count() == 10


def test_a_stopped_compaction_leaves_the_earlier_table(spark, monkeypatch):
    root = folder()
    monthly.compact(spark.createDataFrame(FACTS, FACT_SCHEMA), root)
    with monkeypatch.context() as stopped:
        stopped.setattr(monthly.F, "count_distinct", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            monthly.compact(spark.createDataFrame(FACTS[:7], FACT_SCHEMA), root)
    assert monthly.read_compacted(spark, root).count() == len(FACTS)
    assert monthly.compact(spark.createDataFrame([], FACT_SCHEMA), folder()).collect() == []
