"""Loading delivered files with a report per file, and exact text of records."""

import datetime as dt
import itertools
import os
import tempfile

from pyspark.sql import Observation

from adlens.operators import file_loads, ingest, quality
from adlens.plans import profiling, warehouse
from adlens.schema import DATA_COLUMNS, FACT_SCHEMA, RAW_FIELDS
from adlens.sources import exports, tables

HEADER = ",".join(RAW_FIELDS)
FILES = "file_id long, delivered_at timestamp, file_name string, content string"


def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def record(day="2025-05-01", campaign="c", spend="10"):
    return f"{day},Google,a,{campaign},US,Mobile,{spend},1,2,3"


def made_up_files():
    at = [dt.datetime(2025, 6, day) for day in range(1, 6)]
    return [
        (5, at[0], "late_id.csv", "\n".join([HEADER, record(), record("2025-02-30"), record("2025-02-30")])),
        (1, at[1], "first.csv", "\n".join([HEADER, record(spend="10.00"), record(), record(campaign="new"), record(campaign="held")])),
        (2, at[1], "second.csv", "\r\n".join([HEADER, record(campaign=" new "), record("", "undated"), ""])),
        (3, at[2], "second.csv", "\r\n".join([HEADER, record(campaign=" new "), record("", "undated"), ""])),
        (4, at[3], "failed.csv", None),
        (6, at[4], "header.csv", HEADER),
    ]


def facts(spark, root):
    target = os.path.join(root, "facts")
    held = (dt.date(2025, 5, 1), "Google", "a", "held", "US", "Mobile", 10, 1, 2, 3, None, None)
    rows = spark.createDataFrame([held] * 2, ", ".join(f"{c} string" if i in range(1, 6) else f"{c} date" if not i else f"{c} long" for i, c in enumerate(DATA_COLUMNS)) + ", load_date timestamp, source_file_name string")
    rows.select(*[rows[f.name].cast(f.dataType) for f in FACT_SCHEMA]).write.parquet(target)
    return target


def test_every_record_is_accounted_for_in_any_order(spark):
    expected = {5: (3, 2, 0, 0, 1), 1: (4, 0, 1, 2, 1), 2: (2, 0, 0, 1, 1), 3: (2, 0, 0, 2, 0), 4: (0,) * 5, 6: (0,) * 5}
    for files in (made_up_files(), made_up_files()[::-1]):
        root = folder()
        target = facts(spark, root)
        table = spark.createDataFrame(files, FILES)
        report = {r["file_id"]: tuple(r)[2:] for r in warehouse.load_export_files(spark, table, target).collect()}
        assert report == expected
        loaded = spark.read.parquet(target).where("load_date is not null").collect()
        assert {(r["campaign"], r["source_file_name"]) for r in loaded} == {("c", "late_id.csv"), ("new", "first.csv"), ("undated", "second.csv")}
        again = {r["file_id"]: tuple(r)[2:] for r in warehouse.load_export_files(spark, table, target).collect()}
        assert all(n == rejected + known for n, rejected, known, *_ in again.values())
        assert spark.read.parquet(target).count() == 5
        refused = spark.read.parquet(target + "_refused_records").collect()
        assert sorted((r["file_id"], r["line_no"], r["raw_date"], r["reason"]) for r in refused) == [(5, n, "2025-02-30", "invalid_date") for n in (3, 4)]


def test_a_load_stopped_before_its_end_can_be_run_again(spark, monkeypatch):
    root = folder()
    target, table = facts(spark, root), spark.createDataFrame(made_up_files(), FILES)
    with monkeypatch.context() as stopped:
        stopped.setattr(file_loads, "missing_from", lambda *_: 1 / 0)
        try:
            warehouse.load_export_files(spark, table, target)
        except ZeroDivisionError:
            pass
    warehouse.load_export_files(spark, table, target)
    assert spark.read.parquet(target).count() == 5 and spark.read.parquet(target + "_refused_records").count() == 2


def test_report_of_the_delivered_files_matches_a_walk_through_them(spark, small_dir):
    """Record by record in order of delivery, as a reader of the report would check it."""
    target = os.path.join(folder(), "facts")
    tables.facts(spark, small_dir).write.parquet(target)
    files = tables.export_files(spark, small_dir)
    parsed = exports.parse_exports(files, keep=["file_id", "delivered_at"])
    records = ingest.normalize_raw(parsed, keep=["file_id", "delivered_at"]).collect()
    known = {tuple(r) for r in tables.facts(spark, small_dir).select(*DATA_COLUMNS).collect()}
    seen, expected = set(), {r["file_id"]: [0, 0, 0, 0] for r in files.select("file_id").collect()}
    for r in sorted(records, key=lambda r: (r["delivered_at"], r["file_id"], r["line_no"])):
        values = tuple(r[c] for c in DATA_COLUMNS)
        kind = 0 if not r["valid"] else 1 if values in known else 2 if values in seen else 3
        seen |= {values} if kind == 3 else set()
        expected[r["file_id"]][kind] += 1
    report = warehouse.load_export_files(spark, files, target).collect()
    assert {r["file_id"]: list(r)[3:] for r in report} == expected
    assert all(r["records"] == sum(expected[r["file_id"]]) for r in report)


def test_refused_lines_with_one_number_but_other_text_are_all_kept(spark):
    path = os.path.join(folder(), "held")
    schema = "file_name string, line_no int, " + ", ".join(f"{c} string" for c in RAW_FIELDS)
    bad = [("f.csv", 7, day, platform, *["x"] * 8) for day, platform in itertools.product(["no", "never"], ["a", "b", None])]
    ingest.quarantine(spark, spark.createDataFrame(bad[:2], schema), path)
    for _ in range(2):
        ingest.quarantine(spark, spark.createDataFrame(bad + bad[:1], schema), path)
    held = spark.read.parquet(path).collect()
    assert len(held) == 6 and sum(r["raw_date"] == "never" for r in held) == 3


def test_a_lone_carriage_return_is_text(spark):
    content = f'{HEADER}\r\n2025-05-01,Goo\rgle,"a\rb","c\r\nd",US,,1,2,3,4\r\n\r\n\r,"",,,,,,,,5\r'
    rows = exports.parse_exports(spark.createDataFrame([("f", content)], "file_name string, content string")).collect()
    assert [r["line_no"] for r in rows] == [2, 3]
    assert (rows[0]["platform"], rows[0]["account"], rows[0]["campaign"], rows[0]["device"]) == ("Goo\rgle", "a\rb", "c\r\nd", None)
    assert (rows[1]["date"], rows[1]["platform"], rows[1]["account"], rows[1]["conversions"]) == ("\r", "", None, "5\r")


def test_cleaning_reports_rows_left(spark):
    rows = [("2025-05-01", *["x"] * 5, "1", "2", "3", "4")] * 2 + [(None, *["x"] * 5, "1", "2", "3", "4"), ("2025-05-01", *["x"] * 5, "0", "2", "3", "4")]
    distinct, complete = Observation(), Observation()
    cleaned = quality.clean_export_records(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in DATA_COLUMNS)), distinct, complete)
    assert cleaned.count() == 1
    assert (distinct.get["rows"], complete.get["rows"]) == (3, 2)


def test_a_rerun_replaces_the_saved_cube(spark, small_dir):
    first = profiling.monthly_kpi_cube(spark, small_dir, "cube_rerun").count()
    profiling.monthly_kpi_cube(spark, small_dir, "cube_rerun")
    assert spark.table("cube_rerun").count() == first > 0
    spark.sql("DROP TABLE cube_rerun")


def test_instants_of_a_repeated_hour_are_two_values(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("select timestamp_seconds(s) as at from values (1762061400), (1762065000), (null) as t(s)")
        assert quality.profile_report(df).first()["distinct_count"] == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
