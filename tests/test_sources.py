"""Export files in and JSON documents out."""

import json
import os
import tempfile

from adlens.operators import ingest
from adlens.plans import loading
from adlens.sources import exports

# A made-up export file for the test, with an escaped quote, a quoted multi-line field
# and grouped numbers.
EXPORT = (
    "date,platform,account,campaign,country,device,spend,clicks,impressions,conversions\n"
    '2025-05-01,Google,AcctA,"Brand ""X"" Search",MX,Desktop,"1,000.50",50,"1,000",4\n'
    '2025-05-02,Meta,AcctB,"multi\nline",US,Mobile,12,5,100,1\n'
    "2025-02-30,Meta,AcctB,Prospecting,US,Mobile,12,5,100,1\n"
)


def export_dir():
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(d, "export_2025_05_03.csv"), "w") as f:
        f.write(EXPORT)
    return d


def test_export_csv_reads_every_field_as_text(spark):
    lines = exports.read_export_csv(spark, export_dir())
    rows = sorted(lines.collect(), key=lambda r: r["date"])
    assert [r["campaign"] for r in rows] == ["Prospecting", "Brand \"X\" Search", "multi\nline"]
    assert all(r["file_name"].endswith("export_2025_05_03.csv") for r in rows)
    norm = {r["date"]: r for r in ingest.normalize_raw(lines).collect() if r["date"]}
    assert float(next(iter(norm.values()))["spend"]) in (1000.5, 12.0)
    assert ingest.rejected_rows(lines).count() == 1


def test_inferred_read_types_numbers(spark):
    types = dict(exports.read_inferred_csv(spark, export_dir()).dtypes)
    assert types["clicks"] == "int" and types["platform"] == "string"


def test_json_documents_keep_nulls(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "docs")
    df = spark.createDataFrame([(1, '{"a": 1, "b": null}')], "id long, document string")
    exports.write_json_documents(df, "document", out)
    lines = [line for f in os.listdir(out) if f.endswith(".json") for line in open(os.path.join(out, f)) if line.strip()]
    assert [json.loads(line) for line in lines] == [{"id": 1, "document": {"a": 1, "b": None}}]


def test_table_status_of_missing_and_present_tables(spark, small_dir):
    got = {r["table_name"]: r for r in loading.table_status(spark, small_dir, ["spend_facts", "nope"]).collect()}
    assert got["spend_facts"]["exists"] and got["spend_facts"]["num_rows"] > 0
    assert not got["nope"]["exists"] and got["nope"]["num_rows"] is None
