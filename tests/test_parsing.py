"""The loader's parsing rules on the spellings that export files use."""

import pytest
from pyspark.sql import functions as F

from adlens.functions import parsing
from adlens.functions.text import WHITESPACE, fold_text, strip_ws
from adlens.operators import ingest
from adlens.schema import RAW_FIELDS


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "raw,count,amount,stripped",
    [
        ("1,234.56", 1234, 1234.56, 1234.56),
        ("1.234,56", 1, 1234.56, 1.23456),
        ("-1.234,56", -1, -1.23456, -1.23456),
        ("12,5", 125, 125, 125),
        ("1.234", 1, 1.234, 1.234),
        ("$120", None, None, 120),
        ("12abc", 12, None, 12),
        ("1e3", 1, 1000, 13),
        ("abc", None, None, None),
        ("", None, None, None),
        (" ", None, 0, None),
        ("-5.00", -5, -5, -5),
        ("20,082", 20082, 20082, 20082),
        ("3.0", 3, 3, 3),
        (" \t42", 42, 42, 42),
    ],
)
def test_number_spellings(spark, raw, count, amount, stripped):
    assert one(spark, parsing.parse_count, raw) == count
    got = one(spark, parsing.parse_amount, raw)
    assert (got is None and amount is None) or float(got) == pytest.approx(amount)
    s = one(spark, parsing.strip_to_number, raw)
    assert (s is None and stripped is None) or s == pytest.approx(stripped)


@pytest.mark.parametrize(
    "raw,valid,parsed",
    [
        ("2025-05-01", True, "2025-05-01"),
        ("2025-5-1", True, "2025-05-01"),
        (" 2025-05-01 ", True, "2025-05-01"),
        ("2025/05/01", False, None),
        ("05/01/2025", False, None),
        ("2025-02-30", False, None),
        ("not-a-date", False, None),
        ("2025-05-01T00:00:00", False, None),
        ("", True, None),
        (None, True, None),
        ("   ", False, None),
    ],
)
def test_load_dates(spark, raw, valid, parsed):
    assert one(spark, parsing.date_is_valid, raw) is valid
    got = one(spark, parsing.parse_load_date, raw)
    assert (got.isoformat() if got else None) == parsed


def test_lines_are_parsed_without_rewriting_fields_by_patterns(spark):
    """Replacing by patterns took most of the time of a load."""
    lines = spark.createDataFrame([], f"file_name string, line_no int, {', '.join(f'{c} string' for c in RAW_FIELDS)}")
    plan = ingest.batch_tuples(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_replace" not in plan


def test_string_hash_matches_known_fingerprint(spark):
    key = "2025-05-01|Google|AcctA|Brand_Search|MX|Desktop|100|50|1000|4"
    assert one(spark, parsing.string_hash31, key) == "-912351610"


def test_string_hash_is_the_31_multiplier_fold(spark):
    def fold(s):
        data = s.encode("utf-16-be")
        h = 0
        for i in range(0, len(data), 2):
            h = (31 * h + int.from_bytes(data[i : i + 2], "big")) & 0xFFFFFFFF
        return str(h - (1 << 32) if h >= 1 << 31 else h)

    for text in ["Aa", "BB", "Crème_Brûlée", "emoji \U0001F600 here", ""]:
        assert one(spark, parsing.string_hash31, text) == fold(text)
    assert one(spark, parsing.string_hash31, "Aa") == one(spark, parsing.string_hash31, "BB")


def test_plain_number_text(spark):
    for value, text in [("120", "120"), ("1234.56", "1234.56"), ("-5.00", "-5"), ("0", "0"), ("0.000001", "0.000001")]:
        df = spark.sql(f"SELECT CAST('{value}' AS DECIMAL(38,9)) AS v")
        assert df.select(parsing.plain_number_text(F.col("v")).alias("r")).first()["r"] == text


def test_strip_and_fold(spark):
    assert one(spark, strip_ws, "\t Google \n") == "Google"
    assert one(spark, fold_text, "Sé MAYO vs Junio Ñandú") == "se mayo vs junio nandu"
    assert one(spark, fold_text, None) is None


def test_every_kind_of_white_space_is_stripped_outside_only(spark):
    inner = f"a{WHITESPACE}b"
    assert one(spark, strip_ws, WHITESPACE + inner + WHITESPACE) == inner
    assert one(spark, strip_ws, "\u200bx\u200b") == "\u200bx\u200b"  # a zero-width space is none
    assert one(spark, parsing.parse_count, WHITESPACE + "1,2 ") == 12
