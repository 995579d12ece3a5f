"""Export files as delivered: CSV in, JSON documents out.

A CSV export has a header line and ten fields.  The loader reads every field as text
with an explicit schema (doubled quotes inside quoted fields are an escaped quote, and
a quoted field may span lines), so nothing is guessed before the parsing rules run.
Profiling reads may instead let Spark infer types.
"""

from __future__ import annotations

import csv
import itertools
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from adlens.schema import RAW_FIELDS, RAW_LINE_SCHEMA


def parse_exports(files: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The records of whole CSV files, one row each, with all fields as text.

    ``files`` has ``file_name`` and ``content``; ``keep`` names columns to carry along.
    The header assigns fields to columns in any order; others are ignored and missing
    ones are null.  An unquoted empty field is null, a quoted one ''.  Records end in LF or
    CRLF; a carriage return alone is text.  ``line_no`` numbers a file's records from 1, the
    header, however many lines they span.  Null, empty and header-only files have no records.
    """
    carried = [files.schema[c] for c in ["file_name", *keep]]
    schema = T.StructType([*carried, *RAW_LINE_SCHEMA.fields[1:]])
    arrow = to_arrow_schema(schema)

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                for columns in _columns(file["content"]):
                    same = [pa.array([file[c.name]] * len(columns[0]), arrow.field(c.name).type) for c in carried]
                    own = [pa.array(values, kind.type) for values, kind in zip(columns, list(arrow)[len(carried) :])]
                    yield pa.RecordBatch.from_arrays(same + own, schema=arrow)

    return files.select("file_name", *keep, "content").mapInArrow(records, schema)


def _columns(content: str | None, size: int = 10_000) -> Iterator[list[list]]:
    """Line numbers and then the fields' columns of a file's records, for so many records at a time."""
    csv.field_size_limit(2**31 - 1)
    text = (content or "").removeprefix("\ufeff")
    # The parser would end a record at a lone carriage return, so another character stands in.
    alone = re.compile("\r(?!\n)")
    stand_in = next(c for c in map(chr, range(0xE000, 0xF900)) if c not in text) if alone.search(text) else None
    if stand_in:
        text = alone.sub(stand_in, text)
    records = filter(None, csv.reader((line + "\n" for line in text.split("\n")), quoting=csv.QUOTE_NOTNULL))  # empty lines are no records

    def field(record: list[str | None], place: int | None) -> str | None:
        value = record[place] if place is not None and place < len(record) else None
        return value.replace(stand_in, "\r") if stand_in and value else value

    names = next(records, [])
    header = [field(names, i) for i in range(len(names))]
    places = [header.index(name) if name in header else None for name in RAW_FIELDS]
    first = 2
    while rows := list(itertools.islice(records, size)):
        yield [list(range(first, first + len(rows))), *[[field(row, place) for row in rows] for place in places]]
        first += len(rows)


def read_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """The records of all CSV exports under ``path``, with the files' paths as names."""
    files = spark.read.text(path, wholetext=True)
    return parse_exports(files.select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("content")))


def read_inferred_csv(spark: SparkSession, path: str) -> DataFrame:
    """The exports with types inferred by Spark, for profiling only."""
    return spark.read.option("header", True).option("escape", '"').option("inferSchema", True).csv(path)


def write_json_documents(df: DataFrame, column: str, path: str) -> None:
    """Writes one JSON document per row (e.g. ``comparison_json``'s document column)
    as JSON lines, keeping the other columns beside it."""
    parsed = df.withColumn(column, F.parse_json(F.col(column)))
    parsed.write.mode("overwrite").json(path)
