"""Reading the warehouse tables.

A table is a Parquet dataset named ``<base>/<name>.parquet``.  Reads are lazy, so
Catalyst prunes columns and pushes date filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

FACTS = "spend_facts"
RAW_LINES = "spend_csv"
PERIOD_PAIRS = "period_pairs"
QUESTIONS = "questions"
SCORE_PAYLOADS = "score_payloads"
EXPORT_FILES = "export_files"


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def facts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, FACTS)


def raw_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, RAW_LINES)


def period_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, PERIOD_PAIRS)


def questions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, QUESTIONS)


def score_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, SCORE_PAYLOADS)


def export_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, EXPORT_FILES)
