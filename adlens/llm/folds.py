"""Splitting a table by its ids into rows to learn from and rows held out."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_fold(id_column: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the held-out fold: the CRC-32 of its id, written as
    text, leaves the remainder ``fold`` when divided by ``folds``."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds == fold
