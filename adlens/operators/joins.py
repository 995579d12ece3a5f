"""Joins whose broadcast side has a known size.

Two cases come up across the jobs.  A global aggregate (a mean, a count, min and max)
is one row, so attaching it to every row of a table broadcasts that one row and moves
nothing else.  A lookup table derived from the data (a calendar of days, the distinct
dates of a batch) is small in practice but not by construction, so it is broadcast
only after its row count is checked, and otherwise joined by a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 2_000_000
#: Bytes of text that a broadcast table may hold.
MAX_BROADCAST_BYTES = 64 << 20


def attach_row(rows: DataFrame, one_row: DataFrame) -> DataFrame:
    """Adds the columns of ``one_row`` to every row of ``rows``.

    ``one_row`` must be a global aggregate (an ``agg`` without grouping keys), which
    always holds exactly one row; it is broadcast to every task.
    """
    return rows.crossJoin(F.broadcast(one_row))


def fits_broadcast(table: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Whether ``table`` holds at most ``max_rows`` rows (counting at most one more)."""
    return table.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(table: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``table`` with a broadcast hint when it holds at most ``max_rows`` rows.

    A larger table is returned without a hint, so the join that uses it is planned as
    a shuffle join (the adaptive planner may still broadcast it if its measured size
    turns out small).  The check counts ``table``, so pass one that is materialised or
    cheap to compute.
    """
    return F.broadcast(table) if fits_broadcast(table, max_rows) else table
