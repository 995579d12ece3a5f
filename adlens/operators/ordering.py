"""Numbering rows in a global order without moving them to one task.

The rows are range-partitioned and sorted by a distributed sort, tagged with their
partition and place in it, and written once to the shared checkpoint folder, so every
later use sees the same tags even if executors are lost.  A row's position is then
its partition's offset (from a table of per-partition counts, as small as the number
of partitions) plus its place within the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.session import ensure_rdd_checkpoint_dir

_LOW_BITS = (1 << 33) - 1
#: Rows over which a running aggregate is computed in one task.
PIECE_ROWS = 100_000


def number_rows(df: DataFrame, order: Sequence[str | Column], name: str = "position", within: str | None = None) -> DataFrame:
    """Adds ``name``: 0-based position in ``order`` (ascending), restarting for each
    value of ``within`` when given (which must then lead the order)."""
    ensure_rdd_checkpoint_dir(df.sparkSession)
    tagged = df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id())
    tagged = tagged.select(
        "*", F.shiftright(F.col("_id"), 33).alias("_part"), F.col("_id").bitwiseAND(F.lit(_LOW_BITS)).alias("_pos")
    ).drop("_id")
    tagged = tagged.checkpoint(eager=True)
    keys = ["_part"] + ([within] if within else [])
    counts = tagged.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    w = (Window.partitionBy(within) if within else Window.partitionBy(F.lit(0))).orderBy("_part")
    offsets = counts.select(
        *keys, "_first", F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off")
    )
    out = tagged.join(F.broadcast(offsets), keys)
    pos = F.col("_off") + F.col("_pos") - F.col("_first")
    return out.withColumn(name, pos.cast("long")).drop("_part", "_pos", "_first", "_off")


def running(numbered: DataFrame, aggregates: dict[str, tuple[str, str]], position: str = "position", within: str | None = None) -> DataFrame:
    """Adds running aggregates over rows that ``number_rows`` has numbered, the row itself
    included: ``{"total": ("sum", "n")}`` adds the running sum of ``n`` as ``total``.
    'sum', 'min' and 'max' are known; nulls are skipped.

    Each piece of consecutive rows runs on its own and then takes in the aggregate of all
    earlier pieces, so no window spans the whole table.
    """
    functions = {"sum": F.sum, "min": F.min, "max": F.max}
    keys = [within] if within else []
    rows = numbered.withColumn("_piece", F.floor(F.col(position) / PIECE_ROWS))
    pieces = rows.groupBy(*keys, "_piece").agg(*[functions[how](c).alias(f"_{name}") for name, (how, c) in aggregates.items()])
    earlier = Window.partitionBy(*keys or [F.lit(0)]).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select(*keys, "_piece", *[functions[how](f"_{name}").over(earlier).alias(f"_{name}") for name, (how, _) in aggregates.items()])
    inside = Window.partitionBy(*keys, "_piece").orderBy(position)
    out = rows.withColumns({name: functions[how](c).over(inside) for name, (how, c) in aggregates.items()}).join(pieces, [*keys, "_piece"])
    for name, (how, _) in aggregates.items():
        here, before = F.col(name), F.col(f"_{name}")
        both = {"sum": F.coalesce(here + before, here, before), "min": F.least(here, before), "max": F.greatest(here, before)}[how]
        out = out.withColumn(name, both)
    return out.select(*numbered.columns, *aggregates)
