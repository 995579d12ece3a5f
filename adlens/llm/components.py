"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.session import ensure_rdd_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Every linked node with the smallest node it can reach.

    ``links`` has two long columns, ``a`` and ``b``; direction, repeats and loops do
    not matter.  Returns ``node`` and ``component``, one row per node that has a link
    to another node; an empty table gives an empty result.

    Links are rewired towards each neighbourhood's smallest node until every component
    is a star around its own (alternating large and small stars), which takes a
    number of rounds that grows with the logarithm of the longest path.  Each round is
    checkpointed, and a node with very many links only ever takes part in joins and
    sums, which Spark can split.
    """
    ensure_rdd_checkpoint_dir(links.sparkSession)
    links = _stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b"))
    before = None
    while (now := _digest(links)) != before:
        links, before = _stored(_small_star(_large_star(links))), now
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    centres = links.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return stars.union(centres).distinct()


def _stored(links: DataFrame) -> DataFrame:
    return links.distinct().checkpoint()


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _smallest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Hangs each node's larger neighbours on the smallest node around."""
    both = links.union(links.select("b", "a"))
    near = both.join(_smallest(both), "a")
    return near.where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Hangs each node and its smaller neighbours on the smallest of them."""
    least = _smallest(links)
    moved = links.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least)
