"""Mixing sources to target weights by systematic sampling.

A source's target is its share of all words by weight, at most a fixed multiple of what
the source holds; what a full source can't take goes to the others by weight.  Every
document of a source is then expected in the mix equally often, say 0.4 or 2.3 times.  The
documents are lined up, the expected copies summed along the line, one random offset is
added, and a document is taken once for each whole number that the sum passes at its place.

Longest documents come first in the line, so whatever the offset, a source's taken words
differ from its target by less than its longest document.  Where documents are few, that can
still be much, so each source gets that one of sixteen random offsets which comes nearest its
target.  Lines are cut over many tasks however long they are, and all work is done by
DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.operators.joins import broadcast_if_small
from adlens.operators.ordering import number_rows
from adlens.session import ensure_rdd_checkpoint_dir

#: A word: anything between ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Offsets tried for each source.
OFFSETS = 16


def word_count(text: Column) -> Column:
    """Words of a text, 0 if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def with_targets(sources: DataFrame, most: float = 3.0) -> DataFrame:
    """Adds ``target`` to rows with ``source_size`` and a positive ``weight``.

    Targets add up to all sizes and follow the weights, but none is above ``most`` times
    its source's size.  That is the case at one level of words per unit of weight, found by
    Newton's method from below; each step is one sum over the sources.
    """
    if most < 1:
        raise ValueError("sources that may not be taken whole can't add up to their sizes")
    most_words, weight = F.col("source_size") * F.lit(float(most)), F.col("weight").cast("double")
    level, before = 0.0, None
    while level != before:
        full = most_words < F.lit(level) * weight
        left, open_weight = sources.agg(
            F.sum("source_size") - F.coalesce(F.sum(F.when(full, most_words)), F.lit(0.0)), F.sum(F.when(~full, weight))
        ).first()
        level, before = max(level, left / open_weight) if open_weight else level, level
    return sources.withColumn("target", F.least(most_words, F.lit(level) * weight))


def mix(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    most: float = 3.0,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """How often each document belongs in the mix.

    Sources are weighed in code-point order, null last, by ``weights``, which repeat.
    Returns one row per document: its id, ``size`` in words, its source's ``source_size``
    and ``target``, and ``copies``.  The same rows and seed give the same mix, in whatever
    order they come.  A null or empty text has no words but takes its place in the line;
    sources without words get the target 0 and no copies; rows that repeat an id count as
    documents of their own; an empty table gives an empty mix.
    """
    ensure_rdd_checkpoint_dir(docs.sparkSession)
    sized = docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), word_count(F.col(text_column)).alias("size")).checkpoint()
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = number_rows(totals, [F.asc_nulls_last("source")], "line")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("line") % len(weights) + 1).cast("int"))
    sources = with_targets(numbered.withColumn("weight", weight).checkpoint(), most)

    lines = broadcast_if_small(sources.select(F.col("source").alias("name"), "line"))
    placed = sized.join(lines, F.col("source").eqNullSafe(F.col("name"))).select("id", "size", "line")
    placed = number_rows(placed, ["line", F.desc("size"), F.xxhash64(F.lit(seed), "id"), "id"], "place", within="line")

    # Decimals: sums of rates stay exact along lines of up to ten trillion documents.
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0).cast("decimal(20,12)")
    first = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(10**6)) / F.lit(10**6 * OFFSETS)
    rates = sources.select("line", "source_size", "target", rate.alias("rate"), first.cast("decimal(12,12)").alias("first"))

    def copies(offset: Column) -> Column:
        def passed(places: Column) -> Column:
            return F.floor(places.cast("decimal(13,0)") * F.col("rate") + offset)

        return (passed(F.col("place") + 1) - passed(F.col("place"))).cast("long")

    offsets = [(F.col("first") + F.lit(Decimal(n) / OFFSETS)).cast("decimal(13,12)") for n in range(OFFSETS)]
    tried = placed.join(broadcast_if_small(rates), "line").groupBy("line").agg(
        F.first("target").alias("target"), *[F.sum(F.col("size") * copies(o)).alias(f"taken_{n}") for n, o in enumerate(offsets)]
    )
    nearest = F.array_min(F.array(*[F.struct(F.abs(F.col(f"taken_{n}") - F.col("target")), F.lit(n).alias("n")) for n in range(OFFSETS)]))
    best = rates.join(tried.select("line", nearest["n"].alias("best")), "line")
    chosen = best.withColumn("offset", F.element_at(F.array(*offsets), F.col("best") + 1)).drop("first", "best").checkpoint()
    return placed.join(broadcast_if_small(chosen), "line").select(
        F.col("id").alias(id_column), "size", "source_size", "target", copies(F.col("offset")).alias("copies")
    )


def repeated(docs: DataFrame, mixed: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as ``mixed`` says, with its columns
    unchanged.  Rows that share an id all come as often as the one taken most."""
    often = mixed.where("copies > 0").groupBy(F.col(id_column).alias("_id")).agg(F.max("copies").alias("_copies"))
    taken = docs.join(often, F.col(id_column) == F.col("_id"))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).select(docs.columns)
