"""How far the items sent for scoring lie from the rows a model was trained on.

A model's estimates can be trusted on items like those it has seen.  For labels the
distance is half the summed difference of their shares; for numbers it is the largest gap
between the two sides' shares of values up to any number.  Both run from 0, the same mix,
to 1, nothing in common.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.operators.ordering import number_rows, running
from adlens.schema import SERVING_CATEGORICALS, SERVING_NUMERICS


def _values(rows: DataFrame, trained: int) -> DataFrame:
    """A row per feature and value: labels as text, numbers as doubles."""
    text = [F.struct(F.lit(c).alias("feature"), F.col(c).alias("label"), F.lit(None).cast("double").alias("number")) for c in SERVING_CATEGORICALS]
    numbers = [F.struct(F.lit(c).alias("feature"), F.lit(None).cast("string").alias("label"), F.col(c).cast("double").alias("number")) for c in SERVING_NUMERICS]
    values = rows.select(F.explode(F.array(*text, *numbers)).alias("v")).select("v.*")
    return values.withColumns({"trained": F.lit(trained), "sent": F.lit(1 - trained)})


def scoring_drift(training: DataFrame, items: DataFrame) -> DataFrame:
    """One row per feature of the serving model: ``distance`` between training rows and
    items, and ``unseen``, how many items have a label that no training row has or a number
    outside the range of the training rows.

    Both sides have all features filled; repeats count.  Without rows on a side ``distance``
    is null, and without training rows every item is unseen.  Equal values are merged before
    anything is sorted, and the running shares are computed in pieces.
    """
    counts = _values(training, 1).unionByName(_values(items, 0)).groupBy("feature", "label", "number")
    counts = counts.agg(F.sum("trained").alias("trained"), F.sum("sent").alias("sent"))
    placed = number_rows(counts, ["feature", "number", "label"], within="feature")
    upto = running(placed, {"trained_upto": ("sum", "trained"), "sent_upto": ("sum", "sent")}, within="feature")
    totals = placed.groupBy("feature").agg(F.sum("trained").alias("train_rows"), F.sum("sent").alias("items"))
    # Six features, so a table of six rows.
    shares = upto.join(F.broadcast(totals), "feature")
    gap = lambda trained, sent: F.abs(F.try_divide(trained, "train_rows") - F.try_divide(sent, "items"))
    is_text = F.col("label").isNotNull()
    below, above = F.col("trained_upto") == 0, F.col("trained_upto") - F.col("trained") == F.col("train_rows")
    unseen = F.when(is_text, F.col("trained") == 0).otherwise(below | above)
    found = shares.groupBy("feature").agg(
        F.max("train_rows").alias("train_rows"),
        F.max("items").alias("items"),
        F.coalesce(F.sum(F.when(is_text, gap(F.col("trained"), F.col("sent")))) / 2, F.max(F.when(~is_text, gap(F.col("trained_upto"), F.col("sent_upto"))))).alias("distance"),
        F.sum(F.when(unseen, F.col("sent")).otherwise(0)).alias("unseen"),
    )
    features = training.sparkSession.createDataFrame([(c,) for c in [*SERVING_CATEGORICALS, *SERVING_NUMERICS]], "feature string")
    whole = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("train_rows", "items", "unseen")]
    return features.join(found, "feature", "left").select("feature", whole[0], whole[1], "distance", whole[2])
