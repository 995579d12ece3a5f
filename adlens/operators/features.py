"""Training rows, label dictionaries, encodings and time-aware splits.

Rows are numbered in time order without a global single-task window: a distributed
sort range-partitions the rows, and a row's position is its partition's offset plus
its place within the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from adlens.functions.dates import weekday_monday0
from adlens.functions.ratios import revenue, roas
from adlens.operators.joins import MAX_BROADCAST_BYTES, attach_row, fits_broadcast
from adlens.operators.ordering import number_rows
from adlens.schema import DIMENSIONS, SERVING_CATEGORICALS

TRAINING_WINDOW_DAYS = 90
TRAINING_ORDER = ["date", "platform", "account", "country", "device", "spend", "impressions", "conversions"]


def latest_date(facts: DataFrame) -> DataFrame:
    """One row, one column ``as_of``: the latest non-null date of the table."""
    return facts.agg(F.max("date").alias("as_of"))


def training_set(facts: DataFrame, as_of=None, observation: Observation | None = None) -> DataFrame:
    """Rows of the trailing 90 days (no upper bound) with positive spend and
    conversions: date, the four categorical features as stored, spend and
    impressions as doubles, conversions and the ROAS label.

    Rows missing a feature are dropped; when ``observation`` is given it records how
    many, as ``dropped_missing_features``, once the result is computed.
    """
    if as_of is None:
        # Read first and given as a value, so that the scan skips all older rows.
        as_of = latest_date(facts).first()["as_of"]
    rows = facts.where(
        (F.col("date") >= F.date_sub(F.lit(as_of).cast("date"), TRAINING_WINDOW_DAYS))
        & (F.col("spend") > 0)
        & F.col("conversions").isNotNull()
        & (F.col("conversions") > 0)
    )
    rows = rows.select(
        "date",
        *SERVING_CATEGORICALS,
        F.col("spend").cast("double").alias("spend"),
        F.col("impressions").cast("double").alias("impressions"),
        "conversions",
        roas(revenue("conversions"), "spend").alias("roas"),
    )
    features = [*SERVING_CATEGORICALS, "spend", "impressions"]
    complete = F.lit(True)
    for c in features:
        complete = complete & F.col(c).isNotNull()
    if observation is not None:
        rows = rows.observe(
            observation, F.count_if(~complete).alias("dropped_missing_features"), F.count(F.lit(1)).alias("rows_in")
        )
    return rows.where(complete)


def with_calendar(df: DataFrame) -> DataFrame:
    """Adds year, month and weekday (Monday 0 ... Sunday 6) of ``date``."""
    return df.withColumns(
        {
            "year": F.year("date"),
            "month": F.month("date"),
            "dow": weekday_monday0(F.col("date")),
        }
    )


def label_codes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Label dictionaries: (column_name, label, code) with each column's distinct
    labels numbered 0, 1, ... in code-point order.  Nulls are not labels.

    The distinct (column, label) pairs are found with one shuffle and numbered by a
    distributed sort, so a column with very many labels (campaigns, accounts) is not
    ranked in one task.
    """
    pairs = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("label")) for c in cols])
        ).alias("p")
    ).select("p.*")
    labels = pairs.where(F.col("label").isNotNull()).distinct()
    coded = number_rows(labels, ["column_name", "label"], "code", within="column_name")
    return coded.select("column_name", "label", F.col("code").cast("int").alias("code"))


def encode_labels(df: DataFrame, codes: DataFrame, cols: Sequence[str], unseen: int = -1, suffix: str = "_code") -> DataFrame:
    """Adds ``<col><suffix>`` from the dictionaries; labels not in them get ``unseen``.

    Each lookup is an equi-join on the label.  A dictionary is broadcast after a
    check of its row count and the bytes of its labels, so a label carried by a large share of the rows costs
    nothing extra; a dictionary beyond the bound is shuffle-joined, where the
    adaptive planner splits skewed partitions of the rows.
    """
    small = fits_broadcast(codes) and (codes.agg(F.sum(F.octet_length("label"))).first()[0] or 0) <= MAX_BROADCAST_BYTES
    out = df
    for c in cols:
        d = codes.where(F.col("column_name") == c).select(F.col("label").alias(f"_l_{c}"), F.col("code").alias(f"_c_{c}"))
        d = F.broadcast(d) if small else d
        out = out.join(d, out[c] == d[f"_l_{c}"], "left")
        out = out.withColumn(f"{c}{suffix}", F.coalesce(F.col(f"_c_{c}"), F.lit(unseen)).cast("int"))
        out = out.drop(f"_l_{c}", f"_c_{c}")
    return out


def one_hot_positions(df: DataFrame, cols: Sequence[str] = tuple(DIMENSIONS)) -> DataFrame:
    """Adds ``size`` and ``hot``: the dictionaries of ``cols`` laid end to end, and
    each row's active indicator positions, one per column, ascending."""
    codes = label_codes(df, cols)
    sizes = codes.groupBy("column_name").agg(F.count(F.lit(1)).alias("n"))
    order = F.create_map(*[x for i, c in enumerate(cols) for x in (F.lit(c), F.lit(i))])
    w = Window.orderBy(order[F.col("column_name")]).rowsBetween(Window.unboundedPreceding, -1)
    # The offsets table has one row per column.
    offsets = sizes.select(
        "column_name",
        F.coalesce(F.sum("n").over(w), F.lit(0)).alias("offset"),
        F.sum("n").over(Window.partitionBy(F.lit(0))).alias("size"),
    )
    placed = codes.join(F.broadcast(offsets), "column_name").select(
        "column_name", "label", (F.col("code") + F.col("offset")).cast("int").alias("pos"), "size"
    )
    out = encode_labels(df, placed.select("column_name", "label", F.col("pos").alias("code")), cols, suffix="_pos")
    size = placed.agg(F.max("size").cast("int").alias("size"))
    out = attach_row(out, size)
    hot = F.array_sort(F.array(*[F.col(f"{c}_pos") for c in cols]))
    return out.withColumn("hot", hot).drop(*[f"{c}_pos" for c in cols])


def positions(df: DataFrame, order: Sequence[str], name: str = "position") -> DataFrame:
    """Numbers rows 0 .. n-1 in ``order`` (ascending) with a distributed sort; see
    ``ordering.number_rows``."""
    return number_rows(df, order, name)


def chronological_positions(rows: DataFrame, order: Sequence[str] = tuple(TRAINING_ORDER)) -> DataFrame:
    """Training rows numbered in time order, ties broken by the remaining features."""
    out = positions(rows, order)
    return out.select("position", *rows.columns)


def _with_count(df: DataFrame) -> DataFrame:
    return attach_row(df, df.agg(F.count(F.lit(1)).alias("_n")))


def time_split(ranked: DataFrame, train_fraction: float = 0.8, max_test_rows: int | None = None) -> DataFrame:
    """Adds ``split``: positions below the cut are 'train', the rest 'test'.

    The cut is floor(train_fraction * n); with ``max_test_rows`` it is
    min(max(cut, n - max_test_rows), n - 1), so the test set is capped but never empty.
    """
    out = _with_count(ranked)
    n = F.col("_n")
    cut = F.floor(F.lit(train_fraction) * n)
    if max_test_rows is not None:
        cut = F.least(F.greatest(cut, n - max_test_rows), n - 1)
    split = F.when(F.col("position") < cut, F.lit("train")).otherwise(F.lit("test"))
    return out.withColumn("split", split).drop("_n")


def random_split(rows: DataFrame, test_fraction: float = 0.1, seed: int = 42, cols: Sequence[str] | None = None) -> DataFrame:
    """Adds ``split``: a row is 'test' with probability ``test_fraction``, decided by a
    seeded hash of its own values, so reruns and identical rows agree."""
    cols = list(cols or rows.columns)
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    u = F.col("_u")
    out = rows.withColumn("_u", h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53))
    return out.withColumn("split", F.when(u < test_fraction, F.lit("test")).otherwise(F.lit("train"))).drop("_u")


def time_folds(ranked: DataFrame, k: int = 5) -> DataFrame:
    """Expanding-window folds: s = n // (k + 1); fold i tests positions
    [n - (k - i + 1) s, n - (k - i) s) and trains on every earlier position."""
    n_df = ranked.agg(F.count(F.lit(1)).alias("n"))
    folds = n_df.select("n", F.explode(F.sequence(F.lit(1), F.lit(k))).alias("fold"))
    s = F.floor(F.col("n") / (k + 1))
    folds = folds.select(
        F.col("fold").cast("int").alias("fold"),
        (F.col("n") - (k - F.col("fold") + 1) * s).cast("long").alias("test_start"),
        (F.col("n") - (k - F.col("fold")) * s).cast("long").alias("test_end"),
        s.cast("long").alias("test_rows"),
    ).where(F.col("test_rows") > 0)
    dates = ranked.select("position", "date")
    last_train = dates.select((F.col("position") + 1).alias("test_start"), F.col("date").alias("last_train_date"))
    first_test = dates.select(F.col("position").alias("test_start"), F.col("date").alias("first_test_date"))
    out = folds.join(last_train, "test_start", "left").join(first_test, "test_start", "left")
    return out.select(
        "fold",
        F.col("test_start").alias("train_rows"),
        "test_start",
        "test_end",
        "test_rows",
        "last_train_date",
        "first_test_date",
    )


