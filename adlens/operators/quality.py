"""Cleaning and profiling of the fact table.

Profiles are single aggregates over the table (one scan, partial aggregation on every
task) unpivoted to one row per column.  Exact quantiles use counts of equal values and
sums over ranges of values instead of gathering a column's values into one buffer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.functions import parsing
from adlens.functions.ratios import roas
from adlens.functions.text import is_blank, strip_ws
from adlens.operators.kpis import with_row_kpis
from adlens.operators.joins import attach_row
from adlens.schema import DATA_COLUMNS, MEASURES, REVENUE_PER_CONVERSION
from adlens.session import ensure_rdd_checkpoint_dir

REQUIRED = ["date", "platform", "campaign", "spend", "conversions"]
FILLED_DIMENSIONS = ["account", "country", "device"]
UNKNOWN = "unknown"

#: Whole rows that a task groups, on average.
ROWS_PER_TASK = 500_000
#: Whole rows that a task groups at most, on average.
MOST_ROWS_PER_TASK = 1_500_000

#: Up to so many distinct values a sketch lists them all.
EXACT_SKETCH_VALUES = 100


def _gathered(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """``df`` with rows that agree in ``cols`` (by default all) in one partition.

    Grouping whole rows needs memory for every distinct row of a task.  Most rows differ, so
    merging repeats before the shuffle would hold whole file splits and save nothing; after
    it a task holds one partition.  Their number follows the number of rows, which stored
    tables know without being read, so a larger table gets more partitions, not larger ones.

    Up to ``spark.shuffle.sort.bypassMergeThreshold`` partitions, a task writes its rows out as
    it reads them; for more it sorts them first, which holds whole file splits again.  So that
    number is passed only when partitions would get too large.
    """
    context, rows = df.sparkSession.sparkContext, df.count()
    unsorted = int(context.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    tasks = max(context.defaultParallelism, min(rows // ROWS_PER_TASK + 1, unsorted), rows // MOST_ROWS_PER_TASK + 1)
    return df.repartition(tasks, *(cols or df.columns))


def dedupe(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """One copy of each distinct row (nulls equal), by a shuffle on the row's columns."""
    rows = _gathered(df, subset)
    return rows.dropDuplicates(list(subset)) if subset else rows.distinct()


def clean_dataset(facts: DataFrame) -> DataFrame:
    """Modelling-ready rows: deduplicated, complete, filled, positive, with row KPIs.

    Steps in order: distinct over the ten data columns; drop rows missing date,
    platform, campaign, spend or conversions (blank text counts as missing); blank
    account, country and device become 'unknown'; missing measures become 0; keep
    positive spend and conversions; add revenue, cac and roas.
    """
    rows = dedupe(facts.select(*DATA_COLUMNS))
    complete = F.lit(True)
    for c in REQUIRED:
        complete = complete & (~is_blank(F.col(c)) if c in ("platform", "campaign") else F.col(c).isNotNull())
    rows = rows.where(complete)
    rows = rows.withColumns(
        {c: F.when(is_blank(F.col(c)), F.lit(UNKNOWN)).otherwise(F.col(c)) for c in FILLED_DIMENSIONS}
    )
    rows = rows.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast(rows.schema[c].dataType)) for c in MEASURES})
    rows = rows.where((F.col("conversions") > 0) & (F.col("spend") > 0))
    return with_row_kpis(rows)


def clean_export_records(records: DataFrame, distinct: Observation | None = None, complete: Observation | None = None) -> DataFrame:
    """Modelling-ready rows from export records, whose fields are all text.

    The same steps as ``clean_dataset``, on text: null and '' are one value, records
    without a real date go, and a measure that is no plain or exponent number is 0.
    Infinite measures, written or too large for a double, drop the record, so every
    measure is finite.  Once the result is computed, the two observations report as ``rows``
    how many were left after removing repeats and after dropping incomplete records.
    """
    rows = records.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in DATA_COLUMNS]).distinct()
    rows = rows.observe(distinct or Observation("distinct_records"), F.count("*").alias("rows"))
    for c in REQUIRED:
        rows = rows.where(~is_blank(F.col(c)))
    rows = rows.observe(complete or Observation("complete_records"), F.count("*").alias("rows"))
    rows = rows.withColumns({c: F.when(is_blank(F.col(c)), F.lit(UNKNOWN)).otherwise(F.col(c)) for c in FILLED_DIMENSIONS})
    rows = rows.withColumn("date", parsing.parse_load_date(F.col("date"))).where("date is not null")

    def number(c: str) -> Column:
        text = strip_ws(F.col(c))
        infinite = F.lower(text).rlike(r"^[+-]?inf(inity)?\z")
        return F.when(infinite, F.lit(float("inf"))).when(text.rlike(parsing.NUMBER_PATTERN), text.try_cast("double")).otherwise(0.0)

    rows = rows.withColumns({c: number(c) for c in MEASURES})
    for c in MEASURES:
        rows = rows.where(F.abs(F.col(c)) < float("inf"))
    rows = rows.where((F.col("conversions") > 0) & (F.col("spend") > 0))
    return with_row_kpis(rows).withColumn("revenue", F.col("conversions") * REVENUE_PER_CONVERSION).withColumn(
        "roas", roas("revenue", "spend")
    )


def table_shape(df: DataFrame) -> DataFrame:
    """Column position, name and type, with the table's row and column counts."""
    spark = df.sparkSession
    fields = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    schema = "position int, column_name string, data_type string"
    columns = spark.createDataFrame(fields, schema)
    count = df.agg(F.count(F.lit(1)).alias("row_count"))
    return attach_row(columns, count).withColumn("column_count", F.lit(len(fields)))


def _text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def _long_form(wide: DataFrame, names: Sequence[str], stats: Sequence[str]) -> DataFrame:
    """Turns one row of '<stat>__<column>' values into one row per column."""
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(n).alias("column_name"), *[F.col(f"{s}__{n}").alias(s) for s in stats])
                for n in names
            ]
        )
    )
    return wide.select(rows.alias("r")).select("r.*")


def null_counts(df: DataFrame) -> DataFrame:
    """Nulls per column, and blanks (text empty after trimming) per text column."""
    text = set(_text_columns(df))
    aggs = []
    for c in df.columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"null_count__{c}"))
        blank = F.count_if(F.col(c).isNotNull() & is_blank(F.col(c))) if c in text else F.lit(0).cast("long")
        aggs.append(blank.alias(f"blank_count__{c}"))
    return _long_form(df.agg(*aggs), df.columns, ["null_count", "blank_count"])


def cardinality(df: DataFrame, approximate: bool = False) -> DataFrame:
    """Distinct non-null values per text column, exact or by HyperLogLog sketch."""
    cols = _text_columns(df)
    if approximate:
        few = df.agg(*[_few_distinct(c).alias(c) for c in cols]).first()
        found = [F.lit(few[c]) if few[c] <= EXACT_SKETCH_VALUES else F.approx_count_distinct(c, 0.01) for c in cols]
        aggs = [n.alias(f"approx_distinct__{c}") for c, n in zip(cols, found)]
        return _long_form(df.agg(*aggs), cols, ["approx_distinct"])
    return distinct_counts(df, cols, "distinct_count")


def _few_distinct(c: str) -> Column:
    """Distinct values by a cheap sketch that lists its first values, so it is exact while
    they are few.  For many it depends on the order of rows; those columns are counted again
    by a sketch that keeps the largest hash of each slot.  Both merge map-side.  The sketch
    leaves out '', hence the prefix.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), F.col(c)), 12))


def distinct_counts(df: DataFrame, cols: Sequence[str], name: str = "distinct_count") -> DataFrame:
    """Exact distinct non-null values per column.

    Values of all columns are stacked as (column, value) pairs and deduplicated with
    one shuffle keyed on the pair, so the work spreads over every distinct value
    rather than one task per column.
    """
    def text(c: str) -> Column:
        # Two instants may have the same local time when clocks go back.
        value = F.unix_micros(c) if isinstance(df.schema[c].dataType, T.TimestampType) else F.col(c)
        return value.cast("string").alias("v")

    pairs = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), text(c)) for c in cols])).alias("p")).select("p.*")
    counted = (
        pairs.where(F.col("v").isNotNull()).distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias(name))
    )
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(counted, "column_name", "left").select(
        "column_name", F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)
    )


def duplicate_count(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, distinct rows and rows beyond the first of each identical group.

    One pass: identical rows are counted per group after a shuffle on all columns, then
    the group sizes are summed.
    """
    groups = _gathered(df).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    counts = groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return counts.select(
        F.lit(table_name).alias("table_name"),
        "rows",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows"),
    )


def first_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """The n earliest rows: date ascending with nulls last, ties broken by the other
    columns in table order, nulls first.  A top-n per task, then one small merge."""
    order = [F.col(df.columns[0]).asc_nulls_last()] + [F.col(c).asc_nulls_first() for c in df.columns[1:]]
    return df.orderBy(*order).limit(n)


def _stacked_measures(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x")) for c in cols])
        ).alias("p")
    ).select("p.*")


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """Linearly interpolated quantiles at positions p*(n-1) of each column's sorted
    non-null values, computed exactly without gathering a column in one place.

    Equal values are counted first, so a common value is one row from then on.  The
    counts are spread over tasks by ranges of values and written once to the checkpoint
    folder.  Sums per range tell which ranges hold the wanted positions, and only those
    are searched.  Returns column_name and q<100p> columns.
    """
    ensure_rdd_checkpoint_dir(df.sparkSession)
    values = _stacked_measures(df, cols).where(F.col("x").isNotNull())
    counted = values.groupBy("column_name", "x").agg(F.count(F.lit(1)).alias("n"))
    ranges = counted.repartitionByRange("column_name", "x").withColumn("range", F.spark_partition_id()).checkpoint()

    column = Window.partitionBy("column_name")
    ends = ranges.groupBy("column_name", "range").agg(F.sum("n").alias("held")).select(
        "column_name",
        "range",
        (F.sum("held").over(column.orderBy("range")) - F.col("held")).alias("before"),
        F.sum("held").over(column).alias("total"),
        "held",
    )
    place = F.col("p") * (F.col("total") - 1)
    wanted = (
        ends.withColumn("p", F.explode(F.array(*map(F.lit, probs))))
        .withColumns({"low": F.floor(place), "share": place - F.floor(place)})
        .withColumn("at", F.explode(F.array("low", F.col("low") + 1)))
        .where((F.col("at") >= F.col("before")) & (F.col("at") < F.col("before") + F.col("held")))
        .groupBy("column_name", "range", "before")
        .agg(F.collect_list(F.struct("p", "low", "share", "at")).alias("wanted"))  # two a quantile at most
    )
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("column_name", "range").orderBy("x"))
    found = (
        ranges.join(F.broadcast(wanted), ["column_name", "range"])
        .withColumn("upto", upto)
        .select("column_name", "x", "n", "upto", F.inline("wanted"))
        .where((F.col("at") < F.col("upto")) & (F.col("at") >= F.col("upto") - F.col("n")))
    )
    low, high = (F.max(F.when(F.col("at") == F.col("low") + i, F.col("x"))) for i in (0, 1))
    share = F.max("share")
    value = F.when(high.isNull() | (share == 0), low).otherwise(low + (high - low) * share)
    quantiles = found.groupBy("column_name", "p").agg(value.alias("v"))
    return quantiles.groupBy("column_name").agg(
        *[F.max(F.when(F.col("p") == p, F.col("v"))).alias(f"q{int(round(p * 100))}") for p in probs]
    )


def summary_stats(df: DataFrame, cols: Sequence[str] = tuple(MEASURES)) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles and max per column."""
    cols = list(cols)
    moments = []
    for c in cols:
        x = F.col(c).cast("double")
        moments += [
            F.count(x).alias(f"count__{c}"),
            F.avg(x).alias(f"mean__{c}"),
            F.stddev_samp(x).alias(f"std__{c}"),
            F.min(x).alias(f"min__{c}"),
            F.max(x).alias(f"max__{c}"),
        ]
    stats = ["count", "mean", "std", "min", "max"]
    basic = _long_form(df.agg(*moments), cols, stats)
    quart = exact_quantiles(df, cols, [0.25, 0.5, 0.75])
    return basic.join(quart, "column_name", "left").select(
        "column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max"
    )


def approx_quartiles(df: DataFrame, cols: Sequence[str] = tuple(MEASURES), accuracy: int = 10000) -> DataFrame:
    """Quartiles within rank error 1/accuracy, by mergeable sketches in one pass."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        q = F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy)
        aggs += [
            F.min(x).alias(f"min__{c}"),
            q[0].alias(f"q25__{c}"),
            q[1].alias(f"q50__{c}"),
            q[2].alias(f"q75__{c}"),
            F.max(x).alias(f"max__{c}"),
        ]
    return _long_form(df.agg(*aggs), list(cols), ["min", "q25", "q50", "q75", "max"])


def profile_report(df: DataFrame) -> DataFrame:
    """Per column: type, nulls and exact distinct values; with table-wide row and
    duplicate counts.

    Everything comes from one grouping of identical rows (one scan, repeats merged
    map-side, one shuffle): a group's size gives the row and duplicate counts and,
    summed where a column is null, the null counts; the distinct values of a column
    are the same among the groups as among the rows.  Both uses of the groups share
    their shuffle.  Types come from the schema, without reading data.
    """
    size = "_rows_in_group"
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(size))
    zero = F.lit(0).cast("long")
    wide = groups.agg(
        *[F.coalesce(F.sum(F.when(F.col(c).isNull(), F.col(size))), zero).alias(f"null_count__{c}") for c in df.columns],
        F.coalesce(F.sum(size), zero).alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    nulls = _long_form(wide, df.columns, ["null_count"])
    totals = wide.select("row_count", (F.col("row_count") - F.col("distinct_rows")).alias("duplicate_rows"))
    # Every group has a size of at least one; reading it keeps this branch on the same
    # grouping as the one above (not a pruned copy), so the two share its shuffle.
    distinct = distinct_counts(groups.where(F.col(size) > 0).drop(size), df.columns)
    fields = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    shape = df.sparkSession.createDataFrame(fields, "position int, column_name string, data_type string")
    per_column = shape.join(nulls, "column_name").join(distinct, "column_name")
    return (
        attach_row(per_column, totals)
        .orderBy("position")
        .select("column_name", "data_type", "null_count", "distinct_count", "row_count", "duplicate_rows")
    )


def standardize(df: DataFrame, cols: Sequence[str] = tuple(MEASURES)) -> DataFrame:
    """z = (x - mean) / population std per column over all rows; 0 when std is 0."""
    stats = df.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"_m_{c}") for c in cols],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"_s_{c}") for c in cols],
    )
    out = attach_row(df, stats)
    for c in cols:
        x = F.col(c).cast("double")
        s = F.col(f"_s_{c}")
        out = out.withColumn(f"z_{c}", F.when(s == 0, F.lit(0.0)).otherwise((x - F.col(f"_m_{c}")) / s))
    return out.drop(*[f"_m_{c}" for c in cols], *[f"_s_{c}" for c in cols])
