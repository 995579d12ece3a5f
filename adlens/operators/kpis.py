"""Row and daily KPIs over the fact table.

KPIs of a group are always ratios of sums, never means of row ratios:
CAC = spend / conversions, ROAS = revenue / spend, revenue = 100 x conversions.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.ratios import cac, revenue, roas, safe_ratio
from adlens.schema import COUNT_MEASURES, MEASURES, MONEY


def with_row_kpis(df: DataFrame) -> DataFrame:
    """Adds revenue, cac and roas to every row; null on a zero or null divisor."""
    return df.withColumns(
        {
            "revenue": revenue("conversions"),
        }
    ).withColumns(
        {
            "cac": cac("spend", "conversions"),
            "roas": roas("revenue", "spend"),
        }
    )


def with_funnel_ratios(df: DataFrame) -> DataFrame:
    """Adds click-through rate, cost per click, conversion rate and cost per mille."""
    return df.withColumns(
        {
            "ctr": safe_ratio("clicks", "impressions"),
            "cpc": safe_ratio("spend", "clicks"),
            "cvr": safe_ratio("conversions", "clicks"),
            "cpm": safe_ratio("spend", F.col("impressions").cast("double") / 1000.0),
        }
    )


def daily_kpis(facts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Daily spend, conversions, revenue, CAC and ROAS per series key and date.

    Runs on the raw table: repeats count, nulls count as 0, rows without a date are
    ignored.  The aggregate is partial on each scan task, so only one row per
    (key, date) and task crosses the shuffle.
    """
    by = list(by)
    daily = (
        facts.where(F.col("date").isNotNull())
        .groupBy(*by, "date")
        .agg(
            F.coalesce(F.sum("spend"), F.lit(0)).cast(MONEY).alias("spend"),
            F.coalesce(F.sum("conversions"), F.lit(0)).cast("long").alias("conversions"),
        )
    )
    return daily.withColumn("revenue", revenue("conversions")).select(
        *by,
        "date",
        "spend",
        "conversions",
        "revenue",
        cac("spend", "conversions").alias("cac"),
        roas("revenue", "spend").alias("roas"),
    )


def segment_kpis(facts: DataFrame, by: Sequence[str] = ("platform", "country", "device")) -> DataFrame:
    """Sums and efficiency ratios per segment over the whole table."""
    by = list(by)
    sums = facts.groupBy(*by).agg(
        F.coalesce(F.sum("spend"), F.lit(0)).cast(MONEY).alias("spend"),
        F.coalesce(F.sum("clicks"), F.lit(0)).cast("long").alias("clicks"),
        F.coalesce(F.sum("impressions"), F.lit(0)).cast("long").alias("impressions"),
        F.coalesce(F.sum("conversions"), F.lit(0)).cast("long").alias("conversions"),
    )
    sums = sums.withColumn("revenue", revenue("conversions"))
    return sums.select(
        *by,
        "spend",
        "clicks",
        "impressions",
        "conversions",
        "revenue",
        cac("spend", "conversions").alias("cac"),
        roas("revenue", "spend").alias("roas"),
        safe_ratio("clicks", "impressions").alias("ctr"),
        safe_ratio("spend", "clicks").alias("cpc"),
        safe_ratio("conversions", "clicks").alias("cvr"),
        safe_ratio("spend", F.col("impressions").cast("double") / 1000.0).alias("cpm"),
    )


def trend_table(daily: DataFrame, metrics: Sequence[str] = ("cac", "roas", "spend", "conversions")) -> DataFrame:
    """Daily KPIs laid out long as (date, metric, value) for charting."""
    wide = daily.select("date", *[F.col(m).cast("double").alias(m) for m in metrics])
    return wide.unpivot("date", list(metrics), "metric", "value")


def available_months(facts: DataFrame) -> DataFrame:
    """Months present in the table with first and last observed day and row count.

    Newest month first; rows without a date form one group, listed last.
    """
    months = facts.groupBy(F.trunc("date", "month").alias("data_month")).agg(
        F.min("date").alias("month_start"),
        F.max("date").alias("month_end"),
        F.count(F.lit(1)).alias("record_count"),
    )
    # The month table is bounded by the calendar span, so a global window is cheap.
    total = F.count(F.lit(1)).over(Window.partitionBy(F.lit(0)))
    return months.withColumn("total_months", total).orderBy(F.col("data_month").desc_nulls_last())


CUBE_DIMENSIONS = ("platform", "country", "device")


def monthly_cube(facts: DataFrame) -> DataFrame:
    """KPIs per month for every subset of platform, country and device.

    ``grouped_by`` names the subset, '' being the month's total; dimensions outside it
    are null, which tells nothing by itself since stored labels may be null too.  The
    facts are summed once per finest group, and the subsets are built from those sums.
    """
    month = F.trunc("date", "month").alias("month")
    finest = facts.where("date is not null").groupBy(month, *CUBE_DIMENSIONS).agg(*[F.sum(c).alias(c) for c in MEASURES])
    subsets = [[F.col("month"), *map(F.col, some)] for n in range(4) for some in combinations(CUBE_DIMENSIONS, n)]
    inside = [F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE_DIMENSIONS]
    sums = finest.groupingSets(subsets, "month", *CUBE_DIMENSIONS).agg(
        F.concat_ws(",", *inside).alias("grouped_by"),
        F.coalesce(F.sum("spend"), F.lit(0)).cast(MONEY).alias("spend"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in COUNT_MEASURES],
    )
    rated = with_funnel_ratios(with_row_kpis(sums))
    return rated.select(
        "month", "grouped_by", *CUBE_DIMENSIONS, *MEASURES, "revenue", "cac", "roas", "ctr", "cpc", "cvr", "cpm"
    )
