"""Looking ahead: how to split a budget over segments, and what the next weeks will bring."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.dates import weekday_monday0
from adlens.operators.features import latest_date
from adlens.operators.joins import attach_row
from adlens.operators.kpis import daily_kpis
from adlens.schema import MONEY
from adlens.session import ensure_rdd_checkpoint_dir

SEGMENT = ("platform", "country", "device")

BUDGET_DAYS = 90
#: Days with spend and conversions that a segment needs before its budget is moved.
LEAST_DAYS = 14
#: A proposed budget stays between these multiples of the current one.
LEAST_CHANGE, MOST_CHANGE = 0.5, 2.0
#: Prices tried at once, and how often the range between two of them is narrowed.
PRICES, NARROWINGS = 256, 6

FORECAST_DAYS = 28


def _as_date(facts: DataFrame, as_of) -> dt.date | None:
    """The given day, by default the latest of the facts."""
    if as_of is None:
        return latest_date(facts).first()["as_of"]
    return as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)


def _log_spend(price: Column) -> Column:
    """Log of the budget at which one more unit of money brings ``price`` (a logarithm too)
    conversions, within the bounds of the segment."""
    b = F.col("elasticity")
    free = F.log("days") + (F.col("_a") + F.log(b) - price) / (1 - b)
    current = F.log("current_spend")
    return F.greatest(F.least(free, current + F.log(F.lit(MOST_CHANGE))), current + F.log(F.lit(LEAST_CHANGE)))


def allocate_budget(facts: DataFrame, as_of=None, by: Sequence[str] = SEGMENT) -> DataFrame:
    """The split of the last 90 days' budget over segments that brings the most conversions.

    Each segment's daily conversions follow ``e^a * spend^b``; ``elasticity`` b is fitted to
    its days with both spend and conversions.  Only segments with 14 such days and an
    elasticity between 0 and 1 (more money helps, but less and less) get another budget, at
    least half and at most twice the current one.  The total stays the same.

    At the best split every segment that is not at a bound gains the same from one more
    unit of money.  That common price is searched for over all segments at once: each pass
    sums the budgets at many prices in one job and goes on between two neighbours.
    """
    as_of, by = _as_date(facts, as_of), list(by)
    ensure_rdd_checkpoint_dir(facts.sparkSession)
    end = F.lit(as_of).cast("date")
    days = daily_kpis(facts.where(F.col("date").between(F.date_sub(end, BUDGET_DAYS - 1), end)), by).where("spend > 0 and conversions > 0")
    days = days.select(*by, "spend", F.log(F.col("spend").cast("double")).alias("_x"), F.log("conversions").alias("_y"))
    varies = F.min("spend") < F.max("spend")
    fitted = days.groupBy(*by).agg(
        F.count(F.lit(1)).alias("days"),
        F.when(varies, F.regr_slope("_y", "_x")).alias("elasticity"),
        F.when(varies, F.regr_intercept("_y", "_x")).alias("_a"),
        F.sum("spend").cast("double").alias("current_spend"),
    )
    movable = F.coalesce((F.col("days") >= LEAST_DAYS) & (F.col("elasticity") > 0) & (F.col("elasticity") < 1), F.lit(False))
    fitted = fitted.withColumn("_movable", movable).checkpoint()

    moved = fitted.where("_movable")
    gain = lambda change: F.col("_a") + F.log("elasticity") + (F.col("elasticity") - 1) * (F.log("current_spend") + F.log(F.lit(change)) - F.log("days"))
    low, high, total = moved.agg(F.min(gain(MOST_CHANGE)), F.max(gain(LEAST_CHANGE)), F.sum("current_spend")).first()
    columns = [*by, "days", "elasticity", "current_spend"]
    if total is None:
        return fitted.select(*columns, F.col("current_spend").alias("proposed_spend"))
    budgets = None
    for _ in range(NARROWINGS):
        prices = [low + (high - low) * i / PRICES for i in range(PRICES)] + [high]
        tried = moved.select("*", F.posexplode(F.array(*map(F.lit, prices))).alias("_i", "_price"))
        sums = dict(tried.groupBy("_i").agg(F.sum(F.exp(_log_spend(F.col("_price"))))).collect())
        # Budgets fall as the price rises; the last that still spends the total is the lower end.
        i = max((i for i in range(PRICES) if sums[i] >= total), default=0)
        low, high, budgets = prices[i], prices[i + 1], (sums[i], sums[i + 1])
    # Between the two last prices budgets are mixed, so that they add up to the total.
    share = min(max((total - budgets[1]) / (budgets[0] - budgets[1]), 0.0), 1.0) if budgets[0] > budgets[1] else 1.0
    proposed = share * F.exp(_log_spend(F.lit(low))) + (1 - share) * F.exp(_log_spend(F.lit(high)))
    return fitted.select(*columns, F.when(F.col("_movable"), proposed).otherwise(F.col("current_spend")).alias("proposed_spend"))


def forecast(facts: DataFrame, as_of=None, by: Sequence[str] = SEGMENT) -> DataFrame:
    """Daily spend and conversions of every segment for the four weeks after ``as_of``, and
    for the four weeks up to it as if they were not known yet ('backtest').

    A segment is expected to go on at its level of the four weeks before, raised or lowered
    on each weekday as all segments together were.  Single segments are too noisy to tell
    their own weekdays or trends.  Days without facts count as 0, and a prediction is never
    below 0.  ``actual_*`` are null for days to come.
    """
    as_of, by = _as_date(facts, as_of), list(by)
    end, measures = F.lit(as_of).cast("date"), ("spend", "conversions")
    recent = F.col("date") > F.date_sub(end, 2 * FORECAST_DAYS)
    # What the days tell: the older half is the backtest's past, the newer that of the forecast.
    part = F.when(F.col("date") > F.date_sub(end, FORECAST_DAYS), F.lit("forecast")).otherwise(F.lit("backtest"))

    known = facts.where(F.col("date") <= end)
    weekdays = known.where(recent).groupBy(part.alias("part"), weekday_monday0(F.col("date")).alias("weekday")).agg(
        *[F.greatest(F.coalesce(F.sum(m), F.lit(0)).cast("double"), F.lit(0.0)).alias(m) for m in measures]
    )
    # At most two parts of seven weekdays.
    weekdays = weekdays.agg(F.collect_list(F.struct("part", "weekday", *measures)).alias("_weekdays"))

    days = known.groupBy(*by, F.when(recent, F.col("date")).alias("date")).agg(
        F.coalesce(F.sum("spend"), F.lit(0)).cast(MONEY).alias("spend"), F.coalesce(F.sum("conversions"), F.lit(0)).cast("long").alias("conversions")
    )
    # A segment has at most 56 recent days, and one row for all earlier ones.
    day = F.when(F.col("date").isNotNull(), F.struct(F.col("date"), F.struct(*measures)))
    levels = [F.sum(F.when(recent & (part == p), F.col(m))).cast("double").alias(f"_{p}_{m}") for p in ("backtest", "forecast") for m in measures]
    segments = days.groupBy(*by).agg(F.map_from_entries(F.collect_list(day)).alias("_days"), *levels)

    ahead = F.explode(F.sequence(F.date_sub(end, FORECAST_DAYS - 1), F.date_add(end, FORECAST_DAYS))).alias("date")
    rows = attach_row(segments, weekdays).select("*", ahead)
    target = F.when(F.col("date") > end, F.lit("forecast")).otherwise(F.lit("backtest"))
    rows = rows.withColumns({"part": target, "_weekday": weekday_monday0(F.col("date"))})

    def predicted(m: str) -> Column:
        total = lambda keep: F.aggregate(F.filter("_weekdays", keep), F.lit(0.0), lambda sum_, w: sum_ + w[m])
        whole = total(lambda w: w["part"] == F.col("part"))
        weekday = total(lambda w: (w["part"] == F.col("part")) & (w["weekday"] == F.col("_weekday")))
        level = F.coalesce(F.when(F.col("part") == "forecast", F.col(f"_forecast_{m}")).otherwise(F.col(f"_backtest_{m}")), F.lit(0.0)) / FORECAST_DAYS
        return F.greatest(level * F.when(whole > 0, 7 * weekday / whole).otherwise(1.0), F.lit(0.0)).alias(f"predicted_{m}")

    actual = F.try_element_at("_days", F.col("date"))
    past = F.col("part") == "backtest"
    return rows.select(
        "part", *by, "date", predicted("spend"), predicted("conversions"),
        F.when(past, F.coalesce(actual["spend"], F.lit(0).cast(MONEY))).alias("actual_spend"),
        F.when(past, F.coalesce(actual["conversions"], F.lit(0).cast("long"))).alias("actual_conversions"),
    )
