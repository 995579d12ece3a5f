"""Budget proposals and forecasts over a warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators import budgets
from adlens.sources import tables


def budget_allocation(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """The last 90 days' budget, split over platform, country and device to bring the most
    conversions."""
    return budgets.allocate_budget(tables.facts(spark, base_dir), as_of)


def forecast_segments(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Daily spend and conversions of each segment for the next four weeks, with a backtest."""
    return budgets.forecast(tables.facts(spark, base_dir), as_of)
