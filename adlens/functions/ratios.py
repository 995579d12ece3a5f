"""KPI arithmetic as native column expressions.

Every ratio is null on a zero or null divisor, never an error or infinity, so the
expressions are safe under ANSI mode and stay inside whole-stage code generation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlens.schema import MONEY, REVENUE_PER_CONVERSION


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(numerator, denominator) -> Column:
    """numerator / denominator as a double; null when the divisor is 0 or null."""
    n = col(numerator).cast("double")
    d = col(denominator).cast("double")
    return F.when(d != 0, n / d)


def revenue(conversions="conversions") -> Column:
    """Revenue derived from conversions, as a bigint."""
    return (col(conversions) * F.lit(REVENUE_PER_CONVERSION)).cast("long")


def cac(spend="spend", conversions="conversions") -> Column:
    """Customer acquisition cost: spend per conversion."""
    return safe_ratio(spend, conversions)


def roas(revenue_col, spend="spend") -> Column:
    """Return on ad spend: revenue per unit of spend."""
    return safe_ratio(revenue_col, spend)


def pct_delta(second, first) -> Column:
    """(second - first) / first * 100, rounded to 2 places; null on a zero or null base."""
    s = col(second).cast("double")
    f = col(first).cast("double")
    return round_half_up(F.when(f != 0, (s - f) / f * 100.0), 2)


def round_half_up(c, places: int) -> Column:
    """Rounds half away from zero on the value's shortest decimal text, so 1.005 -> 1.01."""
    return F.round(col(c), places)


def zero_money() -> Column:
    return F.lit(0).cast(MONEY)


def money_sum(c="spend") -> Column:
    return F.sum(col(c)).cast(MONEY)
