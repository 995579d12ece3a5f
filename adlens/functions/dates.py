"""Date parsing and calendar parts as native column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date written year-month-day with one- or two-digit month and day, nothing else.
STRICT_DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def parse_strict_date(text: Column) -> Column:
    """A real calendar date written exactly yyyy-M-d, else null ('2025-02-30' -> null)."""
    return F.when(text.rlike(STRICT_DATE_PATTERN), text.try_cast("date"))


def weekday_monday0(date: Column) -> Column:
    """Weekday with Monday 0 ... Sunday 6."""
    return F.weekday(date)
