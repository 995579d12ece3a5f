"""The loader's parsing rules for raw export fields, as native column expressions.

Raw exports carry numbers in many spellings ('1,234.56', '1.234,56', '$120', '12abc',
'1e3').  These rules decide what a field means; the ingest, profiling and scoring jobs
all share them so that a value is read the same way everywhere.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlens.functions.dates import parse_strict_date
from adlens.functions.text import WHITESPACE, strip_ws
from adlens.schema import MONEY

# A decimal or exponent number, with optional sign: '12', '-5.00', '.5', '1.', '1e3'.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A signed integer: '-1', '+20082'.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# European grouping: dots between thousands and a decimal comma, '1.234,56'.
EUROPEAN_PATTERN = r"^[0-9]{1,3}(\.[0-9]{3})+,[0-9]+$"
# Leading white space, then a sign and digits: the integer prefix of a count field.
INTEGER_PREFIX = f"^[{WHITESPACE}]*([+-]?[0-9]+)"


def parse_count(raw: Column) -> Column:
    """A count field: commas removed, the leading signed integer read.

    '20,082' -> 20082, '12abc' -> 12, '3.0' -> 3, '1e3' -> 1, '-1' -> -1;
    null, '' or no leading digits -> null.
    """
    return F.regexp_extract(F.replace(raw, F.lit(",")), INTEGER_PREFIX, 1).try_cast("bigint")


def parse_amount(raw: Column) -> Column:
    """A money field as decimal(38,9).

    '1.234,56' -> 1234.56 (European grouping); otherwise commas are removed and the
    whole trimmed text read as a decimal or exponent number: '12,5' -> 125,
    '1e3' -> 1000, '-5.00' -> -5, white space only -> 0; '$120' or 'abc' -> null.
    """
    text = strip_ws(raw)
    european = F.translate(text, ",.", ".")
    plain = F.replace(text, F.lit(","))
    parsed = (
        F.when(text.rlike(EUROPEAN_PATTERN), european.try_cast(MONEY))
        .when(plain == "", F.lit(0).cast(MONEY))
        .when(plain.rlike(NUMBER_PATTERN), plain.try_cast(MONEY))
    )
    return F.when(raw != "", parsed)


def parse_load_date(raw: Column) -> Column:
    """A date field: null or '' -> null; otherwise a real yyyy-M-d date after trimming,
    or null when it is not one (see ``date_is_valid``)."""
    return parse_strict_date(strip_ws(raw))


def date_is_valid(raw: Column) -> Column:
    """False only when a non-empty date field is not a real yyyy-M-d date."""
    return raw.isNull() | (raw == "") | parse_load_date(raw).isNotNull()


def normalize_dimension(raw: Column) -> Column:
    """Missing -> '', otherwise outer white space stripped; case kept."""
    return F.coalesce(strip_ws(raw), F.lit(""))


def strip_to_number(raw: Column) -> Column:
    """Keeps only digits, '.' and '-', then reads a number: '$120' -> 120,
    '1,200.50' -> 1200.5, '1e3' -> 13, '1.2.3' -> null."""
    kept = F.regexp_replace(raw, "[^0-9.-]", "")
    return F.when(kept.rlike(NUMBER_PATTERN), kept.try_cast("double"))


def plain_number_text(value: Column) -> Column:
    """Shortest plain text of a number: 120.000 -> '120', 1234.560 -> '1234.56'."""
    # A plain cast may write tiny numbers as 0E-9, so their decimals are taken from behind a one.
    decimals = F.substring((F.abs(value) + 1).cast("string"), 2, 40)
    small = F.concat(F.when(value < 0, F.lit("-0")).otherwise(F.lit("0")), decimals)
    text = F.when(F.abs(value) < 1, small).otherwise(value.cast("string"))
    return F.when(
        text.contains("."), F.regexp_replace(F.regexp_replace(text, "0+$", ""), r"\.$", "")
    ).otherwise(text)


def string_hash31(text: Column) -> Column:
    """h = 31*h + c over UTF-16 code units with signed 32-bit wrap, as decimal text
    (the JVM's String hash code, called directly)."""
    return F.reflect(F.lit("java.util.Objects"), F.lit("hashCode"), text)
