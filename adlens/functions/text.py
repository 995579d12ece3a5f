"""Text cleanup as column expressions."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# White space for trimming: ASCII controls \t \n \v \f \r, the file, group, record
# and unit separators, space, next line, no-break space, the Unicode space separators,
# line and paragraph separators and the byte-order mark.
WHITESPACE = (
    "\t\n\x0b\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000\ufeff"
)


def strip_ws(c: Column) -> Column:
    """Removes leading and trailing white space (spaces, tabs, newlines, no-break spaces)."""
    return F.btrim(c, F.lit(WHITESPACE))


@F.arrow_udf(T.StringType())
def _without_marks(texts: pa.Array) -> pa.Array:
    parted = pc.utf8_normalize(pc.utf8_lower(texts), form="NFD")
    return pc.replace_substring_regex(parted, pattern=r"\p{Mn}+", replacement="")


def fold_text(c: Column) -> Column:
    """Lower case without accents: 'Sé' -> 'se'.  Spark cannot take accented letters
    apart, so Arrow's own text functions do it for a whole batch at once."""
    return _without_marks(c)


def is_blank(c: Column) -> Column:
    """True for null or text that is empty after stripping white space."""
    return c.isNull() | (strip_ws(c) == "")
