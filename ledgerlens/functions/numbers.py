"""Numbers held as text, and rates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed run of decimal digits: the only counter text accepted.
WHOLE_NUMBER_PATTERN = r"\A[+-]?[0-9]+\z"


def whole_number(text: Column | str, strict: bool = False) -> Column:
    """Read counter text as a 64-bit whole number.

    Blank text (empty or only spaces) reads as 0 and null stays null.  Other
    text must be an optionally signed run of digits that fits in 64 bits.
    Anything else becomes null, or, with ``strict=True``, fails the Spark job
    with an error naming the bad text, so a load never writes half-typed data.
    """
    c = F.col(text) if isinstance(text, str) else text
    parsed = F.when(c.rlike(WHOLE_NUMBER_PATTERN), c.try_cast("bigint"))
    result = F.when(c.isNull(), F.lit(None).cast("bigint")).when(F.trim(c) == "", F.lit(0).cast("bigint"))
    if strict:
        bad = F.raise_error(F.concat(F.lit("malformed counter text: '"), c, F.lit("'")))
        return result.when(parsed.isNotNull(), parsed).otherwise(bad.cast("bigint"))
    return result.otherwise(parsed)


def percent(part: Column | str, whole: Column | str) -> Column:
    """``part / whole * 100`` computed in double; null when either side is null or ``whole`` is 0."""
    p = F.col(part) if isinstance(part, str) else part
    w = F.col(whole) if isinstance(whole, str) else whole
    return F.try_divide(p.cast("double"), w.cast("double")) * F.lit(100.0)
