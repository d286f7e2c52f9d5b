"""Calendar predicates and labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels for the part of the month a day falls in: days 1-10, 11-20 and 21-31.
EARLY_MONTH, MID_MONTH, END_MONTH = "Early Month", "Mid Month", "End Month"
# Labels for the type of day: Saturday or Sunday versus Monday to Friday.
WEEKEND, WEEKDAY = "Weekend", "Weekday"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_year_predicate(date: Column | str, year: int, timestamp: bool = False) -> Column:
    """``date`` lies in calendar ``year``, written as a half-open range.

    A range (rather than ``year(date) = y``) is pushed down to the Parquet
    reader, so row groups and files outside the year are skipped.
    """
    lo, hi = dt.date(year, 1, 1), dt.date(year + 1, 1, 1)
    if timestamp:
        lo, hi = dt.datetime(lo.year, 1, 1), dt.datetime(hi.year, 1, 1)
    c = _col(date)
    return (c >= F.lit(lo)) & (c < F.lit(hi))


def month_part(date: Column | str) -> Column:
    """'Early Month' for days 1-10, 'Mid Month' for 11-20, 'End Month' for 21-31; null for a null date."""
    day = F.dayofmonth(_col(date))
    return F.when(day <= 10, EARLY_MONTH).when(day <= 20, MID_MONTH).when(day <= 31, END_MONTH)


def day_type(date: Column | str) -> Column:
    """'Weekend' for Saturday and Sunday, 'Weekday' otherwise; null for a null date.

    ``dayofweek`` numbers Sunday 1 to Saturday 7 regardless of locale.
    """
    dow = F.dayofweek(_col(date))
    return F.when(dow.isin(1, 7), WEEKEND).when(dow.between(2, 6), WEEKDAY)


def quarter_label(date: Column | str) -> Column:
    """'Q1' to 'Q4'; null for a null date."""
    return F.concat(F.lit("Q"), F.quarter(_col(date)).cast("string"))
