"""Row-level rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from ledgerlens.functions.numbers import percent


def with_percentage(df: DataFrame, name: str, part: Column | str, whole: Column | str) -> DataFrame:
    """Add ``name`` = ``part / whole * 100`` in double; null when either side is null or ``whole`` is 0.

    After a summary, pass the summed columns to get a ratio of sums.
    """
    return df.withColumn(name, percent(part, whole))
