"""Filling missing values from related rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fill_from_group(df: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
    """Fill a null ``column`` with the smallest non-null value among rows with the same ``keys``.

    Present values never change, rows with a null key are left alone, and the
    row count is unchanged; running it twice gives the same table.

    Rather than a window over each key group (one task per group, so a hot key
    would stall one task), the donors are reduced with a partial aggregation to
    one value per key, and only the rows that need a value are joined to them.
    A skewed join partition is split by adaptive execution.
    """
    c = F.col(column)
    key_present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    donors = df.where(c.isNotNull() & key_present).groupBy(*keys).agg(F.min(column).alias("__fill"))
    needy = df.where(c.isNull() & key_present)
    filled = needy.join(donors, list(keys), "left").select(
        *[F.coalesce(F.col(col), F.col("__fill")).alias(col) if col == column else F.col(col) for col in df.columns]
    )
    rest = df.where(c.isNotNull() | ~key_present)
    return rest.unionByName(filled)
