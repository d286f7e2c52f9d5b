"""Numbering rows within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

SLICE_WIDTH = 1_000_000


def _order_cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(o).asc_nulls_first() if isinstance(o, str) else o for o in order]


def _null_safe_on(keys: Sequence[str], left: str, right: str) -> Column:
    return reduce(lambda a, b: a & b, [F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}")) for k in keys])


def row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    name: str,
    slice_width: int = SLICE_WIDTH,
) -> DataFrame:
    """Add ``name``: each row's 1-based position within its ``keys`` group in ``order`` (null keys form a group).

    Where the first order column is a whole number, a group is cut into slices
    of ``slice_width`` consecutive values, so one that holds a large share of
    the table is numbered by many tasks.  Rows are numbered within their slice,
    and each slice is offset by the row counts of the slices before it.  The
    slice depends on the row alone, and no job runs while the plan is built.
    Any other order uses one window per group.
    """
    keys, first = list(keys), order[0]
    if not (isinstance(first, str) and isinstance(df.schema[first].dataType, IntegralType)):
        return df.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(*_order_cols(order))))
    sliced = df.withColumn("__slice", F.expr(f"`{first}` div {slice_width}"))
    before = Window.partitionBy(*keys).orderBy(F.col("__slice").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sliced.groupBy(*keys, "__slice").agg(F.count(F.lit(1)).alias("__rows"))
    offsets = offsets.withColumn("__offset", F.coalesce(F.sum("__rows").over(before), F.lit(0)))
    within = F.row_number().over(Window.partitionBy(*keys, "__slice").orderBy(*_order_cols(order)))
    numbered = sliced.withColumn("__within", within).alias("r").join(
        offsets.alias("o"), _null_safe_on([*keys, "__slice"], "r", "o")
    )
    position = (F.col("r.__within") + F.col("o.__offset")).cast("int").alias(name)
    return numbered.select(*[F.col(f"r.`{c}`") for c in df.columns], position)
