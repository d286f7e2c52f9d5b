"""Grouped summaries and per-group peaks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A measure is (output name, kind, input column); kind is one of the keys below.
Measure = tuple[str, str, str | None]


def measure(name: str, kind: str, column: str | None = None) -> Column:
    """One aggregate column.

    ``rows`` counts rows; ``count`` counts non-null values; ``sum`` is null for
    a group without values and integral sums are 64-bit; ``avg`` is the true
    (untruncated) mean in double; ``avg_trunc`` truncates toward zero as
    integer division does; ``max`` and ``min`` skip nulls.
    """
    if kind == "rows":
        expr = F.count(F.lit(1))
    elif kind == "count":
        expr = F.count(column)
    elif kind == "sum":
        expr = F.sum(column)
    elif kind == "avg":
        expr = F.avg(F.col(column).cast("double"))
    elif kind == "avg_trunc":
        # ``div`` is integer division truncating toward zero; an empty group gives null.
        expr = F.when(F.count(column) > 0, F.expr(f"sum(`{column}`) div count(`{column}`)"))
    elif kind == "max":
        expr = F.max(column)
    elif kind == "min":
        expr = F.min(column)
    else:
        raise ValueError(f"unknown measure kind {kind!r}")
    return expr.alias(name)


def summarize(df: DataFrame, by: Sequence[str | Column], measures: Sequence[Measure]) -> DataFrame:
    """One row per distinct ``by`` value (null keys form their own group) with the requested measures.

    Every measure is decomposable, so Spark aggregates partially before the
    shuffle and a hot group costs no more than a cold one.
    """
    return df.groupBy(*by).agg(*[measure(*m) for m in measures])


def peaks(df: DataFrame, by: Sequence[str], measures: dict[str, Column]) -> DataFrame:
    """The maximum of each measure expression per group, nulls skipped."""
    return df.groupBy(*by).agg(*[F.max(expr).alias(name) for name, expr in measures.items()])
