"""Cumulative totals over ordered series."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _null_safe_on(keys: Sequence[str], prefix: str) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(prefix + k)) for k in keys])


def running_total(
    df: DataFrame,
    name: str,
    value: Column | str,
    by: Sequence[str],
    order: str,
) -> DataFrame:
    """Add ``name``: per ``by`` series, the sum of ``value`` over all rows whose ``order`` is at or before the row's.

    Rows with equal ``order`` share one total (a RANGE frame), nulls are
    skipped and the total stays null until a value has been seen.  It is
    cumulative, not a moving window.

    The work is split in two so that no task ever holds a whole series of raw
    rows: first the values are summed per ``(by, order)`` with partial
    aggregation; then the window runs over those per-step sums, whose count per
    series is bounded by the number of distinct ``order`` values (days, say),
    not by the number of rows; finally the totals join back on
    ``(by, order)``.  ``df`` is evaluated twice (for the sums and for the
    rows); when it is an expensive plan, compute the step sums from its inputs
    and use :func:`cumulative_steps` directly.
    """
    v = F.col(value) if isinstance(value, str) else value
    keys = [*by, order]
    steps = df.groupBy(*keys).agg(F.sum(v).alias("__step"))
    totals = cumulative_steps(steps, name, "__step", by, order)
    totals = totals.select(*[F.col(k).alias("__rt_" + k) for k in keys], name)
    joined = df.join(totals, _null_safe_on(keys, "__rt_"), "inner")
    return joined.select(*df.columns, name)


def cumulative_steps(steps: DataFrame, name: str, step: str, by: Sequence[str], order: str) -> DataFrame:
    """Add ``name``, the running sum of ``step`` per ``by`` in ``order``, to a table with one row per (by, order).

    Because each series holds one row per distinct ``order`` value, a plain
    row frame gives the same totals as a RANGE frame over the raw rows.
    """
    w = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return steps.withColumn(name, F.sum(step).over(w))
