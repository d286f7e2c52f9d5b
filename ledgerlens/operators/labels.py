"""Adding label columns: rule-based segments, calendar parts and recoding."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import day_type, in_year_predicate, month_part, quarter_label


def rule_label(rules: Sequence[tuple[Column, str]]) -> Column:
    """A label from ordered ``(condition, label)`` rules: the first true condition wins, no match gives null."""
    if not rules:
        raise ValueError("at least one rule is needed")
    (cond, label), *rest = rules
    expr = F.when(cond, label)
    for cond, label in rest:
        expr = expr.when(cond, label)
    return expr


def segment(df: DataFrame, name: str, rules: Sequence[tuple[Column, str]]) -> DataFrame:
    """Add column ``name`` labelled by ordered rules (see :func:`rule_label`)."""
    return df.withColumn(name, rule_label(rules))


def in_year(df: DataFrame, date: str, year: int) -> DataFrame:
    """Keep the rows whose ``date`` lies in calendar ``year`` (pushed down to the scan as a range)."""
    is_ts = df.schema[date].dataType.typeName() in ("timestamp", "timestamp_ntz")
    return df.where(in_year_predicate(date, year, timestamp=is_ts))


def with_calendar(
    df: DataFrame,
    date: str,
    parts: Sequence[str] = ("month", "quarter", "month_seg", "day_seg"),
) -> DataFrame:
    """Add calendar columns derived from ``date``.

    ``month`` is 1-12, ``quarter`` 'Q1'-'Q4', ``month_seg`` the part of the
    month and ``day_seg`` weekday versus weekend.
    """
    exprs = {
        "month": F.month(date),
        "quarter": quarter_label(date),
        "month_seg": month_part(date),
        "day_seg": day_type(date),
    }
    unknown = [p for p in parts if p not in exprs]
    if unknown:
        raise ValueError(f"unknown calendar parts: {unknown}")
    return df.withColumns({p: exprs[p] for p in parts})


def recode(df: DataFrame, column: str, mapping: Mapping[str, str], target: str | None = None) -> DataFrame:
    """Replace listed values of ``column`` exactly (case and spaces count); other values, null included, stay.

    The result goes to ``target`` (default: ``column`` itself).
    """
    c = F.col(column)
    expr = None
    for old, new in mapping.items():
        expr = F.when(c == old, new) if expr is None else expr.when(c == old, new)
    expr = c if expr is None else expr.otherwise(c)
    return df.withColumn(target or column, expr)
