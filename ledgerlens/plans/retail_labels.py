"""Segment labels of the retail job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import day_type, month_part, quarter_label
from ledgerlens.operators.labels import rule_label

# Gender-and-age segment labels (men in the plural, women in the singular),
# for ages 18-30, 31-50 and over 50.
MALE_SEGMENTS = ("Young Men", "Adult Men", "Old Men")
FEMALE_SEGMENTS = ("Young Woman", "Adult Woman", "Old Woman")
# Basket labels: exactly one unit, or more than one.
SINGLE_ITEM, MULTIPLE_ITEM = "Single Item", "Multiple Item"


def gender_segment(gender: str = "gender", age: str = "age") -> Column:
    """Gender-and-age segment; null for other gender text (case and spaces count), a null age or an age under 18."""
    g, a = F.col(gender), F.col(age)
    rules = []
    for value, labels in (("Male", MALE_SEGMENTS), ("Female", FEMALE_SEGMENTS)):
        young, adult, old = labels
        rules += [
            ((g == value) & a.between(18, 30), young),
            ((g == value) & (a > 30) & (a <= 50), adult),
            ((g == value) & (a > 50), old),
        ]
    return rule_label(rules)


def item_segment(quantity: str = "quantity") -> Column:
    """'Single Item' for one unit, 'Multiple Item' for more; null for 0, returns and null."""
    q = F.col(quantity)
    return rule_label([(q == 1, SINGLE_ITEM), (q > 1, MULTIPLE_ITEM)])


def label_columns(date: str = "date") -> dict[str, Column]:
    """Every derived dimension the retail reports group by."""
    return {
        "gender_seg": gender_segment(),
        "item_seg": item_segment(),
        "month": F.month(date),
        "quarter": quarter_label(date),
        "month_seg": month_part(date),
        "day_seg": day_type(date),
    }


def with_labels(df: DataFrame, names: list[str] | tuple[str, ...]) -> DataFrame:
    """Add the named derived dimensions to ``df`` (only those asked for, so the scan stays pruned)."""
    exprs = label_columns()
    return df.withColumns({n: exprs[n] for n in names if n in exprs})
