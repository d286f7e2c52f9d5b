"""Column expressions shared by the operators and jobs."""

from ledgerlens.functions.calendar import day_type, in_year_predicate, month_part, quarter_label
from ledgerlens.functions.numbers import percent, whole_number
from ledgerlens.functions.text import after_first, before_first, part_from_right

__all__ = [
    "after_first",
    "before_first",
    "day_type",
    "in_year_predicate",
    "month_part",
    "part_from_right",
    "percent",
    "quarter_label",
    "whole_number",
]
