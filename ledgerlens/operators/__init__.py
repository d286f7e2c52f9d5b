"""Table-level operators.  Column names are parameters, so each works on any table."""

from ledgerlens.operators.conform import conform, drop_columns
from ledgerlens.operators.dates import standardize_date
from ledgerlens.operators.duplicates import deduplicate, find_duplicates, key_copies, one_per_key
from ledgerlens.operators.fill import fill_from_group
from ledgerlens.operators.labels import in_year, recode, rule_label, segment, with_calendar
from ledgerlens.operators.numbering import row_numbers
from ledgerlens.operators.pairs import pairs_within_keys
from ledgerlens.operators.rankings import rank_totals
from ledgerlens.operators.rates import with_percentage
from ledgerlens.operators.series import cumulative_steps, running_total
from ledgerlens.operators.split import split_column
from ledgerlens.operators.summaries import measure, peaks, summarize

__all__ = [
    "conform",
    "cumulative_steps",
    "deduplicate",
    "drop_columns",
    "fill_from_group",
    "find_duplicates",
    "in_year",
    "key_copies",
    "measure",
    "one_per_key",
    "pairs_within_keys",
    "peaks",
    "rank_totals",
    "recode",
    "rule_label",
    "row_numbers",
    "running_total",
    "segment",
    "split_column",
    "standardize_date",
    "summarize",
    "with_calendar",
    "with_percentage",
]
