"""Splitting a text column into new columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import after_first, before_first, part_from_right


def split_column(
    df: DataFrame,
    source: str,
    names: Sequence[str],
    anchor: str = "first",
    delimiters: str = ",",
    trim: bool = False,
    max_parts: int | None = 4,
) -> DataFrame:
    """Split ``source`` into the columns ``names``.

    ``anchor="first"`` cuts at the first delimiter into two columns: the text
    before it (null when absent) and the text after it (the whole text when
    absent).  ``anchor="right"`` cuts at every delimiter character and assigns
    the parts counted from the right, so ``names[-1]`` gets the last part;
    empty parts and texts of more than ``max_parts`` parts give nulls.  Spaces
    are kept unless ``trim``.
    """
    if anchor == "first":
        if len(names) != 2:
            raise ValueError("anchor='first' makes exactly two columns")
        exprs = [before_first(source, delimiters), after_first(source, delimiters)]
    elif anchor == "right":
        n = len(names)
        exprs = [part_from_right(source, n - i, delimiters, max_parts) for i in range(n)]
    else:
        raise ValueError(f"unknown anchor {anchor!r}")
    if trim:
        exprs = [F.trim(e) for e in exprs]
    return df.withColumns(dict(zip(names, exprs)))
