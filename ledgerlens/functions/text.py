"""Splitting text columns into parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def before_first(text: Column | str, sep: str) -> Column:
    """Text before the first ``sep``; null when ``sep`` does not occur or the text is null."""
    c = _col(text)
    return F.when(F.instr(c, sep) > 0, F.substring_index(c, sep, 1))


def after_first(text: Column | str, sep: str) -> Column:
    """Text after the first ``sep``, later separators and spaces kept; the whole text when ``sep`` is absent."""
    c = _col(text)
    pos = F.instr(c, sep)
    return F.when(pos > 0, c.substr(pos + F.lit(len(sep)), F.length(c) + F.lit(1))).otherwise(c)


def part_from_right(
    text: Column | str,
    n: int,
    delimiters: str = ".",
    max_parts: int | None = 4,
) -> Column:
    """The ``n``-th part counting from the right after cutting at any of ``delimiters``.

    Every delimiter character counts alike.  The result is null when the part
    does not exist or is empty, and for every ``n`` when the text has more than
    ``max_parts`` parts (``None`` lifts that limit).  Spaces are kept.
    """
    c = _col(text)
    first, rest = delimiters[0], delimiters[1:]
    unified = F.translate(c, rest, first * len(rest)) if rest else c
    parts = F.split(unified, "\\" + first if first in ".^$|?*+()[]{}\\" else first, -1)
    piece = F.nullif(F.try_element_at(parts, F.lit(-n)), F.lit(""))
    if max_parts is None:
        return piece
    return F.when(F.size(parts) <= max_parts, piece)


def strip_whitespace(text: Column | str) -> Column:
    """The text without white space of any Unicode kind at either end."""
    return F.regexp_replace(_col(text), r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", "")
