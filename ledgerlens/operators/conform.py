"""Typing a table to a declared schema."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.numbers import whole_number

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _convert(col, source: T.DataType, target: T.DataType, strict: bool):
    """Cast one column; integer targets fed by text go through :func:`whole_number`."""
    if isinstance(source, T.StringType) and isinstance(target, _INTEGRAL):
        return whole_number(col, strict=strict).cast(target)
    if isinstance(source, T.StringType) and isinstance(target, T.DecimalType) and target.scale == 0:
        return whole_number(col, strict=strict).cast(target)
    if source == target:
        return col
    return col.cast(target)


def conform(
    df: DataFrame,
    schema: T.StructType,
    by_position: bool = False,
    strict: bool = True,
) -> DataFrame:
    """Rename and cast ``df`` to ``schema`` in one projection.

    By name (default) each schema field is taken from the column of that name;
    ``by_position=True`` pairs the i-th column with the i-th field, as an
    ``INSERT ... SELECT`` does.  Counter text headed for an integer or whole
    decimal column is parsed by :func:`whole_number`: blank reads 0, null stays
    null and, with ``strict``, malformed text fails the job.  Numeric casts to
    decimals round half away from zero.
    """
    fields = schema.fields
    if by_position:
        if len(df.columns) != len(fields):
            raise ValueError(f"expected {len(fields)} columns, got {len(df.columns)}")
        pairs = list(zip(df.schema.fields, fields))
    else:
        have = {f.name.lower(): f for f in df.schema.fields}
        missing = [f.name for f in fields if f.name.lower() not in have]
        if missing:
            raise ValueError(f"missing columns: {missing}")
        pairs = [(have[f.name.lower()], f) for f in fields]
    return df.select(
        *[_convert(F.col(src.name), src.dataType, dst.dataType, strict).alias(dst.name) for src, dst in pairs]
    )


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop ``columns``, failing on a name the table does not have (``DataFrame.drop`` ignores those)."""
    columns = list(columns)
    have = {c.lower() for c in df.columns}
    unknown = [c for c in columns if c.lower() not in have]
    if unknown:
        raise ValueError(f"cannot drop unknown columns: {unknown}")
    return df.drop(*columns)
