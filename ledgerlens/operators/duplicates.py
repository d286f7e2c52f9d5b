"""Finding and removing repeated rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.numbering import SLICE_WIDTH, row_numbers

PARTS_PER_SPLIT = 4


def _order_cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(o).asc_nulls_first() if isinstance(o, str) else o for o in order]


def find_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    rank_name: str = "identifier",
    slice_width: int = SLICE_WIDTH,
) -> DataFrame:
    """Every row after the first of its ``keys`` group, with its 1-based position in ``order``.

    Null keys form their own group.  A group of n rows yields n - 1 rows, so
    the output plus the first row of each group is the input.  Very large
    groups are numbered across several tasks (see :func:`row_numbers`).
    """
    numbered = row_numbers(df, keys, order, rank_name, slice_width=slice_width)
    return numbered.where(F.col(rank_name) > 1)


def deduplicate(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Keep only the first row of each ``keys`` group in ``order``; kept rows are unchanged.

    Nulls in the keys compare equal.  This is a row-number filter equal to 1,
    which Spark turns into a partial group limit before the shuffle, so a
    heavily repeated group is cut down to one row per input partition before
    it is moved.  Unlike ``dropDuplicates`` the surviving row is determined.
    """
    w = Window.partitionBy(*keys).orderBy(*_order_cols(order))
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def one_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Any one row of each ``keys`` group, for rows read from files of which few are copies; null keys are equal.

    Rows are dealt by key before they are compared, into several parts for each
    part of the files that one task reads. So what a task sorts does not grow
    with the table, as it does with ``dropDuplicates`` alone and a fixed number
    of shuffle partitions.
    """
    return df.repartition(PARTS_PER_SPLIT * max(df.rdd.getNumPartitions(), 1), *keys).dropDuplicates(list(keys))


def key_copies(df: DataFrame, key: str, copies_name: str = "copies", differing_name: str = "differing") -> DataFrame:
    """Each ``key`` value carried by two or more rows, with its row count and whether the rows differ.

    Rows differ when they are not identical in every column, nulls equal to
    nulls: the smallest and the largest whole row of the group are compared.
    Keys are counted first, so only the rows of repeated keys are compared.
    A null key counts as one value.  Empty output means the key is unique.
    """
    repeated = df.groupBy(F.col(key).alias("__key")).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1)
    row = F.struct(*[F.col(c) for c in df.columns])
    return (
        df.join(repeated, F.col(key).eqNullSafe(F.col("__key")), "left_semi")
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias(copies_name),
            (~F.min(row).eqNullSafe(F.max(row))).alias(differing_name),
        )
    )
