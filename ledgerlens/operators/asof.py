"""As-of join: the last earlier row of another table with the same key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICE_MICROSECONDS = 3_600_000_000


def last_before(
    rows: DataFrame, earlier: DataFrame, key: str, time: str, take: Sequence[str], slice_width: int = SLICE_MICROSECONDS
) -> DataFrame:
    """``rows`` with the struct ``last``: the columns ``take`` of the last row of ``earlier`` with the same ``key`` and an earlier ``time``.

    ``take`` begins with the time column; of rows at one time the highest
    values of the other columns are taken.  ``last`` is null where there is no
    such row, or where key or time is null.

    A key's history is cut into slices of ``slice_width`` microseconds.  Both
    tables are merged within each slice, and the last row of the slices before
    it is carried over.  So a key with a large share of all rows is many
    tasks' work, and the carrying window sees one row per key and slice.
    """
    at = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast(rows.schema[time].dataType), F.col(time))
    usable = F.col(key).isNotNull() & F.col(time).isNotNull()
    asked = rows.select(F.col(key).alias("key"), at.alias("at"), F.struct(*(F.col(c) for c in rows.columns)).alias("row"))
    found = earlier.where(usable).select(F.col(key).alias("key"), at.alias("at"), F.struct(*(F.col(c) for c in take)).alias("found")).distinct()
    keyed = F.col("key").isNotNull() & F.col("at").isNotNull()
    both = asked.where(keyed).unionByName(found, allowMissingColumns=True).withColumn("slice", F.expr(f"at div {slice_width}"))

    before = Window.partitionBy("key", "slice").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    merged = both.withColumn("within", F.max("found").over(before)).where("row is not null")
    slices = both.groupBy("key", "slice").agg(F.max("found").alias("newest"))
    past = Window.partitionBy("key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.withColumn("carried", F.max("newest").over(past)).drop("newest")
    joined = merged.join(carried, ["key", "slice"], "left").select("row.*", F.coalesce("within", "carried").alias("last"))
    return joined.unionByName(asked.where(~keyed).select("row.*"), allowMissingColumns=True)
