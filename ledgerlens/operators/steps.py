"""Following a fixed order of steps through histories of any length."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources.publish import stage_table

# A slice of history in microseconds, and how many of them form a slice of the next level.
SLICES = (60_000_000, 1440)


def _moves_of(parts: Column, count: int) -> Column:
    """How many steps a run of parts moves on, for each of the ``count`` steps it may begin with."""
    none = F.array(*[F.lit(0).cast("long")] * count)
    return F.aggregate(parts, none, lambda moved, part: F.transform(moved, lambda m, first: m + part["moves"][(first + m) % count]))


def _opened(known: DataFrame, count: int) -> DataFrame:
    """One row per part: its ``at`` and ``moves``, and ``before``, the steps reached before it."""

    def next_total(totals: Column, part: Column) -> Column:
        last = F.element_at(totals, -1)
        return F.concat(totals, F.array(last + part["moves"][last % count]))

    totals = F.slice(F.aggregate("parts", F.array("before"), next_total), F.lit(1), F.size("parts"))
    part = F.explode(F.arrays_zip("parts", "totals")).alias("part")
    return known.withColumn("totals", totals).select("key", part).selectExpr("key", "part.parts.at", "part.parts.moves", "part.totals as before")


def follow_steps(rows: DataFrame, key: str, time: str, steps: Sequence[Column], slices: Sequence[int] = SLICES) -> DataFrame:
    """When each key reaches its next step: ``key``, ``time`` and ``reached``, the number of steps it reached before.

    ``steps`` are conditions on a row. A step is reached at the earliest row that
    meets it later than the step before; after the last step the first is next
    again. So ``reached`` modulo the number of steps tells the step. Rows with a null
    key or time take no part, and repeated rows change nothing.

    What a stretch of history does depends only on the step that is awaited when
    it begins. Histories are cut into slices (see ``SLICES``), each is summed up
    for every such step, and slices of slices likewise. Then the steps reached
    before each slice are known, and all slices are followed side by side. So no
    task holds the whole history of a key, however many rows it has.
    """
    count = len(steps)
    met = [F.coalesce(step, F.lit(False)) for step in steps]
    known = rows.select(F.col(key).alias("key"), F.col(time).alias("at"), *(step.alias(f"step{n}") for n, step in enumerate(met)))
    known = known.where("key is not null and at is not null").where(F.greatest(*(F.col(f"step{n}") for n in range(count))) if count > 1 else F.col("step0"))
    moments = known.groupBy("key", "at").agg(F.array(*(F.max(f"step{n}").cast("long") for n in range(count))).alias("moves"))
    since = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast(rows.schema[time].dataType), F.col("at"))

    def sliced(parts: DataFrame, number: Column) -> DataFrame:
        joined = parts.groupBy("key", number.alias("slice")).agg(F.sort_array(F.collect_list(F.struct("at", "moves"))).alias("parts"))
        return joined.select("key", F.col("slice").alias("at"), "parts", _moves_of(F.col("parts"), count).alias("moves"))

    levels = [stage_table(sliced(moments, F.floor(since / slices[0])), "step_slices")]
    for width in slices[1:]:
        levels.append(sliced(levels[-1], F.floor(F.col("at") / width)))
    known = sliced(levels[-1], F.lit(0)).select("key", "parts", F.lit(0).cast("long").alias("before"))
    for level in reversed(levels):
        known = _opened(known, count).drop("moves").join(level.drop("moves"), ["key", "at"]).select("key", "parts", "before")
    reached = _opened(known, count).where(F.col("moves")[F.col("before") % count] == 1)
    return reached.select(F.col("key").alias(key), F.col("at").alias(time), F.col("before").alias("reached"))
