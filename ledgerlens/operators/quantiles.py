"""Exact quantiles of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.sources.publish import stage_table

BINS = 1024
_WIDE = 1 << 20


def _same(keys: Sequence[str]) -> Column:
    condition = F.lit(True)
    for key in keys:
        condition = condition & F.col(f"r.{key}").eqNullSafe(F.col(f"s.{key}"))
    return condition


def _bin(x: Column, low: Column, high: Column) -> Column:
    """The bin of a value in a range, ascending with the value.

    A range that holds zero or very different magnitudes is cut at the powers of
    two, others into ``BINS`` equal parts. So a double is found in at most seven turns.
    """
    near = ((low > 0) & (high / _WIDE < low)) | ((high < 0) & (low / _WIDE > high))
    power = F.floor(F.log2(F.abs(x))) + 1100
    by_power = F.when(x == 0, F.lit(0)).when(x > 0, power).otherwise(-power)
    return F.when(near, F.floor((x - low) / (high - low) * BINS)).otherwise(by_power)


def exact_quantiles(rows: DataFrame, keys: Sequence[str], value: str, quantiles: dict[str, float]) -> DataFrame:
    """Per group of ``keys`` (null is a value): ``count`` of the finite values, and one column per quantile.

    The quantile ``q`` lies at place ``q * (count - 1)`` of the ascending
    values, numbered from 0, on the line between its two neighbours; it is null
    for a group without values.

    No group is sorted or held in one task.  Its range of values is cut into
    bins, and the rows of each are counted with partial aggregation.  The bins
    that hold a wanted place become the ranges of the next turn, until each
    holds a single value.  See :func:`_bin` for why a few turns are enough,
    whatever the numbers and however many.
    """
    finite = F.col(value).isNotNull() & ~F.isnan(F.col(value).cast("double")) & (F.abs(F.col(value)) < float("inf"))
    measured = rows.select(*keys, F.when(finite, F.col(value).cast("double")).alias("x"))
    groups = stage_table(measured.groupBy(*keys).agg(F.count("x").alias("count"), F.min("x").alias("low"), F.max("x").alias("high")), "quantile_groups")
    ranks = [rank for q in quantiles.values() for rank in (F.floor(F.lit(q) * (F.col("count") - 1)), F.ceil(F.lit(q) * (F.col("count") - 1)))]
    # One row per group and wanted place: the range that holds it, and the number of values below that range.
    places = groups.where("count > 0").select(*keys, F.explode(F.array_distinct(F.array(*ranks))).alias("place"), "low", "high", F.lit(0).cast("long").alias("below"))
    places = stage_table(places, "quantile_places")
    while not places.where("low < high").isEmpty():
        open_ranges = places.where("low < high").groupBy(*keys).agg(F.collect_set(F.struct("low", "high", "below")).alias("ranges")).alias("s")
        inside = F.filter("ranges", lambda r: (F.col("x") >= r["low"]) & (F.col("x") <= r["high"]))
        met = measured.where("x is not null").alias("r").join(open_ranges, _same(keys)).select(*(F.col(f"r.{k}") for k in keys), "x", F.get(inside, F.lit(0)).alias("range"))
        bins = met.where("range is not null").groupBy(*keys, "range", _bin(F.col("x"), F.col("range.low"), F.col("range.high")).alias("bin")).agg(
            F.count(F.lit(1)).alias("n"), F.min("x").alias("least"), F.max("x").alias("most")
        )
        running = Window.partitionBy(*keys, "range").orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
        bins = bins.withColumn("upto", F.sum("n").over(running) + F.col("range.below")).alias("s")
        chosen = places.where("low < high").alias("r").join(
            bins,
            _same(keys) & (F.col("r.low") == F.col("s.range.low")) & (F.col("r.high") == F.col("s.range.high"))
            & (F.col("place") < F.col("upto")) & (F.col("place") >= F.col("upto") - F.col("n")),
        )
        narrowed = chosen.select(*(F.col(f"r.{k}") for k in keys), "place", F.col("least").alias("low"), F.col("most").alias("high"), (F.col("upto") - F.col("n")).alias("below"))
        places = stage_table(places.where("low = high").union(narrowed), "quantile_places")

    values = places.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("place", "low"))).alias("values")).alias("s")
    joined = groups.alias("r").join(values, _same(keys), "left")
    columns = []
    for name, q in quantiles.items():
        place = F.lit(q) * (F.col("count") - 1)
        low, high = F.col("values")[F.floor(place)], F.col("values")[F.ceil(place)]
        columns.append((low + (high - low) * (place - F.floor(place))).alias(name))
    return joined.select(*(F.col(f"r.{k}") for k in keys), "count", *columns)
