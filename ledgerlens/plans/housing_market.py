"""Market reports on the cleaned property sales: medians per city and a repeat-sales price index."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.text import strip_whitespace
from ledgerlens.plans.housing import clean


def city_medians(sales: DataFrame) -> DataFrame:
    """Sales and exact median price per city and year; a missing city is a city of its own.

    Equal prices of a city and year are counted first, so the median works on
    distinct prices with their counts instead of on all sales.
    """
    city, year = strip_whitespace("property_split_city"), F.year("sale_date_convert")
    prices = sales.groupBy(city.alias("city"), year.alias("year"), "sale_price").agg(F.count(F.lit(1)).alias("n"))
    return prices.groupBy("city", "year").agg(
        F.sum("n").alias("sales"),
        F.sum(F.when(F.col("sale_price").isNotNull(), F.col("n")).otherwise(0)).alias("priced"),
        F.expr("percentile(sale_price, 0.5, n)").alias("MedianPrice"),
    )


def market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """City medians of the cleaned property table."""
    return city_medians(clean(spark, data_dir))


def price_levels(years: list[int], moves: list[tuple[int, int, int, float]]) -> dict[int, float]:
    """Least-squares log price level per year, 0 for the earliest; years not linked to it are left out.

    A move is (earlier year, later year, number of pairs, sum of their log price ratios).
    """
    linked = {min(years)} if years else set()
    while True:
        reached = {year for a, b, _, _ in moves if a in linked or b in linked for year in (a, b)}
        if reached <= linked:
            break
        linked |= reached
    at = {year: i for i, year in enumerate(sorted(linked))}
    weights, changes = np.zeros((len(at), len(at))), np.zeros(len(at))
    for a, b, pairs, change in moves:
        if a in at:
            i, j = at[a], at[b]
            weights[[i, j], [i, j]] += pairs
            weights[[i, j], [j, i]] -= pairs
            changes[i] -= change
            changes[j] += change
    levels = np.zeros(len(at))
    levels[1:] = np.linalg.solve(weights[1:, 1:], changes[1:])
    return {year: float(levels[i]) for year, i in at.items()}


def repeat_sales_index(sales: DataFrame, min_price: float = 1000) -> DataFrame:
    """Yearly price index (earliest year 100) from parcels that were sold again in a later year.

    Neighbouring sales of a parcel in different years are always the last sale
    of one year and the first of the next, so each parcel is reduced to those
    two sales a year. Only sums per pair of years, a few hundred rows however
    large the table, reach the program that solves for the yearly levels.
    """
    price = F.col("sale_price").cast("double")
    priced = sales.where((price >= min_price) & (price < float("inf"))).select(
        "parcel_id", F.year("sale_date_convert").alias("year"), F.struct("sale_date_convert", "unique_id").alias("place"), F.log(price).alias("price")
    )
    ends = priced.groupBy("parcel_id", "year").agg(
        F.min_by("price", "place").alias("first"), F.max_by("price", "place").alias("last"), F.count(F.lit(1)).alias("n")
    )
    following = Window.partitionBy("parcel_id").orderBy("year")
    steps = ends.select("year", "n", F.lead("year").over(following).alias("next"), (F.lead("first").over(following) - F.col("last")).alias("change"))
    sums = steps.groupBy("year", "next").agg(F.sum("n"), F.count(F.lit(1)), F.sum("change")).collect()

    count, moves = {}, []
    for year, later, n_sales, pairs, change in sums:
        count[year] = count.get(year, 0) + n_sales
        if later is not None:
            moves.append((year, later, pairs, change))
    levels = price_levels(list(count), moves)
    rows = [
        (year, n, sum(m[2] for m in moves if year in m[:2]), 100 * float(np.exp(levels[year])) if year in levels else None)
        for year, n in sorted(count.items())
    ]
    return sales.sparkSession.createDataFrame(rows, "year int, sales bigint, pairs bigint, price_index double")


def price_index(spark: SparkSession, data_dir: str, min_price: float = 1000) -> DataFrame:
    """Price index of the cleaned property table; sales below ``min_price`` are token prices."""
    return repeat_sales_index(clean(spark, data_dir), min_price)
