"""Order reports: how many orders are open at every moment, and how the prices of order lines are spread.

Input: ``orders`` and ``lineitem``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators.quantiles import exact_quantiles
from ledgerlens.sources.publish import stage_table
from ledgerlens.sources.tables import read_table

PRICE_QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def order_spans(orders: DataFrame, items: DataFrame) -> DataFrame:
    """``opens`` and ``closes`` of every order that is ever open; ``closes`` is null while an item has not been shipped or there is none."""
    shipped = items.groupBy("l_orderkey").agg(F.when(F.count(F.lit(1)) == F.count("l_shipdate"), F.max("l_shipdate")).alias("closes"))
    spans = orders.where("o_orderdate is not null").join(shipped, F.col("o_orderkey") == F.col("l_orderkey"), "left")
    return spans.select(F.col("o_orderdate").alias("opens"), "closes").where("closes is null or closes > opens")


def open_orders(spans: DataFrame) -> DataFrame:
    """One row per moment at which orders open or close: ``moment``, ``opened``, ``closed`` and ``open``, the number open from then on.

    Moments are added up within each day, and days among each other, so no
    window runs over all moments; the window over days is as long as the calendar.
    """
    edges = F.array(*(F.struct(F.col(c).alias("moment"), F.lit(n).alias("opened")) for c, n in (("opens", 1), ("closes", 0))))
    changes = spans.select(F.inline(edges)).where("moment is not null").groupBy("moment").agg(
        F.sum("opened").alias("opened"), F.sum(1 - F.col("opened")).alias("closed")
    )
    changes = changes.withColumn("day", F.to_date("moment"))
    change = F.sum(F.col("opened") - F.col("closed"))
    past = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = changes.groupBy("day").agg(change.alias("total")).select("day", F.coalesce(F.sum("total").over(past), F.lit(0)).alias("before"))
    within = Window.partitionBy("day").orderBy("moment").rowsBetween(Window.unboundedPreceding, 0)
    return changes.join(days, "day").select("moment", "opened", "closed", (F.col("before") + change.over(within)).alias("open"))


def monthly_peaks(counts: DataFrame) -> DataFrame:
    """Per calendar month from the first to the last change: orders opened, closed, open at most (and since when) and at its end.

    Orders from earlier months are open at the start of a month unless the
    number changes at that very moment. ``counts`` comes from :func:`open_orders`.
    """
    start = F.trunc("moment", "month")
    changed = counts.groupBy(start.alias("month")).agg(
        F.sum("opened").alias("opened"), F.sum("closed").alias("closed"), F.max("open").alias("most"),
        F.min_by("moment", F.struct(-F.col("open"), "moment")).alias("most_at"), F.min("moment").alias("first"), F.max_by("open", "moment").alias("last"),
    )
    calendar = changed.agg(F.explode(F.sequence(F.min("month"), F.max("month"), F.expr("interval 1 month"))).alias("month"))
    past = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = calendar.join(changed, "month", "left").withColumn("carried", F.coalesce(F.last("last", ignorenulls=True).over(past), F.lit(0)))
    begin = F.col("month").cast(counts.schema["moment"].dataType)
    from_start = F.col("first").isNull() | ((F.col("first") > begin) & (F.col("carried") >= F.col("most")))
    return months.select(
        "month", F.coalesce("opened", F.lit(0)).alias("opened"), F.coalesce("closed", F.lit(0)).alias("closed"),
        F.when(from_start, F.col("carried")).otherwise(F.col("most")).alias("peak_open"),
        F.when(from_start, begin).otherwise(F.col("most_at")).alias("peak_at"), F.coalesce("last", "carried").alias("open_at_end"),
    )


def open_peaks(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Store the number of open orders after every change (at ``path``, if given) and report the peak of each month from it."""
    counts = open_orders(order_spans(read_table(spark, data_dir, "orders"), read_table(spark, data_dir, "lineitem")))
    return monthly_peaks(stage_table(counts, "open_orders", path))


def price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact price quantiles of order lines per year of shipping and return flag; repeated lines each count."""
    lines = read_table(spark, data_dir, "lineitem").select(F.year("l_shipdate").alias("ship_year"), "l_returnflag", "l_extendedprice")
    keys = ["ship_year", "l_returnflag"]
    found = exact_quantiles(lines, keys, "l_extendedprice", PRICE_QUANTILES).withColumnRenamed("count", "priced")
    sizes = lines.groupBy(*keys).agg(F.count(F.lit(1)).alias("lines")).alias("n")
    same = F.col("q.ship_year").eqNullSafe(F.col("n.ship_year")) & F.col("q.l_returnflag").eqNullSafe(F.col("n.l_returnflag"))
    return found.alias("q").join(sizes, same).select("q.ship_year", "q.l_returnflag", "lines", "priced", *PRICE_QUANTILES)
