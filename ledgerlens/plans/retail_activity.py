"""How many different customers buy: per day, within the last days, and in any range of dates.

Each customer is reduced to the days on which they bought, so re-sent
transactions change nothing and a very busy account is no longer than the
calendar. All counts are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.text import strip_whitespace
from ledgerlens.plans.retail import transactions
from ledgerlens.sources.publish import stage_table


def customer_days(raw: DataFrame) -> DataFrame:
    """Each customer's days with a purchase, with the days of the purchases before and after."""
    days = raw.select(strip_whitespace("customer_id").alias("customer"), "date").distinct()
    order = Window.partitionBy("customer").orderBy("date")
    return days.select("customer", "date", F.lag("date").over(order).alias("last"), F.lead("date").over(order).alias("next"))


def moving_customers(bought: DataFrame, days: int) -> DataFrame:
    """Per calendar day the customers who bought on it, and those who bought within the ``days`` days that end on it.

    A purchase keeps its customer active for ``days`` days. Where such spans
    touch they are one: the customer is added when it begins and taken off after it ends.
    """
    begins = F.when(F.col("last").isNull() | (F.date_diff("date", "last") >= days), 1).otherwise(0)
    ends = F.when(F.col("next").isNull() | (F.date_diff("next", "date") >= days), 1).otherwise(0)
    edges = [(F.col("date"), F.lit(1), begins), (F.date_add("date", days), F.lit(0), -ends)]
    edges = F.array(*(F.struct(day.alias("date"), here.alias("customers"), change.alias("change")) for day, here, change in edges))
    changes = bought.select(F.inline(edges)).groupBy("date").agg(F.sum("customers").alias("customers"), F.sum("change").alias("change"))
    last = F.max(F.when(F.col("customers") > 0, F.col("date")))
    calendar = changes.agg(F.explode(F.sequence(F.min("date"), last)).alias("date"))
    upto = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return calendar.join(changes, "date", "left").select(
        "date", F.coalesce("customers", F.lit(0)).alias("customers"), F.coalesce(F.sum("change").over(upto), F.lit(0)).alias("active_customers")
    )


def active_customers(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Different customers per day and within the last ``days`` days, for every day of the table."""
    return moving_customers(customer_days(transactions(spark, data_dir)), days)


def reach_summary(bought: DataFrame) -> DataFrame:
    """How many customers bought on ``date`` and before that last on ``last`` (null: never); at most one row per pair of dates."""
    return bought.groupBy("date", "last").agg(F.count(F.lit(1)).alias("customers"))


def reach_of_ranges(summary: DataFrame) -> DataFrame:
    """The different customers of every range between two dates of the summary.

    A customer counts on their first purchase within the range, the one whose
    last purchase before lies ahead of the range. So two running sums over the
    summary answer all ranges, in work that depends on the calendar alone.
    """
    dates = F.collect_set("date").alias("dates")
    ranges = summary.agg(dates).select(F.explode("dates").alias("last_day"), "dates").select(
        "last_day", F.explode(F.filter("dates", lambda day: day <= F.col("last_day"))).alias("first_day")
    )
    # A day's buyer is new in all ranges that begin after their last purchase, from the date that follows it.
    following = summary.select("date").distinct().select(F.lag("date").over(Window.orderBy("date")).alias("before"), F.col("date").alias("first_day"))
    counted = summary.join(following, F.col("last").eqNullSafe(F.col("before"))).select(F.col("date").alias("last_day"), "first_day", "customers")
    earlier_start = Window.partitionBy("last_day").orderBy("first_day").rowsBetween(Window.unboundedPreceding, 0)
    new = ranges.join(counted, ["last_day", "first_day"], "left").withColumn("new", F.coalesce(F.sum("customers").over(earlier_start), F.lit(0)))
    upto = Window.partitionBy("first_day").orderBy("last_day").rowsBetween(Window.unboundedPreceding, 0)
    return new.select("first_day", "last_day", F.sum("new").over(upto).alias("customers"))


def customer_reach(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Store the summary of all transactions (at ``path``, if given) and answer every range of dates from it."""
    return reach_of_ranges(stage_table(reach_summary(customer_days(transactions(spark, data_dir))), "customer_reach", path))
