"""Reports on what users do, one row of ``events`` per action."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.asof import last_before
from ledgerlens.operators.steps import follow_steps
from ledgerlens.sources.tables import read_table

FUNNEL = ("signup", "view", "click", "purchase")


def error_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each error the last click that its user made before it; of clicks at one time, the one with the highest id."""
    events = read_table(spark, data_dir, "events").select("event_id", "user_id", "ts", "event_type")
    errors = events.where("event_type = 'error'").drop("event_type")
    found = last_before(errors, events.where("event_type = 'click'"), "user_id", "ts", ["ts", "event_id"])
    return found.selectExpr("event_id", "user_id", "ts", "last.event_id as click_id", "last.ts as click_ts")


def funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each user reached the steps from signup to purchase, one row for every time they began; null where they did not get there."""
    steps = [F.col("event_type") == step for step in FUNNEL]
    reached = follow_steps(read_table(spark, data_dir, "events"), "user_id", "ts", steps)
    number = F.floor(F.col("reached") / len(FUNNEL)) + 1
    times = [F.max(F.when(F.col("reached") % len(FUNNEL) == n, F.col("ts"))).alias(f"{step}_at") for n, step in enumerate(FUNNEL)]
    return reached.groupBy("user_id", number.alias("pass")).agg(*times)
