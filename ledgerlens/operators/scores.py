"""Scores by standing: how large a part of all rows has a lower value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.sources.publish import stage_table


def with_scores(rows: DataFrame, values: dict[str, Column], levels: int = 5) -> DataFrame:
    """``rows`` with an int column per entry of ``values``: the score of that whole number, from 1 to ``levels``.

    The score is 1 plus the whole part of ``levels`` * lower / all, where lower is
    the number of rows with a lower value. Null is lower than any number. Equal
    values get equal scores.

    ``rows`` is read twice, so it should be a stored table. The different values are
    counted and laid out in ascending ranges; each range is numbered on its own and
    starts from the rows in the ranges before it. Of all that only the lowest value of
    each score comes back, so scoring the rows needs no join.
    """
    entries = F.array(*(F.struct(F.lit(name).alias("name"), value.cast("long").alias("value")) for name, value in values.items()))
    counts = rows.select(F.inline(entries)).groupBy("name", "value").agg(F.count(F.lit(1)).alias("n"))
    placed = stage_table(counts.repartitionByRange("name", "value").withColumn("part", F.spark_partition_id()), "value_counts")
    ahead = Window.partitionBy("name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("name", "part").agg(F.sum("n").alias("size")).select(
        "name", "part", F.coalesce(F.sum("size").over(ahead), F.lit(0)).alias("before"), F.sum("size").over(Window.partitionBy("name")).alias("total")
    )
    lower = Window.partitionBy("name", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    standing = placed.withColumn("within", F.coalesce(F.sum("n").over(lower), F.lit(0))).join(parts, ["name", "part"])
    level = F.expr(f"{levels} * (before + within) div total").alias("level")
    begins = standing.select("name", "value", level).where("level > 0").groupBy("name", "level").agg(F.min("value").alias("least")).collect()
    scored = {}
    for name, value in values.items():
        score = F.lit(1)
        for row in sorted((row for row in begins if row["name"] == name), key=lambda row: row["level"]):
            score = F.when(value.cast("long") >= row["least"], row["level"] + 1).otherwise(score)
        scored[name] = score.cast("int")
    return rows.withColumns(scored)
