"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources import stage_table


def _least_neighbours(links: DataFrame) -> DataFrame:
    """Join every link with the smallest neighbour of its first end."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return links.join(least, "a")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for every node of the links ``a``-``b`` but the roots.

    Alternates two steps until nothing changes: nodes hand their larger neighbours, then
    their smaller ones, to the smallest neighbour they know. Every step is a partial
    aggregate and a join, so a node with very many links is no task of its own.
    """
    links = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = stage_table(links, "component_links")
    state = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _least_neighbours(both).filter("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        small = _least_neighbours(large)
        small = small.select("a", F.col("least").alias("b")).union(small.select(F.col("b").alias("a"), F.col("least").alias("b")))
        links = stage_table(small.filter("a <> b").distinct(), "component_links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
