"""Top and bottom entities by a summed value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_totals(
    df: DataFrame,
    entity: str,
    value: str,
    k: int = 5,
    ascending: bool = False,
    within: Sequence[str] = (),
    total_name: str = "total",
    rank_name: str | None = None,
) -> DataFrame:
    """The ``k`` entities with the largest (or, ``ascending``, smallest) sum of ``value``.

    Totals are computed with partial aggregation, so an entity holding a large
    share of the rows is combined map-side.  A null total counts as the lowest
    value: last in a top list, first in a bottom list.  Ties are broken by
    ascending ``entity``.  Without ``within`` Spark plans a single top-k
    (``TakeOrderedAndProject``), never a full sort; with ``within`` each group
    keeps its own ``k`` through a row-number filter, which Spark pre-limits per
    partition before the shuffle.  ``rank_name`` adds the 1-based rank.
    """
    totals = df.groupBy(*within, entity).agg(F.sum(value).alias(total_name))
    order = [
        F.col(total_name).asc_nulls_first() if ascending else F.col(total_name).desc_nulls_last(),
        F.col(entity).asc_nulls_first(),
    ]
    if not within:
        top = totals.orderBy(*order).limit(k)
        if rank_name:
            top = top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))
        return top
    w = Window.partitionBy(*within).orderBy(*order)
    ranked = totals.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") <= k)
    if rank_name:
        return ranked.withColumnRenamed("__rank", rank_name)
    return ranked.drop("__rank")
