"""Pairing rows that share a key, when one key may hold a large share of the table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key whose pair count exceeds this is produced by several tasks.
PAIRS_PER_TASK = 20_000_000
# At most this many hot keys are broadcast; a longer list is joined by a shuffle.
MAX_HOT_KEYS = 100_000


def pairs_within_keys(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_spread: str,
    condition: Column | None = None,
    pairs_per_task: int = PAIRS_PER_TASK,
    max_hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Inner join of ``left`` and ``right`` on ``left_key == right_key`` (plus ``condition``), hot keys split.

    The two sides must not share column names.  A plain equi-join builds all
    pairs of one key in one task, so a key holding a third of the table would
    stall the job on one executor.  Here the rows per key of each side are
    first counted with partial aggregates.  For a key with more than
    ``pairs_per_task`` candidate pairs, its left rows are spread over ``s``
    buckets by a hash of ``left_spread`` (``s`` = pairs / ``pairs_per_task``,
    at most the key's left row count) and its right rows are copied once per
    bucket, so ``s`` tasks each build a slice of the key's pairs.  Every pair
    is still built exactly once.  The table of hot keys is broadcast only if
    it has at most ``max_hot_keys`` rows.
    """
    on = F.col(left_key) == F.col(right_key)
    if condition is not None:
        on = on & condition
    left_rows = left.groupBy(F.col(left_key).alias("__k")).agg(F.count(F.lit(1)).alias("__l"))
    right_rows = right.groupBy(F.col(right_key).alias("__k")).agg(F.count(F.lit(1)).alias("__r"))
    pairs = F.col("__l") * F.col("__r")
    hot = (
        left_rows.join(right_rows, "__k", "inner")
        .where(pairs > pairs_per_task)
        .select("__k", F.least(F.col("__l"), F.ceil(pairs / F.lit(pairs_per_task))).cast("int").alias("__s"))
    )
    n_hot = hot.count()
    if n_hot == 0:
        return left.join(right, on, "inner")

    hot = F.broadcast(hot) if n_hot <= max_hot_keys else hot
    spread_left = (
        left.join(hot, F.col(left_key) == F.col("__k"), "left")
        .withColumn(
            "__lsalt",
            F.when(F.col("__s").isNull(), F.lit(0).cast("long")).otherwise(
                F.pmod(F.xxhash64(F.col(left_spread)), F.col("__s").cast("long"))
            ),
        )
        .drop("__k", "__s")
    )
    copied_right = (
        right.join(hot, F.col(right_key) == F.col("__k"), "left")
        .withColumn("__copies", F.coalesce("__s", F.lit(1)).cast("long"))
        .withColumn("__rsalt", F.explode(F.sequence(F.lit(0).cast("long"), F.col("__copies") - 1)))
        .drop("__k", "__s", "__copies")
    )
    return spread_left.join(copied_right, on & (F.col("__lsalt") == F.col("__rsalt")), "inner").drop(
        "__lsalt", "__rsalt"
    )
