"""Similarity join: all pairs of rows whose sets have much in common, without comparing all rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.pairs import PAIRS_PER_TASK, pairs_within_keys
from ledgerlens.sources.publish import stage_table

# Keeps the rounding of a product from excluding a pair at the very threshold.
_ROUNDING = 1e-9
# Rows and pieces of a group that are compared at once.
_ROWS_AT_ONCE, _PIECES_AT_ONCE = 512, 2048


def _compare_all(least: float):
    """Group function: the similar pairs among all rows of a group, from products of its row-by-piece table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches).sort_by("name").combine_chunks()
        names, pieces = (rows.column(c).combine_chunks() for c in ("name", "pieces"))
        sizes = pc.list_value_length(pieces).to_numpy()
        code = pieces.flatten().dictionary_encode().indices.to_numpy()
        # A piece that only one row has is shared by no pair.
        common = np.bincount(code) > 1
        row, code = np.repeat(np.arange(len(names)), sizes)[common[code]], (np.cumsum(common) - 1)[code[common[code]]]
        name = names.dictionary_encode().indices.to_numpy()
        shared = np.zeros((len(names), len(names)), np.float32)
        for first in range(0, int(common.sum()), _PIECES_AT_ONCE):
            here = (code >= first) & (code < first + _PIECES_AT_ONCE)
            has = np.zeros((len(names), min(_PIECES_AT_ONCE, int(common.sum()) - first)), np.float32)
            has[row[here], code[here] - first] = 1
            shared += has @ has.T
        for first in range(0, len(names), _ROWS_AT_ONCE):
            both = shared[first : first + _ROWS_AT_ONCE].astype(np.float64)
            similarity = both / (sizes[first : first + _ROWS_AT_ONCE, None] + sizes - both)
            a, b = np.nonzero(similarity >= least)
            later = name[a + first] < name[b]
            a, b = a[later], b[later]
            yield pa.record_batch([names.take(pa.array(a + first)), names.take(pa.array(b)), pa.array(similarity[a, b])], names=["a", "b", "similarity"])

    return run


def similar_sets(rows: DataFrame, name: str, group: str, pieces: str, least: float, pairs_per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """Pairs of rows of one ``group`` whose sets have a similarity of ``least`` (above 0) or more: ``a``, ``b``, ``similarity``.

    ``name`` is a text that identifies a row, ``a`` the lower one; ``pieces`` is a
    non-empty array of different texts. Similarity is the number of shared pieces
    divided by the number of pieces in either set. No such pair is missing.

    A group of at most ``pairs_per_task`` pairs is compared whole by one task. In larger groups
    sets that are similar enough share one of their rarest pieces: of n pieces at
    least ``least`` * n must be shared, so not all of the others can be missing. Only rows that share
    such a piece are compared, once per pair, and a piece that very many of
    them share is split over tasks.
    """
    # Stored, because pieces computed by an expression would be computed again for every row they are exploded to.
    rows = stage_table(rows.select(F.col(name).alias("name"), F.col(group).alias("group"), F.col(pieces).alias("pieces")), "sets_to_compare")
    sizes = rows.groupBy("group").agg(F.count(F.lit(1)).alias("rows"))
    large = sizes.where(F.col("rows") * F.col("rows") > pairs_per_task).select("group")
    whole = rows.where("name is not null and group is not null and size(pieces) > 0").join(large, "group", "left_anti")
    found = whole.groupBy("group").applyInArrow(_compare_all(least), "a string, b string, similarity double")
    if large.isEmpty():
        return found
    return found.unionByName(_compare_by_rare_pieces(rows.join(large, "group", "left_semi"), least, pairs_per_task))


def _compare_by_rare_pieces(rows: DataFrame, least: float, pairs_per_task: int) -> DataFrame:
    """The similar pairs of groups of any size; only rows that share a rare piece are compared."""
    single = rows.select("name", "group", F.explode("pieces").alias("piece"))
    counts = single.groupBy("group", "piece").agg(F.count(F.lit(1)).alias("n"))
    by_rarity = F.transform(F.sort_array(F.collect_list(F.struct("n", "piece"))), lambda x: x["piece"])
    ranked = single.join(counts, ["group", "piece"]).groupBy("name", "group").agg(by_rarity.alias("pieces"))
    size = F.size("pieces")
    rare = F.slice("pieces", F.lit(1), (size - F.ceil(size * least - _ROUNDING) + 1).cast("int"))
    ranked = stage_table(ranked.withColumn("rare", rare), "ranked_pieces")

    keyed = ranked.withColumn("piece", F.explode("rare")).withColumn("key", F.struct("group", "piece"))
    left, right = (keyed.select(*(F.col(c).alias(f"{side}_{c}") for c in ("key", "name", "piece", "pieces", "rare"))) for side in "ab")
    a, b = F.size("a_pieces"), F.size("b_pieces")
    first_shared = F.get(F.array_intersect("a_rare", "b_rare"), F.lit(0)) == F.col("a_piece")
    fits = (F.col("a_name") < F.col("b_name")) & (a >= b * least - _ROUNDING) & (b >= a * least - _ROUNDING) & first_shared
    met = pairs_within_keys(left, right, "a_key", "b_key", "a_name", fits, pairs_per_task)
    shared = F.size(F.array_intersect("a_pieces", "b_pieces"))
    return met.select(F.col("a_name").alias("a"), F.col("b_name").alias("b"), (shared / (a + b - shared)).alias("similarity")).where(F.col("similarity") >= least)
