"""Hard negatives for contrastive training, found by angular triangle filtering.

Every vector is stored with its angles to a few reference directions and lies beside
vectors at like angles. The angle between two vectors is at least the difference of
their angles to any direction, and at most their sum. Times the lengths, this bounds
the scores of an anchor with a whole run of stored vectors. Only runs whose bounds
overlap a wanted range of scores are scored, exactly and in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.files import shared_folder, stored_batches
from ledgerlens.llm.vectors import inner_products, matrix, row_groups, whole_vectors
from ledgerlens.sources import stage_table

_DIRECTIONS = 16
_SAMPLE_ROWS = 4096
_SHARD_ROWS = 1 << 16
_RUN_ROWS = 256
_BLOCK_ROWS = 1024
_LEAST, _MOST = -(1 << 63), (1 << 63) - 1
_FOUND_FIELDS = "anchor_id long, range_id long, range_score long, vec_id long, score long"


def reference_directions(vectors: DataFrame) -> np.ndarray:
    """Unit vectors far from each other, from a sample of about ``_SAMPLE_ROWS`` vectors; any choice gives right results."""
    count = max(vectors.count(), 1)
    share = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < int((1 << 30) * min(_SAMPLE_ROWS / count, 1))
    sample = np.array([row[0] for row in vectors.filter(share).select("vector").collect()])
    if not len(sample):
        return np.zeros((0, 0))
    sample = sample / np.maximum(np.linalg.norm(sample, axis=1, keepdims=True), 1e-300)
    chosen, nearest = [0], sample @ sample[0]
    while len(chosen) < min(_DIRECTIONS, len(sample)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, sample @ sample[chosen[-1]])
    return sample[chosen]


def angles_to(vectors: np.ndarray, directions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lengths of the vectors and their angles to all directions."""
    lengths = np.linalg.norm(vectors, axis=1)
    return lengths, np.arccos(np.clip(vectors @ directions.T / np.maximum(lengths, 1e-300)[:, None], -1, 1))


def with_angles(vectors: DataFrame, directions: np.ndarray) -> DataFrame:
    """``vec_id``, ``label``, ``vector``, ``length`` and ``angles``, stored in the order of the nearest direction and the angle to it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, angles = angles_to(matrix(batch.column("vector")), directions)
            added = {
                "length": pa.array(lengths), "angles": pa.array(list(angles), pa.list_(pa.float64())),
                "_nearest": pa.array(angles.argmin(axis=1), pa.int32()), "_angle": pa.array(angles.min(axis=1)),
            }
            yield pa.record_batch([*batch.columns, *added.values()], names=[*batch.schema.names, *added])

    fields = "vec_id long, label long, vector array<double>, length double, angles array<double>, _nearest int, _angle double"
    order = ["_nearest", "_angle", "vec_id"]
    found = vectors.select("vec_id", F.col("label").cast("long").alias("label"), "vector").mapInArrow(run, fields)
    return stage_table(found.repartitionByRange(*order).sortWithinPartitions(*order).drop("_nearest", "_angle"), "vector_angles")


def score_bounds(
    lengths: np.ndarray, angles: np.ndarray, run_lengths: tuple[np.ndarray, np.ndarray], run_angles: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest possible score of each anchor with the vectors of each run.

    Runs are given by the least and greatest length, and the least and greatest angle to
    every direction. The bounds leave room for rounding.
    """
    least, most = np.zeros((len(angles), len(run_lengths[0]))), np.full((len(angles), len(run_lengths[0])), np.pi)
    for own, low, high in zip(angles.T, run_angles[0].T, run_angles[1].T):
        own = own[:, None]
        least = np.maximum(least, np.maximum(own - high, low - own))
        most = np.minimum(most, np.minimum(own + high, 2 * np.pi - own - low))
    best, worst = np.cos(least), np.cos(np.maximum(most, least))
    shortest, longest = run_lengths
    slack = 1e-6 * longest + 1e-6
    highest = lengths[:, None] * (best * np.where(best > 0, longest, shortest) + slack) + 1
    lowest = lengths[:, None] * (worst * np.where(worst > 0, shortest, longest) - slack) - 1
    return lowest, highest


class Best:
    """For each range the highest scores so far; ties go to the smaller id."""

    def __init__(self, ranges: int, k: int):
        self.k, self.range = k, np.zeros(0, np.int64)
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.last = np.full(ranges, _LEAST)

    def offer(self, which: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        which, scores, ids = np.append(self.range, which), np.append(self.scores, scores), np.append(self.ids, ids)
        order = np.lexsort((ids, ~scores, which))
        which, scores, ids = which[order], scores[order], ids[order]
        first = np.searchsorted(which, which)
        rank = np.arange(len(which)) - first
        keep = rank < self.k
        self.range, self.scores, self.ids = which[keep], scores[keep], ids[keep]
        full = rank == self.k - 1
        self.last[which[full]] = scores[full]


def best_in_ranges(vectors: DataFrame, anchors: DataFrame, directions: np.ndarray, k: int, same_label: bool) -> DataFrame:
    """For each anchor's range of scores the ``k`` best vectors of its own label, or of other labels.

    ``anchors`` has ``vec_id``, ``label``, ``vector`` and ``ranges``, an array of ``id``,
    ``score``, ``low`` and ``high`` (both included). Tasks read the stored anchors in
    blocks, so vectors are not shuffled, and no task holds all anchors.
    """
    path = shared_folder(vectors.sparkSession, "anchors")
    stage_table(anchors.select("vec_id", "label", "vector", "ranges"), "anchors", path=path)

    def search(shard: pa.Table, runs: np.ndarray, bounds: tuple, block: pa.RecordBatch) -> pa.RecordBatch:
        ids, labels, rows = shard.column("vec_id").to_numpy(), shard.column("label").to_numpy(), shard.column("vector")
        own, own_label, anchor = block.column("vec_id").to_numpy(), block.column("label").to_numpy(), matrix(block.column("vector"))
        counts = block.column("ranges").value_lengths().to_numpy()
        of, fields = np.repeat(np.arange(len(own)), counts), block.column("ranges").flatten()
        low, high = fields.field("low").to_numpy(), fields.field("high").to_numpy()
        lowest, highest = score_bounds(*angles_to(anchor, directions), *bounds)
        best = Best(len(of), k)
        for run in np.argsort(-highest.max(axis=0)).tolist():
            active = np.flatnonzero((highest[of, run] >= np.maximum(low, best.last)) & (lowest[of, run] <= high))
            if not len(active):
                continue
            here = slice(runs[run], runs[run] + _RUN_ROWS)
            involved, at = np.unique(of[active], return_inverse=True)
            scores = inner_products(anchor[involved], matrix(rows[here]))
            allowed = (own_label[involved][:, None] == labels[here]) == same_label
            allowed &= own[involved][:, None] != ids[here]
            scores, allowed = scores[at], allowed[at]
            allowed &= (scores >= np.maximum(low, best.last)[active][:, None]) & (scores <= high[active][:, None])
            one, other = np.nonzero(allowed)
            best.offer(active[one], scores[one, other], ids[here][other])
        columns = [own[of[best.range]], fields.field("id").to_numpy()[best.range], fields.field("score").to_numpy()[best.range], best.ids, best.scores]
        return pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["anchor_id", "range_id", "range_score", "vec_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in row_groups(batches, _SHARD_ROWS):
            runs = np.arange(0, len(shard), _RUN_ROWS)
            lengths, angles = shard.column("length").to_numpy(), matrix(shard.column("angles"))
            bounds = [tuple(edge.reduceat(x, runs, axis=0) for edge in (np.minimum, np.maximum)) for x in (lengths, angles)]
            for block in stored_batches(path, _BLOCK_ROWS):
                yield search(shard, runs, bounds, block)

    order = Window.partitionBy("anchor_id", "range_id").orderBy(F.desc("score"), "vec_id")
    found = vectors.mapInArrow(run, _FOUND_FIELDS)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _share(score: str, percent: int, up: bool) -> Column:
    """``percent`` per cent of a score that is not negative, as a whole number rounded up or down, without overflow."""
    return F.expr(f"{score} div 100 * {percent} + ({score} % 100 * {percent} + {99 if up else 0}) div 100")


def mine_hard_negatives(
    table: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least_percent: int = 50, most_percent: int = 95, scale: int = 256
) -> DataFrame:
    """For each anchor and positive, the highest-scoring vectors of other labels that are not too close to be true negatives.

    ``table`` has ``vec_id``, ``embedding`` and ``label``. Components times ``scale`` are
    rounded down; a score is the inner product with the anchor. An anchor's positives are
    its ``positives`` best vectors of the same label. Negatives score from
    ``least_percent`` to ``most_percent`` per cent of the positive. Ties go to the
    smaller id. Rows without a label, and vectors that are null, of an unusual length or
    not finite, take no part. Rows that repeat another id are vectors of their own, but
    one of them is the anchor. A table without usable rows has an empty result.
    """
    whole = whole_vectors(table.select("vec_id", "embedding", "label").filter("label is not null"), scale)
    directions = reference_directions(whole)
    vectors = with_angles(whole, directions)
    anchors = vectors.filter(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("_one")).select("vec_id", "_one.*")
    everything = F.array(F.struct(*(F.lit(x).cast("long").alias(name) for name, x in (("id", 0), ("score", 0), ("low", _LEAST), ("high", _MOST)))))
    found = best_in_ranges(vectors, anchors.withColumn("ranges", everything), directions, positives, same_label=True)
    found = found.filter("score >= 0").select(F.col("anchor_id").alias("vec_id"), F.struct(
        F.col("vec_id").alias("id"), "score", _share("score", least_percent, True).alias("low"), _share("score", most_percent, False).alias("high")
    ).alias("range"))
    ranges = found.groupBy("vec_id").agg(F.array_sort(F.collect_list("range")).alias("ranges"))
    chosen = best_in_ranges(vectors, anchors.join(ranges, "vec_id"), directions, negatives, same_label=False)
    return chosen.select(
        "anchor_id", F.col("range_id").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
        F.col("range_score").alias("positive_score"), F.col("score").alias("negative_score"),
    )
