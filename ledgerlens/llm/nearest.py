"""Exact top-k search by inner product with one KD-tree per shard of vectors.

Each task packs its vectors into shards and splits every shard at medians into boxes
that are tight around their vectors. A query walks a tree box by box, the one with
the highest possible score first, and stops once no box can beat its k-th score so
far, which it takes along from shard to shard.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.vectors import inner_products, matrix, whole_vectors
from ledgerlens.sources import read_table


@dataclass
class Tree:
    """Vectors in leaf order. Node ``i`` covers rows ``first[i]`` to ``last[i]``; ``left[i]`` is -1 for a leaf."""

    ids: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    first: list[int]
    last: list[int]
    left: list[int]
    right: list[int]


def build_tree(ids: np.ndarray, vectors: np.ndarray, leaf: int = 512) -> Tree:
    """Split at the median of the widest dimension until at most ``leaf`` vectors are left."""
    order = np.arange(len(ids))
    first, last, left, right, low, high = [0], [len(ids)], [-1], [-1], [], []
    for node, begin in enumerate(first):
        end = last[node]
        part = vectors[order[begin:end]]
        low.append(part.min(axis=0))
        high.append(part.max(axis=0))
        spread = high[-1] - low[-1]
        if end - begin > leaf and spread.max() > 0:
            middle = (end - begin) // 2
            order[begin:end] = order[begin:end][np.argpartition(part[:, spread.argmax()], middle)]
            left[node], right[node] = len(first), len(first) + 1
            first += [begin, begin + middle]
            last += [begin + middle, end]
            left += [-1, -1]
            right += [-1, -1]
    return Tree(ids[order], vectors[order], np.array(low), np.array(high), first, last, left, right)


class TopK:
    """The best scores of one query so far; ties go to the smaller id."""

    def __init__(self, query_id: int, k: int):
        self.query_id, self.k = query_id, k
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def worst(self) -> tuple[float, int]:
        """The score and id that a new vector must beat."""
        return (self.scores[-1], self.ids[-1]) if len(self.ids) == self.k else (-np.inf, -1)

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        score, last = self.worst()
        better = np.flatnonzero((scores > score) | ((scores == score) & (ids < last)))
        better = better[ids[better] != self.query_id]
        if len(better):
            scores, ids = np.append(self.scores, scores[better]), np.append(self.ids, ids[better])
            best = np.lexsort((ids, ~scores))[: self.k]
            self.scores, self.ids = scores[best], ids[best]


def search(tree: Tree, queries: np.ndarray, found: list[TopK]) -> None:
    """Improve each query's results with the vectors of one tree."""
    vectors = tree.vectors.astype(float)
    slack = 1e-9 * np.abs(queries).max(axis=1) * np.abs(vectors).max() * vectors.shape[1]
    bounds = np.maximum(queries, 0) @ tree.high.T + np.minimum(queries, 0) @ tree.low.T + slack[:, None]
    for query, bound, best in zip(queries, bounds, found):
        heap = [(-bound[0], 0)]
        while heap and -heap[0][0] >= best.worst()[0]:
            node = heapq.heappop(heap)[1]
            if tree.left[node] < 0:
                rows = slice(tree.first[node], tree.last[node])
                best.offer(inner_products(query[None], vectors[rows])[0], tree.ids[rows])
            else:
                for child in (tree.left[node], tree.right[node]):
                    heapq.heappush(heap, (-bound[child], child))


def _packed(vectors: DataFrame, rows: int) -> DataFrame:
    """Rows of up to ``rows`` ids and vectors each, as plain arrays of numbers; no shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, values, held = [], [], 0

        def packed() -> pa.RecordBatch:
            content = [np.concatenate(ids).tobytes()], [np.concatenate(values).tobytes()]
            return pa.record_batch([pa.array(x, pa.binary()) for x in content], names=["ids", "vectors"])

        for batch in batches:
            for start in range(0, len(batch), rows):
                part = batch.slice(start, rows)
                ids.append(part.column(0).to_numpy())
                values.append(matrix(part.column(1)))
                held += len(part)
                if held >= rows:
                    yield packed()
                    ids, values, held = [], [], 0
        if held:
            yield packed()

    return vectors.mapInArrow(run, "ids binary, vectors binary")


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One tree for each row of packed vectors."""
    for batch in batches:
        for row in batch.to_pylist():
            ids = np.frombuffer(row["ids"], np.int64)
            vectors = np.frombuffer(row["vectors"]).reshape(len(ids), -1)
            tree = build_tree(ids, vectors.astype(np.int32) if np.abs(vectors).max() < 1 << 31 else vectors)
            yield pa.record_batch({"tree": pa.array([pickle.dumps(tree)], pa.binary())})


def top_k(
    vectors: DataFrame, is_query: Column, k: int = 20, shard_rows: int = 8192, query_rows: int = 1024
) -> DataFrame:
    """For each query its ``k`` highest inner products: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers of one length.
    Queries are the rows for which ``is_query`` holds. A query meets all vectors but
    those with its own id; rows that repeat another id are candidates of their own.
    Queries travel in blocks to groups of shards, so no task holds all of either.
    """
    spark, vectors = vectors.sparkSession, vectors.select("vec_id", "vector")
    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shards = _packed(vectors, shard_rows).mapInArrow(_trees, "tree binary")
    shards = shards.withColumn("group", F.pmod(F.xxhash64("tree"), F.lit(groups)))
    everywhere = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long")))
    blocks = _packed(vectors.filter(is_query).distinct(), query_rows).select(
        F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"), everywhere.alias("group")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, queries, found = None, None, []

        def results() -> pa.RecordBatch:
            counts = [len(best.ids) for best in found]
            return pa.record_batch(
                {
                    "query_id": np.repeat(np.array([best.query_id for best in found], np.int64), counts),
                    "vec_id": np.concatenate([best.ids for best in found]),
                    "score": np.concatenate([best.scores for best in found]),
                }
            )

        for batch in batches:
            for n in range(len(batch)):
                query_ids, content, tree = (batch.column(c)[n].as_py() for c in range(3))
                if query_ids != block:
                    if found:
                        yield results()
                    block, numbers = query_ids, np.frombuffer(query_ids, np.int64)
                    queries = np.frombuffer(content).reshape(len(numbers), -1)
                    found = [TopK(int(number), k) for number in numbers]
                search(pickle.loads(tree), queries, found)
        if found:
            yield results()

    pairs = blocks.join(shards, "group").select("query_ids", "queries", "tree")
    partial = pairs.mapInArrow(run, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return partial.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 20, every: int = 20) -> DataFrame:
    """The ``k`` embeddings most similar to every embedding whose id is divisible by ``every``."""
    vectors = whole_vectors(read_table(spark, data_dir, "embeddings"))
    return top_k(vectors, F.col("vec_id") % every == 0, k)
