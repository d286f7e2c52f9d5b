"""Near-duplicate vectors by product quantisation.

A coarse quantiser, fitted on a bounded sample, puts every vector into the inverted list
of its nearest centroid. What is left of the vector is cut into subspaces, each stored
as the number of a codeword. A vector visits the lists in which a similar one may lie.
There, table lookups give its distance to every code; the stored coding error tells
which codes can belong to a vector within reach, and only those are compared exactly.

Links are not given out one by one: every task returns each vector's number of links and
one link to the smallest vector of its part, which keeps what is connected connected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.graph import components
from ledgerlens.llm.vectors import matrix, usable_vectors
from ledgerlens.sources import read_table, stage_table

SAMPLE_ROWS = 1 << 14
_MOST_LISTS = 4096
_PART_ROWS = 2048
_PAIRS_AT_ONCE = 1 << 16


@dataclass(frozen=True)
class Quantiser:
    """``spread`` is the largest share of the vectors' variance in any one direction."""

    centroids: np.ndarray
    codewords: list[np.ndarray]
    spread: float

    def parts(self, residuals: np.ndarray) -> list[np.ndarray]:
        return np.array_split(residuals, len(self.codewords), axis=1)


def _closest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmax(points @ centres.T - (centres**2).sum(axis=1) / 2, axis=1)


def _centres(points: np.ndarray, count: int, turns: int = 6) -> np.ndarray:
    """Centres of k-means clusters; a cluster that runs empty keeps its last centre."""
    centres = points[np.random.default_rng(7).permutation(len(points))[:count]].copy()
    for _ in range(turns):
        nearest = _closest(points, centres)
        order = np.argsort(nearest, kind="stable")
        found, first = np.unique(nearest[order], return_index=True)
        centres[found] = np.add.reduceat(points[order], first, axis=0) / np.diff(np.append(first, len(points)))[:, None]
    return centres


def fit(sample: np.ndarray, lists: int, subspaces: int = 8, codewords: int = 256) -> Quantiser:
    """Fit the coarse centroids and the codewords of the residuals on unit vectors."""
    centroids = _centres(sample, lists)
    residuals = sample - centroids[_closest(sample, centroids)]
    parts = np.array_split(residuals, min(subspaces, sample.shape[1]), axis=1)
    variance = np.linalg.eigvalsh(np.cov(sample.T).reshape(sample.shape[1], -1)) if len(sample) > 1 else np.ones(1)
    return Quantiser(centroids, [_centres(part, codewords) for part in parts], float(variance.max() / max(variance.sum(), 1e-300)))


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length 1; none of them is zero."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def visited_lists(units: np.ndarray, homes: np.ndarray, centroids: np.ndarray, spread: float, cosine: float, reach: float) -> np.ndarray:
    """For each vector the lists in which a vector of at least the given cosine may lie, as a table of booleans.

    Seen from a vector, a similar one is the vector itself, shortened, plus a random part.
    A list is visited if that part, up to ``reach`` standard deviations long, can bring
    the similar vector closer to the list's centroid than to the centroid of its own.
    """
    squares = (centroids**2).sum(axis=1)
    along = units @ centroids.T
    along -= np.take_along_axis(along, homes[:, None], axis=1)
    offset = (squares - squares[homes][:, None]) / 2
    apart = np.sqrt(np.maximum(squares + squares[homes][:, None] - 2 * (centroids @ centroids.T)[homes], 0))
    chance = reach * math.sqrt((1 - cosine**2) * spread) * apart
    visited = np.maximum(along, cosine * along) - offset + chance > 0
    visited[np.arange(len(homes)), homes] = True
    return visited


def _encode(model: Quantiser, cosine: float, reach: float):
    """Task function: list, code, coding error and visited lists of every vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), _PART_ROWS):
                batch = whole.slice(start, _PART_ROWS)
                units = unit_rows(matrix(batch.column("embedding")))
                homes = _closest(units, model.centroids)
                parts = model.parts(units - model.centroids[homes])
                codes = [_closest(part, words) for part, words in zip(parts, model.codewords)]
                error = sum(((part - words[code]) ** 2).sum(axis=1) for part, words, code in zip(parts, model.codewords, codes))
                row, visited = np.nonzero(visited_lists(units, homes, model.centroids, model.spread, cosine, reach))
                ends = np.searchsorted(row, np.arange(len(batch) + 1)).astype(np.int32)
                added = {
                    "home": pa.array(homes, pa.int32()), "code": pa.array([bytes(c) for c in np.stack(codes, axis=1).astype(np.uint8)], pa.binary()),
                    "error": pa.array(np.sqrt(error)), "lists": pa.ListArray.from_arrays(ends, pa.array(visited, pa.int32())),
                }
                yield pa.record_batch([*batch.columns, *added.values()], names=[*batch.schema.names, *added])

    return run


def _stars(one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node of the links and the smallest node it is connected with."""
    nodes, ends = np.unique(np.concatenate([one, other]), return_inverse=True)
    one, other = ends[: len(one)], ends[len(one) :]
    least = np.arange(len(nodes))
    while True:
        low = np.minimum(least[one], least[other])
        new = least.copy()
        for end in (one, other, least[one], least[other]):
            np.minimum.at(new, end, low)
        new = new[new]
        if (new == least).all():
            return nodes, nodes[least]
        least = new


def _compare(model: Quantiser, cosine: float):
    """Group function: the links between a part of a list and a part of its visitors."""
    reach = math.sqrt(2 - 2 * cosine)

    def run(key: tuple, members: pa.Table, visitors: pa.Table) -> pa.Table:
        empty = pa.table({"node": pa.array([], pa.int64()), "least": pa.array([], pa.int64()), "links": pa.array([], pa.int64())})
        if not len(members) or not len(visitors):
            return empty
        this = key[0].as_py()
        (ids, copies), (guests, guest_copies) = ((t.column("node").to_numpy(), t.column("copies").to_numpy()) for t in (members, visitors))
        homes = visitors.column("home").to_numpy()
        vectors, others = unit_rows(matrix(visitors.column("embedding"))), unit_rows(matrix(members.column("embedding")))
        codes = np.frombuffer(b"".join(members.column("code").to_pylist()), np.uint8).reshape(len(members), -1)
        distance = np.zeros((len(visitors), len(members)), np.float32)
        for part, words, code in zip(model.parts(vectors - model.centroids[this]), model.codewords, codes.T):
            table = (part**2).sum(axis=1)[:, None] - 2 * part @ words.T + (words**2).sum(axis=1)
            distance += np.take(table.astype(np.float32), code, axis=1)
        bound = (reach + members.column("error").to_numpy() + 1e-3) ** 2
        guest, member = np.nonzero(distance <= bound.astype(np.float32))
        del distance
        similar = np.zeros(len(guest), bool)
        for at in range(0, len(guest), _PAIRS_AT_ONCE):
            chunk = slice(at, at + _PAIRS_AT_ONCE)
            similar[chunk] = np.einsum("ij,ij->i", vectors[guest[chunk]], others[member[chunk]]) >= cosine
        guest, member = guest[similar], member[similar]
        # Two lists may both see a pair: the one with the smaller number counts it, for both ends.
        lists = members.column("lists").combine_chunks()
        visits = np.repeat(np.arange(len(members)), lists.value_lengths().to_numpy()) * len(model.centroids) + lists.flatten().to_numpy()
        mutual = np.isin(member * len(model.centroids) + homes[guest], visits)
        inside = homes[guest] == this
        counted = np.where(inside, guests[guest] != ids[member], ~mutual | (this < homes[guest]))
        guest, member, inside = guest[counted], member[counted], inside[counted]
        if not len(guest):
            return empty
        nodes, least = _stars(guests[guest], ids[member])
        links = np.zeros(len(nodes), np.int64)
        np.add.at(links, np.searchsorted(nodes, guests[guest]), copies[member])
        np.add.at(links, np.searchsorted(nodes, ids[member[~inside]]), guest_copies[guest[~inside]])
        return pa.table({"node": nodes, "least": least, "links": links})

    return run


def _links(vectors: DataFrame, cosine: float, reach: float) -> DataFrame:
    """``node``, ``least`` and ``links`` for the linked ones of different vectors (``node``, ``copies``, ``embedding``), in parts to add up."""
    fields = "node long, least long, links long"
    count = vectors.count()
    if not count:
        return vectors.sparkSession.createDataFrame([], fields)
    # The hash chooses about SAMPLE_ROWS vectors, or all of fewer.
    chosen = F.pmod(F.xxhash64("node"), F.lit(1 << 30)) < int((1 << 30) * min(SAMPLE_ROWS / count, 1))
    sample = np.array([row[0] for row in vectors.filter(chosen).select("embedding").collect()], float)
    model = fit(unit_rows(sample), min(math.isqrt(count - 1) + 1, _MOST_LISTS))
    vectors = vectors.select("node", "copies", "embedding")
    kind = vectors.schema["embedding"].dataType.simpleString()
    added = "home int, code binary, error double, lists array<int>"
    coded = vectors.mapInArrow(_encode(model, cosine, reach), f"node long, copies long, embedding {kind}, {added}")
    coded = stage_table(coded, "coded_vectors")
    members = coded.withColumn("list", F.col("home"))
    guest = ["node", "copies", "embedding", "home"]
    visitors = coded.select(*(F.col(c).alias(c) for c in guest), F.explode("lists").alias("list"))

    # A long list is cut into parts, and so are its visitors; every part meets every part of the others.
    parts = F.expr(f"(count(*) + {_PART_ROWS - 1}) div {_PART_ROWS}")
    sizes = members.groupBy("list").agg(parts.alias("member_parts")).join(visitors.groupBy("list").agg(parts.alias("visitor_parts")), "list")
    sizes = F.broadcast(stage_table(sizes, "list_sizes"))

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        part = F.pmod(F.xxhash64("node"), F.col(f"{own}_parts"))
        meets = F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}_parts") - 1))
        return df.join(sizes, "list").withColumn(own, part).withColumn(other, meets).drop("member_parts", "visitor_parts")

    keys = ["list", "member", "visitor"]
    both = dealt(members, "member", "visitor").groupBy(*keys).cogroup(dealt(visitors, "visitor", "member").groupBy(*keys))
    return both.applyInArrow(_compare(model, cosine), fields)


def near_copies(table: DataFrame, cosine: float = 0.9, reach: float = 1.5) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vec_id`` and ``embedding``.

    Vectors of at least the given cosine are linked. The component is the smallest id that
    a chain of links reaches; the vector with that id is kept. Vectors that are null,
    zero, of an unusual length or not finite, and those without an id, are linked with
    nothing. Equal vectors are compared once, with the number of their copies.

    The model is fitted on about ``SAMPLE_ROWS`` different vectors; all are indexed. The
    number of lists grows with the square root of the number of vectors. No link below the
    threshold is reported. One above it can be missed only if both ends lie more than
    ``reach`` standard deviations off the other's usual lists.
    """
    digests = {"same": F.xxhash64("embedding"), "again": F.xxhash64(F.lit("again"), "embedding")}
    rows = table.select("vec_id", "embedding")
    usable = usable_vectors(rows).filter(F.exists("embedding", lambda x: x != 0)).withColumns(digests)
    different = usable.groupBy("same", "again").agg(F.min("vec_id").cast("long").alias("node"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
    different = stage_table(different, "different_vectors")
    found = stage_table(_links(different, cosine, reach), "vector_links")
    totals = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("node").alias("a"), F.col("least").alias("b")))
    known = different.select("same", "again", "node", "copies").join(totals, "node", "left").join(groups, "node", "left").select(
        F.col("same").alias("_same"), F.col("again").alias("_again"), F.lit(True).alias("_has_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "node").alias("root"),
    )
    # A row without an id is no copy of the others.
    rows = rows.select("vec_id", *(value.alias(name) for name, value in digests.items()), F.col("vec_id").isNotNull().alias("has_id"))
    joined = rows.join(known, (F.col("same") == F.col("_same")) & (F.col("again") == F.col("_again")) & (F.col("has_id") == F.col("_has_id")), "left")
    component = F.coalesce("root", F.col("vec_id").cast("long"))
    return joined.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept")
    )


def embedding_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate embeddings in the whole table, whatever their labels."""
    return near_copies(read_table(spark, data_dir, "embeddings"))
