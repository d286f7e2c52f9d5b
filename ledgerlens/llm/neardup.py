"""Near-duplicate documents by fast similarity sketching, banding and exact verification.

A sketch has a fixed number of coordinates. In each round every shingle of a document
falls into a hashed bin; the smallest hash of the first round that reaches a bin fills
it, and late rounds visit the bins one by one, so every coordinate of every document is
filled. Two documents agree on a coordinate with the probability of their similarity.
Documents that agree on a whole band of coordinates are compared on their full sets,
unless their parity bits rule a link out: each shingle flips one of 1,024 bits, so two
sets differ in at least as many shingles as they do in bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.batches import Block, find_words, measured, mix, word_hashes
from ledgerlens.llm.graph import components
from ledgerlens.sources import read_table, stage_table

_NO_ID = -(1 << 63)
_FIRST_CENTRES = 64
_PARITY_WORDS = 16


@dataclass(frozen=True)
class Similarity:
    """Word shingles of ``words`` words; documents are linked from ``percent`` per cent Jaccard similarity.

    With 32 bands of 5 coordinates, a pair at 80 per cent is missed with probability 3e-6.
    """

    words: int = 5
    percent: int = 80
    bands: int = 32
    rows: int = 5


@dataclass
class ShingleSets:
    """Sorted distinct shingle hashes of the documents of a block, one after the other."""

    hashes: np.ndarray
    doc: np.ndarray
    bounds: np.ndarray


def shingle_sets(block: Block, length: int) -> ShingleSets:
    """Distinct runs of ``length`` words, A-Z read as a-z; a shorter text is one run of all its words."""
    words = find_words(block)
    ends = np.cumsum(words.per_doc)
    hashes = word_hashes(block.data, words.start, words.end, fold_case=True)
    position = np.arange(len(hashes))
    room = ends[words.doc] - position
    total = np.zeros(len(hashes), np.uint64)
    for step in range(length):
        inside = step < room
        total[inside] = mix(total[inside] + hashes[position[inside] + step])
    first = position == (ends - words.per_doc)[words.doc]
    whole = (room >= length) | first
    hashes, doc = total[whole], words.doc[whole]
    order = np.argsort(hashes)
    order = order[np.argsort(doc[order].astype(np.uint32), kind="stable")]
    hashes, doc = hashes[order], doc[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])
    hashes, doc = hashes[new], doc[new]
    return ShingleSets(hashes, doc, np.searchsorted(doc, np.arange(block.size + 1)))


def sketches(sets: ShingleSets, size: int) -> np.ndarray:
    """One row of ``size`` coordinates per document; documents without shingles have zeros."""
    count = len(sets.bounds) - 1
    empty = np.uint64(np.iinfo(np.uint64).max)
    result = np.full((count, size), empty)
    result[np.diff(sets.bounds) == 0] = 0
    hashes, doc = sets.hashes, sets.doc
    for turn in range(2 * size):
        if not len(hashes):
            break
        value = mix(hashes + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
        place = ((value >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64) if turn < size else turn - size
        found = np.full((count, size), empty)
        np.minimum.at(found.reshape(-1), doc * size + place, value * np.uint64(0xD6E8FEB86659FD93))
        result = np.where(result == empty, found, result)
        open_ = (result == empty).any(axis=1)[doc]
        hashes, doc = hashes[open_], doc[open_]
    return result


def parities(sets: ShingleSets) -> np.ndarray:
    """For each document 64 * ``_PARITY_WORDS`` bits, each telling whether an odd number of its shingles falls on it."""
    bits = np.zeros((len(sets.bounds) - 1, _PARITY_WORDS), np.uint64)
    place = mix(sets.hashes) % np.uint64(64 * _PARITY_WORDS)
    np.bitwise_xor.at(bits, (sets.doc, (place >> np.uint64(6)).astype(np.int64)), np.uint64(1) << (place & np.uint64(63)))
    return bits


def _may_be_similar(percent: int) -> Column:
    """False if the sizes or parity bits of two members (those of one begin with ``_``) show that their sets are less similar than ``percent`` per cent."""
    sizes = F.expr(f"100 * least(size, _size) >= {percent} * greatest(size, _size)")
    bits = sum((F.bit_count(F.col("parity")[n].bitwiseXOR(F.col("_parity")[n])) for n in range(_PARITY_WORDS)), F.lit(0))
    return sizes & ((100 + percent) * bits <= (100 - percent) * (F.col("size") + F.col("_size")))


def _digests(sets: ShingleSets) -> list[bytes]:
    """128 bits that are equal for equal shingle sets."""
    parts = []
    for seed in (1, 2):
        sums = np.zeros(len(sets.hashes) + 1, np.uint64)
        np.cumsum(mix(sets.hashes ^ np.uint64(seed)), out=sums[1:])
        parts.append(sums[sets.bounds[1:]] - sums[sets.bounds[:-1]])
    content = np.stack(parts, axis=1).astype(">u8").tobytes()
    return [content[at : at + 16] for at in range(0, len(content), 16)]


def _nodes(sets: ShingleSets) -> list[bytes | None]:
    """The digest of each shingle set, null for an empty one."""
    return [node if n else None for node, n in zip(_digests(sets), np.diff(sets.bounds))]


def _sketched(block: Block, rule: Similarity) -> dict:
    sets = shingle_sets(block, rule.words)
    size = np.diff(sets.bounds)
    bands = sketches(sets, rule.bands * rule.rows).reshape(block.size, rule.bands, rule.rows)
    keys = np.zeros(bands.shape[:2], np.uint64) + np.arange(rule.bands, dtype=np.uint64)
    for row in range(rule.rows):
        keys = mix(keys + bands[:, :, row])
    return {"n_shingles": size, "node": _nodes(sets), "bands": list(keys.view(np.int64)), "parity": list(parities(sets).view(np.int64))}


def _set_columns(block: Block, rule: Similarity) -> dict:
    sets = shingle_sets(block, rule.words)
    content = [sets.hashes[a:b].tobytes() for a, b in zip(sets.bounds, sets.bounds[1:])]
    return {"node": _digests(sets), "shingles": content}


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs of nodes ``a``, ``b`` whose full shingle sets are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "of_a", "of_b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for one, other in zip(batch.column(2), batch.column(3)):
                one, other = np.frombuffer(one.as_buffer(), np.uint64), np.frombuffer(other.as_buffer(), np.uint64)
                if 100 * min(len(one), len(other)) < percent * max(len(one), len(other)):
                    similar.append(False)
                    continue
                merged = np.sort(np.concatenate([one, other]))
                shared = int((merged[1:] == merged[:-1]).sum())
                similar.append(100 * shared >= percent * (len(merged) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    return both.mapInArrow(run, "a binary, b binary").distinct()


def _grouped(documents: DataFrame, rule: Similarity, text: str) -> DataFrame:
    """``doc_id``, ``n_shingles``, the digest ``node`` and the group's ``root`` for every document; both are null without words.

    Equal sets become one node. Within a band's bucket, first every node is compared
    with the smallest. Buckets whose nodes are not yet all connected go on with 64
    nodes, then 64 times as many, as centres, until every pair is connected or compared.
    """
    identity = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID))
    sketched = measured(documents, text, lambda b: _sketched(b, rule), "n_shingles long, node binary, bands array<long>, parity array<long>", ["doc_id"])
    sketched = stage_table(sketched, "document_sketches")
    nodes = sketched.filter("node is not null").groupBy("node").agg(
        F.min(identity).alias("_id"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands"), F.first("parity").alias("parity")
    )
    members = nodes.select("node", "_id", "size", F.explode("bands").alias("band"))
    buckets = members.groupBy("band").agg(F.min("node").alias("centre"), F.count("*").alias("n")).filter("n > 1")
    members = stage_table(members.join(buckets, "band").join(nodes.select("node", "parity"), "node"), "band_members")

    involved = members.select(F.col("_id").alias("_wanted")).distinct()
    texts = documents.select(identity.alias("_id"), F.col(text).alias("_content")).join(involved, F.col("_id") == F.col("_wanted"), "left_semi")
    sets = stage_table(measured(texts, "_content", lambda b: _set_columns(b, rule), "node binary, shingles binary", []), "shingle_sets")

    pairs = members.filter("node <> centre").select(F.col("centre").alias("a"), F.col("node").alias("b")).distinct()
    links = stage_table(_verified(pairs, sets, rule.percent), "similar_pairs")
    roots = components(links)
    done, centres = 0, _FIRST_CENTRES
    comparable = (F.col("root") != F.col("_root")) & _may_be_similar(rule.percent)
    while True:
        rooted = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        split = rooted.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low <> high").select("band")
        unsettled = stage_table(rooted.filter(F.col("n") > done).join(split, "band", "left_semi"), "unsettled_members")
        if unsettled.isEmpty():
            break
        # A fixed random place of each node in [0, 1) chooses the centres, more of them each time.
        place = F.pmod(F.xxhash64("node"), F.lit(1 << 30)) / (1 << 30)
        chosen = unsettled.filter((place * F.col("n") >= done) & (place * F.col("n") < centres))
        chosen = chosen.select("band", F.col("node").alias("a"), F.col("root").alias("_root"), F.col("size").alias("_size"), F.col("parity").alias("_parity"))
        pairs = chosen.join(unsettled, "band").filter(comparable).select(F.least("a", "node").alias("a"), F.greatest("a", "node").alias("b"))
        links = stage_table(links.union(_verified(pairs.distinct(), sets, rule.percent)), "similar_pairs")
        roots = components(links)
        done, centres = centres, centres * _FIRST_CENTRES

    return sketched.select("doc_id", "n_shingles", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def near_duplicates(documents: DataFrame, rule: Similarity = Similarity(), text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    The component is the smallest id that a chain of links reaches; the document with
    that id is kept. Texts without words are linked with nothing. Rows that repeat an
    id share its fate only if their shingles are linked.
    """
    grouped = _grouped(documents, rule, text)
    smallest = grouped.filter("root is not null").groupBy("root").agg(F.min("doc_id").alias("_smallest"))
    component = F.coalesce("_smallest", "doc_id")
    return grouped.join(smallest, "root", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def keep_first_copies(documents: DataFrame, rule: Similarity = Similarity(), text: str = "text") -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id, with all its columns.

    Rows that share an id are told apart by their shingles; of rows equal in both one stays.
    """
    rows = documents.select(F.col("doc_id"), F.col(text).alias("content"), F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("row"))
    grouped = stage_table(_grouped(rows, rule, "content").select("doc_id", "node", "root"), "duplicate_groups")
    rank = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "node")
    first = grouped.filter("root is not null").groupBy("root").agg(F.min(rank).alias("_first"))
    dropped = grouped.join(first, "root").filter(rank != F.col("_first")).select(F.col("doc_id").alias("_id"), F.col("node").alias("_dropped")).distinct()
    repeated = grouped.groupBy(F.col("doc_id").alias("_id")).count().filter("count > 1").select("_id")
    same_id = F.col("doc_id").eqNullSafe(F.col("_id"))
    single = rows.join(dropped.select("_id").union(repeated).distinct(), same_id, "left_anti")
    shared = measured(rows.join(repeated, same_id, "left_semi"), "content", lambda b: {"node": _nodes(shingle_sets(b, rule.words))}, "node binary", ["doc_id", "row"])
    shared = shared.join(dropped, same_id & (F.col("node") == F.col("_dropped")), "left_anti")
    one_each = shared.filter("node is not null").dropDuplicates(["doc_id", "node"])
    return single.select("row.*").union(one_each.select("row.*")).union(shared.filter("node is null").select("row.*"))


def corpus_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole corpus on pairs of words."""
    return near_duplicates(read_table(spark, data_dir, "documents"), Similarity(words=2))
