"""Removal of long passages that occurred before, anywhere in the corpus.

A byte is removed if it lies in a string of ``length`` bytes that also starts earlier:
in a document with a smaller id, or further up in the same one. This needs the sorted
suffixes only at anchors, places that depend on nothing but the text around them: the
smallest hash in every window of ``length`` bytes. Equal windows have equal anchors.

1. Anchors are counted by hash. Those found once cannot lie in a repeated window.
2. Tasks sort the suffixes at the other anchors into front-coded runs.
3. The runs are merged by shards. Neighbours that share enough bytes show which windows
   can repeat; those are compared, and all but the earliest of each are marked.

Whole texts that occur again are recognised by digest and are not searched twice.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.llm.batches import Block, span_hashes, text_blocks
from ledgerlens.llm.suffix_merge import decode_run, front_code, merge_runs
from ledgerlens.sources import read_table

SEED = 20  # bytes that define an anchor
_PLACE = np.uint64((1 << 31) - 1)
_SHARD_BYTES = 8 << 20
_BLOCKS_AT_ONCE = 16
_RUN_SUFFIXES = 100_000
_SPLIT_ABOVE = 4096
_NO_ID = -(1 << 63)
_RUN_COLUMNS = ("shared", "rest_sizes", "rests", "left_sizes", "lefts", "owners", "marked", "windows")
_RUN_FIELDS = "shard int, " + ", ".join(f"{name} binary" for name in _RUN_COLUMNS)
_REMOVED_FIELDS = "n_bytes long, n_removed long, n_spans long, remaining binary"


def _anchors(block: Block, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor positions, their hashes, and the first and last start of the windows that each one stands for."""
    count = len(block.data) - SEED + 1
    none = np.zeros(0, np.int64)
    if len(block.data) < length:
        return none, np.zeros(0, np.uint64), none, none
    start = np.arange(count)
    hashes = span_hashes(block.data, start, start + SEED)
    least = (hashes & ~_PLACE) | start.astype(np.uint64)
    width, span = length - SEED + 1, 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[: count - width + 1], least[width - span :][: count - width + 1])
    # Windows must lie within one document.
    ends = np.repeat(block.offsets[1:], np.diff(block.offsets))[: len(least)]
    windows = np.flatnonzero(np.arange(len(least)) + length <= ends)
    place = (least[windows] & _PLACE).astype(np.int64)
    if not len(place):
        return none, np.zeros(0, np.uint64), none, none
    new = np.flatnonzero(np.append(True, (place[1:] != place[:-1]) | (np.diff(windows) > 1)))
    last = np.append(new[1:], len(place)) - 1
    return place[new], hashes[place[new]], windows[new], windows[last]


def _anchor_rows(length: int, shards: int):
    """Task function: hash, text key and position of every anchor, by shard of the hash."""
    schema = pa.schema([("shard", pa.int32()), ("hashes", pa.binary()), ("owners", pa.binary())])

    def packed(held: list[tuple]) -> pa.RecordBatch:
        hashes, keys, place = (np.concatenate(column) for column in zip(*held))
        shard = (hashes % np.uint64(shards)).astype(np.int32)
        order = np.argsort(hashes)
        order = order[np.argsort(shard[order], kind="stable")]
        numbers, first = np.unique(shard[order], return_index=True)
        parts = np.split(order, first[1:]) if len(order) else []
        content = [hashes[mine].tobytes() for mine in parts], [keys[mine].tobytes() + place[mine].tobytes() for mine in parts]
        return pa.record_batch([pa.array(numbers, pa.int32()), *(pa.array(x, pa.binary()) for x in content)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for block in text_blocks(batch.column(1)):
                place, hashes, _, _ = _anchors(block, length)
                doc = np.searchsorted(block.offsets, place, "right") - 1
                held.append((hashes, keys[block.first + doc], (place - block.offsets[doc]).astype(np.int32)))
                if len(held) == _BLOCKS_AT_ONCE:
                    yield packed(held)
                    held = []
        if held:
            yield packed(held)

    return run


def _repeated_anchors(table: pa.Table) -> pa.Table:
    """Group function: anchors whose hash occurs at two or more places; very frequent ones are marked as common."""
    hashes = np.frombuffer(b"".join(table.column("hashes").to_pylist()), np.uint64)
    owners = table.column("owners").to_pylist()
    keys = np.concatenate([np.frombuffer(x, np.int64, len(x) // 12) for x in owners])
    place = np.concatenate([np.frombuffer(x, np.int32, offset=len(x) // 12 * 8) for x in owners])
    order = np.lexsort((place, keys, hashes))
    hashes, keys, place = hashes[order], keys[order], place[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (keys[1:] != keys[:-1]) | (place[1:] != place[:-1]))
    hashes, keys, place = hashes[new], keys[new], place[new]
    _, which, times = np.unique(hashes, return_inverse=True, return_counts=True)
    times = times[which]
    chosen = times > 1
    return pa.table({"_key": keys[chosen], "_anchor": place[chosen].astype(np.int64) * 2 + (times[chosen] > _SPLIT_ABOVE)})


def _first_windows(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of windows (hash, id, key, start) the earliest with each hash, and all others."""
    windows = windows[np.lexsort(windows.T[::-1])]
    first = np.append(True, windows[1:, 0] != windows[:-1, 0])[: len(windows)]
    # A row that repeats both id and text has the same windows; they are no repeats of each other.
    start = np.maximum.accumulate(np.where(first, np.arange(len(windows)), 0))
    return windows[first], windows[(windows[:, 1:] != windows[start, 1:]).any(axis=1)]


def _spans(windows: np.ndarray, length: int) -> np.ndarray:
    """Spans (id, key, start, end) that the windows cover; neighbouring windows make one span."""
    places = windows[np.lexsort(windows[:, :0:-1].T)][:, 1:]
    new = np.append(True, (places[1:, :2] != places[:-1, :2]).any(axis=1) | (np.diff(places[:, 2]) > 1))[: len(places)]
    last = np.append(new[1:], True)[: len(places)]
    return np.column_stack([places[new], places[last][:, 2] + length])


def _window_rows(windows: np.ndarray, length: int, shards: int) -> pa.RecordBatch:
    """The windows of one block by shard of their hash. Those that repeat within the block travel as spans."""
    windows, again = _first_windows(windows)
    shard = (windows[:, 0].view(np.uint64) % np.uint64(shards)).astype(np.int32)
    order = np.argsort(shard, kind="stable")
    numbers, first = np.unique(shard[order], return_index=True)
    rows = {name: [b""] * len(numbers) for name in _RUN_COLUMNS}
    rows["windows"] = [windows[mine].tobytes() for mine in np.split(order, first[1:])]
    rows["marked"][0] = _spans(again, length).tobytes()
    return pa.record_batch({"shard": pa.array(numbers, pa.int32())} | {name: pa.array(column, pa.binary()) for name, column in rows.items()})


def _suffix_runs(length: int, shards: int):
    """Task function: front-coded runs of the suffixes at repeated anchors, with what lies before each anchor."""

    def packed(suffixes: list[tuple]) -> pa.RecordBatch:
        suffixes.sort()
        by_shard: dict[int, tuple[list, list]] = {}
        last = None
        for suffix in suffixes:
            shard, right, left, *owner, final = suffix
            run, marked = by_shard.setdefault(shard, ([], []))
            if last is None or last[:3] != suffix[:3]:
                run.append(suffix)
                last = suffix
            elif last[3:6] != suffix[3:6]:
                # The same bytes came earlier in this run, so all windows of this anchor are repeats.
                marked.append((*owner, final + length))
        rows = []
        for shard, (run, marked) in by_shard.items():
            lefts = [s[2] for s in run]
            rows.append(
                {"shard": shard}
                | front_code([s[1] for s in run])
                | {
                    "left_sizes": np.array(list(map(len, lefts)), np.uint16).tobytes(),
                    "lefts": b"".join(lefts),
                    "owners": np.array([s[3:6] for s in run], np.int64).tobytes(),
                    "marked": np.array(marked, np.int64).tobytes(), "windows": b"",
                }
            )
        shard = pa.array([row["shard"] for row in rows], pa.int32())
        return pa.record_batch({"shard": shard} | {name: pa.array([row[name] for row in rows], pa.binary()) for name in _RUN_COLUMNS})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            ids, keys = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for block in text_blocks(batch.column(3)):
                wanted = batch.column(2)[block.rows]
                counts = wanted.value_lengths().to_numpy()
                asked = wanted.flatten().to_numpy().astype(np.int64)
                asked = (np.repeat(block.offsets[:-1], counts) << 1) + asked
                common = np.sort(asked[asked % 2 == 1] >> 1)
                place, _, first, last = _anchors(block, length)
                chosen = np.isin(place, asked >> 1)
                place, first, last = place[chosen], first[chosen], last[chosen]
                split = np.isin(place, common)
                if split.any():
                    # Suffixes at very common anchors would all meet in one shard. Their windows are dealt out by hash.
                    sizes = last[split] - first[split] + 1
                    start = np.repeat(first[split], sizes) + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                    owner = np.searchsorted(block.offsets, start, "right") - 1
                    hashes = span_hashes(block.data, start, start + length).view(np.int64)
                    windows = np.stack([hashes, ids[block.first + owner], keys[block.first + owner], start - block.offsets[owner]], axis=1)
                    yield _window_rows(windows, length, shards)
                    place, first, last = place[~split], first[~split], last[~split]
                doc = np.searchsorted(block.offsets, first, "right") - 1
                data, begin = block.data.tobytes(), block.offsets[doc]
                columns = (place, first, last, ids[block.first + doc], keys[block.first + doc], begin)
                for at, low, high, number, key, base in zip(*(c.tolist() for c in columns)):
                    right = data[at : high + length]
                    shard = zlib.crc32(right[:SEED]) % shards
                    held.append((shard, right, data[low:at], number, key, low - base, high - base))
                    if len(held) >= _RUN_SUFFIXES:
                        yield packed(held)
                        held = []
        if held:
            yield packed(held)

    return run


def _merged_spans(length: int):
    """Group function: merge the runs of a shard and mark every window that an earlier one equals."""

    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        runs = [decode_run(row["shared"], row["rest_sizes"], row["rests"]) for row in rows]
        sizes = np.array([len(texts) for _, texts in runs])
        merged = np.array(list(merge_runs(runs)), np.int64).reshape(-1, 2)
        number, shared = merged.T
        # The n-th time that a run comes next, its n-th string is meant.
        order = np.argsort(number, kind="stable")
        item = np.empty(len(number), np.int64)
        item[order] = np.arange(len(number))
        near = np.maximum(shared, np.append(shared[1:], 0))
        longest = np.empty(len(near), np.int64)
        longest[item] = near
        lefts = np.frombuffer(b"".join(row["left_sizes"] for row in rows), np.uint16).astype(np.int64)
        rights = np.array([len(text) for _, texts in runs for text in texts], np.int64)
        owners = np.frombuffer(b"".join(row["owners"] for row in rows), np.int64).reshape(-1, 3)
        left_data = [row["lefts"] for row in rows]

        # Windows that begin ``back`` bytes before the anchor need the other bytes after it.
        back_from = np.maximum(length - np.minimum(longest, rights), 0)
        some = np.flatnonzero(back_from <= lefts)
        marked = [np.frombuffer(row["marked"], np.int64).reshape(-1, 4) for row in rows]
        if len(some):
            run_of = np.repeat(np.arange(len(runs)), sizes)
            base = np.cumsum(sizes) - sizes
            ends = np.concatenate([np.cumsum(lefts[b : b + n]) for b, n in zip(base, sizes)])
            parts = []
            for n in some.tolist():
                end, which = int(ends[n]), int(run_of[n])
                parts.append(left_data[which][end - int(lefts[n]) : end] + runs[which][1][n - int(base[which])])
            marked.append(_repeated_windows(parts, owners[some], lefts[some] - back_from[some] + 1, length))
        windows = np.frombuffer(b"".join(row["windows"] for row in rows), np.int64).reshape(-1, 4)
        found = np.concatenate([*marked, _spans(_first_windows(windows)[1], length)])
        return pa.table({"_id": found[:, 0], "_key": found[:, 1], "start": found[:, 2], "end": found[:, 3]})

    return run


def _repeated_windows(parts: list[bytes], owners: np.ndarray, counts: np.ndarray, length: int) -> np.ndarray:
    """Spans (id, key, start, end) of the windows that equal an earlier one; part ``n`` has its first ``counts[n]`` windows looked at."""
    data = np.frombuffer(b"".join(parts), np.uint8)
    begins = np.cumsum([0, *map(len, parts)])[:-1]
    step = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    begin = np.repeat(begins, counts) + step
    hashes = span_hashes(data, begin, begin + length)
    start = np.repeat(owners[:, 2], counts) + step
    _, rank = np.unique(owners[:, :2], axis=0, return_inverse=True)
    place = (np.repeat(rank.reshape(-1), counts) << 32) + start
    order = np.lexsort((place, hashes))
    same = np.append(False, hashes[order][1:] == hashes[order][:-1])
    group = np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))
    again = order[place[order] != place[order][group]]
    again = again[np.argsort(place[again])]
    place, again = np.unique(place[again], return_index=True)[0], again[np.unique(place[again], return_index=True)[1]]
    if not len(again):
        return np.zeros((0, 4), np.int64)
    new = np.flatnonzero(np.append(True, np.diff(place) != 1))
    last = np.append(new[1:], len(place)) - 1
    owner = owners[np.repeat(np.arange(len(counts)), counts)[again[new]]]
    return np.stack([owner[:, 0], owner[:, 1], start[again[new]], start[again[last]] + length], axis=1)


def remove_repeats(documents: DataFrame, text: str = "text", keep: tuple = ("doc_id",), length: int = 100) -> DataFrame:
    """The columns ``keep`` with ``n_bytes``, ``n_removed``, ``n_spans`` and ``remaining``, the bytes that stay.

    Strings are judged on the input, not on what is left. Null text is empty, and a null
    id comes before all others. Rows that repeat both id and text count as one document;
    texts that share an id are ordered by a hash of the text.
    """
    size = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    shards = size // _SHARD_BYTES + 1
    names = [f"_keep{n}" for n in range(len(keep))]
    content = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    texts = documents.select(
        *(F.col(c).alias(n) for c, n in zip(keep, names)), F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("_id"),
        F.md5(content).alias("_digest"), content.alias("_text"),
    )
    key = F.xxhash64("_digest").alias("_key")
    firsts = texts.groupBy("_digest").agg(F.min("_id").alias("_first")).select("_digest", "_first", key)

    anchors = texts.select(key, "_text").mapInArrow(_anchor_rows(length, shards), "shard int, hashes binary, owners binary")
    repeated = anchors.groupBy("shard").applyInArrow(_repeated_anchors, "_key long, _anchor long")
    wanted = repeated.groupBy("_key").agg(F.collect_list("_anchor").alias("_anchors")).join(firsts, "_key")
    # Both joins take the same columns of the texts, so that these are shuffled once; no id is below the first.
    searched = texts.join(wanted.withColumnRenamed("_digest", "_of"), F.col("_digest") == F.col("_of"))
    searched = searched.filter(F.col("_id") <= F.col("_first")).select("_id", "_key", "_anchors", "_text", *names)
    runs = searched.mapInArrow(_suffix_runs(length, shards), _RUN_FIELDS)
    spans = runs.groupBy("shard").applyInArrow(_merged_spans(length), "_id long, _key long, start long, end long")
    spans = spans.groupBy("_id", "_key").agg(F.collect_list(F.struct("start", "end")).alias("_spans"))
    known = firsts.join(spans.select(F.col("_id").alias("_first"), "_key", "_spans"), ["_first", "_key"], "left")

    known = known.select(F.col("_digest").alias("_of"), "_first", "_spans")
    joined = texts.join(known, F.col("_digest") == F.col("_of")).select(*names, "_text", (F.col("_id") > F.col("_first")).alias("_copy"), "_spans")
    schema = StructType([documents.schema[c] for c in keep] + StructType.fromDDL(_REMOVED_FIELDS).fields)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 512):
                part = batch.slice(first, 512)
                rows = [_cut(*row, length) for row in zip(*(part.column(len(keep) + n).to_pylist() for n in range(3)))]
                columns = [pa.array(c, pa.binary() if n == 3 else pa.int64()) for n, c in enumerate(zip(*rows))]
                yield pa.RecordBatch.from_arrays([*part.columns[: len(keep)], *columns], names=schema.names)

    return joined.mapInArrow(cut, schema)


def _cut(content: bytes, copy: bool, spans: list[dict] | None, length: int) -> tuple[int, int, int, bytes]:
    """Size, removed bytes, removed runs and the rest of one text."""
    if copy and len(content) >= length:
        return len(content), len(content), 1, b""
    pieces, at, removed, runs = [], 0, 0, 0
    for start, end in sorted((span["start"], span["end"]) for span in spans or ()):
        if start > at or not runs:
            pieces.append(content[at:start])
            runs += 1
            at = start
        removed += max(end - at, 0)
        at = max(at, end)
    pieces.append(content[at:])
    return len(content), removed, runs, b"".join(pieces)


def corpus_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages of 100 bytes that occurred before are removed."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("remaining", 256).alias("kept_sha256")
    )
