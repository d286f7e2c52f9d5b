"""Text columns of Arrow batches as flat numpy arrays: bytes, documents, words and hashes.

All functions work on many documents at once, without building Python strings.
A block is a run of whole documents of a few megabytes, so the memory of a task
does not depend on how many rows a batch has. Null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLOCK_BYTES = 1 << 21
WHITESPACE = b" \t\n\v\f\r"

_SPACE = np.zeros(256, bool)
_SPACE[list(WHITESPACE)] = True
_BYTE_VALUE = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED_VALUE = _BYTE_VALUE.copy()
_FOLDED_VALUE[ord("A") : ord("Z") + 1] = _BYTE_VALUE[ord("a") : ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


@dataclass
class Block:
    """Whole documents laid end to end; ``offsets`` has one entry more than there are documents."""

    first: int
    offsets: np.ndarray
    data: np.ndarray

    @property
    def size(self) -> int:
        return len(self.offsets) - 1

    @property
    def rows(self) -> slice:
        """The block's rows in the batch it comes from."""
        return slice(self.first, self.first + self.size)


@dataclass
class Words:
    """Runs of word bytes: where each starts and ends, its document, and their number per document."""

    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    per_doc: np.ndarray


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Split a string or binary column into blocks; a longer document forms a block of its own."""
    wide = pa.large_binary() if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else pa.large_string()
    column = column.cast(wide).fill_null(b"" if wide == pa.large_binary() else "")
    _, index, content = column.buffers()
    offsets = np.frombuffer(index, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(content, np.uint8) if content is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Block(first, offsets[first : last + 1] - offsets[first], data[offsets[first] : offsets[last]])
        first = last


def find_words(block: Block, word_bytes: np.ndarray = ~_SPACE) -> Words:
    """Maximal runs of ``word_bytes`` (a table of 256 booleans) in every document; none spans two documents."""
    inside = np.zeros(len(block.data) + 2, bool)
    inside[1:-1] = word_bytes[block.data]
    start = inside[1:-1] & ~inside[:-2]
    end = inside[1:-1] & ~inside[2:]
    begins = block.offsets[:-1][np.diff(block.offsets) > 0]
    last = begins[begins > 0] - 1
    start[begins] = inside[1:-1][begins]
    end[last] = inside[1:-1][last]
    start, end = np.flatnonzero(start), np.flatnonzero(end) + 1
    bounds = np.searchsorted(start, block.offsets)
    per_doc = np.diff(bounds)
    return Words(start, end, np.repeat(np.arange(block.size), per_doc), per_doc)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count + 1, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


class _Powers:
    """Powers of the hash base and of its inverse, computed once per process and grown when needed."""

    up = _powers(_BASE, 1 << 12)
    down = _powers(_BASE_INVERSE, 1 << 12)


def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``count`` + 1 powers of the base and of its inverse, modulo 2^64."""
    if len(_Powers.up) <= count:
        size = 1 << int(count).bit_length()
        _Powers.up, _Powers.down = _powers(_BASE, size), _powers(_BASE_INVERSE, size)
    return _Powers.up, _Powers.down


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """64-bit hash of each span of bytes, equal for equal bytes anywhere; ``fold_case`` reads A-Z as a-z."""
    up, down = powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    values = (_FOLDED_VALUE if fold_case else _BYTE_VALUE)[data]
    values *= up[: len(data)]
    np.cumsum(values, out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Like ``span_hashes``, for spans in order that do not overlap.

    Every byte is mixed with its place in the span, so no known texts have equal hashes,
    as there are for the rolling hash of overlapping spans.
    """
    sizes = end - start
    ends = np.cumsum(sizes)
    inside = np.arange(ends[-1] if len(ends) else 0)
    place = inside - np.repeat(ends - sizes, sizes)
    values = (_FOLDED_VALUE if fold_case else _BYTE_VALUE)[data[np.repeat(start, sizes) + place]]
    values += place.astype(np.uint64) * np.uint64(_BASE)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    sums = np.append(np.uint64(0), np.cumsum(values, dtype=np.uint64))
    return mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64))


def sums_per_doc(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive ``bounds``, as 64-bit integers; 0 for empty ranges."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def measured(df: DataFrame, text: str, measure: Callable[[Block], dict], fields: str, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every row with the measures of its text.

    ``measure`` returns one array per column of ``fields`` (a DDL string) for the
    documents of a block. Only ``keep`` and the text are sent to Python.
    """
    added = StructType.fromDDL(fields)
    schema = StructType([df.schema[name] for name in keep] + added.fields)
    target = to_arrow_schema(added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(len(keep))):
                found = measure(block)
                arrays = [c.slice(block.first, block.size) for c in batch.columns[: len(keep)]]
                arrays += [pa.array(found[f.name], f.type) for f in target]
                yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return df.select(*keep, F.col(text).alias("_text")).mapInArrow(run, schema)


def kept(df: DataFrame, text: str, keep: Callable[[Block], np.ndarray]) -> DataFrame:
    """The rows of ``df``, unchanged, for which ``keep`` is true; it returns one boolean per document of a block."""
    at = df.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(at)):
                yield batch.slice(block.first, block.size).filter(pa.array(keep(block)))

    return df.mapInArrow(run, df.schema)
