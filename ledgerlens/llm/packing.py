"""Packing token sequences for training: which pieces of documents share a sequence.

Documents are cut into pieces of one sequence length and a shorter rest. How to
combine the rests is a cutting-stock problem over a histogram of their lengths,
whose size does not depend on the number of documents. A linear program chooses how
often to use each pattern of lengths; new patterns come from a knapsack problem over
the program's prices. The rounded patterns are then filled with the ranked pieces.
"""

from __future__ import annotations

import functools
import os
import string
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from ledgerlens.llm.batches import text_blocks
from ledgerlens.sources import read_table, stage_table

PIECE_FIELDS = "start long, length long, ids_crc32 long, doc_tokens long, ids array<int>"
_CACHED_WORDS = 1_000_000
# Letters before this one stay single letters in lower case.
_PLAIN_LETTERS = "\u0130"


class WordTokenizer:
    """Token ids of texts, each distinct word encoded once.

    For tokenizers that drop white space, ignore the case of letters and set
    punctuation apart from letters before they merge anything.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[bytes, bytes] = {}

    def _learn(self, words: list[bytes]) -> None:
        """Encode the words that are not known yet; closing marks after a letter are tokens of their own, encoded apart."""
        new = set(words).difference(self.known)
        if len(self.known) + len(new) > _CACHED_WORDS:
            self.known.clear()
            new = set(words)
        split = {}
        for word in new:
            text = word.decode()
            stem = text.rstrip(string.punctuation)
            if len(stem) < len(text) and stem and stem[-1] < _PLAIN_LETTERS and stem[-1].isalpha():
                split[word] = (stem.encode(), text[len(stem) :].encode())
        parts = {part for pair in split.values() for part in pair}
        whole = list((parts | (new - split.keys())).difference(self.known))
        found = self.tokenizer.encode_batch_fast([word.decode() for word in whole], add_special_tokens=False)
        self.known.update(zip(whole, [array("i", x.ids).tobytes() for x in found]))
        self.known.update((word, self.known[stem] + self.known[marks]) for word, (stem, marks) in split.items())

    def encode(self, text: bytes) -> bytes:
        """Ids of a text, as 32-bit integers."""
        words = text.lower().split()
        try:
            return b"".join(map(self.known.__getitem__, words))
        except KeyError:
            self._learn(words)
            return b"".join(map(self.known.__getitem__, words))


@functools.lru_cache(maxsize=2)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of a definition, built once per Python worker."""
    return WordTokenizer(definition)


def token_pieces(
    documents: DataFrame, definition: str, end_id: int = 1, size: int = 2048, text: str = "text",
    keep: tuple = ("doc_id",), with_ids: bool = False,
) -> DataFrame:
    """Tokenize every text, end it with ``end_id`` and cut it into pieces of ``size`` ids and a rest.

    One row per piece: the columns ``keep``, how many of the document's ids come before
    the piece, its length, the CRC-32 of its ids as little-endian 32-bit integers, the
    document's number of ids and, with ``with_ids``, the ids. Null text is only the end.
    """
    fields = StructType.fromDDL(PIECE_FIELDS).fields
    schema = StructType([documents.schema[c] for c in keep] + fields[: None if with_ids else -1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = word_tokenizer(definition), array("i", [end_id]).tobytes()
        for batch in batches:
            for block in text_blocks(batch.column(len(keep))):
                content, rows, row = block.data.tobytes(), [], []
                for n in range(block.size):
                    ids = tokenizer.encode(content[block.offsets[n] : block.offsets[n + 1]]) + end
                    for at in range(0, len(ids), 4 * size):
                        piece = ids[at : at + 4 * size]
                        row.append(block.first + n)
                        rows.append((at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4, piece))
                columns = [pa.array(column, pa.int64()) for column in list(zip(*rows))[:4]]
                if with_ids:
                    ends = np.append(0, np.cumsum(columns[1].to_numpy())).astype(np.int32)
                    columns.append(pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(r[4] for r in rows), np.int32)))
                yield pa.RecordBatch.from_arrays([c.take(pa.array(row)) for c in batch.columns[:-1]] + columns, names=schema.names)

    return documents.select(*keep, F.col(text).alias("_text")).mapInArrow(run, schema)


def _best_pattern(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable filling of ``capacity`` with items of the given sizes, by dynamic programming."""
    value, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = np.searchsorted(sizes, room, "right")
        gains = prices[:fits] + value[room - sizes[:fits]]
        best = int(gains.argmax()) if fits else -1
        if fits and gains[best] > value[room - 1]:
            value[room], choice[room] = gains[best], best
        else:
            value[room] = value[room - 1]
    pattern, room = np.zeros(len(sizes), np.int64), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[choice[room]] += 1
            room -= sizes[choice[room]]
    return value[capacity], pattern


def cut_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int, tolerance: float = 5e-4) -> list[tuple[np.ndarray, int]]:
    """Patterns (items per size) and how often to use each, so that every item is placed in few bins.

    Column generation with a revised simplex method. It stops when no pattern can lower
    the number of bins by more than the share ``tolerance``. The solution is rounded
    down, and the few items left over are placed largest first.
    """
    if not len(sizes):
        return []
    patterns = np.diag(capacity // sizes).astype(np.int64)
    inverse = np.diag(1 / (capacity // sizes))
    used = inverse @ demand
    while True:
        prices = inverse.sum(axis=0)
        value, pattern = _best_pattern(prices, sizes, capacity)
        if value <= 1 + tolerance:
            break
        change = inverse @ pattern
        ratio = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        leaves = int(ratio.argmin())
        amount = ratio[leaves]
        used = np.maximum(used - amount * change, 0)
        used[leaves] = amount
        patterns[:, leaves] = pattern
        inverse[leaves] /= change[leaves]
        change[leaves] = 0
        inverse -= np.outer(change, inverse[leaves])
    whole = np.floor(used + 1e-6).astype(np.int64)
    left = demand - patterns @ whole
    while (left < 0).any():
        over = int(np.flatnonzero(left < 0)[0])
        whole[int(np.flatnonzero((patterns[over] > 0) & (whole > 0))[0])] -= 1
        left = demand - patterns @ whole
    chosen = [(patterns[:, n], int(count)) for n, count in enumerate(whole) if count]
    while left.any():
        pattern, room = np.zeros(len(sizes), np.int64), capacity
        for item in range(len(sizes) - 1, -1, -1):
            count = min(left[item], room // sizes[item])
            pattern[item] += count
            room -= count * sizes[item]
        left = left - pattern
        chosen.append((pattern, 1))
    return chosen


def _slots(patterns: list[tuple[np.ndarray, int]], sizes: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """For each size, which ranks of its pieces go to which run of sequences: size, from, to, first sequence, sequences."""
    slots, taken, sequence = [], np.zeros(len(sizes), np.int64), 0
    for pattern, copies in patterns:
        for item in np.flatnonzero(pattern):
            upto = taken[item] + pattern[item] * copies
            slots.append((int(sizes[item]), int(taken[item]), int(upto), sequence, copies))
            taken[item] = upto
        sequence += copies
    return slots


def pack(pieces: DataFrame, size: int = 2048, step: int = 16, by: tuple = ("doc_id", "start")) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, its place in a sequence of at most ``size`` ids.

    ``pieces`` is read several times, so it should be a stored table. Lengths are
    rounded up to multiples of ``step`` to choose patterns, which bounds the linear
    program at ``size`` / ``step`` lengths; offsets use the true lengths. The columns
    ``by`` order pieces of one length, which are ranked in parts, not in one task. All
    columns of ``pieces`` are kept, whatever their names; columns that are called like
    the two new ones are replaced. No pieces give no rows.
    """
    spark = pieces.sparkSession
    piece = F.struct(*(F.col(f"`{c}`") for c in pieces.columns if c not in ("sequence_id", "offset"))).alias("piece")
    pieces = pieces.select("length", *(F.col(c).alias(f"by{n}") for n, c in enumerate(by)), piece)
    by = [f"by{n}" for n in range(len(by))]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.withColumn("_size", F.ceil(F.col("length") / step)).withColumn("_part", F.pmod(F.xxhash64(*by), F.lit(parts)))
    counts = pieces.groupBy("_size", "_part").count()
    before = F.sum("count").over(Window.partitionBy("_size").orderBy("_part")) - F.col("count")
    histogram = sorted((row[0], row[1]) for row in counts.groupBy("_size").agg(F.sum("count")).collect())
    sizes, demand = np.array(histogram, np.int64).reshape(-1, 2).T
    slots = _slots(cut_patterns(sizes, demand, size // step), sizes)
    fields = "_size long, _from long, _to long, _sequence long, _copies long"
    within = F.row_number().over(Window.partitionBy("_size", "_part").orderBy(*by)) - 1
    ranked = pieces.withColumn("_within", within).join(counts.withColumn("_before", before).drop("count"), ["_size", "_part"])
    ranked = ranked.withColumn("_rank", F.col("_within") + F.col("_before"))
    inside = F.expr("a._size = b._size and _rank >= _from and _rank < _to")
    placed = ranked.alias("a").join(F.broadcast(spark.createDataFrame(slots, fields)).alias("b"), inside)
    placed = placed.withColumn("sequence_id", F.expr("_sequence + (_rank - _from) % _copies"))
    order = Window.partitionBy("sequence_id").orderBy(F.desc("length"), *by).rowsBetween(Window.unboundedPreceding, 0)
    placed = placed.withColumn("offset", F.sum("length").over(order) - F.col("length"))
    return placed.select("piece.*", "sequence_id", "offset")


def pack_documents(documents: DataFrame, tokenizer_path: str | None = None, size: int = 2048, with_ids: bool = False) -> DataFrame:
    """Tokenize, cut and pack documents; one row per piece, with its token ids if asked for.

    The tokenizer file defaults to one in ``TOKENIZER_DIR``.
    """
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    return pack(stage_table(token_pieces(documents, definition, size=size, with_ids=with_ids), "token_pieces"), size)


def packed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of the corpus cut and packed into training sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"))
