"""Language-model scores: an interpolated modified Kneser-Ney model of word n-grams.

Tasks count runs of words as arrays of hashes, which are merged shard by shard, first
the longest runs, then the shorter ones by how many different words precede them. The merged counts lie as packed hash tables in the shared folder.
Scoring tasks map them into memory and look up the runs of many documents at
once, so the model may be larger than a task's memory.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.batches import Block, find_words, measured, mix, word_hashes, sums_per_doc, text_blocks
from ledgerlens.llm.files import map_array, shared_folder, write_array
from ledgerlens.sources import read_table, stage_table

BEGIN, END = np.uint64(1), np.uint64(2)
_TOKENS_AT_ONCE = 1 << 21
_ROWS = "shard int, runs binary"
_RARE = 255
_COMMON_WORDS = 1 << 17
_FIRST_DOCUMENTS = 4096


def _tokens(block: Block, order: int = 3) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each document's words and its end, the ``order`` - 1 hashes before each, and where documents begin."""
    words = find_words(block)
    hashes = word_hashes(block.data, words.start, words.end, fold_case=True)
    bounds = np.append(0, np.cumsum(words.per_doc + 1))
    tokens = np.full(bounds[-1], END, np.uint64)
    is_word = np.ones(len(tokens), bool)
    is_word[bounds[1:] - 1] = False
    tokens[is_word] = hashes
    before = np.full((len(tokens), order - 1), BEGIN)
    place = np.arange(len(tokens)) - np.repeat(bounds[:-1], np.diff(bounds))
    for back in range(1, order):
        inside = np.flatnonzero(place >= back)
        before[inside, -back] = tokens[inside - back]
    return tokens, before, bounds


def _keys(grams: np.ndarray) -> np.ndarray:
    """One hash for each row of word hashes."""
    keys = np.zeros(len(grams), np.uint64)
    for word in grams.T:
        keys = mix(keys * np.uint64(3) + mix(word))
    return keys


def _shards(grams: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each run of words: all that follows the same words lies together, single words are spread."""
    return (_keys(grams[:, :-1] if grams.shape[1] > 1 else grams) % np.uint64(shards)).astype(np.uint16)


def _sums(keys: np.ndarray, columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Distinct sorted keys, one position of each, and the sums of the columns per key."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, int)
    return keys[first], order[first], [np.add.reduceat(c[order], first) if len(first) else c for c in columns]


def _common_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: the most frequent words of the first documents, which only serve to pack runs of words well."""
    held, size = [np.zeros(0, np.uint64)], 0
    for batch in batches:
        for block in text_blocks(batch.column(0)):
            if size < _TOKENS_AT_ONCE:
                held.append(_tokens(block)[0])
                size += len(held[-1])
    words, often = np.unique(np.concatenate(held), return_counts=True)
    yield pa.record_batch([pa.array([words[np.argsort(-often)[:_COMMON_WORDS]].tobytes()], pa.binary())], names=["words"])


def _packed(grams: np.ndarray, values: np.ndarray, counts: np.ndarray, common: np.ndarray, sorter: np.ndarray) -> bytes:
    """Runs of words in few bytes: a common word is its place in ``common``, the hashes of other words are listed once."""
    words, codes = np.unique(grams, return_inverse=True)
    rank = np.searchsorted(common, words, sorter=sorter)
    rank = sorter[np.minimum(rank, len(common) - 1)]
    other = common[rank] != words
    rank[other] = len(common) + np.arange(other.sum())
    table = np.column_stack([rank[codes.reshape(grams.shape)], values, counts]).astype(np.uint32)
    table = table[np.argsort(table[:, 0].astype(np.uint64) << np.uint64(32) | table[:, 1])]
    table[1:, 0] = np.diff(table[:, 0])
    # Bytes of the same weight lie together, as most of the upper ones are zero.
    digits = np.ascontiguousarray(table.T).view(np.uint8).reshape(table.shape[1], -1, 4).transpose(0, 2, 1)
    others = words[other]
    return pa.compress(np.int64(len(others)).tobytes() + others.tobytes() + digits.tobytes(), "zstd", asbytes=True)


def _unpacked(content: bytes, length: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of words, and their values and counts side by side."""
    content = pa.CompressedInputStream(pa.BufferReader(content), "zstd").read()
    size = int(np.frombuffer(content, np.int64, 1)[0])
    words = np.append(common, np.frombuffer(content, np.uint64, size, 8))
    digits = np.frombuffer(content, np.uint8, offset=8 + 8 * size).reshape(length + 2, 4, -1)
    table = np.array(digits.transpose(0, 2, 1), order="C").view(np.uint32)[:, :, 0]
    table[0] = np.cumsum(table[0])
    return words[table[:length].T], table[length:].T.astype(np.int64)


def _gram_rows(grams: np.ndarray, values: np.ndarray, counts: np.ndarray, shards: int, common: np.ndarray) -> pa.RecordBatch:
    """One row per shard with its runs of words."""
    shard = _shards(grams, shards)
    order = np.argsort(shard, kind="stable")
    ids, first = np.unique(shard[order], return_index=True)
    sorter = np.argsort(common)
    runs = [_packed(grams[part], values[part], counts[part], common, sorter) for part in np.split(order, first[1:])]
    return pa.record_batch([pa.array(ids, pa.int32()), pa.array(runs, pa.binary())], names=["shard", "runs"])


def _write_table(uri: str, keys: np.ndarray, fields: np.ndarray) -> None:
    """Store a row of whole numbers under each of the sorted hashes.

    The first bits of a hash choose a bucket of about ten, so only its next 40 bits are
    stored. Of the rows, the most frequent are stored once and have a number of one byte.
    """
    bits = min(max(len(keys) // 8, 2).bit_length() - 1, 24)
    starts = np.searchsorted(keys >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
    rest = keys >> np.uint64(24 - bits)
    kinds, kind, often = np.unique(_keys(fields.astype(np.uint64)), return_inverse=True, return_counts=True)
    one = np.zeros(len(kinds), np.int64)
    one[kind] = np.arange(len(kind))
    top = np.argsort(-often)[:_RARE]
    number = np.full(len(often), _RARE, np.uint8)
    number[top] = np.arange(len(top))
    number = number[kind]
    rare = np.flatnonzero(number == _RARE)
    parts = [np.array([len(keys), bits, len(top), len(rare)]), fields[one[top]], fields[rare], starts.astype(np.uint32), rare.astype(np.uint32)]
    parts += [(rest >> np.uint64(8)).astype(np.uint32), rest.astype(np.uint8), number]
    write_array(uri, np.frombuffer(b"".join(part.tobytes() for part in parts), np.uint8))


class _Table:
    """A stored table with ``width`` numbers in a row, mapped into memory."""

    def __init__(self, uri: str, width: int):
        self.width = width
        self.data = map_array(uri, np.uint8).view(np.ndarray)
        if not len(self.data):
            return
        size, self.bits, kinds, rare = map(int, self.data[:32].view(np.int64))
        at = 32
        parts = []
        layout = [(kinds * width, np.int64), (rare * width, np.int64), ((1 << self.bits) + 1, np.uint32), (rare, np.uint32)]
        for count, dtype in [*layout, (size, np.uint32), (size, np.uint8), (size, np.uint8)]:
            end = at + count * np.dtype(dtype).itemsize
            parts.append(self.data[at:end].view(dtype))
            at = end
        kinds, rare, self.starts, self.rare_places, self.upper, self.lower, self.number = parts
        self.kinds, self.rare = kinds.reshape(-1, width), rare.reshape(-1, width)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The row of each hash, zeros for an unknown one."""
        fields = np.zeros((len(keys), self.width), np.int64)
        if not len(self.data):
            return fields
        bucket = (keys >> np.uint64(64 - self.bits)).astype(np.int64)
        rest = keys >> np.uint64(24 - self.bits)
        upper, lower = (rest >> np.uint64(8)).astype(np.uint32), rest.astype(np.uint8)
        place, end = self.starts[bucket].astype(np.int64), self.starts[bucket + 1].astype(np.int64)
        high = end.copy()
        for _ in range(int((end - place).max()).bit_length()):
            middle = (place + high) >> 1
            after = (place < high) & (self.upper[np.minimum(middle, len(self.upper) - 1)] < upper)
            place, high = np.where(after, middle + 1, place), np.where(after, high, middle)
        found = np.zeros(len(keys), bool)
        asked = np.flatnonzero(place < end)
        while len(asked):
            asked = asked[self.upper[place[asked]] == upper[asked]]
            same = self.lower[place[asked]] == lower[asked]
            found[asked[same]] = True
            asked = asked[~same]
            place[asked] += 1
            asked = asked[place[asked] < end[asked]]
        found = np.flatnonzero(found)
        number = self.number[place[found]]
        common = number < _RARE
        fields[found[common]] = self.kinds[number[common]]
        fields[found[~common]] = self.rare[np.searchsorted(self.rare_places, place[found[~common]])]
        return fields


def _count_grams(order: int, shards: int, common: np.ndarray):
    """Task function: counts of runs of ``order`` words, by shard."""

    def counted(held: list) -> pa.RecordBatch:
        grams = np.concatenate(held)
        _, at, (counts,) = _sums(_keys(grams), [np.ones(len(grams), np.int64)])
        return _gram_rows(grams[at], counts, counts, shards, common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                tokens, before, _ = _tokens(block, order)
                held.append(np.column_stack([before, tokens]))
                size += len(tokens)
                if size >= _TOKENS_AT_ONCE:
                    yield counted(held)
                    held, size = [], 0
        if held:
            yield counted(held)

    return run


def _merged(table: pa.Table, length: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sorted keys of a shard's runs of words, the runs, their values and their counts."""
    runs = [_unpacked(content, length, common) for content in table.column("runs").to_pylist()]
    grams = np.concatenate([run[0] for run in runs])
    values, counts = np.concatenate([run[1] for run in runs]).T
    keys, at, (values, counts) = _sums(_keys(grams), [values, counts])
    return keys, grams[at], values, counts


def _count_of_values(values: np.ndarray) -> np.ndarray:
    """How many values are 1, 2, 3 and 4."""
    return np.bincount(np.minimum(values, 5), minlength=5)[1:5].astype(np.int64)


def _merge_grams(path: str, length: int, shards: int, common: np.ndarray):
    """Group function: store one shard of runs of ``length`` words and what follows their first words; return the runs without the first word."""

    def run(table: pa.Table) -> pa.Table:
        shard = table.column("shard")[0].as_py()
        keys, grams, values, counts = _merged(table, length, common)
        _write_table(f"{path}/{length}-{shard}.runs", keys, values[:, None])
        write_array(f"{path}/{length}-{shard}.seen", _count_of_values(values))
        contexts, _, follow = _sums(_keys(grams[:, :-1]), [values, *((values == n).astype(np.int64) for n in (1, 2)), (values > 2).astype(np.int64)])
        _write_table(f"{path}/{length}-{shard}.contexts", contexts, np.stack(follow, axis=1))
        shorter = grams[:, 1:]
        # Nothing but the beginning precedes the beginning, so such runs keep their counts.
        varied = np.where(shorter[:, 0] == BEGIN, counts, 1)
        _, at, (varied, counts) = _sums(_keys(shorter), [varied, counts])
        return pa.Table.from_batches([_gram_rows(shorter[at], varied, counts, shards, common)])

    return run


def _merge_words(path: str, common: np.ndarray):
    """Group function: store one shard of word statistics; return totals for the discounts."""

    def run(table: pa.Table) -> pa.Table:
        shard = table.column("shard")[0].as_py()
        keys, _, values, counts = _merged(table, 1, common)
        _write_table(f"{path}/1-{shard}.runs", keys, np.stack([values, counts], axis=1))
        totals = [counts.sum(), len(keys), values.sum(), (values > 2).sum(), *_count_of_values(values)]
        return pa.table({"shard": pa.array([shard], pa.int32()), "totals": pa.array([list(map(int, totals))], pa.list_(pa.int64()))})

    return run


def _discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts of 0, 1, 2 and more, from how many counts are 1, 2, 3 and 4."""
    y = n1 / (n1 + 2 * n2) if n1 else 0.0
    exact = [(k + 1) * y * above / here if here else 0.0 for k, here, above in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    return np.array([0.0, *(min(max(k - x, 0.0), k) for k, x in zip((1, 2, 3), exact))])


@dataclass(frozen=True)
class GramModel:
    """Where the arrays lie, and the totals that scores need. ``tokens`` and ``words`` are N and V of the training text.

    ``discounts`` has those of single words first, then those of runs of two words and so on up to ``order``.
    """

    path: str
    shards: int
    order: int
    tokens: int
    words: int
    kinds_of_pairs: int
    spare: float
    discounts: tuple

    def chances(self, before: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The probability of each token after the words before it, and the token's count in the training text.

        ``before`` has one column for each word of context, the nearest last, or is flat for a single word.
        """
        arrays = _mapped(self.path, self.shards)
        before = before.reshape(len(tokens), -1)
        variety, count = arrays.words(tokens).T
        by_word = np.array(self.discounts[0])
        chance = np.maximum(variety - by_word[np.minimum(variety, 3)], 0) + self.spare / (self.words + 1)
        chance = chance / self.kinds_of_pairs if self.spare else np.full(len(tokens), 1 / (self.words + 1))
        for length in range(2, min(self.order, before.shape[1] + 1) + 1):
            discount = np.array(self.discounts[length - 1])
            values, totals, follow = arrays.runs(np.column_stack([before[:, before.shape[1] - length + 1 :], tokens]))
            longer = (np.maximum(values - discount[np.minimum(values, 3)], 0) + follow @ discount[1:] * chance) / np.maximum(totals, 1)
            chance = np.where((totals > 0) & discount.any(), longer, chance)
        return chance, count

    def score(self, block: Block) -> dict:
        """Token counts and log10 probabilities of the documents of a block, under this model and by word counts alone."""
        tokens, before, bounds = _tokens(block, self.order)
        chance, count = self.chances(before, tokens)
        base = (count + 0.5) / (self.tokens + 0.5 * (self.words + 1))
        return {
            "n_tokens": np.diff(bounds),
            "n_known": sums_per_doc(count > 0, bounds),
            "base_score": np.add.reduceat(np.log10(base), bounds[:-1]),
            "score": np.add.reduceat(np.log10(chance), bounds[:-1]),
        }


class _Arrays:
    """The tables of a model, each mapped into memory when it is first needed."""

    def __init__(self, path: str, shards: int):
        self.shards = shards
        self.path = path
        self.open: dict[str, _Table] = {}

    def _fields(self, length: int, kind: str, shard: np.ndarray, keys: np.ndarray, width: int) -> np.ndarray:
        """The stored row of each key, which is looked up once and in the order of the tables."""
        order = np.argsort(keys)
        new = np.append(True, np.diff(keys[order]) != 0)
        back = np.empty(len(keys), np.int64)
        back[order] = np.cumsum(new) - 1
        keys, shard = keys[order[new]], shard[order[new]]
        order = np.argsort(shard, kind="stable")
        bounds = np.searchsorted(shard[order], np.arange(self.shards + 1))
        fields = np.zeros((len(keys), width), np.int64)
        for number in np.flatnonzero(np.diff(bounds)):
            name = f"{length}-{number}.{kind}"
            if name not in self.open:
                self.open[name] = _Table(f"{self.path}/{name}", width)
            wanted = order[bounds[number] : bounds[number + 1]]
            fields[wanted] = self.open[name].find(keys[wanted])
        return fields[back]

    def words(self, tokens: np.ndarray) -> np.ndarray:
        """How many different words precede each token, and its count."""
        grams = tokens[:, None]
        return self._fields(1, "runs", _shards(grams, self.shards), _keys(grams), 2)

    def runs(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The value of each run of words, the sum of all that begin like it, and how many of those are 1, 2 and more."""
        length, shard = grams.shape[1], _shards(grams, self.shards)
        values = self._fields(length, "runs", shard, _keys(grams), 1)[:, 0]
        follow = self._fields(length, "contexts", shard, _keys(grams[:, :-1]), 4)
        return values, follow[:, 0], follow[:, 1:]


@functools.lru_cache(maxsize=1)
def _mapped(path: str, shards: int) -> _Arrays:
    return _Arrays(path, shards)


def train(documents: DataFrame, text: str = "text", path: str | None = None, order: int = 3) -> GramModel:
    """Count the runs of ``order`` (2 or more) words of all documents and store the model below ``path``, by default in the shared folder.

    Words are runs of bytes other than white space, with A-Z read as a-z. Every text,
    also an empty or null one, ends with an end token.
    """
    if order < 2:
        raise ValueError("order must be at least 2")
    spark = documents.sparkSession
    path = path or shared_folder(spark, "word_runs")
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Every document is counted; these only decide which words are written in short.
    first = documents.select(text).limit(_FIRST_DOCUMENTS).mapInArrow(_common_words, "words binary").collect()
    common = np.frombuffer(max((row["words"] for row in first), key=len, default=b"") or END.tobytes(), np.uint64)
    grams = documents.select(text).mapInArrow(_count_grams(order, shards, common), _ROWS)
    for length in range(order, 1, -1):
        grams = stage_table(grams.groupBy("shard").applyInArrow(_merge_grams(path, length, shards, common), _ROWS), "shorter_runs")
    found = grams.groupBy("shard").applyInArrow(_merge_words(path, common), "shard int, totals array<bigint>").collect()
    stored = np.sum([row["totals"] for row in found], axis=0, dtype=np.int64) if found else np.zeros(8, np.int64)
    tokens, words, pairs, more, *seen = map(int, stored)
    discounts = [_discounts(*seen)]
    for length in range(2, order + 1):
        parts = [map_array(f"{path}/{length}-{shard}.seen", np.int64) for shard in range(shards)] if found else []
        discounts.append(_discounts(*np.sum([part for part in parts if len(part)] or [np.zeros(4)], axis=0)))
    spare = float(discounts[0][1:] @ [seen[0], seen[1], more])
    return GramModel(path, shards, order, tokens, words, pairs, spare, tuple(tuple(map(float, x)) for x in discounts))


def text_scores(documents: DataFrame, model: GramModel, text: str = "text", keep: tuple = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` with token counts and log10 probabilities of every text; perplexity is 10^(-score / n_tokens)."""
    fields = "n_tokens long, n_known long, base_score double, score double"
    return measured(documents, text, model.score, fields, list(keep))


def held_out_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the whole corpus. Documents whose id hashes to remainder 1 modulo 5 are held out from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 1
    model = train(documents.filter(~held_out))
    return text_scores(documents, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )
