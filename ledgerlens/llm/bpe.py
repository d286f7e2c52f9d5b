"""Byte-level BPE encoding and decoding in time linear in the text.

The encoder takes the longest vocabulary entry at each position, found with an
Aho-Corasick automaton over Latin-1 strings (one character per byte), and steps
back to shorter entries where two neighbours could not have survived the merges.
Whether two tokens may stand side by side is worked out once per pair and kept.
The result is the same as that of applying the merges in rank order.
"""

from __future__ import annotations

import base64
import functools
import os
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from ledgerlens.sources import read_table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PIECES = regex.compile(SPLIT_PATTERN)
_CACHED_PIECES = 800_000


def load_ranks(path: str) -> bytes:
    """The contents of a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as file:
        return file.read()


class ByteBPE:
    """Encoder and decoder for one rank file in which merges are ranked in the order they are applied."""

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.ids = {base64.b64decode(token).decode("latin-1"): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ids.items()}
        self.size = {rank: len(token) for token, rank in self.ids.items()}
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.ids.items():
            self.automaton.add_word(token, rank)
        self.automaton.make_automaton()
        self.halves: dict[int, tuple[int, int] | None] = {}
        self.shorter: dict[int, int | None] = {}
        self.compatible: dict[tuple[int, int], bool] = {}
        self.pieces: dict[str, bytes] = {}

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge made ``token``; None for a single byte.

        They are the one split into two lower-ranked, compatible tokens.
        """
        if token not in self.halves:
            text, found = self.tokens[token], None
            for cut in range(1, len(text)):
                left, right = self.ids.get(text[:cut], token), self.ids.get(text[cut:], token)
                if left < token and right < token and self._may_adjoin(left, right, token):
                    found = left, right
                    break
            self.halves[token] = found
        return self.halves[token]

    def _may_adjoin(self, left: int, right: int, limit: int) -> bool:
        """Whether no merge ranked below ``limit`` joins bytes across the boundary of two tokens.

        Undoes the later of the merges that made the two tokens, step by step. At
        each step the pair that then touched the boundary must not merge before the
        merge just undone.
        """
        while True:
            joined = self.ids.get(self.tokens[left] + self.tokens[right])
            if joined is not None and joined < limit and self._made_of(joined, left, right):
                return False
            left_parts, right_parts = self._halves(left), self._halves(right)
            if left_parts is None and right_parts is None:
                return True
            if right_parts is None or (left_parts is not None and left > right):
                limit, left = left, left_parts[1]
            else:
                # On equal ranks the merge further left comes first.
                limit, right = right + 1, right_parts[0]

    def _made_of(self, token: int, left: int, right: int) -> bool:
        return token not in self.halves or self.halves[token] == (left, right)

    def _fits(self, left: int, right: int) -> bool:
        pair = left, right
        if pair not in self.compatible:
            self.compatible[pair] = self._may_adjoin(left, right, len(self.tokens) + 1)
        return self.compatible[pair]

    def _next_shorter(self, token: int) -> int | None:
        """The longest token that is a proper prefix of ``token``."""
        if token not in self.shorter:
            text = self.tokens[token]
            self.shorter[token] = next((self.ids[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self.ids), None)
        return self.shorter[token]

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one match of the split pattern."""
        text = piece.decode("latin-1")
        if text in self.ids:
            return [self.ids[text]]
        longest = [token for _, token in self.automaton.iter_long(text)]
        known = self.compatible
        for n, pair in enumerate(zip(longest, longest[1:])):
            if not (known[pair] if pair in known else self._fits(*pair)):
                return self._step_back(text, longest[: n + 1], self._next_shorter(longest[n + 1]))
        return longest

    def _step_back(self, text: str, found: list[int], token: int | None) -> list[int]:
        """Finish an encoding that begins with ``found``, trying ``token`` next.

        A position from which no token fits is never tried again, which keeps the work linear.
        """
        size, known = self.size, self.compatible
        at, dead = sum(size[t] for t in found), set()
        while True:
            while token is not None:
                if at + size[token] not in dead:
                    pair = found[-1] if found else None, token
                    if pair[0] is None or (known[pair] if pair in known else self._fits(*pair)):
                        break
                token = self._next_shorter(token)
            if token is None:
                dead.add(at)
                token = found.pop()
                at -= size[token]
                token = self._next_shorter(token)
                continue
            found.append(token)
            at += size[token]
            if at == len(text):
                return found
            token = next(self.automaton.iter_long(text, at))[1]

    def _learn(self, piece: str) -> bytes:
        if len(self.pieces) >= _CACHED_PIECES:
            self.pieces.clear()
        found = self.pieces[piece] = array("i", self.encode_piece(piece.encode())).tobytes()
        return found

    def encode(self, text: str) -> bytes:
        """Token ids of a text as 32-bit integers; each distinct match of the split pattern is encoded once."""
        known = self.pieces
        return b"".join([known.get(piece) or self._learn(piece) for piece in _PIECES.findall(text)])


@functools.lru_cache(maxsize=2)
def coder(ranks: bytes) -> ByteBPE:
    """The encoder of a rank file, built once per Python worker."""
    return ByteBPE(ranks)


def encode_texts(documents: DataFrame, ranks: bytes, text: str = "text", keep: tuple = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and ``tokens``, the token ids of each text; null text has no tokens."""
    schema = StructType([documents.schema[c] for c in keep]).add("tokens", ArrayType(IntegerType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = coder(ranks)
        for batch in batches:
            for first in range(0, len(batch), 512):
                part = batch.slice(first, 512)
                ids = [bpe.encode(value or "") for value in part.column(len(keep)).to_pylist()]
                offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])]).astype(np.int32)
                tokens = pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(ids), np.int32))
                yield pa.RecordBatch.from_arrays([*part.columns[: len(keep)], tokens], names=schema.names)

    return documents.select(*keep, F.col(text).alias("_text")).mapInArrow(run, schema)


def decode_tokens(encoded: DataFrame, ranks: bytes, tokens: str = "tokens") -> DataFrame:
    """``encoded`` with a column ``decoded``: the bytes that each row's token ids stand for."""
    schema = StructType([*encoded.schema.fields]).add("decoded", "binary")
    at = encoded.columns.index(tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = coder(ranks).tokens
        content = [vocabulary.get(i, "").encode("latin-1") for i in range(max(vocabulary) + 1)]
        size = np.array([len(x) for x in content])
        start = np.cumsum(size) - size
        data = np.frombuffer(b"".join(content), np.uint8)
        for batch in batches:
            for first in range(0, len(batch), 512):
                part = batch.slice(first, 512)
                lists = part.column(at)
                ids = lists.flatten().to_numpy(zero_copy_only=False)
                ends = np.concatenate([[0], np.cumsum(size[ids])])
                places = np.arange(ends[-1]) + np.repeat(start[ids] - ends[:-1], size[ids])
                counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                offsets = ends[np.concatenate([[0], np.cumsum(counts)])].astype(np.int32)
                decoded = pa.BinaryArray.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(offsets), pa.py_buffer(data[places])])
                yield pa.RecordBatch.from_arrays([*part.columns, decoded], names=schema.names)

    return encoded.mapInArrow(run, schema)


def token_digests(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes, for every document of the corpus.

    Equal digests of text and decoded bytes show that encoding loses nothing.
    """
    ranks = load_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = encode_texts(read_table(spark, data_dir, "documents"), ranks)
    return decode_tokens(encoded, ranks).select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
