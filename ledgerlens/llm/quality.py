"""Quality rules: how much of a document's text lies in repeated n-grams and repeated lines.

Words are maximal runs of bytes other than ASCII white space. The n-grams of a
document are compared by 64-bit rolling hashes. An n-gram can repeat only where
its first five words do, so only those places are looked at again for longer ones.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm.batches import Block, find_words, kept, measured, mix, powers, word_hashes, sums_per_doc
from ledgerlens.sources import read_table

SYMBOLS = b"#*$%&|<>"
MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "repeated_share double, dup_line_share double, base_failed boolean, kept boolean"
)

_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(SYMBOLS)] = True


@dataclass(frozen=True)
class QualityRules:
    """Limits above which a document is rejected.

    ``ngram_shares`` limits, for each n-gram length (the shortest is the window of
    ``max_repeat_words_percent``), the share of word characters inside n-grams that occurred
    before in the document. The other shares are of word characters in lines equal to
    an earlier line, of such lines among lines, and of symbols per word.
    """

    min_words: int = 10
    max_repeat_words_percent: int = 20
    ngram_shares: dict[int, float] = field(default_factory=lambda: {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10})
    max_dup_line_chars: float = 0.20
    max_dup_lines: float = 0.30
    max_symbols_per_word: float = 0.10


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each key occurs twice or more, and whether it occurred before."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    again = np.zeros(len(keys), bool)
    again[order[1:][same]] = True
    twice = again.copy()
    twice[order[:-1][same]] = True
    return twice, again


def _spread(starts: np.ndarray, length: int, count: int) -> np.ndarray:
    """Mark the ``length`` positions from each start on."""
    edge = np.bincount(starts, minlength=count + 1) - np.bincount(starts + length, minlength=count + 1)
    return np.cumsum(edge[:count]) > 0


def repetition(block: Block, rules: QualityRules) -> dict:
    """Measures and verdict for every document of a block, by column name."""
    words = find_words(block)
    n, count = len(words.start), block.size
    bounds = np.concatenate([[0], np.cumsum(words.per_doc)])
    letters = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
    chars = letters[words.end] - letters[words.start]
    word_chars = sums_per_doc(chars, bounds)
    symbols = sums_per_doc(_IS_SYMBOL[block.data], block.offsets)

    up, down = powers(n)
    hashes = np.zeros(n + 1, np.uint64)
    np.cumsum(word_hashes(block.data, words.start, words.end) * up[:n], out=hashes[1:])
    salt = mix(np.arange(1, count + 1, dtype=np.uint64))[words.doc]

    def windows(starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        starts = starts[starts + length <= bounds[words.doc[starts] + 1]]
        return starts, mix((hashes[starts + length] - hashes[starts]) * down[starts] ^ salt[starts])

    repeat_words = np.zeros(count, np.int64)
    worst = np.zeros(count)
    failed = np.zeros(count, bool)
    starts = np.arange(n)
    for length, limit in sorted(rules.ngram_shares.items()):
        starts, keys = windows(starts, length)
        twice, again = _groups(keys)
        if length == min(rules.ngram_shares):
            repeat_words = sums_per_doc(_spread(starts[twice], length, n), bounds)
        share = sums_per_doc(chars * _spread(starts[again], length, n), bounds) / np.maximum(word_chars, 1)
        worst = np.maximum(worst, share)
        failed |= share > limit
        starts = starts[twice]

    begins, ends = _lines(block)
    first_word, last_word = np.searchsorted(words.start, begins), np.searchsorted(words.start, ends)
    full = last_word > first_word
    begins, ends, first_word, last_word = begins[full], ends[full], first_word[full], last_word[full]
    line_doc = words.doc[first_word]
    _, again = _groups(mix(word_hashes(block.data, begins, ends) ^ salt[first_word]))
    dup_lines = np.bincount(line_doc[again], minlength=count)
    lines = np.bincount(line_doc, minlength=count)
    totals = np.concatenate([[0], np.cumsum(chars)])
    in_lines = np.bincount(line_doc[again], (totals[last_word] - totals[first_word])[again], minlength=count)
    line_share = in_lines / np.maximum(word_chars, 1)

    base_failed = (words.per_doc < rules.min_words) | (100 * repeat_words > rules.max_repeat_words_percent * words.per_doc)
    failed |= (line_share > rules.max_dup_line_chars) | (dup_lines > rules.max_dup_lines * lines)
    failed |= symbols > rules.max_symbols_per_word * words.per_doc
    return {
        "n_words": words.per_doc, "word_chars": word_chars, "n_symbols": symbols, "n_dup_lines": dup_lines,
        "n_repeat_words": repeat_words, "repeated_share": worst, "dup_line_share": line_share,
        "base_failed": base_failed, "kept": ~(base_failed | failed),
    }


def _lines(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Where each line starts and ends: at the next newline or the end of its document, whichever comes first."""
    newlines = np.flatnonzero(block.data == 10)
    begins = np.union1d(newlines + 1, block.offsets[:-1])
    begins = begins[begins < len(block.data)]
    stops = block.offsets[np.searchsorted(block.offsets, begins, "right")]
    return begins, np.minimum(np.append(newlines, len(block.data))[np.searchsorted(newlines, begins)], stops)


def quality_measures(documents: DataFrame, rules: QualityRules = QualityRules(), text: str = "text", keep: tuple = ("doc_id",)) -> DataFrame:
    """One row per document: the columns ``keep``, the repetition measures and the verdict ``kept``.

    Null or empty text has no words and is rejected. Repeated rows each get their
    own result, and an empty table gives an empty result.
    """
    return measured(documents, text, lambda block: repetition(block, rules), MEASURES, list(keep))


def keep_good(documents: DataFrame, rules: QualityRules = QualityRules(), text: str = "text") -> DataFrame:
    """The documents that pass the rules, with all their columns unchanged, whatever their names."""
    return kept(documents, text, lambda block: repetition(block, rules)["kept"])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures and verdict for every document of the corpus."""
    return quality_measures(read_table(spark, data_dir, "documents"))
