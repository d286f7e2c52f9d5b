"""Toxicity: lexicon terms, also misspelled, weighed by whether they stand in quotation.

The lexicon is learned from labelled documents: whole words and word stems that
occur in toxic documents and not in clean ones. A trie of its terms is intersected
with Levenshtein automata into one table-driven automaton, which runs over all
words of a batch at once. Terms inside quotation marks count as a sign of their own.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.batches import Block, Words, find_words, kept, measured, text_blocks
from ledgerlens.sources import read_table

NEAR = 1
_WORD_BYTES = np.zeros(256, bool)
_WORD_BYTES[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


@dataclass(frozen=True)
class Term:
    """A lower-case word, or a stem that words begin with.

    ``edits`` is how many misspelled bytes it allows, ``at_least`` how often a document must have it.
    """

    text: bytes
    stem: bool = False
    edits: int = 0
    at_least: int = 1


class TermAutomaton:
    """The intersection of a lexicon trie with Levenshtein automata, as one table of transitions."""

    def __init__(self, terms: list[Term]):
        children: list[dict[int, int]] = []
        ends: dict[int, int] = {}
        budget: list[int] = []
        roots = {}
        for index, term in enumerate(terms):
            node = roots.setdefault(term.edits, len(children))
            if node == len(children):
                children.append({})
                budget.append(term.edits)
            for byte in term.text:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    budget.append(term.edits)
                node = children[node][byte]
            ends.setdefault(node, index)

        def closed(places: set[tuple[int, int]]) -> frozenset:
            """Add the places reached by leaving out bytes of a term."""
            todo = list(places)
            while todo:
                node, edits = todo.pop()
                for child in children[node].values() if edits < budget[node] else ():
                    if (child, edits + 1) not in places:
                        places.add((child, edits + 1))
                        todo.append((child, edits + 1))
            return frozenset(places)

        def step(places: frozenset, byte: int) -> frozenset:
            reached = set()
            for node, edits in places:
                if node in ends and terms[ends[node]].stem:
                    return frozenset({(node, edits)})
                if byte in children[node]:
                    reached.add((children[node][byte], edits))
                if edits < budget[node]:
                    reached.add((node, edits + 1))
                    reached.update((child, edits + 1) for child in children[node].values())
            return closed(reached)

        alphabet = sorted({byte for term in terms for byte in term.text})
        self.letter = np.zeros(256, np.uint8)
        self.letter[alphabet] = np.arange(1, len(alphabet) + 1)
        self.letter = self.letter[_FOLD]
        other = next(byte for byte in range(256) if byte not in alphabet)
        number = {frozenset(): 0, closed({(root, 0) for root in roots.values()}): 1}
        table, verdict, todo = [[0] * (len(alphabet) + 1)], [0], [state for state in number if state]
        for state in todo:
            row = []
            for byte in [other, *alphabet]:
                after = step(state, byte)
                if after not in number:
                    number[after] = len(number)
                    todo.append(after)
                row.append(number[after])
            table.append(row)
            verdict.append(max((NEAR if edits else NEAR + 1 + ends[node] for node, edits in state if node in ends), default=0))
        self.table, self.verdict = np.array(table, np.int32), np.array(verdict, np.int32)
        self.at_least = np.array([term.at_least for term in terms] or [1])

    def match(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """For each word 0, ``NEAR``, or ``NEAR`` + 1 + the number of the term; hopeless words are left early."""
        found = np.zeros(len(start), np.int32)
        if len(self.table) < 2:
            return found
        letters = self.letter[data]
        alive, at, until = np.arange(len(start)), start, end
        state = np.ones(len(start), np.int32)
        while len(alive):
            state = self.table[state, letters[at]]
            at = at + 1
            done = at == until
            found[alive[done]] = self.verdict[state[done]]
            going = np.flatnonzero(~done & (state > 0))
            alive, at, until, state = alive[going], at[going], until[going], state[going]
        return found


def _quotation_marks(data: np.ndarray) -> np.ndarray:
    """Positions of straight, curly and angled double quotation marks in UTF-8 text."""
    after = np.append(data[1:], 0)
    angled = (data == 0xC2) & ((after == 0xAB) | (after == 0xBB))
    curly = (data == 0x80) & ((after == 0x9C) | (after == 0x9D)) & (np.append(0, data[:-1]) == 0xE2)[: len(data)]
    return np.flatnonzero((data == 0x22) | angled | curly)


@dataclass
class ToxicityModel:
    """Learned terms and weights. ``window`` is how many bytes around a term are searched for quotation marks."""

    terms: list[Term]
    weights: np.ndarray
    window: int = 60

    def _hits(self, words: Words, block: Block, automaton: TermAutomaton) -> tuple[np.ndarray, np.ndarray]:
        """Which words are terms, and the number of each one's term; misspelled terms have negative numbers."""
        match = automaton.match(block.data, words.start, words.end)
        hits = np.flatnonzero(match)
        kind = match[hits] - NEAR - 1
        _, which, times = np.unique(words.doc[hits] * len(automaton.at_least) + kind, return_inverse=True, return_counts=True)
        enough = (kind < 0) | (times[which] >= automaton.at_least[kind])
        return hits[enough], kind[enough]

    def found_terms(self, block: Block, automaton: TermAutomaton) -> list[np.ndarray]:
        """Per document the numbers of the rightly spelled terms in it."""
        words = find_words(block, _WORD_BYTES)
        hits, kind = self._hits(words, block, automaton)
        doc, kind = words.doc[hits][kind >= 0], kind[kind >= 0]
        return [np.unique(kind[a:b]) for a, b in pairwise(np.searchsorted(doc, np.arange(block.size + 1)))]

    def signs(self, block: Block, automaton: TermAutomaton) -> np.ndarray:
        """Per document: 1 for an exact term, 2 for a misspelled one, 4 if all terms found are in quotation."""
        words = find_words(block, _WORD_BYTES)
        hits, kind = self._hits(words, block, automaton)
        marks = _quotation_marks(block.data)
        start, end, doc = words.start[hits], words.end[hits], words.doc[hits]
        begin, finish = block.offsets[doc], block.offsets[doc + 1]

        def marked(low: np.ndarray, high: np.ndarray) -> np.ndarray:
            return np.searchsorted(marks, high) > np.searchsorted(marks, low)

        quoted = marked(np.maximum(start - self.window, begin), start) & marked(end, np.minimum(end + self.window, finish))
        count = block.size
        exact, near = np.bincount(doc[kind >= 0], minlength=count), np.bincount(doc[kind < 0], minlength=count)
        free = np.bincount(doc[~quoted], minlength=count)
        return (exact > 0) + 2 * (near > 0) + 4 * ((exact + near > 0) & (free == 0))

    def scores(self, signs: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-_features(signs) @ self.weights))

    def measure(self, block: Block, automaton: TermAutomaton) -> dict:
        signs = self.signs(block, automaton)
        return {"score": self.scores(signs), "signs": signs}


def _features(signs: np.ndarray) -> np.ndarray:
    """A constant, any term, only misspelled terms, only quoted terms.

    So misspelling counts as much as the right spelling unless the labels say otherwise.
    """
    return np.stack([np.ones(len(signs)), (signs & 3) > 0, (signs & 3) == 2, (signs & 4) > 0], axis=1).astype(float)


def _fit_weights(signs: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """Logistic regression with a small quadratic penalty on counts of toxic and clean documents per sign pattern."""
    x, n = _features(signs), toxic + clean
    weights, penalty = np.zeros(4), np.diag([1e-3, 0.1, 0.1, 0.1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (toxic - n * p) - penalty @ weights
        change = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + penalty, gradient)
        weights += np.clip(change, -2, 2)
        if np.abs(change).max() < 1e-9:
            break
    return weights


def _vocabulary(documents: DataFrame, text: str) -> DataFrame:
    """The label and the distinct lower-case words of every document, joined by spaces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                folded = np.where(_WORD_BYTES[block.data], _FOLD[block.data], np.uint8(32)).tobytes()
                words = [b" ".join(set(folded[a:b].split())) for a, b in zip(block.offsets, block.offsets[1:])]
                yield pa.record_batch({"toxic": batch.column(0)[block.rows], "words": pa.array(words, pa.binary())})

    return documents.select(F.col("toxic").cast("int"), text).mapInArrow(run, "toxic int, words binary")


def _forms(words: set[bytes], length: int | None, at_least: int) -> set[bytes]:
    """The words, or those beginnings of ``length`` bytes that ``at_least`` longer words share."""
    if length is None:
        return words
    count = Counter([word[:length] for word in words if len(word) > length])
    return {stem for stem, n in count.items() if n >= at_least}


def _akin(one: bytes, other: bytes) -> bool:
    return one.startswith(other) or other.startswith(one)


def learn_terms(toxic: list[set[bytes]], clean: list[set[bytes]], min_support: int = 5, depth: int = 3, stems: tuple = (4, 10)) -> list[Term]:
    """Terms that mark the toxic documents: each is the one that occurs in most documents not yet covered.

    A document is covered once it has ``depth`` terms, so that one with a single term is
    found too. A term must occur in ``min_support`` uncovered toxic documents, and in at most one
    clean document for every ten toxic ones. A stem may ask for three words of a
    document. Each clean document counts against a term's cover as much as ten toxic ones for
    it. Of terms with equal cover, whole words and then longer stems win. A word
    may be misspelled by one byte if no word of the clean documents is that close to it.
    """
    where, clean_docs = {}, {}
    for length, at_least in [(None, 1), *((n, k) for n in range(stems[0], stems[1] + 1) for k in (1, 3))]:
        count = Counter()
        for words in toxic:
            count.update(_forms(words, length, at_least))
        found = {form: set() for form, n in count.items() if n >= min_support}
        spoiled = Counter()
        for words in clean:
            spoiled.update(_forms(words, length, at_least) & found.keys())
        found = {form: docs for form, docs in found.items() if 10 * spoiled[form] <= count[form]}
        for number, words in enumerate(toxic):
            for form in _forms(words, length, at_least) & found.keys():
                found[form].add(number)
        terms = {form: Term(form, length is not None, 0, at_least) for form in found}
        where |= {terms[form]: docs for form, docs in found.items()}
        clean_docs |= {terms[form]: spoiled[form] for form in found}
    chosen: list[Term] = []
    cover = Counter()
    while where:
        best, docs = max(where.items(), key=lambda x: (len(x[1]) - 10 * clean_docs[x[0]], -x[0].at_least, not x[0].stem, len(x[0].text), x[0].text))
        chosen.append(best)
        cover.update(docs)
        done = {number for number in docs if cover[number] >= depth}
        where = {
            term: left
            for term, others in where.items()
            if len(left := others - done) >= min_support and not _akin(term.text, best.text)
        }
    vocabulary = sorted(set().union(*clean)) if clean else []
    data = np.frombuffer(b"".join(vocabulary), np.uint8)
    end = np.cumsum([len(word) for word in vocabulary], dtype=np.int64)
    start = np.append(0, end[:-1])[: len(end)]

    def spelled_alone(term: Term) -> bool:
        return not len(end) or not TermAutomaton([Term(term.text, False, 1)]).match(data, start, end).any()

    return [replace(t, edits=int(not t.stem and len(t.text) > 4 and spelled_alone(t))) for t in chosen]


def _reliable(terms: list[Term], documents: DataFrame, labels: DataFrame, text: str) -> list[Term]:
    """The terms that, over all labelled documents, are in at most one clean document for every ten toxic ones."""
    model, automaton = ToxicityModel(terms, np.zeros(4)), TermAutomaton(terms)
    found = measured(documents, text, lambda block: {"terms": model.found_terms(block, automaton)}, "terms array<int>", ["doc_id"])
    found = found.filter(F.size("terms") > 0).join(labels, "doc_id").select("toxic", F.explode("terms").alias("term"))
    counts = found.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).collect()
    good = {row["term"] for row in counts if 10 * (row["n"] - row["toxic"]) <= row["toxic"]}
    return [term for number, term in enumerate(terms) if number in good]


def train(documents: DataFrame, labels: DataFrame, text: str = "text", sample_rows: int = 2000) -> ToxicityModel:
    """Learn terms and weights from the documents that ``labels`` (``doc_id``, ``toxic`` 0 or 1) marks.

    Terms are chosen on at most ``sample_rows`` toxic and as many clean documents, the
    first by a hash of the id; only that many labels are sent to all tasks. Terms that fail
    on the other labelled documents are dropped, and the weights come from counts over all. Texts are never shuffled. Null labels
    are left out; an id that repeats is toxic if any of its labels says so. Without
    toxic documents no term is learned and every score is equal.
    """
    labels = labels.filter(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    first = [labels.filter(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows) for label in (0, 1)]
    sample = documents.select("doc_id", F.col(text).alias("text")).join(F.broadcast(first[0].union(first[1])), "doc_id")
    seen = _vocabulary(sample, "text").distinct().collect()
    split = {label: [set(row["words"].split()) for row in seen if row["toxic"] == label] for label in (0, 1)}
    terms = _reliable(learn_terms(split[1], split[0]), documents, labels, text)
    model = ToxicityModel(terms, np.zeros(4))
    automaton = TermAutomaton(model.terms)
    signs = measured(documents, text, lambda block: {"signs": model.signs(block, automaton)}, "signs int", ["doc_id"])
    table = signs.join(labels, "doc_id").groupBy("signs").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).collect()
    if table:
        pattern, toxic, n = (np.array([row[name] for row in table]) for name in ("signs", "toxic", "n"))
        model.weights = _fit_weights(pattern, toxic, n - toxic)
    return model


def toxicity_scores(documents: DataFrame, model: ToxicityModel, text: str = "text", keep: tuple = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and ``score``, the probability that the text is toxic; null text counts as empty."""
    automaton = TermAutomaton(model.terms)
    return measured(documents, text, lambda block: model.measure(block, automaton), "score double, signs int", list(keep))


def keep_civil(documents: DataFrame, model: ToxicityModel, threshold: float = 0.7, text: str = "text") -> DataFrame:
    """The documents whose score is below ``threshold``, with all their columns unchanged."""
    automaton = TermAutomaton(model.terms)
    return kept(documents, text, lambda block: model.measure(block, automaton)["score"] < threshold)


def document_toxicity(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document. Documents whose id hashes to remainder 1 modulo 3 are held out from training."""
    documents, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3 == 1
    model = train(documents.filter(~held_out), labels.filter(~held_out))
    return toxicity_scores(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
