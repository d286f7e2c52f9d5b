"""Corpus operators against plain Python on small rows, all of them made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlens.llm import batches, bpe, kneser_ney, licences, nearest, neardup, packing, quality, repeats, toxicity, warc
from ledgerlens.llm.graph import components
from ledgerlens.llm.suffix_merge import decode_run, front_code, merge_runs, shared_prefix

WORDS = "alder birch cedar elm fir hazel larch maple oak pine rowan spruce willow yew ash été".split()


def _corpus(count: int = 60, seed: int = 3) -> list[tuple]:
    """Random texts with copies, near copies, shared passages, odd white space, nulls and repeated rows."""
    pick = random.Random(seed)
    texts = [" ".join(pick.choices(WORDS, k=pick.randint(1, 90))) for _ in range(count)]
    passage = " ".join(pick.choices(WORDS, k=40))
    texts += [texts[0], texts[1].replace("oak", "OAK"), texts[2] + " extra", f"new {passage} end", f"other\n{passage}\n{passage}"]
    texts += ["", None, " \t\n", "word", "ab" * 400, "x " * 300, passage + " " + "é" * 150]
    rows = [(n, text) for n, text in enumerate(texts)]
    return rows + [rows[3], (None, "no id")]


@pytest.fixture(scope="module")
def corpus(spark):
    return spark.createDataFrame(_corpus(), "doc_id long, text string").repartition(5)


@pytest.fixture(scope="module")
def no_documents(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def _key(row):
    return tuple((value is None, value) for value in row)


def test_quality_measures_equal_a_plain_count(corpus):
    expected = []
    for number, text in _corpus():
        words = _words(text)
        grams = Counter(tuple(words[n : n + 5]) for n in range(len(words) - 4))
        inside = {n + k for n in range(len(words) - 4) if grams[tuple(words[n : n + 5])] > 1 for k in range(5)}
        lines = [line for line in (text or "").split("\n") if _words(line)]
        expected.append((number, len(words), sum(len(w.decode()) for w in words), len(lines) - len(set(lines)), len(inside)))
    found = quality.quality_measures(corpus).select("doc_id", "n_words", "word_chars", "n_dup_lines", "n_repeat_words")
    assert sorted(map(tuple, found.collect()), key=_key) == sorted(expected, key=_key)


def test_first_lines_of_all_documents_count_as_lines():
    texts = ["a\na", "b\nb", "", "c\n", "c\nd\nc\n", "\nd\nd", "d"]
    measures = quality.repetition(licences._text_block(texts), quality.QualityRules())
    assert measures["n_dup_lines"].tolist() == [1, 1, 0, 0, 1, 1, 0]


def test_good_documents_keep_their_columns(spark):
    text = " ".join(f"w{n}" for n in range(50))
    rows = spark.createDataFrame([(1, text, True), (2, "too short", True), (3, None, None)], "doc_id long, text string, kept boolean")
    assert quality.keep_good(rows).collect() == [(1, text, True)]


def test_repeats_equal_a_search_of_all_windows(corpus):
    seen, expected = set(), set()
    for number, text in sorted({(-1 if n is None else n, t or "") for n, t in _corpus()}):
        content, gone = text.encode(), set()
        for start in range(len(content) - 99):
            window = content[start : start + 100]
            if window in seen:
                gone.update(range(start, start + 100))
            seen.add(window)
        rest = bytes(byte for n, byte in enumerate(content) if n not in gone)
        expected.add((number, len(content), len(gone), sum(n - 1 not in gone for n in gone), rest))
    found = repeats.remove_repeats(corpus).fillna({"doc_id": -1}).collect()
    assert {(r[0], r[1], r[2], r[3], bytes(r[4])) for r in found} == expected


def test_common_anchors_are_split_without_changing_the_result(corpus, monkeypatch):
    usual = sorted(map(tuple, repeats.remove_repeats(corpus).drop("remaining").collect()), key=_key)
    monkeypatch.setattr(repeats, "_SPLIT_ABOVE", 1)
    again = sorted(map(tuple, repeats.remove_repeats(corpus).drop("remaining").collect()), key=_key)
    assert again == usual


def test_texts_too_short_for_a_repeat_stay_whole(spark):
    short = spark.createDataFrame([(1, "a b"), (2, None), (3, "a b"), (4, "x" * 99)], "doc_id long, text string")
    long_beside = short.union(spark.createDataFrame([(5, "y" * 300)], short.schema)).repartition(5)
    assert {tuple(row)[1:4] for row in repeats.remove_repeats(short).collect()} == {(3, 0, 0), (0, 0, 0), (99, 0, 0)}
    assert {tuple(row)[:4] for row in repeats.remove_repeats(long_beside).filter("doc_id = 5").collect()} == {(5, 300, 299, 1)}


def test_a_long_text_of_one_repeated_phrase_keeps_its_first_part(spark):
    phrase = "".join(random.Random(8).choices("abcdefgh ", k=130))
    table = spark.createDataFrame([(1, phrase * 30_000), (0, "short")], "doc_id long, text string")
    found = repeats.remove_repeats(table).filter("doc_id = 1").collect()
    assert [(r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["remaining"]).decode()) for r in found] == [(3_900_000, 3_899_870, 1, phrase)]


def test_merged_runs_are_sorted_and_know_their_shared_prefixes():
    pick = random.Random(1)
    runs = [sorted(bytes(pick.choices(b"ab", k=pick.randint(0, 9))) for _ in range(size)) for size in (0, 1, 40, 17, 5)]
    coded = [decode_run(*front_code(run).values()) for run in runs]
    assert [texts for _, texts in coded] == runs
    heads, merged, last = [iter(run) for run in runs], [], None
    for number, shared in merge_runs(coded):
        text = next(heads[number])
        assert last is None or shared == shared_prefix(last, text)
        merged.append(text)
        last = text
    assert merged == sorted(text for run in runs for text in run)


def test_near_duplicates_equal_a_comparison_of_all_pairs(corpus):
    rows, sets = _corpus(), []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append(set(zip(words, words[1:])) or {tuple(words)} - {()})
    label = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = label[a], label[b]
                label = [new if x == old else x for x in label]
    smallest = {x: min((rows[n][0] for n in range(len(rows)) if label[n] == x and rows[n][0] is not None), default=None) for x in label}
    expected = [(rows[n][0], len(sets[n]), smallest[label[n]]) for n in range(len(rows))]
    found = neardup.near_duplicates(corpus, neardup.Similarity(words=2)).select("doc_id", "n_shingles", "component_id")
    assert sorted(map(tuple, found.collect()), key=_key) == sorted(expected, key=_key)


def test_rows_that_share_an_id_are_kept_by_their_text(spark):
    one, two, three = (" ".join(f"{letter}{n}" for n in range(40)) for letter in "abc")
    rows = [(1, one), (2, one), (2, two), (3, three), (3, three), (4, ""), (4, ""), (None, one), (None, "d e f g h i j k l m n")]
    kept = neardup.keep_first_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=_key) == sorted([rows[0], rows[2], rows[3], rows[5], rows[6], rows[8]], key=_key)


def test_components_of_a_chain_and_a_star(spark):
    links = [(n, n + 1) for n in range(30)] + [(100, n) for n in range(101, 140)] + [(7, 7), (5, 4)]
    found = {row["node"]: row["root"] for row in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {n: 0 for n in range(1, 31)} | {n: 100 for n in range(101, 140)}


def test_bpe_equals_the_reference_encoder_and_decodes_back(spark, corpus):
    ranks = bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    table = {token.encode("latin-1"): rank for token, rank in bpe.coder(ranks).ids.items()}
    plain = tiktoken.Encoding("plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
    pick = random.Random(5)
    odd = ["".join(pick.choices("abetion '\n\t.,1é中😀", k=pick.randint(0, 50))) for _ in range(500)]
    texts = spark.createDataFrame(list(enumerate(odd)), "doc_id long, text string").union(corpus)
    encoded = bpe.decode_tokens(bpe.encode_texts(texts, ranks, keep=("doc_id", "text")), ranks).collect()
    assert len(encoded) == 500 + len(_corpus())
    for row in encoded:
        assert row["tokens"] == plain.encode_ordinary(row["text"] or "")
        assert bytes(row["decoded"]) == (row["text"] or "").encode()


def test_scores_of_the_pair_model(corpus):
    model = kneser_ney.train(corpus)
    counts = Counter(word for _, text in _corpus() for word in [*(text or "").encode().lower().split(), None])
    assert (model.tokens, model.words) == (sum(counts.values()), len(counts))
    scores = {row["doc_id"]: row for row in kneser_ney.text_scores(corpus, model).collect()}
    for number, text in _corpus():
        tokens = [*(text or "").encode().lower().split(), None]
        base = sum(math.log10((counts[t] + 0.5) / (model.tokens + 0.5 * (model.words + 1))) for t in tokens)
        assert scores[number]["n_tokens"] == len(tokens)
        assert scores[number]["base_score"] == pytest.approx(base)


def test_chances_after_a_word_sum_to_one(spark, corpus):
    model = kneser_ney.train(corpus)
    known = sorted({word for _, text in _corpus() for word in (text or "").lower().split()})
    block = licences._text_block([" ".join([*known, "unseen"])])
    tokens, _, _ = kneser_ney._tokens(block)
    assert len(tokens) == model.words + 1
    for before in (tokens[3], tokens[-2], kneser_ney.BEGIN):
        chance, _ = model.chances(np.full(len(tokens), before), tokens)
        assert chance.sum() == pytest.approx(1)
        assert (chance > 0).all()


def test_chances_depend_on_two_words_of_context(spark):
    texts = [(n, f"{a} {b} {c}") for n, (a, b, c) in enumerate([("red", "oak", "leaf"), ("old", "oak", "door")] * 9 + [("a", "b", "c"), ("a", "c", "b"), ("red", "elm", "d")])]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    new = spark.createDataFrame([(1, "red oak leaf"), (2, "red oak door")], "doc_id long, text string")
    for order, differs in ((2, False), (3, True), (4, True)):
        model = kneser_ney.train(documents, order=order)
        score = {row["doc_id"]: row["score"] for row in kneser_ney.text_scores(new, model).collect()}
        assert (score[1] > score[2] + 0.5) == differs
        tokens, before, _ = kneser_ney._tokens(licences._text_block(["red oak leaf old door a b c elm d unseen"]), order)
        assert len(tokens) == model.words + 1
        for context in before[:3]:
            assert model.chances(np.tile(context, (len(tokens), 1)), tokens)[0].sum() == pytest.approx(1)


def test_model_takes_few_bytes_for_each_run_of_words(spark, tmp_path):
    pick = random.Random(8)
    texts = [(n, " ".join(f"w{int(pick.paretovariate(0.8)) % 5000}" for _ in range(500))) for n in range(200)]
    kneser_ney.train(spark.createDataFrame(texts, "doc_id long, text string"), path=str(tmp_path / "model"))
    runs = {run for _, text in texts for words in [["", "", *text.split(), None]] for run in zip(words, words[1:], words[2:])}
    stored = sum(file.stat().st_size for file in (tmp_path / "model").iterdir())
    assert stored < 25 * len(runs)


def test_stored_table_returns_the_row_of_every_hash(tmp_path):
    random_numbers = np.random.default_rng(4)
    for size in (1, 5, 3000):
        keys = np.unique(random_numbers.integers(0, 1 << 64, 2 * size, dtype=np.uint64))
        # Hashes that differ only in their last stored bits share a bucket.
        keys = np.unique(np.append(keys, keys[:3] ^ np.uint64(1 << 30)))
        fields = random_numbers.integers(0, 40, (len(keys), 2)) ** 3
        kneser_ney._write_table(str(tmp_path / f"{size}"), keys[::2], fields[::2])
        fields[1::2] = 0
        assert (kneser_ney._Table(str(tmp_path / f"{size}"), 2).find(keys) == fields).all()


def test_nearest_vectors_equal_a_full_search(spark):
    pick = random.Random(2)
    vectors = [(n, [pick.randint(-3, 3) for _ in range(4)]) for n in range(300)] + [(300 + n, [1, 1, 1, 1]) for n in range(40)]
    expected = set()
    for query, vector in vectors[::20]:
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), n) for n, other in vectors if n != query)
        expected |= {(query, rank, n, -score) for rank, (score, n) in enumerate(scored[:7], 1)}
    table = spark.createDataFrame(vectors, "vec_id long, vector array<int>").repartition(3)
    found = nearest.top_k(table, F.col("vec_id") % 20 == 0, 7, shard_rows=50, query_rows=4)
    assert set(map(tuple, found.collect())) == expected


def test_vectors_that_cannot_be_compared_take_no_part(spark):
    rows = [(1, [0.5]), (2, None), (3, [None]), (4, [float("nan")]), (5, [float("inf")]), (6, []), (None, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert nearest.whole_vectors(table).collect() == [(1, [32])]


def test_packing_places_every_piece_once_with_little_padding(spark):
    pick = random.Random(4)
    pieces = [(n, 0, min(2048, int(pick.expovariate(1 / 500)) + 1)) for n in range(3000)]
    packed = packing.pack(spark.createDataFrame(pieces, "doc_id long, start long, length long")).collect()
    assert sorted(tuple(row)[:3] for row in packed) == pieces
    sequences: dict[int, list] = {}
    for row in packed:
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for parts in sequences.values():
        parts.sort()
        assert [offset for offset, _ in parts] == [sum(size for _, size in parts[:n]) for n in range(len(parts))]
        assert sum(size for _, size in parts) <= 2048
    assert sum(size for _, _, size in pieces) > 0.97 * 2048 * len(sequences)


def test_the_last_stage_gives_token_ids(spark, corpus):
    rows = corpus_pipeline.packing(spark, corpus, "").collect()
    assert len(rows) >= corpus.count()
    for row in rows:
        assert len(row["ids"]) == row["length"]
        assert zlib.crc32(np.array(row["ids"], "<i4").tobytes()) == row["ids_crc32"]


def test_token_pieces_equal_the_tokenizer(corpus):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    tokenizer = packing.WordTokenizer(definition).tokenizer
    found = packing.token_pieces(corpus, definition, size=64, with_ids=True, keep=("doc_id", "text")).collect()
    for row in found:
        ids = [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 1]
        assert row["ids"] == ids[row["start"] : row["start"] + 64]
        assert row["ids_crc32"] == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in row["ids"]))


@pytest.mark.parametrize("text", ["\u0130. \u0130!! x's' it' 'S. a'. \u00c9?! \u00b2! \u00aa.", "a\u2014. ''s s'' a.'s $$$ 3. A1. ...", "\u0308. a\u0308! \u0149. \u01c6! \u0100;", ""])
def test_words_with_closing_marks_equal_the_tokenizer(text):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        words = packing.WordTokenizer(file.read())
    expected = np.array(words.tokenizer.encode(text, add_special_tokens=False).ids, np.int32).tobytes()
    assert words.encode(text.encode()) == expected == words.encode(text.encode())


def test_automaton_finds_words_within_one_edit():
    terms = [toxicity.Term(b"grumble", edits=1), toxicity.Term(b"mock", stem=True), toxicity.Term(b"oaf")]
    automaton = toxicity.TermAutomaton(terms)
    words = [b"grumble", b"GRUMBLE", b"grumbl", b"grrumble", b"grxmble", b"gumbl", b"mockery", b"moc", b"oaf", b"oafs", b"rumble"]
    block = licences._text_block([word.decode() for word in words])
    found = automaton.match(block.data, block.offsets[:-1], block.offsets[1:])
    assert found.tolist() == [2, 2, 1, 1, 1, 0, 3, 0, 4, 0, 1]


def test_toxicity_is_learned_from_labels(spark):
    pick = random.Random(6)
    rows = [(n, " ".join(pick.choices(WORDS, k=30)) + (" you wretched numbskull" if n % 4 == 0 else ""), int(n % 4 == 0)) for n in range(400)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(labelled, labelled)
    new = spark.createDataFrame([(1, "what a numbskul"), (2, "oak and elm"), (3, None)], "doc_id long, text string")
    score = {row["doc_id"]: row["score"] for row in toxicity.toxicity_scores(new, model).collect()}
    assert score[1] > score[2] == score[3] and score[2] < 0.3
    assert toxicity.keep_civil(labelled.filter("doc_id < 40"), model).count() == 30


def test_licences_are_stated_or_inherited_from_the_nearest_directory(spark):
    files = [
        ("a/LICENSE", "Released under the MIT License."), ("a/b/c/x.py", "print(1)"), ("a/b/LICENSE.txt", "Licensed under CC BY-NC 4.0."),
        ("a/y.py", "x = 1\n# Licensed under the Apache License, Version 2.0.\n"), ("a/z.py", None), ("q/z.py", "the license of the poet"), (None, "x"),
    ]
    found = {row["path"]: (row["licence"], row["licence_from"]) for row in licences.scan_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found["a/b/c/x.py"] == ("CC-BY-NC-4.0", "a/b")
    assert found["a/y.py"] == ("Apache-2.0", "a/y.py")
    assert found["a/z.py"] == ("MIT", "a")
    assert found["q/z.py"] == found[None] == (None, None)


@pytest.mark.parametrize("total", [1_000, 1_000_000_000])
def test_short_notices_are_found_among_any_number_of_files(total):
    statement = licences._text_block(["Released under the MIT License."])
    terms = licences.notice_terms(licences.NOTICES)
    frequency = np.where(np.isin(terms, licences._terms(statement)[0]), total // 4, 0)
    notice, score = licences.weigh_notices(licences.NOTICES, total, frequency).best(statement, 0.75)
    assert licences.NOTICES[notice[0]][0] == "MIT"
    assert score[0] == pytest.approx(1)


def test_wrapped_notices_are_found(spark):
    gpl = """#!/usr/bin/env python
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
"""
    bsd = """/* Copyright 2020 The Authors
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions
 * are met:
 */"""
    html = "<p>Permission is hereby granted, free of<br>charge, to any person obtaining<br/>a copy of this <b>software</b> and associated<br>documentation files</p>"
    files = [("g/COPYING", gpl), ("g/x.c", "int x;"), ("b.c", bsd), ("m.html", html), *((f"other/{n}", f"file {n} of the list") for n in range(200))]
    found = licences.scan_licences(spark.createDataFrame(files, "path string, text string")).filter("licence is not null").collect()
    assert {row["path"]: row["licence"] for row in found} == {"g/COPYING": "GPL-3.0", "g/x.c": "GPL-3.0", "b.c": "BSD-3-Clause", "m.html": "MIT"}


def test_versions_and_variants_of_licences_are_told_apart():
    gnu = "is free software; you can redistribute it and/or modify\nit under the terms of the GNU {} as published by\nthe Free Software Foundation; either version {} of the License"
    bsd = [notice for _, notice in licences._BSD_CLAUSES]
    expected = [
        ("GPL-2.0", "This program " + gnu.format("General Public License", 2)), ("LGPL-3.0", "This library " + gnu.format("Lesser General Public License", 3)),
        ("LGPL-2.1", "This library " + gnu.format("Lesser General Public License", 2.1)), ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
        ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."), ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."), ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
        ("CC-BY-SA-3.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License."),
        ("MPL-2.0", "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. */"), ("EPL-2.0", "made available under the\nterms of the Eclipse Public License v2.0"),
        ("ISC", "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies."),
        ("BSD-2-Clause", " ".join(bsd[:2])), ("BSD-3-Clause", " ".join(bsd[:3])), ("BSD-4-Clause", " ".join(bsd)),
        ("GPL-2.0", "# SPDX-License-Identifier: GPL-2.0-or-later"), ("MIT-0", "SPDX-License-Identifier: MIT-0"), (None, "Released under the Poet License."),
    ]
    terms = licences.notice_terms(licences.NOTICES)
    names = [name for name, _ in licences.NOTICES] + [None]
    for frequency in (0, 300):
        notice, _ = licences.weigh_notices(licences.NOTICES, 1000, np.full(len(terms), frequency)).best(licences._text_block([text for _, text in expected]), 0.75)
        assert [names[n] for n in notice] == [name for name, _ in expected]
    for name, text in licences.NOTICES:
        notice, _ = licences.weigh_notices(licences.NOTICES, 1000, np.zeros(len(terms))).best(licences._text_block([text]), 0.75)
        assert names[notice[0]] == name


@pytest.mark.parametrize("range_bytes", [700, 1 << 20])
def test_archives_read_back_in_ranges(spark, tmp_path, range_bytes):
    pages = [(n, f"http://x.example/{n}\r\nA: b", "<p>" + "é\x1f" * (n % 5) + "</p>") for n in range(60)] + [(60, None, None), (61, "u", "")]
    path = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), path)
    found = {row["page_id"]: row for row in warc.read_archives(spark, path, range_bytes).collect()}
    first: dict[str, int] = {}
    for number, _, html in pages:
        content = html or ""
        row, origin = found[number], first.setdefault(content, number)
        assert row["record_type"] == ("response" if origin == number else "revisit")
        assert row["refers_to"] == (None if origin == number else origin)
        assert row["payload_bytes"] == len(content.encode())
        assert row["payload_digest"] == warc.payload_digest(content.encode())
    assert len(found) == len(pages)


def test_empty_tables_give_empty_results(no_documents):
    assert quality.quality_measures(no_documents).isEmpty()
    assert repeats.remove_repeats(no_documents).isEmpty()
    assert neardup.near_duplicates(no_documents).isEmpty()
    assert packing.pack_documents(no_documents).isEmpty()
    model = kneser_ney.train(no_documents)
    assert kneser_ney.text_scores(no_documents, model).isEmpty()
    blank = toxicity.train(no_documents, no_documents.withColumn("toxic", F.lit(0)))
    assert toxicity.toxicity_scores(no_documents, blank).isEmpty()


def test_digest_of_text_and_decoded_bytes_agree(spark, sf0001):
    digests = bpe.token_digests(spark, sf0001)
    texts = {row["doc_id"]: row["text"] or "" for row in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    for row in digests.collect():
        assert row["decoded_sha256"] == hashlib.sha256(texts[row["doc_id"]].encode()).hexdigest()


def test_columns_with_clashing_names_are_kept(spark):
    clashing = ["_id", "_node", "node", "root", "_size", "_rank", "n_bytes", "remaining", "row", "content", "piece"]
    text = "one two three four five six seven"
    rows = [(n, words, *clashing) for n, words in enumerate([text, text.upper(), "other words", None])]
    table = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{name} string" for name in clashing))
    assert sorted(map(tuple, neardup.keep_first_copies(table).collect())) == [rows[0], rows[2], rows[3]]
    assert sorted(map(tuple, corpus_pipeline.repeated_passages(spark, table, "").collect())) == [*rows[:3], (3, "", *clashing)]
    pieces = table.withColumns({"start": F.lit(0), "length": F.lit(700)})
    assert packing.pack(pieces).columns == [*pieces.columns, "sequence_id", "offset"]


def test_parity_bits_never_exceed_the_difference_of_two_sets():
    pick = random.Random(6)
    texts = [" ".join(pick.choices(WORDS, k=pick.randint(1, 400))) for _ in range(60)]
    sets = neardup.shingle_sets(licences._text_block(texts), 3)
    bits = neardup.parities(sets)
    members = [set(sets.hashes[a:b].tolist()) for a, b in zip(sets.bounds, sets.bounds[1:])]
    for one in range(60):
        for other in range(60):
            assert np.bitwise_count(bits[one] ^ bits[other]).sum() <= len(members[one] ^ members[other])


def test_many_archive_ranges_are_read_by_many_tasks(spark, tmp_path):
    pages = spark.range(400).selectExpr("id as page_id", "concat('http://a/', id) as url", "repeat(sha2(cast(id as string), 512), 20) as html")
    warc.write_archives(pages.repartition(2), str(tmp_path / "archives"))
    records = warc.read_archives(spark, str(tmp_path / "archives"), range_bytes=2_000).withColumn("task", F.spark_partition_id())
    assert records.count() == 400 and records.select("task").distinct().count() > 8


def test_texts_made_to_share_a_rolling_hash_are_told_apart(spark):
    # Made up: sequences of this kind have equal polynomial hashes modulo 2^64 for every base.
    one = "".join("ab"[n.bit_count() % 2] for n in range(1024))
    other = one.translate(str.maketrans("ab", "ba"))
    table = spark.createDataFrame([(1, f"{one}\n{other}"), (2, one), (3, other)], "doc_id long, text string")
    assert {row[0] for row in neardup.near_duplicates(table).filter("kept").collect()} == {1, 2, 3}
    assert quality.quality_measures(table).agg(F.sum("n_dup_lines")).first()[0] == 0
