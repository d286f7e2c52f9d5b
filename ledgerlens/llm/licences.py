"""Licence scan: which licence a file states, or inherits from the nearest directory above it that has one.

Licence notices are compared with every line (or marked-up passage) of a text, and with
every run of as many words as the notice has, so that line breaks within a notice do not
matter. Texts are compared by the cosine of their TF-IDF vectors. Term frequencies come from the whole corpus. Only the
terms of the notices are kept, so the statistics stay small whatever the corpus size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.batches import Block, find_words, measured, mix, powers, span_hashes
from ledgerlens.sources import read_table, stage_table

# Licences by SPDX identifier (without "-only" and "-or-later"), with the names that statements and licence files use.
_TITLES = [
    ("Apache-2.0", "Apache License, Version 2.0"), ("Apache-1.1", "Apache Software License, Version 1.1"),
    ("MIT", "MIT License"), ("MIT-0", "MIT No Attribution License"), ("ISC", "ISC License"), ("0BSD", "Zero-Clause BSD License"),
    ("BSD-2-Clause", "BSD 2-Clause License"), ("BSD-3-Clause", "BSD 3-Clause License"), ("BSD-4-Clause", "BSD 4-Clause License"),
    *((f"GPL-{n}.0", f"GNU General Public License, version {n}") for n in (1, 2, 3)),
    ("LGPL-2.0", "GNU Library General Public License, version 2"),
    *((f"LGPL-{n}", f"GNU Lesser General Public License, version {n}") for n in ("2.1", "3.0")),
    ("AGPL-3.0", "GNU Affero General Public License, version 3"),
    *((f"MPL-{n}", f"Mozilla Public License, version {n}") for n in ("1.0", "1.1", "2.0")),
    *((f"EPL-{n}", f"Eclipse Public License, version {n}") for n in ("1.0", "2.0")),
    *((f"CDDL-{n}", f"Common Development and Distribution License, version {n}") for n in ("1.0", "1.1")),
    *((f"EUPL-{n}", f"European Union Public Licence, version {n}") for n in ("1.1", "1.2")),
    ("BSL-1.0", "Boost Software License, version 1.0"), ("Artistic-2.0", "Artistic License, version 2.0"),
    ("OFL-1.1", "SIL Open Font License, version 1.1"), ("Zlib", "zlib License"), ("Unlicense", "Unlicense"),
]
_CC_PARTS = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
_CC = [(parts, version) for parts in ("BY", "BY-NC", "BY-SA", "BY-ND", "BY-NC-SA", "BY-NC-ND") for version in ("1.0", "2.0", "2.5", "3.0", "4.0")]
_GNU = "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License"
# The BSD licences share their first words and differ by clauses: of these, the last one that a text has counts.
_BSD_CLAUSES = [
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-2-Clause", "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("BSD-4-Clause", "All advertising materials mentioning features or use of this software must display the following acknowledgement: This product includes software developed by"),
]
# Short statements, tags, and the opening of the usual file headers and licence files.
NOTICES = [
    *_BSD_CLAUSES,
    *((name, f"Licensed under the {title}.") for name, title in _TITLES),
    *((name, f"SPDX-License-Identifier: {name}") for name, _ in _TITLES),
    *((f"CC-{parts}-{n}", f"Licensed under CC {parts} {n}.") for parts, n in _CC),
    *((f"CC-{parts}-{n}", f"SPDX-License-Identifier: CC-{parts}-{n}") for parts, n in _CC),
    *((f"CC-{parts}-{n}", f"licensed under a Creative Commons {'-'.join(_CC_PARTS[x] for x in parts.split('-'))} {n} International License") for parts, n in _CC),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC0-1.0", "SPDX-License-Identifier: CC0-1.0"),
    ("CC0-1.0", "Creative Commons CC0 1.0 Universal Public Domain Dedication"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    *((name, f"This work is licensed under the {title}.") for name, title in _TITLES if title.startswith("GNU")),
    *((f"GPL-{n}.0", "This program is free software: " + _GNU.format("General Public License", n)) for n in (1, 2, 3)),
    ("LGPL-2.0", "This library is free software; " + _GNU.format("Library General Public License", "2")),
    *((f"LGPL-{n}", "This library is free software; " + _GNU.format("Lesser General Public License", n.removesuffix(".0"))) for n in ("2.1", "3.0")),
    ("AGPL-3.0", "This program is free software: " + _GNU.format("Affero General Public License", "3")),
    ("GPL-1.0", "GNU GENERAL PUBLIC LICENSE Version 1, February 1989 Copyright (C) 1989 Free Software Foundation, Inc."),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991 Copyright (C) 1989, 1991 Free Software Foundation, Inc."),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007 Copyright (C) 2007 Free Software Foundation, Inc."),
    ("LGPL-2.0", "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991 Copyright (C) 1991 Free Software Foundation, Inc."),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999 Copyright (C) 1991, 1999 Free Software Foundation, Inc."),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007 Copyright (C) 2007 Free Software Foundation, Inc."),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007 Copyright (C) 2007 Free Software Foundation, Inc."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use this file except in compliance with the License."),
    *((f"EPL-{n}", f"This program and the accompanying materials are made available under the terms of the Eclipse Public License v{sep}{n}") for n, sep in (("1.0", ""), ("1.0", " "), ("2.0", ""), ("2.0", " "))),
    ("OFL-1.1", "This Font Software is licensed under the SIL Open Font License, Version 1.1."),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]
# Words that tell licences, versions and variants apart, and what each says. A text has a notice only if both say the same.
_MARKS = {
    **{str(n): str(n) for n in range(1, 6)}, **{f"v{n}": str(n) for n in range(1, 5)},
    "gnu": "gpl", "gpl": "gpl", "gplv2": "gpl 2", "gplv3": "gpl 3", "lgpl": "gpl lesser", "lgplv2": "gpl lesser 2", "lgplv3": "gpl lesser 3",
    "lesser": "lesser", "agpl": "gpl affero", "agplv3": "gpl affero 3", "affero": "affero",
    "nc": "nc", "noncommercial": "nc", "commercial": "nc", "sa": "sa", "sharealike": "sa", "alike": "sa",
    "nd": "nd", "noderivatives": "nd", "noderivs": "nd", "derivatives": "nd", "derivs": "nd",
    "mit": "mit", "apache": "apache", "bsd": "bsd", "0bsd": "bsd zero", "zero": "zero", "isc": "isc", "mozilla": "mpl", "mpl": "mpl",
    "eclipse": "epl", "epl": "epl", "cddl": "cddl", "eupl": "eupl", "boost": "boost", "bsl": "boost", "artistic": "artistic",
    "sil": "ofl", "ofl": "ofl", "zlib": "zlib", "unlicense": "unlicense", "cc0": "cc0",
}
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)([._-].*)?$"

_WORD_BYTES = np.zeros(256, bool)
_WORD_BYTES[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_BREAK = np.zeros(256, bool)
_BREAK[list(b"\n<>")] = True
_TAGS = b"a b br center code dd div dl dt em font h1 h2 h3 h4 i li ol p pre small span strong td th tr tt u ul".split()
_TAG_ENDS = np.cumsum([len(tag) for tag in _TAGS])
_TAG_HASHES = span_hashes(np.frombuffer(b"".join(_TAGS), np.uint8), np.append(0, _TAG_ENDS[:-1]), _TAG_ENDS, fold_case=True)


def _terms(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, document and passage number of every word but the names of tags; letter case does not count."""
    words = find_words(block, _WORD_BYTES)
    passage = np.cumsum(_BREAK[block.data])[words.start] + words.doc if len(words.start) else words.doc
    hashes = span_hashes(block.data, words.start, words.end, fold_case=True)
    inside, ahead = words.start - block.offsets[words.doc], np.append(np.zeros(2, np.uint8), block.data)
    opened, closed = ahead[words.start + 1] == ord("<"), (ahead[words.start + 1] == ord("/")) & (ahead[words.start] == ord("<"))
    text = ~((inside > 0) & opened | (inside > 1) & closed)
    text[~text] = ~np.isin(hashes[~text], _TAG_HASHES)
    return hashes[text], words.doc[text], passage[text]


def _text_block(texts: list[str]) -> Block:
    content = [text.encode() for text in texts]
    return Block(0, np.append(0, np.cumsum([len(x) for x in content])), np.frombuffer(b"".join(content), np.uint8))


def _said(counts: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """What the words of each row say, one bit for each column of ``marks``."""
    return (counts @ marks > 0) @ (1 << np.arange(marks.shape[1]))


def notice_terms(notices: list) -> np.ndarray:
    """Sorted distinct hashes of the words of the notices and of those that tell licences apart."""
    return np.unique(_terms(_text_block([*(notice for _, notice in notices), *_MARKS]))[0])


@dataclass
class NoticeIndex:
    """TF-IDF vectors of the notices over their terms, and their numbers of words; ``unseen`` is the weight of any other word.

    ``marks`` says what each term tells about the licence, and ``clauses`` are the notices of which the last one found counts.
    """

    terms: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray
    unseen: float
    marks: np.ndarray
    says: np.ndarray
    clauses: np.ndarray

    def best(self, block: Block, threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """Per document the notice most similar to a part of it (-1 below ``threshold``) and the cosine; of equals the longest."""
        found = self.similarities(block, threshold)
        for n, clause in enumerate(self.clauses):
            found[:, clause] *= ~found[:, self.clauses[n + 1 :]].any(axis=1)
        order = np.argsort(-self.lengths, kind="stable")
        notice = order[found[:, order].round(9).argmax(axis=1)]
        score = found[np.arange(block.size), notice]
        return np.where(score > 0, notice, -1), score

    def similarities(self, block: Block, threshold: float) -> np.ndarray:
        """Per document and notice the highest cosine of a passage or run of words, 0 below ``threshold``."""
        hashes, doc, passage = _terms(block)
        found = np.zeros((block.size, len(self.vectors)))
        if not len(hashes):
            return found
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        terms = np.where(self.terms[at] == hashes, at, len(self.terms))
        up, down = powers(len(terms))
        sums = np.append(np.uint64(0), np.cumsum(mix(terms.astype(np.uint64) + np.uint64(1)) * up[: len(terms)]))
        words = np.arange(len(terms))
        doc_end = np.searchsorted(doc, doc, "right")
        first = np.flatnonzero(np.append(True, passage[1:] != passage[:-1]))
        spans = [(first, np.append(first[1:], len(terms)), np.arange(len(self.vectors)))]
        spans += [(words, np.minimum(words + n, doc_end), np.flatnonzero(self.lengths == n)) for n in np.unique(self.lengths)]
        for begin, end, notices in spans:
            # A cosine is at most the length of the part of a notice's unit vector whose terms the words have.
            shares = np.append((self.vectors[notices] ** 2).max(axis=0), 0)
            overlap = np.append(0, np.cumsum(shares[terms]))
            close = np.flatnonzero(overlap[end] - overlap[begin] >= threshold**2 - 1e-6)
            begin, end = begin[close], end[close]
            keys = mix((sums[end] - sums[begin]) * down[begin]) + (end - begin).astype(np.uint64)
            _, distinct, which = np.unique(keys, return_index=True, return_inverse=True)
            cosine = np.zeros((len(distinct), len(notices)))
            for low in range(0, len(distinct), 4096):
                part = distinct[low : low + 4096]
                cosine[low : low + 4096] = self._cosines(terms, begin[part], end[part], notices)
            span, hit = np.nonzero((cosine >= threshold)[which])
            np.maximum.at(found, (doc[begin[span]], notices[hit]), cosine[which[span], hit])
        return found

    def _cosines(self, terms: np.ndarray, begin: np.ndarray, end: np.ndarray, notices: np.ndarray) -> np.ndarray:
        """Cosine of the words of each span with each of the ``notices``; 0 where they name different licences."""
        length, width = end - begin, len(self.terms) + 1
        row = np.repeat(np.arange(len(begin)), length)
        word = np.arange(len(row)) + np.repeat(begin - np.cumsum(length) + length, length)
        counts = np.bincount(row * width + terms[word], minlength=len(begin) * width).reshape(-1, width)
        vectors = counts[:, :-1] * self.weights
        norms = np.sqrt((vectors**2).sum(axis=1) + counts[:, -1] * self.unseen**2)
        agree = _said(counts[:, :-1], self.marks)[:, None] == self.says[notices]
        return agree * (vectors @ self.vectors[notices].T) / norms[:, None]


def weigh_notices(notices: list, total: int, frequency: np.ndarray) -> NoticeIndex:
    """The index for ``total`` files, of which ``frequency`` have each of the terms of the notices."""
    hashes, owner, _ = _terms(_text_block([notice for _, notice in notices]))
    terms = notice_terms(notices)
    weights = np.log((total + 1) / (frequency + 1)) + 1
    counts = np.zeros((len(notices), len(terms)))
    np.add.at(counts, (owner, np.searchsorted(terms, hashes)), 1)
    vectors = counts * weights
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    meanings = sorted({meaning for said in _MARKS.values() for meaning in said.split()})
    marks = np.zeros((len(terms), len(meanings)))
    marks[np.searchsorted(terms, _terms(_text_block(list(_MARKS)))[0])] = [[m in said.split() for m in meanings] for said in _MARKS.values()]
    clauses = np.array([n for n, notice in enumerate(notices) if notice in _BSD_CLAUSES], int)
    return NoticeIndex(terms, weights, vectors, np.bincount(owner), np.log(total + 1) + 1, marks, _said(counts, marks), clauses)


def index_notices(files: DataFrame, text: str, notices: list = NOTICES) -> NoticeIndex:
    """Weigh the terms of the notices by how many of all ``files`` have them."""
    terms = notice_terms(notices)

    def has(block: Block) -> dict:
        found, doc, _ = _terms(block)
        at = np.minimum(np.searchsorted(terms, found), len(terms) - 1)
        mine = terms[at] == found
        bits = np.unique(np.stack([doc[mine], at[mine]]), axis=1)
        lists = np.split(bits[1], np.searchsorted(bits[0], np.arange(1, block.size)))
        return {"terms": [list(map(int, x)) for x in lists]}

    seen = measured(files, text, has, "terms array<int>", [])
    counts = seen.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    total, frequency = files.count(), np.zeros(len(terms))
    for row in counts:
        frequency[row["term"]] = row["count"]
    return weigh_notices(notices, total, frequency)


def scan_licences(files: DataFrame, path: str = "path", text: str = "text", keep: tuple = (), threshold: float = 0.75) -> DataFrame:
    """The columns ``keep`` and ``path`` of every file with its ``licence``, ``similarity`` and ``licence_from``.

    A file has the licence it states (``licence_from`` is then its own path). Otherwise
    it has that of a licence file in its directory or the nearest one above
    (``licence_from`` is that directory), else null. Of several licence files in a
    directory the most similar to a notice counts, then the last by licence name. Files
    without a path inherit nothing. Null and empty texts state no licence, and no files
    give no rows.
    """
    index = index_notices(files, text)
    names = np.array([name for name, _ in NOTICES] + [None], object)

    def state(block: Block) -> dict:
        notice, score = index.best(block, threshold)
        return {"licence": names[notice], "similarity": score}

    stated = stage_table(measured(files, text, state, "licence string, similarity double", [*keep, path]), "stated_licences")
    parts = F.split(F.col(path), "/")
    folder = F.array_join(F.slice(parts, 1, F.size(parts) - 1), "/")
    stated = stated.withColumn("_folder", folder)
    is_licence_file = F.element_at(parts, -1).rlike(LICENCE_FILE) & F.col("licence").isNotNull()
    best = F.struct(F.col("similarity"), F.col("licence"))
    folders = stated.filter(is_licence_file).groupBy("_folder").agg(F.max(best).alias("_best"))
    levels = F.split("_folder", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(levels)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(levels, 1, n), "/").alias("at")))
    wanted = stated.filter(F.col("licence").isNull() & F.col("_folder").isNotNull()).select("_folder").distinct()
    wanted = wanted.select(F.col("_folder").alias("_below"), F.explode(above).alias("_up")).select("_below", "_up.*")
    nearest = wanted.join(folders, F.col("at") == F.col("_folder")).groupBy("_below").agg(F.max(F.struct("depth", "at", "_best")).alias("_near"))
    joined = stated.join(nearest, F.col("_folder") == F.col("_below"), "left")
    own = F.col("licence").isNotNull()
    return joined.select(
        *keep,
        path,
        F.coalesce("licence", "_near._best.licence").alias("licence"),
        F.when(own, F.col("similarity")).otherwise(F.col("_near._best.similarity")).alias("similarity"),
        F.when(own, F.col(path)).otherwise(F.col("_near.at")).alias("licence_from"),
    )


def page_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence of every web page; the directories are those of its address, the host at the top."""
    address = F.regexp_replace(F.regexp_replace("url", r"^[a-z]+://", ""), r"[?#].*$", "")
    pages = read_table(spark, data_dir, "pages").select("page_id", address.alias("path"), F.col("html").alias("text"))
    return scan_licences(pages, keep=("page_id",))


def source_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence of every source file: its own, or that of the nearest licence file in the folders above."""
    return scan_licences(read_table(spark, data_dir, "source_files"), keep=("file_id",))
