"""The dataset manifest against a tree built in plain Python; all rows are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import merkle

FIELDS = ["doc_id", "source", "text"]


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(row: tuple) -> str:
    return _hash("".join("-" if value is None else f"{len(str(value).encode())}:{value}" for value in row))


def _levels(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_hash("".join(levels[-1][at : at + 16])) for at in range(0, len(levels[-1]), 16)])
    return levels


def _climb(levels: list[list[str]], at: int, digest: str) -> tuple[list[str], str]:
    siblings = []
    for level in levels[:-1]:
        run, place = level[at // 16 * 16 : at // 16 * 16 + 16], at % 16
        siblings += run[:place] + run[place + 1 :]
        digest, at = _hash("".join(run[:place] + [digest] + run[place + 1 :])), at // 16
    return siblings, digest


def _expected(rows: list[tuple]) -> list[tuple]:
    groups: dict = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r))):
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: _levels([_leaf(row) for row in groups[name]]) for name in order}
    top, found = _levels([trees[name][-1][0] for name in order]), []
    for number, name in enumerate(order):
        for at, row in enumerate(groups[name]):
            arrived = (*row[:2], row[2].lower() if row[2] else row[2])
            lower, digest = _climb(trees[name], at, _leaf(arrived))
            upper, digest = _climb(top, number, digest)
            root = top[-1][0]
            found.append((row[0], _leaf(row), trees[name][-1][0], root, _hash("".join(lower + upper)), digest, digest == root))
    return sorted(found, key=str)


@pytest.mark.parametrize("sources", [1, 3, 40])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, sources):
    monkeypatch.setattr(merkle, "_STARTS_PER_LANE", 2)
    rows = [(n, f"é{n * n % sources}" if n % 3 else "big", f"Text {n}" if n % 2 else f"text {n}") for n in range(700)]
    rows += [(700, None, None), (None, "big", ""), (5000, "alone", "Z"), (5, rows[5][1], "another text"), rows[6]]
    table = spark.createDataFrame([(*row, "clash", 1) for row in rows], "doc_id long, source string, text string, node string, tree int").repartition(6)
    found = merkle.verify_rows(table.withColumn("arrived", F.lower("text")), FIELDS, {"text": "arrived"})
    assert sorted(map(tuple, found.collect()), key=str) == _expected(rows)


def test_a_single_row_is_its_own_root_and_no_rows_have_no_proofs(spark):
    one = spark.createDataFrame([(1, "a", "b")], "doc_id long, source string, text string")
    assert list(map(tuple, merkle.verify_rows(one, FIELDS, {}).collect())) == _expected([(1, "a", "b")])
    assert merkle.verify_rows(one.limit(0), FIELDS, {}).isEmpty()
