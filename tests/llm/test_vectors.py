"""Vector operators against plain searches of all pairs; every vector is made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import hard_negatives, nearest, vector_copies
from ledgerlens.llm.vectors import inner_products

FIELDS = "vec_id long, embedding array<float>, label int, kept string, node string"
ODD = [(None, 0), ([], 1), ([0.0] * 12, 1), ([float("nan")] * 12, 2), ([float("inf")] * 12, 2), ([None] * 12, 1), ([1.0, 2.0], 0)]


def _vectors(seed: int = 5) -> np.ndarray:
    """Scattered vectors, tight groups, chains of vectors close to the threshold, and exact and scaled copies."""
    pick = np.random.default_rng(seed)
    scattered = pick.normal(size=(300, 12))
    tight = scattered[:3].repeat(60, axis=0) + 0.15 * pick.normal(size=(180, 12))
    loose = scattered[3:60].repeat(4, axis=0) + 0.35 * pick.normal(size=(228, 12))
    return np.concatenate([scattered, tight, loose, scattered[:20], 3 * scattered[:5]]).astype(np.float32)


@pytest.fixture(scope="module")
def table(spark):
    rows = [(n, vector, n % 3, None, "x") for n, vector in enumerate(_vectors().tolist())]
    rows += [(9000 + n, vector, label, None, "x") for n, (vector, label) in enumerate(ODD)]
    rows += [(None, rows[0][1], 1, None, None), (9100, rows[1][1], None, None, None)]
    return spark.createDataFrame(rows, FIELDS).repartition(4)


def _linked(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    root = np.arange(len(vectors))
    for _ in vectors:
        root = np.array([root[row].min() for row in linked])
    return linked.sum(axis=1) - 1, root


def test_near_copies_find_at_least_nine_in_ten_links_and_no_false_one(table, monkeypatch):
    monkeypatch.setattr(vector_copies, "_PART_ROWS", 40)
    vectors = np.append(_vectors().astype(float), _vectors()[1:2].astype(float), axis=0)
    links, root = _linked(vectors)
    found = {row["vec_id"]: row for row in vector_copies.near_copies(table).collect() if row["vec_id"] is not None}
    ids = [*range(len(vectors) - 1), 9100]
    got = np.array([found[n]["n_links"] for n in ids])
    assert (got <= links).all() and got.sum() >= 0.99 * links.sum() > 10_000
    assert np.mean([found[n]["component_id"] == ids[r] for n, r in zip(ids, root)]) > 0.98
    assert all(found[9000 + n][1:] == (0, 9000 + n, True) for n in range(len(ODD)))


def test_a_row_without_an_id_is_linked_with_nothing(table):
    assert vector_copies.near_copies(table).filter("vec_id is null").collect() == [(None, 0, None, True)]


def test_hard_negatives_equal_a_search_of_all_rows(table, monkeypatch):
    monkeypatch.setattr(hard_negatives, "_RUN_ROWS", 16)
    monkeypatch.setattr(hard_negatives, "_BLOCK_ROWS", 10)
    zero = ODD[2][0]
    rows = [(n, v, n % 3) for n, v in enumerate(_vectors().tolist())] + [(9002, zero, 1)]
    whole = np.floor(np.array([v for _, v, _ in rows]) * 256)
    expected = set()
    for at, (number, _, label) in enumerate(rows):
        if number % 25:
            continue
        scored = sorted((-int(s), n, other) for s, (n, _, other) in zip(whole @ whole[at], rows) if n != number)
        for high, positive, _ in [x for x in scored if x[2] == label][:5]:
            fit = [x for x in scored if x[2] != label and 50 * -high <= 100 * -x[0] <= 95 * -high][:3]
            expected |= {(number, positive, rank, n, -high, -low) for rank, (low, n, _) in enumerate(fit, 1)}
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 25 == 0)
    assert set(map(tuple, found.collect())) == expected


def test_score_bounds_hold_for_every_vector_of_a_run():
    vectors = np.floor(_vectors().astype(float) * 256)
    anchors, directions = vectors[::40], vectors[5:9] / np.linalg.norm(vectors[5:9], axis=1, keepdims=True)
    lengths, angles = hard_negatives.angles_to(vectors, directions)
    starts = np.arange(0, len(vectors), 7)
    edges = [tuple(edge.reduceat(x, starts, axis=0) for edge in (np.minimum, np.maximum)) for x in (lengths, angles)]
    low, high = hard_negatives.score_bounds(*hard_negatives.angles_to(anchors, directions), *edges)
    scores = anchors @ vectors.T
    assert (np.maximum.reduceat(scores, starts, axis=1) <= high).all() and (np.minimum.reduceat(scores, starts, axis=1) >= low).all()


def test_large_components_are_scored_exactly(spark):
    rows = [(0, [1e9, 0.5], 1), (1, [1.0, 1.0], 1), (2, [1.0, 2.0], 2), (3, [3e38, 0.0], 2), (4, [1.0], None)]
    vectors = nearest.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    found = nearest.top_k(vectors, F.col("vec_id") == 0, 3).orderBy("rank").collect()
    assert found == [(0, 1, 3, (1 << 63) - 1), (0, 2, 2, 64 * 64 * 10**9 + 32 * 128), (0, 3, 1, 64 * 64 * 10**9 + 32 * 64)]


def test_inner_products_beyond_the_precision_of_doubles():
    one, other = np.array([[2.0**40, 1.0], [3.0, 5.0]]), np.array([[2.0**20, 1.0], [-(2.0**40), 7.0]])
    expected = [[sum(int(a) * int(b) for a, b in zip(x, y)) for y in other] for x in one]
    expected = [[max(min(value, (1 << 63) - 1), -(1 << 63)) for value in row] for row in expected]
    assert inner_products(one, other).tolist() == expected


def test_empty_tables_have_empty_results(table):
    none = table.limit(0)
    assert vector_copies.near_copies(none).isEmpty()
    assert hard_negatives.mine_hard_negatives(none, F.lit(True)).isEmpty()
    assert nearest.top_k(nearest.whole_vectors(none), F.lit(True)).isEmpty()
