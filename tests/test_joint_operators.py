"""Steps, similar sets and scores against plain searches, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.scores import with_scores
from ledgerlens.operators.similar import similar_sets
from ledgerlens.operators.steps import follow_steps

NOON = dt.datetime(2024, 1, 1, 12)


@pytest.mark.parametrize("slices", [(1, 3), (2_000_000, 4, 3), (10**12,)])
def test_steps_are_the_same_whatever_the_slices(spark, slices):
    pick = random.Random(len(slices))
    rows = [(pick.choice([1, 1, 1, 2, None]), pick.choice([None, *range(60)]), pick.choice(["a", "b", "c", "x", None])) for _ in range(250)]
    rows = [(key, None if second is None else NOON + dt.timedelta(seconds=second), kind) for key, second, kind in rows]
    table = spark.createDataFrame(rows * 2, "key int, moment timestamp_ntz, kind string")
    found = follow_steps(table, "key", "moment", [F.col("kind") == kind for kind in "abc"], slices).collect()
    wanted = []
    for key in (1, 2):
        reached, last = 0, dt.datetime.min
        for moment, kind in sorted((m, kind) for k, m, kind in rows if k == key and m and kind):
            if moment > last and kind == "abc"[reached % 3]:
                wanted.append((key, moment, reached))
                reached, last = reached + 1, moment
    assert len(wanted) > 10 and sorted(map(tuple, found)) == sorted(wanted)


def test_steps_of_no_rows(spark):
    table = spark.createDataFrame([], "key int, moment timestamp_ntz")
    assert follow_steps(table, "key", "moment", [F.lit(True)]).isEmpty()


@pytest.mark.parametrize("least,pairs_per_task", [(0.5, 20), (0.7, 10**9), (1.0, 20)])
def test_similar_sets_lose_no_pair(spark, least, pairs_per_task):
    pick = random.Random(7)
    sets = {}
    for n in range(120):
        base = list(range(10 * (n % 3), 10 * (n % 3) + 10))
        sets[f"row {n}"] = ("left" if n % 5 else "right", sorted({str(x) for x in pick.sample(base, pick.randint(1, 10))}))
    rows = spark.createDataFrame([(name, *rest) for name, rest in sets.items()], "name string, side string, pieces array<string>")
    found = {(row["a"], row["b"]): row["similarity"] for row in similar_sets(rows, "name", "side", "pieces", least, pairs_per_task).collect()}
    wanted = {}
    for a, (side, x) in sets.items():
        for b, (other, y) in sets.items():
            share = len(set(x) & set(y)) / len(set(x) | set(y))
            if a < b and side == other and share >= least:
                wanted[a, b] = share
    assert wanted and found == pytest.approx(wanted)


def test_a_group_is_compared_whole_without_joining_its_pairs(spark):
    # Rows 2n and 2n+1 share nine of their ten pieces, and no others share any: more rows and pieces than are compared at once.
    rows = [(f"{n:04d}", "all", [f"{n // 2}-{piece}" for piece in range(9)] + [f"only {n}"]) for n in range(1200)]
    found = similar_sets(spark.createDataFrame(rows, "name string, side string, pieces array<string>"), "name", "side", "pieces", 0.8)
    assert "array_intersect" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, found.collect())) == [(f"{n:04d}", f"{n + 1:04d}", 9 / 11) for n in range(0, 1200, 2)]


def test_scores_count_lower_values(spark):
    pick = random.Random(4)
    values = [None if pick.random() < 0.2 else pick.choice([-5, 0, 0, 0, pick.randint(-99, 99), 2**40]) for _ in range(203)]
    rows = spark.createDataFrame(list(enumerate(values)), "id int, x long")
    found = {row["id"]: row for row in with_scores(rows, {"standing": F.col("x"), "place": F.col("id")}, 7).collect()}
    as_number = [float("-inf") if x is None else x for x in values]
    for number, x in enumerate(as_number):
        assert found[number]["standing"] == 1 + 7 * sum(y < x for y in as_number) // len(values)
        assert found[number]["place"] == 1 + 7 * number // len(values)
    assert with_scores(rows.limit(0), {"standing": F.col("x")}).count() == 0
