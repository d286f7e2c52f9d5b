"""Table operators on small hand-built rows: ties, nulls, repeated rows and repeated keys."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators import (
    conform,
    deduplicate,
    drop_columns,
    fill_from_group,
    find_duplicates,
    key_copies,
    one_per_key,
    rank_totals,
    recode,
    row_numbers,
    running_total,
    segment,
    split_column,
    standardize_date,
    summarize,
)
from ledgerlens.plans.retail_labels import gender_segment, item_segment


def rows(df, order=None):
    return [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]


def test_gender_segment_is_exact(spark):
    data = [("Male", 18), ("Male", 30), ("Male", 31), ("Male", 50), ("Male", 51), ("Female", 17), ("Female", 25),
            ("Female", 45), ("Female", 70), ("male", 25), ("Female ", 25), (None, 25), ("Male", None), ("F", 40)]
    df = spark.createDataFrame(data, "gender string, age int")
    got = [r[0] for r in df.select(gender_segment()).collect()]
    assert got == ["Young Men", "Young Men", "Adult Men", "Adult Men", "Old Men", None, "Young Woman",
                   "Adult Woman", "Old Woman", None, None, None, None, None]


def test_item_segment(spark):
    df = spark.createDataFrame([(1,), (2,), (7,), (0,), (-1,), (None,)], "quantity int")
    got = [r[0] for r in df.select(item_segment()).collect()]
    assert got == ["Single Item", "Multiple Item", "Multiple Item", None, None, None]


def test_segment_first_rule_wins(spark):
    df = spark.createDataFrame([(5,), (15,), (None,)], "x int")
    out = segment(df, "band", [(F.col("x") < 10, "low"), (F.col("x") < 20, "mid"), (F.col("x") < 100, "never")])
    assert [r.band for r in out.collect()] == ["low", "mid", None]


def test_summarize_counts_nulls_as_a_group(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), (None, 4), (None, 6), ("b", None)], "k string, v int")
    out = summarize(df, ["k"], [("n", "rows", None), ("total", "sum", "v"), ("mean", "avg", "v"),
                                ("trunc", "avg_trunc", "v"), ("present", "count", "v")])
    got = {r.k: (r.n, r.total, r.mean, r.trunc, r.present) for r in out.collect()}
    assert got == {"a": (2, 1, 1.0, 1, 1), None: (2, 10, 5.0, 5, 2), "b": (1, None, None, None, 0)}
    assert dict(out.dtypes)["total"] == "bigint"


def test_rank_totals_ties_and_nulls(spark):
    data = [("c3", 10), ("c1", 10), ("c2", 5), ("c4", None), ("c5", 10), ("c2", 5), ("c6", 1)]
    df = spark.createDataFrame(data, "who string, amount int")
    top = rank_totals(df, "who", "amount", k=3, total_name="t")
    # c2 appears twice, so four customers tie at 10; the smallest ids win.
    assert rows(top) == [("c1", 10), ("c2", 10), ("c3", 10)]
    bottom = rank_totals(df, "who", "amount", k=3, ascending=True, total_name="t")
    assert rows(bottom) == [("c4", None), ("c6", 1), ("c1", 10)]


def test_rank_totals_within_groups(spark):
    data = [("x", "a", 5), ("x", "b", 7), ("x", "c", 7), (None, "a", 1), (None, "d", None), ("y", "a", 3)]
    df = spark.createDataFrame(data, "g string, who string, amount int")
    out = rank_totals(df, "who", "amount", k=2, within=["g"], total_name="t", rank_name="rank")
    got = rows(out.select("g", "rank", "who", "t"), [F.col("g").asc_nulls_first(), "rank"])
    assert got == [(None, 1, "a", 1), (None, 2, "d", None), ("x", 1, "b", 7), ("x", 2, "c", 7), ("y", 1, "a", 3)]


def test_find_duplicates_numbers_the_rest(spark):
    data = [(3, "c1", "d1"), (1, "c1", "d1"), (2, "c1", "d1"), (4, "c2", "d1"), (5, None, "d1"), (6, None, "d1"),
            (2, "c1", "d1")]
    df = spark.createDataFrame(data, "id long, cust string, day string")
    out = find_duplicates(df, ["cust", "day"], ["id"])
    got = sorted(rows(out.select("id", "cust", "identifier")), key=lambda r: (str(r[1]), r[2]))
    assert got == [(6, None, 2), (2, "c1", 2), (2, "c1", 3), (3, "c1", 4)]
    assert out.count() + df.select("cust", "day").distinct().count() == df.count()


def test_deduplicate_keeps_lowest_and_is_idempotent(spark):
    data = [(5, "p", None, 1.0), (2, "p", None, 1.0), (9, "p", "A", 1.0), (7, None, None, 2.0), (8, None, None, 2.0)]
    df = spark.createDataFrame(data, "id long, parcel string, addr string, price double")
    once = deduplicate(df, ["parcel", "addr", "price"], ["id"])
    assert sorted(r.id for r in once.collect()) == [2, 7, 9]
    twice = deduplicate(once, ["parcel", "addr", "price"], ["id"])
    assert sorted(rows(twice)) == sorted(rows(once))


def test_fill_from_group(spark):
    data = [(1, "p1", None), (2, "p1", "B ST"), (3, "p1", "A ST"), (4, "p2", None), (5, None, None),
            (6, "p3", None), (7, "p3", None), (8, "p4", "Z ST")]
    df = spark.createDataFrame(data, "id long, parcel string, addr string")
    out = fill_from_group(df, "addr", ["parcel"])
    got = dict(rows(out.select("id", "addr")))
    assert got == {1: "A ST", 2: "B ST", 3: "A ST", 4: None, 5: None, 6: None, 7: None, 8: "Z ST"}
    assert out.count() == df.count()
    again = fill_from_group(out, "addr", ["parcel"])
    assert sorted(rows(again)) == sorted(rows(out))


def test_running_total_range_semantics(spark):
    d = [dt.date(2021, 1, i) for i in range(1, 6)]
    data = [("L", d[0], None), ("L", d[1], 5), ("L", d[1], 2), ("L", d[2], None), ("L", d[3], 1), ("M", d[0], 4),
            ("M", d[4], None)]
    df = spark.createDataFrame(data, "loc string, day date, v int")
    out = running_total(df, "cum", "v", ["loc"], "day")
    got = sorted(rows(out), key=lambda r: (r[0], r[1], str(r[2])))
    assert got == [
        ("L", d[0], None, None),
        ("L", d[1], 2, 7),
        ("L", d[1], 5, 7),
        ("L", d[2], None, 7),
        ("L", d[3], 1, 8),
        ("M", d[0], 4, 4),
        ("M", d[4], None, 4),
    ]


def test_key_copies(spark):
    data = [(1, "a", None), (1, "a", None), (2, "b", 1), (2, "b", 2), (3, "c", 1), (None, "x", 1), (None, "x", 1),
            (4, None, 1), (4, "d", 1)]
    df = spark.createDataFrame(data, "id long, s string, n int")
    got = {r.id: (r.copies, r.differing) for r in key_copies(df, "id").collect()}
    assert got == {1: (2, False), 2: (2, True), None: (2, False), 4: (2, True)}


def test_conform_by_position_and_strict_text(spark):
    df = spark.createDataFrame([("x", "12", 2.5), ("y", "", 3.5), ("z", None, None)], "a string, b string, c double")
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("count", T.LongType()),
                           T.StructField("amount", T.DecimalType(18, 0))])
    out = conform(df, schema, by_position=True)
    assert out.dtypes == [("name", "string"), ("count", "bigint"), ("amount", "decimal(18,0)")]
    assert [(r["name"], r["count"], None if r["amount"] is None else int(r["amount"])) for r in out.collect()] == [
        ("x", 12, 3), ("y", 0, 4), ("z", None, None)]
    bad = spark.createDataFrame([("x", "1e3", 1.0)], "a string, b string, c double")
    with pytest.raises(PySparkException):
        conform(bad, schema, by_position=True).collect()
    with pytest.raises(ValueError):
        conform(df.select("a"), schema, by_position=True)


def test_standardize_date_keeps_type(spark):
    df = spark.createDataFrame([(dt.datetime(2015, 3, 4, 9, 30),), (None,)], "s timestamp_ntz")
    out = standardize_date(df, "s", "d")
    assert out.dtypes == [("s", "timestamp_ntz"), ("d", "date")]
    assert rows(out) == [(dt.datetime(2015, 3, 4), dt.date(2015, 3, 4)), (None, None)]


def test_split_column_and_recode(spark):
    df = spark.createDataFrame([("1 A ST, TOWN", "Y"), ("NOCOMMA", " No"), (None, None)], "a string, f string")
    out = split_column(df, "a", ["street", "city"], anchor="first", trim=True)
    assert [(r.street, r.city) for r in out.collect()] == [("1 A ST", "TOWN"), (None, "NOCOMMA"), (None, None)]
    coded = recode(df, "f", {"Y": "Yes", "N": "No"})
    assert [r.f for r in coded.collect()] == ["Yes", " No", None]
    assert [r.f for r in recode(coded, "f", {"Y": "Yes", "N": "No"}).collect()] == ["Yes", " No", None]


def test_drop_columns_rejects_unknown(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert drop_columns(df, ["a"]).columns == ["b"]
    with pytest.raises(ValueError):
        drop_columns(df, ["zzz"])


def test_row_numbers_split_hot_groups(spark):
    # one group that spans several slices, some small groups, a null-key group and repeated order values
    data = [("hot", "d1", i // 3) for i in range(600)] + [("c", "d1", 5), ("c", "d1", 2), (None, None, 1),
                                                          (None, None, 1), ("hot", "d2", 9)]
    df = spark.createDataFrame(data, "cust string, day string, tid long").repartition(7)
    out = row_numbers(df, ["cust", "day"], ["tid"], "n", slice_width=50)
    plain = row_numbers(df, ["cust", "day"], ["tid"], "n", slice_width=10**9)
    for result in (out, plain):
        got = {}
        for r in result.collect():
            got.setdefault((r.cust, r.day), []).append((r.tid, r.n))
        assert len(result.collect()) == len(data)
        for members in got.values():
            members.sort(key=lambda m: m[1])
            assert [m[1] for m in members] == list(range(1, len(members) + 1))
            assert [m[0] for m in members] == sorted(m[0] for m in members)


def test_find_duplicates_with_hot_group(spark):
    data = [("walk-in", "d1", i) for i in range(300)] + [("x", "d1", 1)]
    df = spark.createDataFrame(data, "cust string, day string, tid long")
    out = find_duplicates(df, ["cust", "day"], ["tid"], slice_width=20)
    assert sorted((r.tid, r.identifier) for r in out.collect()) == [(i, i + 1) for i in range(1, 300)]


def test_pairs_within_keys_splits_hot_key(spark):
    from collections import Counter

    from ledgerlens.operators import pairs_within_keys

    # one parcel with many rows, a small one, a parcel without partners, a null parcel and a repeated record id
    rows = [(i, "hot", None if i % 3 else f"{i} main st") for i in range(120)]
    rows += [(500, "p2", None), (501, "p2", "1 elm st"), (502, "p3", None), (503, None, None), (504, None, None)]
    rows += [(7, "hot", None)]
    df = spark.createDataFrame(rows, "uid long, parcel string, addr string").repartition(5)
    a = df.where(F.col("addr").isNull()).select(*[F.col(c).alias("a_" + c) for c in df.columns])
    b = df.select(*[F.col(c).alias("b_" + c) for c in df.columns])
    cond = F.col("a_uid") != F.col("b_uid")
    split = pairs_within_keys(a, b, "a_parcel", "b_parcel", "a_uid", cond, pairs_per_task=500)
    plain = pairs_within_keys(a, b, "a_parcel", "b_parcel", "a_uid", cond, pairs_per_task=10**12)

    expected = Counter(
        (x[0], y[0])
        for x in rows
        for y in rows
        if x[2] is None and x[1] is not None and x[1] == y[1] and x[0] != y[0]
    )
    for result in (split, plain):
        assert result.columns == a.columns + b.columns
        assert Counter((r.a_uid, r.b_uid) for r in result.collect()) == expected
    assert "Expand" in split._jdf.queryExecution().executedPlan().toString() or "Generate" in (
        split._jdf.queryExecution().executedPlan().toString()
    )


def test_numbers_of_a_large_group_equal_a_plain_window(spark):
    rows = spark.range(400_000).select(
        F.lit("walk-in").alias("cust"), ((F.col("id") * 7919) % 400_009).alias("tid")
    )
    plain = F.row_number().over(Window.partitionBy("cust").orderBy("tid"))
    out = row_numbers(rows, ["cust"], ["tid"], "n", slice_width=30_000).withColumn("plain", plain)
    assert out.count() == 400_000
    assert out.where("n <> plain").isEmpty()


def test_one_per_key_compares_larger_tables_in_more_parts(spark, tmp_path):
    rows = [(1, "a"), (1, "a"), (None, "b"), (None, "b"), (2, None)]
    spark.createDataFrame(rows * 4, "id long, text string").repartition(12).write.parquet(f"{tmp_path}/rows")
    one_file = spark.createDataFrame(rows, "id long, text string").coalesce(1)
    stored = spark.read.parquet(f"{tmp_path}/rows")
    assert one_per_key(stored, ["id"]).rdd.getNumPartitions() > one_per_key(one_file, ["id"]).rdd.getNumPartitions()
    for df in (stored, one_file):
        assert sorted(map(tuple, one_per_key(df, ["id"]).collect()), key=str) == sorted(set(rows), key=str)
