"""Operators on ordered data that is cut up between tasks, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import time

import duckdb
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.asof import last_before
from ledgerlens.operators.quantiles import exact_quantiles
from ledgerlens.plans import orders, retail_activity, retail_activity_sql
from ledgerlens.sources import drop_snapshot, publish
from tests.compare import assert_same_rows

NOON = dt.datetime(2024, 1, 1, 12)


@pytest.mark.parametrize("slice_width", [1, 3_000_000, 10**12])
def test_last_before_equals_a_search_whatever_the_slices(spark, slice_width):
    pick = random.Random(slice_width)

    def row(number):
        moment = None if pick.random() < 0.05 else NOON + dt.timedelta(seconds=pick.randint(-30, 30))
        return (number, pick.choice([1, 1, 1, 2, None]), moment)

    asked, earlier = [row(n) for n in range(150)], [row(n) for n in range(60)]
    fields = "number int, key int, moment timestamp_ntz"
    found = last_before(spark.createDataFrame(asked, fields), spark.createDataFrame(earlier * 2, fields), "key", "moment", ["moment", "number"], slice_width)
    assert found.count() == len(asked)
    for number, key, moment, last in found.collect():
        fits = [(m, n) for n, k, m in earlier if None not in (key, moment, k, m) and k == key and m < moment]
        assert (last and tuple(last)) == max(fits, default=None), number


def test_quantiles_of_any_numbers_equal_those_of_sorted_values(spark):
    pick = random.Random(2)
    values = {
        "wide": [pick.choice([-1, 1]) * 10 ** pick.uniform(-300, 300) for _ in range(301)], "one": [5.0], "same": [0.1] * 50,
        "close": [1 + n * 2**-52 for n in range(40)], None: [float(n % 7) for n in range(90)], "ends": [-1.7e308, 1.7e308, 0.0],
    }
    rows = [(name, value) for name, group in values.items() for value in [*group, None, float("nan"), float("inf")]] + [("none", None)]
    found = exact_quantiles(spark.createDataFrame(rows, "name string, x double").repartition(5), ["name"], "x", {"low": 0.0, "p30": 0.3, "mid": 0.5, "high": 1.0})
    got = {row["name"]: row for row in found.collect()}
    assert got["none"]["count"] == 0 and got["none"]["mid"] is None
    for name, group in values.items():
        group = sorted(group)
        assert got[name]["count"] == len(group)
        assert (got[name]["low"], got[name]["high"]) == (group[0], group[-1])
        for column, q in (("p30", 0.3), ("mid", 0.5)):
            place = q * (len(group) - 1)
            low, high = group[int(place)], group[min(int(place) + (place % 1 > 0), len(group) - 1)]
            assert got[name][column] == pytest.approx(low + (high - low) * (place % 1), rel=1e-12)


def test_ranges_of_dates_are_answered_from_the_summary(spark):
    pick = random.Random(3)
    days = [dt.date(2023, 1, 1) + dt.timedelta(days=3 * n) for n in range(9)]
    rows = [(pick.choice(["a", "a ", "\u2003b", "c", "C", "d"]), pick.choice(days)) for _ in range(40)]
    table = spark.createDataFrame(rows, "customer_id string, date date")
    con = duckdb.connect()
    con.execute("CREATE TABLE retail_transactions (customer_id VARCHAR, date DATE)")
    con.executemany("INSERT INTO retail_transactions VALUES (?, ?)", rows)
    bought = retail_activity.customer_days(table)
    assert_same_rows(retail_activity.reach_of_ranges(retail_activity.reach_summary(bought)), con, retail_activity_sql.CUSTOMERS_PER_RANGE)
    single = retail_activity.moving_customers(bought, 1)
    assert single.where("customers <> active_customers").isEmpty() and single.count() == (max(d for _, d in rows) - min(d for _, d in rows)).days + 1


def test_an_order_that_opens_as_another_closes_is_no_peak(spark):
    spans = [(NOON, NOON + dt.timedelta(hours=1)), (NOON + dt.timedelta(hours=1), NOON + dt.timedelta(days=70)), (NOON, None)]
    counts = orders.open_orders(spark.createDataFrame(spans, "opens timestamp_ntz, closes timestamp_ntz"))
    found = [tuple(row)[1:] for row in orders.monthly_peaks(counts).orderBy("month").collect()]
    assert found == [(3, 1, 2, NOON, 2), (0, 0, 2, dt.datetime(2024, 2, 1), 2), (0, 1, 2, dt.datetime(2024, 3, 1), 1)]


def test_a_dropped_snapshot_leaves_no_files(spark):
    stored = publish(spark.range(5), "numbers_to_drop", snapshot=True)
    assert stored.count() == 5
    file = spark._jvm.org.apache.hadoop.fs.Path(stored.inputFiles()[0])
    files = file.getFileSystem(spark._jsc.hadoopConfiguration())
    assert files.exists(file)
    drop_snapshot(spark, "numbers_to_drop")
    assert not files.exists(file) and not spark.catalog.tableExists("numbers_to_drop")
    drop_snapshot(spark, "numbers_to_drop")


def test_a_stored_snapshot_leaves_no_shuffle_files(spark):
    blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffles():
        return {file for file in blocks.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in file}

    before = shuffles()
    publish(spark.range(1000).repartition(4, "id"), "numbers_dealt_anew", snapshot=True)
    waiting = time.monotonic() + 10
    while shuffles() - before and time.monotonic() < waiting:
        time.sleep(0.1)
    assert not shuffles() - before


def test_a_snapshot_at_a_given_path_is_never_deleted(spark, tmp_path):
    publish(spark.range(5), "numbers_to_keep", path=str(tmp_path / "kept"))
    drop_snapshot(spark, "numbers_to_keep")
    assert spark.read.parquet(str(tmp_path / "kept")).agg(F.count("*")).first()[0] == 5
