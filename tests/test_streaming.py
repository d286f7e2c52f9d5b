"""The incremental jobs, fed small made-up batches with late rows and a restart in the middle."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import epidemic, housing
from ledgerlens.sources.tables import TABLE_SCHEMAS
from ledgerlens.streaming import (
    current_clean_sales,
    current_daily_sales,
    current_vaccination_progress,
    daily_sales,
    start_daily_sales,
    start_housing_merge,
    start_vaccination_progress,
)
from ledgerlens.streaming.daily_sales import _take_in
from tests.compare import norm_rows


def day(n: int) -> dt.datetime:
    return dt.datetime(2021, 1, 1) + dt.timedelta(days=n)


def deaths_row(loc, n, continent="Asia", pop=1000.0):
    return ("ISO", continent, loc, day(n), pop, None, None, None, None)


def vacc_row(loc, n, doses):
    return ("ISO", "Asia", loc, day(n), doses)


def test_vaccination_stream_matches_batch_after_late_rows_and_restart(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    d_dir, v_dir, state = f"{root}/deaths", f"{root}/vacc", f"{root}/state"
    d_schema, v_schema = TABLE_SCHEMAS["covid_deaths"], TABLE_SCHEMAS["covid_vaccinations"]
    batches = [
        ([deaths_row("A", 0), deaths_row("A", 1), deaths_row("W", 1, continent=None)],
         [vacc_row("A", 0, "10"), vacc_row("A", 1, None), vacc_row("W", 1, "99")]),
        ([deaths_row("A", 3), deaths_row("B", 0)], [vacc_row("A", 3, "5"), vacc_row("B", 0, "")]),
        # late rows: a missing vaccination day for A and a repeated row
        ([deaths_row("A", 2)], [vacc_row("A", 2, "7"), vacc_row("A", 2, "7"), vacc_row("B", 1, "3")]),
        ([deaths_row("B", 1)], []),
    ]
    all_d, all_v = [], []
    for i, (d_rows, v_rows) in enumerate(batches):
        spark.createDataFrame(d_rows, d_schema).coalesce(1).write.mode("append").parquet(d_dir)
        spark.createDataFrame(v_rows, v_schema).coalesce(1).write.mode("append").parquet(v_dir)
        all_d += d_rows
        all_v += v_rows
        if i in (1, 3):  # stop after two batches, restart from the same checkpoint
            start_vaccination_progress(
                spark, d_dir, v_dir, state, max_files_per_trigger=1
            ).awaitTermination()
    expected = epidemic.progress_from(
        spark.createDataFrame(all_d, d_schema), spark.createDataFrame(all_v, v_schema)
    )
    got = current_vaccination_progress(spark, state)
    assert got.columns == expected.columns
    assert norm_rows(got.collect()) == norm_rows(expected.collect())
    totals = {(r.location, r.date.day): r.RollingCountVac for r in got.collect()}
    assert totals[("A", 4)] == 29  # 10 + 7 + 7 (late, repeated) + 5 on the last day
    assert totals[("B", 2)] == 3


def sale(uid, parcel, addr, n, price=100.0, ref="R1", vacant="N", owner="1 A ST, TOWN, ST"):
    return (uid, parcel, addr, day(n), price, ref, vacant, owner, "DISTRICT")


def test_housing_merge_matches_batch_clean(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s_dir, state = f"{root}/sales", f"{root}/state"
    schema = TABLE_SCHEMAS["property_sales"]
    batches = [
        [sale(1, "P1", None, 0), sale(2, "P2", "5 B RD, CITY", 1, ref="R2")],
        [sale(3, "P1", "9 Z ST, CITY", 2, ref="R3")],  # fills record 1's address
        [sale(4, "P2", "5 B RD, CITY", 1, ref="R2", vacant="Y")],  # repeat of record 2: dropped
        [sale(5, "P1", None, 0)],  # repeat of record 1 once filled: dropped
    ]
    seen = []
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(s_dir)
        seen += rows
        if i in (1, 3):
            start_housing_merge(
                spark, s_dir, state, max_files_per_trigger=1
            ).awaitTermination()
    expected = housing.clean_sales(spark.createDataFrame(seen, schema))
    got = current_clean_sales(spark, state)
    assert norm_rows(got.collect()) == norm_rows(expected.collect())
    assert sorted(r.unique_id for r in got.collect()) == [1, 2, 3]


@pytest.mark.parametrize("seed", [1, 2])
def test_daily_sales_count_each_transaction_once_in_any_order(spark, seed):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    columns = [f.name for f in TABLE_SCHEMAS["retail_transactions"].fields]
    rows = spark.range(300).selectExpr(
        "id", "id % 200 as transaction_id", "date_add(date'2023-01-01', int(id % 200 % 5)) as date", "'C' as customer_id", "'F' as gender", "30 as age",
        "if(id % 200 % 7 = 0, null, 'Beauty ') as product_category", "if(id % 200 % 5 = 1, null, 2) as quantity", "50 as price_per_unit", "int(id % 200) as total_amount",
    )
    # Copies of a transaction often arrive in different deliveries.
    delivered = rows.select(*columns, F.pmod(F.hash("id", F.lit(seed)), F.lit(4)).alias("part"))
    for part in range(4):
        delivered.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(f"{root}/in")
        if part in (1, 3):
            start_daily_sales(spark, f"{root}/in", f"{root}/state", max_files_per_trigger=1).awaitTermination()
    got = current_daily_sales(spark, f"{root}/state")
    assert norm_rows(got.collect()) == norm_rows(daily_sales(rows).collect())
    assert got.agg(F.sum("NumbTransc")).first()[0] == 200


def rows_in_state(query) -> int:
    return sum(operator["numRowsTotal"] for operator in query.lastProgress["stateOperators"])


def test_sale_records_are_not_held_in_memory(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for n in range(2):
        rows = [sale(3 * n + k, f"P{k}", "5 B RD, CITY", n) for k in range(3)]
        spark.createDataFrame(rows, TABLE_SCHEMAS["property_sales"]).coalesce(1).write.mode("append").parquet(f"{root}/in")
        query = start_housing_merge(spark, f"{root}/in", f"{root}/state")
        query.awaitTermination()
        assert (query.lastProgress["numInputRows"], rows_in_state(query)) == (3, 0)
    assert sorted(r.unique_id for r in current_clean_sales(spark, f"{root}/state").collect()) == list(range(6))


def test_transactions_are_not_held_in_memory(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [(n, dt.date(2023, 1, 1), "C", "F", 30, "Beauty", 1, 50, 50) for n in (1, 2, 2, None, None)]
    for _ in range(2):
        spark.createDataFrame(rows, TABLE_SCHEMAS["retail_transactions"]).coalesce(1).write.mode("append").parquet(f"{root}/in")
        query = start_daily_sales(spark, f"{root}/in", f"{root}/state")
        query.awaitTermination()
        assert (query.lastProgress["numInputRows"], rows_in_state(query)) == (5, 0)
    # Each id counts once although it arrived again; so does the missing id.
    assert current_daily_sales(spark, f"{root}/state").collect() == [(dt.date(2023, 1, 1), "Beauty", 3, 3, 150)]


def test_a_batch_that_is_tried_again_counts_once(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [(n, dt.date(2023, 1, 1), "C", "F", 30, "Beauty", 1, 50, 50) for n in range(3)]
    arrived = spark.createDataFrame(rows, TABLE_SCHEMAS["retail_transactions"])
    for batch in (0, 0, 1, 1):
        _take_in(arrived.where(f"transaction_id <= {batch + 1}"), root, batch)
    assert current_daily_sales(spark, root).collect() == [(dt.date(2023, 1, 1), "Beauty", 3, 3, 150)]
