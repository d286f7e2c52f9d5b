"""Daily sales per product category, kept current while transactions keep arriving.

A batch stores the transactions that no earlier batch had, so one that is sent again
counts once, however late it comes, and adds them to the sums per day and category.
Earlier transactions are compared from storage, not from memory, so their number is
bounded by neither. The result is as long as the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.sources.tables import TABLE_SCHEMAS
from ledgerlens.streaming.latest import file_stream, latest_result, start_batches, store_batch, stored_before

_COLUMNS = ["transaction_id", "date", "product_category", "quantity", "total_amount"]
_NO_ID = -(1 << 63)


def daily_sales(transactions: DataFrame) -> DataFrame:
    """Transactions, quantity and sales per day and category (text as stored, null is one), each transaction once."""
    return _sums(transactions.select(*_COLUMNS).dropDuplicates(["transaction_id"]))


def _sums(once: DataFrame) -> DataFrame:
    return once.groupBy("date", "product_category").agg(
        F.count(F.lit(1)).alias("NumbTransc"), F.sum("quantity").alias("TotalQuantity"), F.sum("total_amount").alias("TotalSales")
    )


def _take_in(arrived: DataFrame, state_dir: str, batch: int) -> None:
    """Store the new ones of the transactions that have arrived, then all sums with them."""
    # The key of a missing id is a number too, so that one shuffle by it serves both steps.
    arrived = arrived.select(F.coalesce("transaction_id", F.lit(_NO_ID)).alias("transaction"), *_COLUMNS[1:])
    known = stored_before(arrived.select("transaction"), state_dir, batch, "transactions")
    # Stored ids take little space but much memory, so they are never broadcast.
    new = arrived.repartition("transaction").dropDuplicates(["transaction"]).join(known.hint("merge"), "transaction", "left_anti")
    added = _sums(store_batch(new, state_dir, batch, "transactions"))
    sums = added.union(stored_before(added, state_dir, batch, newest=True)).groupBy("date", "product_category")
    store_batch(sums.agg(*(F.sum(name).alias(name) for name in added.columns[2:])), state_dir, batch)


def start_daily_sales(
    spark: SparkSession, input_dir: str, state_dir: str, max_files_per_trigger: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Take in the transaction files that have arrived in ``input_dir`` since the last start, or go on watching it.

    ``state_dir`` holds checkpoint and results. It must be on shared storage and be
    the same after a restart, which neither loses nor repeats a file.
    """
    stream = file_stream(spark, TABLE_SCHEMAS["retail_transactions"], input_dir, max_files_per_trigger)
    return start_batches(stream, state_dir, lambda arrived, batch: _take_in(arrived, state_dir, batch), available_now=available_now)


def current_daily_sales(spark: SparkSession, state_dir: str) -> DataFrame:
    """Daily sales of all transactions taken in so far."""
    return latest_result(spark, state_dir)
