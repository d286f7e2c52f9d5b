"""The cleaned property table kept current as new batches of sale records arrive.

Every cleaning step works within one parcel, so a new batch only changes the parcels
it touches. A batch stores its records, cleans all those of the touched parcels with the
batch job's own code and stores them as the parcels' new rows: a new record may fill an
earlier missing address, or repeat an earlier sale, in which case the lowest record id
survives. Earlier records are read from storage, so memory does not bound their number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.plans.housing import RAW_COLUMNS, clean_sales
from ledgerlens.sources.tables import TABLE_SCHEMAS
from ledgerlens.streaming.latest import file_stream, latest_rows, start_batches, store_batch, stored_before


def _take_in(arrived: DataFrame, state_dir: str, batch: int) -> None:
    """Store the records that have arrived, then the clean rows of all parcels among them."""
    new = store_batch(arrived.select(*RAW_COLUMNS), state_dir, batch, "records")
    touched = new.select(F.col("parcel_id").alias("_touched")).distinct()
    # Stored ids take little space but much memory, so they are never broadcast.
    earlier = stored_before(new, state_dir, batch, "records").join(touched.hint("merge"), F.col("parcel_id").eqNullSafe(F.col("_touched")), "left_semi")
    records = new.union(earlier).persist()
    store_batch(clean_sales(records), state_dir, batch)
    records.unpersist()


def start_housing_merge(
    spark: SparkSession, sales_dir: str, state_dir: str, max_files_per_trigger: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Merge the sale records that have arrived in ``sales_dir`` since the last start, or go on watching it.

    ``state_dir`` holds checkpoint and results. It must be on shared storage and be
    the same after a restart, which neither loses nor repeats a file.
    """
    sales = file_stream(spark, TABLE_SCHEMAS["property_sales"], sales_dir, max_files_per_trigger)
    return start_batches(sales, state_dir, lambda arrived, batch: _take_in(arrived, state_dir, batch), available_now=available_now)


def current_clean_sales(spark: SparkSession, state_dir: str) -> DataFrame:
    """The cleaned table as of the last batch."""
    return latest_rows(spark, state_dir, ["parcel_id"])
