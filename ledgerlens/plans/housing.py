"""Property-record cleaning job.

Input: ``property_sales`` (one row per recorded sale, repeats included).  The
steps run in a fixed order, each seeing the previous one's output:

1. standardise sale dates (zero the time of day, add a date column);
2. fill missing property addresses from other sales of the same parcel;
3. split the property address into street and city;
4. split the owner address into street, city and state;
5. recode the sold-as-vacant flag ('Y'/'N' to 'Yes'/'No');
6. remove repeated records of the same sale, keeping the lowest record id;

and the whole job drops the raw columns and writes a new clean table.  The
input table is never modified: every step returns a new DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.text import after_first, before_first, part_from_right
from ledgerlens.operators.conform import drop_columns
from ledgerlens.operators.dates import standardize_date
from ledgerlens.operators.duplicates import deduplicate
from ledgerlens.operators.fill import fill_from_group
from ledgerlens.operators.labels import recode
from ledgerlens.operators.pairs import PAIRS_PER_TASK, pairs_within_keys
from ledgerlens.operators.split import split_column
from ledgerlens.sources.publish import publish
from ledgerlens.sources.tables import TABLE_SCHEMAS, read_table, require_columns

TABLE = "property_sales"
RAW_COLUMNS = [f.name for f in TABLE_SCHEMAS[TABLE].fields]
# Yes/no recoding of the sold-as-vacant flag; other spellings are left as entered.
VACANT_CODES = {"Y": "Yes", "N": "No"}
# Columns that identify one sale: records equal in all of them are repeats.
SALE_KEY = ["parcel_id", "property_address", "sale_date", "sale_price", "legal_reference"]
# Raw columns dropped by the whole job once their cleaned forms exist.
RAW_DROPPED = ["property_address", "sale_date", "owner_address", "tax_district"]
CLEAN_COLUMNS = [
    "unique_id",
    "parcel_id",
    "sale_price",
    "legal_reference",
    "sold_as_vacant",
    "sale_date_convert",
    "property_split_address",
    "property_split_city",
    "owner_split_address",
    "owner_split_city",
    "owner_split_state",
]


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw property sales with their nine columns checked."""
    return read_table(spark, data_dir, TABLE).select(*RAW_COLUMNS)


# --- steps over DataFrames --------------------------------------------------


def step_standardize_date(df: DataFrame) -> DataFrame:
    return standardize_date(df, "sale_date", "sale_date_convert")


def step_fill_address(df: DataFrame) -> DataFrame:
    return fill_from_group(df, "property_address", ["parcel_id"])


def step_split_property(df: DataFrame) -> DataFrame:
    return split_column(
        df, "property_address", ["property_split_address", "property_split_city"], anchor="first", delimiters=","
    )


def step_split_owner(df: DataFrame) -> DataFrame:
    return split_column(
        df,
        "owner_address",
        ["owner_split_address", "owner_split_city", "owner_split_state"],
        anchor="right",
        delimiters=".,",
        max_parts=4,
    )


def step_recode_vacant(df: DataFrame) -> DataFrame:
    return recode(df, "sold_as_vacant", VACANT_CODES)


def step_deduplicate(df: DataFrame) -> DataFrame:
    return deduplicate(df, SALE_KEY, ["unique_id"])


def clean_sales(raw: DataFrame) -> DataFrame:
    """All six steps in order, then the raw columns dropped; eleven columns in a fixed order."""
    require_columns(raw, TABLE_SCHEMAS[TABLE], TABLE)
    df = raw.select(*RAW_COLUMNS)
    for step in (
        step_standardize_date,
        step_fill_address,
        step_split_property,
        step_split_owner,
        step_recode_vacant,
        step_deduplicate,
    ):
        df = step(df)
    return drop_columns(df, RAW_DROPPED).select(*CLEAN_COLUMNS)


# --- queries ----------------------------------------------------------------


def browse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale record as stored, repeats included, ordered by parcel."""
    return sales(spark, data_dir).orderBy(F.col("parcel_id").asc_nulls_first(), F.col("unique_id"))


def date_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale timestamp beside its calendar date."""
    df = read_table(spark, data_dir, TABLE, ["unique_id", "sale_date"])
    return df.select("unique_id", "sale_date", F.to_date("sale_date").alias("sale_date_convert"))


def standardized_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale dates with the time of day zeroed (type kept) plus a date-typed ``sale_date_convert``."""
    return step_standardize_date(sales(spark, data_dir))


def address_candidates(spark: SparkSession, data_dir: str, pairs_per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """For each sale missing its property address, every other sale of the same parcel that could supply it.

    One row per ordered pair (a, b): same non-null parcel, different record,
    a without an address; b may lack one too.  ``filled_address`` is a's
    address if present, else b's.  The output has (rows lacking an address)
    x (rows - 1) pairs per parcel by definition.  It is an equi-join on the
    parcel with a residual filter (never a nested loop); a parcel with more
    than ``pairs_per_task`` pairs has its rows lacking an address spread over
    several tasks (see :func:`pairs_within_keys`).
    """
    df = read_table(spark, data_dir, TABLE, ["unique_id", "parcel_id", "property_address"]).select(
        "unique_id", "parcel_id", "property_address"
    )
    a = df.where(F.col("property_address").isNull() & F.col("parcel_id").isNotNull()).select(
        *[F.col(c).alias("a_" + c) for c in df.columns]
    )
    b = df.where(F.col("parcel_id").isNotNull()).select(*[F.col(c).alias("b_" + c) for c in df.columns])
    pairs = pairs_within_keys(
        a,
        b,
        "a_parcel_id",
        "b_parcel_id",
        left_spread="a_unique_id",
        condition=F.col("a_unique_id") != F.col("b_unique_id"),
        pairs_per_task=pairs_per_task,
    )
    return pairs.withColumn("filled_address", F.coalesce("a_property_address", "b_property_address"))


def filled_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates standardised, then missing property addresses filled from other sales of the same parcel."""
    return step_fill_address(step_standardize_date(sales(spark, data_dir)))


def property_split_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filled property address split at its first comma into street and city."""
    df = filled_addresses(spark, data_dir)
    return df.select(
        "unique_id",
        before_first("property_address", ",").alias("property_split_address"),
        after_first("property_address", ",").alias("property_split_city"),
    )


def split_property(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled addresses with their street and city stored as new columns."""
    return step_split_property(filled_addresses(spark, data_dir))


def owner_split_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owner addresses cut at periods and commas, parts 3, 2 and 1 from the right as street, city, state."""
    df = read_table(spark, data_dir, TABLE, ["unique_id", "owner_address"])
    return df.select(
        "unique_id",
        part_from_right("owner_address", 3, ".,", 4).alias("owner_split_address"),
        part_from_right("owner_address", 2, ".,", 4).alias("owner_split_city"),
        part_from_right("owner_address", 1, ".,", 4).alias("owner_split_state"),
    )


def split_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """After the property split, the owner address's street, city and state stored as new columns."""
    return step_split_owner(split_property(spark, data_dir))


def vacant_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sold-as-vacant flag beside its yes/no recoding."""
    df = read_table(spark, data_dir, TABLE, ["unique_id", "sold_as_vacant"]).select("unique_id", "sold_as_vacant")
    return recode(df, "sold_as_vacant", VACANT_CODES, target="sold_as_vacant_recoded")


def recode_vacant(spark: SparkSession, data_dir: str) -> DataFrame:
    """After both address splits, 'Y' and 'N' in the sold-as-vacant flag replaced by 'Yes' and 'No'."""
    return step_recode_vacant(split_owner(spark, data_dir))


def deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """After recoding, repeated records of one sale removed, the lowest record id kept."""
    return step_deduplicate(recode_vacant(spark, data_dir))


def clean(spark: SparkSession, data_dir: str, path: str | None = None, table_name: str = "property_sales_clean"):
    """Whole cleaning job: run every step, drop the raw columns and write the clean table.

    The table is written to ``path`` (which must not exist yet) or to a fresh
    folder under the shared folder, registered as ``table_name`` and returned
    as read back from storage.  The input is left unchanged.
    """
    return publish(clean_sales(read_table(spark, data_dir, TABLE)), table_name, snapshot=True, path=path)
