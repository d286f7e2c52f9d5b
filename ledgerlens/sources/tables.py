"""Table locations, expected schemas and schema checks.

Every job reads its inputs through :func:`read_table`, which checks that the
columns the job relies on exist with a usable type before any work starts.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Expected input schemas of the four raw tables, in stored column order.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "retail_transactions": T.StructType(
        [
            T.StructField("transaction_id", T.LongType()),
            T.StructField("date", T.DateType()),
            T.StructField("customer_id", T.StringType()),
            T.StructField("gender", T.StringType()),
            T.StructField("age", T.IntegerType()),
            T.StructField("product_category", T.StringType()),
            T.StructField("quantity", T.IntegerType()),
            T.StructField("price_per_unit", T.IntegerType()),
            T.StructField("total_amount", T.IntegerType()),
        ]
    ),
    "covid_deaths": T.StructType(
        [
            T.StructField("iso_code", T.StringType()),
            T.StructField("continent", T.StringType()),
            T.StructField("location", T.StringType()),
            T.StructField("date", T.TimestampNTZType()),
            T.StructField("population", T.DoubleType()),
            T.StructField("total_cases", T.DoubleType()),
            T.StructField("new_cases", T.DoubleType()),
            T.StructField("total_deaths", T.StringType()),
            T.StructField("new_deaths", T.StringType()),
        ]
    ),
    "covid_vaccinations": T.StructType(
        [
            T.StructField("iso_code", T.StringType()),
            T.StructField("continent", T.StringType()),
            T.StructField("location", T.StringType()),
            T.StructField("date", T.TimestampNTZType()),
            T.StructField("new_vaccinations", T.StringType()),
        ]
    ),
    "property_sales": T.StructType(
        [
            T.StructField("unique_id", T.LongType()),
            T.StructField("parcel_id", T.StringType()),
            T.StructField("property_address", T.StringType()),
            T.StructField("sale_date", T.TimestampNTZType()),
            T.StructField("sale_price", T.DoubleType()),
            T.StructField("legal_reference", T.StringType()),
            T.StructField("sold_as_vacant", T.StringType()),
            T.StructField("owner_address", T.StringType()),
            T.StructField("tax_district", T.StringType()),
        ]
    ),
}

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType, T.FloatType, T.DoubleType)
_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_TEMPORAL = (T.DateType, T.TimestampType, T.TimestampNTZType)


def _usable(actual: T.DataType, wanted: T.DataType) -> bool:
    """True when a stored column of type ``actual`` can serve where ``wanted`` is expected."""
    if isinstance(wanted, _INTEGRAL):
        return isinstance(actual, _INTEGRAL) or (isinstance(actual, T.DecimalType) and actual.scale == 0)
    if isinstance(wanted, (T.DoubleType, T.FloatType, T.DecimalType)):
        return isinstance(actual, _NUMERIC)
    if isinstance(wanted, _TEMPORAL):
        return isinstance(actual, _TEMPORAL)
    return type(actual) is type(wanted)


def require_columns(df: DataFrame, schema: T.StructType | Mapping[str, T.DataType], table: str = "input") -> DataFrame:
    """Fail fast unless ``df`` has every column of ``schema`` with a usable type.

    Only the schema is inspected, so the check costs no Spark job.
    """
    wanted = schema if isinstance(schema, Mapping) else {f.name: f.dataType for f in schema.fields}
    have = {f.name.lower(): f.dataType for f in df.schema.fields}
    problems = []
    for name, dtype in wanted.items():
        actual = have.get(name.lower())
        if actual is None:
            problems.append(f"missing column {name!r}")
        elif not _usable(actual, dtype):
            problems.append(f"column {name!r} is {actual.simpleString()}, expected {dtype.simpleString()}")
    if problems:
        raise ValueError(f"{table}: " + "; ".join(problems))
    return df


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir`` (one Parquet file or folder per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    columns: Iterable[str] | None = None,
) -> DataFrame:
    """Read table ``name`` from ``data_dir`` and check its schema.

    When ``columns`` is given only those are checked; Catalyst prunes the scan
    to whatever the query finally uses either way.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        if columns is not None:
            keep = set(columns)
            schema = T.StructType([f for f in schema.fields if f.name in keep])
        require_columns(df, schema, name)
    return df
