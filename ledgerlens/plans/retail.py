"""Retail sales job: segment labels, snapshots, rankings, audits and grouped reports.

Input: ``retail_transactions`` (one row per store transaction).  Reports
cover one calendar year (``year``, default 2023); labels and audits that say
so cover all years.  Repeated rows count once per copy everywhere.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.duplicates import find_duplicates, key_copies
from ledgerlens.operators.labels import in_year
from ledgerlens.operators.rankings import rank_totals
from ledgerlens.plans.retail_labels import with_labels
from ledgerlens.plans.retail_reports import REPORTS, report, report_batch
from ledgerlens.sources.publish import publish
from ledgerlens.sources.tables import TABLE_SCHEMAS, read_table, require_columns

TABLE = "retail_transactions"
RAW_COLUMNS = [f.name for f in TABLE_SCHEMAS[TABLE].fields]


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw transactions with their nine columns checked."""
    return read_table(spark, data_dir, TABLE).select(*RAW_COLUMNS)


def browse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction as stored, all years, ordered by date, then id, so that a busy date is sorted by many tasks."""
    return transactions(spark, data_dir).orderBy(F.col("date").asc_nulls_first(), F.col("transaction_id").asc_nulls_first())


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction that is not its customer's first on that date, numbered from 2 in transaction order.

    Groups are (customer_id, date), text compared exactly, over all years;
    ``identifier`` is the row's position in its group.
    """
    return find_duplicates(transactions(spark, data_dir), ["customer_id", "date"], ["transaction_id"])


def transaction_id_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids carried by more than one row, with the row count and whether the rows differ.

    Empty output means every transaction id identifies one transaction.
    """
    return key_copies(transactions(spark, data_dir), "transaction_id")


def gender_segments(spark: SparkSession, data_dir: str, snapshot_name: str = "gender_segments") -> DataFrame:
    """All transactions of all years labelled with ``gender_seg``, stored as a named snapshot."""
    return publish(with_labels(transactions(spark, data_dir), ["gender_seg"]), snapshot_name, snapshot=True)


def item_segments(
    spark: SparkSession, data_dir: str, year: int = 2023, snapshot_name: str = "item_segments"
) -> DataFrame:
    """One year's transactions labelled single- or multiple-item basket, stored as a named snapshot."""
    df = with_labels(in_year(transactions(spark, data_dir), "date", year), ["item_seg"])
    return publish(df, snapshot_name, snapshot=True)


def calendar_segments(
    spark: SparkSession, data_dir: str, year: int = 2023, snapshot_name: str = "calendar_segments"
) -> DataFrame:
    """One year's transactions labelled by part of month and weekday or weekend, stored as a named snapshot."""
    df = with_labels(in_year(transactions(spark, data_dir), "date", year), ["month_seg", "day_seg"])
    return publish(df, snapshot_name, snapshot=True)


def enrich(raw: DataFrame, year: int = 2023) -> DataFrame:
    """One year's transactions with all four segment labels, one output row per input row."""
    require_columns(raw, TABLE_SCHEMAS[TABLE], TABLE)
    df = in_year(raw.select(*RAW_COLUMNS), "date", year)
    return with_labels(df, ["gender_seg", "month_seg", "day_seg", "item_seg"])


def enriched_view(
    spark: SparkSession, data_dir: str, year: int = 2023, view_name: str = "retail_enriched"
) -> DataFrame:
    """Whole retail job: check the raw table, keep one year, add all labels and publish it as a view.

    Before the view exists, the transaction ids on more than one row are stored as
    the snapshot ``<view_name>_repeated_ids``, so readers can see what the check found.
    """
    publish(transaction_id_check(spark, data_dir), f"{view_name}_repeated_ids", snapshot=True)
    return publish(enrich(read_table(spark, data_dir, TABLE), year), view_name)


def _year_rows(spark: SparkSession, data_dir: str, year: int, columns: list[str]) -> DataFrame:
    return in_year(read_table(spark, data_dir, TABLE, ["date", *columns]).select("date", *columns), "date", year)


def top_customers(spark: SparkSession, data_dir: str, year: int = 2023, k: int = 5) -> DataFrame:
    """The ``k`` customers with the highest total spend in ``year``; ties go to the smaller customer id."""
    df = _year_rows(spark, data_dir, year, ["customer_id", "total_amount"])
    return rank_totals(df, "customer_id", "total_amount", k=k, total_name="TotalSpend")


def bottom_customers(spark: SparkSession, data_dir: str, year: int = 2023, k: int = 5) -> DataFrame:
    """The ``k`` customers with the lowest total spend in ``year``; a null total counts lowest."""
    df = _year_rows(spark, data_dir, year, ["customer_id", "total_amount"])
    return rank_totals(df, "customer_id", "total_amount", k=k, ascending=True, total_name="TotalSpend")


def _category_ranking(spark, data_dir, year, category, k, ascending) -> DataFrame:
    df = _year_rows(spark, data_dir, year, ["customer_id", "product_category", "total_amount"])
    df = df.where(F.col("product_category") == category)
    top = rank_totals(df, "customer_id", "total_amount", k=k, ascending=ascending, total_name="TotalSpend")
    return top.select("customer_id", F.lit(category).alias("product_category"), "TotalSpend")


def top_customers_category(
    spark: SparkSession, data_dir: str, year: int = 2023, category: str = "Beauty", k: int = 5
) -> DataFrame:
    """The ``k`` biggest spenders on one product category (exact text) in ``year``."""
    return _category_ranking(spark, data_dir, year, category, k, ascending=False)


def bottom_customers_category(
    spark: SparkSession, data_dir: str, year: int = 2023, category: str = "Beauty", k: int = 5
) -> DataFrame:
    """The ``k`` smallest spenders on one product category (exact text) in ``year``."""
    return _category_ranking(spark, data_dir, year, category, k, ascending=True)


def _all_category_ranking(spark, data_dir, year, k, ascending) -> DataFrame:
    df = _year_rows(spark, data_dir, year, ["customer_id", "product_category", "total_amount"])
    ranked = rank_totals(
        df,
        "customer_id",
        "total_amount",
        k=k,
        ascending=ascending,
        within=["product_category"],
        total_name="TotalSpend",
        rank_name="rank",
    )
    return ranked.select("product_category", "rank", "customer_id", "TotalSpend").orderBy(
        F.col("product_category").asc_nulls_first(), "rank"
    )


def top_customers_all_categories(spark: SparkSession, data_dir: str, year: int = 2023, k: int = 5) -> DataFrame:
    """For every product category (null being one), its ``k`` biggest spenders in ``year`` with their rank."""
    return _all_category_ranking(spark, data_dir, year, k, ascending=False)


def bottom_customers_all_categories(spark: SparkSession, data_dir: str, year: int = 2023, k: int = 5) -> DataFrame:
    """For every product category (null being one), its ``k`` smallest spenders in ``year`` with their rank."""
    return _all_category_ranking(spark, data_dir, year, k, ascending=True)


def _report_query(name: str) -> Callable[..., DataFrame]:
    spec = REPORTS[name]

    def run(spark: SparkSession, data_dir: str, year: int = 2023) -> DataFrame:
        return report(spark, data_dir, name, year)

    where = f", {spec.day_filter.lower()}s only" if spec.day_filter else ""
    run.__name__ = run.__qualname__ = name
    run.__doc__ = f"One year's purchasing per {', '.join(spec.keys)}{where} ({spec.measures} measures)."
    return run


by_gender = _report_query("by_gender")
by_age = _report_query("by_age")
by_segment = _report_query("by_segment")
segment_category = _report_query("segment_category")
segment_price = _report_query("segment_price")
segment_category_price = _report_query("segment_category_price")
by_basket = _report_query("by_basket")
segment_basket = _report_query("segment_basket")
category_basket = _report_query("category_basket")
category_basket_price = _report_query("category_basket_price")
by_month = _report_query("by_month")
by_quarter = _report_query("by_quarter")
by_monthpart = _report_query("by_monthpart")
month_monthpart = _report_query("month_monthpart")
by_daytype = _report_query("by_daytype")
weekday_month = _report_query("weekday_month")
weekend_month = _report_query("weekend_month")
month_gender = _report_query("month_gender")
month_segment = _report_query("month_segment")
quarter_gender = _report_query("quarter_gender")
quarter_segment = _report_query("quarter_segment")
monthpart_gender = _report_query("monthpart_gender")
monthpart_segment = _report_query("monthpart_segment")
daytype_gender = _report_query("daytype_gender")
weekday_month_gender = _report_query("weekday_month_gender")
weekend_month_gender = _report_query("weekend_month_gender")
daytype_segment = _report_query("daytype_segment")
weekday_month_segment = _report_query("weekday_month_segment")
weekend_month_segment = _report_query("weekend_month_segment")
by_category = _report_query("by_category")
month_category = _report_query("month_category")
month_category_price = _report_query("month_category_price")
quarter_category = _report_query("quarter_category")
quarter_category_price = _report_query("quarter_category_price")
monthpart_category = _report_query("monthpart_category")
monthpart_category_price = _report_query("monthpart_category_price")
daytype_category = _report_query("daytype_category")
daytype_category_price = _report_query("daytype_category_price")
weekday_month_category = _report_query("weekday_month_category")
weekday_month_category_price = _report_query("weekday_month_category_price")
weekend_month_category = _report_query("weekend_month_category")
weekend_month_category_price = _report_query("weekend_month_category_price")

__all__ = [
    "bottom_customers",
    "bottom_customers_all_categories",
    "bottom_customers_category",
    "browse",
    "calendar_segments",
    "duplicate_audit",
    "enrich",
    "enriched_view",
    "gender_segments",
    "item_segments",
    "report",
    "report_batch",
    "top_customers",
    "top_customers_all_categories",
    "top_customers_category",
    "transaction_id_check",
    *REPORTS,
]
