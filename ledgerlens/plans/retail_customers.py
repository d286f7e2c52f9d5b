"""Retail jobs on whole transactions: cleaning, customer retention and subtotals of labelled snapshots.

Input: ``retail_transactions``.  A transaction that was sent again has the
same ``transaction_id`` and the same values; here such copies count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.text import strip_whitespace
from ledgerlens.operators.duplicates import one_per_key
from ledgerlens.operators.labels import in_year
from ledgerlens.operators.scores import with_scores
from ledgerlens.plans.retail import calendar_segments, gender_segments, item_segments, transactions
from ledgerlens.sources.publish import drop_snapshot, stage_table

# Accepted spellings (any ASCII case) of each label.
GENDERS = {"Male": "male|m", "Female": "female|f"}
CATEGORIES = {"Beauty": "beauty", "Clothing": "clothing", "Electronics": "electronics"}
REQUIRED_NUMBERS = ["age", "quantity", "price_per_unit", "total_amount"]

SEGMENTS = ["gender_seg", "item_seg", "month_seg", "day_seg"]


def _unified(text: str, spellings: dict[str, str]) -> Column:
    """The label that the stripped text spells; null for null and any other text."""
    stripped = strip_whitespace(text)
    labels = [F.when(stripped.rlike(rf"(?i)\A(?:{pattern})\z"), F.lit(label)) for label, pattern in spellings.items()]
    return F.coalesce(*labels)


def split_usable(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Usable transactions with unified labels, and the unusable ones as stored; each transaction once.

    A transaction is unusable without a known gender and product category or
    with a null age, quantity, price or amount. Copies have equal values, so
    they fall on the same side and are merged there.
    """
    gender, category = _unified("gender", GENDERS), _unified("product_category", CATEGORIES)
    usable = gender.isNotNull() & category.isNotNull()
    for name in REQUIRED_NUMBERS:
        usable = usable & F.col(name).isNotNull()
    clean = raw.where(usable).withColumns(
        {"customer_id": strip_whitespace("customer_id"), "gender": gender, "product_category": category}
    )
    return one_per_key(clean, ["transaction_id"]), one_per_key(raw.where(~usable), ["transaction_id"])


def clean(spark: SparkSession, data_dir: str, path: str | None = None, quarantine_path: str | None = None) -> DataFrame:
    """Write the clean transactions of all years and, beside them, a quarantine table of the unusable ones.

    Returns the clean table as stored. Paths must not exist yet; without them
    fresh folders under the shared folder are used.
    """
    usable, unusable = split_usable(transactions(spark, data_dir))
    stage_table(unusable, "retail_quarantine", quarantine_path)
    return stage_table(usable, "retail_clean", path)


def retention(raw: DataFrame) -> DataFrame:
    """Per month of first purchase and later month: how many customers came back and what they spent.

    Transactions are reduced to one row per customer and month before the
    first month is looked up, so a very busy customer is only a few rows. They
    are read and compared once, for the first months and the later ones alike.
    """
    sales = one_per_key(raw.select("transaction_id", "customer_id", "date", "total_amount"), ["transaction_id"])
    month = F.trunc("date", "month")
    active = sales.groupBy(strip_whitespace("customer_id").alias("customer"), month.alias("month")).agg(
        F.sum("total_amount").alias("spending")
    )
    cohort = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer")))
    months_after = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    # Sales without a customer id count as one more member of their cohort, who never comes back.
    cells = cohort.groupBy("cohort_month", months_after.alias("months_after")).agg(
        F.count("customer").alias("customers"),
        F.sum(F.when(F.col("customer").isNotNull(), F.col("spending"))).alias("TotalSpending"),
        F.count(F.lit(1)).alias("members"),
    )
    # Every member bought in the first month, so that month's cell has the size of the cohort.
    size = F.max(F.when(F.col("months_after") == 0, F.col("members"))).over(Window.partitionBy("cohort_month"))
    found = cells.withColumn("cohort_size", size).where(F.col("cohort_month").isNotNull() & (F.col("customers") > 0))
    return found.select(
        "cohort_month",
        "months_after",
        "cohort_size",
        "customers",
        (F.col("customers") / F.col("cohort_size") * 100).alias("RetentionPercentage"),
        "TotalSpending",
    )


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention of the customers of all years by the month of their first purchase."""
    return retention(transactions(spark, data_dir))


def customer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last purchase, number of purchases and spending of every customer of all years, each scored from 1 to 5 among all customers."""
    sales = one_per_key(transactions(spark, data_dir).select("transaction_id", "customer_id", "date", "total_amount"), ["transaction_id"])
    customers = sales.groupBy(strip_whitespace("customer_id").alias("customer_id")).agg(
        F.max("date").alias("LastPurchase"), F.count(F.lit(1)).alias("PurchaseFreq"), F.sum("total_amount").alias("TotalSpending")
    )
    scored = {"RecencyScore": F.unix_date("LastPurchase"), "FrequencyScore": F.col("PurchaseFreq"), "SpendingScore": F.col("TotalSpending")}
    return with_scores(stage_table(customers, "customer_totals"), scored)


def segment_subtotals(labelled: DataFrame) -> DataFrame:
    """Purchasing for every subset of the four segment labels, the grand total included.

    ``grouped_by`` names the labels a row is grouped by; means are whole
    numbers cut off toward zero. The rows are first reduced to one per
    combination of labels, and only those few are rolled up 16 ways.
    """
    cells = labelled.groupBy(*SEGMENTS).agg(
        F.count(F.lit(1)).alias("n"),
        *(f(c).alias(f"{name}_{c}") for c in ("quantity", "total_amount") for name, f in (("sum", F.sum), ("count", F.count))),
    )
    left_out = F.grouping_id()
    names = [F.when(left_out.bitwiseAND(8 >> i) == 0, F.lit(name)) for i, name in enumerate(SEGMENTS)]
    return cells.cube(*SEGMENTS).agg(
        F.concat_ws("+", *names).alias("grouped_by"),
        F.sum("n").alias("PurchaseFreq"),
        F.sum("sum_quantity").alias("TotalQuantity"),
        F.expr("sum(sum_quantity) div nullif(sum(count_quantity), 0)").alias("AvgQuantity"),
        F.expr("sum(sum_total_amount) div nullif(sum(count_total_amount), 0)").alias("AvgSpending"),
        F.sum("sum_total_amount").alias("TotalSpending"),
    ).select(
        "grouped_by", *SEGMENTS, "PurchaseFreq", "TotalQuantity", "AvgQuantity", "AvgSpending", "TotalSpending"
    )


def snapshot_report(spark: SparkSession, data_dir: str, year: int = 2023) -> DataFrame:
    """Store the three labelled snapshots anew, freeing those of an earlier call, and report all segment subtotals of one year from them."""
    for name in ("gender_segments", "item_segments", "calendar_segments"):
        drop_snapshot(spark, name)
    gender = in_year(gender_segments(spark, data_dir), "date", year)
    items = item_segments(spark, data_dir, year).select("transaction_id", "item_seg")
    days = calendar_segments(spark, data_dir, year).select("transaction_id", "month_seg", "day_seg")
    labelled = gender.select("transaction_id", "gender_seg", "quantity", "total_amount").dropDuplicates(["transaction_id"])
    for labels in (items, days):
        labelled = labelled.join(labels.dropDuplicates(["transaction_id"]), "transaction_id")
    return stage_table(segment_subtotals(labelled), "segment_subtotals")
