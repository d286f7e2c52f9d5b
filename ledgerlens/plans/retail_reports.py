"""The grouped retail reports, declared as data.

Each report is one year of transactions, optionally narrowed to weekdays or
weekends, grouped by up to four dimensions, with one of five measure sets and
a presentation order.  :func:`report` runs one of them as a single scan,
partial aggregation, one small shuffle and a sort.  :func:`report_batch`
serves all of them from one scan: it first reduces the year to a compact
cube at the finest grain any report needs, then rolls that cube up along
every report's dimensions with grouping sets (one expand, one shuffle).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import WEEKDAY, WEEKEND, day_type, month_part, quarter_label
from ledgerlens.operators.labels import in_year
from ledgerlens.operators.summaries import summarize
from ledgerlens.plans.retail_labels import gender_segment, item_segment, with_labels
from ledgerlens.sources.tables import read_table

# Measure sets: (output name, kind, input column) in output order.
MEASURE_SETS: dict[str, list[tuple[str, str, str | None]]] = {
    "spending": [
        ("PurchaseFreq", "rows", None),
        ("TotalQuantity", "sum", "quantity"),
        ("AvgQuantity", "avg", "quantity"),
        ("AvgSpending", "avg", "total_amount"),
        ("TotalSpending", "sum", "total_amount"),
    ],
    "revenue": [
        ("TotalPurchase", "count", "product_category"),
        ("TotalQuantity", "sum", "quantity"),
        ("Revenue", "sum", "total_amount"),
    ],
    "sales_totals": [
        ("NumbofPurchase", "rows", None),
        ("Quantity", "sum", "quantity"),
        ("TotalSales", "sum", "total_amount"),
    ],
    "sales": [
        ("NumbTransc", "rows", None),
        ("TotalQuantity", "sum", "quantity"),
        ("AvgSales", "avg", "total_amount"),
        ("TotalSales", "sum", "total_amount"),
    ],
    "sales_means": [
        ("NumberofPurchase", "rows", None),
        ("TotalQuantity", "sum", "quantity"),
        ("AvgQuantity", "avg", "quantity"),
        ("AvgSales", "avg", "total_amount"),
        ("TotalSales", "sum", "total_amount"),
    ],
}


@dataclass(frozen=True)
class Report:
    """One grouped report: dimensions, measure set, day-type restriction and sort (column, descending)."""

    keys: tuple[str, ...]
    measures: str
    sort: tuple[tuple[str, bool], ...] = ()
    day_filter: str | None = None


ASC, DESC = False, True

REPORTS: dict[str, Report] = {
    "by_gender": Report(("gender",), "spending", (("PurchaseFreq", DESC),)),
    "by_age": Report(("age",), "spending", (("TotalSpending", DESC),)),
    "by_segment": Report(("gender_seg",), "spending", (("PurchaseFreq", DESC),)),
    "segment_category": Report(
        ("gender_seg", "product_category"), "revenue", (("gender_seg", ASC), ("TotalPurchase", DESC))
    ),
    "segment_price": Report(("gender_seg", "price_per_unit"), "sales_totals", (("gender_seg", ASC),)),
    "segment_category_price": Report(
        ("gender_seg", "product_category", "price_per_unit"), "sales_totals", (("gender_seg", ASC),)
    ),
    "by_basket": Report(("item_seg",), "spending", (("PurchaseFreq", DESC),)),
    "segment_basket": Report(("gender_seg", "item_seg"), "spending", (("gender_seg", ASC),)),
    "category_basket": Report(("product_category", "item_seg"), "spending", (("product_category", ASC),)),
    "category_basket_price": Report(
        ("product_category", "item_seg", "price_per_unit"), "sales_totals", (("product_category", ASC),)
    ),
    "by_month": Report(("month",), "sales", (("TotalSales", DESC),)),
    "by_quarter": Report(("quarter",), "sales", (("TotalSales", DESC),)),
    "by_monthpart": Report(("month_seg",), "sales", (("NumbTransc", DESC),)),
    "month_monthpart": Report(("month", "month_seg"), "sales", (("month", ASC),)),
    "by_daytype": Report(("day_seg",), "sales"),
    "weekday_month": Report(("day_seg", "month"), "sales", day_filter=WEEKDAY),
    "weekend_month": Report(("day_seg", "month"), "sales", day_filter=WEEKEND),
    "month_gender": Report(("month", "gender"), "spending", (("month", ASC),)),
    "month_segment": Report(("month", "gender_seg"), "sales_means", (("month", ASC),)),
    "quarter_gender": Report(("quarter", "gender"), "spending", (("quarter", ASC),)),
    "quarter_segment": Report(("quarter", "gender_seg"), "sales_means", (("quarter", ASC),)),
    "monthpart_gender": Report(("month_seg", "gender"), "spending", (("month_seg", ASC),)),
    "monthpart_segment": Report(("month_seg", "gender_seg"), "spending", (("month_seg", ASC),)),
    "daytype_gender": Report(("day_seg", "gender"), "spending", (("day_seg", ASC),)),
    "weekday_month_gender": Report(("month", "day_seg", "gender"), "spending", (("month", ASC),), WEEKDAY),
    "weekend_month_gender": Report(("month", "day_seg", "gender"), "spending", (("month", ASC),), WEEKEND),
    "daytype_segment": Report(("day_seg", "gender_seg"), "spending", (("gender_seg", ASC),)),
    "weekday_month_segment": Report(("month", "day_seg", "gender_seg"), "spending", (("day_seg", ASC),), WEEKDAY),
    "weekend_month_segment": Report(("month", "day_seg", "gender_seg"), "spending", (("day_seg", ASC),), WEEKEND),
    "by_category": Report(("product_category",), "sales_means", (("NumberofPurchase", DESC),)),
    "month_category": Report(("month", "product_category"), "sales_means", (("month", ASC),)),
    "month_category_price": Report(
        ("month", "product_category", "price_per_unit"), "sales_means", (("month", ASC),)
    ),
    "quarter_category": Report(("quarter", "product_category"), "sales_means", (("quarter", ASC),)),
    "quarter_category_price": Report(
        ("quarter", "product_category", "price_per_unit"), "sales_means", (("quarter", ASC),)
    ),
    "monthpart_category": Report(("month_seg", "product_category"), "spending", (("month_seg", ASC),)),
    "monthpart_category_price": Report(
        ("month_seg", "product_category", "price_per_unit"),
        "spending",
        (("month_seg", ASC), ("product_category", ASC), ("PurchaseFreq", DESC)),
    ),
    "daytype_category": Report(("day_seg", "product_category"), "spending", (("product_category", ASC),)),
    "daytype_category_price": Report(
        ("day_seg", "product_category", "price_per_unit"),
        "spending",
        (("day_seg", ASC), ("product_category", ASC), ("PurchaseFreq", DESC)),
    ),
    "weekday_month_category": Report(
        ("month", "day_seg", "product_category"), "spending", (("month", ASC), ("product_category", ASC)), WEEKDAY
    ),
    "weekday_month_category_price": Report(
        ("month", "day_seg", "product_category", "price_per_unit"),
        "spending",
        (("month", ASC), ("product_category", ASC), ("price_per_unit", ASC)),
        WEEKDAY,
    ),
    "weekend_month_category": Report(
        ("month", "day_seg", "product_category"), "spending", (("month", ASC), ("product_category", ASC)), WEEKEND
    ),
    "weekend_month_category_price": Report(
        ("month", "day_seg", "product_category", "price_per_unit"),
        "spending",
        (("month", ASC), ("product_category", ASC), ("price_per_unit", ASC)),
        WEEKEND,
    ),
}

# Columns of the raw table that the reports read.
_REPORT_INPUTS = ["date", "gender", "age", "product_category", "price_per_unit", "quantity", "total_amount"]


def sort_columns(spec: Report) -> list[Column]:
    """The report's stated order, then its remaining keys ascending so that the order is total."""
    cols = [F.col(c).desc_nulls_last() if desc else F.col(c).asc_nulls_first() for c, desc in spec.sort]
    named = {c for c, _ in spec.sort}
    return cols + [F.col(k).asc_nulls_first() for k in spec.keys if k not in named]


def summarize_report(transactions: DataFrame, name: str, year: int = 2023) -> DataFrame:
    """Report ``name`` over a transactions DataFrame (raw columns)."""
    spec = REPORTS[name]
    df = in_year(transactions, "date", year)
    df = with_labels(df, list(spec.keys) + (["day_seg"] if spec.day_filter else []))
    if spec.day_filter:
        df = df.where(F.col("day_seg") == spec.day_filter)
    return summarize(df, list(spec.keys), MEASURE_SETS[spec.measures]).orderBy(*sort_columns(spec))


def report(spark: SparkSession, data_dir: str, name: str, year: int = 2023) -> DataFrame:
    """Run grouped report ``name`` for ``year`` over the raw transactions table in ``data_dir``."""
    return summarize_report(read_table(spark, data_dir, "retail_transactions", _REPORT_INPUTS), name, year)


# ---------------------------------------------------------------------------
# All reports from one pass

DIMENSIONS = (
    "gender",
    "age",
    "gender_seg",
    "product_category",
    "price_per_unit",
    "item_seg",
    "month",
    "quarter",
    "month_seg",
    "day_seg",
)


def transaction_cube(transactions: DataFrame, year: int = 2023) -> DataFrame:
    """One year reduced to additive partial measures at the finest grain any report needs.

    The grain is (gender, age, product_category, price_per_unit, item_seg,
    month, month_seg, day_seg); quarter and gender_seg are functions of it.
    Its size is bounded by the product of those small domains, not by the
    number of transactions, so at any scale the roll-ups below work on a
    table that fits comfortably in a few tasks.
    """
    df = in_year(transactions.select(*_REPORT_INPUTS), "date", year).withColumns(
        {
            "item_seg": item_segment(),
            "month": F.month("date"),
            "month_seg": month_part("date"),
            "day_seg": day_type("date"),
        }
    )
    grain = ["gender", "age", "product_category", "price_per_unit", "item_seg", "month", "month_seg", "day_seg"]
    cube = df.groupBy(*grain).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count("product_category").alias("category_purchases"),
        F.sum("quantity").alias("quantity_sum"),
        F.count("quantity").alias("quantity_n"),
        F.sum("total_amount").alias("amount_sum"),
        F.count("total_amount").alias("amount_n"),
    )
    return cube.withColumns(
        {
            "gender_seg": gender_segment(),
            "quarter": F.when(
                F.col("month").isNotNull(), F.concat(F.lit("Q"), F.ceil(F.col("month") / 3).cast("string"))
            ),
        }
    )


def report_batch_from(transactions: DataFrame, year: int = 2023) -> DataFrame:
    """Every grouped report of ``year`` in one long table.

    One row per (report, group): ``report`` names the report, the ten
    dimension columns hold the group's keys (null where the report does not
    group by that dimension; a grouped null stays a genuine null key), and
    the standard measures follow.  :func:`report_from_batch` turns the rows of
    one report back into its usual shape.
    """
    cube = transaction_cube(transactions, year)
    sets: list[tuple[str, ...]] = []
    for spec in REPORTS.values():
        ks = tuple(d for d in DIMENSIONS if d in spec.keys)
        if ks not in sets:
            sets.append(ks)
    n = len(DIMENSIONS)

    def gid(ks: tuple[str, ...]) -> int:
        return sum(1 << (n - 1 - i) for i, d in enumerate(DIMENSIONS) if d not in ks)

    routes: dict[int, list[str]] = {}
    for name, spec in REPORTS.items():
        ks = tuple(d for d in DIMENSIONS if d in spec.keys)
        routes.setdefault(gid(ks), []).append(name)
    route_map = F.create_map(
        *[x for g, names in routes.items() for x in (F.lit(g), F.array(*[F.lit(s) for s in names]))]
    )
    rolled = cube.groupingSets(
        [[F.col(d) for d in ks] for ks in sets],
        *DIMENSIONS,
    ).agg(
        F.sum("purchases").alias("purchases"),
        F.sum("category_purchases").alias("category_purchases"),
        F.sum("quantity_sum").alias("total_quantity"),
        F.sum("quantity_n").alias("quantity_n"),
        F.sum("amount_sum").alias("total_amount"),
        F.sum("amount_n").alias("amount_n"),
        F.grouping_id().alias("gid"),
    )
    day_filters = {name: spec.day_filter for name, spec in REPORTS.items() if spec.day_filter}
    keep = reduce(
        lambda a, b: a & b,
        [(F.col("report") != name) | (F.col("day_seg") == value) for name, value in day_filters.items()],
    )
    out = rolled.withColumn("report", F.explode(route_map[F.col("gid")])).where(keep)
    return out.select(
        "report",
        *DIMENSIONS,
        "purchases",
        "category_purchases",
        "total_quantity",
        F.try_divide(F.col("total_quantity").cast("double"), F.col("quantity_n")).alias("avg_quantity"),
        "total_amount",
        F.try_divide(F.col("total_amount").cast("double"), F.col("amount_n")).alias("avg_amount"),
    )


# How each measure of the measure sets maps onto the batch's standard measures.
_BATCH_MEASURES = {
    ("rows", None): "purchases",
    ("count", "product_category"): "category_purchases",
    ("sum", "quantity"): "total_quantity",
    ("avg", "quantity"): "avg_quantity",
    ("sum", "total_amount"): "total_amount",
    ("avg", "total_amount"): "avg_amount",
}


def report_from_batch(batch: DataFrame, name: str) -> DataFrame:
    """The rows of report ``name`` from :func:`report_batch_from`, in that report's columns and order."""
    spec = REPORTS[name]
    cols = [F.col(k) for k in spec.keys] + [
        F.col(_BATCH_MEASURES[(kind, col)]).alias(alias) for alias, kind, col in MEASURE_SETS[spec.measures]
    ]
    casts = {"month": "int", "age": "int", "price_per_unit": "int"}
    out = batch.where(F.col("report") == name).select(*cols)
    out = out.withColumns({k: F.col(k).cast(casts[k]) for k in spec.keys if k in casts})
    return out.orderBy(*sort_columns(spec))


def report_batch(spark: SparkSession, data_dir: str, year: int = 2023) -> DataFrame:
    """All grouped reports of ``year`` from one scan of the transactions in ``data_dir``."""
    return report_batch_from(read_table(spark, data_dir, "retail_transactions", _REPORT_INPUTS), year)
