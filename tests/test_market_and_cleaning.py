"""Small made-up tables with known results for retail cleaning and the price index."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from ledgerlens.plans import retail
from ledgerlens.plans.housing_market import repeat_sales_index
from ledgerlens.plans.retail import RAW_COLUMNS
from ledgerlens.plans.retail_customers import split_usable
from ledgerlens.sources.publish import publish
from ledgerlens.sources.tables import TABLE_SCHEMAS

SALES_SCHEMA = "parcel_id string, unique_id bigint, sale_date_convert date, sale_price double"


def test_cleaning_unifies_labels_and_sets_unusable_rows_aside(spark):
    day = dt.date(2023, 5, 1)
    rows = [
        (1, day, " C1 ", " m", 30, "BEAUTY ", 1, 5, 5),
        (1, day, " C1 ", " m", 30, "BEAUTY ", 1, 5, 5),
        (2, day, "C2", "Female", 17, "clothing", -1, 5, -5),
        (3, day, "C3", "unknown", 40, "Beauty", 1, 5, 5),
        (4, day, "C4", "F", None, "Beauty", 1, 5, 5),
        (5, day, "C5", None, 40, "Beauty", 1, 5, 5),
    ]
    raw = spark.createDataFrame(rows, TABLE_SCHEMAS["retail_transactions"])
    usable, unusable = split_usable(raw)
    assert usable.columns == RAW_COLUMNS
    assert sorted(usable.collect()) == [
        (1, day, "C1", "Male", 30, "Beauty", 1, 5, 5),
        (2, day, "C2", "Female", 17, "Clothing", -1, 5, -5),
    ]
    assert {tuple(r) for r in unusable.collect()} == set(rows[3:])
    again, nothing = split_usable(usable)
    assert sorted(again.collect()) == sorted(usable.collect()) and nothing.isEmpty()


def test_price_index_is_the_least_squares_fit_over_neighbouring_sales(spark):
    random = np.random.default_rng(5)
    sales = [
        (f"P{random.integers(60)}", i, dt.date(int(random.integers(2010, 2016)), int(random.integers(1, 13)), 1), float(random.integers(500, 90000)))
        for i in range(400)
    ]
    sales += [("lonely", 900, dt.date(2020, 1, 1), 5000.0), ("P1", 901, dt.date(2012, 1, 1), float("nan")), ("P1", 902, dt.date(2012, 1, 1), None)]
    found = {r.year: r for r in repeat_sales_index(spark.createDataFrame(sales, SALES_SCHEMA)).collect()}

    priced = sorted((s for s in sales if s[3] and s[3] >= 1000), key=lambda s: (s[0], s[2], s[1]))
    pairs = [(a, b) for a, b in zip(priced, priced[1:]) if a[0] == b[0] and a[2].year != b[2].year]
    years = list(range(2010, 2016))
    design = np.array([[(b[2].year == y) - (a[2].year == y) for y in years[1:]] for a, b in pairs])
    levels = np.linalg.lstsq(design, np.array([np.log(b[3] / a[3]) for a, b in pairs]), rcond=None)[0]
    for year, level in zip(years, [0, *levels]):
        assert found[year].price_index == pytest.approx(100 * np.exp(level))
        assert found[year].sales == sum(s[2].year == year for s in priced)
        assert found[year].pairs == sum(year in (a[2].year, b[2].year) for a, b in pairs)
    assert found[2020].price_index is None and found[2020].pairs == 0


def test_price_index_of_no_sales_is_empty(spark):
    assert repeat_sales_index(spark.createDataFrame([], SALES_SCHEMA)).isEmpty()


def test_repeated_ids_are_reported_before_the_enriched_view_is_published(spark, sf0001, monkeypatch):
    published = []

    def record(df, name, **options):
        published.append(name)
        return publish(df, name, **options)

    monkeypatch.setattr(retail, "publish", record)
    retail.enriched_view(spark, sf0001, view_name="checked")
    assert published == ["checked_repeated_ids", "checked"]
    assert spark.table("checked_repeated_ids").count() == retail.transaction_id_check(spark, sf0001).count()
