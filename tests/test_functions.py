"""Column expressions on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ledgerlens.functions import (
    after_first,
    before_first,
    day_type,
    in_year_predicate,
    month_part,
    part_from_right,
    percent,
    quarter_label,
    whole_number,
)


def test_whole_number_lenient(spark):
    rows = [("12",), ("-3",), ("+4",), ("",), ("   ",), (None,), ("12.0",), ("abc",), ("3000000000",), ("9" * 25,)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(whole_number("t")).collect()]
    assert got == [12, -3, 4, 0, 0, None, None, None, 3000000000, None]


def test_whole_number_strict_fails_on_bad_text(spark):
    ok = spark.createDataFrame([("7",), ("",), (None,)], "t string")
    assert [r[0] for r in ok.select(whole_number("t", strict=True)).collect()] == [7, 0, None]
    bad = spark.createDataFrame([("7",), ("1,000",)], "t string")
    with pytest.raises(PySparkException, match="malformed counter text"):
        bad.select(whole_number("t", strict=True)).collect()


def test_counter_text_with_a_line_end_is_malformed(spark):
    df = spark.createDataFrame([("12\n",)], "t string")
    assert df.select(whole_number("t")).first()[0] is None
    with pytest.raises(Exception, match="malformed counter text"):
        df.select(whole_number("t", strict=True)).collect()


def test_percent_guards_zero_and_null(spark):
    df = spark.createDataFrame([(1.0, 4.0), (1.0, 0.0), (None, 2.0), (3.0, None), (-1.0, 8.0)], "a double, b double")
    got = [r[0] for r in df.select(percent("a", "b")).collect()]
    assert got == [25.0, None, None, None, -12.5]


def test_first_comma_split(spark):
    rows = [("1 MAIN ST, CITY",), ("NO COMMA HERE",), ("A, B, C",), (None,), (",LEAD",)]
    df = spark.createDataFrame(rows, "a string")
    got = [tuple(r) for r in df.select(before_first("a", ","), after_first("a", ",")).collect()]
    assert got == [
        ("1 MAIN ST", " CITY"),
        (None, "NO COMMA HERE"),
        ("A", " B, C"),
        (None, None),
        ("", "LEAD"),
    ]


def test_parts_from_right(spark):
    rows = [
        ("1 N. ELM ST, CITY, QT",),
        ("8820 NETTLE DR, LINDALE, QT",),
        ("A, B, C, D, E",),
        ("A,,QT",),
        ("ONLY",),
        (None,),
    ]
    df = spark.createDataFrame(rows, "a string")
    cols = [part_from_right("a", n, ".,", 4) for n in (3, 2, 1)]
    got = [tuple(r) for r in df.select(*cols).collect()]
    assert got == [
        (" ELM ST", " CITY", " QT"),
        ("8820 NETTLE DR", " LINDALE", " QT"),
        (None, None, None),
        ("A", None, "QT"),
        (None, None, "ONLY"),
        (None, None, None),
    ]


def test_calendar_labels(spark):
    days = [dt.date(2023, 1, 1), dt.date(2023, 1, 7), dt.date(2023, 1, 9), dt.date(2023, 5, 10), dt.date(2023, 5, 11),
            dt.date(2023, 5, 20), dt.date(2023, 5, 21), dt.date(2023, 12, 31), None]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [tuple(r) for r in df.select(day_type("d"), month_part("d"), quarter_label("d")).collect()]
    assert got == [
        ("Weekend", "Early Month", "Q1"),  # a Sunday
        ("Weekend", "Early Month", "Q1"),  # a Saturday
        ("Weekday", "Early Month", "Q1"),
        ("Weekday", "Early Month", "Q2"),
        ("Weekday", "Mid Month", "Q2"),
        ("Weekend", "Mid Month", "Q2"),
        ("Weekend", "End Month", "Q2"),
        ("Weekend", "End Month", "Q4"),
        (None, None, None),
    ]


def test_year_range_is_half_open(spark):
    days = [dt.date(2022, 12, 31), dt.date(2023, 1, 1), dt.date(2023, 12, 31), dt.date(2024, 1, 1), None]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    kept = [r[0] for r in df.where(in_year_predicate("d", 2023)).collect()]
    assert kept == [dt.date(2023, 1, 1), dt.date(2023, 12, 31)]
    ts = spark.createDataFrame([(dt.datetime(2023, 12, 31, 23, 59),), (dt.datetime(2024, 1, 1),)], "t timestamp_ntz")
    assert ts.where(in_year_predicate(F.col("t"), 2023, timestamp=True)).count() == 1
