"""Hand-worked cases for the cleaning expressions (dates, phones, amounts,
codes, flags, title case, latest value)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sokoni.functions import (
    canonical_county,
    canonical_status,
    classify_keywords,
    latest_non_null,
    normalize_code,
    normalize_phone,
    parse_amount,
    parse_mixed_date,
    rewrite_key_prefix,
    sunday_week,
    title_case,
    tristate_flag,
    trim_ws,
)


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


D = dt.date


def test_roster_dates(spark):
    got = one_col(spark, ["2026-10-05", "2026-10-05 08:00", "05/10/2026", "Oct 5", "October 5", " 2026-10-15",
                          "31/02/2026", "5/10/2026", "Feb 29", "Sept 5", "", "TBC", "05-10-26", None],
                  parse_mixed_date)
    assert got == [D(2026, 10, 5)] * 5 + [D(2026, 10, 15)] + [None] * 8


def test_vehicle_two_digit_years(spark):
    got = one_col(spark, ["05-10-26", "05-10-70", "05-10-69", "05-10-68", "31-02-26"],
                  lambda c: parse_mixed_date(c, allow_two_digit_year=True))
    assert got == [D(2026, 10, 5), D(1970, 10, 5), D(1969, 10, 5), D(2068, 10, 5), None]


def test_phones(spark):
    # Phone numbers below are made up for the test.
    good = ["0712 345 678", "+254 712 345678", "254712345678", "712345678", "112345678"]
    bad = ["+2540712345678", "812345678", "12345", "", None]
    got = one_col(spark, good + bad, normalize_phone)
    assert got[:4] == ["+254712345678"] * 4
    assert got[4] == "+254112345678"
    assert got[5:] == [None] * 5


def test_amounts(spark):
    got = one_col(spark, ["KES 15,000", "15K", "15000", "1.5k", "-500", "Ksh. 15,000", "n/a", "1.2.3", "", "25.9k",
                          None], parse_amount)
    assert got == [Decimal("15000.00")] * 3 + [Decimal("1500.00"), Decimal("500.00"), Decimal("0.15"),
                                               None, None, None, Decimal("25900.00"), None]


def test_county_status_flag(spark):
    assert one_col(spark, ["NBO", " nairobi ", "kia", "KBU", "machakos", "", None], canonical_county) == [
        "Nairobi", "Nairobi", "Kiambu", "Kiambu", "Machakos", "", None]
    assert one_col(spark, ["On Leave", "", "Off", " ACTIVE ", "Sick "], canonical_status) == [
        "on_leave", "unknown", "off", "active", "sick"]
    assert one_col(spark, ["y", "Yes", "TRUE", "1", "N", "maybe", "", " ", None], tristate_flag) == [
        True, True, True, True, False, False, None, None, None]


def test_codes_and_keywords(spark):
    assert one_col(spark, ["kda 123-a", "KDA-002C", " kda 003d "], normalize_code) == ["KDA123A", "KDA002C", "KDA003D"]
    assert one_col(spark, ["white HIACE van", "canter or hiace", "pickup", None, "NV200 panel", "isuzu NPR"],
                   classify_keywords) == ["Toyota Hiace", "Toyota Hiace", "Unknown", "Unknown", "Nissan NV200",
                                          "Isuzu NPR"]
    assert one_col(spark, ["ZN001", "Z001", "zn001", "AZN01", None],
                   lambda c: rewrite_key_prefix(c, "ZN", "Z")) == ["Z001", "Z001", "zn001", "AZN01", None]


def test_trim_and_title_case(spark):
    assert one_col(spark, ["\tKaren ", "  x  "], trim_ws) == ["Karen", "x"]
    assert one_col(spark, ["south-b", "KEMU PARK", "o'neil  road", "z002"], title_case) == [
        "South-B", "Kemu Park", "O'Neil  Road", "Z002"]


def test_sunday_week(spark):
    got = one_col(spark, [D(2025, 1, 1), D(2025, 1, 4), D(2025, 1, 5), D(2025, 12, 31)], sunday_week, "date")
    assert got == [0, 0, 1, 52]


@pytest.mark.parametrize("rows,expected", [
    ([(D(2025, 10, 1), "A"), (D(2025, 10, 2), None), (None, "B")], "A"),
    ([(None, "B")], "B"),
    ([(None, None), (D(2025, 1, 1), None)], None),
    ([(D(2025, 10, 1), "A"), (D(2025, 10, 1), "C")], "C"),
])
def test_latest_non_null(spark, rows, expected):
    df = spark.createDataFrame(rows, "d date, v string")
    assert df.agg(latest_non_null("v", "d")).first()[0] == expected


def test_calendar_spine(spark):
    from sokoni.operators.marts import dim_dates

    days = dim_dates(spark)
    assert days.count() == 1095
    rows = {r["date_day"]: r for r in days.filter(F.col("date_day").isin(D(2025, 1, 1), D(2025, 1, 5))).collect()}
    first, sunday = rows[D(2025, 1, 1)], rows[D(2025, 1, 5)]
    assert (first["week"], first["day_of_week"], first["is_weekend"], first["month_name"]) == (
        0, "Wednesday", False, "January")
    assert (sunday["week"], sunday["day_of_week"], sunday["is_weekend"], sunday["quarter"]) == (1, "Sunday", True, 1)
