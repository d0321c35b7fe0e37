"""Strict conversion of feed text values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from strata.functions import parse_amount, parse_timestamp
from strata.functions.cleaning import clean_email, strip_outer_spaces

AMOUNTS = [
    ("123.45", Decimal("123.45")), (" 12.345 ", Decimal("12.35")), ("-0.005", Decimal("-0.01")), ("7", Decimal("7.00")),
    ("+3.1", Decimal("3.10")), ("N/A", None), ("12,50", None), ("1.2.3", None), ("", None), ("NaN", None),
    ("1e3", None), (".5", None), ("5.", None), (None, None),
]
STAMPS = [
    ("2026-08-12T02:03:16.876272", dt.datetime(2026, 8, 12, 2, 3, 16, 876272)),
    ("2026-08-12 02:03:16", dt.datetime(2026, 8, 12, 2, 3, 16)),
    (" 2026-08-12T02:03:16Z ", dt.datetime(2026, 8, 12, 2, 3, 16)),
    ("2026-08-12 02:03:16.5", dt.datetime(2026, 8, 12, 2, 3, 16, 500000)),
    ("2026-02-30 10:00:00", None), ("yesterday", None), ("2026/08/13 10:00", None), ("", None),
    ("2026-08-12 24:00:00", None), ("2026-08-12 02:03:16.1234567", None), ("2026-08-12", None), (None, None),
]


@pytest.mark.parametrize("text,expected", AMOUNTS)
def test_parse_amount(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(parse_amount("t").alias("v")).first()
    assert row.v == expected


@pytest.mark.parametrize("text,expected", STAMPS)
def test_parse_timestamp(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(parse_timestamp("t").alias("v")).first()
    assert row.v == expected


def test_lower_case_is_one_to_one(spark):
    row = spark.createDataFrame([("İSTANBUL ΟΔΟΣ ß",)], "t string").select(clean_email("t").alias("v")).first()
    assert row.v == "istanbul οδοσ ß"


def test_strip_outer_spaces_includes_no_break_space(spark):
    row = spark.createDataFrame([("  completed  ",)], "t string").select(
        strip_outer_spaces("t").alias("v")).first()
    assert row.v == "completed"


def test_hour_start_ignores_the_session_zone(spark):
    import datetime as dt

    from strata.functions import hour_start
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.sql("SELECT timestamp_ntz'2026-03-08 02:30:00' AS t").select(hour_start("t").alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.h == dt.datetime(2026, 3, 8, 2, 0)
