"""Column functions on hand-built values."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F

from storepulse.functions import (
    age_years,
    epoch_date_hour,
    keyword_tokens,
    mask_phone,
    money_from_text,
    order_date_text,
    order_hour_text,
    percent_complement,
    percent_tenths,
    text_tokens,
    yesterday,
)


def one(spark, rows, schema, *cols):
    return spark.createDataFrame(rows, schema).select(*cols).collect()


def test_epoch_date_hour_in_a_zone(spark):
    rows = one(spark, [(1647619199999,), (1647619200000,), (None,)], "ts bigint",
               *[c.alias(n) for n, c in epoch_date_hour("ts", "Asia/Shanghai").items()])
    assert [(r.log_date, r.log_hour) for r in rows] == [
        (dt.date(2022, 3, 18), "23"), (dt.date(2022, 3, 19), "00"), (None, None)]


def test_epoch_date_hour_utc_default_and_clock_at_zero(spark):
    rows = one(spark, [(0,)], "ts bigint", *[c.alias(n) for n, c in epoch_date_hour("ts").items()])
    assert (rows[0].log_date, rows[0].log_hour) == (dt.date(1970, 1, 1), "00")


def test_mask_phone(spark):
    # Made-up phone numbers for the test.
    vals = ["13812345678", "8613812345678", "1381", None, "+86 13812345678"]
    rows = one(spark, [(v,) for v in vals], "t string", mask_phone("t").alias("m"))
    assert [r.m for r in rows] == ["138*****678", "861*****456", None, None, "+86*****234"]


def test_money_from_text(spark):
    vals = ["12.5", " 12.5 ", "abc", "", "1,299.00", "NaN", "-0.00", "n/a", None, "181.990", "1e3", "12."]
    rows = one(spark, [(v,) for v in vals], "t string", money_from_text("t").alias("v"))
    d = decimal.Decimal
    assert [r.v for r in rows] == [d("12.50"), d("12.50"), None, None, None, None, d("0.00"), None, None,
                                   d("181.99"), None, None]


def test_money_rounds_half_up_to_cents(spark):
    rows = one(spark, [("0.125",), ("-0.125",), ("0.124",)], "t string", money_from_text("t").alias("v"))
    assert [r.v for r in rows] == [decimal.Decimal("0.13"), decimal.Decimal("-0.13"), decimal.Decimal("0.12")]


def test_order_date_and_hour_text(spark):
    vals = ["2026-03-04 10:11:12", "2026/03/04 10:11:12", "2026-03-04T10:00:00", "2026-03-04", "", None,
            "2026-03-04 10"]
    rows = one(spark, [(v,) for v in vals], "t string",
               order_date_text("t").alias("d"), order_hour_text("t").alias("h"))
    assert [(r.d, r.h) for r in rows] == [
        ("2026-03-04", "10"), ("2026/03/04", "10"), ("2026-03-04T10:00:00", None), ("2026-03-04", None),
        ("", None), (None, None), ("2026-03-04", None)]


def test_user_age_uses_365_day_years(spark):
    vals = ["2002-03-25", "2002-03-26", "0000-00-00", "2002/03/25", "2002-03-25 00:00:00", None, ""]
    rows = one(spark, [(v,) for v in vals], "b string", age_years("b", "2022-03-20").alias("a"))
    assert [r.a for r in rows] == [20, 19, None, None, None, None, None]


def test_yesterday_crosses_leap_day(spark):
    rows = one(spark, [(dt.date(2024, 3, 1),), (dt.date(2026, 3, 1),)], "d date", yesterday("d").alias("y"))
    assert [r.y for r in rows] == [dt.date(2024, 2, 29), dt.date(2026, 2, 28)]


def test_percent_tenths_round_ties_upward(spark):
    rows = one(spark, [(23, 80), (0, 0), (1, 16), (15, 16)], "c long, n long",
               percent_tenths("c", "n").alias("p"))
    assert [r.p for r in rows] == [28.8, 0.0, 6.3, 93.8]


def test_percent_complement_can_be_negative(spark):
    rows = one(spark, [(6.3, 93.8), (25.0, 25.0), (0.0, 0.0)], "a double, b double",
               percent_complement("a", "b").alias("r"))
    assert [r.r for r in rows] == [-0.1, 50.0, 100.0]


def test_tokens_of_mixed_script_text(spark):
    rows = one(spark, [("小米Play 4GB+64GB 手机 café",), (None,)], "t string", text_tokens("t").alias("k"))
    assert rows[0].k == ["小", "米", "play", "4gb", "64gb", "手", "机", "café"]
    assert rows[1].k == []


def test_keyword_tokens_agree_with_column_tokens(spark):
    texts = ["小米Play 4GB+64GB 手机 café", "Red  WIDGET", "(2 pack) Éclair-ß", "", "x_y.z", "Ünïcode 台灯 extra"]
    rows = one(spark, [(t,) for t in texts], "t string", F.array_distinct(text_tokens("t")).alias("k"))
    for text, row in zip(texts, rows):
        assert keyword_tokens(text) == row.k
