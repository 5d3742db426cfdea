"""Column expressions on small built rows, including odd values."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql.types import DecimalType

from doorstep.functions import (
    address_part,
    delivery_city,
    net_quantity,
    parse_event_time,
    percent_factor,
    round_half_up,
    safe_money_ratio,
    to_midnight,
    typed_decimal,
    typed_id,
    week_in_month,
)


def test_parse_event_time_accepts_only_the_readable_forms(spark):
    texts = [
        "2025-01-07 10:20:00",
        "2025-01-07T10:20:00",
        "2025-01-07 10:20:00.5",
        "2025-01-07 10:20:00.123456",
        "2025-01-07 10:20:00.1234567",
        " 2025-01-07 10:20:00",
        "2025-02-30 10:00:00",
        "2025-01-07 25:00:00",
        "н/д",
        "",
        None,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_event_time("t")).collect()]
    assert got[:4] == [
        dt.datetime(2025, 1, 7, 10, 20),
        dt.datetime(2025, 1, 7, 10, 20),
        dt.datetime(2025, 1, 7, 10, 20, 0, 500000),
        dt.datetime(2025, 1, 7, 10, 20, 0, 123456),
    ]
    assert got[4:] == [None] * 7


def test_typed_values_round_half_away_and_null_nan_and_overflow(spark):
    df = spark.createDataFrame(
        [(1.005, 2**40, 0.0), (-1.005, -(2**40), 12.3456), (float("nan"), 2**31, None)],
        "x double, big bigint, q double",
    )
    rows = df.select(
        typed_decimal("x", DecimalType(10, 2)).alias("m"),
        typed_id("big").alias("i"),
        typed_decimal("q", DecimalType(9, 3)).alias("q"),
    ).collect()
    assert [r["m"] for r in rows] == [D("1.01"), D("-1.01"), None]
    assert [r["i"] for r in rows] == [None, None, None]
    assert [r["q"] for r in rows] == [D("0.000"), D("12.346"), None]


def test_address_parts_split_on_comma_space_only(spark):
    df = spark.createDataFrame(
        [("Alpha, Moscow, Main st 1",), ("No city here",), ("A,B, C",), ("",), (None,)], "a string"
    )
    rows = df.select(address_part("a", 1), address_part("a", 2), delivery_city("a")).collect()
    assert [tuple(r) for r in rows] == [
        ("Alpha", "Moscow", "Alpha"),
        ("No city here", None, "No city here"),
        ("A,B", "C", "A,B"),
        ("", None, ""),
        (None, None, None),
    ]


def test_week_in_month_counts_from_the_first(spark):
    days = [dt.date(2025, 1, d) for d in (1, 7, 8, 14, 15, 28, 29, 31)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    assert [r[0] for r in df.select(week_in_month("d")).collect()] == [1, 1, 2, 2, 3, 4, 5, 5]


def test_net_quantity_and_percent_factor(spark):
    df = spark.createDataFrame(
        [(D("3.000"), D("1.000"), D("10.00")), (D("1.000"), D("2.000"), None), (None, None, D("-50.00"))],
        "q decimal(9,3), cq decimal(9,3), p decimal(5,2)",
    )
    rows = df.select(net_quantity("q", "cq").alias("n"), percent_factor("p").alias("f")).collect()
    assert [(r["n"], r["f"]) for r in rows] == [
        (D("2.000"), D("0.9000")),
        (D("0.000"), D("1.0000")),
        (D("0.000"), D("1.5000")),
    ]


def test_money_ratio_and_rounding(spark):
    df = spark.createDataFrame(
        [(D("465.0000000000000"), 2), (D("10.0000000000000"), 3), (D("1.0000000000000"), 0), (D("-0.0050000000000"), 1)],
        "total decimal(38,13), n bigint",
    )
    money = DecimalType(15, 2)
    rows = df.select(safe_money_ratio("total", "n", money).alias("r"), round_half_up("total", 2, money).alias("c")).collect()
    assert [r["r"] for r in rows] == [D("232.50"), D("3.33"), D("0.00"), D("-0.01")]
    assert rows[3]["c"] == D("-0.01")


def test_to_midnight_keeps_timestamp_ntz(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 7, 15, 0),), (None,)], "t timestamp_ntz")
    out = df.select(to_midnight("t").alias("m"))
    assert out.schema["m"].dataType.typeName() == "timestamp_ntz"
    assert [r["m"] for r in out.collect()] == [dt.datetime(2025, 1, 7), None]


def test_durations_and_midnights_ignore_the_session_time_zone(spark):
    from doorstep.operators.analytics import courier_leg_durations

    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        legs = spark.createDataFrame(
            [(1, 2, dt.datetime(2025, 3, 9, 1, 30), dt.datetime(2025, 3, 9, 3, 30, 0, 500000))],
            "order_id int, driver_id int, delivery_started_at timestamp_ntz, delivered_at timestamp_ntz",
        )
        assert courier_leg_durations(legs).collect()[0]["duration_seconds"] == 7200
        stamps = spark.createDataFrame([(dt.datetime(2025, 3, 9, 2, 30),)], "t timestamp_ntz")
        assert stamps.select(to_midnight("t")).collect()[0][0] == dt.datetime(2025, 3, 9)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
