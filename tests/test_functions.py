import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from agroflux.functions.numbers import jvm_double, shortest_decimal_text, shortest_text
from agroflux.functions.times import parse_payload_time, utc_date, utc_wall_text
from tests import brute

NUMBER_CASES = [
    ("12.12", 12.12),
    (" 1e3 ", 1000.0),
    ("1.5d", 1.5),
    ("3f", 3.0),
    ("+7", 7.0),
    ("0x1.8p1", 3.0),
    ("NaN", math.nan),
    ("-Infinity", -math.inf),
    ("Infinity", math.inf),
    ("-NaN", math.nan),
    ("\t5\t", 5.0),
    ("1.", 1.0),
    (".5", 0.5),
    ("-273.15", -273.15),
    ("1e400", math.inf),
    ("n/a", None),
    ("", None),
    ("inf", None),
    ("nan", None),
    ("infinity", None),
    ("NULL", None),
    ("12..5", None),
    ("∞", None),
    ("1_000", None),
    ("1,5", None),
    ("０", None),
    ("0x1.8", None),
    ("Infinityd", None),
    ("e5", None),
    (".", None),
]


def _same(a, b):
    if a is None or b is None:
        return a is b
    if math.isnan(b):
        return math.isnan(a)
    return a == b


def test_number_rule(spark):
    df = spark.createDataFrame([(t,) for t, _ in NUMBER_CASES], "t string")
    got = [r.v for r in df.select(jvm_double(F.col("t")).alias("v")).collect()]
    for (text, want), value in zip(NUMBER_CASES, got):
        assert _same(value, want), (text, value, want)
        assert _same(brute.jvm_number(text), want), text


TIME_CASES = [
    ("2025-06-01 00:00:41.852", dt.datetime(2025, 6, 1, 0, 0, 41, 852000)),
    ("2025-6-1 1:2:3", dt.datetime(2025, 6, 1, 1, 2, 3)),
    ("2025-06-01 00:00:59.123456789", dt.datetime(2025, 6, 1, 0, 0, 59, 123456)),
    ("2024-02-29 23:59:59.0", dt.datetime(2024, 2, 29, 23, 59, 59)),
    ("2025-06-31 10:00:00.0", None),
    ("2025-02-29 00:00:00", None),
    ("2025-06-01 25:00:00", None),
    ("2025-06-01 00:60:00", None),
    ("2025-06-01 00:00:60", None),
    ("2025-06-01T00:00:00", None),
    ("2025-06-01", None),
    ("1748736000000", None),
    ("2025/06/01 00:00:00", None),
    ("2025-06-01 00:00", None),
    (" 2025-06-01 00:00:00", None),
    ("junk", None),
    ("", None),
    (None, None),
]


def test_payload_time(spark):
    df = spark.createDataFrame([(t,) for t, _ in TIME_CASES], "t string")
    got = [r.v for r in df.select(parse_payload_time(F.col("t")).alias("v")).collect()]
    for (text, want), value in zip(TIME_CASES, got):
        if want is None:
            assert value is None, text
        else:
            assert value == want, (text, value)
        exp = brute.payload_time(text)
        assert (exp is None) == (want is None), text


def test_utc_text_and_date_ignore_session_zone(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2025, 6, 1, 23, 30, 5, 120000, tzinfo=dt.timezone.utc),), (dt.datetime(2025, 6, 2, 0, 0, tzinfo=dt.timezone.utc),)],
        "ts timestamp",
    )
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        rows = df.select(utc_wall_text(F.col("ts")).alias("t"), utc_date(F.col("ts")).alias("d")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert [r.t for r in rows] == ["2025-06-01 23:30:05.12", "2025-06-02 00:00:00.0"]
    assert [r.d for r in rows] == [dt.date(2025, 6, 1), dt.date(2025, 6, 2)]


@pytest.mark.parametrize(
    "value,text",
    [
        (16.215330538987292, "16.215330538987292"),
        (1000.0, "1000.0"),
        (0.1, "0.1"),
        (1e23, "100000000000000000000000.0"),
        (2e-7, "0.0000002"),
        (-0.0, "-0.0"),
        (math.nan, "NaN"),
        (math.inf, "Infinity"),
        (-math.inf, "-Infinity"),
        (-273.15, "-273.15"),
    ],
)
def test_shortest_text(value, text):
    assert shortest_text(value) == text
    if math.isfinite(value):
        assert float(text) == value


def test_shortest_decimal_column_keeps_null(spark):
    df = spark.createDataFrame([(1.25,), (None,), (float("nan"),)], "x double")
    assert [r.t for r in df.select(shortest_decimal_text(F.col("x")).alias("t")).collect()] == ["1.25", None, "NaN"]


def test_column_and_single_values_are_formatted_alike(spark):
    values = [0.0, -0.0, 100.0, 1e15, 1e16, 1e22, 1.5e300, 5e-324, 1e-5, 0.1, -16.215330538987292, float("inf"), float("-inf")]
    df = spark.createDataFrame([(v,) for v in values], "x double").coalesce(1)
    assert [r.t for r in df.select(shortest_decimal_text(F.col("x")).alias("t")).collect()] == [shortest_text(v) for v in values]
