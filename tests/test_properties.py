"""Property checks with generated inputs."""

import math
import struct

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from agroflux.functions.numbers import jvm_double, shortest_text
from agroflux.functions.times import parse_payload_time
from tests import brute

# Pieces that numbers, near-numbers and junk are made of.
NUMBER_PIECES = st.sampled_from(
    ["0", "1", "7", "12", ".", "e", "E", "-", "+", "d", "f", "F", "x", "0x", "p", "NaN", "Infinity", "inf", " ", "\t", "a", "_", "１"]
)
TIME_PIECES = st.sampled_from(["2025", "6", "06", "31", "29", "2", "-", ":", " ", ".", "0", "00", "59", "60", "23", "24", "T", "123456789"])


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(NUMBER_PIECES, min_size=1, max_size=6).map("".join), min_size=20, max_size=20))
def test_number_rule_matches_plain_statement(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(jvm_double(F.col("t")).alias("v")).collect()]
    for text, value in zip(texts, got):
        want = brute.jvm_number(text)
        if want is None or value is None:
            assert want is None and value is None, text
        elif math.isnan(want):
            assert math.isnan(value), text
        else:
            assert value == want, text


@settings(max_examples=20, deadline=None)
@given(st.lists(st.lists(TIME_PIECES, min_size=1, max_size=12).map("".join), min_size=20, max_size=20))
def test_payload_time_matches_plain_statement(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(parse_payload_time(F.col("t")).alias("v")).collect()]
    for text, value in zip(texts, got):
        want = brute.payload_time(text)
        assert (value is None) == (want is None), text
        if want is not None:
            assert value == want.replace(tzinfo=None), text


@settings(max_examples=500, deadline=None)
@given(st.floats(allow_nan=True, allow_infinity=True))
def test_shortest_text_reads_back(x):
    text = shortest_text(x)
    assert "e" not in text.lower() or text in ("Infinity", "-Infinity")
    back = brute.jvm_number(text)
    if math.isnan(x):
        assert math.isnan(back)
    else:
        assert struct.pack(">d", back) == struct.pack(">d", x)
        # No shorter digit string reads back to the same double.
        digits = text.lstrip("-").replace(".", "").strip("0")
        assert len(digits) <= len(repr(abs(x)).replace(".", "").split("e")[0].strip("0")) or math.isinf(x)
