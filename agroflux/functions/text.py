"""Payload text handling.

Payloads are comma-separated text with no header, quoting or escaping. The
field rules follow the JVM ``String.split(",")`` the sensors' original
consumer used: trailing empty fields vanish, inner empty fields count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def decode_payload(value: Column) -> Column:
    """Binary payload to text; each invalid UTF-8 sequence becomes U+FFFD.

    A null payload stays null, an empty one gives the empty string.
    """
    return F.make_valid_utf8(value.cast("string"))


def strip_trailing_commas(text: Column) -> Column:
    return F.rtrim(text, F.lit(","))


def payload_fields(text: Column) -> Column:
    """Fields of a payload: trailing commas removed, split on commas, untrimmed.

    ``'a,1,2,T,,'`` has 4 fields, ``'a,1,2,'`` has 3 and ``'a,1,,T'`` has 4.
    The empty text gives one empty field.
    """
    return F.split(strip_trailing_commas(text), ",", -1)


def only_commas(text: Column) -> Column:
    """True for non-empty text made only of commas."""
    return (F.length(text) > 0) & (F.length(strip_trailing_commas(text)) == 0)


def first_field(text: Column) -> Column:
    """Text before the first comma, or the whole text when there is none."""
    return F.substring_index(text, ",", 1)
