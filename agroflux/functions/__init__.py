"""Column expressions shared by the operators: text, numbers and times."""

from agroflux.functions.numbers import jvm_double, shortest_decimal_text
from agroflux.functions.text import decode_payload, first_field, payload_fields
from agroflux.functions.times import (
    hour_window,
    parse_payload_time,
    utc_date,
    utc_wall_text,
)

__all__ = [
    "decode_payload",
    "first_field",
    "hour_window",
    "jvm_double",
    "parse_payload_time",
    "payload_fields",
    "shortest_decimal_text",
    "utc_date",
    "utc_wall_text",
]
