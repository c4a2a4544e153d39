"""Number parsing and formatting with the JVM's rules.

Sensors send numbers as text such as ``16.215330538987292``, ``1e3`` or
``1.5d``. A field is a valid number when it is what ``java.lang.Double``
accepts: optional blanks, optional sign, then a decimal or exponent number
with an optional ``d``/``D``/``f``/``F`` suffix, a hexadecimal float, or
exactly ``NaN`` or ``Infinity``. Spark's own cast also takes ``inf``, ``nan``
and ``infinity`` in any case, so the shape is checked first.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

try:
    from pyspark import cloudpickle

    # Ship the formatter inside the function, so Python workers need no copy
    # of this package on their path.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass

# Blanks as the JVM trims them: every character up to and including U+0020.
_BLANKS = r"[\x00-\x20]"
_DECIMAL = r"(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[fFdD]?"
_HEX = r"0[xX](?:[0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?"
NUMBER_PATTERN = rf"\A{_BLANKS}*[+-]?(?:NaN|Infinity|{_DECIMAL}|{_HEX}){_BLANKS}*\z"
_BLANK_CHARACTERS = "".join(map(chr, range(0x21)))


def jvm_double(field: Column) -> Column:
    """Parse a text field as a double, or null when it is not a JVM number."""
    trimmed = F.trim(field, F.lit(_BLANK_CHARACTERS))
    return F.when(field.rlike(NUMBER_PATTERN), trimmed.try_cast("double"))


def shortest_text(x: float) -> str:
    """Shortest plain decimal that reads back to the same double."""
    if np.isnan(x):
        return "NaN"
    if np.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    text = np.format_float_positional(x, unique=True, trim="-")
    return text if "." in text else text + ".0"


@F.arrow_udf(StringType())
def _shortest_text_udf(values: pa.Array) -> pa.Array:
    # Arrow prints the shortest digits; only exponents and values that are no numbers are left to Python.
    text = values.cast(pa.string())
    whole = pc.match_substring_regex(text, r"^-?[0-9]+$")
    text = pc.if_else(whole, pc.binary_join_element_wise(text, ".0", ""), text)
    other = pc.invert(pc.match_substring_regex(text, r"^-?[0-9]+\.[0-9]+$")).fill_null(False)
    return pc.replace_with_mask(text, other, pa.array([shortest_text(x.as_py()) for x in values.filter(other)], pa.string()))


def shortest_decimal_text(value: Column) -> Column:
    """Format a double as the shortest plain decimal that parses back exactly.

    Whole numbers end in ``.0``; there is never an exponent; NaN and the
    infinities are written ``NaN``, ``Infinity`` and ``-Infinity``. The JVM's
    own double-to-text is not always the shortest form and switches to
    exponents, so the digits come from Arrow's shortest round-trip printer, a
    batch at a time. Null stays null.
    """
    return F.when(value.isNotNull(), _shortest_text_udf(value))
