"""Removal of re-sent copies.

Sensors re-send a reading's exact payload a few seconds later, and ingestion
may replay a stored record. Copies share the payload text, so the text is the
key; the record time is never part of it, since every copy has its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Types a hash aggregate keeps in its fixed-width buffer.
_FIXED_WIDTH = (T.NumericType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType)


def earliest_copy(df: DataFrame, key: str = "value_text", time: str = "timestamp") -> DataFrame:
    """One row per ``key``: the copy with the earliest ``time``.

    Every column other than ``time`` must be a function of ``key`` (parsed
    from the payload, as readings are), so all copies agree on them. Text
    columns then join the grouping key and fixed-width ones are carried by
    ``min``, which keeps the aggregate a hash aggregate with a map-side
    partial step: a payload repeated in a third of all rows still costs one
    row per task in the shuffle.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    rest = [c for c in df.columns if c not in (key, time)]
    carried = [c for c in rest if isinstance(fields[c], _FIXED_WIDTH)]
    grouped = [key] + [c for c in rest if c not in carried]
    aggs = [F.min(time).alias(time)] + [F.min(c).alias(c) for c in carried]
    return df.groupBy(*grouped).agg(*aggs).select(*df.columns)


def earliest_records(readings: DataFrame, columns: list[str]) -> DataFrame:
    """One row per topic and payload with ``columns``, which the payload fixes, and the ``record`` it came in.

    ``record`` holds the least ``timestamp``, ``partition`` and ``offset`` of
    the payload's copies, compared in this order, so it names one record.
    """
    record = F.struct("timestamp", "partition", "offset").alias("record")
    return earliest_copy(readings.select("topic", "value_text", *columns, record), time="record")
