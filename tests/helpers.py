"""Small builders of made-up broker records for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from agroflux.sources.feed_records import FEED_RECORD_SCHEMA

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 6, 1, 10, 0, tzinfo=UTC)


def records(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Broker records from ``(topic, value, time[, partition, offset])`` tuples.

    ``value`` may be text, bytes or None; offsets default to the row number.
    """
    out = []
    for i, r in enumerate(rows):
        topic, value, time = r[0], r[1], r[2]
        partition = r[3] if len(r) > 3 else 0
        offset = r[4] if len(r) > 4 else i + 1
        raw = value.encode("utf-8") if isinstance(value, str) else value
        out.append((None, raw, topic, partition, offset, time, 0))
    return spark.createDataFrame(out, FEED_RECORD_SCHEMA)


def sensor_map(spark: SparkSession, n: int = 9, topic: str = "temperature_humidity") -> DataFrame:
    return spark.createDataFrame(
        [(f"sensor{i}", f"Sensor{i}", topic) for i in range(1, n + 1)], "token string, sensorId string, topic string"
    )
