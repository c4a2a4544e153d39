"""Event-time aggregates of readings.

Windows are tumbling, epoch-aligned (so UTC clock hours) and half-open. A
mean is NaN when any value is NaN or both infinities occur, and infinite
when one infinity occurs, which is what a double sum gives. Grouped means
use partial aggregation, so a hot sensor costs one row per task in the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agroflux.functions.times import hour_window, utc_date


def windowed_mean(
    df: DataFrame,
    value: str,
    out: str,
    *,
    time: str = "timestamp",
    keys: tuple[str, ...] = ("sensorId",),
    length: str = "1 hour",
    count: str | None = None,
) -> DataFrame:
    """Mean of ``value`` per tumbling window of ``time`` and ``keys``.

    Returns ``window_start, window_end, *keys, [count], out``. Works on
    bounded inputs and, after ``withWatermark`` on ``time``, on streams.
    """
    aggs: list[Column] = []
    if count:
        aggs.append(F.count(F.lit(1)).alias(count))
    aggs.append(F.avg(value).alias(out))
    grouped = df.groupBy(hour_window(F.col(time), length).alias("window"), *keys).agg(*aggs)
    return grouped.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *keys,
        *([count] if count else []),
        out,
    )


def daily_sensor_summary(readings: DataFrame) -> DataFrame:
    """Per sensor and UTC day: count, min, max and mean of temperature and humidity.

    NaN sorts above every number, Infinity included, for min and max.
    """
    return (
        readings.groupBy(utc_date(F.col("timestamp")).alias("date"), "sensorId")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.min("temperature").alias("min_temperature"),
            F.max("temperature").alias("max_temperature"),
            F.avg("temperature").alias("avg_temperature"),
            F.min("humidity").alias("min_humidity"),
            F.max("humidity").alias("max_humidity"),
            F.avg("humidity").alias("avg_humidity"),
        )
    )


def daily_zone_summary(enriched: DataFrame) -> DataFrame:
    """Per UTC day and zone: count, min, max and mean of temperature and humidity.

    Takes zone-enriched readings; rows without a zone are left out, and a
    sensor placed in two zones counts in both.
    """
    zoned = enriched.where(F.col("zoneCode").isNotNull())
    return zoned.groupBy(utc_date(F.col("timestamp")).alias("date"), "zoneCode", "zoneId").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg("temperature").alias("avg_temperature"),
        F.min("humidity").alias("min_humidity"),
        F.max("humidity").alias("max_humidity"),
        F.avg("humidity").alias("avg_humidity"),
    )


def daily_feed_summary(readings: DataFrame) -> DataFrame:
    """Per feed, sensor and UTC day of event time: count and range of the feed's measurement.

    ``readings`` have ``topic, sensorId, event_time`` and ``value`` (the
    feed's own measurement), one row per reading.
    """
    return readings.groupBy("topic", "sensorId", utc_date(F.col("event_time")).alias("date")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("avg_value"),
    )
