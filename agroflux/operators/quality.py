"""Data quality and operations reports over labelled records.

Each report pre-aggregates the large side before it meets a dimension, so
joins only ever see one row per sensor (or per sensor and feed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agroflux.functions.times import hour_window, utc_date
from agroflux.operators.validate import OK, UNKNOWN_SENSOR
from agroflux.plans.scan import exclusive_running_max

QUARANTINE_COLUMNS = ["topic", "partition", "offset", "timestamp", "value", "value_text", "status"]


def _seconds_between(later: str, earlier: str) -> F.Column:
    return (F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))) / F.lit(1_000_000.0)


def reject_counts_by_status(labelled: DataFrame) -> DataFrame:
    """Records per feed and validation status."""
    return labelled.groupBy("topic", "status").agg(F.count(F.lit(1)).alias("records"))


def quarantine_rows(labelled: DataFrame) -> DataFrame:
    """Every rejected record with its raw bytes, decoded text and reason."""
    return labelled.where(F.col("status") != OK).select(*QUARANTINE_COLUMNS)


def resend_report(labelled: DataFrame) -> DataFrame:
    """Per feed and sensor: clean records, distinct payloads, extra copies and replays.

    Three chained partial aggregations, from broker position up to payload
    and then to sensor, rather than two distinct counts (which would expand
    every row threefold). No step groups on a key that can hold a hot share
    of the rows without first combining map-side.
    """
    ok = labelled.where(F.col("status") == OK)
    positions = ok.groupBy("topic", "sensorId", "value_text", "partition", "offset").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    payloads = positions.groupBy("topic", "sensorId", "value_text").agg(
        F.sum("_rows").alias("_rows"), F.count(F.lit(1)).alias("_positions")
    )
    return (
        payloads.groupBy("topic", "sensorId")
        .agg(
            F.sum("_rows").alias("records"),
            F.count(F.lit(1)).alias("distinct_payloads"),
            F.sum(F.col("_rows") - F.col("_positions")).alias("replays"),
        )
        .select(
            "topic",
            "sensorId",
            "records",
            "distinct_payloads",
            (F.col("records") - F.col("distinct_payloads")).alias("extra_copies"),
            "replays",
        )
    )


def unknown_token_top(labelled: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent unknown tokens over all feeds.

    Ties are broken by token in code-point order (Spark compares strings by
    their UTF-8 bytes, which is the same order), so ranks are 1 to ``k``.
    Each task keeps its own top ``k`` before the final merge.
    """
    counts = (
        labelled.where(F.col("status") == UNKNOWN_SENSOR)
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    top = counts.orderBy(F.desc("records"), F.asc("token")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("records"), F.asc("token")))
    return top.select(rank.cast("int").alias("rank"), "token", "records")


def stale_sensors(labelled: DataFrame, sensor_ids: DataFrame, quiet: str = "1 hour") -> DataFrame:
    """Provisioned sensors with no clean reading in the last ``quiet`` of the data."""
    ok = labelled.where(F.col("status") == OK)
    last = ok.groupBy("sensorId").agg(F.max("timestamp").alias("last_seen"))
    sensors = sensor_ids.select("sensorId", "topic")
    # Clean readings all come from provisioned sensors, so the newest is among these few rows.
    cutoff = F.max("last_seen").over(Window.partitionBy()) - F.expr(f"INTERVAL {quiet}")
    return (
        sensors.join(last, on="sensorId", how="left")
        .withColumn("cutoff", cutoff)
        .where(F.col("last_seen").isNull() | (F.col("last_seen") <= F.col("cutoff")))
        .select("sensorId", "topic", "last_seen")
    )


def sensor_feed_mismatch(labelled: DataFrame, sensor_ids: DataFrame) -> DataFrame:
    """Clean readings on another feed than the one the sensor is provisioned for."""
    per_feed = (
        labelled.where(F.col("status") == OK)
        .groupBy("sensorId", "topic")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    expected = sensor_ids.select("sensorId", F.col("topic").alias("expected_topic"))
    return (
        per_feed.join(expected, on="sensorId", how="inner")
        .where(F.col("topic") != F.col("expected_topic"))
        .select("sensorId", "topic", "expected_topic", "records")
    )


def unregistered_sensor_readings(labelled: DataFrame, flat_registry: DataFrame) -> DataFrame:
    """Clean readings whose sensor has no exact registry placement, per feed and sensor."""
    per_sensor = (
        labelled.where(F.col("status") == OK)
        .groupBy("topic", "sensorId")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )
    placed = flat_registry.where(F.col("sensorId").isNotNull()).select("sensorId").distinct()
    return per_sensor.join(placed, on="sensorId", how="left_anti").select(
        "topic", "sensorId", "readings", "first_seen", "last_seen"
    )


def payload_clock_skew(labelled: DataFrame, threshold_seconds: float = 300.0) -> DataFrame:
    """Per feed and sensor: how often and how far payload time strays from record time."""
    ok = labelled.where((F.col("status") == OK) & F.col("event_time").isNotNull())
    skew = F.abs(_seconds_between("event_time", "timestamp"))
    return ok.groupBy("topic", "sensorId").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(skew > threshold_seconds).alias("skewed"),
        F.max(skew).alias("max_abs_skew_seconds"),
    )


def approx_active_sensors_hourly(labelled: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct sensors with clean readings per feed and clock hour.

    HyperLogLog++ with relative standard deviation ``rsd``: fixed-size state
    per group, merged map-side.
    """
    ok = labelled.where(F.col("status") == OK)
    return (
        ok.groupBy("topic", hour_window(F.col("timestamp")).alias("window"))
        .agg(F.approx_count_distinct("sensorId", rsd).alias("active_sensors"))
        .select(
            "topic",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "active_sensors",
        )
    )


def approx_temperature_quantiles_by_zone(enriched: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate daily median and 95th percentile temperature per zone (NaN left out)."""
    rows = enriched.where(F.col("zoneCode").isNotNull() & ~F.isnan("temperature"))
    q = F.percentile_approx("temperature", [0.5, 0.95], accuracy)
    return (
        rows.groupBy(utc_date(F.col("timestamp")).alias("date"), "zoneCode", "zoneId")
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
        .select("date", "zoneCode", "zoneId", "readings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
    )


def approx_delivery_delay_quantiles(labelled: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate delivery delay percentiles (record time minus payload time) per feed and day."""
    ok = labelled.where((F.col("status") == OK) & F.col("event_time").isNotNull())
    delay = _seconds_between("timestamp", "event_time")
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy)
    return (
        ok.groupBy("topic", utc_date(F.col("timestamp")).alias("date"))
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
        .select(
            "topic",
            "date",
            "readings",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def offset_coverage(records: DataFrame) -> DataFrame:
    """Per broker partition: offset range, distinct offsets, gaps and stored rows."""
    return (
        records.groupBy("topic", "partition")
        .agg(
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            F.count_distinct("offset").alias("distinct_offsets"),
            F.count(F.lit(1)).alias("stored_rows"),
        )
        .select(
            "topic",
            "partition",
            "first_offset",
            "last_offset",
            "distinct_offsets",
            (F.col("last_offset") - F.col("first_offset") + 1 - F.col("distinct_offsets")).alias("missing_offsets"),
            "stored_rows",
        )
    )


def late_record_report(records: DataFrame, allowed_seconds: float = 300.0, block_size: int = 1 << 20) -> DataFrame:
    """Per broker partition: records arriving more than ``allowed_seconds`` behind.

    In offset order, a record is late when its record time trails the
    greatest record time of all smaller offsets by more than the allowance.
    Replayed copies of one (topic, partition, offset) count once. The running
    maximum is a blocked prefix scan, so no broker partition lands whole in
    one task.
    """
    scanned = exclusive_running_max(
        records.select("topic", "partition", "offset", "timestamp"),
        ["topic", "partition"],
        "offset",
        "timestamp",
        "_ahead",
        block_size=block_size,
        distinct_order=True,
    )
    behind = F.when(F.col("_ahead").isNotNull(), _seconds_between("_ahead", "timestamp"))
    late = behind > F.lit(allowed_seconds)
    return (
        scanned.withColumn("_behind", behind)
        .groupBy("topic", "partition")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(late).alias("late_records"),
            F.coalesce(F.max(F.when(late, F.col("_behind"))), F.lit(0.0)).alias("max_lateness_seconds"),
        )
    )


def sensor_coverage(labelled: DataFrame) -> DataFrame:
    """Per feed and sensor: hours with clean readings, missing hours and the longest gap.

    Hours are UTC clock hours of the record time. ``missing_hours`` counts the
    hours between the first and last covered hour that have no clean reading,
    each of which leaves the hourly monitor without a mean for that sensor.
    The readings collapse to one row per sensor and hour (map-side first), so
    the per-sensor window sees at most one row per hour of the time span.
    """
    ok = labelled.where(F.col("status") == OK)
    hours = ok.groupBy("topic", "sensorId", hour_window(F.col("timestamp")).getField("start").alias("hour")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    step = F.unix_seconds(F.col("hour")) / 3600
    previous = F.lag(step).over(Window.partitionBy("topic", "sensorId").orderBy("hour"))
    gaps = hours.withColumn("_gap", (step - previous - 1).cast("bigint"))
    return (
        gaps.groupBy("topic", "sensorId")
        .agg(
            F.min("hour").alias("first_hour"),
            F.max("hour").alias("last_hour"),
            F.count(F.lit(1)).alias("hours_with_readings"),
            F.coalesce(F.sum("_gap"), F.lit(0)).cast("bigint").alias("missing_hours"),
            F.coalesce(F.max("_gap"), F.lit(0)).cast("bigint").alias("longest_gap_hours"),
        )
    )
