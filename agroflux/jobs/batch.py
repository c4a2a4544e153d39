"""Bounded jobs over the stored tables.

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``feed_records.parquet``, ``sensor_ids.parquet`` and ``zone_registry.parquet``,
and returns a DataFrame. Jobs that publish a table write it under the
session's shared work folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agroflux.operators import quality, runs, zones
from agroflux.operators.aggregate import daily_sensor_summary as _daily_summary
from agroflux.operators.aggregate import daily_feed_summary as _daily_feed_summary
from agroflux.operators.aggregate import daily_zone_summary as _daily_zone_summary
from agroflux.operators.aggregate import windowed_mean
from agroflux.operators.dedup import earliest_copy
from agroflux.operators.encode import encode_readings as _encode
from agroflux.operators.encode import publish_records
from agroflux.operators.enrich import enrich_with_zones as _enrich
from agroflux.operators.feeds import CO2, FEEDS, SOIL_MOISTURE, TEMPERATURE_HUMIDITY
from agroflux.operators.registry import FLAT_REGISTRY_COLUMNS
from agroflux.operators.registry import explode_zones as _explode_zones
from agroflux.operators.registry import flatten_zone_sensors as _flatten
from agroflux.operators.registry import multi_zone_sensors as _multi_zone
from agroflux.operators.registry import registry_issues as _registry_issues
from agroflux.operators.validate import (
    UNKNOWN_SENSOR,
    feed_event_time,
    feed_view,
    label_records,
    ok_rows,
)
from agroflux.operators.validate import decode_records as _decode
from agroflux.operators.validate import filter_field_count as _filter_field_count
from agroflux.operators.validate import filter_known_sensors as _filter_known
from agroflux.operators.validate import normalize_sensor_id as _normalize
from agroflux.operators.validate import parse_measurements as _parse_measurements
from agroflux.operators.validate import payload_time_field, revalidate_rejects
from agroflux.operators.validate import sensor_readings as _sensor_readings
from agroflux.plans.workspace import new_run_dir
from agroflux.sources.registry import read_registry_json, write_registry_json
from agroflux.sources.tables import TableSet

TH = TEMPERATURE_HUMIDITY.topic


def _tables(spark: SparkSession, tables_dir: str) -> TableSet:
    return TableSet(spark, tables_dir)


def _labelled(spark: SparkSession, tables_dir: str, topics: list[str] | None = None) -> DataFrame:
    t = _tables(spark, tables_dir)
    return label_records(t.feed_records(), t.sensor_ids(), topics)


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sensor_readings(_labelled(spark, tables_dir, [TH]))


def _flat_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _flatten(_tables(spark, tables_dir).zone_registry())


# --- registry ---------------------------------------------------------------


def zones_json_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the registry as one multi-line JSON document and read it back with its fixed schema."""
    path = new_run_dir(spark, "zones_json") + "/zones"
    write_registry_json(_tables(spark, tables_dir).zone_registry(), path)
    return read_registry_json(spark, path)


def explode_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _explode_zones(_tables(spark, tables_dir).zone_registry())


def flatten_zone_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _flat_registry(spark, tables_dir)


def registry_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start-up job: registry JSON in, flat sensor placement table out (stored for reuse)."""
    run = new_run_dir(spark, "registry_load")
    write_registry_json(_tables(spark, tables_dir).zone_registry(), f"{run}/zones")
    flat = _flatten(read_registry_json(spark, f"{run}/zones"))
    flat.write.parquet(f"{run}/zone_sensors")
    return spark.read.schema(flat.schema).parquet(f"{run}/zone_sensors").select(*FLAT_REGISTRY_COLUMNS)


def multi_zone_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _multi_zone(_flat_registry(spark, tables_dir))


def registry_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return _registry_issues(t.zone_registry(), t.sensor_ids())


# --- validation steps -------------------------------------------------------


def decode_records(spark: SparkSession, tables_dir: str, topic: str = TH) -> DataFrame:
    return _decode(_tables(spark, tables_dir).feed_records(), topic)


def normalize_sensor_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return _normalize(_decode(t.feed_records(), TH), t.sensor_ids()).select("token", "timestamp", "sensorId")


def _known(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return _filter_known(_normalize(_decode(t.feed_records(), TH), t.sensor_ids()))


def filter_known_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _known(spark, tables_dir).select("value_text", "timestamp", "sensorId")


def filter_field_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _filter_field_count(_known(spark, tables_dir)).select("value_text", "timestamp", "sensorId")


def parse_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    counted = _filter_field_count(_known(spark, tables_dir))
    return _parse_measurements(counted).select("sensorId", "timestamp", "temperature", "humidity")


def validate_temperature_humidity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_view(_labelled(spark, tables_dir, [TH]), TH)


def validate_co2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_view(_labelled(spark, tables_dir, [CO2.topic]), CO2.topic)


def validate_soil_moisture(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_view(_labelled(spark, tables_dir, [SOIL_MOISTURE.topic]), SOIL_MOISTURE.topic)


def sensor_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _readings(spark, tables_dir)


def parse_payload_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payload_time_field(_tables(spark, tables_dir).feed_records())


def unknown_sensor_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unknown-sensor rejects on the temperature feed, each stored row counted once."""
    labelled = _labelled(spark, tables_dir, [TH])
    return labelled.agg(F.count_if(F.col("status") == UNKNOWN_SENSOR).alias("unknown_sensor_count"))


# --- enrichment, dedup and aggregates ----------------------------------------


def enrich_with_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _enrich(_readings(spark, tables_dir), _flat_registry(spark, tables_dir))


def _dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    ok = ok_rows(_labelled(spark, tables_dir, [TH]))
    ok = ok.select("value_text", "sensorId", "timestamp", "temperature", "humidity")
    return earliest_copy(ok)


def dedup_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dedup(spark, tables_dir)


def hourly_avg_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature per sensor and UTC clock hour, every stored clean reading counted."""
    return windowed_mean(_readings(spark, tables_dir), "temperature", "avg_temperature")


def hourly_avg_humidity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windowed_mean(_readings(spark, tables_dir), "humidity", "avg_humidity")


def hourly_avg_temperature_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windowed_mean(_dedup(spark, tables_dir), "temperature", "avg_temperature", count="readings")


def hourly_avg_co2(spark: SparkSession, tables_dir: str) -> DataFrame:
    ok = ok_rows(_labelled(spark, tables_dir, [CO2.topic]))
    return windowed_mean(ok, "co2", "avg_co2", time="event_time")


def hourly_avg_soil_moisture(spark: SparkSession, tables_dir: str) -> DataFrame:
    ok = ok_rows(_labelled(spark, tables_dir, [SOIL_MOISTURE.topic]))
    return windowed_mean(ok, "soilMoisture", "avg_soil_moisture", time="event_time")


def hourly_avg_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    enriched = _enrich(_readings(spark, tables_dir), _flat_registry(spark, tables_dir))
    zoned = enriched.where(F.col("zoneCode").isNotNull())
    return windowed_mean(zoned, "temperature", "avg_temperature", keys=("zoneCode", "zoneId"), count="readings")


def daily_sensor_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _daily_summary(_dedup(spark, tables_dir))


def daily_zone_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and zone: count and range of clean readings, each reading counted once."""
    return _daily_zone_summary(_enrich(_dedup(spark, tables_dir), _flat_registry(spark, tables_dir)))


def daily_feed_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed, sensor and UTC day: count and range of the feed's measurement, copies counted once.

    Event time is the record time on the temperature feed (measurement:
    temperature) and the payload time on the CO2 and soil feeds.
    """
    ok = ok_rows(_labelled(spark, tables_dir))
    value = F.coalesce("temperature", "co2", "soilMoisture")
    rows = ok.select("value_text", "topic", "sensorId", feed_event_time().alias("event_time"), value.alias("value"))
    first = earliest_copy(rows, time="event_time")
    return _daily_feed_summary(first)


# --- encoding and publishing --------------------------------------------------


def _ok_feed(spark: SparkSession, tables_dir: str, topic: str) -> DataFrame:
    return ok_rows(feed_view(_labelled(spark, tables_dir, [topic]), topic))


def encode_readings(spark: SparkSession, tables_dir: str, topic: str = TH) -> DataFrame:
    return _encode(_ok_feed(spark, tables_dir, topic), _tables(spark, tables_dir).sensor_ids(), topic)


def encoded_all_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encoded records of the three feeds from a single pass over the records."""
    from agroflux.operators.encode import encode_all_feeds

    return encode_all_feeds(ok_rows(_labelled(spark, tables_dir)), _tables(spark, tables_dir).sensor_ids())


def publish_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode clean readings of all feeds and publish them per topic, keyed by sensor."""
    path = new_run_dir(spark, "publish_readings") + "/records"
    publish_records(encoded_all_feeds(spark, tables_dir), path)
    stored = spark.read.schema("key binary, value binary, topic string").parquet(path)
    key, value = F.col("key").cast("string"), F.col("value").cast("string")
    return stored.select("topic", key.alias("key"), value.alias("value"))


# --- cross-feed tables and reports ---------------------------------------------


ALL_FEEDS_COLUMNS = [
    "topic",
    "sensorId",
    "timestamp",
    "temperature",
    "humidity",
    "co2",
    "soilMoisture",
    "zoneCode",
    "zoneId",
    "sensorLatitude",
    "sensorLongitude",
    "sensorType",
]


def all_feeds_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    ok = ok_rows(_labelled(spark, tables_dir)).select(
        "topic", "sensorId", feed_event_time().alias("timestamp"), "temperature", "humidity", "co2", "soilMoisture"
    )
    return _enrich(ok, _flat_registry(spark, tables_dir)).select(*ALL_FEEDS_COLUMNS)


def all_feeds_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean readings of all feeds in one zone-enriched table, partitioned by topic."""
    path = new_run_dir(spark, "all_feeds_readings") + "/readings"
    readings = all_feeds_enriched(spark, tables_dir)
    readings.write.partitionBy("topic").parquet(path)
    return spark.read.schema(readings.schema).parquet(path).select(*ALL_FEEDS_COLUMNS)


def reject_counts_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.reject_counts_by_status(_labelled(spark, tables_dir))


def quarantine_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set rejected records aside, raw bytes kept, in a table of their own by topic."""
    path = new_run_dir(spark, "quarantine_rejects") + "/quarantine"
    rejects = quality.quarantine_rows(_labelled(spark, tables_dir))
    rejects.write.partitionBy("topic").parquet(path)
    return spark.read.schema(rejects.schema).parquet(path).select(*quality.QUARANTINE_COLUMNS)


def resend_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.resend_report(_labelled(spark, tables_dir))


def unknown_token_top(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return quality.unknown_token_top(_labelled(spark, tables_dir), k)


def stale_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.stale_sensors(_labelled(spark, tables_dir), _tables(spark, tables_dir).sensor_ids())


def sensor_feed_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.sensor_feed_mismatch(_labelled(spark, tables_dir), _tables(spark, tables_dir).sensor_ids())


def unregistered_sensor_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unregistered_sensor_readings(_labelled(spark, tables_dir), _flat_registry(spark, tables_dir))


def sensor_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.sensor_coverage(_labelled(spark, tables_dir))


def payload_clock_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.payload_clock_skew(_labelled(spark, tables_dir, [CO2.topic, SOIL_MOISTURE.topic]))


def approx_active_sensors_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.approx_active_sensors_hourly(_labelled(spark, tables_dir))


def approx_temperature_quantiles_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    enriched = _enrich(_readings(spark, tables_dir), _flat_registry(spark, tables_dir))
    return quality.approx_temperature_quantiles_by_zone(enriched)


def approx_delivery_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.approx_delivery_delay_quantiles(_labelled(spark, tables_dir, [CO2.topic, SOIL_MOISTURE.topic]))


def offset_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.offset_coverage(_tables(spark, tables_dir).feed_records())


def late_record_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_record_report(_tables(spark, tables_dir).feed_records())


# --- zones and recovered records -------------------------------------------------


def zone_climate_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature, humidity, CO2 and soil moisture of every zone, hour by hour, each reading counted once."""
    return zones.zone_climate(ok_rows(_labelled(spark, tables_dir)), _flat_registry(spark, tables_dir))


def zone_peer_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each temperature sensor's hourly means stray from the median of its zone."""
    hourly = hourly_avg_temperature_clean(spark, tables_dir)
    return zones.peer_deviation(hourly, _flat_registry(spark, tables_dir))


def recover_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose token was misspelled by case or blanks only, read again; the recovered are stored apart."""
    t = _tables(spark, tables_dir)
    found = revalidate_rejects(_labelled(spark, tables_dir), t.sensor_ids())
    path = new_run_dir(spark, "recover_rejects")
    found.withColumn("recovered", F.col("status") == "ok").write.partitionBy("recovered").parquet(path)
    return spark.read.schema(found.schema).parquet(path)


def zone_conditions_at_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each temperature reading beside the newest CO2 and soil moisture of its zone, from a stored timeline."""
    timeline = zones.zone_timeline(ok_rows(_labelled(spark, tables_dir)), _flat_registry(spark, tables_dir))
    path = new_run_dir(spark, "zone_timeline")
    timeline.write.parquet(path)
    return zones.conditions_at_readings(spark.read.schema(timeline.schema).parquet(path))


def stuck_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The longest run of equal readings that each sensor sent of each measurement."""
    return runs.longest_runs(ok_rows(_labelled(spark, tables_dir)))
