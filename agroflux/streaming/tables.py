"""Stored feed tables written from the labelled record stream.

* Raw zone tables: every clean, zone-enriched record of one feed, stored once
  per broker record (topic, partition, offset), re-sent copies kept,
  partitioned by date.
* Merge tables: each distinct payload of one feed stored once, from its
  earliest copy; later copies and replays are not inserted, and a stored
  copy is replaced when an earlier one arrives in a later batch.
* Quarantine: every rejected record with its reason and raw bytes,
  partitioned by topic and then by the UTC date of the record time.

* Latest readings: the newest clean reading per sensor and feed.

All are ``foreachBatch`` writers built on ``insert_absent``, ``merge_earliest``
and ``keep_latest``, so a replayed batch, a restart or a replayed broker
record leaves the table as it is. Each keeps one writer per table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agroflux.functions.text import payload_fields
from agroflux.functions.times import parse_payload_time, utc_date
from agroflux.operators.dedup import earliest_copy
from agroflux.operators.enrich import enrich_with_zones
from agroflux.operators.feeds import feed
from agroflux.operators.quality import QUARANTINE_COLUMNS
from agroflux.operators.validate import OK, UNKNOWN_SENSOR
from agroflux.streaming.sinks import insert_absent, keep_latest, merge_earliest, overwrite_batch

BatchWriter = Callable[[DataFrame, int], None]


def _reading_columns(topic: str) -> list[str]:
    spec = feed(topic)
    if spec.payload_event_time:
        return ["sensorId", "timestamp", "event_time", *spec.measures]
    return ["sensorId", "timestamp", *spec.measures]


def raw_zone_rows(labelled: DataFrame, flat_registry: DataFrame, topic: str) -> DataFrame:
    """Clean records of ``topic``, one per broker record, enriched and dated.

    Columns: ``partition, offset, value_text``, the feed's reading columns,
    the five placement columns and ``date`` (UTC date of the event time).
    """
    ok = labelled.where((F.col("topic") == topic) & (F.col("status") == OK))
    return _placed_records(ok.dropDuplicates(["partition", "offset"]), flat_registry, topic)


def _placed_records(clean: DataFrame, flat_registry: DataFrame, topic: str) -> DataFrame:
    records = clean.select("partition", "offset", "value_text", *_reading_columns(topic))
    enriched = enrich_with_zones(records, flat_registry)
    return enriched.withColumn("date", utc_date(F.col(feed(topic).event_time_column)))


def merge_zone_rows(labelled: DataFrame, flat_registry: DataFrame, topic: str) -> DataFrame:
    """Clean records of ``topic``, one per distinct payload (earliest copy), enriched and dated."""
    spec = feed(topic)
    ok = labelled.where((F.col("topic") == topic) & (F.col("status") == OK))
    first = earliest_copy(ok.select("value_text", *_reading_columns(topic)))
    enriched = enrich_with_zones(first, flat_registry)
    dated = enriched.withColumn("date", utc_date(F.col(spec.event_time_column)))
    if spec.payload_event_time:
        return dated
    # The day that the payload itself names is the same for all its copies; those that name none share one.
    named = utc_date(parse_payload_time(F.get(payload_fields(F.col("value_text")), spec.field_count - 1)))
    return dated.withColumn("payload_date", F.coalesce(named, F.lit("1970-01-01").cast("date")))


def _storing(rows_of: Callable[[DataFrame], DataFrame], store: Callable[[DataFrame], None]) -> BatchWriter:
    """Keep just the rows and columns to be stored while the table is looked up and written."""

    def run(batch: DataFrame, batch_id: int) -> None:
        rows = rows_of(batch).persist()
        try:
            store(rows)
        finally:
            rows.unpersist()

    return run


def raw_zone_writer(path: str, flat_registry: DataFrame, topic: str) -> BatchWriter:
    """Batch writer of a raw zone table at ``path`` for one feed."""

    def store(rows: DataFrame) -> None:
        insert_absent(rows, path, ["partition", "offset"], partition_by=["date"], prune_on="date")

    return _storing(lambda batch: raw_zone_rows(batch, flat_registry, topic), store)


def merge_zone_writer(path: str, flat_registry: DataFrame, topic: str) -> BatchWriter:
    """Batch writer of a merge table at ``path``: insert payloads not stored yet."""

    # Copies of a payload are looked for by a date that they share. On payload-timed feeds that is the table's own;
    # elsewhere copies may lie on both sides of midnight, so folders are parted further by the payload's day.
    fixed = feed(topic).payload_event_time
    folders, lookup = (["date"], "date") if fixed else (["date", "payload_date"], "payload_date")

    def store(rows: DataFrame) -> None:
        merge_earliest(rows, path, "value_text", "timestamp", folders, lookup)

    return _storing(lambda batch: merge_zone_rows(batch, flat_registry, topic), store)


def quarantine_rows_of(labelled: DataFrame) -> DataFrame:
    """Rejected records, once per broker record, dated by record time."""
    rejects = labelled.where(F.col("status") != OK).select(*QUARANTINE_COLUMNS)
    return rejects.dropDuplicates(["topic", "partition", "offset"]).withColumn("date", utc_date(F.col("timestamp")))


def quarantine_writer(path: str) -> BatchWriter:
    """Batch writer of the quarantine table: rejected records, once per broker record."""

    def store(rows: DataFrame) -> None:
        # A replayed record carries its original record time, so it lands in
        # the same date folder: only the batch's dates are checked for keys.
        insert_absent(rows, path, ["topic", "partition", "offset"], partition_by=["topic", "date"], prune_on="date")

    return _storing(quarantine_rows_of, store)


def ingest_writer(raw_path: str, quarantine_path: str, totals_path: str, flat_registry: DataFrame, topic: str) -> BatchWriter:
    """Batch writer of one feed's whole ingest: clean records to its raw table, all others to its part of the quarantine.

    Each feed has a folder of its own under the quarantine, so that several
    streams can write to it at once. Rejects carry the batch that stored them,
    which tells how many unknown sensors were new in a batch, also when it is
    replayed; the numbers add up under ``totals_path``.
    """
    own = f"{quarantine_path}/topic={topic}"
    clean = F.col("status") == OK
    # The raw bytes are stored for rejects only.
    kept = {"value": F.when(~clean, F.col("value")), "clean": clean}
    columns = list(dict.fromkeys([*QUARANTINE_COLUMNS, *_reading_columns(topic), "clean"]))

    def run(batch: DataFrame, batch_id: int) -> None:
        # Both tables are filled from the same rows, so that a batch is read, parsed and freed of copies once.
        records = batch.withColumns(kept).select(*columns).dropDuplicates(["partition", "offset", "clean"]).persist()
        try:
            readings = _placed_records(records.where("clean"), flat_registry, topic)
            insert_absent(readings, raw_path, ["partition", "offset"], partition_by=["date"], prune_on="date")
            rejects = records.where("not clean").select(*QUARANTINE_COLUMNS[1:], utc_date(F.col("timestamp")).alias("date"))
            rejects = rejects.withColumn("batch_id", F.lit(batch_id))
            insert_absent(rejects, own, ["partition", "offset"], partition_by=["date"], prune_on="date")
            dates = [r[0] for r in rejects.select("date").distinct().collect()]
        finally:
            records.unpersist()
        stored = batch.sparkSession.read.schema(rejects.schema).parquet(own) if dates else rejects
        new = stored.where(F.col("date").isin(dates) & (F.col("batch_id") == batch_id) & (F.col("status") == UNKNOWN_SENSOR))
        overwrite_batch(new.agg(F.count(F.lit(1)).alias("unknown_sensors")), f"{totals_path}/topic={topic}", batch_id)

    return run


# What is stored per sensor and feed in the table of latest readings; records are ordered by the middle three.
LATEST_KEYS, RECORD_ORDER = ["topic", "sensorId"], ["timestamp", "partition", "offset"]
LATEST_COLUMNS = [*LATEST_KEYS, *RECORD_ORDER, "temperature", "humidity", "co2", "soilMoisture"]


def latest_readings_writer(path: str) -> BatchWriter:
    """Batch writer of the latest clean reading of every sensor on each feed."""

    def run(batch: DataFrame, batch_id: int) -> None:
        clean = batch.where(F.col("status") == OK).select(*LATEST_COLUMNS)
        keep_latest(clean, path, LATEST_KEYS, RECORD_ORDER, batch_id)

    return run
