"""Structured Streaming jobs over the stored broker records.

Every function takes ``(spark, tables_dir)``, streams ``feed_records`` from
its start with ``trigger(availableNow=True)`` into a new run folder under the
session's shared work folder, waits for the query and returns what its sink
stored. The same builders run unchanged against a broker
(``read_feed_stream(source="kafka")``) with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from agroflux.functions.text import decode_payload, first_field
from agroflux.operators.aggregate import windowed_mean
from agroflux.operators.feeds import CO2, FEEDS, MEASURE_FEEDS, SOIL_MOISTURE, TEMPERATURE_HUMIDITY
from agroflux.operators.registry import flatten_zone_sensors
from agroflux.operators.validate import UNKNOWN_SENSOR, label_records, sensor_readings
from agroflux.plans.workspace import new_run_dir
from agroflux.sources.feed_records import FEED_RECORD_SCHEMA, read_feed_stream
from agroflux.sources.tables import FEED_RECORDS, TableSet
from agroflux.streaming import monitors, sinks
from agroflux.streaming.sinks import await_queries, overwrite_batch, table_location
from agroflux.streaming.tables import (
    LATEST_COLUMNS,
    LATEST_KEYS,
    RECORD_ORDER,
    ingest_writer,
    latest_readings_writer,
    merge_zone_rows,
    merge_zone_writer,
    quarantine_rows_of,
    quarantine_writer,
    raw_zone_rows,
    raw_zone_writer,
)

TH = TEMPERATURE_HUMIDITY.topic
AVAILABLE_NOW = "available_now"


def _state_partitions(spark: SparkSession) -> int:
    """State partitions of a replay started here: one per core of the cluster.

    The state of these jobs is bounded by the watermark (or by hours times
    sensors), so it needs the cluster's parallelism, not the session's batch
    shuffle default.
    """
    return spark.sparkContext.defaultParallelism


def _records(
    spark: SparkSession, tables_dir: str, topics: list[str] | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    path = TableSet(spark, tables_dir).path(FEED_RECORDS)
    return read_feed_stream(spark, path, topics=topics, max_files_per_trigger=max_files_per_trigger)


def _labelled(
    spark: SparkSession, tables_dir: str, topics: list[str] | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    records = _records(spark, tables_dir, topics, max_files_per_trigger)
    return monitors.labelled_stream(records, TableSet(spark, tables_dir).sensor_ids(), topics)


def _flat_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Loaded once per query and cached: every micro-batch joins the same copy.
    return flatten_zone_sensors(TableSet(spark, tables_dir).zone_registry()).cache()


def _to_files(df: DataFrame, spark: SparkSession, name: str, state_on_disk: bool = False) -> DataFrame:
    """Append the stream to a Parquet file sink and return what it stored."""
    path, chk = table_location(new_run_dir(spark, name), name)
    q = sinks.stream_sink(
        df,
        fmt="parquet",
        path=path,
        checkpoint=chk,
        trigger=AVAILABLE_NOW,
        state_partitions=_state_partitions(spark),
        state_on_disk=state_on_disk,
    )
    await_queries([q])
    return spark.read.schema(df.schema).parquet(path)


def _each_batch(spark: SparkSession, df: DataFrame, fn, checkpoint: str, output_mode: str = "append") -> None:
    """Run ``fn`` on every micro-batch of ``df`` until the input is used up."""
    q = sinks.foreach_batch_sink(
        df,
        fn,
        checkpoint=checkpoint,
        trigger=AVAILABLE_NOW,
        output_mode=output_mode,
        state_partitions=_state_partitions(spark),
    )
    await_queries([q])


def _batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Per-batch output stored as ``<path>/batch_id=<id>``, read with its schema (empty if none)."""
    return spark.read.schema(StructType([*schema.fields, StructField("batch_id", IntegerType())])).parquet(path)


def _rename_avg(df: DataFrame, out: str) -> DataFrame:
    return df.select("window_start", "window_end", "sensorId", F.col("avg_value").alias(out))


# --- sources and stateless streams ---------------------------------------------


def stream_source(spark: SparkSession, tables_dir: str, topic: str = TH) -> DataFrame:
    """Subscribe to one feed topic and store its records exactly as received."""
    stored = _to_files(_records(spark, tables_dir, [topic]), spark, f"{topic}_records")
    return stored.select(*[F.col(f.name).cast(f.dataType) for f in FEED_RECORD_SCHEMA.fields])


def event_time_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with a 5-minute watermark declared; no stateful step follows, so nothing drops."""
    readings = sensor_readings(_labelled(spark, tables_dir, [TH])).withWatermark("timestamp", "5 minutes")
    stored = _to_files(readings, spark, "readings_watermarked")
    return stored.select("sensorId", "timestamp", "temperature", "humidity")


def stream_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One decoded-record stream per feed, each to its own sink; wait on the list of queries."""
    run = new_run_dir(spark, "stream_sink")
    queries, paths, schema = [], [], None
    for topic in FEEDS:
        labelled = _labelled(spark, tables_dir, [topic])
        labelled = labelled.select("topic", "partition", "offset", "timestamp", "value_text", "status")
        path, chk = table_location(run, topic)
        q = sinks.stream_sink(
            labelled, fmt="parquet", output_mode="append", trigger=AVAILABLE_NOW, path=path, checkpoint=chk
        )
        queries.append(q)
        paths.append(path)
        schema = labelled.schema
    await_queries(queries)
    return spark.read.schema(schema).parquet(*paths)


def foreach_batch_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings in append mode handed to a batch function with their batch id."""
    path, chk = table_location(new_run_dir(spark, "readings_batches"), "readings")

    def store(batch: DataFrame, batch_id: int) -> None:
        overwrite_batch(batch, path, batch_id)

    readings = sensor_readings(_labelled(spark, tables_dir, [TH]))
    _each_batch(spark, readings, store, chk)
    stored = _batches(spark, path, readings.schema)
    return stored.select("batch_id", "sensorId", "timestamp", "temperature", "humidity")


# --- per-batch monitor ----------------------------------------------------------


AVERAGES = StructType(
    [
        StructField("window_start", TimestampType()),
        StructField("window_end", TimestampType()),
        StructField("sensorId", StringType()),
        StructField("avg_temperature", DoubleType()),
    ]
)
COUNTS = StructType([StructField("unknown_sensor_count", LongType())])


def _per_batch_monitor(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    run = new_run_dir(spark, name)
    avg_path, chk = table_location(run, "hourly_avg")
    count_path = f"{run}/unknown_counts"
    q = monitors.per_batch_monitor(
        _labelled(spark, tables_dir, [TH]),
        _flat_registry(spark, tables_dir),
        avg_path,
        count_path,
        chk,
        trigger=AVAILABLE_NOW,
    )
    await_queries([q])
    return avg_path, count_path


def per_batch_hourly_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each micro-batch enriched and averaged on its own: partial means per batch."""
    avg_path, _ = _per_batch_monitor(spark, tables_dir, "per_batch_hourly_avg")
    stored = _batches(spark, avg_path, AVERAGES)
    return stored.select("batch_id", "window_start", "window_end", "sensorId", "avg_temperature")


def th_monitor_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monitor as first deployed: per-batch hourly means and the running unknown-sensor total."""
    avg_path, count_path = _per_batch_monitor(spark, tables_dir, "th_monitor_per_batch")
    # One row per micro-batch: a running sum over batch ids.
    counts = _batches(spark, count_path, COUNTS)
    so_far = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = counts.select("batch_id", F.sum("unknown_sensor_count").over(so_far).alias("unknown_sensor_total"))
    averages = _batches(spark, avg_path, AVERAGES)
    return averages.join(totals, on="batch_id", how="left").select(
        "batch_id", "window_start", "window_end", "sensorId", "avg_temperature", "unknown_sensor_total"
    )


# --- stateful monitors ------------------------------------------------------------


def process_sensor_data(
    spark: SparkSession,
    tables_dir: str,
    field: str = "temperature",
    window: str = "1 hour",
    lateness: str = "5 minutes",
    keys: tuple[str, ...] = ("sensorId",),
) -> DataFrame:
    """Closed windowed mean of one measurement per sensor, with a watermark, append mode."""
    labelled = _labelled(spark, tables_dir, [MEASURE_FEEDS[field].topic])
    out = monitors.process_sensor_data(labelled, field, window=window, lateness=lateness, keys=keys)
    return _to_files(out, spark, f"{field}_windowed").select("window_start", "window_end", *keys, "avg_value")


def th_hourly_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature records end to end into closed hourly means per sensor."""
    labelled = monitors.count_unknown_once(_labelled(spark, tables_dir, [TH]))
    out = monitors.process_sensor_data(labelled, "temperature", out="avg_temperature")
    return _to_files(out, spark, "th_hourly").select("window_start", "window_end", "sensorId", "avg_temperature")


def th_hourly_monitor_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly monitor with re-sent copies removed first, within the watermark.

    Records are read in stored order, so of the copies in one trigger the
    first to arrive is kept: the original, unless a re-send overtook it.
    """
    deduped = monitors.dedup_readings_stream(_labelled(spark, tables_dir, [TH]))
    out = windowed_mean(deduped, "temperature", "avg_temperature")
    stored = _to_files(out, spark, "th_hourly_dedup", state_on_disk=True)
    return stored.select("window_start", "window_end", "sensorId", "avg_temperature")


def hourly_avg_humidity_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rename_avg(process_sensor_data(spark, tables_dir, "humidity"), "avg_humidity")


def hourly_avg_co2_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rename_avg(process_sensor_data(spark, tables_dir, "co2"), "avg_co2")


def hourly_avg_soil_moisture_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rename_avg(process_sensor_data(spark, tables_dir, "soilMoisture"), "avg_soil_moisture")


def hourly_avg_by_zone_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean readings joined to the static registry, closed hourly means per zone."""
    readings = sensor_readings(_labelled(spark, tables_dir, [TH]))
    out = monitors.hourly_by_zone_stream(readings, _flat_registry(spark, tables_dir))
    return _to_files(out, spark, "hourly_by_zone").select(
        "window_start", "window_end", "zoneCode", "zoneId", "readings", "avg_temperature"
    )


def dry_heat_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zones whose soil is dry while their air is hot, from two streams joined in time."""
    soil, air = _labelled(spark, tables_dir, [SOIL_MOISTURE.topic]), _labelled(spark, tables_dir, [TH])
    alerts = monitors.dry_heat_alerts(soil, air, _flat_registry(spark, tables_dir))
    return _to_files(alerts, spark, "dry_heat_alerts", state_on_disk=True)


def dedup_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean temperature readings, re-sent copies dropped within the watermark."""
    out = monitors.dedup_readings_stream(_labelled(spark, tables_dir, [TH]))
    stored = _to_files(out, spark, "readings_dedup", state_on_disk=True)
    return stored.select("value_text", "sensorId", "timestamp", "temperature", "humidity")


def _complete_table(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Run a complete-mode aggregate; each batch replaces the stored result whole."""
    path, chk = table_location(new_run_dir(spark, name), name)

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    _each_batch(spark, df, replace, chk, output_mode="complete")
    return spark.read.schema(df.schema).parquet(path)


def hourly_avg_temperature_complete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly means with every hour kept in state and rewritten whole each trigger."""
    readings = sensor_readings(_labelled(spark, tables_dir, [TH]))
    return _complete_table(monitors.hourly_complete(readings), spark, "hourly_complete").select(
        "window_start", "window_end", "sensorId", "avg_temperature"
    )


def status_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per feed and status, kept current as records arrive."""
    return _complete_table(monitors.status_counts(_labelled(spark, tables_dir)), spark, "status_counts").select(
        "topic", "status", "records"
    )


def unknown_sensor_count_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running unknown-sensor total, stored after every batch; the latest total is returned."""
    path, chk = table_location(new_run_dir(spark, "unknown_sensor_totals"), "unknown_sensor_totals")
    labelled = _labelled(spark, tables_dir, [TH])
    total = labelled.where(F.col("status") == UNKNOWN_SENSOR).agg(F.count(F.lit(1)).alias("unknown_sensor_count"))

    def store(batch: DataFrame, batch_id: int) -> None:
        overwrite_batch(batch, path, batch_id)

    _each_batch(spark, total, store, chk, output_mode="update")
    # The total after the latest batch that reported one; zero if none did.
    totals = _batches(spark, path, COUNTS)
    latest = F.max_by("unknown_sensor_count", "batch_id")
    return totals.agg(F.coalesce(latest, F.lit(0)).cast("bigint").alias("unknown_sensor_count"))


def late_rows_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that the hourly monitor drops behind its watermark, per micro-batch of one stored file each.

    These are the engine's own counts. It counts after its partial aggregate,
    so late readings of one sensor and hour in one task are one row. A file is
    often a single split: its records are dealt to all cores before they are
    parsed. Those with one token stay together, however the file is split.
    """
    tables, cores = TableSet(spark, tables_dir), _state_partitions(spark)
    path = tables.path(FEED_RECORDS)
    records = _records(spark, tables_dir, [TH], max_files_per_trigger=1)
    dealt = records.repartition(cores, first_field(decode_payload(F.col("value"))))
    # The query keeps the progress of every batch: one per file, and those that only move the watermark.
    kept = "spark.sql.streaming.numRecentProgressUpdates"
    before = spark.conf.get(kept)
    spark.conf.set(kept, str(100 + 2 * len(spark.read.parquet(path).inputFiles())))
    try:
        query = sinks.stream_sink(
            monitors.process_sensor_data(monitors.labelled_stream(dealt, tables.sensor_ids(), [TH])),
            fmt="noop",
            checkpoint=new_run_dir(spark, "late_rows"),
            trigger=AVAILABLE_NOW,
            state_partitions=cores,
        )
        await_queries([query])
        rows = [
            (p["batchId"], sum(op["numRowsDroppedByWatermark"] for op in p["stateOperators"]))
            for p in query.recentProgress
        ]
    finally:
        spark.conf.set(kept, before)
    return spark.createDataFrame(rows, "batch_id long, rows_dropped long")


# --- stored feed tables -------------------------------------------------------------


# Stored files that one micro-batch of a table job takes in, so that a backlog is never held at once.
FILES_PER_TRIGGER = 64


def _feed_table(
    spark: SparkSession,
    tables_dir: str,
    topic: str,
    table: str,
    writer_factory,
    rows_of,
    files_per_trigger: int = FILES_PER_TRIGGER,
) -> DataFrame:
    """Stream one feed into a stored feed table and return its content."""
    path, chk = table_location(new_run_dir(spark, table), table)
    registry = _flat_registry(spark, tables_dir)
    writer = writer_factory(path, registry, topic)
    schema = rows_of(_static_labelled(spark, tables_dir, topic), registry, topic).schema
    _each_batch(spark, _labelled(spark, tables_dir, [topic], files_per_trigger), writer, chk)
    return spark.read.schema(schema).parquet(path)


def _static_labelled(spark: SparkSession, tables_dir: str, topic: str | None = None) -> DataFrame:
    """The labelled records as a table, used only for their schema."""
    t = TableSet(spark, tables_dir)
    return label_records(t.feed_records(), t.sensor_ids(), [topic] if topic else None)


RAW_ZONE_COLUMNS = {
    TH: ["partition", "offset", "value_text", "sensorId", "timestamp", "temperature", "humidity"],
    CO2.topic: ["partition", "offset", "value_text", "sensorId", "timestamp", "event_time", "co2"],
    SOIL_MOISTURE.topic: ["partition", "offset", "value_text", "sensorId", "timestamp", "event_time", "soilMoisture"],
}
PLACEMENT = ["zoneCode", "zoneId", "sensorLatitude", "sensorLongitude", "sensorType", "date"]


def raw_temperature_humidity_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored = _feed_table(spark, tables_dir, TH, "raw_temperature_humidity_zone", raw_zone_writer, raw_zone_rows)
    return stored.select(*RAW_ZONE_COLUMNS[TH], *PLACEMENT)


def raw_co2_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored = _feed_table(spark, tables_dir, CO2.topic, "raw_co2_zone", raw_zone_writer, raw_zone_rows)
    return stored.select(*RAW_ZONE_COLUMNS[CO2.topic], *PLACEMENT)


def raw_soil_moisture_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    topic = SOIL_MOISTURE.topic
    stored = _feed_table(spark, tables_dir, topic, "raw_soil_moisture_zone", raw_zone_writer, raw_zone_rows)
    return stored.select(*RAW_ZONE_COLUMNS[topic], *PLACEMENT)


def temperature_humidity_zone_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored = _feed_table(spark, tables_dir, TH, "temperature_humidity_zone_merge", merge_zone_writer, merge_zone_rows)
    return stored.select(*RAW_ZONE_COLUMNS[TH][2:], *PLACEMENT)


def co2_zone_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored = _feed_table(spark, tables_dir, CO2.topic, "co2_zone_merge", merge_zone_writer, merge_zone_rows)
    return stored.select(*RAW_ZONE_COLUMNS[CO2.topic][2:], *PLACEMENT)


def soil_moisture_zone_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    topic = SOIL_MOISTURE.topic
    stored = _feed_table(spark, tables_dir, topic, "soil_moisture_zone_merge", merge_zone_writer, merge_zone_rows)
    return stored.select(*RAW_ZONE_COLUMNS[topic][2:], *PLACEMENT)


def quarantine_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected records of all feeds into a quarantine table that survives restarts."""
    path, chk = table_location(new_run_dir(spark, "quarantine"), "quarantine")
    labelled = _labelled(spark, tables_dir, max_files_per_trigger=FILES_PER_TRIGGER)
    _each_batch(spark, labelled, quarantine_writer(path), chk)
    schema = quarantine_rows_of(_static_labelled(spark, tables_dir)).schema
    stored = spark.read.schema(schema).parquet(path)
    return stored.select("topic", "partition", "offset", "timestamp", "value", "value_text", "status")


# --- the whole ingest ----------------------------------------------------------------


def ingest_feeds(spark: SparkSession, tables_dir: str, base: str, files_per_trigger: int = FILES_PER_TRIGGER) -> None:
    """Run all feeds' streams side by side until the stored records are used up.

    Under ``base`` they fill ``raw_<topic>``, ``quarantine`` and
    ``unknown_sensors`` (new ones per batch), each stream with a checkpoint
    of its own, so that the next call goes on where this one ended. If one
    stream fails, the others are stopped and its failure is raised.
    """
    registry = _flat_registry(spark, tables_dir)

    def start(topic: str) -> StreamingQuery:
        path, chk = table_location(base, f"raw_{topic}")
        writer = ingest_writer(path, f"{base}/quarantine", f"{base}/unknown_sensors", registry, topic)
        labelled = _labelled(spark, tables_dir, [topic], files_per_trigger)
        # Each partition writes a file per date, so there are no more of them than can run at once.
        partitions = _state_partitions(spark)
        return sinks.foreach_batch_sink(
            labelled, writer, checkpoint=chk, trigger=AVAILABLE_NOW, state_partitions=partitions
        )

    sinks.run_together(start(topic) for topic in FEEDS)


def ingest_accounts(spark: SparkSession, tables_dir: str, base: str) -> DataFrame:
    """What became of every record of each feed, counted in the tables that ``ingest_feeds`` fills."""
    registry, accounts = _flat_registry(spark, tables_dir), None
    reject_schema = "partition int, offset long, status string, batch_id int, date date"
    for topic in FEEDS:
        schema = raw_zone_rows(_static_labelled(spark, tables_dir, topic), registry, topic).schema
        raw = sinks.stored_rows(spark, f"{base}/raw_{topic}", schema).groupBy("partition", "offset").count()
        clean = raw.agg(F.count(F.lit(1)).alias("readings"), F.coalesce(F.sum("count"), F.lit(0)).alias("table_rows"))
        rejects = sinks.stored_rows(spark, f"{base}/quarantine/topic={topic}", reject_schema).agg(
            F.count(F.lit(1)).alias("quarantined"),
            F.count_if(F.col("status") == UNKNOWN_SENSOR).alias("unknown_sensors"),
        )
        # Two tables of one row each.
        both = clean.withColumn("topic", F.lit(topic)).join(rejects.withColumn("topic", F.lit(topic)), "topic")
        accounts = both if accounts is None else accounts.union(both)
    records = (F.col("readings") + F.col("quarantined")).alias("records")
    found = accounts.select("topic", records, "readings", "table_rows", "quarantined", "unknown_sensors")
    return found.where("records > 0")


def ingest_all_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ingest into new tables, and what became of every record."""
    base = new_run_dir(spark, "ingest")
    ingest_feeds(spark, tables_dir, base)
    return ingest_accounts(spark, tables_dir, base)


def current_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest clean reading of every sensor on each feed, from a table kept up to date by the stream."""
    path, chk = table_location(new_run_dir(spark, "current_readings"), "current_readings")
    labelled = _labelled(spark, tables_dir, max_files_per_trigger=FILES_PER_TRIGGER)
    _each_batch(spark, labelled, latest_readings_writer(path), chk)
    schema = _static_labelled(spark, tables_dir).select(*LATEST_COLUMNS).schema
    latest = sinks.latest_rows(sinks.stored_rows(spark, path, schema), LATEST_KEYS, RECORD_ORDER)
    return latest.drop("partition", "offset")
