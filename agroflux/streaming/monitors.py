"""Streaming monitors: validated readings into event-time aggregates.

Each builder takes a stream of broker records (see
``agroflux.sources.read_feed_stream``) and returns a streaming DataFrame; the
caller chooses the sink. The registry and the sensor map are static sides of
stream-static joins, loaded once and cached.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agroflux.operators.aggregate import windowed_mean
from agroflux.operators.enrich import enrich_with_zones
from agroflux.operators.feeds import MEASURE_FEEDS, SOIL_MOISTURE, TEMPERATURE_HUMIDITY
from agroflux.operators.validate import OK, UNKNOWN_SENSOR, label_records, sensor_readings

DEFAULT_WINDOW = "1 hour"
DEFAULT_LATENESS = "5 minutes"


def labelled_stream(records: DataFrame, sensor_ids: DataFrame, topics: list[str] | None = None) -> DataFrame:
    """Every record labelled by its feed's validator (see ``label_records``)."""
    return label_records(records, sensor_ids, topics)


def count_unknown_once(labelled: DataFrame, name: str = "unknown_sensors") -> DataFrame:
    """Attach a per-batch observed metric with the unknown-sensor rejects.

    The metric is computed once per micro-batch as part of the query itself,
    so it never counts a record twice, however many sinks or actions follow.
    It is reported in ``StreamingQueryProgress.observedMetrics``.
    """
    return labelled.observe(name, F.count_if(F.col("status") == UNKNOWN_SENSOR).alias("unknown_sensor_count"))


def process_sensor_data(
    labelled: DataFrame,
    field: str = "temperature",
    *,
    window: str = DEFAULT_WINDOW,
    lateness: str = DEFAULT_LATENESS,
    keys: tuple[str, ...] = ("sensorId",),
    out: str = "avg_value",
) -> DataFrame:
    """Closed windowed mean of one measurement per window and ``keys``.

    Takes labelled records; keeps ok rows of ``field``'s feed with a non-null
    ``field``. Event time is the record time on the temperature feed and the
    payload time otherwise. Windows close once the watermark (the greatest
    event time seen, less ``lateness``) passes their end; in append mode each
    closed window is written once, and later readings for it are dropped.
    """
    spec = MEASURE_FEEDS.get(field)
    if spec is None:
        raise ValueError(f"unknown measurement {field!r}; expected one of {sorted(MEASURE_FEEDS)}")
    time = spec.event_time_column
    rows = labelled.where((F.col("topic") == spec.topic) & (F.col("status") == OK) & F.col(field).isNotNull())
    rows = rows.select(*keys, time, field).withWatermark(time, lateness)
    return windowed_mean(rows, field, out, time=time, keys=keys, length=window)


def hourly_by_zone_stream(
    readings: DataFrame, flat_registry: DataFrame, *, lateness: str = DEFAULT_LATENESS
) -> DataFrame:
    """Closed hourly mean temperature per zone: readings joined to the static registry.

    The watermark is declared on the readings, before the join, so it follows
    every clean reading, placed or not; unplaced rows are then left out.
    """
    watermarked = readings.withWatermark("timestamp", lateness)
    enriched = enrich_with_zones(watermarked, flat_registry).where(F.col("zoneCode").isNotNull())
    rows = enriched.select("zoneCode", "zoneId", "timestamp", "temperature")
    return windowed_mean(rows, "temperature", "avg_temperature", keys=("zoneCode", "zoneId"), count="readings")


def dedup_readings_stream(labelled: DataFrame, *, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Clean temperature readings with re-sent copies dropped, keyed by payload text.

    The dedup state holds a payload only until the watermark passes its first
    copy's time plus ``lateness``, so it stays bounded. Copies further apart
    than that, in different triggers, may both survive.
    """
    ok = labelled.where((F.col("topic") == TEMPERATURE_HUMIDITY.topic) & (F.col("status") == OK))
    rows = ok.select("value_text", "sensorId", "timestamp", "temperature", "humidity")
    return rows.withWatermark("timestamp", lateness).dropDuplicatesWithinWatermark(["value_text"])


def hourly_complete(readings: DataFrame) -> DataFrame:
    """Hourly mean temperature per sensor, all hours kept in state (complete mode)."""
    return windowed_mean(readings, "temperature", "avg_temperature")


def status_counts(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("topic", "status").agg(F.count(F.lit(1)).alias("records"))


def per_batch_monitor(
    labelled: DataFrame,
    flat_registry: DataFrame,
    averages_path: str,
    counts_path: str,
    checkpoint: str,
    *,
    trigger: str | dict | None = None,
):
    """The monitor as first deployed: each micro-batch on its own.

    Per batch: count the unknown-sensor rejects, enrich the clean readings
    from the registry and average them by hour and sensor. A window spread
    over several batches is emitted once per batch with that batch's partial
    mean. Both outputs are stored per batch id, so a replayed batch rewrites
    its own rows and the running total is the sum of the stored counts.

    No state is kept, so a batch is shuffled into the session's own number of
    partitions, and a busy sensor's readings are split over several tasks.
    """
    from agroflux.streaming.sinks import foreach_batch_sink, overwrite_batch

    # Chosen before the sink: a batch function gets every column of the stream, through every shuffle before it.
    needed = labelled.select("topic", "status", "sensorId", "timestamp", "temperature", "humidity")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        # The means are grouped by sensor too, so without this a busy sensor would stay in one task after the join.
        # The session is the stream's own copy.
        batch.sparkSession.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        rows = batch.persist()
        try:
            unknown = rows.agg(F.count_if(F.col("status") == UNKNOWN_SENSOR).alias("unknown_sensor_count"))
            overwrite_batch(unknown, counts_path, batch_id)
            enriched = enrich_with_zones(sensor_readings(rows), flat_registry)
            overwrite_batch(windowed_mean(enriched, "temperature", "avg_temperature"), averages_path, batch_id)
        finally:
            rows.unpersist()

    return foreach_batch_sink(needed, per_batch, checkpoint=checkpoint, trigger=trigger)


def dry_heat_alerts(
    soil: DataFrame,
    air: DataFrame,
    flat_registry: DataFrame,
    *,
    dry_below: float = 20.0,
    hot_above: float = 30.0,
    near_seconds: int = 600,
    lateness: str = DEFAULT_LATENESS,
) -> DataFrame:
    """Dry soil readings with a hot air reading of their zone at most ``near_seconds`` before or after.

    ``soil`` and ``air`` are labelled streams. A soil reading stands at its
    payload time and alerts once per zone, however often it was sent; an air
    reading stands at its record time. Infinite values are broken readings and
    raise nothing. State is kept for ``near_seconds`` plus ``lateness``.
    """
    placed = flat_registry.where("zoneCode is not null").select("zoneCode", "zoneId", "sensorId").distinct()
    # As one column, a zone without a name is still equal to itself.
    zones = placed.select("sensorId", F.struct("zoneCode", "zoneId").alias("zone"))

    def slot(time: str) -> F.Column:
        return F.floor(F.unix_seconds(time) / near_seconds)

    # Adding zero makes -0.0 and 0.0 one value.
    moisture, infinite = (F.col("soilMoisture") + 0.0).alias("soilMoisture"), float("inf")
    dry = (
        soil.where((F.col("topic") == SOIL_MOISTURE.topic) & (F.col("status") == OK))
        .select("sensorId", "event_time", moisture)
        .withWatermark("event_time", lateness)
        .where((F.col("soilMoisture") < dry_below) & (F.col("soilMoisture") > -infinite))
        .join(zones, "sensorId")
        .dropDuplicates(["zone", "sensorId", "event_time", "soilMoisture"])
        .withColumn("slot", slot("event_time"))
    )
    # Each hot reading is offered to its own and both neighbouring slots, so that a busy zone is dealt to many tasks.
    slots = F.sequence(slot("timestamp") - 1, slot("timestamp") + 1)
    hot = (
        air.where((F.col("topic") == TEMPERATURE_HUMIDITY.topic) & (F.col("status") == OK))
        .select("sensorId", "timestamp", "temperature")
        .withWatermark("timestamp", lateness)
        .where((F.col("temperature") > hot_above) & (F.col("temperature") < infinite))
        .join(zones, "sensorId")
        .select(F.col("zone").alias("hot_zone"), F.col("timestamp").alias("hot_time"), F.explode(slots).alias("hot_slot"))
    )
    near = F.expr(f"interval {near_seconds} seconds")
    together = (
        (F.col("zone") == F.col("hot_zone"))
        & (F.col("slot") == F.col("hot_slot"))
        & (F.col("hot_time") >= F.col("event_time") - near)
        & (F.col("hot_time") <= F.col("event_time") + near)
    )
    return dry.join(hot, together, "left_semi").select("zone.*", "sensorId", "event_time", "soilMoisture")
