"""Reports that set a zone's sensors side by side.

A sensor belongs to every zone that lists exactly its name; sensors in no
zone are left out. Zones without a number are no zones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agroflux.functions.times import hour_window
from agroflux.operators.dedup import earliest_copy, earliest_records
from agroflux.operators.feeds import TEMPERATURE_HUMIDITY
from agroflux.operators.validate import feed_event_time
from agroflux.plans.scan import latest_so_far

MEASURES = ("temperature", "humidity", "co2", "soilMoisture")


def _placements(flat_registry: DataFrame) -> DataFrame:
    return flat_registry.where("zoneCode is not null and sensorId is not null").select("sensorId", "zoneCode", "zoneId")


def zone_climate(readings: DataFrame, flat_registry: DataFrame) -> DataFrame:
    """Hourly means of all feeds per zone, one column each, null where a zone has no reading of a feed.

    ``readings`` are clean labelled records of any feeds. Copies of a payload
    count once, at the time of the earliest; a sensor listed twice in a zone
    counts twice.
    """
    kept = readings.select("value_text", "topic", "sensorId", "timestamp", "event_time", *MEASURES)
    once = earliest_copy(kept).withColumn("time", feed_event_time())
    # Averaged per sensor before the join, so that a hot sensor is a few rows by then.
    sums = [F.struct(F.sum(m).alias("total"), F.count(m).alias("n")).alias(m) for m in MEASURES]
    hourly = once.groupBy(hour_window(F.col("time")).alias("window"), "sensorId").agg(*sums)
    zoned = hourly.join(_placements(flat_registry), "sensorId")
    means = [F.try_divide(F.sum(f"{m}.total"), F.sum(f"{m}.n")).alias(f"avg_{m}") for m in MEASURES]
    found = zoned.groupBy("window", "zoneCode", "zoneId").agg(*means)
    start, end = F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")
    return found.select(start, end, "zoneCode", "zoneId", *[f"avg_{m}" for m in MEASURES])


def peer_deviation(hourly: DataFrame, flat_registry: DataFrame, *, least_sensors: int = 3) -> DataFrame:
    """Per zone and sensor: over how many hours, and how far, its hourly mean strays from the zone's median.

    Hours in which fewer than ``least_sensors`` of a zone's sensors have a
    finite mean don't count. Each sensor weighs the same.
    """
    value = F.col("avg_temperature")
    finite = hourly.where(~F.isnan(value) & (F.abs(value) != float("inf")))
    # One row per sensor of the zone: a few hundred at most in each window.
    peers = Window.partitionBy("window_start", "zoneCode", "zoneId")
    compared = finite.join(_placements(flat_registry).distinct(), "sensorId").select(
        "zoneCode",
        "zoneId",
        "sensorId",
        F.count(F.lit(1)).over(peers).alias("sensors"),
        (value - F.median(value).over(peers)).alias("deviation"),
    )
    return compared.where(F.col("sensors") >= least_sensors).groupBy("zoneCode", "zoneId", "sensorId").agg(
        F.count(F.lit(1)).alias("hours"),
        F.avg("deviation").alias("mean_deviation"),
        F.max(F.abs("deviation")).alias("max_abs_deviation"),
    )


def zone_timeline(readings: DataFrame, flat_registry: DataFrame) -> DataFrame:
    """Readings of all feeds, each counted once, with their ``zone`` and the ``time`` at which they hold.

    A sensor in several zones has a row in each. Temperature readings of
    sensors in no zone are kept with a null ``zone``; others have no use there.
    """
    once = earliest_records(readings, ["sensorId", "event_time", *MEASURES]).select("*", "record.*")
    # As one column, a zone without a name is still equal to itself.
    placed = _placements(flat_registry).distinct().select("sensorId", F.struct("zoneCode", "zoneId").alias("zone"))
    zoned = once.withColumn("time", feed_event_time()).join(placed, "sensorId", "left")
    useful = F.col("zone").isNotNull() | (F.col("topic") == TEMPERATURE_HUMIDITY.topic)
    return zoned.where(useful).select("zone", "time", "topic", "sensorId", "timestamp", "partition", "offset", *MEASURES)


def conditions_at_readings(timeline: DataFrame) -> DataFrame:
    """Every temperature reading of a ``zone_timeline`` beside its zone's newest CO2 and soil moisture.

    Of readings that hold at the same time, the one with the greatest
    partition and offset counts.
    """

    def newest(measure: str) -> F.Column:
        return F.when(F.col(measure).isNotNull(), F.struct("time", "partition", "offset", F.col(measure).alias("value")))

    kinds = {"latest_co2": newest("co2"), "latest_soil": newest("soilMoisture")}
    seen = latest_so_far(timeline.withColumns(kinds), ["zone"], "time", list(kinds))
    return seen.where(F.col("topic") == TEMPERATURE_HUMIDITY.topic).select(
        "partition",
        "offset",
        "sensorId",
        "timestamp",
        "temperature",
        "humidity",
        "zone.zoneCode",
        "zone.zoneId",
        F.col("latest_co2.value").alias("co2"),
        F.col("latest_co2.time").alias("co2_time"),
        F.col("latest_soil.value").alias("soilMoisture"),
        F.col("latest_soil.time").alias("soil_time"),
    )
