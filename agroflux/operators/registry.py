"""Zone registry: from the nested document to a flat sensor placement table.

The registry is a dimension: a few thousand sensors in a few hundred zones,
independent of how many readings arrive. It is one row, so flattening it is
a single small task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FLAT_REGISTRY_COLUMNS = [
    "zoneCode",
    "zoneId",
    "sensorCode",
    "sensorId",
    "sensorLatitude",
    "sensorLongitude",
    "sensorType",
]
# The registry columns a reading gains in enrichment (sensorCode is not carried).
PLACEMENT_COLUMNS = ["zoneCode", "zoneId", "sensorLatitude", "sensorLongitude", "sensorType"]


def explode_zones(registry: DataFrame) -> DataFrame:
    """One row per zone, including zones whose sensor list is empty or null."""
    return registry.select(F.explode("zonas").alias("zona")).select(
        F.col("zona.id").alias("zoneCode"),
        F.col("zona.nombre").alias("zoneId"),
        F.col("zona.sensores").alias("sensores"),
    )


def flatten_zone_sensors(registry: DataFrame) -> DataFrame:
    """One row per sensor entry of every zone, in seven columns.

    A zone with an empty or null list gives no row; a sensor listed in two
    zones gives two. Names, coordinates and types are kept as they are.
    """
    zones = explode_zones(registry)
    return zones.select("zoneCode", "zoneId", F.explode("sensores").alias("sensor")).select(
        "zoneCode",
        "zoneId",
        F.col("sensor.id").alias("sensorCode"),
        F.col("sensor.nombre").alias("sensorId"),
        F.col("sensor.latitud").alias("sensorLatitude"),
        F.col("sensor.longitud").alias("sensorLongitude"),
        F.col("sensor.tipo").alias("sensorType"),
    )


def multi_zone_sensors(flat: DataFrame) -> DataFrame:
    """Sensors placed more than once; enrichment doubles their readings."""
    return (
        flat.where(F.col("sensorId").isNotNull())
        .groupBy("sensorId")
        .agg(
            F.count(F.lit(1)).alias("placements"),
            F.array_sort(F.collect_list("zoneCode")).alias("zone_codes"),
        )
        .where(F.col("placements") >= 2)
    )


def registry_issues(registry: DataFrame, sensor_ids: DataFrame) -> DataFrame:
    """Registry defects that lose or double readings or lack placement data.

    ``issue`` is one of empty_zone, duplicate_sensor, no_coordinates, no_type,
    unknown_name and unplaced; one entry may have several.
    """
    cols = ["issue", "zoneCode", "zoneId", "sensorCode", "sensorId"]
    zones = explode_zones(registry)
    empty = zones.where(F.coalesce(F.size("sensores"), F.lit(-1)) <= 0).select(
        F.lit("empty_zone").alias("issue"),
        "zoneCode",
        "zoneId",
        F.lit(None).cast("bigint").alias("sensorCode"),
        F.lit(None).cast("string").alias("sensorId"),
    )
    flat = flatten_zone_sensors(registry)
    listed = F.count(F.lit(1)).over(Window.partitionBy("sensorId"))
    duplicate = (
        flat.where(F.col("sensorId").isNotNull())
        .withColumn("_n", listed)
        .where(F.col("_n") > 1)
        .select(F.lit("duplicate_sensor").alias("issue"), "zoneCode", "zoneId", "sensorCode", "sensorId")
    )
    no_coords = flat.where(F.col("sensorLatitude").isNull() | F.col("sensorLongitude").isNull()).select(
        F.lit("no_coordinates").alias("issue"), "zoneCode", "zoneId", "sensorCode", "sensorId"
    )
    no_type = flat.where(F.col("sensorType").isNull()).select(
        F.lit("no_type").alias("issue"), "zoneCode", "zoneId", "sensorCode", "sensorId"
    )
    known = sensor_ids.select("sensorId").distinct()
    unknown_name = flat.join(known, on="sensorId", how="left_anti").select(
        F.lit("unknown_name").alias("issue"), "zoneCode", "zoneId", "sensorCode", "sensorId"
    )
    unplaced = (
        sensor_ids.select("sensorId")
        .join(flat.select("sensorId").where(F.col("sensorId").isNotNull()).distinct(), on="sensorId", how="left_anti")
        .select(
            F.lit("unplaced").alias("issue"),
            F.lit(None).cast("bigint").alias("zoneCode"),
            F.lit(None).cast("string").alias("zoneId"),
            F.lit(None).cast("bigint").alias("sensorCode"),
            "sensorId",
        )
    )
    out = empty
    for part in (duplicate, no_coords, no_type, unknown_name, unplaced):
        out = out.unionByName(part.select(*cols))
    return out.select(*cols)
