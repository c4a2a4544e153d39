"""Enrichment of readings with their zone and sensor placement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agroflux.operators.registry import PLACEMENT_COLUMNS


def enrich_with_zones(
    readings: DataFrame,
    flat_registry: DataFrame,
) -> DataFrame:
    """Left-join readings to the flat registry on the exact ``sensorId`` text.

    Each reading gives one row per matching registry row (a sensor in two
    zones doubles), or one row with null placement columns when unregistered.
    The reading's own columns come first, unchanged, then the five placement
    columns. Works on a stream as a stream-static join.
    """
    placements = flat_registry.where(F.col("sensorId").isNotNull()).select("sensorId", *PLACEMENT_COLUMNS)
    joined = readings.join(placements, on="sensorId", how="left")
    return joined.select(*readings.columns, *PLACEMENT_COLUMNS)
