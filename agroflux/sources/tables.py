"""The stored tables of one deployment, one Parquet table per name under a folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

FEED_RECORDS = "feed_records"
SENSOR_IDS = "sensor_ids"
ZONE_REGISTRY = "zone_registry"


@dataclass(frozen=True)
class TableSet:
    """Tables ``<root>/<name>.parquet`` as the ingest jobs store them."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def feed_records(self) -> DataFrame:
        from agroflux.sources.feed_records import read_feed_records

        return read_feed_records(self.spark, self.path(FEED_RECORDS))

    def sensor_ids(self) -> DataFrame:
        return self.table(SENSOR_IDS).select("token", "sensorId", "topic")

    def zone_registry(self) -> DataFrame:
        return self.table(ZONE_REGISTRY).select("zonas")
