"""The zone registry document: zones, each with its list of sensors.

The document is multi-line JSON ``{"zonas": [...]}``. It is read with a fixed
nested schema so that ids stay 64-bit, coordinates stay doubles and an empty
or null sensor list survives as such.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SENSOR_ENTRY = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("nombre", T.StringType()),
        T.StructField("latitud", T.DoubleType()),
        T.StructField("longitud", T.DoubleType()),
        T.StructField("tipo", T.StringType()),
    ]
)
ZONE_ENTRY = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("nombre", T.StringType()),
        T.StructField("sensores", T.ArrayType(SENSOR_ENTRY)),
    ]
)
REGISTRY_SCHEMA = T.StructType([T.StructField("zonas", T.ArrayType(ZONE_ENTRY))])


def read_registry_json(spark: SparkSession, path: str) -> DataFrame:
    """Read the registry document(s) under ``path`` with the fixed schema."""
    return spark.read.schema(REGISTRY_SCHEMA).option("multiLine", "true").json(path)


def write_registry_json(registry: DataFrame, path: str) -> None:
    """Write a registry (one document per row) as JSON with nulls kept.

    Each document goes to a file of its own, so the multi-line reader sees
    exactly one document per file.
    """
    writer = registry.select("zonas").write.mode("errorifexists").option("ignoreNullFields", "false")
    writer.option("maxRecordsPerFile", 1).json(path)
