"""Raw broker records, read as a table or as a stream.

The record schema is the broker's: key and value bytes, topic, partition,
offset, record time and its type. It is fixed on read, never inferred.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEED_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
RECORD_COLUMNS = [f.name for f in FEED_RECORD_SCHEMA.fields]


def read_feed_records(spark: SparkSession, path: str) -> DataFrame:
    """Stored broker records as a bounded table."""
    return spark.read.schema(FEED_RECORD_SCHEMA).parquet(path).select(*RECORD_COLUMNS)


def read_feed_stream(
    spark: SparkSession,
    path: str,
    *,
    source: str = "files",
    topics: list[str] | None = None,
    options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Broker records as an unbounded stream, restartable from its checkpoint.

    ``source="kafka"`` subscribes to ``topics`` on the brokers named in
    ``options`` (``kafka.bootstrap.servers`` and friends) from the earliest
    retained offsets; the Kafka connector package must be on the classpath.
    ``source="files"`` reads stored records from the table at ``path``, one
    Parquet file or a folder of them. Both give the same seven columns.
    ``max_files_per_trigger`` spreads a backlog over several batches.
    """
    opts = dict(options or {})
    if source == "kafka":
        reader = spark.readStream.format("kafka").option("startingOffsets", "earliest")
        if topics:
            reader = reader.option("subscribe", ",".join(topics))
        # Split broker partitions' offset ranges over the cores: no shuffle.
        reader = reader.option("minPartitions", str(spark.sparkContext.defaultParallelism))
        for k, v in opts.items():
            reader = reader.option(k, v)
        return reader.load().select(*RECORD_COLUMNS)
    if source != "files":
        raise ValueError(f"unknown feed source {source!r}")
    reader = spark.readStream.schema(FEED_RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for k, v in opts.items():
        reader = reader.option(k, v)
    # A glob of just this name covers a single file, which a stream cannot name outright, and a folder.
    parent, name = os.path.split(path.rstrip("/"))
    stream = reader.parquet(f"{parent}/{{{name}}}").select(*RECORD_COLUMNS)
    return stream.where(stream["topic"].isin(list(topics))) if topics else stream
