"""Runs of equal readings, which show sensors that are stuck on one value."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agroflux.operators.dedup import earliest_records
from agroflux.operators.feeds import MEASURE_FEEDS

SERIES = ("sensorId", "measurement")


def _continues() -> F.Column:
    """Whether ``value`` equals the one before it; NaN equals NaN."""
    return F.col("value").eqNullSafe(F.col("previous"))


def longest_runs(readings: DataFrame, *, block_seconds: int = 3600) -> DataFrame:
    """Per sensor and measurement, the longest unbroken run of equal values; of equally long ones, the first.

    ``readings`` are clean labelled records of any feeds; copies of a payload
    count once. A series is cut into blocks of record time, so that a sensor
    that sends much of the data is spread over many tasks. Of each block only
    the first, the last and the longest run between them go on: no other run
    can be the longest or go on in the next block.
    """
    measures = list(MEASURE_FEEDS)
    once = earliest_records(readings, ["sensorId", *measures])
    values = once.unpivot(["sensorId", "record"], measures, "measurement", "value").where("value is not null")
    blocked = values.withColumn("block", F.floor(F.unix_seconds("record.timestamp") / block_seconds))

    # Runs are numbered from 1 in each block.
    in_block = Window.partitionBy(*SERIES, "block").orderBy("record")
    numbered = blocked.withColumn("previous", F.lag("value").over(in_block)).withColumn(
        "run", F.count_if(~_continues()).over(in_block)
    )
    runs = numbered.groupBy(*SERIES, "block", "run").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("record").alias("start"),
        F.max("record").alias("end"),
        F.min("value").alias("value"),
    )
    last = F.max("run").over(Window.partitionBy(*SERIES, "block"))
    part = F.when((F.col("run") == 1) | (F.col("run") == last), F.col("run")).otherwise(0)
    # The least of these is the longest run, or the first of the longest.
    longest = F.min(F.struct((-F.col("n")).alias("minus_n"), "start", "end", "value")).alias("longest")
    parts = runs.withColumn("part", part).groupBy(*SERIES, "block", "part").agg(longest, F.sum("n").alias("readings"))

    # Only a block's first run can go on with the run before it, which is the last of an earlier block.
    in_series = Window.partitionBy(*SERIES).orderBy("start")
    joined = (
        parts.select(*SERIES, "part", "readings", "longest.*")
        .withColumn("previous", F.lag("value").over(in_series))
        .withColumn("run", F.count_if((F.col("part") != 1) | ~_continues()).over(in_series))
        .groupBy(*SERIES, "run")
        .agg(
            F.sum("readings").alias("readings"),
            (-F.sum("minus_n")).alias("n"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.min("value").alias("value"),
        )
    )
    return joined.groupBy(*SERIES).agg(F.sum("readings").alias("readings"), longest).select(
        *SERIES,
        "readings",
        (-F.col("longest.minus_n")).alias("run_readings"),
        "longest.value",
        F.col("longest.start.timestamp").alias("run_start"),
        F.col("longest.end.timestamp").alias("run_end"),
    )
