"""Stream jobs over a feed table stored as a folder of part files."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from agroflux.jobs import streams
from tests.helpers import T0, records, sensor_map


@pytest.fixture(scope="module")
def folder_tables(spark, small_tables, tmp_path_factory) -> str:
    """The small tables, with feed_records written as six part files in the order stored."""
    root = str(tmp_path_factory.mktemp("tables"))
    rows = spark.read.parquet(os.path.join(small_tables, "feed_records.parquet"))
    rows.coalesce(1).write.option("maxRecordsPerFile", -(-rows.count() // 6)).parquet(f"{root}/feed_records.parquet")
    for name in ("sensor_ids", "zone_registry"):
        spark.read.parquet(os.path.join(small_tables, f"{name}.parquet")).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_source,
        streams.th_hourly_monitor,
        streams.status_counts_stream,
        streams.raw_co2_zone,
        streams.soil_moisture_zone_merge,
        streams.quarantine_stream,
    ],
)
def test_folder_gives_what_one_file_gives(spark, small_tables, folder_tables, job):
    one = Counter(map(str, job(spark, small_tables).collect()))
    assert one
    assert Counter(map(str, job(spark, folder_tables).collect())) == one


def test_table_jobs_store_the_same_over_several_triggers(spark, small_tables, folder_tables, monkeypatch):
    one = Counter(map(str, streams.quarantine_stream(spark, small_tables).collect()))
    monkeypatch.setattr(streams, "FILES_PER_TRIGGER", 1)
    assert Counter(map(str, streams.quarantine_stream(spark, folder_tables).collect())) == one


def test_late_rows_are_counted_by_the_engine(spark, folder_tables):
    dropped = streams.late_rows_dropped(spark, folder_tables).collect()
    assert len(dropped) >= 6
    # The feed has readings hours behind the rest, in files after the first.
    assert sum(r.rows_dropped for r in dropped) > 0


def test_late_rows_are_the_same_however_a_file_is_split(spark, scratch):
    # Made-up readings: two files of the evening, then one of 400 from the morning in four row groups.
    sensor_map(spark).write.parquet(f"{scratch}/sensor_ids.parquet")
    os.makedirs(f"{scratch}/feed_records.parquet")
    for n, (hour, count) in enumerate([(20, 1), (21, 1), (10, 400)]):
        rows = [("temperature_humidity", "sensor1,1.0,2.0,T", T0.replace(hour=hour), 0, 1000 * n + i) for i in range(count)]
        path = f"{scratch}/feed_records.parquet/part-{n}.parquet"
        pq.write_table(records(spark, rows).toArrow(), path, row_group_size=100)
        os.utime(path, (1_750_000_000 + n, 1_750_000_000 + n))
    cost = "spark.sql.files.openCostInBytes"
    before = spark.conf.get(cost)
    spark.conf.set(cost, "1")
    try:
        dropped = streams.late_rows_dropped(spark, scratch).collect()
    finally:
        spark.conf.set(cost, before)
    assert sum(r.rows_dropped for r in dropped) == 1
