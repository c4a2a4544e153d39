"""The whole ingest and the table of latest readings, across failures and restarts."""

import os
from collections import Counter, defaultdict

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from agroflux.jobs import streams
from agroflux.operators.validate import label_records
from agroflux.sources.tables import TableSet
from agroflux.streaming import tables
from agroflux.streaming.tables import latest_readings_writer
from tests import brute
from tests.helpers import T0, records, sensor_map


def _expected_accounts(folder):
    placed = Counter(r["sensorId"] for r in brute.flat_registry(folder))
    by_record = {(r["topic"], r["partition"], r["offset"]): r for r in brute.labelled_rows(folder)}
    out = defaultdict(lambda: [0, 0, 0, 0, 0])
    for (topic, _, _), r in by_record.items():
        ok = r["status"] == "ok"
        new = (1, ok, ok * max(1, placed[r["sensorId"]]), not ok, r["status"] == "unknown_sensor")
        out[topic] = [a + b for a, b in zip(out[topic], new, strict=True)]
    return dict(out)


def test_every_record_is_accounted_for_after_a_failure(spark, odd_tables, scratch, monkeypatch):
    writer, calls = tables.ingest_writer, []

    def failing(raw, quarantine, totals, registry, topic):
        write = writer(raw, quarantine, totals, registry, topic)

        def run(batch, batch_id):
            write(batch, batch_id)
            # The batch is stored, but the stream never learns of it.
            if topic == "co2":
                calls.append(topic)
                raise OSError("made-up failure")

        return run

    monkeypatch.setattr(streams, "ingest_writer", failing)
    with pytest.raises(StreamingQueryException):
        streams.ingest_feeds(spark, odd_tables, scratch)
    assert calls and not spark.streams.active
    monkeypatch.undo()
    for _ in range(2):
        streams.ingest_feeds(spark, odd_tables, scratch)
    got = {r.topic: list(r)[1:] for r in streams.ingest_accounts(spark, odd_tables, scratch).collect()}
    assert got == _expected_accounts(odd_tables)
    reported = spark.read.parquet(f"{scratch}/unknown_sensors").groupBy("topic").sum("unknown_sensors").collect()
    assert dict(map(tuple, reported)) == {topic: counts[4] for topic, counts in got.items()}


def test_an_ingest_batch_is_parsed_once_and_leaves_few_files(spark, odd_tables, scratch, monkeypatch):
    frame, held = type(spark.range(0)), []
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda self, *a: held.append(self.columns) or persist(self, *a))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        streams.ingest_feeds(spark, odd_tables, scratch)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(held) == 3
    folders = Counter(
        folder for folder, _, names in os.walk(scratch) for n in names if "date=" in folder and n.endswith(".parquet")
    )
    assert folders and max(folders.values()) <= spark.sparkContext.defaultParallelism


def test_current_readings(spark, odd_tables):
    latest = {}
    for r in brute.labelled_rows(odd_tables):
        if r["status"] == "ok":
            key, order = (r["topic"], r["sensorId"]), (r["timestamp"], r["partition"], r["offset"])
            if key not in latest or order > latest[key][0]:
                latest[key] = order, r
    got = streams.current_readings(spark, odd_tables).collect()
    assert len(got) == len(latest) > 0
    for r in got:
        (time, _, _), reading = latest[r.topic, r.sensorId]
        assert r.timestamp == time.replace(tzinfo=None)
        own = {"temperature_humidity": r.temperature, "co2": r.co2, "soil_moisture": r.soilMoisture}
        assert brute.close(own.pop(r.topic), reading["m1"]) and set(own.values()) == {None}


def test_latest_readings_ignore_order_and_replays(spark, scratch):
    # Made-up readings of one sensor; the middle one is the newest.
    values = [("sensor1,1.0,2.0,T", 1), ("sensor1,3.0,4.0,T", 9), ("sensor1,5.0,6.0,T", 5)]
    batches = [
        label_records(records(spark, [("temperature_humidity", v, T0.replace(minute=m), 0, m)]), sensor_map(spark))
        for v, m in values
    ]
    write = latest_readings_writer(f"{scratch}/latest")
    for batch_id in (0, 1, 2, 2, 0):
        write(batches[batch_id], batch_id)
    stored = spark.read.parquet(f"{scratch}/latest")
    assert stored.selectExpr("max_by(temperature, offset)").first()[0] == 3.0


def _payloads(spark, folder):
    rows = spark.read.parquet(folder).select("value_text", "timestamp").collect()
    return sorted((r.value_text, r.timestamp) for r in rows)


def test_a_merge_stopped_at_any_write_is_finished_by_the_next(spark, scratch, monkeypatch):
    import datetime as dt

    night = dt.datetime(2025, 6, 2, 0, 0, 3, tzinfo=dt.timezone.utc)
    # Made-up re-send stored first, then its original from before midnight, with a new payload on each day.
    moved = "sensor1,1.0,2.0,2025-06-01 23:59:57.0"
    stays = "sensor2,1.0,2.0,2025-06-01 12:00:00.0"
    first = [("temperature_humidity", moved, night), ("temperature_humidity", stays, night - dt.timedelta(hours=12))]
    new = [f"sensor{n},7.0,2.0,2025-06-0{n} 10:00:00.0" for n in (1, 2)]
    second = [("temperature_humidity", moved, night - dt.timedelta(seconds=6))]
    second += [("temperature_humidity", v, night.replace(day=n, hour=10)) for n, v in enumerate(new, 1)]
    batches = [label_records(records(spark, b), sensor_map(spark)) for b in (first, second)]
    registry = streams.flatten_zone_sensors(spark.createDataFrame([([],)], TableSet(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd")).zone_registry().schema))
    times = {v: t for _, v, t in [*first, *second]}
    expected = sorted((v, t.replace(tzinfo=None)) for v, t in times.items())
    write_parquet, stops = DataFrameWriter.parquet, 0
    for stop_at in range(1, 20):
        done = []

        def stopping(self, *args, stop_at=stop_at, done=done, **kwargs):
            done.append(args)
            if len(done) == stop_at:
                raise OSError("made-up stop")
            return write_parquet(self, *args, **kwargs)

        path = f"{scratch}/merge-{stop_at}"
        write = tables.merge_zone_writer(path, registry, "temperature_humidity")
        write(batches[0], 0)
        monkeypatch.setattr(DataFrameWriter, "parquet", stopping)
        try:
            write(batches[1], 1)
        except OSError:
            stops += 1
        monkeypatch.undo()
        for batch_id in (1, 0, 1):
            write(batches[batch_id], batch_id)
        assert _payloads(spark, path) == expected
        if len(done) < stop_at:
            break
    assert stops >= 5
