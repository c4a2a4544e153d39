"""Stream jobs over the stored tables, read in one trigger, against plain-Python statements."""

import collections
import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from agroflux.jobs import batch, streams
from agroflux.streaming import sinks
from tests import brute
from tests.helpers import T0, records, sensor_map

UTC = dt.timezone.utc
LATENESS = dt.timedelta(minutes=5)


@pytest.fixture(scope="module")
def rows(odd_tables):
    return brute.labelled_rows(odd_tables)


def _closed(groups, newest):
    mark = newest - LATENESS
    return {k: v for k, v in groups.items() if k[0] + dt.timedelta(hours=1) <= mark}


def _by_hour(rows, key, value, time="timestamp"):
    out = collections.defaultdict(list)
    for r in rows:
        out[(brute.hour_start(r[time]), *key(r))].append(r[value])
    return out


def _check_means(df, groups, keys, avg):
    got = {(r.window_start.replace(tzinfo=UTC), *[r[k] for k in keys]): r[avg] for r in df.collect()}
    assert set(got) == set(groups)
    for k, vals in groups.items():
        assert brute.close(got[k], brute.mean(vals)), k


def test_closed_hourly_monitors(spark, odd_tables, rows):
    th = [r for r in rows if r["topic"] == "temperature_humidity" and r["status"] == "ok"]
    newest = max(r["timestamp"] for r in th)
    temp = _closed(_by_hour(th, lambda r: (r["sensorId"],), "m1"), newest)
    _check_means(streams.th_hourly_monitor(spark, odd_tables), temp, ["sensorId"], "avg_temperature")
    hum = _closed(_by_hour(th, lambda r: (r["sensorId"],), "m2"), newest)
    _check_means(streams.hourly_avg_humidity_stream(spark, odd_tables), hum, ["sensorId"], "avg_humidity")
    co2 = [r for r in rows if r["topic"] == "co2" and r["status"] == "ok"]
    newest_co2 = max(r["event_time"] for r in co2)
    groups = _closed(_by_hour(co2, lambda r: (r["sensorId"],), "m1", "event_time"), newest_co2)
    _check_means(streams.hourly_avg_co2_stream(spark, odd_tables), groups, ["sensorId"], "avg_co2")
    soil = [r for r in rows if r["topic"] == "soil_moisture" and r["status"] == "ok"]
    groups = _closed(_by_hour(soil, lambda r: (r["sensorId"],), "m1", "event_time"), max(r["event_time"] for r in soil))
    _check_means(streams.hourly_avg_soil_moisture_stream(spark, odd_tables), groups, ["sensorId"], "avg_soil_moisture")

    placements = collections.defaultdict(list)
    for p in brute.flat_registry(odd_tables):
        if p["zoneCode"] is not None:
            placements[p["sensorId"]].append((p["zoneCode"], p["zoneId"]))
    zoned = [dict(r, zone=z) for r in th for z in placements.get(r["sensorId"], [])]
    zones = _closed(_by_hour(zoned, lambda r: r["zone"], "m1"), newest)
    _check_means(streams.hourly_avg_by_zone_stream(spark, odd_tables), zones, ["zoneCode", "zoneId"], "avg_temperature")


def test_complete_mode_and_counters(spark, odd_tables, rows):
    complete = streams.hourly_avg_temperature_complete(spark, odd_tables)
    table = batch.hourly_avg_temperature(spark, odd_tables)
    assert complete.exceptAll(table).count() == 0 and table.exceptAll(complete).count() == 0
    counts = collections.Counter((r["topic"], r["status"]) for r in rows)
    assert {(r.topic, r.status): r.records for r in streams.status_counts_stream(spark, odd_tables).collect()} == dict(counts)
    unknown = sum(1 for r in rows if r["topic"] == "temperature_humidity" and r["status"] == "unknown_sensor")
    assert [r.unknown_sensor_count for r in streams.unknown_sensor_count_stream(spark, odd_tables).collect()] == [unknown]


def test_dedup_and_pass_through_streams(spark, odd_tables, rows):
    th = [r for r in rows if r["topic"] == "temperature_humidity" and r["status"] == "ok"]
    dedup = streams.dedup_stream(spark, odd_tables)
    assert dedup.count() == len({r["value_text"] for r in th}) == dedup.select("value_text").distinct().count()
    watermarked = streams.event_time_watermark(spark, odd_tables)
    readings = batch.sensor_readings(spark, odd_tables)
    assert watermarked.exceptAll(readings).count() == 0 and readings.exceptAll(watermarked).count() == 0
    source = streams.stream_source(spark, odd_tables)
    assert source.count() == sum(1 for r in rows if r["topic"] == "temperature_humidity")
    assert source.schema == batch._tables(spark, odd_tables).feed_records().schema


def test_stored_feed_tables(spark, odd_tables, rows):
    placements = collections.Counter(p["sensorId"] for p in brute.flat_registry(odd_tables))
    for topic, raw_job, merge_job in [
        ("temperature_humidity", streams.raw_temperature_humidity_zone, streams.temperature_humidity_zone_merge),
        ("co2", streams.raw_co2_zone, streams.co2_zone_merge),
    ]:
        ok = [r for r in rows if r["topic"] == topic and r["status"] == "ok"]
        records = {(r["partition"], r["offset"]): r for r in ok}
        raw = raw_job(spark, odd_tables)
        assert raw.count() == sum(max(1, placements[r["sensorId"]]) for r in records.values())
        assert raw.select("partition", "offset").distinct().count() == len(records)
        first = {}
        for r in ok:
            if r["value_text"] not in first or r["timestamp"] < first[r["value_text"]]["timestamp"]:
                first[r["value_text"]] = r
        merged = merge_job(spark, odd_tables)
        assert merged.count() == sum(max(1, placements[r["sensorId"]]) for r in first.values())
        stamps = {(r.value_text, r.timestamp.replace(tzinfo=UTC)) for r in merged.select("value_text", "timestamp").collect()}
        assert stamps == {(k, r["timestamp"]) for k, r in first.items()}
    rejects = {(r["topic"], r["partition"], r["offset"]) for r in rows if r["status"] != "ok"}
    quarantine = streams.quarantine_stream(spark, odd_tables)
    assert quarantine.count() == len(rejects)
    assert quarantine.where(F.col("status") == "ok").count() == 0


def test_dedup_monitor_keeps_earliest_copies_in_stored_order(spark, data_root):
    tables = f"{data_root}/sf0.01"
    th = [r for r in brute.labelled_rows(tables) if r["topic"] == "temperature_humidity" and r["status"] == "ok"]
    first = {}
    for r in th:
        if r["value_text"] not in first or r["timestamp"] < first[r["value_text"]]["timestamp"]:
            first[r["value_text"]] = r
    groups = _closed(_by_hour(list(first.values()), lambda r: (r["sensorId"],), "m1"), max(r["timestamp"] for r in th))
    _check_means(streams.th_hourly_monitor_dedup(spark, tables), groups, ["sensorId"], "avg_temperature")


def test_per_batch_monitors_in_one_trigger(spark, odd_tables, rows):
    table = batch.hourly_avg_temperature(spark, odd_tables)
    per_batch = streams.per_batch_hourly_avg(spark, odd_tables)
    assert {r.batch_id for r in per_batch.select("batch_id").distinct().collect()} == {0}
    # Enriched rows are averaged, so a sensor placed twice counts twice: the
    # same mean, summed in another order.
    want = {(r.window_start, r.sensorId): r.avg_temperature for r in table.collect()}
    got = {(r.window_start, r.sensorId): r.avg_temperature for r in per_batch.collect()}
    assert set(got) == set(want)
    assert all(brute.close(got[k], want[k], rel=1e-12) for k in want)
    unknown = sum(1 for r in rows if r["topic"] == "temperature_humidity" and r["status"] == "unknown_sensor")
    monitor = streams.th_monitor_per_batch(spark, odd_tables)
    assert {r.unknown_sensor_total for r in monitor.select("unknown_sensor_total").distinct().collect()} == {unknown}


@pytest.mark.parametrize("job", [streams.per_batch_hourly_avg, streams.th_monitor_per_batch])
def test_per_batch_monitors_hold_no_payloads(spark, small_tables, monkeypatch, job):
    frame, held = type(spark.range(0)), []
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda self, *a: held.append(self.columns) or persist(self, *a))
    assert job(spark, small_tables).count() > 0
    assert held and not {"value", "value_text", "token"} & {c for columns in held for c in columns}


@pytest.mark.parametrize("job", [streams.per_batch_hourly_avg, streams.th_monitor_per_batch])
def test_per_batch_monitors_shuffle_no_payloads(spark, small_tables, monkeypatch, job):
    streamed, start = [], sinks.foreach_batch_sink
    monkeypatch.setattr(sinks, "foreach_batch_sink", lambda df, *a, **b: streamed.append(df.columns) or start(df, *a, **b))
    assert job(spark, small_tables).count() > 0
    assert streamed and not {"value", "value_text", "token"} & {c for columns in streamed for c in columns}


def test_per_batch_monitor_splits_a_busy_sensor(spark, scratch, monkeypatch):
    # Made-up readings: sensor1 sends most of them, and both joins are shuffled.
    sent = [(f"sensor{1 if i % 10 else i // 10 % 9 + 1}", T0 + dt.timedelta(seconds=i)) for i in range(20_000)]
    rows = records(spark, [("temperature_humidity", f"{token},1.0,2.0,T{i}", at) for i, (token, at) in enumerate(sent)])
    rows.repartition(8).write.parquet(f"{scratch}/feed_records.parquet")
    sensor_map(spark).write.parquet(f"{scratch}/sensor_ids.parquet")
    placed = "named_struct('id', id, 'nombre', concat('Sensor', id), 'latitud', 40D, 'longitud', -3D, 'tipo', 'T')"
    zone = f"array(named_struct('id', 1L, 'nombre', 'Zone1', 'sensores', collect_list({placed}))) as zonas"
    spark.range(1, 10).selectExpr(zone).write.parquet(f"{scratch}/zone_registry.parquet")

    plans, store = [], sinks.overwrite_batch

    def stored(batch, path, batch_id):
        batch.collect()
        with contextlib.redirect_stdout(io.StringIO()) as plan:
            batch.explain()
        plans.append(plan.getvalue())
        store(batch, path, batch_id)

    monkeypatch.setattr(sinks, "overwrite_batch", stored)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    }
    before = {key: spark.conf.get(key) for key in settings}
    force = spark.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin")
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        means = streams.th_monitor_per_batch(spark, scratch).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert len(means) == len({(at.replace(minute=0, second=0), token) for token, at in sent})
    assert {r.avg_temperature for r in means} == {1.0}
    assert "SortMergeJoin(skew=true)" in plans[-1]
    assert spark.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == force


def test_sinks_store_every_record(spark, odd_tables, rows):
    columns = ["sensorId", "timestamp", "temperature", "humidity"]
    stored = streams.foreach_batch_sink(spark, odd_tables).select(columns)
    readings = batch.sensor_readings(spark, odd_tables).select(columns)
    assert stored.exceptAll(readings).isEmpty() and readings.exceptAll(stored).isEmpty()
    feeds = streams.stream_sink(spark, odd_tables).collect()
    assert collections.Counter((r.topic, r.status) for r in feeds) == collections.Counter(
        (r["topic"], r["status"]) for r in rows
    )
