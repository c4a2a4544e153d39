import collections
import datetime as dt
import math

import pytest

from agroflux.jobs import batch
from agroflux.operators.aggregate import windowed_mean
from tests import brute

UTC = dt.timezone.utc


def _readings(tables):
    return [r for r in brute.labelled_rows(tables) if r["topic"] == "temperature_humidity" and r["status"] == "ok"]


def _earliest(rows):
    best = {}
    for r in rows:
        k = r["value_text"]
        if k not in best or r["timestamp"] < best[k]["timestamp"]:
            best[k] = r
    return list(best.values())


@pytest.mark.parametrize("which", ["small_tables", "mid_tables", "odd_tables"])
def test_hourly_avg_temperature_matches_brute_force(spark, request, which):
    tables = request.getfixturevalue(which)
    groups = collections.defaultdict(list)
    for r in _readings(tables):
        groups[(brute.hour_start(r["timestamp"]), r["sensorId"])].append(r["m1"])
    got = {(r.window_start.replace(tzinfo=UTC), r.sensorId): r for r in batch.hourly_avg_temperature(spark, tables).collect()}
    assert set(got) == set(groups)
    for k, vals in groups.items():
        assert brute.close(got[k].avg_temperature, brute.mean(vals)), k
        assert got[k].window_end - got[k].window_start == dt.timedelta(hours=1)


@pytest.mark.parametrize("which", ["small_tables", "mid_tables", "odd_tables"])
def test_dedup_keeps_earliest_copy(spark, request, which):
    tables = request.getfixturevalue(which)
    want = {r["value_text"]: r for r in _earliest(_readings(tables))}
    got = batch.dedup_readings(spark, tables).collect()
    assert len(got) == len(want)
    for r in got:
        w = want[r.value_text]
        assert r.timestamp.replace(tzinfo=UTC) == w["timestamp"] and r.sensorId == w["sensorId"]
        assert brute.close(r.temperature, w["m1"]) and brute.close(r.humidity, w["m2"])
    clean = {(x.window_start.replace(tzinfo=UTC), x.sensorId): x for x in batch.hourly_avg_temperature_clean(spark, tables).collect()}
    groups = collections.defaultdict(list)
    for r in want.values():
        groups[(brute.hour_start(r["timestamp"]), r["sensorId"])].append(r["m1"])
    assert set(clean) == set(groups)
    for k, vals in groups.items():
        assert clean[k].readings == len(vals) and brute.close(clean[k].avg_temperature, brute.mean(vals))


def test_daily_summary_nan_is_largest(spark, small_tables):
    # Made-up readings: NaN sorts above Infinity for min and max.
    rows = [
        ("Sensor1", dt.datetime(2025, 6, 1, 1, tzinfo=UTC), 1.0, 5.0),
        ("Sensor1", dt.datetime(2025, 6, 1, 2, tzinfo=UTC), math.inf, math.nan),
        ("Sensor1", dt.datetime(2025, 6, 1, 3, tzinfo=UTC), -math.inf, 7.0),
    ]
    from agroflux.operators.aggregate import daily_sensor_summary

    df = spark.createDataFrame(rows, "sensorId string, timestamp timestamp, temperature double, humidity double")
    r = daily_sensor_summary(df).first()
    assert r.readings == 3 and r.min_temperature == -math.inf and r.max_temperature == math.inf
    assert math.isnan(r.avg_temperature) and math.isnan(r.max_humidity) and r.min_humidity == 5.0
    assert math.isnan(r.avg_humidity)


def test_windowed_mean_infinity_rules(spark):
    t = dt.datetime(2025, 6, 1, 10, 5, tzinfo=UTC)
    rows = [("a", t, 1.0), ("a", t, math.inf), ("b", t, math.inf), ("b", t, -math.inf), ("c", t, 2.0), ("c", t, 4.0)]
    df = spark.createDataFrame(rows, "sensorId string, timestamp timestamp, temperature double")
    got = {r.sensorId: r.avg for r in windowed_mean(df, "temperature", "avg").collect()}
    assert got["a"] == math.inf and math.isnan(got["b"]) and got["c"] == 3.0


@pytest.mark.parametrize("which", ["small_tables", "odd_tables"])
def test_enrichment_law_and_zone_means(spark, request, which):
    tables = request.getfixturevalue(which)
    readings = _readings(tables)
    flat = brute.flat_registry(tables)
    placements = collections.defaultdict(list)
    for p in flat:
        placements[p["sensorId"]].append(p)
    expected_rows = sum(max(1, len(placements.get(r["sensorId"], []))) for r in readings)
    enriched = batch.enrich_with_zones(spark, tables)
    assert enriched.count() == expected_rows >= len(readings)
    assert enriched.columns == [
        "sensorId", "timestamp", "temperature", "humidity", "zoneCode", "zoneId", "sensorLatitude", "sensorLongitude", "sensorType",
    ]
    groups = collections.defaultdict(list)
    for r in readings:
        for p in placements.get(r["sensorId"], []):
            if p["zoneCode"] is not None:
                groups[(brute.hour_start(r["timestamp"]), p["zoneCode"], p["zoneId"])].append(r["m1"])
    got = {(x.window_start.replace(tzinfo=UTC), x.zoneCode, x.zoneId): x for x in batch.hourly_avg_by_zone(spark, tables).collect()}
    assert set(got) == set(groups)
    for k, vals in groups.items():
        assert got[k].readings == len(vals) and brute.close(got[k].avg_temperature, brute.mean(vals))


def test_payload_timed_hourly_means(spark, odd_tables):
    rows = [r for r in brute.labelled_rows(odd_tables) if r["topic"] == "co2" and r["status"] == "ok"]
    groups = collections.defaultdict(list)
    for r in rows:
        groups[(brute.hour_start(r["event_time"]), r["sensorId"])].append(r["m1"])
    got = {(x.window_start.replace(tzinfo=UTC), x.sensorId): x.avg_co2 for x in batch.hourly_avg_co2(spark, odd_tables).collect()}
    assert set(got) == set(groups)
    assert all(brute.close(got[k], brute.mean(v)) for k, v in groups.items())


def test_daily_zone_summary(spark, odd_tables):
    first = _earliest(_readings(odd_tables))
    placements = collections.defaultdict(list)
    for p in brute.flat_registry(odd_tables):
        if p["zoneCode"] is not None:
            placements[p["sensorId"]].append((p["zoneCode"], p["zoneId"]))
    groups = collections.defaultdict(list)
    for r in first:
        for z in placements.get(r["sensorId"], []):
            groups[(r["timestamp"].date(), *z)].append(r)
    got = {(g.date, g.zoneCode, g.zoneId): g for g in batch.daily_zone_summary(spark, odd_tables).collect()}
    assert set(got) == set(groups)
    for k, rs in groups.items():
        g = got[k]
        assert g.readings == len(rs)
        assert brute.close(g.avg_temperature, brute.mean([r["m1"] for r in rs]))
        assert brute.close(g.avg_humidity, brute.mean([r["m2"] for r in rs]))


def test_daily_feed_summary(spark, odd_tables):
    ok = [r for r in brute.labelled_rows(odd_tables) if r["status"] == "ok"]
    first = {}
    for r in ok:
        t = r["timestamp"] if r["topic"] == "temperature_humidity" else r["event_time"]
        if r["value_text"] not in first or t < first[r["value_text"]][0]:
            first[r["value_text"]] = (t, r)
    groups = collections.defaultdict(list)
    for t, r in first.values():
        groups[(r["topic"], r["sensorId"], t.date())].append(r["m1"])
    got = {(g.topic, g.sensorId, g.date): g for g in batch.daily_feed_summary(spark, odd_tables).collect()}
    assert set(got) == set(groups)
    for k, vals in groups.items():
        assert got[k].readings == len(vals) and brute.close(got[k].avg_value, brute.mean(vals))
