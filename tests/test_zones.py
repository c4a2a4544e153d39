"""Zone reports and recovered rejects against plain statements of their rules."""

import math
import statistics
from collections import Counter, defaultdict

import pytest

from agroflux.jobs import batch
from tests import brute


@pytest.fixture(scope="module")
def rows(odd_tables):
    return brute.labelled_rows(odd_tables)


@pytest.fixture(scope="module")
def earliest(rows):
    """Clean readings, the earliest copy of each payload."""
    first = {}
    for r in rows:
        key = r["topic"], r["value_text"]
        if r["status"] == "ok" and (key not in first or r["timestamp"] < first[key]["timestamp"]):
            first[key] = r
    return list(first.values())


def _zones(tables, distinct):
    entries = [(r["sensorId"], r["zoneCode"], r["zoneId"]) for r in brute.flat_registry(tables) if r["zoneCode"] is not None]
    found = defaultdict(list)
    for sensor, *zone in set(entries) if distinct else entries:
        found[sensor].append(tuple(zone))
    return found


def test_zone_climate(spark, odd_tables, earliest):
    zones, values = _zones(odd_tables, distinct=False), defaultdict(lambda: defaultdict(list))
    for r in earliest:
        own = r["topic"] == "temperature_humidity"
        hour = brute.hour_start(r["timestamp"] if own else r["event_time"]).replace(tzinfo=None)
        for zone in zones[r["sensorId"]]:
            held = values[hour, *zone]
            if own:
                held["temperature"].append(r["m1"])
                held["humidity"].append(r["m2"])
            else:
                held["co2" if r["topic"] == "co2" else "soilMoisture"].append(r["m1"])
    got = batch.zone_climate_hourly(spark, odd_tables).collect()
    assert len(got) == len(values) > 0
    for r in got:
        held = values[r.window_start, r.zoneCode, r.zoneId]
        assert (r.window_end - r.window_start).total_seconds() == 3600
        for m in ("temperature", "humidity", "co2", "soilMoisture"):
            assert brute.close(r[f"avg_{m}"], brute.mean(held[m]) if held[m] else None)


def test_peer_deviation(spark, odd_tables, earliest):
    hours = defaultdict(list)
    for r in earliest:
        if r["topic"] == "temperature_humidity":
            hours[brute.hour_start(r["timestamp"]), r["sensorId"]].append(r["m1"])
    zones, peers = _zones(odd_tables, distinct=True), defaultdict(dict)
    for (hour, sensor), temperatures in hours.items():
        mean = brute.mean(temperatures)
        if math.isfinite(mean):
            for zone in zones[sensor]:
                peers[hour, zone][sensor] = mean
    strays = defaultdict(list)
    for (_, zone), means in peers.items():
        if len(means) >= 3:
            for sensor, mean in means.items():
                strays[*zone, sensor].append(mean - statistics.median(means.values()))
    got = batch.zone_peer_deviation(spark, odd_tables).collect()
    assert {(r.zoneCode, r.zoneId, r.sensorId): r.hours for r in got} == {k: len(v) for k, v in strays.items()}
    for r in got:
        found = strays[r.zoneCode, r.zoneId, r.sensorId]
        assert brute.close(r.mean_deviation, statistics.fmean(found), 1e-6)
        assert brute.close(r.max_abs_deviation, max(map(abs, found)), 1e-6)


def test_recovered_rejects(spark, odd_tables, rows):
    import pyarrow.parquet as pq

    tokens = {r["token"]: r["sensorId"] for r in pq.read_table(f"{odd_tables}/sensor_ids.parquet").to_pylist()}
    expected = {}
    for r in rows:
        if r["status"] == "unknown_sensor":
            token, comma, rest = r["value_text"].partition(",")
            token = "".join(c.lower() if c.isascii() else c for c in token.strip("\t\n\x0b\x0c\r "))
            again = brute.label((token + comma + rest).encode(), r["topic"], tokens)
            status = again["status"] if again["sensorId"] else "unknown_sensor"
            expected[r["topic"], r["partition"], r["offset"]] = status, again["sensorId"], str(again["m1"])
    got = batch.recover_rejects(spark, odd_tables).collect()
    found = {}
    for r in got:
        first = next((v for v in (r.temperature, r.co2, r.soilMoisture) if v is not None), None)
        found[r.topic, r.partition, r.offset] = r.status, r.sensorId, str(first)
        assert (r.event_time is not None) == (r.status == "ok")
    assert len(got) == len(found) and found == expected
    assert Counter(status for status, _, _ in found.values())["ok"] > 0
