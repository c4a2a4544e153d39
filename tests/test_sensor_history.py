"""Stuck sensors, zone conditions and dry-heat alerts against plain statements of their rules."""

import math
from collections import defaultdict
from datetime import timedelta
from itertools import groupby

import pytest

from agroflux.jobs import batch, streams
from agroflux.operators.runs import longest_runs
from agroflux.operators.validate import label_records, ok_rows
from agroflux.sources.tables import TableSet
from tests import brute
from tests.helpers import T0, records, sensor_map

MEASURES = {"temperature_humidity": ("temperature", "humidity"), "co2": ("co2",), "soil_moisture": ("soilMoisture",)}


@pytest.fixture(scope="module")
def ok(odd_tables):
    return [r for r in brute.labelled_rows(odd_tables) if r["status"] == "ok"]


def _record(r):
    return r["timestamp"], r["partition"], r["offset"]


@pytest.fixture(scope="module")
def earliest(ok):
    """Clean readings, the first record of each payload."""
    first = {}
    for r in sorted(ok, key=_record):
        first.setdefault((r["topic"], r["value_text"]), r)
    return list(first.values())


def _zones(tables):
    found = defaultdict(set)
    for r in brute.flat_registry(tables):
        if r["zoneCode"] is not None:
            found[r["sensorId"]].add((r["zoneCode"], r["zoneId"]))
    return found


def _plain(time):
    return time and time.replace(tzinfo=None)


def _longest(series):
    """Length, value, start and end of the first of the longest runs of (record, value) pairs."""
    runs = [list(g) for _, g in groupby(sorted(series), key=lambda p: "nan" if math.isnan(p[1]) else p[1])]
    best = max(runs, key=len)
    return len(best), str(best[0][1] + 0.0), _plain(best[0][0][0]), _plain(best[-1][0][0])


@pytest.mark.parametrize("block_seconds", [3600, 10**9])
def test_stuck_sensors(spark, odd_tables, earliest, block_seconds):
    series = defaultdict(list)
    for r in earliest:
        for name, value in zip(MEASURES[r["topic"]], (r["m1"], r["m2"]), strict=False):
            series[r["sensorId"], name].append((_record(r), value))
    tables = TableSet(spark, odd_tables)
    readings = ok_rows(label_records(tables.feed_records(), tables.sensor_ids()))
    got = {tuple(r)[:2]: tuple(r)[2:] for r in longest_runs(readings, block_seconds=block_seconds).collect()}
    assert {k: (n, run, str(value + 0.0), *times) for k, (n, run, value, *times) in got.items()} == {
        k: (len(v), *_longest(v)) for k, v in series.items()
    }


def test_runs_cross_blocks(spark):
    # Made-up temperatures, one a minute; blocks of four cut the run of sevens twice, and copies don't lengthen a run.
    values = [5, 5, 5, 7, 7, 7, 7, 7, 7, 5, 5, 7]
    sent = [("temperature_humidity", f"sensor1,{v}.0,{i}.0,T{i}", T0 + timedelta(minutes=i), 0, i) for i, v in enumerate(values)]
    again = [(t, v, time + timedelta(seconds=5), p, n + 100) for t, v, time, p, n in sent[-1:] * 9]
    labelled = label_records(records(spark, [*sent, *again]), sensor_map(spark))
    for minutes in (1, 2, 3, 4, 5, 60):
        found = longest_runs(labelled, block_seconds=60 * minutes).where("measurement = 'temperature'").first()
        assert (found.readings, found.run_readings, found.value) == (12, 6, 7.0)
        assert (found.run_start, found.run_end) == tuple(_plain(sent[i][2]) for i in (3, 8))


def test_conditions_at_readings(spark, odd_tables, earliest):
    zones, known = _zones(odd_tables), defaultdict(list)
    for r in earliest:
        if r["topic"] != "temperature_humidity":
            for zone in zones[r["sensorId"]]:
                known[r["topic"], zone].append((r["event_time"], r["partition"], r["offset"], str(r["m1"])))
    expected = {}
    for r in earliest:
        if r["topic"] == "temperature_humidity":
            for zone in zones[r["sensorId"]] or [(None, None)]:
                past = [[c for c in known[t, zone] if c[0] <= r["timestamp"]] for t in ("co2", "soil_moisture")]
                latest = [max(p, default=(None, 0, 0, "None")) for p in past]
                values = [v for c in latest for v in (c[3], _plain(c[0]))]
                expected[r["partition"], r["offset"], *zone] = (_plain(r["timestamp"]), r["sensorId"], str(r["m1"]), *values)
    got = batch.zone_conditions_at_reading(spark, odd_tables).collect()
    found = {
        (r.partition, r.offset, r.zoneCode, r.zoneId): (
            *(r.timestamp, r.sensorId, str(r.temperature)),
            *(str(r.co2), r.co2_time, str(r.soilMoisture), r.soil_time),
        )
        for r in got
    }
    assert len(got) == len(found) and found == expected


def test_dry_heat_alerts(spark, odd_tables, ok):
    zones, hot = _zones(odd_tables), defaultdict(set)
    for r in ok:
        if r["topic"] == "temperature_humidity" and 30 < r["m1"] < math.inf:
            for zone in zones[r["sensorId"]]:
                hot[zone].add(r["timestamp"])
    expected = set()
    for r in ok:
        if r["topic"] == "soil_moisture" and -math.inf < r["m1"] < 20:
            for zone in zones[r["sensorId"]]:
                if any(abs(t - r["event_time"]) <= timedelta(minutes=10) for t in hot[zone]):
                    expected.add((*zone, r["sensorId"], _plain(r["event_time"]), r["m1"]))
    got = [tuple(r) for r in streams.dry_heat_alerts(spark, odd_tables).collect()]
    assert len(got) == len(set(got)) > 0 and set(got) == expected
