import collections
import json

import pyarrow.parquet as pq
import pytest

from agroflux.jobs import batch
from tests import brute


@pytest.mark.parametrize("which", ["small_tables", "odd_tables"])
def test_json_round_trip_keeps_the_document(spark, request, which):
    tables = request.getfixturevalue(which)
    want = pq.read_table(f"{tables}/zone_registry.parquet").to_pylist()[0]["zonas"]
    got = batch.zones_json_scan(spark, tables).collect()
    assert len(got) == 1
    as_python = json.loads(json.dumps(got[0].asDict(recursive=True)))["zonas"]
    assert as_python == json.loads(json.dumps(want))


@pytest.mark.parametrize("which", ["small_tables", "odd_tables"])
def test_flatten_matches_brute_force(spark, request, which):
    tables = request.getfixturevalue(which)
    want = collections.Counter(tuple(sorted(r.items())) for r in brute.flat_registry(tables))
    for job in (batch.flatten_zone_sensors, batch.registry_load):
        got = collections.Counter(tuple(sorted(r.asDict().items())) for r in job(spark, tables).collect())
        assert got == want
    zones = pq.read_table(f"{tables}/zone_registry.parquet").to_pylist()[0]["zonas"]
    assert batch.explode_zones(spark, tables).count() == len(zones)


def test_multi_zone_and_issues(spark, odd_tables):
    flat = brute.flat_registry(odd_tables)
    by_name = collections.defaultdict(list)
    for r in flat:
        if r["sensorId"] is not None:
            by_name[r["sensorId"]].append(r["zoneCode"])
    want = {k: sorted(c for c in v if c is not None) for k, v in by_name.items() if len(v) > 1}
    got = {r.sensorId: list(r.zone_codes) for r in batch.multi_zone_sensors(spark, odd_tables).collect()}
    assert got == want
    issues = collections.Counter(r.issue for r in batch.registry_issues(spark, odd_tables).collect())
    ids = {r["sensorId"] for r in pq.read_table(f"{odd_tables}/sensor_ids.parquet").to_pylist()}
    names = {r["sensorId"] for r in flat}
    assert issues["unknown_name"] == sum(1 for r in flat if r["sensorId"] not in ids)
    assert issues["unplaced"] == len(ids - names)
    assert issues["duplicate_sensor"] == sum(len(v) for v in by_name.values() if len(v) > 1)
    assert issues["no_type"] == sum(1 for r in flat if r["sensorType"] is None)
