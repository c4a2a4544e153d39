import collections
import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from agroflux.jobs import batch
from agroflux.operators.validate import feed_view, label_records
from tests import brute
from tests.helpers import T0, records, sensor_map

T = "2022-10-20 10:20:30.0"

# Payload -> status on the temperature feed (made-up records).
EDGE_CASES = [
    (f"sensor1,12.12,22.22,{T}", "ok"),
    ("sensor9,-40,250,junk", "ok"),
    (f"sensor1, 1e3 ,1.5d,{T}", "ok"),
    (f"sensor1,NaN,-Infinity,{T}", "ok"),
    (f"sensor1,1,2,{T},,", "ok"),
    (f"sensor-chungo-3,1,2,{T}", "unknown_sensor"),
    (f"Sensor1,1,2,{T}", "unknown_sensor"),
    (f"sensor1 ,1,2,{T}", "unknown_sensor"),
    ("sensor10,x", "unknown_sensor"),
    ("", "unknown_sensor"),
    ("sensor1,12.12,22.22", "bad_arity"),
    ("sensor1,1,2,", "bad_arity"),
    (f"sensor1,1,2,{T},x", "bad_arity"),
    (f"sensor1,n/a,2,{T}", "bad_number"),
    (f"sensor1,1,,{T}", "bad_number"),
    (f"sensor1,inf,2,{T}", "bad_number"),
    (f"sensor1,1,nan,{T}", "bad_number"),
    (",,,", "no_payload"),
    (None, "no_payload"),
]


def test_temperature_edge_cases(spark):
    recs = records(spark, [("temperature_humidity", v, T0) for v, _ in EDGE_CASES])
    out = feed_view(label_records(recs, sensor_map(spark)), "temperature_humidity").orderBy("offset").collect()
    assert [r.status for r in out] == [s for _, s in EDGE_CASES]
    first = out[0]
    assert (first.sensorId, first.temperature, first.humidity, first.timestamp) == ("Sensor1", 12.12, 22.22, T0.replace(tzinfo=None))
    assert out[2].temperature == 1000.0 and out[2].humidity == 1.5
    assert math.isnan(out[3].temperature) and out[3].humidity == -math.inf
    assert all(r.temperature is None for r in out if r.status != "ok")
    # The sensor id is kept whenever the token is known, whatever the status.
    assert out[10].sensorId == "Sensor1" and out[5].sensorId is None


def test_co2_and_soil_cases(spark):
    rows = [
        ("soil_moisture", f"sensor1,13.13,{T}"),
        ("co2", f"sensor1,14.14,{T}"),
        ("co2", "sensor1,14.14,2022-10-31 10:20:30"),
        ("co2", "sensor1,14.14,2022-11-31 10:20:30"),
        ("co2", "sensor1,14.14"),
        ("co2", "sensor1,abc,junk"),
        ("soil_moisture", "sensor1,1,2022-10-20T10:20:30"),
    ]
    recs = records(spark, [(t, v, T0) for t, v in rows])
    labelled = label_records(recs, sensor_map(spark)).orderBy("offset").collect()
    assert [r.status for r in labelled] == ["ok", "ok", "ok", "bad_timestamp", "bad_arity", "bad_number", "bad_timestamp"]
    assert labelled[0].soilMoisture == 13.13 and labelled[1].co2 == 14.14
    assert str(labelled[1].event_time) == "2022-10-20 10:20:30"
    assert labelled[3].event_time is None and labelled[3].co2 is None


def _norm(x):
    if isinstance(x, float) and math.isnan(x):
        return "NaN"
    if hasattr(x, "timestamp"):
        return round(x.timestamp() * 1e6)
    return x


@pytest.mark.parametrize("which", ["small_tables", "mid_tables", "odd_tables"])
def test_validators_match_brute_force(spark, request, which):
    tables = request.getfixturevalue(which)
    tokens = {r["token"]: r["sensorId"] for r in pq.read_table(f"{tables}/sensor_ids.parquet").to_pylist()}
    recs = pq.read_table(f"{tables}/feed_records.parquet").to_pylist()
    jobs = {
        "temperature_humidity": (batch.validate_temperature_humidity, ("temperature", "humidity")),
        "co2": (batch.validate_co2, ("co2",)),
        "soil_moisture": (batch.validate_soil_moisture, ("soilMoisture",)),
    }
    for topic, (job, measures) in jobs.items():
        want = collections.Counter()
        for r in recs:
            if r["topic"] != topic:
                continue
            o = brute.label(r["value"], topic, tokens)
            ms = (o["m1"], o["m2"])[: len(measures)]
            tail = (_norm(o["event_time"]),) if len(measures) == 1 else ()
            key = (r["partition"], r["offset"], _norm(r["timestamp"]), o["value_text"], o["status"], o["sensorId"])
            want[key + tuple(_norm(m) for m in ms) + tail] += 1
        got = collections.Counter()
        for r in job(spark, tables).collect():
            tail = (_norm(r["event_time"]),) if len(measures) == 1 else ()
            key = (r["partition"], r["offset"], _norm(r["timestamp"]), r["value_text"], r["status"], r["sensorId"])
            got[key + tuple(_norm(r[m]) for m in measures) + tail] += 1
        assert got == want, topic


def test_statuses_partition_the_records(spark, odd_tables):
    counts = batch.reject_counts_by_status(spark, odd_tables)
    total = counts.agg(F.sum("records")).first()[0]
    assert total == pq.read_metadata(f"{odd_tables}/feed_records.parquet").num_rows
    assert counts.groupBy("topic", "status").count().where("count > 1").count() == 0


def test_step_operators_agree_with_the_validator(spark, odd_tables):
    labelled = batch.validate_temperature_humidity(spark, odd_tables)
    known = batch.filter_known_sensors(spark, odd_tables).count()
    not_known = labelled.where("status in ('unknown_sensor')").count()
    commas = labelled.where("status = 'no_payload' and value_text is not null").count()
    decoded = batch.decode_records(spark, odd_tables).where("value_text is not null").count()
    assert known + not_known + commas == decoded
    parsed = batch.parse_measurements(spark, odd_tables)
    readings = batch.sensor_readings(spark, odd_tables)
    assert parsed.exceptAll(readings).count() == 0 and readings.exceptAll(parsed).count() == 0
    unknown = batch.unknown_sensor_count(spark, odd_tables).first()[0]
    assert unknown == not_known


def test_payload_time_field_is_the_validators_third(spark):
    from agroflux.operators.validate import payload_time_field

    # Made-up CO2 payloads ending in commas or with too few fields.
    rows = [("co2", "sensor1,1.0,", T0), ("co2", ",,", T0), ("co2", "sensor1", T0), ("co2", f"sensor1,1.0,{T},", T0), ("co2", None, T0)]
    got = payload_time_field(records(spark, rows)).orderBy("offset").collect()
    assert [r.time_text for r in got] == [None, None, None, T]
    assert [r.payload_time is None for r in got] == [True, True, True, False]


def test_payload_times_of_a_whole_table(spark, mid_tables):
    expected = collections.Counter()
    for r in brute.labelled_rows(mid_tables):
        if r["topic"] != "temperature_humidity" and r["value"] is not None:
            parts = brute.fields(r["value_text"])
            text = parts[2] if len(parts) > 2 else None
            time = brute.payload_time(text)
            expected[r["topic"], r["partition"], r["offset"], text, time and time.replace(tzinfo=None)] += 1
    assert collections.Counter(tuple(r) for r in batch.parse_payload_timestamp(spark, mid_tables).collect()) == expected
