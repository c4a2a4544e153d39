import collections
import datetime as dt
import math

import pyarrow.parquet as pq
import pytest

from agroflux.jobs import batch
from agroflux.operators.quality import late_record_report
from tests import brute
from tests.helpers import T0, records

UTC = dt.timezone.utc


def _raw(tables):
    return pq.read_table(f"{tables}/feed_records.parquet").to_pylist()


def _late_brute(raw, allowed=300.0):
    per = collections.defaultdict(dict)
    for r in raw:
        per[(r["topic"], r["partition"])][r["offset"]] = r["timestamp"]
    out = {}
    for key, offsets in per.items():
        ahead, late, worst = None, 0, 0.0
        for off in sorted(offsets):
            ts = offsets[off]
            if ahead is not None:
                behind = (ahead - ts).total_seconds()
                if behind > allowed:
                    late += 1
                    worst = max(worst, behind)
            ahead = ts if ahead is None else max(ahead, ts)
        out[key] = (len(offsets), late, worst)
    return out


@pytest.mark.parametrize("which", ["small_tables", "odd_tables"])
def test_late_record_report(spark, request, which):
    tables = request.getfixturevalue(which)
    want = _late_brute(_raw(tables))
    got = {(r.topic, r.partition): (r.records, r.late_records, r.max_lateness_seconds) for r in batch.late_record_report(spark, tables).collect()}
    assert set(got) == set(want)
    for k in want:
        assert got[k][:2] == want[k][:2] and math.isclose(got[k][2], want[k][2], abs_tol=1e-6), k


def test_late_record_scan_across_blocks(spark):
    # Made-up partition whose late record sits in a later block than the maximum.
    rows = [
        ("co2", "x", T0, 0, 1),
        ("co2", "x", T0 + dt.timedelta(hours=2), 0, 2),
        ("co2", "x", T0 + dt.timedelta(minutes=1), 0, 3),
        ("co2", "x", T0 + dt.timedelta(minutes=1), 0, 3),
        ("co2", "x", T0 + dt.timedelta(hours=3), 0, 9),
        ("co2", "x", T0, 1, 5),
    ]
    got = {r.partition: r for r in late_record_report(records(spark, rows), block_size=2).collect()}
    assert (got[0].records, got[0].late_records) == (4, 1)
    assert got[0].max_lateness_seconds == pytest.approx(7140.0)
    assert (got[1].records, got[1].late_records, got[1].max_lateness_seconds) == (1, 0, 0.0)


@pytest.mark.parametrize("which", ["small_tables", "odd_tables"])
def test_offset_coverage(spark, request, which):
    tables = request.getfixturevalue(which)
    per = collections.defaultdict(list)
    for r in _raw(tables):
        per[(r["topic"], r["partition"])].append(r["offset"])
    for r in batch.offset_coverage(spark, tables).collect():
        offs = per[(r.topic, r.partition)]
        assert (r.first_offset, r.last_offset, r.distinct_offsets, r.stored_rows) == (min(offs), max(offs), len(set(offs)), len(offs))
        assert r.missing_offsets == max(offs) - min(offs) + 1 - len(set(offs))


def test_resend_unknown_tokens_and_sensors(spark, odd_tables):
    rows = brute.labelled_rows(odd_tables)
    ok = [r for r in rows if r["status"] == "ok"]
    by = collections.defaultdict(list)
    for r in ok:
        by[(r["topic"], r["sensorId"])].append(r)
    got = {(r.topic, r.sensorId): r for r in batch.resend_report(spark, odd_tables).collect()}
    assert set(got) == set(by)
    for k, rs in by.items():
        g = got[k]
        assert g.records == len(rs)
        assert g.distinct_payloads == len({r["value_text"] for r in rs})
        assert g.replays == len(rs) - len({(r["partition"], r["offset"]) for r in rs})
        assert g.extra_copies == g.records - g.distinct_payloads >= g.replays

    unknown = collections.Counter(r["token"] for r in rows if r["status"] == "unknown_sensor")
    ranked = sorted(unknown.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:20]
    top = batch.unknown_token_top(spark, odd_tables).orderBy("rank").collect()
    assert [(r.rank, r.token, r.records) for r in top] == [(i + 1, t, n) for i, (t, n) in enumerate(ranked)]

    sensors = pq.read_table(f"{odd_tables}/sensor_ids.parquet").to_pylist()
    newest = max(r["timestamp"] for r in ok)
    last = {}
    for r in ok:
        last[r["sensorId"]] = max(last.get(r["sensorId"], r["timestamp"]), r["timestamp"])
    stale = {s["sensorId"] for s in sensors if s["sensorId"] not in last or last[s["sensorId"]] <= newest - dt.timedelta(hours=1)}
    assert {r.sensorId for r in batch.stale_sensors(spark, odd_tables).collect()} == stale

    home = {s["sensorId"]: s["topic"] for s in sensors}
    mismatch = collections.Counter((r["sensorId"], r["topic"]) for r in ok if r["topic"] != home[r["sensorId"]])
    got_m = {(r.sensorId, r.topic): r.records for r in batch.sensor_feed_mismatch(spark, odd_tables).collect()}
    assert got_m == dict(mismatch)

    placed = {p["sensorId"] for p in brute.flat_registry(odd_tables)}
    unreg = collections.Counter((r["topic"], r["sensorId"]) for r in ok if r["sensorId"] not in placed)
    got_u = {(r.topic, r.sensorId): r.readings for r in batch.unregistered_sensor_readings(spark, odd_tables).collect()}
    assert got_u == dict(unreg)


def test_clock_skew_and_delay_quantiles(spark, odd_tables):
    ok = [r for r in brute.labelled_rows(odd_tables) if r["status"] == "ok" and r["topic"] != "temperature_humidity"]
    by = collections.defaultdict(list)
    for r in ok:
        by[(r["topic"], r["sensorId"])].append((r["event_time"] - r["timestamp"]).total_seconds())
    for g in batch.payload_clock_skew(spark, odd_tables).collect():
        skews = by[(g.topic, g.sensorId)]
        assert g.readings == len(skews) and g.skewed == sum(abs(s) > 300 for s in skews)
        assert g.max_abs_skew_seconds == pytest.approx(max(abs(s) for s in skews))
    delays = collections.defaultdict(list)
    for r in ok:
        delays[(r["topic"], r["timestamp"].date())].append((r["timestamp"] - r["event_time"]).total_seconds())
    got = batch.approx_delivery_delay_quantiles(spark, odd_tables).collect()
    assert {(g.topic, g.date) for g in got} == set(delays)
    for g in got:
        vals = sorted(delays[(g.topic, g.date)])
        n = len(vals)
        assert g.readings == n
        for q, v in ((0.5, g.p50), (0.9, g.p90), (0.99, g.p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == pytest.approx(v, abs=1e-6)]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1, (g, q)


def test_active_sensors_and_zone_quantiles(spark, odd_tables):
    ok = [r for r in brute.labelled_rows(odd_tables) if r["status"] == "ok"]
    exact = collections.defaultdict(set)
    for r in ok:
        exact[(r["topic"], brute.hour_start(r["timestamp"]))].add(r["sensorId"])
    got = batch.approx_active_sensors_hourly(spark, odd_tables).collect()
    assert {(g.topic, g.window_start.replace(tzinfo=UTC)) for g in got} == set(exact)
    within5 = sum(abs(g.active_sensors - len(exact[(g.topic, g.window_start.replace(tzinfo=UTC))])) <= 0.05 * len(exact[(g.topic, g.window_start.replace(tzinfo=UTC))]) for g in got)
    assert within5 >= 0.95 * len(got)
    q = batch.approx_temperature_quantiles_by_zone(spark, odd_tables).collect()
    assert q and all(g.readings > 0 and g.p50 <= g.p95 for g in q)


def test_quarantine_and_ok_rows_cover_the_table(spark, odd_tables):
    n = pq.read_metadata(f"{odd_tables}/feed_records.parquet").num_rows
    rejects = batch.quarantine_rejects(spark, odd_tables)
    ok = batch.reject_counts_by_status(spark, odd_tables).where("status = 'ok'").groupBy().sum("records").first()[0]
    assert rejects.count() + ok == n
    assert rejects.where("status = 'ok'").count() == 0
    raw_null = sum(1 for r in _raw(odd_tables) if r["value"] is None)
    assert rejects.where("value is null").count() == raw_null


def test_encode_round_trip(spark, odd_tables):
    from agroflux.operators.feeds import FEEDS
    from agroflux.operators.validate import feed_view, label_records
    from agroflux.sources.tables import TableSet

    t = TableSet(spark, odd_tables)
    published = batch.publish_readings(spark, odd_tables)
    assert published.groupBy("topic").count().count() == 3
    sid = t.sensor_ids()
    back = published.selectExpr("cast(null as binary) key", "cast(value as binary) value", "topic", "0 partition", "0L offset", "cast(null as timestamp) timestamp", "0 timestampType")
    relabelled = label_records(back, sid)
    assert relabelled.where("status != 'ok'").count() == 0
    for topic, spec in FEEDS.items():
        original = feed_view(label_records(t.feed_records(), sid, [topic]), topic).where("status = 'ok'")
        cols = ["sensorId", *spec.measures] + (["event_time"] if spec.payload_event_time else [])
        again = feed_view(relabelled, topic).select(*cols)
        assert original.select(*cols).exceptAll(again).count() == 0
        assert again.exceptAll(original.select(*cols)).count() == 0
    tokens = {r.sensorId: r.token for r in sid.collect()}
    assert all(r.value.split(",", 1)[0] == r.key for r in published.limit(200).collect())
    with pytest.raises(ValueError):
        batch.encode_readings(spark, odd_tables, topic="humidity")
    assert tokens


def test_all_feeds_table(spark, odd_tables):
    df = batch.all_feeds_readings(spark, odd_tables)
    per_topic = {r.topic: r["count"] for r in df.groupBy("topic").count().collect()}
    assert set(per_topic) == {"temperature_humidity", "co2", "soil_moisture"}
    assert df.where("topic = 'co2' and (temperature is not null or soilMoisture is not null or co2 is null)").count() == 0
    assert df.where("topic = 'temperature_humidity' and (co2 is not null or temperature is null)").count() == 0


def test_sensor_coverage(spark, odd_tables):
    ok = [r for r in brute.labelled_rows(odd_tables) if r["status"] == "ok"]
    hours = collections.defaultdict(set)
    for r in ok:
        hours[(r["topic"], r["sensorId"])].add(brute.hour_start(r["timestamp"]))
    got = {(g.topic, g.sensorId): g for g in batch.sensor_coverage(spark, odd_tables).collect()}
    assert set(got) == set(hours)
    for k, hs in hours.items():
        ordered = sorted(hs)
        span = int((ordered[-1] - ordered[0]).total_seconds() // 3600) + 1
        gaps = [int((b - a).total_seconds() // 3600) - 1 for a, b in zip(ordered, ordered[1:])]
        g = got[k]
        assert g.hours_with_readings == len(hs) and g.missing_hours == span - len(hs)
        assert g.longest_gap_hours == max(gaps, default=0)
        assert g.first_hour.replace(tzinfo=UTC) == ordered[0] and g.last_hour.replace(tzinfo=UTC) == ordered[-1]
