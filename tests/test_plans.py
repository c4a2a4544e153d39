"""Shape of the physical plans: broadcasts, pushed filters, no Python on the hot path."""

from agroflux.jobs import batch


def _plan(df, capsys) -> str:
    df.collect()
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_validation_broadcasts_the_sensor_map_and_stays_in_the_jvm(spark, small_tables, capsys):
    plan = _plan(batch.hourly_avg_temperature(spark, small_tables), capsys)
    assert "BroadcastHashJoin" in plan
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,temperature_humidity)" in plan
    assert "EvalPython" not in plan
    assert "partial_avg" in plan


def test_dedup_and_reports_use_hash_aggregates(spark, small_tables, capsys):
    for job in (batch.dedup_readings, batch.resend_report):
        plan = _plan(job(spark, small_tables), capsys)
        assert "SortAggregate" not in plan and "Expand" not in plan


def test_enrichment_broadcasts_the_registry(spark, small_tables, capsys):
    plan = _plan(batch.hourly_avg_by_zone(spark, small_tables), capsys)
    assert plan.count("BroadcastHashJoin") >= 2


def test_running_maximum_and_stale_sensors_scan_the_records_once(spark, small_tables, capsys):
    for job in (batch.late_record_report, batch.stale_sensors):
        plan = _plan(job(spark, small_tables), capsys).split("Initial Plan")[0]
        assert plan.count("feed_records.parquet") == 1
