"""Each query that ships reference SQL is compared with DuckDB over the same tables."""

import datetime as dt
import math

import duckdb
import pytest

from agroflux.jobs import batch
from agroflux.jobs.sql import oracle_queries

TABLES = ("feed_records", "sensor_ids", "zone_registry")


def _duck(tables: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


@pytest.mark.parametrize("name", sorted(oracle_queries()))
@pytest.mark.parametrize("which", ["small_tables", "mid_tables", "odd_tables"])
def test_query_matches_reference_sql(spark, request, which, name):
    tables = request.getfixturevalue(which)
    cols, want = _duck(tables, oracle_queries()[name])
    df = getattr(batch, name)(spark, tables)
    assert df.columns == cols
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)
    assert got == sorted((tuple(_norm(v) for v in r) for r in want), key=repr)
