"""Each SQL statement of graphsync.oracles, run by DuckDB over the stored
tables, gives the same rows as its Spark job."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import duckdb
import pytest

from graphsync import jobs
from graphsync.oracles import ORACLE_SQL
from graphsync.sources.tables import SCHEMAS, table_path


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return value.astimezone(dt.timezone.utc)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


@pytest.fixture(scope="module")
def duck(data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
    return con, folder


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_sql(spark, duck, name):
    con, folder = duck
    expected = Counter(tuple(_norm(v) for v in row) for row in con.execute(ORACLE_SQL[name]).fetchall())
    got = Counter(tuple(_norm(v) for v in row) for row in getattr(jobs, name)(spark, folder).collect())
    assert got == expected
