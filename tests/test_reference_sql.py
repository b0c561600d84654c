"""Spark views against the reference SQL run in DuckDB, on sf0.01 and on the odd tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from feedback_analytics.operators.reference_sql import REFERENCE_SQL
from feedback_analytics.plans import jobs


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(records):
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


def _folder(data_root, name):
    path = os.path.join(data_root, name)
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    return path


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_view_matches_reference_sql(spark, data_root, folder, name):
    data_dir = _folder(data_root, folder)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in ("registrations", "fest_events"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    want = con.execute(REFERENCE_SQL[name]).fetchall()
    df = getattr(jobs, name)(spark, data_dir)
    got = [tuple(r) for r in df.collect()]
    assert _rows(got) == _rows(want)
