"""Each query with reference SQL agrees with DuckDB on the same tables."""

import datetime as dt
import math
import os
import time

import duckdb
import pytest

from sensorlake.plans import queries as q
from sensorlake.plans.reference_sql import REFERENCE_SQL

os.environ["TZ"] = "UTC"
time.tzset()

TABLES = ("raw_readings", "sensor_config", "measurements", "daily_sensor_summary", "landing_files")


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    return ("o", v)


def _sort_key(row):
    out = []
    for kind, v in row:
        if v is None:
            out.append((0, ""))
        elif kind == "f":
            out.append((1, "nan" if math.isnan(v) else f"{v:+.9e}"))
        else:
            out.append((2, str(v)))
    return out


def _same(a, b):
    (ka, va), (kb, vb) = a, b
    if va is None or vb is None:
        return va is None and vb is None
    if ka == "f" and kb == "f":
        if math.isnan(va) or math.isnan(vb):
            return math.isnan(va) and math.isnan(vb)
        return math.isclose(va, vb, rel_tol=1e-6, abs_tol=1e-9)
    return va == vb


def assert_same_rows(spark_rows, duck_rows):
    left = sorted(([_norm(v) for v in r] for r in spark_rows), key=_sort_key)
    right = sorted(([_norm(v) for v in r] for r in duck_rows), key=_sort_key)
    assert len(left) == len(right)
    for a, b in zip(left, right):
        assert all(_same(x, y) for x, y in zip(a, b)), (a, b)


def duck(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference_sql(spark, data_dir, name):
    fn = getattr(q, f"{name}_query")
    got = fn(spark, data_dir)
    expected = duck(data_dir, REFERENCE_SQL[name])
    assert_same_rows([tuple(r) for r in got.collect()], expected)
