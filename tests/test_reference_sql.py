"""Every query that has reference SQL returns the same rows as DuckDB over the same tables.

Run on the regular tables and on the odd ones (nulls, repeated rows and keys).
"""

import math
import os
from datetime import datetime
from decimal import Decimal

import duckdb
import pytest

from hotcube import queries
from hotcube.sql import reference_sql

TABLES = ["trip_lines", "taxi_trips", "trip_corrections", "grid_presets", "events"]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return int(v)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def duck(tables):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables, t)}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_matches_reference_sql(spark, tables, duck, name):
    expected = duck.execute(reference_sql()[name]).fetchall()
    got = getattr(queries, name)(spark, tables)
    actual = [tuple(r) for r in got.collect()]
    assert len(actual) == len(expected)
    assert _rows(actual) == _rows(expected)
