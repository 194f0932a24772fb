"""Shared fixtures: one local Spark session and the test-data folder.

Tests that read the generated tables take their folder from the
``TEST_DATA_DIR`` environment variable (the folder holding sf0.001, sf0.01
and sf0.1); without it they are skipped.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import pytest

from ledgerlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app_name="ledgerlens-tests")
    yield session


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf001(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sf0001(data_root):
    return f"{data_root}/sf0.001"


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, f"{v:.7g}")
    if isinstance(v, Decimal):
        return (1, format(v.normalize(), "f") if v == v.to_integral() else format(v.normalize(), "f"))
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (1, v.isoformat())
    return (1, str(v))


def rows_of(values):
    return sorted(tuple(_norm(x) for x in r) for r in values)


def duck(base: str, sql: str, tables=("customers", "accounts", "txns", "loans", "csv_drops")):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()
