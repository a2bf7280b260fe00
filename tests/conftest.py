"""Shared fixtures: one local Spark session, the test tables and DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from lodestar.session import local_session

TABLES = ("text_lines", "retail_rows", "retail_feed", "point_feed", "geo_points",
          "feature_points")


def data_dir(scale: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    session = local_session(8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return data_dir("sf0.001")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(_norm(v))) for v in row)


def _same(a, b, tol):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_same(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_rows_equal(spark_rows, duck_rows, tol=1e-9, float_key=False):
    """Compares two row multisets; floats with a tolerance.

    Rows are sorted by their non-float values, so float noise never changes
    the pairing unless ``float_key`` asks to sort by every value.
    """
    left = [tuple(r) for r in spark_rows]
    right = [tuple(r) for r in duck_rows]
    assert len(left) == len(right), f"{len(left)} rows vs {len(right)}"

    def k(row):
        if float_key:
            return _key(row)
        return _key(tuple(None if isinstance(v, float) else v for v in row))

    left.sort(key=k)
    right.sort(key=k)
    for a, b in zip(left, right):
        assert len(a) == len(b)
        assert all(_same(x, y, tol) for x, y in zip(a, b)), f"{a} != {b}"
