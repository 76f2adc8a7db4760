"""Shared fixtures: one local Spark session, the test data folders and DuckDB access."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from tripvane.session import build_session

TABLES = ["fhvhv_trips", "fhv_trips", "taxi_zones", "zone_shapes"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8,
                            checkpoint_dir=tempfile.mkdtemp(prefix="tripvane-test-ck-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return os.path.join(data_root, "sf0.1")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="tripvane-test-")


def duck_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def norm(v):
    """A comparable form of a value: NaN marked, floats kept, nested values flattened."""
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else ("f", v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _close(x, y) -> bool:
    if isinstance(x, tuple) and isinstance(y, tuple):
        if len(x) == 2 and x[0] == "f" and y[:1] == ("f",):
            return math.isclose(x[1], y[1], rel_tol=1e-9, abs_tol=1e-9)
        return len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))
    return x == y


def assert_same_rows(actual: list, expected: list) -> None:
    """Multiset equality with a relative tolerance of 1e-9 on floats."""
    a = sorted((norm(tuple(r)) for r in actual), key=repr)
    b = sorted((norm(tuple(r)) for r in expected), key=repr)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for x, y in zip(a, b):
        assert _close(x, y), f"row {x} != expected {y}"
