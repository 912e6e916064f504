"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB helper."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from patchframe.session import build_session
from patchframe.sources.tables import RAW_TABLES

DATA_ROOT = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", shuffle_partitions=8)
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{DATA_ROOT}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{DATA_ROOT}/sf0.001"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{DATA_ROOT}/odd"


def duck(source_dir: str, sql: str) -> pd.DataFrame:
    """Run reference SQL in DuckDB over views named after the raw tables of ``source_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (float, np.floating)):
        return None if math.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, pd.Timestamp):
        return (v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v).isoformat()
    return v


def _sort_key(v):
    if isinstance(v, float):
        return (False, repr(round(v, 6)))
    if isinstance(v, tuple):
        return (False, repr(tuple(_sort_key(x) for x in v)))
    return (v is None, str(v))


def rows_of(df: pd.DataFrame, columns: list[str] | None = None) -> list[tuple]:
    """Rows as tuples sorted by their values (floats rounded to 6 places for ordering), arrays as tuples."""
    if columns is not None:
        df = df[columns]
    out = [tuple(_norm(x) for x in r) for r in df.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple(_sort_key(x) for x in r))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame):
    """Same multiset of rows; floats equal to a relative and absolute tolerance of 1e-9."""
    got = spark_df.toPandas()
    mine, want = rows_of(got), rows_of(expected, list(got.columns))
    assert len(mine) == len(want), (len(mine), len(want))
    for a, b in zip(mine, want):
        assert _close(a, b), (a, b)
