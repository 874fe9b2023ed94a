"""Shared fixtures: one local session and the test-data folders."""

from __future__ import annotations

import glob
import os

import duckdb
import pytest

from wardflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8)
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``folder``."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def same_rows(df, con, sql: str, float_cols: tuple[str, ...] = ()) -> tuple[list, list]:
    """Rows of a Spark result and of a DuckDB statement, normalised for comparison."""
    rows = df.collect()
    exp = con.execute(sql).fetchall()
    cols = [c[0] for c in con.description]

    def norm(t):
        return tuple(round(v, 9) if isinstance(v, float) else v for v in t)

    got = sorted((norm(tuple(r[c] for c in cols)) for r in rows), key=repr)
    want = sorted((norm(t) for t in exp), key=repr)
    return got, want
