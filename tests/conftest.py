"""Shared fixtures: one local Spark session, the test tables and DuckDB views
over the same tables.

The folder holding the ``sf0.001`` ... tables comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import glob
import os
import re

import duckdb
import pytest

from dimsmith.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[4]", shuffle_partitions=4, app_name="dimsmith-tests",
                            extra={"spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


def table_dirs() -> list[str]:
    root = data_root()
    return [d for d in (f"{root}/sf0.001", f"{root}/odd") if os.path.isdir(d)]


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(f"{folder}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def shuffle_keys(df) -> list[str]:
    """What rows are shuffled by in the plan of ``df``."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [re.sub(r"#\d+L?", "", keys) for keys in re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def assert_same_rows(got, expected, label: str = "") -> None:
    g, e = rows_of(got), rows_of(expected)
    if g != e:
        only_g = [r for r in g if r not in set(e)][:5]
        only_e = [r for r in e if r not in set(g)][:5]
        raise AssertionError(f"{label}: {len(g)} rows vs {len(e)} expected\n"
                             f"only in result: {only_g}\nonly expected: {only_e}")
