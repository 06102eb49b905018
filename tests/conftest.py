"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import glob
import os
import tempfile

import duckdb
import pytest

from riskflow.session import build_session


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, below ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app_name="riskflow-tests", shuffle_partitions=8)
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="riskflow-tests-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session
    session.stop()


def duck_for(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck_cache():
    cache = {}

    def get(root: str):
        if root not in cache:
            cache[root] = duck_for(root)
        return cache[root]

    return get
