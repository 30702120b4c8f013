"""Shared fixtures: one local Spark session, DuckDB views over the same tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from railyard.session import build_session
from railyard.sources.schemas import TABLES


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table folders."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="railyard-test-")
    session = build_session(
        "railyard-tests", master="local[*]",
        conf={"spark.sql.shuffle.partitions": "8",
              "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
              "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
              "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch_dir():
    """A fresh scratch folder for one test."""
    return tempfile.mkdtemp(prefix="railyard-case-")


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every landed table of ``folder`` as a view."""
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def dataset(request):
    """(folder, duckdb connection) for each small dataset."""
    folder = data_dir(request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is absent")
    return folder, duck_views(folder)
