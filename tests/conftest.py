"""Shared fixtures: one local Spark session, the test data folders, a DuckDB connection."""

from __future__ import annotations

import os

import duckdb
import pytest

from lendwise.session import local_session

TABLES = ["loan_applications", "scoring_batches", "prediction_log", "model_catalog", "code_labels"]


@pytest.fixture(scope="session")
def spark():
    s = local_session(shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    yield con
    con.close()
