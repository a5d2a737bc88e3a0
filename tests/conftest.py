"""Shared fixtures: one local Spark session, the test-data folder, DuckDB views."""

from __future__ import annotations

import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()

from reelindex.session import build_session

CATALOGUE_TABLES = ("film_work", "person", "genre", "person_film_work", "genre_film_work",
                    "sync_state", "film_work_changes", "index_requests", "search_log", "documents")


def data_dir(name: str) -> str:
    """A folder of test tables under ``TEST_DATA_DIR`` (sf0.001, sf0.01, sf0.1, odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="reelindex-test-"))
    yield session
    session.stop()


def duck(folder: str):
    """A DuckDB connection with every catalogue table of ``folder`` as a view."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET memory_limit='1GB'; SET threads=2; SET TimeZone='UTC'")
    for table in CATALOGUE_TABLES:
        path = os.path.join(folder, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con
