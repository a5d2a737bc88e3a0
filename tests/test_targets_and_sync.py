"""Upserts are idempotent and last-write-wins; incremental sync equals a rebuild."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F
from reelindex.sources.targets import CursorStore, DocumentTarget
from reelindex import schemas
from .edge_catalog import cursors


def test_upsert_replaces_whole_documents_and_replays_cleanly(spark):
    schema = schemas.GENRE_DOC
    t = DocumentTarget(spark, tempfile.mkdtemp(prefix="t-"), schema)
    t.create_if_absent()
    assert t.read().count() == 0
    first = spark.createDataFrame([("a", "A"), ("b", "B"), ("c", None)], schema)
    assert t.upsert(first) == 3
    second = spark.createDataFrame([("b", "B2"), ("d", "D")], schema)
    t.upsert(second)
    t.upsert(second)
    assert sorted(tuple(r) for r in t.read().collect()) == [("a", "A"), ("b", "B2"), ("c", None), ("d", "D")]
    reopened = DocumentTarget(spark, t.root, schema)
    assert reopened.read().count() == 4


def test_ordered_upsert_keeps_the_newest_version(spark):
    schema = schemas.SYNC_STATE
    t = DocumentTarget(spark, tempfile.mkdtemp(prefix="t-"), schema, key="key", order=("watermark",))
    newer = dt.datetime(2024, 1, 2)
    t.upsert(spark.createDataFrame([("k", newer)], schema))
    t.upsert(spark.createDataFrame([("k", dt.datetime(2023, 1, 1))], schema))
    assert t.read().collect()[0]["watermark"] == newer


def test_cursor_store_versions(spark):
    store = CursorStore(spark, tempfile.mkdtemp(prefix="c-") + "/cursors")
    assert store.read() is None
    store.commit(spark.createDataFrame([("k", dt.datetime(2024, 1, 1))], schemas.SYNC_STATE))
    store.commit(spark.createDataFrame([("k", dt.datetime(2024, 2, 1))], schemas.SYNC_STATE))
    assert store.version() == 1
    assert store.read().collect()[0]["watermark"] == dt.datetime(2024, 2, 1)
