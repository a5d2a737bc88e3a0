"""Loads, streams and page drains that stopped midway end complete after a restart."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from reelindex import schemas
from reelindex.operators import paging
from reelindex.operators.reports import TERM_SCHEMA
from reelindex.session import remove_made
from reelindex.sources.targets import DocumentTarget

from .compare import spark_rows
from .edge_catalog import cursors


class Stopped(Exception):
    pass


def stop(*_args, **_kwargs):
    raise Stopped


def folder(name: str) -> str:
    return tempfile.mkdtemp(prefix=f"{name}-")


def genres(spark, *rows):
    return spark.createDataFrame(list(rows), schemas.GENRE_DOC)


def test_stop_between_data_and_version(spark, monkeypatch):
    target = DocumentTarget(spark, folder("t"), schemas.GENRE_DOC)
    target.upsert(genres(spark, ("a", "old")))
    with monkeypatch.context() as patch:
        patch.setattr(target, "_publish", stop)
        with pytest.raises(Stopped):
            target.upsert(genres(spark, ("a", "new"), ("b", "B")))
    assert spark_rows(target.read()) == spark_rows(genres(spark, ("a", "old")))
    target.upsert(genres(spark, ("a", "new"), ("b", "B")))
    assert spark_rows(target.read()) == spark_rows(genres(spark, ("a", "new"), ("b", "B")))


def test_small_upserts_leave_the_whole_table_alone(spark):
    target = DocumentTarget(spark, folder("t"), schemas.GENRE_DOC)
    rows = spark.range(2000).selectExpr("cast(id as string) id", "'old' name")
    assert target.upsert(rows) == 2000
    whole = set(target.read().inputFiles())
    for first in (0, 25):
        target.upsert(genres(spark, *((str(i), f"new {first}") for i in range(first, first + 50))))
    target.delete(genres(spark, ("3", None), ("1999", None), ("unknown", None)))
    names = {r["id"]: r["name"] for r in target.read().collect()}
    assert whole < set(target.read().inputFiles())
    assert len(names) == 1998 and names["24"] == "new 0" and names["25"] == names["74"] == "new 25"
    assert names["75"] == "old" and "3" not in names
    target.upsert(genres(spark, ("3", "back"), *((str(i), "many") for i in range(100, 900))))
    assert not whole & set(target.read().inputFiles())
    reopened = DocumentTarget(spark, target.root, schemas.GENRE_DOC)
    assert reopened.read().count() == 1999 and reopened.read().where("name = 'many'").count() == 800
    assert target.remove_superseded() > 3 and target.remove_superseded() == 0
    assert reopened.read().count() == 1999


def test_only_folders_of_this_run_are_removed(spark):
    with pytest.raises(ValueError):
        remove_made(spark, folder("other"))


def test_changed_document_loses_its_old_terms(spark):
    target = DocumentTarget(spark, folder("terms"), TERM_SCHEMA, key="id", group_rows=True)
    target.upsert(spark.createDataFrame([("f", "title", 0, "camp", 1), ("g", "title", 0, "camp", 1)], TERM_SCHEMA))
    target.upsert(spark.createDataFrame([], TERM_SCHEMA), replaced=spark.createDataFrame([("f",)], "id string"))
    assert [r["id"] for r in target.read().collect()] == ["g"]


def test_drain_resumes_from_its_stored_pages(spark):
    rows = [(f"{i:03d}", dt.datetime(2024, 1, 1 + i // 100)) for i in range(250)]
    changed = spark.createDataFrame(rows, "id string, modified timestamp")
    root = folder("pages")
    # A stop after the first two pages leaves just these.
    paging.drain_pages(changed.where("id < '200'"), root)
    assert os.listdir(root) == ["pages"]
    pages = paging.drain_pages(changed, root).collect()
    assert sorted(r["id"] for r in pages) == [r[0] for r in rows]
    assert {r["page"] for r in pages} == {1, 2, 3}
