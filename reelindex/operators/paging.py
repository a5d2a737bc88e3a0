"""Draining a change feed in keyset pages, resumable after a stop.

Pages hold ``page_size`` rows in ``(modified, id)`` order. Rather than one job
per page, positions are computed in parallel (see ``ranking``), and a chunk of
pages is committed at a time. The last stored row is the position from which a
restart continues, so pages and position can't disagree.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import complete_folders
from .changes import TS_FORMAT, ts_literal
from .ranking import ordered_positions

PAGE_SCHEMA = T.StructType([
    T.StructField("page", T.IntegerType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("id", T.StringType()),
    T.StructField("modified", T.TimestampType()),
])


def _read(spark, root: str) -> DataFrame | None:
    """The pages of all finished chunks."""
    chunks = complete_folders(spark, f"{root}/pages/*")
    return spark.read.schema(PAGE_SCHEMA).parquet(*chunks) if chunks else None


def drain_pages(changed: DataFrame, root: str, page_size: int = 100,
                pages_per_commit: int | None = None) -> DataFrame:
    """Every changed row once: ``page, position, id, modified``.

    Each chunk of pages is stored in its own folder under ``root/pages`` and
    counts once it is finished, so a stop leaves no part of one. Calling again
    with the same ``root`` resumes after the last stored page and, once the
    feed is drained, only reads back.
    """
    spark = changed.sparkSession
    rows = changed.select("id", "modified")
    while True:
        stored = _read(spark, root)
        last = None if stored is None else stored.orderBy(F.desc("page"), F.desc("position")).select(
            "page", "id", F.date_format("modified", TS_FORMAT).alias("modified")).first()
        remaining = rows
        if last is not None:
            at = ts_literal(last["modified"])
            remaining = rows.where((F.col("modified") > at) | (
                (F.col("modified") == at) & (F.col("id") > F.lit(last["id"]))))
        ranked = ordered_positions(remaining, ["modified", "id"], name="_rank")
        if pages_per_commit is not None:
            ranked = ranked.where(F.col("_rank") <= pages_per_commit * page_size)
        chunk = ranked.select(
            (F.floor((F.col("_rank") - 1) / page_size) + 1 + (last["page"] if last else 0)).cast("int").alias("page"),
            (((F.col("_rank") - 1) % page_size) + 1).cast("int").alias("position"),
            "id", "modified").checkpoint(eager=True)
        if chunk.isEmpty():
            break
        chunk.write.parquet(f"{root}/pages/{uuid.uuid4().hex}")
        if pages_per_commit is None:
            break
    result = _read(spark, root)
    return result if result is not None else spark.createDataFrame([], PAGE_SCHEMA)
