"""Streams stopped and restarted give the batch result."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from reelindex.operators import documents as D
from reelindex.operators.conform import classify_requests, latest_accepted
from reelindex.operators.merge import film_versions, merge_film_versions
from reelindex.plans.catalogue import open_catalog
from reelindex.streaming.sync_stream import MoviesStream, RequestsStream, run_to_end

from .compare import spark_rows
from .conftest import data_dir


def split_into_files(df, folder, parts, order_col):
    """Write ``df`` as ``parts`` files in ``order_col`` order; returns their paths."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"part{i:02d}")
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_movies_stream_restart_equals_batch(spark):
    source = data_dir("sf0.001")
    catalog = open_catalog(spark, source)
    feed = catalog.table("film_work_changes")
    staging = tempfile.mkdtemp(prefix="feed-")
    parts = split_into_files(feed, staging, 4, "arrived_at")
    live = tempfile.mkdtemp(prefix="live-")
    root = tempfile.mkdtemp(prefix="stream-")
    stream = MoviesStream(catalog, root)
    # First run sees two files, in two micro-batches.
    for p in parts[:2]:
        os.rename(p, os.path.join(live, os.path.basename(p)))
    run_to_end(stream.start(live + "/*", max_files=1))
    # Restart over the same progress folder after more files arrive; the
    # first file is delivered again under a new name (a redelivery).
    for p in parts[2:]:
        os.rename(p, os.path.join(live, os.path.basename(p)))
    shutil.copytree(os.path.join(live, "part01"), os.path.join(live, "part99"))
    run_to_end(MoviesStream(catalog, root).start(live + "/*", max_files=1))
    merged = merge_film_versions(film_versions(catalog.film_work(), feed))
    expected = D.movie_documents(D.with_timestamp(merged), catalog.person_film_work(), catalog.person(),
                                 catalog.genre_film_work(), catalog.genre())
    assert spark_rows(stream.movies.read()) == spark_rows(expected)


def test_requests_stream_equals_batch_conformance(spark):
    source = data_dir("sf0.001")
    catalog = open_catalog(spark, source)
    requests = catalog.table("index_requests")
    staging = tempfile.mkdtemp(prefix="req-")
    parts = split_into_files(requests, staging, 3, "request_id")
    live = tempfile.mkdtemp(prefix="live-")
    root = tempfile.mkdtemp(prefix="rstream-")
    os.rename(parts[0], os.path.join(live, "a"))
    run_to_end(RequestsStream(spark, root).start(live + "/*"))
    os.rename(parts[1], os.path.join(live, "b"))
    os.rename(parts[2], os.path.join(live, "c"))
    stream = RequestsStream(spark, root)
    run_to_end(stream.start(live + "/*", max_files=1))
    classified = classify_requests(requests)
    for index in ("movies", "person", "genre"):
        assert spark_rows(stream.read(index)) == spark_rows(latest_accepted(classified[index], index))
    rejected = stream.quarantine.read()
    assert spark_rows(rejected) == spark_rows(classified["rejected"])
