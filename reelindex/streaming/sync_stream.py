"""Streaming maintenance of the targets.

``movies_sync_stream``   - the film edit feed, read as a stream, is merged into a
                           film table (whole-row versions, last version wins)
                           and the movies documents of the touched films are
                           rebuilt and upserted, micro-batch by micro-batch.
``requests_stream``      - raw document requests, read as a stream, are checked
                           against the strict layouts; accepted documents are
                           upserted into the three targets (an older request
                           never replaces a newer stored one), rejects go to a
                           quarantine table.

Both keep no Spark state: every micro-batch is merged into keyed targets with
idempotent, order-carrying upserts inside ``foreachBatch``, so redelivered
rows, batch boundaries, late rows and a replayed batch after a restart give
the same targets. Progress is checkpointed under the run folder. Event-time
watermarks are not used: they would drop late rows, which must still apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..operators import documents as D
from ..operators.conform import classify_requests
from ..operators.merge import VERSION_ORDER, VERSION_SCHEMA, film_versions, merge_film_versions
from ..operators.reports import QUARANTINE_SCHEMA, keyed_schema
from ..sources.catalog import Catalog
from ..sources.targets import DocumentTarget


class MoviesStream:
    """Film table and movies target of a streaming deployment under ``root``."""

    def __init__(self, catalog: Catalog, root: str):
        spark = catalog.spark
        self.catalog = catalog
        self.root = root.rstrip("/")
        self.films = DocumentTarget(spark, f"{self.root}/film_table", VERSION_SCHEMA, key="id", order=VERSION_ORDER)
        self.movies = DocumentTarget(spark, f"{self.root}/movies", schemas.MOVIES, key="id")
        self.checkpoint = f"{self.root}/_progress"

    def initialise(self) -> None:
        """Seed the film table from the catalogue and load its documents.

        The documents are loaded last, so a target with rows shows that both
        are complete; until then a restart loads both again.
        """
        if self.movies.exists():
            return
        c = self.catalog
        self.films.upsert(film_versions(c.film_work(), None))
        self.movies.upsert(D.movies_full(c.film_work(), c.person_film_work(), c.person(),
                                         c.genre_film_work(), c.genre()))

    def apply(self, feed_batch: DataFrame, batch_id: int | None = None) -> None:
        """Merge one micro-batch of the feed and refresh the touched documents."""
        c = self.catalog
        versions = film_versions(None, feed_batch.dropDuplicates(["change_seq"]))
        if self.films.upsert(versions) == 0:
            return
        touched = versions.select("id").distinct()
        films = merge_film_versions(self.films.read().join(touched, "id", "left_semi"))
        docs = D.movie_documents(D.with_timestamp(films), c.person_film_work(), c.person(),
                                 c.genre_film_work(), c.genre(), restrict=True)
        self.movies.upsert(docs)

    def start(self, feed_path: str, available_now: bool = True, max_files: int | None = None,
              processing_time: str | None = None):
        """Start the stream over the feed files at ``feed_path``."""
        spark = self.catalog.spark
        self.initialise()
        reader = spark.readStream.schema(schemas.FILM_WORK_CHANGES)
        if max_files is not None:
            reader = reader.option("maxFilesPerTrigger", max_files)
        stream = _file_stream(reader, feed_path)
        writer = stream.writeStream.foreachBatch(self.apply).option(
            "checkpointLocation", self.checkpoint)
        if processing_time is not None:
            writer = writer.trigger(processingTime=processing_time)
        elif available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()


class RequestsStream:
    """Targets (keyed by doc_id) and quarantine fed by raw index requests."""

    ORDER = ("_sent_at", "_request_id")

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.targets = {}
        for index in ("movies", "person", "genre"):
            schema = T.StructType(keyed_schema(index).fields + [
                T.StructField("_sent_at", T.TimestampType()),
                T.StructField("_request_id", T.LongType())])
            self.targets[index] = DocumentTarget(spark, f"{self.root}/{index}", schema,
                                                 key="doc_id", order=self.ORDER)
        self.quarantine = DocumentTarget(spark, f"{self.root}/quarantine", QUARANTINE_SCHEMA,
                                         key="request_id")
        self.checkpoint = f"{self.root}/_progress"

    def apply(self, batch: DataFrame, batch_id: int | None = None) -> None:
        classified = classify_requests(batch)
        self.quarantine.upsert(classified["rejected"])
        for index, target in self.targets.items():
            accepted = classified[index].where(F.col("reason").isNull()).select(
                "doc_id", *schemas.DOCUMENT_SCHEMAS[index].fieldNames(),
                F.col("sent_at").alias("_sent_at"), F.col("request_id").alias("_request_id"))
            target.upsert(accepted)

    def read(self, index: str) -> DataFrame:
        return self.targets[index].read().drop(*self.ORDER)

    def start(self, requests_path: str, available_now: bool = True, max_files: int | None = None):
        reader = self.spark.readStream.schema(schemas.INDEX_REQUESTS)
        if max_files is not None:
            reader = reader.option("maxFilesPerTrigger", max_files)
        writer = _file_stream(reader, requests_path).writeStream.foreachBatch(self.apply).option(
            "checkpointLocation", self.checkpoint)
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()


def _file_stream(reader, path: str) -> DataFrame:
    """A Parquet file stream over a folder, or over one file given by its path."""
    import os
    if path.endswith(".parquet") and os.path.isfile(path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def run_to_end(query) -> None:
    """Wait for an available-now stream to finish, surfacing its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
