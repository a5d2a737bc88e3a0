"""Change detection: cursors, changed rows, fan-out to films, and the delta.

A cursor is a persisted extraction watermark: a row is changed when its
``modified`` is strictly greater than the cursor (a missing or null cursor lets
every non-null ``modified`` pass) and, when the run fixes one, not above the
run's upper bound. Only the five cursor values ever reach the Spark driver;
they become literals, so the comparisons are pushed down to the scans.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions.columns import packed_id, unpacked_id
from .ranking import ordered_positions, top_positions

TS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def ts_literal(value: str | None) -> Column | None:
    """A timestamp literal from the text form cursors are carried in."""
    if value is None:
        return None
    return F.lit(value).cast("timestamp")


def read_cursors(state: DataFrame, keys=schemas.CURSOR_KEYS) -> dict[str, str | None]:
    """The stored cursors as text (UTC, microseconds); missing keys map to None."""
    rows = (
        state.where(F.col("key").isin(list(keys)))
        .select("key", F.date_format("watermark", TS_FORMAT).alias("w"))
        .collect()
    )
    found = {r["key"]: r["w"] for r in rows}
    return {k: found.get(k) for k in keys}


def cursor_table(spark, cursors: Mapping[str, str | None]) -> DataFrame:
    """The cursor values as a ``key, watermark`` table."""
    rows = [(k, cursors.get(k)) for k in schemas.CURSOR_KEYS]
    df = spark.createDataFrame(rows, "key string, w string")
    return df.select("key", F.col("w").cast("timestamp").alias("watermark"))


def changed_since(df: DataFrame, watermark: str | None, upper: str | None = None) -> DataFrame:
    """Rows with ``watermark < modified <= upper``; null ``modified`` never passes."""
    cond = F.col("modified").isNotNull()
    if watermark is not None:
        cond = cond & (F.col("modified") > ts_literal(watermark))
    if upper is not None:
        cond = cond & (F.col("modified") <= ts_literal(upper))
    return df.where(cond)


def already_synced(films: DataFrame, watermark: str | None) -> DataFrame:
    """Films at or below the film cursor; a missing cursor admits no film."""
    if watermark is None:
        return films.where(F.lit(False))
    return films.where(F.col("modified").isNotNull() & (F.col("modified") <= ts_literal(watermark)))


def next_watermark(changed: DataFrame, previous: str | None) -> str | None:
    """Largest ``modified`` of the changed rows, or ``previous`` when there are none."""
    row = changed.agg(F.date_format(F.max("modified"), TS_FORMAT).alias("w")).collect()[0]
    return row["w"] if row["w"] is not None else previous


def ordered_changes(df: DataFrame) -> DataFrame:
    """A change feed in change order: ``modified``, then id."""
    return df.orderBy("modified", "id")


def films_of_people(films: DataFrame, credits: DataFrame, people: DataFrame) -> DataFrame:
    """Distinct ``film_id, person_id`` where a credit of any role links them.

    ``films`` and ``people`` are already filtered. Both are semi-join filters
    of the credit table: a film keeps its whole cast.
    """
    # All credits are shuffled by person, so with ids in few bytes.
    person_keys = people.where("id is not null").select(packed_id(F.col("id")).alias("person"))
    film_keys = films.where("id is not null").select(packed_id(F.col("id")).alias("film"))
    return (
        credits.where("film_work_id is not null and person_id is not null")
        .select(packed_id(F.col("film_work_id")).alias("film"), packed_id(F.col("person_id")).alias("person"))
        .join(person_keys, "person", "left_semi")
        .join(film_keys, "film", "left_semi")
        .dropDuplicates()
        .select(unpacked_id(F.col("film")).alias("film_id"), unpacked_id(F.col("person")).alias("person_id"))
    )


def films_of_genres(films: DataFrame, links: DataFrame, genres: DataFrame) -> DataFrame:
    """Distinct ``film_id, genre_id`` where a genre link joins them."""
    genre_keys = genres.select(F.col("id").alias("genre_id"))
    film_keys = films.select(F.col("id").alias("film_work_id"))
    return (
        links.select("film_work_id", "genre_id")
        .join(genre_keys, "genre_id", "left_semi")
        .join(film_keys, "film_work_id", "left_semi")
        .select(F.col("film_work_id").alias("film_id"), "genre_id")
        .dropDuplicates()
    )


@dataclass
class Bounds:
    """Cursors of one movies sync and optional upper bounds per source."""

    film: str | None
    person: str | None
    genre: str | None
    film_upper: str | None = None
    person_upper: str | None = None
    genre_upper: str | None = None

    @classmethod
    def from_cursors(cls, cursors: Mapping[str, str | None],
                     upper: Mapping[str, str | None] | None = None) -> "Bounds":
        """``upper`` has the cursors as they stand after the sync."""
        keys = [f"movies_index_modified_{source}" for source in ("filmwork", "person", "genre")]
        return cls(*(cursors.get(k) for k in keys), *((upper or {}).get(k) for k in keys))


def movie_delta(films: DataFrame, credits: DataFrame, people: DataFrame,
                links: DataFrame, genres: DataFrame, bounds: Bounds) -> DataFrame:
    """Films the next movies sync rebuilds, with why: ``id, direct, by_person, by_genre``.

    A film is direct when it changed itself; it is reached through a person or
    genre when it is already synced (at or below the film cursor) and one of
    its credited people or linked genres changed. Each film appears once.
    """
    direct = changed_since(films, bounds.film, bounds.film_upper).select(
        "id", F.lit(True).alias("direct"), F.lit(False).alias("by_person"),
        F.lit(False).alias("by_genre"))
    synced = already_synced(films, bounds.film)
    by_person = films_of_people(
        synced, credits, changed_since(people, bounds.person, bounds.person_upper)
    ).select(F.col("film_id").alias("id"), F.lit(False).alias("direct"),
             F.lit(True).alias("by_person"), F.lit(False).alias("by_genre"))
    by_genre = films_of_genres(
        synced, links, changed_since(genres, bounds.genre, bounds.genre_upper)
    ).select(F.col("film_id").alias("id"), F.lit(False).alias("direct"),
             F.lit(False).alias("by_person"), F.lit(True).alias("by_genre"))
    return union_film_feeds(by_person, by_genre, direct)


def union_film_feeds(by_person: DataFrame, by_genre: DataFrame, direct: DataFrame) -> DataFrame:
    """Concatenate the three film feeds and keep each film once, with its flags."""
    return (
        direct.unionByName(by_person).unionByName(by_genre)
        .groupBy("id")
        .agg(F.max("direct").alias("direct"), F.max("by_person").alias("by_person"),
             F.max("by_genre").alias("by_genre"))
    )


def change_page(changed: DataFrame, n: int = 100, after: tuple[str, str] | None = None) -> DataFrame:
    """Keyset page: the ``n`` oldest ``(modified, id)`` rows after ``after``.

    Columns: ``position, id, modified``.
    """
    rows = changed.select("id", "modified")
    if after is not None:
        last_modified, last_id = after
        lm = ts_literal(last_modified)
        rows = rows.where((F.col("modified") > lm)
                          | ((F.col("modified") == lm) & (F.col("id") > F.lit(last_id))))
    page = top_positions(rows, [F.col("modified"), F.col("id")], n, name="position")
    return page.select("position", "id", "modified")


def paged_changes(changed: DataFrame, page_size: int = 100) -> DataFrame:
    """Every changed row with its keyset page and position: ``page, position, id, modified``.

    Equivalent to draining pages of ``page_size`` until an empty page, but the
    order is computed once, in parallel, instead of one job per page.
    """
    ranked = ordered_positions(changed.select("id", "modified"), ["modified", "id"], name="rank")
    return ranked.select(
        (F.floor((F.col("rank") - 1) / page_size) + 1).cast("int").alias("page"),
        (((F.col("rank") - 1) % page_size) + 1).cast("int").alias("position"),
        "id", "modified")


def late_changes(feed: DataFrame, block_size: int = 1 << 20) -> DataFrame:
    """Feed rows a ``modified``-cursor reader would skip: ``change_seq, id, modified, reason``.

    Taken once per ``change_seq`` in ``change_seq`` order, a row is missed when
    its ``modified`` is null or not above the largest ``modified`` of every
    earlier row. The running maximum is computed per block of ``block_size``
    sequence numbers, and the maxima of earlier blocks come from a per-block
    table, so no task ever sees the whole feed.
    """
    rows = feed.select("change_seq", "id", "modified").dropDuplicates(["change_seq"]) \
        .withColumn("_block", F.floor(F.col("change_seq") / F.lit(block_size)))
    block_max = rows.groupBy("_block").agg(F.max("modified").alias("_bmax"))
    earlier_blocks = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    block_prefix = block_max.select("_block", F.max("_bmax").over(earlier_blocks).alias("_prefix"))
    within = Window.partitionBy("_block").orderBy("change_seq").rowsBetween(
        Window.unboundedPreceding, -1)
    with_max = rows.withColumn("_inner", F.max("modified").over(within)).join(
        block_prefix, "_block", "left")
    seen = F.greatest(F.col("_inner"), F.col("_prefix"))
    reason = (F.when(F.col("modified").isNull(), F.lit("no_modified"))
              .when(seen.isNotNull() & (F.col("modified") <= seen), F.lit("late")))
    return with_max.select("change_seq", "id", "modified", reason.alias("reason")).where(
        F.col("reason").isNotNull())


def unsynced_rows(film_work: DataFrame, person: DataFrame, genre: DataFrame) -> DataFrame:
    """Catalogue rows without ``modified``, which no sync ever documents: ``entity, id``."""
    parts = [t.where(F.col("modified").isNull()).select(F.lit(name).alias("entity"), "id")
             for name, t in (("film_work", film_work), ("person", person), ("genre", genre))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
