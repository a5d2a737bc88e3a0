"""Data-quality reports, distinct-count estimates and small shared layouts."""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from . import changes as C

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("index_name", T.StringType()),
    T.StructField("doc_id", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("reason", T.StringType()),
])

TERM_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("field", T.StringType()),
    T.StructField("element", T.IntegerType()),
    T.StructField("term", T.StringType()),
    T.StructField("tf", T.LongType()),
])


def keyed_schema(index: str) -> T.StructType:
    """A document layout prefixed with the ``doc_id`` it was sent under."""
    return T.StructType([T.StructField("doc_id", T.StringType())]
                        + schemas.DOCUMENT_SCHEMAS[index].fields)


def apply_transform(df: DataFrame, fn=None) -> DataFrame:
    """Apply an optional user function between extraction and load (X1).

    ``fn`` may map a DataFrame to a DataFrame, or - marked with
    ``fn.pandas = True`` - map an iterator of pandas batches to batches of the
    same layout, run with ``mapInPandas``. ``None`` is the identity.
    """
    if fn is None:
        return df
    if getattr(fn, "pandas", False):
        return df.mapInPandas(fn, df.schema)
    return df.transform(fn)


def dangling_credits(credits: DataFrame, people: DataFrame, films: DataFrame) -> DataFrame:
    """Credit rows whose person or film is missing: ``..., problem, rows``."""
    known_people = people.select(F.col("id").alias("person_id"), F.lit(True).alias("_p"))
    known_films = films.select(F.col("id").alias("film_work_id"), F.lit(True).alias("_f"))
    flagged = (credits.join(known_people, "person_id", "left")
               .join(known_films, "film_work_id", "left"))
    problem = (F.when(F.col("_p").isNull() & F.col("_f").isNull(), "both")
               .when(F.col("_p").isNull(), "unknown_person")
               .when(F.col("_f").isNull(), "unknown_film"))
    return (flagged.withColumn("problem", problem).where(F.col("problem").isNotNull())
            .groupBy("film_work_id", "person_id", "role", "problem")
            .agg(F.count(F.lit(1)).alias("rows")))


def duplicate_links(credits: DataFrame, links: DataFrame) -> DataFrame:
    """Link rows stored two or more times, per link table."""
    c = (credits.groupBy("film_work_id", "person_id", "role").agg(F.count(F.lit(1)).alias("copies"))
         .where(F.col("copies") >= 2)
         .select(F.lit("person_film_work").alias("link_table"), "film_work_id",
                 F.col("person_id").alias("ref_id"), "role", "copies"))
    g = (links.groupBy("film_work_id", "genre_id").agg(F.count(F.lit(1)).alias("copies"))
         .where(F.col("copies") >= 2)
         .select(F.lit("genre_film_work").alias("link_table"), "film_work_id",
                 F.col("genre_id").alias("ref_id"), F.lit(None).cast("string").alias("role"),
                 "copies"))
    return c.unionByName(g)


def person_refresh_gap(films: DataFrame, people: DataFrame, credits: DataFrame,
                       cursors: Mapping[str, str | None]) -> DataFrame:
    """Synced people credited in films changed after the film cursor: ``id, films``."""
    person_cursor = cursors.get("person_index_modified")
    if person_cursor is None:
        synced = people.where(F.lit(False))
    else:
        synced = people.where(F.col("modified").isNotNull()
                              & (F.col("modified") <= C.ts_literal(person_cursor)))
    changed_films = C.changed_since(films, cursors.get("movies_index_modified_filmwork"))
    pairs = C.films_of_people(changed_films, credits, synced)
    return pairs.groupBy(F.col("person_id").alias("id")).agg(F.count(F.lit(1)).alias("films"))


def distinct_estimate(df: DataFrame, group_cols: Sequence[str], value_col: str,
                      name: str, exact_below: int = 1000, rsd: float = 0.01) -> DataFrame:
    """Per group, an estimate of distinct ``value_col`` values.

    A HyperLogLog++ sketch (relative error ``rsd``) is merged map-side, so the
    shuffle carries one sketch per group and task. Groups whose estimate could
    be below ``exact_below`` are recounted exactly; they are small by
    definition, so the exact pass moves little data.
    """
    est = df.groupBy(*group_cols).agg(F.approx_count_distinct(value_col, rsd).alias("_est"))
    margin = int(exact_below * 1.25) + 10
    small = est.where(F.col("_est") <= margin).select(*group_cols)
    exact = (df.join(F.broadcast(small), list(group_cols), "left_semi")
             .select(*group_cols, value_col).distinct()
             .groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_exact")))
    return (est.join(exact, list(group_cols), "left")
            .select(*group_cols, F.coalesce(F.col("_exact"), F.col("_est")).cast("double").alias(name)))


def genre_reach(genres: DataFrame, links: DataFrame, films: DataFrame, credits: DataFrame,
                people: DataFrame) -> DataFrame:
    """Per genre, an estimate of distinct people credited in its films.

    Films must carry a change timestamp, people must exist; any role counts.
    """
    good_films = films.where(F.col("modified").isNotNull()).select(F.col("id").alias("film_work_id"))
    known = people.select(F.col("id").alias("person_id"))
    film_people = (credits.select("film_work_id", "person_id")
                   .join(known, "person_id", "left_semi")
                   .join(good_films, "film_work_id", "left_semi"))
    genre_films = links.select("film_work_id", "genre_id").join(
        genres.select(F.col("id").alias("genre_id")), "genre_id", "left_semi").distinct()
    pairs = film_people.join(genre_films, "film_work_id")
    reach = distinct_estimate(pairs, ["genre_id"], "person_id", "people")
    return (reach.join(genres.select(F.col("id").alias("genre_id"), "name"), "genre_id")
            .where(F.col("people") > 0)
            .select("genre_id", "name", "people"))
