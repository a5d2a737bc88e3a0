"""Folding the many-to-many link tables into per-film and per-person arrays.

Each branch is aggregated on its own key before anything is joined back to the
entity table, so a film's credits are never multiplied by its genres. Arrays
are sorted by id (then role) so documents are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..functions.columns import empty_if_null, packed_id, unpacked_id

CREDIT = T.StructType([
    T.StructField("role", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
])


def join_film_people(credits: DataFrame, people: DataFrame) -> DataFrame:
    """Credits with the credited person's name; credits naming unknown people drop.

    Rows: ``film_work_id, role, person, name``, where ``person`` is the packed
    id: credits are shuffled by person here and by film afterwards, and ids are
    most of their bytes. Repeated credit rows are removed by the per-film set
    aggregation that follows, map-side. A person credited in most films is a hot
    join key; adaptive skew-join splitting spreads it over several tasks.
    """
    names = people.where("id is not null").select(
        packed_id(F.col("id")).alias("person"), F.col("full_name").alias("name"))
    packed = credits.where("person_id is not null").select(
        packed_id(F.col("film_work_id")).alias("film"), "role", packed_id(F.col("person_id")).alias("person"))
    return packed.join(names, "person", "inner").select(
        unpacked_id(F.col("film")).alias("film_work_id"), "role", "person", "name")


def collect_film_people(joined: DataFrame) -> DataFrame:
    """Per film, the distinct ``{role, id, name}`` objects sorted by id, then role.

    Columns: ``film_work_id, credits``.
    """
    distinct = joined.groupBy("film_work_id").agg(F.collect_set(F.struct("person", "role", "name")).alias("found"))
    by_id = F.sort_array(F.transform("found", lambda c: F.struct(
        unpacked_id(c["person"]).alias("id"), c["role"].alias("role"), c["name"].alias("name"))))
    return distinct.select("film_work_id", F.transform(by_id, lambda c: F.struct(
        c["role"].alias("role"), c["id"].alias("id"), c["name"].alias("name"))).alias("credits"))


def join_film_genres(links: DataFrame, genres: DataFrame) -> DataFrame:
    """Genre links with the genre name; links to unknown genres drop.
    """
    names = genres.select(F.col("id").alias("genre_id"), "name")
    return links.select("film_work_id", "genre_id").join(names, "genre_id", "inner")


def collect_film_genres(joined: DataFrame) -> DataFrame:
    """Per film, the distinct ``{id, name}`` genre objects sorted by id."""
    return joined.groupBy("film_work_id").agg(
        F.sort_array(F.collect_set(F.struct(
            F.col("genre_id").alias("id"), F.col("name").alias("name")))).alias("genres"))


def film_credit_objects(films: DataFrame, credits: DataFrame, people: DataFrame) -> DataFrame:
    """One row per film: ``id, credits`` (empty list when the film has none)."""
    per_film = collect_film_people(join_film_people(credits, people))
    return (
        films.select("id")
        .join(per_film.withColumnRenamed("film_work_id", "id"), "id", "left")
        .select("id", empty_if_null(F.col("credits"), CREDIT).alias("credits"))
    )


def film_genre_objects(films: DataFrame, links: DataFrame, genres: DataFrame) -> DataFrame:
    """One row per film: ``id, genres`` (empty list when the film has none)."""
    per_film = collect_film_genres(join_film_genres(links, genres))
    return (
        films.select("id")
        .join(per_film.withColumnRenamed("film_work_id", "id"), "id", "left")
        .select("id", empty_if_null(F.col("genres"), schemas.REF).alias("genres"))
    )


def collect_roles(credits: DataFrame) -> DataFrame:
    """Per (person, film), every role of its credit rows, repeats and nulls kept.

    Roles are sorted ascending with nulls first. Columns:
    ``person_id, film_work_id, roles``.
    """
    return credits.groupBy("person_id", "film_work_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct(F.col("role")))),
                    lambda r: r["role"]).alias("roles"))


def collect_filmography(roles: DataFrame) -> DataFrame:
    """Per person, the ``{id, role[]}`` list of their films sorted by film id."""
    return roles.groupBy("person_id").agg(
        F.sort_array(F.collect_list(F.struct(
            F.col("film_work_id").alias("id"), F.col("roles").alias("role")))).alias("films"))


def join_person_roles(filmography: DataFrame, people: DataFrame) -> DataFrame:
    """Every person row with its filmography; people without films get ``[]``."""
    return (
        people.join(filmography.withColumnRenamed("person_id", "id"), "id", "left")
        .select("id", "full_name",
                empty_if_null(F.col("films"), schemas.FILMOGRAPHY_ENTRY).alias("films"),
                *[c for c in people.columns if c not in ("id", "full_name")])
    )
