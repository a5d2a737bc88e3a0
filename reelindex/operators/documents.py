"""Document builders for the three targets: movies, person and genre.

``movie_documents`` folds credits and genres onto films and splits credits by
role; ``person_documents`` builds each person's filmography; ``genre_documents``
projects genres. Builders take the rows to document (all of them for a full
load, a delta for an incremental sync) plus the full link and entity tables for
content, and restrict the link tables to those rows before aggregating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions.columns import empty_if_null, names_by_role, refs_by_role
from . import nesting


SHOWN_ROLES = ("director", "actor", "writer")  # credits of other roles are in no movies document


def with_timestamp(df: DataFrame) -> DataFrame:
    """Rows that carry a change timestamp; only those ever become documents."""
    return df.where(F.col("modified").isNotNull())


def project_film(films: DataFrame) -> DataFrame:
    """``id, title, description`` as stored and ``rating`` renamed ``imdb_rating``."""
    return films.select("id", F.col("rating").alias("imdb_rating"), "title", "description")


def drop_cursor(df: DataFrame) -> DataFrame:
    """Remove ``modified``, which no target declares."""
    return df.drop("modified")


def movie_documents(films: DataFrame, credits: DataFrame, people: DataFrame,
                    links: DataFrame, genres: DataFrame, restrict: bool = False) -> DataFrame:
    """One ``movies`` document per row of ``films``, in the declared layout.

    ``restrict`` semi-joins the link tables to the given films first; use it
    when ``films`` is a small delta of a large catalogue.
    """
    film_ids = films.select(F.col("id").alias("film_work_id"))
    credits = credits.where(F.col("role").isin(*SHOWN_ROLES))
    if restrict:
        credits = credits.join(film_ids, "film_work_id", "left_semi")
        links = links.join(film_ids, "film_work_id", "left_semi")
    per_film_credits = nesting.collect_film_people(nesting.join_film_people(credits, people))
    per_film_genres = nesting.collect_film_genres(nesting.join_film_genres(links, genres))
    joined = (
        project_film(films)
        .join(per_film_credits.withColumnRenamed("film_work_id", "id"), "id", "left")
        .join(per_film_genres.withColumnRenamed("film_work_id", "id"), "id", "left")
        .withColumn("credits", empty_if_null(F.col("credits"), nesting.CREDIT))
    )
    return joined.select(
        "id",
        "imdb_rating",
        empty_if_null(F.col("genres"), schemas.REF).alias("genre"),
        "title",
        "description",
        names_by_role(F.col("credits"), "director").alias("director"),
        names_by_role(F.col("credits"), "actor").alias("actors_names"),
        names_by_role(F.col("credits"), "writer").alias("writers_names"),
        refs_by_role(F.col("credits"), "actor").alias("actors"),
        refs_by_role(F.col("credits"), "writer").alias("writers"),
    )


def person_documents(people: DataFrame, credits: DataFrame, restrict: bool = False) -> DataFrame:
    """One ``person`` document per row of ``people``, with the full filmography."""
    if restrict:
        credits = credits.join(people.select(F.col("id").alias("person_id")),
                               "person_id", "left_semi")
    filmography = nesting.collect_filmography(nesting.collect_roles(credits))
    return nesting.join_person_roles(filmography, people.select("id", "full_name")).select(
        "id", "full_name", "films")


def genre_documents(genres: DataFrame) -> DataFrame:
    """One ``genre`` document per row of ``genres``: id and name as stored."""
    return genres.select("id", "name")


def movies_full(films: DataFrame, credits: DataFrame, people: DataFrame,
                links: DataFrame, genres: DataFrame) -> DataFrame:
    """Documents of every film that carries a change timestamp."""
    return movie_documents(with_timestamp(films), credits, people, links, genres)


def people_full(people: DataFrame, credits: DataFrame) -> DataFrame:
    return person_documents(with_timestamp(people), credits)


def genres_full(genres: DataFrame) -> DataFrame:
    return genre_documents(with_timestamp(genres))
