"""The catalogue as it stood at an earlier instant, from today's tables and their past versions.

A history row covers an instant from its ``valid_from`` (included) to its
``valid_to`` (excluded). Of several that cover it for one id, the one that
began last counts, then the one with the greatest ``version_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.catalog import Catalog
from . import documents as D
from .changes import ts_literal


def versions_at(history: DataFrame, instant: str) -> DataFrame:
    """The history row of each id that covers ``instant`` (text, UTC)."""
    at = ts_literal(instant)
    return (history.where((F.col("valid_from") <= at) & (F.col("valid_to") > at)).groupBy("id")
            .agg(F.max_by(F.struct(*[c for c in history.columns if c != "id"]),
                          F.struct("valid_from", "version_id")).alias("v"))
            .select("id", "v.*"))


def names_at(rows: DataFrame, history: DataFrame, name: str, instant: str) -> DataFrame:
    """``id`` and ``name`` of ``rows`` as they were: a former name, null included, replaces today's."""
    former = versions_at(history, instant).select("id", F.col("name").alias("_former"), F.lit(True).alias("_was"))
    return rows.join(former, "id", "left").select(
        "id", F.when(F.col("_was"), F.col("_former")).otherwise(F.col(name)).alias(name))


def movies_at(catalog: Catalog, instant: str | None) -> DataFrame:
    """The movies documents as of ``instant``; today's without one.

    A film that has a covering version is built from it, with the links the
    version holds; any other film from today's rows, if it had changed last by
    then. Films deleted since appear, films added later do not.
    """
    credits, links = catalog.person_film_work(), catalog.genre_film_work()
    if instant is None:
        return D.movies_full(catalog.film_work(), credits, catalog.person(), links, catalog.genre())
    past = versions_at(catalog.table("film_work_history"), instant).checkpoint()
    today = catalog.film_work().where(F.col("modified") <= ts_literal(instant)).join(past, "id", "left_anti")
    own = today.select(F.col("id").alias("film_work_id"))
    films = today.unionByName(past.select(*today.columns))
    credits = credits.join(own, "film_work_id", "left_semi").unionByName(
        past.select(F.col("id").alias("film_work_id"), F.explode("credits").alias("c")).select(
            "film_work_id", "c.person_id", "c.role"))
    links = links.join(own, "film_work_id", "left_semi").unionByName(
        past.select(F.col("id").alias("film_work_id"), F.explode("genre_ids").alias("genre_id")))
    names = catalog.table("name_history")
    return D.movies_full(films, credits, names_at(catalog.person(), names.where("entity = 'person'"), "full_name", instant),
                         links, names_at(catalog.genre(), names.where("entity = 'genre'"), "name", instant))
