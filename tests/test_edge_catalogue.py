"""Documents, delta and searches over the hand-made edge-case catalogue."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelindex.operators import changes as C
from reelindex.operators.conform import StrictSchemaError, conform_frame
from reelindex import schemas
from reelindex.plans import jobs, search_jobs
from reelindex.plans.catalogue import open_catalog

from .edge_catalog import cursors, write_catalog


@pytest.fixture(scope="module")
def edge(spark):
    return write_catalog(spark)


@pytest.fixture(scope="module")
def edge_at_june_2(spark):
    return write_catalog(spark, state=cursors(dt.datetime(2021, 6, 2)))


def by_id(df):
    return {r["id"]: r for r in df.collect()}


def test_movies_documents(spark, edge):
    docs = by_id(jobs.movies_full_load(spark, edge))
    assert sorted(docs) == ["f1", "f2", "f3"]
    f1, f2, f3 = docs["f1"], docs["f2"], docs["f3"]
    assert [g["id"] for g in f1["genre"]] == ["g1", "g2"]
    assert f1["director"] == ["Greg Camp"]
    assert f1["actors_names"] == ["Greg Camp", "Ann Lee", "Ann Lee"]
    assert [a["id"] for a in f1["actors"]] == ["p1", "p2", "p3"]
    assert f1["writers_names"] == [] and f1["writers"] == []
    assert [g["id"] for g in f2["genre"]] == ["g1"]
    assert f2["writers_names"] == ["Иван Петров"] and f2["director"] == []
    assert f3["genre"] == [] and f3["actors"] == [] and f3["director"] == []
    assert f1["imdb_rating"] == 8.6


def test_person_documents(spark, edge):
    docs = by_id(jobs.person_full_load(spark, edge))
    films = {k: [(f["id"], list(f["role"])) for f in v["films"]] for k, v in docs.items()}
    assert films == {
        "p1": [("f1", ["actor", "actor", "director"])],
        "p2": [("f1", ["actor"]), ("f2", ["producer"])],
        "p3": [("f1", ["actor"]), ("f9", ["actor"])],
        "p4": [("f2", ["writer"])],
        "p5": [],
    }


def test_incremental_delta_and_cursors(spark, edge_at_june_2):
    delta = {r["id"]: (r["direct"], r["by_person"], r["by_genre"])
             for r in jobs.movie_delta_ids(spark, edge_at_june_2).collect()}
    assert delta == {"f3": (True, False, False), "f2": (False, True, False), "f1": (False, False, True)}
    marks = {r["key"]: r["watermark"] for r in jobs.next_watermarks(spark, edge_at_june_2).collect()}
    assert marks["movies_index_modified_filmwork"] == dt.datetime(2021, 6, 3)
    assert marks["movies_index_modified_person"] == dt.datetime(2021, 6, 10)
    assert marks["movies_index_modified_genre"] == dt.datetime(2021, 6, 10)


def test_ties_are_all_refreshed(spark):
    """101 people sharing one timestamp, each with a film: every film is rebuilt."""
    from reelindex.sources.catalog import Catalog
    same = dt.datetime(2021, 7, 1)
    people = spark.createDataFrame([(f"q{i:03d}", f"Person {i}", same) for i in range(101)], schemas.PERSON)
    films = spark.createDataFrame([(f"m{i:03d}", f"Film {i}", None, None, dt.datetime(2021, 1, 1))
                                   for i in range(101)], schemas.FILM_WORK)
    credits = spark.createDataFrame([(f"m{i:03d}", f"q{i:03d}", "actor") for i in range(101)],
                                    schemas.PERSON_FILM_WORK)
    links = spark.createDataFrame([], schemas.GENRE_FILM_WORK)
    genres = spark.createDataFrame([], schemas.GENRE)
    bounds = C.Bounds(film="2021-02-01 00:00:00.000000", person="2021-06-01 00:00:00.000000", genre=None)
    delta = C.movie_delta(films, credits, people, links, genres, bounds)
    assert delta.count() == 101
    pages = C.paged_changes(C.changed_since(people, "2021-06-01 00:00:00.000000"))
    assert pages.count() == 101 and pages.where("page = 2").count() == 1


def test_fuzzy_search_finds_camp_and_lamp(spark, edge):
    hits = {r["id"]: r["best_edits"] for r in search_jobs.fuzzy_multi_match(spark, edge, "camp").collect()}
    assert hits == {"f1": 0, "f3": 1}
    ranked = search_jobs.rank_bm25_top10(spark, edge, "camp").collect()
    assert [r["id"] for r in ranked] == ["f1", "f3"]


def test_nested_match_needs_one_element(spark, edge):
    one = search_jobs.nested_actor_match(spark, edge, ["Greg Lee"]).collect()
    assert [(r["id"], r["elements"]) for r in one] == [("f1", 3)]
    assert search_jobs.nested_actor_match(spark, edge, ["Greg", "Lee"]).count() == 0


def test_genre_facet(spark, edge):
    rows = [(r["name"], r["count"]) for r in search_jobs.genre_facet(spark, edge).orderBy("rank").collect()]
    assert rows == [("Sci-Fi", 2), ("Drama", 1)]


def test_strict_schema_refuses_undeclared_fields(spark, edge):
    c = open_catalog(spark, edge)
    docs = jobs.MovieIndex(c).docs()
    with pytest.raises(StrictSchemaError):
        conform_frame(docs.withColumn("modified", F.current_timestamp()), schemas.MOVIES)
    nested = docs.withColumn("actors", F.transform("actors", lambda a: a.withField("role", F.lit("actor"))))
    with pytest.raises(StrictSchemaError):
        conform_frame(nested, schemas.MOVIES)
    missing = conform_frame(docs.drop("writers"), schemas.MOVIES)
    assert missing.where(F.size("writers") != 0).count() == 0
