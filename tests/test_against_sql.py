"""Each relational job equals its DuckDB SQL over the same tables."""

from __future__ import annotations

import pytest

from reelindex.plans import jobs, search_jobs
from reelindex.sql import oracle

from .compare import diff, duck_rows, spark_rows
from .conftest import data_dir, duck

JOBS = {
    "movies_full_load": jobs.movies_full_load,
    "person_full_load": jobs.person_full_load,
    "genre_full_load": jobs.genre_full_load,
    "film_credit_objects": jobs.film_credit_objects,
    "film_genre_objects": jobs.film_genre_objects,
    "person_film_roles": jobs.person_film_roles,
    "movie_delta_ids": jobs.movie_delta_ids,
    "films_of_changed_people": jobs.films_of_changed_people,
    "films_of_changed_genres": jobs.films_of_changed_genres,
    "changed_since_cursor": jobs.changed_since_cursor,
    "change_page": jobs.change_page,
    "change_pages_drain": jobs.change_pages_drain,
    "next_watermarks": jobs.next_watermarks,
    "person_refresh_gap": jobs.person_refresh_gap,
    "dangling_credits_report": jobs.dangling_credits_report,
    "duplicate_links_report": jobs.duplicate_links_report,
    "unsynced_rows_report": jobs.unsynced_rows_report,
    "late_changes_missed_by_cursor": jobs.late_changes_missed_by_cursor,
    "upsert_film_changes": jobs.upsert_film_changes,
    "genre_incremental_sync": jobs.genre_incremental_sync,
    "match_all_page": search_jobs.match_all_page,
    "genre_facet": search_jobs.genre_facet,
    "titles_in_raw_order": search_jobs.titles_in_raw_order,
    "genre_name_lookup": search_jobs.genre_name_lookup,
    "lookup_key_normalize": search_jobs.lookup_key_normalize,
    "approx_genre_reach": search_jobs.__dict__.get("approx_genre_reach", jobs.approx_genre_reach),
}


def test_every_sql_has_a_job():
    assert set(oracle()) <= set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(oracle()))
def test_job_matches_sql(spark, name, folder):
    path = data_dir(folder)
    result = JOBS[name](spark, path)
    con = duck(path)
    expected = duck_rows(con, oracle()[name], result.columns)
    actual = spark_rows(result)
    assert actual == expected, diff(actual, expected)
