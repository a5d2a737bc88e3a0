"""Plan shape: cursor filters reach the scans; document builds stay in the JVM
and never form a Cartesian product."""

from __future__ import annotations

import contextlib
import io

from reelindex.plans import jobs

from .conftest import data_dir

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "ArrowEvalPython", "BatchEvalPython")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_delta_pushes_cursor_filters_into_scans(spark):
    text = plan_text(jobs.movie_delta_ids(spark, data_dir("sf0.01")))
    assert "GreaterThan(modified," in text and "LessThanOrEqual(modified," in text
    assert not any(word in text for word in FORBIDDEN)


def test_document_builds_have_no_python_or_cartesian_steps(spark):
    for job in (jobs.film_credit_objects, jobs.film_genre_objects, jobs.person_film_roles):
        text = plan_text(job(spark, data_dir("sf0.01")))
        assert not any(word in text for word in FORBIDDEN), job.__name__
    from reelindex.plans.catalogue import MovieIndex, open_catalog
    docs = MovieIndex(open_catalog(spark, data_dir("sf0.01"))).docs()
    text = plan_text(docs)
    assert "IsNotNull(modified)" in text
    assert not any(word in text for word in FORBIDDEN)
