"""Documents of an earlier instant, purged films and people of changed films, against plain Python."""

from __future__ import annotations

import tempfile
from reelindex.plans import jobs
from reelindex.plans.catalogue import open_catalog

from .compare import canonical, spark_rows
from .conftest import data_dir


def documents_at(catalog, instant) -> dict:
    """The expected documents, one film at a time."""
    def rows(table):
        return [r.asDict(recursive=True) for r in catalog.table(table).collect()]

    def covering(table, **only):
        found = {}
        for r in rows(table):
            if r["valid_from"] <= instant < r["valid_to"] and all(r[k] == v for k, v in only.items()):
                key = (r["valid_from"], r["version_id"])
                if r["id"] not in found or key > found[r["id"]][0]:
                    found[r["id"]] = (key, r)
        return {i: r for i, (_, r) in found.items()}

    def names(table, column, entity):
        return {r["id"]: r[column] for r in rows(table)} | {
            i: r["name"] for i, r in covering("name_history", entity=entity).items() if i in known[table]}

    known = {t: {r["id"] for r in rows(t)} for t in ("person", "genre")}
    people, genres = names("person", "full_name", "person"), names("genre", "name", "genre")
    credits, links = {}, {}
    for r in rows("person_film_work"):
        credits.setdefault(r["film_work_id"], []).append((r["person_id"], r["role"]))
    for r in rows("genre_film_work"):
        links.setdefault(r["film_work_id"], []).append(r["genre_id"])
    films = {r["id"]: (r, credits.get(r["id"], []), links.get(r["id"], [])) for r in rows("film_work")
             if r["modified"] is not None and r["modified"] <= instant}
    for i, r in covering("film_work_history").items():
        films[i] = (r, [(c["person_id"], c["role"]) for c in r["credits"] or []], r["genre_ids"] or [])
    found = {}
    for i, (film, cast, own) in films.items():
        if film["modified"] is not None:
            def of(role):
                return [{"id": p, "name": people[p]} for p in sorted({p for p, r in cast if r == role and p in people})]
            found[i] = {"id": i, "imdb_rating": film["rating"], "title": film["title"], "description": film["description"],
                        "genre": [{"id": g, "name": genres[g]} for g in sorted({g for g in own if g in genres})],
                        "director": [p["name"] for p in of("director")], "actors": of("actor"), "writers": of("writer"),
                        "actors_names": [p["name"] for p in of("actor")], "writers_names": [p["name"] for p in of("writer")]}
    return found


def sorted_names(doc: dict) -> dict:
    """Names are a set in no fixed order; those of deleted people's namesakes may tie."""
    return {k: sorted(v, key=str) if isinstance(v, list) else v for k, v in canonical(doc).items()}


def test_version_history_follows_the_feed(spark):
    catalog = open_catalog(spark, data_dir("sf0.001"))
    versions = {r["id"]: [(r["title"], r["description"], r["rating"], r["modified"], None)] for r in catalog.film_work().collect()}
    edits = {r["change_seq"]: r for r in catalog.table("film_work_changes").collect()}
    for _, r in sorted(edits.items()):
        own = versions.setdefault(r["id"], []) if r["modified"] is not None else None
        if own is not None and (not own or own[-1][3] is None or own[-1][3] <= r["modified"]):
            own.append((r["title"], r["description"], r["rating"], r["modified"], r["arrived_at"]))
    expected = {(i, n + 1, *v, own[n + 1][4] if n + 1 < len(own) else None) for i, own in versions.items() for n, v in enumerate(own)}
    found = jobs.film_version_history(spark, catalog.root)
    assert {tuple(r) for r in found.collect()} == expected and max(r[1] for r in expected) > 1
    now = found.where("valid_to is null").select("id", "title", "description", "rating", "modified")
    assert spark_rows(now) == spark_rows(jobs.upsert_film_changes(spark, catalog.root))
