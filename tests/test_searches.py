"""The search, analysis and replay jobs over the smallest test tables, against plain Python."""

from __future__ import annotations

import math
import re as plain_re
from collections import Counter, defaultdict

import pytest
import regex
from pyspark.sql import functions as F

from reelindex.functions.columns import as_uuid
from reelindex.functions.text import (ENGLISH_STOP_WORDS, RUSSIAN_STOP_WORDS, TOKEN_PATTERN, analysed, edit_budget,
                                      osa_distance)
from reelindex.operators.analysis import FLAT_TEXT_FIELDS, FUZZY_FIELDS, MOVIE_TEXT_FIELDS
from reelindex.plans import jobs, search_jobs
from reelindex.plans.catalogue import MovieIndex, open_catalog

from .conftest import data_dir


def tokens(text) -> list[str]:
    return [t.lower() for t in regex.findall(TOKEN_PATTERN, text or "")]


def terms(text) -> list[str]:
    return [a for t in tokens(text) if (a := analysed(t)) is not None]


class Model:
    """Documents and field terms as plain dictionaries, searched one by one."""

    def __init__(self, docs: dict[str, dict[str, list]]):
        self.values = docs
        self.fields = {(i, f): [t for v in own for t in terms(v)] for i, d in docs.items() for f, own in d.items()}
        self.lengths = {(i, f): len(self.fields[i, f]) for i, d in docs.items() for f, own in d.items() if any(own)}
        self.held = defaultdict(Counter)
        for (i, f), own in self.fields.items():
            for t, n in Counter(own).items():
                self.held[f, t][i] = n

    def expansions(self, term: str, fields) -> list[tuple[str, str, int]]:
        found = []
        for f in fields:
            near = sorted((e, t) for g, t in self.held if g == f and abs(len(t) - len(term)) <= 2
                          and (e := osa_distance(term, t)) <= edit_budget(len(term)))
            found += [(f, t, e) for e, t in near[:50]]
        return found

    def scores(self, text: str, fields, fuzzy: bool = True) -> dict[str, float]:
        parts = defaultdict(float)
        for q in terms(text):
            for f, t, e in self.expansions(q, fields) if fuzzy else [(f, q, 0) for f in fields]:
                own = [n for (_, g), n in self.lengths.items() if g == f]
                mean, holding = sum(own) / len(own), self.held[f, t]
                idf = math.log(1 + (len(own) - len(holding) + 0.5) / (len(holding) + 0.5))
                for i, tf in holding.items():
                    parts[i, f] += (1 - e / min(len(q), len(t))) * idf * tf * 2.2 / (
                        tf + 1.2 * (0.25 + 0.75 * self.lengths[i, f] / mean))
        best: dict[str, float] = {}
        for (i, _), s in parts.items():
            best[i] = max(s, best.get(i, s))
        return best


def page(scores: dict, size: int = 10) -> list[tuple]:
    best = sorted(scores.items(), key=lambda s: (-round(s[1], 4), s[0]))[:size]
    return [(rank, i, round(s, 6)) for rank, (i, s) in enumerate(best, 1)]


def pages(df, *keys) -> list[tuple]:
    return sorted((*[r[k] for k in keys], r["rank"], r[-2], round(r["score"], 6)) for r in df.collect())


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def rows(spark, root):
    return [r.asDict(recursive=True) for r in MovieIndex(open_catalog(spark, root)).docs().collect()]


@pytest.fixture(scope="module")
def films(rows):
    def values(doc, field):
        outer, _, inner = field.partition(".")
        own = doc[outer] if isinstance(doc[outer], list) else [doc[outer]]
        return [v for e in own if (v := e[inner] if inner else e) is not None]
    return Model({d["id"]: {f: v for f in MOVIE_TEXT_FIELDS if (v := values(d, f))} for d in rows})


@pytest.fixture(scope="module")
def people(spark, root):
    return Model({r["id"]: {"full_name": [r["full_name"]]} for r in open_catalog(spark, root).person().where(
        "modified is not null and full_name is not null").collect()})


def all_fields(films, rows, text: str) -> dict[str, int]:
    asked, found = set(terms(text)), {}
    number = float(text) if plain_re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", text) else None
    for d in rows:
        n = len(asked & {t for f in FLAT_TEXT_FIELDS for t in films.fields.get((d["id"], f), [])})
        if n or text in (d["id"], d["title"]) or number is not None and d["imdb_rating"] == number:
            found[d["id"]] = n
    return found


def test_analysis_jobs(spark, root, films):
    lengths = {(r["id"], r["field"]): (r["length"], r["elements"]) for r in jobs.field_lengths(spark, root).collect()}
    assert lengths == {k: (n, len(films.values[k[0]][k[1]])) for k, n in films.lengths.items()}
    frequency = {(r["field"], r["term"]): (r["df"], r["cf"]) for r in jobs.term_document_frequency(spark, root).collect()}
    assert frequency == {k: (len(own), sum(own.values())) for k, own in films.held.items() if own}
    stops = {*ENGLISH_STOP_WORDS, *RUSSIAN_STOP_WORDS}
    kept = {(r["id"], r["field"], r["element"], r["position"], r["token"]) for r in jobs.remove_stopwords(spark, root).collect()}
    titles = {(i, "title", 0, p, t) for i, d in films.values.items() for p, t in enumerate(tokens(d.get("title", [""])[0]))}
    assert {k for k in kept if k[1] == "title"} == {k for k in titles if k[4] not in stops}
    vocabulary = Counter(f for f, t in films.held if films.held[f, t])
    small = {f: n for f, n in vocabulary.items() if n < 1000}
    found = {r["field"]: r["distinct_terms"] for r in jobs.approx_vocabulary_size(spark, root).collect()}
    assert found.keys() == vocabulary.keys() and all(found[f] == n for f, n in small.items())
    assert all(abs(found[f] - n) <= 0.05 * n for f, n in vocabulary.items())


def test_names_and_lookups(spark, root, rows, people):
    names = {(r["id"], r["term"]): r["tf"] for r in jobs.name_index_terms(spark, root).where("index_name = 'person'").collect()}
    assert names == {(i, t): n for (_, t), own in people.held.items() for i, n in own.items()}
    text = next(v["full_name"][0] for v in people.values.values() if len(terms(v["full_name"][0])) > 1)
    found = pages(search_jobs.person_name_search(spark, root, text))
    assert found == page(people.scores(text, ["full_name"])) and found
    one = rows[3]["id"]
    assert [r["id"] for r in search_jobs.term_lookup_by_id(spark, root, one).collect()] == [one]
    assert search_jobs.term_lookup_by_id(spark, root, one.upper() + " ").count() == 0


def test_all_fields_search(spark, root, films, rows):
    title = next(d["title"] for d in rows if len(terms(d["title"])) > 1)
    for text in (title, title.upper(), rows[0]["id"], str(rows[1]["imdb_rating"] or 5.0), "N//A"):
        found = {r["id"]: r["matched_terms"] for r in search_jobs.search_all_fields(spark, root, text).collect()}
        assert found == all_fields(films, rows, text), text


def test_completions(spark, root, rows):
    films, best = defaultdict(set), defaultdict(list)
    for d in rows:
        for name in [d["title"], *d["director"], *d["actors_names"], *d["writers_names"]]:
            if name and name.split():
                films[" ".join(name.lower().split())].add(d["id"])
    for name, own in films.items():
        for n in range(1, len(name) + 1):
            best[name[:n]].append((-len(own), name))
    expected = {(p, rank, name, -n) for p, own in best.items() for rank, (n, name) in enumerate(sorted(own)[:10], 1)}
    found = [tuple(r) for r in search_jobs.name_completions(spark, root).collect()]
    assert set(found) == expected and len(found) == len(expected)


def test_replayed_log(spark, root, films, people, rows):
    log = open_catalog(spark, root).table("search_log").collect()
    scores = {t: films.scores(t, FUZZY_FIELDS) for t in {r["query_text"] for r in log if r["kind"] == "fuzzy"} if t is not None}
    expected = sorted((r["query_id"], *hit) for r in log if r["kind"] == "fuzzy" and r["query_text"] is not None
                      for hit in page(scores[r["query_text"]], 10 if r["size"] is None else r["size"]))
    assert pages(search_jobs.search_log_fuzzy_top10(spark, root), "query_id") == expected and expected

    genres = {d["id"]: {g["name"] for g in d["genre"] if g["name"] is not None} for d in rows}
    facets = {(r["query_id"], r["name"]): r["count"] for r in search_jobs.facet_of_search_hits(spark, root).collect()}
    assert facets == {(r["query_id"], g): n for r in log if r["kind"] == "fuzzy" and r["query_text"] is not None
                      for g, n in Counter(g for i in scores[r["query_text"]] for g in genres[i]).items()}

    def hits(kind: str, text) -> int:
        if kind in ("match_all", "genre_facet"):
            return len(rows)
        if text is None:
            return 0
        asked = set(terms(text))
        return {"fuzzy": lambda: len(scores[text]), "all_fields": lambda: len(all_fields(films, rows, text)),
                "id_lookup": lambda: sum(d["id"] == text for d in rows),
                "person_name": lambda: len(people.scores(text, ["full_name"])),
                "nested_actor": lambda: sum(any(asked & set(terms(v)) for v in d.get("actors.name", []))
                                            for d in films.values.values())}[kind]()

    expected_hits = {r["query_id"]: hits(r["kind"], r["query_text"]) for r in log}
    assert {r["query_id"]: r["hits"] for r in search_jobs.search_log_hit_counts(spark, root).collect()} == expected_hits
    nothing = Counter((r["kind"], r["query_text"]) for r in log if not expected_hits[r["query_id"]] and r["query_text"] is not None)
    assert {(r["kind"], r["query_text"]): r["queries"] for r in search_jobs.zero_result_queries(spark, root).collect()} == nothing


def test_corpus_searches(spark, root):
    docs = Model({r["doc_id"]: {"text": [r["text"]]} for r in open_catalog(spark, root).table("documents").where(
        "text is not null").collect()})
    text = "orantion nicht"
    ranked = pages(search_jobs.documents_ranked_search(spark, root, text))
    assert ranked == page(docs.scores(text, ["text"], fuzzy=False))
    fuzzy = {r["doc_id"]: r["best_edits"] for r in search_jobs.documents_fuzzy_search(spark, root, text).collect()}
    best = {}
    for q in terms(text):
        for f, t, e in docs.expansions(q, ["text"]):
            for i in docs.held[f, t]:
                best[i] = min(e, best.get(i, e))
    assert fuzzy == best and fuzzy
    table = {(r["doc_id"], r["term"]): r["tf"] for r in jobs.documents_term_table(spark, root).collect()}
    assert table == {(i, t): n for (_, t), own in docs.held.items() for i, n in own.items()}


def test_transform_and_strict_keys(spark, root, rows):
    changed = jobs.apply_user_transform(spark, root, lambda df: df.withColumn("title", F.upper("title")))
    assert {r["id"]: r["title"] for r in changed.collect()} == {d["id"]: d["title"] and d["title"].upper() for d in rows}
    assert jobs.apply_user_transform(spark, root).count() == len(rows)
    key = "842C6948-4674-4d9a-8563-cb935c49332a"
    keys = spark.createDataFrame([(key,), (None,)], "key string")
    assert [r[0] for r in keys.select(as_uuid(F.col("key"))).collect()] == [key.lower(), None]
    with pytest.raises(Exception, match="malformed uuid"):
        spark.createDataFrame([("12-zz",)], "key string").select(as_uuid(F.col("key"))).collect()
