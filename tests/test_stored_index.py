"""The stored search index and its refresh against plain Python over the test tables."""

from __future__ import annotations

import math
import re
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reelindex.functions.text import edit_budget, osa_distance
from reelindex.operators import analysis as A
from reelindex.operators.reports import TERM_SCHEMA
from reelindex.plans import search_jobs
from reelindex.plans.catalogue import MovieIndex, open_catalog

from .compare import diff
from .conftest import data_dir


@pytest.fixture(scope="module")
def small(spark):
    """The films of the smallest test tables, their analysed terms and field lengths."""
    index = MovieIndex(open_catalog(spark, data_dir("sf0.001")))
    index._docs = index.docs().checkpoint()
    return index


def pages(docs, terms, lengths, asked, query_terms) -> set:
    """Every search of ``asked``, scored document by document."""
    tf, dl, held = Counter(), {}, defaultdict(set)
    for r in terms:
        if r["field"] in A.FLAT_TEXT_FIELDS:
            tf[r["id"], r["field"], r["term"]] += r["tf"]
            held[r["field"], r["term"]].add(r["id"])
    for r in lengths:
        if r["field"] in A.FLAT_TEXT_FIELDS:
            dl[r["id"], r["field"]] = r["length"]
    count = Counter(f for _, f in dl)
    mean = {f: sum(v for (_, g), v in dl.items() if g == f) / n for f, n in count.items()}
    found = set()
    for query, text, size in asked:
        scores = {}
        for d in docs:
            number = re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", text)
            if text in (d["id"], d["title"]) or number and d["imdb_rating"] == float(text):
                scores[d["id"]] = 0.0
            for f in A.FLAT_TEXT_FIELDS:
                score = 0.0
                for term in query_terms[text]:
                    n, k = len(held[f, term]), tf[d["id"], f, term]
                    if k:
                        score += math.log(1 + (count[f] - n + 0.5) / (n + 0.5)) * k * 2.2 / (
                            k + 1.2 * (0.25 + 0.75 * dl[d["id"], f] / mean[f]))
                if score:
                    scores[d["id"]] = max(score, scores.get(d["id"], 0.0))
        best = sorted(scores.items(), key=lambda s: (-round(s[1], 4), s[0]))[:max(0, 10 if size is None else size)]
        found |= {(query, rank, doc, round(score, 6)) for rank, (doc, score) in enumerate(best, 1)}
    return found


def test_suggestions_equal_comparing_all_words(spark, small):
    tokens = A.remove_stopwords(A.tokenize(A.field_values(small.docs()))).select("id", "token").distinct().collect()
    docs = Counter(r["token"] for r in tokens)
    searches = Counter()
    log = small.catalog.table("search_log").where("kind in ('fuzzy', 'all_fields') and query_text is not null")
    for r in log.select(A.token_array(F.col("query_text")).alias("t")).collect():
        searches.update(set(r["t"]) - docs.keys() - set(A.ENGLISH_STOP_WORDS) - set(A.RUSSIAN_STOP_WORDS))
    expected = set()
    for word, n in searches.items():
        near = [(e, -docs[t], t) for t in docs if (e := osa_distance(word, t)) <= edit_budget(len(word))]
        edits, _, best = min(near, default=(None, 0, None))
        expected.add((word, n, best, edits))
    found = [tuple(r) for r in search_jobs.suggest_spelling(spark, small.catalog.root).collect()]
    assert set(found) == expected and len(found) == len(expected) and any(r[3] for r in found)
