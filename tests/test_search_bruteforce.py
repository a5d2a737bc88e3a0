"""Fuzzy expansion and BM25 against direct Python computations."""

from __future__ import annotations

import math
import random

from reelindex.functions.text import edit_budget, osa_distance
from reelindex.operators import search as S

WORDS = ["camp", "cmap", "lamp", "cam", "champ", "clamp", "campus", "camps", "capm", "ca",
         "c", "vamp", "amp", "xyz", "camper", "kampf", "ccamp", "caamp", "cmp", "camping",
         "campground", "campfire", "plate", "platen", "palte", "plat", "late", "pleat"]


def brute_expansions(q, vocab, cap=50):
    b = edit_budget(len(q))
    found = sorted((osa_distance(q, t), t) for t in vocab if osa_distance(q, t) <= b)
    return found[:cap]


def test_expansions_match_brute_force(spark):
    rng = random.Random(7)
    vocab = sorted(set(WORDS + ["".join(rng.choice("campl") for _ in range(rng.randint(1, 7)))
                                for _ in range(300)]))
    queries = ["camp", "ca", "plate", "campfire", "xy", "mpac", "lamps"]
    qterms = spark.createDataFrame([(0, i, q) for i, q in enumerate(queries)], "qid long, qpos int, qterm string")
    vdf = spark.createDataFrame([("f", t) for t in vocab], "field string, term string")
    got = {}
    for r in S.expand_terms(qterms, vdf, max_expansions=5).collect():
        got.setdefault(r["qterm"], []).append((r["edits"], r["term"]))
    for q in queries:
        assert sorted(got.get(q, [])) == brute_expansions(q, vocab, 5), q


def test_bm25_matches_formula(spark):
    docs = {"d1": "camp camp lamp", "d2": "camp", "d3": "lamp vamp vamp vamp", "d4": "other words"}
    rows = [(d, "f", t, sum(1 for x in text.split() if x == t))
            for d, text in docs.items() for t in set(text.split())]
    field_terms = spark.createDataFrame(rows, "id string, field string, term string, tf long")
    lengths = spark.createDataFrame([(d, "f", len(t.split())) for d, t in docs.items()],
                                    "id string, field string, length long")
    qterms = spark.createDataFrame([(0, 0, "camp"), (0, 1, "camp")], "qid long, qpos int, qterm string")
    expansions = spark.createDataFrame(
        [("camp", "f", "camp", 0), ("camp", "f", "lamp", 1), ("camp", "f", "vamp", 1)],
        "qterm string, field string, term string, edits int")
    got = {r["id"]: r["score"] for r in S.bm25_scores(qterms, expansions, field_terms, lengths).collect()}
    n_docs, avgdl = 4, sum(len(t.split()) for t in docs.values()) / 4

    def score(d):
        words = docs[d].split()
        total = 0.0
        for term, edits in (("camp", 0), ("lamp", 1), ("vamp", 1)):
            tf = words.count(term)
            if not tf:
                continue
            n = sum(1 for t in docs.values() if term in t.split())
            idf = math.log(1 + (n_docs - n + 0.5) / (n + 0.5))
            w = 1 - edits / min(4, len(term))
            total += 2 * w * idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(words) / avgdl))
        return total

    assert set(got) == {"d1", "d2", "d3"}
    for d, s in got.items():
        assert abs(s - score(d)) < 1e-9


def test_top_hits_ties_by_id(spark):
    scores = spark.createDataFrame([(0, "b", 1.00001), (0, "a", 1.00002), (0, "c", 2.0), (1, "z", 0.5)],
                                   "qid long, id string, score double")
    rows = [(r["qid"], r["rank"], r["id"]) for r in S.top_hits(scores, 2).orderBy("qid", "rank").collect()]
    assert rows == [(0, 1, "c"), (0, 2, "a"), (1, 1, "z")]
