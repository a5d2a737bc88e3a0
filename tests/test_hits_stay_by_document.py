"""The hits of many searches are counted and scored without shuffling them."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from reelindex.operators import analysis as A
from reelindex.operators import reports as R
from reelindex.operators import search as S


def _plan(df) -> str:
    return re.sub(r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString())


def test_hits_stay_by_document(spark):
    values = spark.createDataFrame(
        [("a", "title", 0, "camp fire", ["camp", "fire"]), ("a", "description", 0, "camp", ["camp"]),
         ("b", "title", 0, "damp fire", ["damp", "fire"]), ("c", "title", 0, "sea", ["sea"])],
        "id string, field string, element int, value string, terms array<string>")
    qterms = spark.createDataFrame([("one", "camp"), ("two", "camp"), ("two", "fire")], "qid string, qterm string")
    expansions = spark.createDataFrame(
        [("camp", "title", "camp", 0), ("camp", "title", "damp", 1), ("camp", "description", "camp", 0),
         ("fire", "title", "fire", 0)], "qterm string, field string, term string, edits int")
    terms = S.doc_field_terms(A.terms_of_values(values))
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = S.fuzzy_matches(qterms, expansions, terms)
        scores = S.bm25_scores(qterms, expansions, terms, A.field_lengths(values))
        for hits in (found, scores):
            assert not re.search(r"Exchange hashpartitioning\(qid, id", _plan(hits))
        assert {tuple(r) for r in found.collect()} == {("one", "a", 0), ("one", "b", 1), ("two", "a", 0), ("two", "b", 0)}
        assert {(r["qid"], r["id"]) for r in scores.collect()} == {("one", "a"), ("one", "b"), ("two", "a"), ("two", "b")}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)


def test_exact_recount_moves_no_large_group(spark):
    rows = spark.range(5000).select(F.lit("large").alias("field"), F.col("id").cast("string").alias("term")).unionByName(
        spark.range(50).select(F.lit("small").alias("field"), (F.col("id") % 7).cast("string").alias("term")))
    counts = R.distinct_estimate(rows.localCheckpoint(), ["field"], "term", "terms")
    assert re.search(r"BroadcastHashJoin .*LeftSemi", _plan(counts))
    got = {r["field"]: r["terms"] for r in counts.collect()}
    assert got["small"] == 7 and abs(got["large"] - 5000) < 250
