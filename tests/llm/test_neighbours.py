"""Recall and exactness of the vector search against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from reelindex.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, part int"


def brute(ids, points, query, k):
    order = np.lexsort((ids, d := np.sqrt(((points - points[query]) ** 2).sum(axis=1))))
    return [(int(ids[i]), float(d[i])) for i in order if i != query][:k]


def test_recall_on_clusters_with_a_common_vector(spark):
    rng = np.random.default_rng(1)
    points = (rng.standard_normal((40, 1, 16)) + 0.4 * rng.standard_normal((40, 75, 16))).reshape(-1, 16).astype(np.float32)
    points[::5] = points[0]
    rows = [(i, p.tolist(), None) for i, p in enumerate(points)]
    rows += [(9000, None, 1), (9001, [0.0] * 16, 1), (9002, [float("nan")] * 16, 1), (9003, [None] * 16, 1),
             (9004, [1.0], 1), (None, [1.0] * 16, 1), rows[0]]
    found = neighbours.search(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, sample_rows=2000).collect()
    by_query: dict[int, list] = {}
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        by_query.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    exact = points.astype(np.float64)
    hits = 0
    for q in range(0, len(points), 20):
        expected = brute(np.arange(len(points)), exact, q, 10)
        assert len(by_query[q]) == 10
        hits += len({v for v, _ in expected} & {v for v, _ in by_query[q]})
        assert all(abs(s - np.sqrt(((exact[v] - exact[q]) ** 2).sum())) < 1e-12 for v, s in by_query[q])
    assert hits >= 0.9 * 10 * len(by_query) and len(by_query) == len(points) // 20


def test_few_and_no_vectors(spark):
    rows = [(i, [float(i + 1), 0.0], None) for i in range(4)]
    found = neighbours.search(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()
    assert [(r["rank"], r["vec_id"], r["score"]) for r in found] == [(1, 1, 1.0), (2, 2, 2.0), (3, 3, 3.0)]
    assert neighbours.search(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).count() == 0
