"""Approximate nearest neighbours over learned partitions.

On a bounded sample, the graph of nearest neighbours is cut into parts of
equal size, and a small classifier learns to tell from a vector alone in which
parts its neighbours lie. Every vector is filed in its most probable part. A
query searches its most probable parts, as many as the sample needs for the
wanted recall, and candidates are ranked by exact distance.

Defined cases: vectors that are null, zero, of another length than most, or
hold null or non-finite components take no part, nor do rows without an id; a
repeated id counts once, and an id is never its own neighbour; equal distances
go to the smaller id.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import staged

BLOCK_ROWS = 20_000


def neighbour_graph(points: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` nearest other points of each point, by brute force in blocks."""
    norms = (points ** 2).sum(axis=1)
    found = np.empty((len(points), k), dtype=np.int64)
    for at in range(0, len(points), 1024):
        d = norms - 2 * points[at:at + 1024] @ points.T
        d[np.arange(len(d)), np.arange(at, at + len(d))] = np.inf
        found[at:at + 1024] = np.argpartition(d, k - 1, axis=1)[:, :k]
    return found


def balanced_parts(graph: np.ndarray, parts: int, rng: np.random.Generator, rounds: int = 60) -> np.ndarray:
    """Cut a neighbour graph into ``parts`` (a power of two) of equal size with few cut links.

    Each half is halved again at the median of a vector that has been smoothed
    over the links, which puts neighbours on the same side.
    """
    part = np.zeros(len(graph), dtype=np.int64)
    for level in range(parts.bit_length() - 1):
        for p in range(1 << level):
            own = np.flatnonzero(part == p)
            inside = (part[graph[own]] == p)
            side = np.zeros(len(graph))
            value = rng.standard_normal(len(own))
            place = np.full(len(graph), -1)
            place[own] = np.arange(len(own))
            source, target = np.repeat(np.arange(len(own)), graph.shape[1])[inside.ravel()], place[graph[own][inside]]
            degree = 1 + np.bincount(source, minlength=len(own)) + np.bincount(target, minlength=len(own))
            for _ in range(rounds):
                value = (value + np.bincount(source, value[target], len(own))
                         + np.bincount(target, value[source], len(own))) / degree
                value -= np.average(value, weights=degree)
                value /= np.abs(value).max() or 1
            side[own[np.argsort(value, kind="stable")[len(own) // 2:]]] = 1
            part[own] = p + (side[own].astype(np.int64) << level)
    return part


class PartClassifier:
    """One hidden layer and a softmax over the parts."""

    def __init__(self, points: np.ndarray, targets: np.ndarray, rng: np.random.Generator,
                 hidden: int = 128, steps: int = 1500, batch: int = 256, rate: float = 3e-3):
        self.mean, self.scale = points.mean(axis=0), points.std() or 1.0
        sizes = [(points.shape[1], hidden), (hidden, targets.shape[1])]
        self.weights = [rng.standard_normal(s) * (2 / s[0]) ** 0.5 for s in sizes] + [np.zeros(s[1]) for s in sizes]
        first, second = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        for step in range(1, steps + 1):
            pick = rng.integers(0, len(points), batch)
            x = (points[pick] - self.mean) / self.scale
            h = np.maximum(x @ self.weights[0] + self.weights[2], 0)
            error = (self._softmax(h @ self.weights[1] + self.weights[3]) - targets[pick]) / batch
            back = (error @ self.weights[1].T) * (h > 0)
            for i, g in enumerate((x.T @ back, h.T @ error, back.sum(axis=0), error.sum(axis=0))):
                first[i] += 0.1 * (g - first[i])
                second[i] += 0.001 * (g * g - second[i])
                self.weights[i] -= rate * (first[i] / (1 - 0.9 ** step)) / (
                    np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)

    @staticmethod
    def _softmax(z: np.ndarray) -> np.ndarray:
        e = np.exp(z - z.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    def ranked(self, points: np.ndarray) -> np.ndarray:
        """The parts of each point, most probable first."""
        h = np.maximum((points - self.mean) / self.scale @ self.weights[0] + self.weights[2], 0)
        return np.argsort(-(h @ self.weights[1] + self.weights[3]), axis=1, kind="stable")


def fit(points: np.ndarray, parts: int, k: int, recall: float, seed: int = 7) -> tuple[PartClassifier, int]:
    """The classifier and how many parts a query has to search.

    A tenth of the points is kept from training to find the number of parts
    that hold the share ``recall`` of their neighbours.
    """
    rng = np.random.default_rng(seed)
    k = min(k, len(points) - 1)
    graph = neighbour_graph(points, k)
    part = balanced_parts(graph, parts, rng)
    targets = np.stack([(part[graph] == p).mean(axis=1) for p in range(parts)], axis=1)
    held = rng.random(len(points)) < 0.1
    model = PartClassifier(points[~held], targets[~held], rng)
    ranked = model.ranked(points)
    if not held.any():
        return model, parts
    at = (ranked[held][:, None, :] == ranked[graph[held]][:, :, :1]).argmax(axis=2)
    return model, next(p for p in range(1, parts + 1) if (at < p).mean() >= recall or p == parts)


def nearest(queries: np.ndarray, ids: np.ndarray, points: np.ndarray, query_ids: np.ndarray,
            k: int) -> list[tuple[int, int, float]]:
    """``(query_id, id, distance)`` of the ``k`` nearest points of each query, in double precision."""
    rows = []
    norms = (points ** 2).sum(axis=1)
    for at in range(0, len(queries), 256):
        q = queries[at:at + 256]
        near = norms - 2 * q @ points.T + (q ** 2).sum(axis=1)[:, None]
        slack = 1e-9 * (norms.max() + (q ** 2).sum(axis=1))
        for i, own in enumerate(near):
            own[ids == query_ids[at + i]] = np.inf
            limit = np.partition(own, k - 1)[k - 1] if k <= len(own) else np.inf
            pick = np.flatnonzero((own <= limit + slack[i]) & (own < np.inf))
            exact = np.sqrt(((points[pick] - q[i]) ** 2).sum(axis=1))
            best = np.lexsort((ids[pick], exact))[:k]
            rows += [(int(query_ids[at + i]), int(ids[pick[b]]), float(exact[b])) for b in best]
    return rows


def search(vectors: DataFrame, is_query: Column, k: int = 10, parts: int = 16, recall: float = 0.97,
           sample_rows: int = 10_000) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` nearest found for each row where ``is_query`` holds.

    ``vectors`` has ``vec_id, embedding``; ``score`` is the Euclidean distance.
    The partitioning is fitted on ``sample_rows`` vectors at most, chosen by a
    hash of their id; every vector is filed and can be found.
    """
    valid = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v"),
                           is_query.alias("is_query")).where(
        F.col("vec_id").isNotNull() & F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        & F.exists("v", lambda x: x != 0))
    sizes = valid.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    if not sizes:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    valid = valid.where(F.size("v") == sizes[0]["n"])
    sample = np.array([r["v"] for r in valid.orderBy(F.xxhash64("vec_id"), "vec_id").limit(
        sample_rows).select("v").collect()])
    if len(sample) < 20 * parts:
        parts, model, probes = 1, None, 1
    else:
        model, probes = fit(sample, parts, k, recall)

    def route(batches):
        for batch in batches:
            if len(batch):
                ranked = (model.ranked(np.stack(batch["v"])) if model
                          else np.zeros((len(batch), 1), dtype=np.int64))
                batch["part"], batch["probes"] = ranked[:, 0], list(ranked[:, :probes])
                yield batch

    filed = staged(valid.mapInPandas(
        route, "vec_id long, v array<double>, is_query boolean, part long, probes array<long>"), "vectors")
    asked = filed.where("is_query").select(
        F.col("vec_id").alias("query_id"), "v", F.explode("probes").alias("part"))

    # Blocks of bounded size: each block of a part's vectors meets each block of its queries once.
    def blocks(rows: DataFrame) -> dict[int, int]:
        return {r["part"]: ceil(r["count"] / BLOCK_ROWS) for r in rows.groupBy("part").count().collect()}

    def lookup(sizes: dict[int, int]) -> Column:
        return F.get(F.array(*[F.lit(sizes.get(p, 1)) for p in range(parts)]), F.col("part").cast("int"))

    base_blocks, query_blocks = lookup(blocks(filed)), lookup(blocks(asked))
    base = filed.select("vec_id", "v", "part", F.pmod(F.xxhash64("vec_id"), base_blocks).alias("block"),
                        F.explode(F.sequence(F.lit(0), query_blocks - 1)).alias("query_block"))
    asked = asked.select("query_id", "v", "part", F.pmod(F.xxhash64("query_id"), query_blocks).cast("int").alias(
        "query_block"), F.explode(F.sequence(F.lit(0).cast("long"), (base_blocks - 1).cast("long"))).alias("block"))

    def rank(own: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        own, queries = own.drop_duplicates("vec_id"), queries.drop_duplicates("query_id")
        rows = nearest(np.stack(queries["v"]), own["vec_id"].to_numpy(), np.stack(own["v"]),
                       queries["query_id"].to_numpy(), k) if len(own) and len(queries) else []
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])

    keys = ["part", "block", "query_block"]
    found = base.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(
        rank, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
