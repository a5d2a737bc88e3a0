"""Hard negatives for contrastive training: rows of another label that score close to a positive.

Scores are inner products of integer vectors. They are computed exactly with
fast floating-point matrix products: the components are reduced modulo several
primes, small enough that every sum stays exact in single precision, and the
products modulo the primes are put together again by the Chinese remainder
theorem. As many primes are used as the largest possible score asks for.

The first pass finds each anchor's best rows of its own label, within the
label; the second its best rows of other labels within the window that each of
them opens. In both, blocks of rows of bounded size meet blocks of anchors of
bounded size, so a frequent label is split like any other rows.

Defined cases: rows without an id, label or vector, or with a null or
non-finite component, take no part; shorter vectors are filled up with zeros;
of rows with equal ids the one with the smallest label, then the smallest
vector, counts.
"""

from __future__ import annotations

from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import staged

ROW_BLOCK = 20_000
ANCHOR_BLOCK = 5_000
EXACT = 1 << 24     # integers up to here are exact in single precision
LONGEST_SUM = 4096  # components summed before the next reduction


def moduli(components: int, largest: int) -> list[int]:
    """Primes whose products are exact for vectors this long and whose product exceeds twice ``largest``."""
    found, candidate, range_ = [], 2 * isqrt(EXACT // max(1, min(components, LONGEST_SUM))) - 1, 1
    while range_ <= 2 * largest:
        if all(candidate % d for d in range(2, isqrt(candidate) + 1)):
            found.append(candidate)
            range_ *= candidate
        candidate -= 1
    return found


def _centred(values: np.ndarray, prime: int) -> np.ndarray:
    """``values`` modulo ``prime``, between ``-prime / 2`` and ``prime / 2``."""
    rest = values % prime
    return rest - prime * (rest > prime // 2)


def residues(vectors: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    return [_centred(vectors, p).astype(np.float32) for p in primes]


def exact_products(one: list[np.ndarray], other: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """Signed 64-bit inner products of all rows of ``one`` with all rows of ``other``, both given as residues."""
    digits: list[np.ndarray] = []
    for a, b, p in zip(one, other, primes):
        rest = sum(_centred((a[:, at:at + LONGEST_SUM] @ b[:, at:at + LONGEST_SUM].T).astype(np.int64), p)
                   for at in range(0, a.shape[1], LONGEST_SUM))
        # The next digit of the score written in the bases of the primes so far.
        for digit, base in zip(digits, primes):
            rest = _centred((rest - digit) % p * pow(base, -1, p), p)
        digits.append(_centred(rest, p))
    score = digits[-1]
    for digit, base in zip(digits[-2::-1], primes[-2::-1]):
        score = score * base + digit
    return score


def _first(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """The positions of the ``k`` highest scores, equal ones by the smaller id."""
    if len(scores) > 4 * k:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def mine(vectors: DataFrame, is_anchor: str, scale: int = 256, positives: int = 5, negatives: int = 5,
         window: tuple[int, int] = (80, 100)) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id, embedding, label``; anchors are the rows where the
    SQL condition ``is_anchor`` holds. Components are ``floor(scale * x)``. A
    negative's score lies between ``window`` percent of the positive's score.
    """
    spark = vectors.sparkSession
    rows = staged(vectors.select(
        F.col("vec_id").cast("long"), F.col("label").cast("string"), F.col("embedding").cast("array<double>").alias("x"),
        F.expr(is_anchor).alias("anchor")).where(
            "vec_id is not null and label is not null and forall(x, v -> v is not null and abs(v) < double('infinity'))")
        .select("vec_id", F.struct("label", F.transform("x", lambda v: F.floor(v * scale)).alias("v"), "anchor").alias("r"))
        .groupBy("vec_id").agg(F.min("r").alias("r")).select("vec_id", "r.*"), "vectors")
    squares = F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    size = rows.agg(F.max(F.size("v")).alias("length"), F.max(squares).alias("square"), F.count("*").alias("rows"),
                    F.count_if("anchor").alias("anchors")).first()
    if not size["anchors"]:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                         "positive_score long, negative_score long")
    width = max(1, size["length"])
    primes = moduli(width, int(size["square"] * 1.001) + 1)

    def matrix(own: pd.Series) -> list[np.ndarray]:
        full = np.zeros((len(own), width), dtype=np.int64)
        for row, v in zip(full, own):
            row[:len(v)] = v
        return residues(full, primes)

    def slices(anchors: pd.DataFrame, own: pd.DataFrame):
        """Each anchor with the scores of all rows."""
        left, right = matrix(anchors["v"]), matrix(own["v"])
        for at in range(0, len(anchors), 64):
            yield from enumerate(exact_products([a[at:at + 64] for a in left], right, primes), at)

    def best_of_label(anchors: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        ids, found = own["vec_id"].to_numpy(), []
        for i, scores in slices(anchors, own) if len(anchors) and len(own) else ():
            anchor = int(anchors["vec_id"].iloc[i])
            others = np.flatnonzero(ids != anchor)
            found += [(anchor, int(ids[others[p]]), int(scores[others[p]]))
                      for p in _first(scores[others], ids[others], positives)]
        return pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score"])

    def best_in_window(anchors: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        ids, found = own["vec_id"].to_numpy(), []
        codes, names = pd.factorize(own["label"])
        for i, scores in slices(anchors, own) if len(anchors) and len(own) else ():
            anchor = anchors.iloc[i]
            other = codes != (names.get_loc(anchor["label"]) if anchor["label"] in names else -1)
            for positive in anchor["positives"]:
                score = int(positive["positive_score"])
                low, high = -(-window[0] * score // 100), window[1] * score // 100
                inside = np.flatnonzero(other & (scores >= low) & (scores <= high))
                found += [(int(anchor["vec_id"]), int(positive["positive_id"]), score, int(ids[inside[p]]),
                           int(scores[inside[p]])) for p in _first(scores[inside], ids[inside], negatives)]
        return pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score", "negative_id",
                                            "negative_score"])

    row_blocks, anchor_blocks = -(-size["rows"] // ROW_BLOCK), -(-size["anchors"] // ANCHOR_BLOCK)

    def paired(anchors: DataFrame, keys: list[str]):
        """Every block of rows with every block of anchors."""
        own = rows.select("vec_id", "label", "v", F.pmod(F.xxhash64("vec_id"), F.lit(row_blocks)).alias("block"),
                          F.explode(F.sequence(F.lit(0), F.lit(anchor_blocks - 1))).alias("anchor_block"))
        anchors = anchors.withColumn("anchor_block", F.pmod(F.xxhash64("vec_id"), F.lit(anchor_blocks)).cast("int")).withColumn(
            "block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(row_blocks - 1).cast("long"))))
        return anchors.groupBy(*keys).cogroup(own.groupBy(*keys))

    def ranked(found: DataFrame, keys: list[str], name: str, k: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(f"{name}_score"), f"{name}_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    anchors = rows.where("anchor").drop("anchor")
    near = ranked(paired(anchors, ["label", "block", "anchor_block"]).applyInPandas(
        best_of_label, "anchor_id long, positive_id long, positive_score long"), ["anchor_id"], "positive", positives)
    opened = staged(anchors.join(near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")), "vec_id"), "anchors")
    found = paired(opened, ["block", "anchor_block"]).applyInPandas(
        best_in_window, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return ranked(found, ["anchor_id", "positive_id"], "negative", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
