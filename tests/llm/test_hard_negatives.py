"""Hard negatives against plain integer arithmetic."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from reelindex.llm import hard_negatives as H


def brute_force(rows: list, anchors: set) -> set:
    whole = {}
    for i, x, label in rows:
        if label is not None and x is not None and all(v is not None and math.isfinite(v) for v in x):
            new = (str(label), [math.floor(256 * v) for v in x])
            whole[i] = min(new, whole.get(i, new))
    found = set()
    for a in anchors & whole.keys():
        def ranked(same: bool) -> list:
            return sorted((-sum(p * q for p, q in zip(whole[a][1], v)), i) for i, (label, v) in whole.items()
                          if i != a and (label == whole[a][0]) == same)
        for score, positive in ranked(True)[:5]:
            inside = [(s, i) for s, i in ranked(False) if 80 * -score <= 100 * -s <= 100 * -score][:5]
            found |= {(a, positive, r, i, -score, -s) for r, (s, i) in enumerate(inside, 1)}
    return found


@pytest.mark.parametrize("size", [1.0, 3e4])
def test_mined_rows_equal_plain_arithmetic(spark, monkeypatch, size):
    monkeypatch.setattr(H, "ROW_BLOCK", 90)
    monkeypatch.setattr(H, "ANCHOR_BLOCK", 9)
    rng = random.Random(2)
    centres = [[rng.gauss(0, size) for _ in range(12)] for _ in range(3)]
    rows = [(i, [c + rng.gauss(0, size / 2) for c in rng.choice(centres)], rng.choice([0, 0, 0, 1, 2])) for i in range(300)]
    rows += [(300 + i, rows[7][1], i % 2) for i in range(40)]  # many ties
    rows += [rows[10], (11, rows[12][1], 1), (400, None, 1), (410, [1.0, None], 1), (420, [float("nan")] * 12, 0),
             (430, [size, size], 0), (440, [0.0] * 12, 0), (450, rows[0][1], None), (460, [], 1), (470, [float("inf")], 1)]
    vectors = spark.createDataFrame([(*r, "x", 1) for r in rows],
                                    "vec_id long, embedding array<double>, label int, block string, rank int")
    found = [tuple(r) for r in H.mine(vectors, "vec_id % 10 = 0").collect()]
    expected = brute_force(rows, {i for i, *_ in rows if i % 10 == 0})
    assert set(found) == expected and len(found) == len(expected) > 50


def test_products_are_exact_for_large_numbers():
    rng = np.random.default_rng(0)
    one, other = (rng.integers(-2 ** 27, 2 ** 27, (5, 5000)) for _ in range(2))
    largest = int(max((m.astype(float) ** 2).sum(axis=1).max() for m in (one, other)) * 1.001)
    primes = H.moduli(5000, largest)
    assert (H.exact_products(H.residues(one, primes), H.residues(other, primes), primes) == one @ other.T).all()


def test_no_vectors(spark):
    assert H.mine(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"), "vec_id = 0").count() == 0
