"""The trie against plain counts, and the model as a probability."""

from __future__ import annotations

import random
from collections import Counter
from math import log10

import numpy as np
import pytest

from reelindex.llm import language_model as lm
from reelindex.llm.elias_fano import EliasFano

from .rows import documents, odd_texts, sentence


def test_sequences_return_and_find_every_number():
    rng = np.random.default_rng(1)
    for values in (np.unique(rng.integers(0, 2**63, 5000)), np.sort(rng.integers(0, 50, 300)), np.arange(10),
                   np.array([0]), np.array([2**63 + 5])):
        seq = EliasFano.encode(values.astype(np.uint64))
        assert (seq.get(np.arange(len(values))) == values.astype(np.uint64)).all()
        at = seq.find(values)
        assert (values[at] == values).all() and (at >= 0).all()
        absent = np.setdiff1d(values.astype(np.uint64) + np.uint64(1), values.astype(np.uint64))
        assert (seq.find(absent) == -1).all()
    assert (EliasFano.encode(np.empty(0)).find(np.array([0, 5])) == -1).all()


def test_search_among_many_numbers_with_the_same_high_bits(monkeypatch):
    steps, low = [], EliasFano._low
    monkeypatch.setattr(EliasFano, "_low", lambda self, i: steps.append(len(i)) or low(self, i))
    # Most numbers lie close together, as with the words after a very frequent one.
    values = np.concatenate([np.arange(0, 60_000, 3), [2**40]])
    seq = EliasFano.encode(values)
    assert (seq.find(values) == np.arange(len(values))).all() and (seq.find(values[:-1] + 1) == -1).all()
    assert len(steps) < 50
    assert (EliasFano.encode(np.array([4, 4, 4, 9])).find(np.array([4, 9, 5])) == [0, 3, -1]).all()


def test_scores_equal_plain_counts(spark):
    rng = random.Random(2)
    train = [sentence(rng, 50) for _ in range(60)] + odd_texts(rng)
    held = [sentence(rng, 30) for _ in range(20)] + [None, "unseenword " * 3]
    model = lm.train(documents(spark, train), shards=3)
    rows = {r["doc_id"]: r for r in lm.score(documents(spark, held), model).collect()}

    def words(text):
        return [*(text or "").encode().lower().split(), b"\n"]

    single = Counter(w for t in train for w in words(t))
    pair = Counter(p for t in train for p in zip([b"\n", *words(t)], words(t)))
    total, kinds = sum(single.values()), len(single)
    follow, kinds_after = Counter(), Counter()
    for (a, _), n in pair.items():
        follow[a] += n
        kinds_after[a] += 1

    def chance(a, b):
        alone = (single[b] - 0.75 if b in single else 0.75 * kinds) / total
        if a not in follow:
            return alone
        return max(pair[a, b] - 0.75, 0) / follow[a] + 0.75 * kinds_after[a] / follow[a] * alone

    assert sum(chance(b"\n", w) for w in [*single, b"new"]) == pytest.approx(1)
    for i, text in enumerate(held):
        found = words(text)
        assert rows[i]["n_tokens"] == len(found)
        assert rows[i]["n_known"] == sum(w in single for w in found)
        assert rows[i]["base_score"] == pytest.approx(
            sum(log10((single[w] + 1) / (total + kinds + 1)) for w in found), abs=1e-6)
        assert rows[i]["score"] == pytest.approx(
            sum(log10(chance(a, b)) for a, b in zip([b"\n", *found], found)), abs=4e-4 * len(found))


def test_without_training_rows(spark):
    model = lm.train(documents(spark, []), shards=2)
    row = lm.score(documents(spark, ["a b"]), model).first()
    assert (row["n_tokens"], row["n_known"]) == (3, 0)
    assert lm.score(documents(spark, []), model).count() == 0
