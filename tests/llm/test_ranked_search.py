"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from reelindex.llm import ranked_search

from .rows import documents, odd_texts, sentence

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text) -> list[str]:
    return TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(texts: list, items: dict[int, list], k: int) -> set:
    counts = [Counter(terms(t)) for t in texts]
    n, total = sum(1 for c in counts if c), sum(sum(c.values()) for c in counts)
    df = Counter(t for c in counts for t in c)
    rows = set()
    for item, own in items.items():
        scores = []
        for doc, c in enumerate(counts):
            m = 50 + 50 * sum(c.values()) * n // total
            scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                                * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m))
                                for t in {t for text in own for t in terms(text)} if t in c), doc))
        rows |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1) if score < 0}
    return rows


def test_search_equals_scoring_all_documents(spark, monkeypatch):
    rng = random.Random(5)
    same = sentence(rng, 40)
    texts = odd_texts(rng) + [same] * 30 + [sentence(rng, rng.randint(1, 300)) for _ in range(400)]
    items = {i: [" ".join(rng.choice(texts[14:]).split()[:30])] for i in range(25)}
    items |= {30: [None], 31: ["qqqq zzzz"], 32: ["The, the!", same], 33: ["中文 Straße"]}
    rows = [(i, t) for i, own in items.items() for t in own] + [(0, items[0][0])]
    asked = spark.createDataFrame(rows, "item_id long, text string")
    expected = brute_force(texts, items, 10)

    def found():
        return [tuple(r) for r in ranked_search.search(documents(spark, texts).repartition(3), asked, k=10).collect()]

    assert set(found()) == expected and len(found()) == len(expected)
    # The same with small blocks: several trees, several blocks of documents, several passes.
    monkeypatch.setattr(ranked_search, "ITEM_TERMS", 100)
    blocks = list(ranked_search.item_blocks(asked, 100))
    assert len(blocks) > 2 and sorted(i for b in blocks for i in b) == sorted(items)


def test_nothing_to_search(spark):
    empty = documents(spark, [])
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked_search.search(empty, items).count() == 0
    assert ranked_search.search(documents(spark, ["a", None]), items.limit(0)).count() == 0
    assert [tuple(r)[:3] for r in ranked_search.search(documents(spark, ["a", None]), items).collect()] == [(1, 1, 0)]
