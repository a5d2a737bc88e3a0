"""Text counts against plain Python, and rules against planted ones."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from reelindex.llm import quality_rules as q

from .rows import documents, odd_texts, sentence


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    repeated = {k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(i, i + 3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines),
            len(lines) - len(set(lines)), len(repeated), len(set(words)))


def test_counts(spark):
    rng = random.Random(1)
    texts = odd_texts(rng) + ["a b c a b c a b", "a a a", "a a a a", "x|y <b>\nx|y <b>\n\nz", "\n\n"]
    texts += [sentence(rng, 40) + "\n" + " ".join(rng.choices("abc", k=60)) for _ in range(20)]
    rows = documents(spark, texts).select("doc_id", q.text_counts(F.col("text")).alias("c")).select(
        "doc_id", "c.n_words", "c.word_chars", "c.n_symbols", "c.lines.n_lines", "c.lines.n_dup_lines",
        "c.n_repeat_words", "c.n_distinct_words").collect()
    assert {r[0]: tuple(r)[1:] for r in rows} == {i: plain_counts(t) for i, t in enumerate(texts)}


def test_rules_find_planted_conjunctions_and_spare_good_rows(spark):
    rng = random.Random(2)
    rows = []
    for _ in range(3000):
        f = [rng.uniform(1, 1000), rng.uniform(2, 12), rng.random(), rng.random(), rng.random(), rng.random()]
        rows.append((f[2] > 0.8 or (f[0] < 300 and f[4] > 0.6), *f))
    data = spark.createDataFrame(rows, "bad boolean, " + ", ".join(f"{f} double" for f in q.FEATURES))
    rules = q.learn_rules(data)
    judged = data.withColumn("rule", q.rule_number(rules, {f: F.col(f) for f in q.FEATURES}))
    n = {(r["bad"], r["hit"]): r["count"] for r in judged.groupBy("bad", F.col("rule").isNotNull().alias("hit")).count().collect()}
    assert n[True, True] > 0.85 * (n[True, True] + n.get((True, False), 0))
    assert n.get((False, True), 0) < 0.03 * n[False, False]


def test_no_labels_no_rules(spark):
    docs = documents(spark, ["a b", None])
    labels = spark.createDataFrame([(0, None), (None, 1)], "doc_id long, quality int")
    assert q.learn_from(docs, labels) == []
    assert q.learn_from(docs, labels.limit(0)) == []
    assert docs.select(q.rule_number([], {}).alias("r")).where("r is not null").count() == 0
