"""Shards: whole, balanced, gapless, with most equal texts together."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

from reelindex.llm import sharding

from .rows import documents, odd_texts, sentence


def test_balance_with_a_hot_text(spark):
    rng = random.Random(1)
    texts = [t for t in odd_texts(rng) if len(t or "") < 5000] + ["copy " * 40] * 700
    texts += [sentence(rng, rng.randint(1, 80)) for _ in range(1300)]
    rows = sharding.shard_by_bytes(documents(spark, texts)).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    size, slots = defaultdict(int), defaultdict(list)
    for r in rows:
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 8, zlib.crc32(data))
        size[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert sorted(size) == list(range(24))
    assert max(size.values()) - min(size.values()) < 2 * max(r["size"] for r in rows)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_written_shards_hold_every_row(spark, tmp_path):
    docs = documents(spark, ["a", None, "a", "b" * 100])
    sharding.write_shards(docs, sharding.shard_by_bytes(docs, shards=2), str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).count() == 4


def test_no_rows_and_one_row(spark):
    assert sharding.shard_by_bytes(documents(spark, [])).count() == 0
    assert sharding.shard_by_bytes(documents(spark, ["x"])).first()["slot"] == 0
