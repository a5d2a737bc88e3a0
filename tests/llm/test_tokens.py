"""Packing and byte-pair encoding against the tokenizers library."""

from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer

from reelindex.llm import bpe, packing
from reelindex.llm.queries import tokenizer_file

from .rows import documents, odd_texts, sentence


def texts() -> list:
    rng = random.Random(1)
    return odd_texts(rng) + [sentence(rng, rng.randint(1, 900)).capitalize() + ".\nIt's 12%!" for _ in range(80)]


def test_encoding_equals_the_library(spark):
    given = texts()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = {r["doc_id"]: r for r in bpe.encode(documents(spark, given), tokenizer_file("word_bpe_49k.json")).collect()}
    for i, text in enumerate(given):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert rows[i]["ids"] == " ".join(map(str, ids)), repr(text)[:80]
        assert rows[i]["n_tokens"] == len(ids)
        assert rows[i]["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_pieces_join_to_the_library_ids(spark):
    given = texts()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    packed = packing.pack(packing.token_pieces(documents(spark, given), tokenizer_file("byte_bpe_50k.json"))).collect()
    found: dict[int, list] = {}
    sequences: dict[int, list] = {}
    for r in sorted(packed, key=lambda r: (r["doc_id"], r["start"])):
        own = found.setdefault(r["doc_id"], [])
        assert r["start"] == len(own)
        own += np.frombuffer(bytes(r["ids"]), "<u4").tolist()
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, text in enumerate(given):
        assert found[i] == [*library.encode(text or "", add_special_tokens=False).ids, 1], repr(text)[:80]
    assert sorted(sequences) == list(range(len(sequences)))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048
    total = sum(map(len, found.values()))
    assert len(sequences) <= -(-total // 2048) + 1


def test_fullest_multiset_is_the_best_with_the_longest_length():
    rng = random.Random(3)
    for _ in range(200):
        counts = {rng.randint(1, 30): rng.randint(1, 3) for _ in range(rng.randint(1, 5))}
        used = packing.fullest_multiset(counts, 40)
        assert all(counts[n] >= k for n, k in used.items()) and max(counts) in used
        sums = {max(counts)}
        for length, n in counts.items():
            left = n - (length == max(counts))
            sums |= {s + length * k for s in sums for k in range(1, left + 1)}
        assert sum(n * k for n, k in used.items()) == max(s for s in sums if s <= 40)


def test_no_documents(spark):
    empty = documents(spark, [])
    assert bpe.encode(empty, tokenizer_file("word_bpe_49k.json")).count() == 0
    assert packing.pack(packing.token_pieces(empty, tokenizer_file("byte_bpe_50k.json"))).count() == 0
