"""The genetic packing against proven bounds, and whole documents through it."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from reelindex.llm import genetic_packing as G
from reelindex.llm import tokens
from reelindex.llm.queries import tokenizer_file

from .rows import documents, odd_texts, sentence


def test_solutions_hold_every_piece_and_improve():
    rng = np.random.default_rng(1)
    lengths = rng.integers(200, 420, 300)
    least = G.least_sequences(lengths, 1000)
    first = G.evolved([], lengths, 1000, least, np.random.default_rng(0), children=0)[0]
    best = G.evolved([], lengths, 1000, least, np.random.default_rng(0), children=400)[0]
    for solution in (first, best):
        assert np.bincount(solution, lengths).max() <= 1000 and len(solution) == 300
    assert least <= best.max() + 1 < first.max() + 1


def test_lower_bound_counts_pieces_that_cannot_share():
    assert G.least_sequences(np.array([60, 60, 60, 50, 50]), 100) == 4
    assert G.least_sequences(np.array([70, 70, 30, 30]), 100) == 2


def test_plan_uses_up_all_counts(spark):
    rng = random.Random(4)
    counts = {n: rng.randint(1, 60) for n in rng.sample(range(1, 500), 120)} | {500: 7}
    plan = G.plan_sequences(spark, counts, 500, problem_pieces=300)
    used = Counter()
    for repeats, lengths in plan:
        assert sum(n * k for n, k in lengths.items()) <= 500
        for n, k in lengths.items():
            used[n] += repeats * k
    assert used == counts
    least = G.least_sequences(np.repeat(list(counts), list(counts.values())), 500)
    assert least <= sum(repeats for repeats, _ in plan) <= 1.015 * least


def test_every_token_is_placed_once(spark):
    rng = random.Random(1)
    given = odd_texts(rng) + [sentence(rng, rng.randint(1, 900)).capitalize() + ".\nIt's 12%!" for _ in range(60)]
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = tokens.token_pieces(documents(spark, given), tokenizer_file("word_bpe_49k.json"), tokens.WordEncoder, 4096)
    found, sequences = {}, {}
    for r in sorted(G.pack(pieces).collect(), key=lambda r: (r["doc_id"], r["start"])):
        own = found.setdefault(r["doc_id"], [])
        assert r["start"] == len(own) and r["start"] % 4096 == 0
        own += np.frombuffer(bytes(r["ids"]), "<u4").tolist()
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, text in enumerate(given):
        assert found[i] == [*library.encode(text or "", add_special_tokens=False).ids, 1], repr(text)[:80]
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 4096
    assert G.pack(pieces.limit(0)).count() == 0
