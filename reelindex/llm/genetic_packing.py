"""Packing tokenised documents into few sequences by a grouping genetic algorithm.

A solution is a set of filled sequences. A child takes over one parent with
some of the best filled sequences of the other injected whole; sequences that
held the same pieces are dissolved, and the displaced pieces go where they fit
best. Islands of solutions evolve as Spark groups, and the best of each move
on to the next island between epochs. A search ends early when it reaches the
proven least number of sequences.

Pieces of one length are interchangeable, so the search runs on counts by
length. If there are more than ``PROBLEM_PIECES`` pieces, it solves a
proportional part of the counts, repeats the well-filled sequences as often as
the counts allow, and goes on with the rest. Every piece is placed, and neither
the Spark driver nor a task holds more than one such part.

Defined cases: a null or empty text has just the end token; repeated rows are
packed each on its own; an empty table gives no rows.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from typing import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import staged
from .packing import place_pieces

PROBLEM_PIECES = 8192
GENOME = "island int, sequences int, evenness double, genome binary"


def least_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A proven lower bound: pieces that can't share a sequence, and the room that they leave to others."""
    lengths = np.sort(lengths)
    total = np.concatenate([[0], np.cumsum(lengths)])
    half = np.searchsorted(lengths, capacity / 2, "right")
    best = -(-int(total[-1]) // capacity)
    for smallest in np.unique(lengths[:half]):
        low, alone = np.searchsorted(lengths, smallest), np.searchsorted(lengths, capacity - smallest, "right")
        room = (alone - half) * capacity - (total[alone] - total[half])
        over = max(0, int(total[half] - total[low] - room))
        best = max(best, len(lengths) - half + -(-over // capacity))
    return max(best, len(lengths) - half)


def best_fit(pieces: Sequence[int], lengths: np.ndarray, sequence: np.ndarray, free: dict[int, int],
             capacity: int) -> None:
    """Put each of ``pieces``, in the order given, into the sequence with the least room that still holds it.

    ``free`` has the room of the sequences already begun; ``sequence`` is changed in place.
    """
    rooms = sorted((room, s) for s, room in free.items() if room)
    following = max(free, default=-1) + 1
    for piece, length in zip(pieces, lengths[pieces].tolist()):
        at = bisect_left(rooms, (length, -1))
        if at < len(rooms):
            room, into = rooms.pop(at)
        else:
            room, into, following = capacity, following, following + 1
        sequence[piece] = into
        if room > length:
            insort(rooms, (room - length, into))


def crossed(one: np.ndarray, other: np.ndarray, lengths: np.ndarray, capacity: int,
            rng: np.random.Generator) -> np.ndarray:
    """A child of two solutions, each given as the sequence of every piece."""
    filled = np.bincount(other, lengths)
    good = np.flatnonzero(filled >= np.quantile(filled, rng.uniform(0.3, 0.9)))
    chosen = np.zeros(len(filled), dtype=bool)
    chosen[rng.choice(good, max(1, int(len(good) * rng.uniform(0.05, 0.5))), replace=False)] = True
    injected = chosen[other]
    dissolved = np.zeros(one.max() + 1, dtype=bool)
    dissolved[one[injected]] = True
    emptiest = np.argsort(np.bincount(one, lengths), kind="stable")
    dissolved[emptiest[:max(2, int(len(emptiest) * rng.uniform(0, 0.2)))]] = True
    displaced = np.flatnonzero(dissolved[one] & ~injected)
    child = np.where(injected, other + len(dissolved), one)
    child[displaced] = -1
    settled = child >= 0
    names, child[settled] = np.unique(child[settled], return_inverse=True)
    room = capacity - np.bincount(child[settled], lengths[settled], len(names)).astype(np.int64)
    size = lengths[displaced] * rng.uniform(rng.uniform(0.7, 1), 1, len(displaced))
    best_fit(displaced[np.argsort(-size, kind="stable")], lengths, child, dict(enumerate(room.tolist())), capacity)
    return child


def worth(solution: np.ndarray, lengths: np.ndarray) -> tuple[int, float]:
    """Few sequences first, then unevenly filled ones, whose room lies together; smaller is better."""
    return int(solution.max()) + 1, -float((np.bincount(solution, lengths) ** 2).sum())


def evolved(solutions: list[np.ndarray], lengths: np.ndarray, capacity: int, least: int, rng: np.random.Generator,
            size: int = 8, children: int = 100) -> list[np.ndarray]:
    """The island's ``size`` best solutions after ``children`` births, best first."""
    while len(solutions) < size:
        noise = rng.uniform(1 - 0.02 * len(solutions), 1, len(lengths))
        solution = np.empty(len(lengths), dtype=np.int64)
        best_fit(np.argsort(-lengths * noise, kind="stable"), lengths, solution, {}, capacity)
        solutions.append(solution)
        if solution.max() < least:
            break
    ranked = sorted(((worth(s, lengths), i, s) for i, s in enumerate(solutions)), key=lambda r: r[:2])[:size]
    for birth in range(children if len(ranked) > 1 else 0):
        if ranked[0][0][0] <= least:
            break
        one, other = sorted(rng.choice(len(ranked), 2, replace=False))
        child = crossed(ranked[one][2], ranked[other][2], lengths, capacity, rng)
        value = worth(child, lengths)
        if value < ranked[-1][0] and all(value != r[0] for r in ranked):
            ranked[-1] = (value, len(solutions) + birth, child)
            ranked.sort(key=lambda r: r[:2])
    return [r[2] for r in ranked]


def solve(spark: SparkSession, lengths: np.ndarray, capacity: int, islands: int = 6, epochs: int = 4) -> np.ndarray:
    """The sequence of each piece in the best solution that all islands find."""
    least = least_sequences(lengths, capacity)

    def epoch(number: int):
        def live(own: pd.DataFrame) -> pd.DataFrame:
            island = int(own["island"].iloc[0])
            rng = np.random.default_rng([island, number])
            before = [np.frombuffer(g, dtype="<i4").astype(np.int64) for g in own["genome"] if g is not None]
            found = evolved(before, lengths, capacity, least, rng)
            return pd.DataFrame([(island, *worth(s, lengths), s.astype("<i4").tobytes()) for s in found],
                                columns=["island", "sequences", "evenness", "genome"])
        return live

    state = spark.range(islands).selectExpr("int(id) as island", "binary(null) as genome")
    for number in range(epochs):
        state = staged(state.groupBy("island").applyInPandas(epoch(number), GENOME), "islands")
        best = state.orderBy("sequences", "evenness", "island").first()
        if best["sequences"] <= least:
            break
        rank = F.row_number().over(Window.partitionBy("island").orderBy("sequences", "evenness"))
        elite = state.withColumn("rank", rank).where("rank <= 2").drop("rank")
        state = state.unionByName(elite.withColumn("island", (F.col("island") + 1) % islands))
    return np.frombuffer(best["genome"], dtype="<i4").astype(np.int64)


def plan_sequences(spark: SparkSession, counts: dict[int, int], capacity: int,
                   problem_pieces: int = PROBLEM_PIECES) -> list[tuple[int, dict[int, int]]]:
    """``(repeats, multiset of lengths)`` pairs that use up all ``counts`` (pieces by length)."""
    left = Counter(counts)
    plan = [(left.pop(capacity), {capacity: 1})] if capacity in left else []
    while left:
        repeats = -(-sum(left.values()) // problem_pieces)
        part = {length: n // repeats for length, n in left.items() if n >= repeats}
        if not part:  # more lengths than pieces allowed: take the most frequent ones, once each
            part = dict.fromkeys(sorted(left, key=lambda n: (-left[n], n))[:problem_pieces], 1)
            repeats = min(left[length] for length in part)
        lengths = np.repeat(np.array(list(part), dtype=np.int64), list(part.values()))
        solution = solve(spark, lengths, capacity)
        filled = np.bincount(solution, lengths)
        whole = len(lengths) == sum(left.values())
        order = np.argsort(solution, kind="stable")
        groups = np.split(lengths[order], np.cumsum(np.bincount(solution))[:-1])
        patterns = Counter(tuple(sorted(g.tolist())) for g, f in zip(groups, filled)
                           if whole or f >= 0.99 * np.median(filled))
        for pattern, times in patterns.items():
            used = Counter(pattern)
            plan.append((times * repeats, dict(used)))
            for length, n in used.items():
                left[length] -= n * times * repeats
        left = +left
    return plan


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """``pieces`` (``doc_id, start, length`` and any others) with ``sequence_id`` and ``offset``.

    ``length`` is from 1 to ``capacity``.
    """
    spark = pieces.sparkSession
    return place_pieces(pieces, capacity, lambda counts: plan_sequences(spark, counts, capacity))
