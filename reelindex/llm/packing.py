"""Packing tokenised documents into fixed-length sequences by minimum bin slack.

Documents are cut where a whole sequence is full. For the remaining lengths a
subset-sum search over bitsets finds the multiset that fills a sequence
closest to capacity, always with the longest length left, and repeats it as
often as the counts allow. Only the counts by length, at most one for each
length up to the capacity, reach the Spark driver.

Defined cases: a null or empty text has just the end token; repeated rows are
packed each on its own; an empty table gives no rows.
"""

from __future__ import annotations

from typing import Callable

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from . import tokens
from .common import staged


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """The token ids of each document, as ``tokens.token_pieces`` gives them, by a byte-level tokenizer file."""
    return tokens.token_pieces(docs, tokenizer_json, tokens.ByteLevelEncoder, capacity, end_id)


def fullest_multiset(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """Lengths, each with how often it is used, whose sum comes closest to ``capacity`` from below.

    The longest length available is always used once. Bit ``s`` of a bitset
    tells that the sum ``s`` can be reached; the bitsets before each length are
    kept, so that the counts can be traced back from the best sum.
    """
    longest = max(counts)
    room = capacity - longest
    window = (1 << (room + 1)) - 1
    reached, steps = 1, []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        available = min(counts[length] - (length == longest), room // length)
        part = 1
        while available > 0:
            part = min(part, available)
            steps.append((length, part, reached))
            reached |= (reached << (length * part)) & window
            available -= part
            part *= 2
        if reached >> room & 1:
            break
    used = {longest: 1}
    total = reached.bit_length() - 1
    for length, part, before in reversed(steps):
        if not before >> total & 1:
            total -= length * part
            used[length] = used.get(length, 0) + part
    return used


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """``(repeats, multiset)`` pairs that use up all ``counts``."""
    left, plan = dict(counts), []
    while left:
        used = fullest_multiset(left, capacity)
        repeats = min(left[length] // times for length, times in used.items())
        plan.append((repeats, used))
        for length, times in used.items():
            left[length] -= repeats * times
            if not left[length]:
                del left[length]
    return plan


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` (``doc_id, start, length`` and any others) with ``sequence_id`` and ``offset``.

    ``length`` is from 1 to ``capacity``.
    """
    return place_pieces(pieces, capacity, lambda counts: plan_sequences(counts, capacity))


def place_pieces(pieces: DataFrame, capacity: int,
                 planner: Callable[[dict[int, int]], list[tuple[int, dict[int, int]]]],
                 spread: int = 256) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` by the plan that ``planner`` makes of the counts by length.

    A plan lists ``(repeats, multiset of lengths)`` and uses up all counts.
    Pieces of one length are interchangeable, so each gets a number among its
    equals, counted in ``spread`` parts, and the plan says which place that number has.
    """
    stored = staged(pieces.withColumn("_part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(spread))), "pieces")
    cells = stored.groupBy("length", "_part").agg(F.count("*").alias("_rows"))
    offsets = cells.select(F.col("length").alias("_length"), F.col("_part").alias("_of"), F.coalesce(
        F.sum("_rows").over(Window.partitionBy("length").orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    counts = {r["length"]: r["n"] for r in stored.groupBy("length").agg(F.count("*").alias("n")).collect()}

    # One row for each length and multiset that uses it: from which number on, first sequence, uses, offset.
    rows, taken, sequence = [], dict.fromkeys(counts, 0), 0
    for repeats, used in planner(counts):
        offset = 0
        for length, times in used.items():
            rows.append((length, taken[length], sequence, times, offset))
            taken[length] += repeats * times
            offset += length * times
        sequence += repeats
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)
    first = np.searchsorted(table[:, 0], np.arange(capacity + 2))

    def place(batches):
        for batch in batches:
            length, number = batch["length"].to_numpy(), batch.pop("_number").to_numpy()
            row = np.empty(len(batch), dtype=np.int64)
            for n in np.unique(length):
                own = length == n
                row[own] = first[n] - 1 + np.searchsorted(table[first[n]:first[n + 1], 1], number[own], "right")
            _, start, sequence_id, times, offset = table[row].T
            batch["sequence_id"] = sequence_id + (number - start) // times
            batch["offset"] = offset + (number - start) % times * length
            yield batch

    numbered = stored.withColumn("_rank", F.row_number().over(
        Window.partitionBy("length", "_part").orderBy("doc_id", "start"))).join(
            offsets, (F.col("length") == F.col("_length")) & (F.col("_part") == F.col("_of"))).select(
                *pieces.columns, (F.col("_before") + F.col("_rank") - 1).alias("_number"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return numbered.mapInPandas(place, f"{schema}, sequence_id long, offset long")
