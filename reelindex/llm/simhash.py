"""Near-duplicate documents by SimHash and a self-join of the fingerprints' binary trie.

Defined cases: a null, empty or blank text has fingerprint zero and is linked
like any other; repeated rows each keep their own row; a null ``doc_id`` keeps
its row and never names a component unless every id in it is null. Other
columns of the input are not read.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import components, staged

BLOCKS = 6
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text, as a signed integer.

    A bit is 1 if it is set in over half of the XXH64 (seed 42) values of the
    word shingles, repeats included. ASCII capitals count as small letters.
    """
    import xxhash

    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(shingle_words))))
    if len(tokens) < shingle_words:
        shingles = iter([b" ".join(tokens)])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), SHINGLES_AT_ONCE):
        part = np.array(hashes[at:at + SHINGLES_AT_ONCE], dtype=">u8")
        ones += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def trie_links(values: list[int], budget: int, bits: int = 64) -> list[tuple[int, int]]:
    """Links that connect every two distinct values within ``budget`` differing bits.

    The sorted values are a binary trie: a node is the range that shares its
    upper bits. Pairs of nodes are walked together, adding up the bits in which
    they differ; a pair over the budget is left with all below it. A link
    between values that are already connected is not repeated.
    """
    parent = list(range(len(values)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    def halves(lo: int, hi: int, bit: int) -> list[tuple[int, int, int]]:
        middle = bisect_left(values, ((values[lo] >> bit) | 1) << bit, lo, hi)
        return [(lo, middle, 0)] * (middle > lo) + [(middle, hi, 1)] * (hi > middle)

    links = []
    pairs = [(0, len(values), 0, len(values), bits - 1, 0)] if values else []
    while pairs:
        a, a_end, b, b_end, bit, errors = pairs.pop()
        if a_end - a == 1 and b_end - b == 1:
            if a != b and errors + ((values[a] ^ values[b]) & ((1 << (bit + 1)) - 1)).bit_count() <= budget:
                x, y = root(a), root(b)
                if x != y:
                    parent[max(x, y)] = min(x, y)
                    links.append((values[a], values[b]))
            continue
        left = halves(a, a_end, bit)
        if (a, a_end) == (b, b_end):
            pairs += [(x, y, x, y, bit - 1, errors) for x, y, _ in left]
            if len(left) == 2 and errors < budget:
                pairs.append((*left[0][:2], *left[1][:2], bit - 1, errors + 1))
            continue
        for x, x_end, p in left:
            for y, y_end, q in halves(b, b_end, bit):
                if errors + (p ^ q) <= budget:
                    pairs.append((x, x_end, y, y_end, bit - 1, errors + (p ^ q)))
    return links


def near_fingerprints(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``a, b`` that connect all distinct values of ``fingerprint`` within ``max_bits`` bits.

    The 64 bits are cut into six blocks. Two values within the budget agree on
    ``6 - max_bits`` whole blocks, so each choice of that many blocks names one
    subtree of a trie that reads those blocks first, and every subtree is
    joined with itself on its own. A subtree holds distinct values that differ
    only in the blocks left over, so for two bits it is bounded by 2^22 values
    however many documents there are.
    """
    edges = [round(64 * i / BLOCKS) for i in range(BLOCKS + 1)]
    block = [((1 << (hi - lo)) - 1) << lo for lo, hi in zip(edges, edges[1:])]
    masks = [sum(c) for c in combinations(block, BLOCKS - max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    subtrees = (
        fingerprints.select("fingerprint").distinct()
        .select("fingerprint", F.posexplode(F.array(*[F.lit(m) for m in signed])).alias("trie", "mask"))
        .groupBy("trie", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("top"))
        .agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1).select("members"))

    def join(batches):
        for batch in batches:
            found = []
            for members in batch["members"]:
                values = sorted(int(v) & (2**64 - 1) for v in members)
                found += trie_links(values, max_bits)
            pairs = np.array(found, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            yield pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})

    return subtrees.mapInPandas(join, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row of ``docs`` (``doc_id, text``).

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest ``doc_id`` that can be reached over links.
    ``fingerprint`` is a signed 64-bit integer.
    """
    def sign(batches):
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": np.array(
                [fingerprint(t, shingle_words) for t in batch["text"]], dtype=np.int64)})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    prints = staged(docs.select("doc_id", "text").mapInPandas(
        sign, f"doc_id {id_type}, fingerprint long"), "fingerprints")
    linked = components(near_fingerprints(prints, max_bits))
    classes = (
        prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
        .join(linked, F.col("fingerprint") == F.col("node"), "left")
        .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("class")))
    smallest = classes.groupBy("class").agg(F.min("first").alias("component_id"))
    return prints.join(classes.join(smallest, "class").select("fingerprint", "component_id"),
                       "fingerprint").select("doc_id", "fingerprint", "component_id")
