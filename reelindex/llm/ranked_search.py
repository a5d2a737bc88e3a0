"""Exact ranked search of all documents for a table of items, by a dual-tree search.

A document's coordinate for a term is what the term adds to its score before
the term's weight. In blocks of documents, similar ones are put side by side
under a binary tree whose nodes hold the greatest coordinates below them; the
items lie under a second tree, whose nodes hold the greatest weights. The
search goes down both trees together: the product of two nodes bounds every
score between them, so a pair of nodes is passed over when that bound lies
below the weakest kth score among the node's items. Nothing that could enter a
ranking is passed over.

Terms are runs of ASCII letters, digits and all characters beyond ASCII, with
A-Z in lower case. Items go through the documents in blocks of bounded size,
so that their number is free.

Defined cases: a null text has no terms; documents without terms are never
found; documents without an id count in the statistics but are not ranked;
repeated documents are ranked each on its own; items of one id count as one
item with the terms of all; an item without terms finds nothing.
"""

from __future__ import annotations

from collections import Counter
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import staged

ITEM_TERMS = 300_000  # terms of the items that are searched in one pass over the documents
NODE_TERMS = 4096       # terms of the items under one tree, unless one item has more
BLOCK_DOCS = 2048
LEAF_DOCS = 8
COUNTS = "doc_id long, n long, terms array<int>, times array<long>"

# Every byte that separates terms becomes a space, A-Z become a-z.
_FOLD = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in UTF-8, with repeats."""
    return (text or "").encode().translate(_FOLD).split()


def item_blocks(items: DataFrame, limit: int = ITEM_TERMS) -> Iterator[dict[int, set[bytes]]]:
    """The distinct terms of every item, in blocks of about ``limit`` terms or one larger item."""
    rows = items.select("item_id", "text").repartition("item_id").sortWithinPartitions("item_id").toLocalIterator()
    block, size = {}, 0
    for row in rows:
        terms = set(terms_of(row["text"]))
        if size + len(terms) > limit and block and row["item_id"] not in block:
            yield block
            block, size = {}, 0
        own = block.setdefault(row["item_id"], set())
        size += len(terms - own)
        own |= terms
    if block:
        yield block


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document its number of terms, and which of ``vocabulary`` it holds how many times."""
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("terms", pa.list_(pa.int32())),
                        ("times", pa.list_(pa.int64()))])

    def count(batches):
        for batch in batches:
            for at in range(0, len(batch), 1000):
                ids, texts = batch.slice(at, 1000).columns
                rows = []
                for text in texts:
                    terms = terms_of(text.as_py())
                    found = [(vocabulary[t], n) for t, n in Counter(terms).items() if t in vocabulary]
                    rows.append((len(terms), [t for t, _ in found], [n for _, n in found]))
                n, terms, times = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [ids.cast(pa.int64()), *[pa.array(c, f.type) for c, f in zip((n, terms, times), list(schema)[1:])]],
                    schema=schema)

    return docs.select("doc_id", "text").mapInArrow(count, COUNTS)


def levels(rows: np.ndarray, leaf: int = 1) -> list[np.ndarray]:
    """The greatest coordinates of each node, from the root down to nodes of ``leaf`` rows."""
    found = [np.maximum.reduceat(rows, np.arange(0, len(rows), leaf), axis=0)]
    while len(found[-1]) > 1:
        found.append(np.maximum.reduceat(found[-1], np.arange(0, len(found[-1]), 2), axis=0))
    return found[::-1]


def similar_order(rows: np.ndarray, leaf: int, directions: int = 32) -> np.ndarray:
    """An order that puts similar rows under one node: halves by which of two distant rows is nearer."""
    points = rows @ np.random.default_rng(0).standard_normal((rows.shape[1], directions))
    order, ranges = np.arange(len(rows)), [(0, len(rows))]
    while ranges:
        low, high = ranges.pop()
        if high - low <= leaf:
            continue
        own = points[order[low:high]]
        first = own[np.argmax(((own - own[0]) ** 2).sum(axis=1))]
        second = own[np.argmax(((own - first) ** 2).sum(axis=1))]
        order[low:high] = order[low:high][np.argsort(own @ (second - first), kind="stable")]
        middle = low + leaf * (1 << ((high - low - 1) // leaf).bit_length() - 1)
        ranges += [(low, middle), (middle, high)]
    return order


def _products(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Exact integer products: a weight times a coordinate stays below 2**36, so 65,536 terms fit a double."""
    return sum((one[:, a:a + 65_536] @ other[:, a:a + 65_536].T).astype(np.int64)
               for a in range(0, one.shape[1], 65_536))


class ItemTree:
    """Some items, the tree over them, and the best documents found so far for each."""

    def __init__(self, names: list[int], weights: np.ndarray, k: int):
        order = similar_order(weights, 1)
        self.names, self.weights, self.k = [names[i] for i in order], weights[order], k
        self.levels = levels(self.weights)
        self.scores = np.zeros((len(names), k), dtype=np.int64)
        self.docs = np.zeros((len(names), k), dtype=np.int64)

    def weakest(self, level: int) -> np.ndarray:
        """Per node of a level, the smallest kth score of its items (a score of 0 is no match)."""
        width = 1 << (len(self.levels) - 1 - level)
        return np.minimum.reduceat(self.scores[:, -1], np.arange(0, len(self.scores), width))

    def search(self, coordinates: np.ndarray, doc_ids: np.ndarray) -> None:
        """Take a block of documents into account."""
        order = similar_order(coordinates, LEAF_DOCS)
        coordinates, doc_ids = coordinates[order], doc_ids[order]
        doc_levels = levels(coordinates, LEAF_DOCS)
        item_level = doc_level = 0
        alive = np.ones((1, 1), dtype=bool)
        while True:
            rows, columns = np.flatnonzero(alive.any(axis=1)), np.flatnonzero(alive.any(axis=0))
            if not len(rows):
                return
            bounds = np.zeros(alive.shape, dtype=np.int64)
            bounds[np.ix_(rows, columns)] = _products(
                self.levels[item_level][rows], doc_levels[doc_level][columns])
            alive &= bounds >= np.maximum(self.weakest(item_level), 1)[:, None]
            last_items, last_docs = item_level == len(self.levels) - 1, doc_level == len(doc_levels) - 1
            if last_items and last_docs:
                break
            if not last_items:
                item_level += 1
                alive = np.repeat(alive, 2, axis=0)[:len(self.levels[item_level])]
            if not last_docs:
                doc_level += 1
                alive = np.repeat(alive, 2, axis=1)[:, :len(doc_levels[doc_level])]
        for item in np.flatnonzero(alive.any(axis=1)):
            leaves = np.flatnonzero(alive[item])
            leaves = leaves[np.argsort(-bounds[item, leaves], kind="stable")]
            for at in range(0, len(leaves), 2 * self.k // LEAF_DOCS + 1):
                part = leaves[at:at + 2 * self.k // LEAF_DOCS + 1]
                if bounds[item, part[0]] < self.scores[item, -1]:
                    break
                rows = (part[:, None] * LEAF_DOCS + np.arange(LEAF_DOCS)).ravel()
                self._rank(item, rows[rows < len(doc_ids)], coordinates, doc_ids)

    def _rank(self, item: int, rows: np.ndarray, coordinates: np.ndarray, doc_ids: np.ndarray) -> None:
        own = np.flatnonzero(self.weights[item])
        new = _products(self.weights[item:item + 1, own], coordinates[np.ix_(rows, own)])[0]
        keep = new >= max(1, self.scores[item, -1])
        scores = np.concatenate([self.scores[item], new[keep]])
        docs = np.concatenate([self.docs[item], doc_ids[rows[keep]]])
        best = np.lexsort((docs, -scores))[:self.k]
        self.scores[item], self.docs[item] = scores[best], docs[best]


def item_trees(items: dict[int, set[bytes]], vocabulary: dict[bytes, int], weight: np.ndarray,
               k: int) -> list[tuple[np.ndarray, ItemTree]]:
    """Trees over groups of items, each with the sorted numbers of the terms it uses."""
    rest, trees = iter(sorted(items.items(), key=lambda i: (i[0] is None, i[0] or 0))), []
    item = next(rest, None)
    while item is not None:
        group, used = [], set()
        while item is not None and (not group or len(used | item[1]) <= NODE_TERMS):
            group.append(item)
            used |= item[1]
            item = next(rest, None)
        own = np.array(sorted(vocabulary[t] for t in used), dtype=np.int64)
        rows = np.zeros((len(group), len(own)))
        for row, (_, terms) in zip(rows, group):
            at = np.searchsorted(own, sorted(vocabulary[t] for t in terms))
            row[at] = weight[own[at]]
        trees.append((own, ItemTree([name for name, _ in group], rows, k)))
    return trees


def search(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """``item_id, rank, doc_id, score`` of the ``k`` best documents for every item, scores above 0 only.

    With N documents that have terms, L terms in all, a document's n terms and
    ``df`` documents with a term, a term found ``tf`` times adds
    ``floor(1000 ln((2N + 2) / (2 df + 1))) * (10**9 tf div (1000 tf + 20 m))``,
    where ``m = 50 + 50 n N div L``. Equal scores are ranked by the smaller ``doc_id``.
    """
    found = None
    for block in item_blocks(items):
        part = _search_block(docs, block, k)
        if part is not None:
            found = part if found is None else found.unionByName(part)
    if found is None:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return found


def _search_block(docs: DataFrame, items: dict[int, set[bytes]], k: int) -> DataFrame | None:
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*items.values())))}
    counted = staged(term_counts(docs, vocabulary), "term-counts").where("n > 0")
    total = counted.agg(F.count("*").alias("docs"), F.sum("n").alias("terms")).first()
    if not total["docs"] or not vocabulary:
        return None
    weight = np.zeros(len(vocabulary))
    for term, weighted in counted.select(F.explode("terms").alias("term")).groupBy("term").agg(
            F.floor(1000 * F.log((2 * F.lit(total["docs"]) + 2) / (2 * F.count("*") + 1))).alias("w")).collect():
        weight[term] = weighted

    def rank(batches):
        trees = item_trees(items, vocabulary, weight, k)
        for batch in batches:
            for at in range(0, len(batch), BLOCK_DOCS):
                doc_ids, n, terms, times = batch.slice(at, BLOCK_DOCS).columns
                length = 50 + 50 * n.to_numpy() * total["docs"] // total["terms"]
                row = np.repeat(np.arange(len(n)), terms.value_lengths().to_numpy())
                term, tf = terms.flatten().to_numpy(), times.flatten().to_numpy()
                part = 1_000_000_000 * tf // (1000 * tf + 20 * length[row])
                for own, tree in trees:
                    place = np.searchsorted(own, term)
                    place[place == len(own)] = 0
                    hit = own[place] == term
                    coordinates = np.zeros((len(n), len(own)))
                    coordinates[row[hit], place[hit]] = part[hit]
                    tree.search(coordinates, doc_ids.to_numpy())
        for _, tree in trees:
            for name, scores, ids in zip(tree.names, tree.scores, tree.docs):
                size = int((scores > 0).sum())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * size, pa.int64()), pa.array(ids[:size]), pa.array(scores[:size])],
                    names=["item_id", "doc_id", "score"])

    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (counted.where("doc_id is not null").mapInArrow(rank, "item_id long, doc_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
