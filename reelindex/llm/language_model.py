"""Scores texts with a two-word language model kept as an Elias-Fano trie.

The first level holds the hashes of all words, the second, for each word, the
words seen after it. Both lie in files of the shared folder, split into shards
that as many tasks build, and are mapped into memory, so scoring reads only
the pages it needs. Probabilities are smoothed by absolute discounting and
stored as 16-bit steps of their logarithm; unseen words share the mass that
discounting frees.

Defined cases: a null or empty text is just the end token; a null ``doc_id``
counts as an empty one in the choice of held-out rows; repeated rows count as
often as they occur; without training rows the model knows no word.
"""

from __future__ import annotations

import os
from collections import defaultdict
from functools import lru_cache
from typing import Iterator
from urllib.parse import urlparse

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import new_run_dir, ship_package
from .elias_fano import load_array, load_sequence, save_array, save_sequence
from .tokens import row_slices

END = b"\n"
DISCOUNT = 0.75
SHARD_BYTES = 16_000_000
PART_CHARS = 8_000_000  # text whose words are held in memory at once
STEP = 16 / 65535  # of log10 probability, for codes from 0 to 65535


def quantise(log10: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(-log10 / STEP), 0, 65535).astype(np.uint16)


def tokens(texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, each text's tokens as positions among them, and the first token of each text."""
    import xxhash

    index = defaultdict()
    index.default_factory = index.__len__
    parts = []
    for text in texts:
        found = (text or "").encode().lower().split()
        found.append(END)
        parts.append(np.fromiter(map(index.__getitem__, found), np.int32, len(found)))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, index), np.uint64, len(index))
    starts = np.cumsum([0] + [len(p) for p in parts])[:-1]
    return hashes, np.concatenate(parts) if parts else np.empty(0, np.int32), starts


class Trie:
    """The stored levels; words are numbered in the order of their hashes."""

    def __init__(self, path: str, firsts: tuple[int, ...], total: int):
        self.path, self.firsts, self.total = path, np.array(firsts), total
        self.shards, self.vocabulary = len(firsts) - 1, firsts[-1]
        self.open: dict[tuple[str, int], tuple] = {}

    def _level(self, name: str, shard: int, arrays: tuple[str, ...], sequences: tuple[str, ...]) -> tuple:
        if (name, shard) not in self.open:
            at = f"{self.path}/{name}-{shard}"
            self.open[name, shard] = (*(load_sequence(f"{at}-{s}") for s in sequences),
                                      *(load_array(f"{at}-{a}.npy") for a in arrays))
        return self.open[name, shard]

    def words(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each word, or -1, and its count in training."""
        ids, counts = np.full(len(hashes), -1, dtype=np.int64), np.zeros(len(hashes), dtype=np.int64)
        shard = word_shard(hashes, self.shards)
        for s in np.unique(shard):
            if self.firsts[s + 1] > self.firsts[s]:
                own = np.flatnonzero(shard == s)
                level, count = self._level("words", s, ("counts",), ("hashes",))
                at = level.find(hashes[own])
                own, at = own[at >= 0], at[at >= 0]
                ids[own], counts[own] = self.firsts[s] + at, count[at]
        return ids, counts

    def counts(self, ids: np.ndarray) -> np.ndarray:
        """The training counts of words by their number."""
        found = np.empty(len(ids), dtype=np.int64)
        shard = np.searchsorted(self.firsts, ids, "right") - 1
        for s in np.unique(shard):
            own = shard == s
            found[own] = self._level("words", s, ("counts",), ("hashes",))[1][ids[own] - self.firsts[s]]
        return found

    def word_log10(self, counts: np.ndarray) -> np.ndarray:
        """Without context; all unseen words together have the mass taken from the seen ones."""
        unseen = max(DISCOUNT * self.vocabulary, 1)
        total = max(self.total, 1)
        return np.log10(np.where(counts > 0, counts - DISCOUNT, unseen) / total)

    def after(self, context: np.ndarray, word: np.ndarray, alone: np.ndarray) -> np.ndarray:
        """The log10 probability of each known-or-unknown word after a word; ``alone`` is that without context.

        The words after a context are stored relative to the last number before
        them, so the whole level is one increasing sequence.
        """
        result = alone.copy()
        shard = np.where(context >= 0, context * self.shards // max(1, self.vocabulary), -1)
        for s in np.unique(shard[shard >= 0]):
            own = np.flatnonzero(shard == s)
            first = -(-int(s) * self.vocabulary // self.shards)
            pointers, words, codes, backoff = self._level("pairs", s, ("codes", "backoff"), ("pointers", "words"))
            local = context[own] - first
            result[own] -= backoff[local] * STEP
            begin = pointers.get(local).astype(np.int64)
            before = np.where(begin > 0, words.get(np.maximum(begin - 1, 0)), 0) if words.size else begin
            seen = np.flatnonzero((word[own] >= 0) & (begin < pointers.get(local + 1).astype(np.int64)))
            at = words.find(before[seen].astype(np.int64) + word[own][seen] + 1)
            inside = (at >= begin[seen]) & (at < pointers.get(local[seen] + 1).astype(np.int64))
            result[own[seen[inside]]] = codes[at[inside]] * -STEP
        return result


@lru_cache(maxsize=1)
def opened(path: str, firsts: tuple[int, ...], total: int) -> Trie:
    """The trie, with the files that earlier tasks of the same Python worker have mapped."""
    return Trie(path, firsts, total)


def word_shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    return ((hashes >> np.uint64(40)) * np.uint64(shards) >> np.uint64(24)).astype(np.int64)


def shared_path(spark) -> str:
    """A new folder under the shared one, as executors open it."""
    url = urlparse(new_run_dir(spark, "language-model"))
    if url.scheme not in ("", "file"):
        raise ValueError("the model is mapped into memory: spark.checkpoint.dir must be a folder "
                         f"that all executors mount, not {url.scheme}://")
    os.makedirs(url.path)
    return url.path


def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of all batches in parts of a bounded amount of text, or one longer text."""
    return (part for batch in batches for part in row_slices(batch, PART_CHARS))


def summed(counts: DataFrame, key: str) -> DataFrame:
    """One row for each ``key`` of a ``shard``, in the partition that the shard goes to."""
    return counts.repartition("shard").groupBy("shard", key).agg(F.sum("n").alias("n"))


def train(docs: DataFrame, shards: int | None = None) -> tuple[str, tuple[int, ...], int]:
    """Build the trie from ``text`` of ``docs``; returns the arguments of ``Trie``.

    Each of ``shards`` groups holds an equal range of the words or of their
    successors in memory; unless given, there is one for every ``SHARD_BYTES`` of text.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shards = shards or 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SHARD_BYTES
    path = shared_path(spark)

    def count_words(batches):
        for batch in parts(batches):
            hashes, ids, _ = tokens(batch["text"])
            yield pd.DataFrame({"shard": word_shard(hashes, shards), "hash": hashes.view(np.int64),
                                "n": np.bincount(ids, minlength=len(hashes))})

    def store_words(rows: pd.DataFrame) -> pd.DataFrame:
        shard = int(rows["shard"].iloc[0])
        hashes, at = np.unique(rows["hash"].to_numpy().view(np.uint64), return_inverse=True)
        counts = np.bincount(at, rows["n"]).astype(np.int64)
        save_sequence(f"{path}/words-{shard}-hashes", hashes)
        save_array(f"{path}/words-{shard}-counts.npy", counts)
        return pd.DataFrame({"shard": [shard], "words": [len(hashes)], "n": [counts.sum()]})

    stored = summed(docs.select("text").mapInPandas(count_words, "shard long, hash long, n long"), "hash").groupBy(
        "shard").applyInPandas(store_words, "shard long, words long, n long").collect()
    sizes = {r["shard"]: r["words"] for r in stored}
    firsts = tuple(np.cumsum([0] + [sizes.get(s, 0) for s in range(shards)]).tolist())
    model = (path, firsts, sum(r["n"] for r in stored))
    vocabulary = firsts[-1]

    def count_pairs(batches):
        trie = opened(*model)
        for batch in parts(batches):
            hashes, ids, starts = tokens(batch["text"])
            known = trie.words(hashes)[0]
            end = trie.words(tokens([None])[0])[0]
            word = known[ids]
            context = np.concatenate([end, word])[:-1]
            context[starts] = end
            pairs, n = np.unique(context << 32 | word, return_counts=True)
            yield pd.DataFrame({"shard": (pairs >> 32) * shards // vocabulary, "pair": pairs, "n": n})

    def store_pairs(rows: pd.DataFrame) -> pd.DataFrame:
        shard = int(rows["shard"].iloc[0])
        trie = opened(*model)
        first, end = -(-shard * vocabulary // shards), -(-(shard + 1) * vocabulary // shards)
        pairs, at = np.unique(rows["pair"].to_numpy(), return_inverse=True)
        n = np.bincount(at, rows["n"])
        context, word = (pairs >> 32) - first, pairs & 0xFFFFFFFF
        followers = np.bincount(context, minlength=end - first)
        total = np.bincount(context, n, end - first)
        pointers = np.concatenate([[0], np.cumsum(followers)])
        free = np.where(total > 0, DISCOUNT * followers / np.maximum(total, 1), 1.0)
        alone = 10 ** trie.word_log10(trie.counts(word))
        last = np.zeros(end - first, dtype=np.int64)
        last[followers > 0] = word[pointers[1:][followers > 0] - 1] + 1
        save_sequence(f"{path}/pairs-{shard}-pointers", pointers)
        save_sequence(f"{path}/pairs-{shard}-words", word + 1 + (np.cumsum(last) - last)[context])
        save_array(f"{path}/pairs-{shard}-codes.npy", quantise(np.log10(
            (n - DISCOUNT) / total[context] + free[context] * alone)))
        save_array(f"{path}/pairs-{shard}-backoff.npy", quantise(np.log10(free)))
        return pd.DataFrame({"shard": [shard]})

    if vocabulary:
        summed(docs.select("text").mapInPandas(count_pairs, "shard long, pair long, n long"), "pair").groupBy(
            "shard").applyInPandas(store_pairs, "shard long").collect()
    return model


def score(docs: DataFrame, model: tuple[str, tuple[int, ...], int]) -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` of every row of ``docs`` (``doc_id, text``).

    ``score`` is the model's log10 probability of the text, ``base_score`` that
    of single words with one added to every count.
    """
    def run(batches):
        trie = opened(*model)
        for batch in parts(batches):
            hashes, ids, starts = tokens(batch["text"])
            known, counts = trie.words(hashes)
            base = np.log10((counts + 1) / (trie.total + trie.vocabulary + 1))
            context = np.concatenate([ids[:1], ids])[:-1]
            context[starts] = ids[-1]  # a text begins after an end
            pairs, at = np.unique(context.astype(np.int64) << 32 | ids, return_inverse=True)
            context, word = pairs >> 32, pairs & 0xFFFFFFFF
            order = np.argsort(known[context], kind="stable")
            value = np.empty(len(pairs))
            value[order] = trie.after(known[context[order]], known[word[order]], trie.word_log10(counts[word[order]]))
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "n_tokens": np.diff(np.append(starts, len(ids))),
                "n_known": np.add.reduceat((counts > 0).astype(np.int64)[ids], starts),
                "base_score": np.add.reduceat(base[ids], starts), "score": np.add.reduceat(value[at], starts)})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        run, f"doc_id {id_type}, n_tokens long, n_known long, base_score double, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: about one in seven, by a checksum of its id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 7 == 2
