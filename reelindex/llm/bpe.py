"""Byte-pair encoding of whole texts through a pair occurrence index.

For the distinct words of a batch of documents, every pair of neighbouring
symbols is mapped to all its positions. The pairs are merged in ascending
rank, each at all its positions at once, and the lists of the pairs beside
them are updated. The tokenizer file supplies vocabulary, merges, normaliser
and word pattern; nothing is trained.

Defined cases: a null or empty text has no tokens and decodes to an empty
text; the strings of special tokens in a text become those tokens; repeated
rows are encoded alike.
"""

from __future__ import annotations

import json
import re
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame

from .tokens import row_slices

CACHED_CHARS = 20_000_000  # of ids and tokens kept for chunks already seen


class PairIndexEncoder:
    """Encodes with the merges of a word-level BPE tokenizer file (``tokenizer_json``)."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        spec = json.loads(tokenizer_json)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self.normalize = tokenizer.normalizer.normalize_str
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.end = spec["model"]["end_of_word_suffix"] or ""
        self.ids = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in (self.ids | self.special).items()}
        merges = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.ranks = {(a, b): rank for rank, (a, b) in enumerate(merges)}
        self.pairs = list(self.ranks)
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """The token ids of each word, written in the byte-level alphabet."""
        symbols: list[str | None] = []
        starts = []
        for word in words:
            starts.append(len(symbols))
            symbols += word
            symbols[-1] += self.end
            symbols.append(None)  # no pair spans two words
        before = list(range(-1, len(symbols) - 1))
        after = list(range(1, len(symbols) + 1))
        ranks, where = self.ranks, {}
        for i in range(len(symbols) - 1):
            rank = ranks.get((symbols[i], symbols[i + 1]))
            if rank is not None:
                where.setdefault(rank, []).append(i)
        active = list(where)
        heapify(active)
        while active:
            rank = heappop(active)
            left, right = self.pairs[rank]
            merged = left + right
            for i in sorted(where.pop(rank)):
                j = after[i]
                if symbols[i] != left or j >= len(symbols) or symbols[j] != right:
                    continue  # an earlier merge has used one of the two
                symbols[i], symbols[j] = merged, None
                after[i] = k = after[j]
                before[k] = i
                for at, pair in ((before[i], (symbols[before[i]], merged)), (i, (merged, symbols[k]))):
                    new = ranks.get(pair) if at >= 0 else None
                    if new is not None:
                        if new not in where:
                            where[new] = []
                            heappush(active, new)
                        where[new].append(at)
        found = []
        for i in starts:
            own = []
            while symbols[i] is not None:
                own.append(self.ids[symbols[i]])
                i = after[i]
            found.append(own)
        return found

    def encode_chunks(self, chunks: list[str]) -> list[list[int]]:
        """The token ids of texts without white space."""
        parts, index = [], {}
        for chunk in chunks:
            own = []
            for piece in self.specials.split(chunk) if self.specials else [chunk]:
                if piece in self.special:
                    own.append(-1 - self.special[piece])
                elif piece:
                    own += [index.setdefault(w, len(index)) for w, _ in self.split(self.normalize(piece))]
            parts.append(own)
        words = self.encode_words(list(index))
        return [[i for p in own for i in (words[p] if p >= 0 else [-1 - p])] for own in parts]


def encode(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id, n_tokens, ids, decoded`` of every row of ``docs`` (``doc_id, text``).

    ``ids`` are decimal numbers joined by one space; ``decoded`` joins their
    tokens in the same way, as the tokenizer does that has no decoder of its own.
    """
    def run(batches):
        encoder, known, size = PairIndexEncoder(tokenizer_json), {}, 0
        for batch in (part for whole in batches for part in row_slices(whole)):
            texts = [[c for c in re.split("[ \n]", t or "") if c] for t in batch["text"]]
            if size > CACHED_CHARS:
                known, size = {}, 0
            new = list({c for chunks in texts for c in chunks if c not in known})
            for chunk, ids in zip(new, encoder.encode_chunks(new)):
                known[chunk] = (len(ids), " ".join(map(str, ids)), " ".join([encoder.tokens[i] for i in ids]))
                size += len(chunk) + len(known[chunk][1]) + len(known[chunk][2])
            rows = []
            for chunks in texts:
                found = [f for c in chunks if (f := known[c])[0]]
                rows.append((sum(f[0] for f in found), " ".join([f[1] for f in found]),
                             " ".join([f[2] for f in found])))
            out = pd.DataFrame(rows, columns=["n_tokens", "ids", "decoded"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        run, f"doc_id {id_type}, n_tokens long, ids string, decoded string")
