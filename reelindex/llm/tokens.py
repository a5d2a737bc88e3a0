"""Token ids of whole texts, as bytes, by the content of a tokenizer file.

Merging is done by ``tiktoken``, whose ranks are the ids of the file: both
files number their tokens in the order of their merges. Texts or words that it
can't take go to the ``tokenizers`` library.
"""

from __future__ import annotations

import json
import os
import re
from typing import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

SLICE_CHARS = 2_000_000
CACHED_CHUNKS = 400_000
LONGEST_CACHED = 60
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD_END = "\x01"  # stands for the end-of-word suffix; letters never hold it
_LONG_RUN = re.compile(r"\s{1000}|\S{5000}")
_WORD_AND_MARKS = re.compile(r"(['\"(]?)([^\W\d_]+)([.,!?;:#$%&*)\"]*)")


def slices(texts: Iterable[str | None], chars: int = SLICE_CHARS) -> Iterator[list[str]]:
    """The texts (null: empty) in lists of about ``chars`` characters, or one text that is longer."""
    part, size = [], 0
    for text in texts:
        text = text or ""
        if part and size + len(text) > chars:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


def row_slices(batch: pd.DataFrame, chars: int = SLICE_CHARS) -> Iterator[pd.DataFrame]:
    """The rows of a batch in parts of about ``chars`` characters of their ``text``."""
    at = 0
    for part in slices(batch["text"], chars):
        yield batch.iloc[at:at + len(part)]
        at += len(part)


def _library(tokenizer_json: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _ranks(spec: dict, suffix: str) -> dict[bytes, int]:
    """The ids by the bytes of their tokens; ``suffix`` becomes ``WORD_END``."""
    # In these files printable bytes stand for themselves, the others for characters from 256 on.
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(plain))
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"] for t in spec["added_tokens"]}
    ranks = {}
    for token, number in spec["model"]["vocab"].items():
        if token not in special:
            ends = bool(suffix) and token.endswith(suffix)
            word = token[:-len(suffix)] if ends else token
            ranks[bytes(map(byte.__getitem__, word)) + (WORD_END.encode() if ends else b"")] = number
    return ranks


class ByteLevelEncoder:
    """Encodes with a byte-level tokenizer file that has no normaliser and no end-of-word suffix."""

    def __init__(self, tokenizer_json: str):
        import tiktoken

        spec = json.loads(tokenizer_json)
        self.library = _library(tokenizer_json)
        self.merger = tiktoken.Encoding("bytes", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=_ranks(spec, ""),
                                        special_tokens={t["content"]: t["id"] for t in spec["added_tokens"]})

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        return [np.array(self.library.encode(t, add_special_tokens=False).ids, dtype="<u4").tobytes()
                if _LONG_RUN.search(t) else
                self.merger.encode_to_numpy(t, allowed_special="all").astype("<u4").tobytes() for t in texts]


class WordEncoder:
    """Encodes with a word-level tokenizer file, whose tokens never span white space.

    Each distinct chunk between spaces is encoded once, and kept for later texts.
    """

    def __init__(self, tokenizer_json: str):
        import tiktoken

        spec = json.loads(tokenizer_json)
        self.library = _library(tokenizer_json)
        ranks = _ranks(spec, spec["model"]["end_of_word_suffix"])
        self.merger = tiktoken.Encoding("words", pat_str=f"[^{WORD_END}]+{WORD_END}", mergeable_ranks=ranks,
                                        special_tokens={})
        self.ends = np.zeros(max(ranks.values()) + 1, dtype=bool)
        self.ends[[n for token, n in ranks.items() if len(token) > 1 and token.endswith(WORD_END.encode())]] = True
        self.known: dict[str, bytes] = {"": b""}

    def _ids(self, text: str) -> bytes:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        if len(self.known) > CACHED_CHUNKS:
            self.known = {"": b""}
        split = [text.replace("\n", " ").split(" ") for text in texts]
        new = set().union(*split).difference(self.known)
        self._add(new)
        known = self.known
        found = [b"".join([known[c] for c in chunks]) for chunks in split]
        for chunk in new:
            if len(chunk) > LONGEST_CACHED:
                del known[chunk]
        return found

    def _add(self, chunks: set[str]) -> None:
        known, parts, words, marks = self.known, {}, set(), {""}
        for chunk in chunks:
            match = _WORD_AND_MARKS.fullmatch(chunk) if len(chunk) <= LONGEST_CACHED else None
            if match and match[1] != "'":
                parts[chunk] = match.groups()
                words.add(match[2])
                marks |= {match[1], match[3]}
            else:
                known[chunk] = self._ids(chunk)
        found, mark_ids = self._encode_words(list(words)), {m: self._ids(m) for m in marks}
        for chunk, (before, word, after) in parts.items():
            known[chunk] = mark_ids[before] + found[word] + mark_ids[after]

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        """The ids of words made of letters."""
        plain = self.library.normalizer.normalize_str(" ".join(words)).split(" ")
        letters = [i for i, w in enumerate(plain) if w.isalpha()]
        ids = self.merger.encode_to_numpy("".join([plain[i] + WORD_END for i in letters])).astype("<u4")
        cuts = [0, *(4 * (np.flatnonzero(self.ends[ids]) + 1)).tolist()]
        joint = ids.tobytes()
        found = {words[i]: joint[a:b] for i, a, b in zip(letters, cuts, cuts[1:])}
        return found | {w: self._ids(w) for w in words if w not in found}


def token_pieces(docs: DataFrame, tokenizer_json: str, encoder: type, capacity: int, end_id: int = 1) -> DataFrame:
    """The token ids of each document (``doc_id, text``), cut at multiples of ``capacity``.

    Returns ``doc_id, start, length, doc_tokens, ids``; ``ids`` holds
    little-endian unsigned 32-bit numbers, the last of a document is ``end_id``.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches):
        tokenizer = encoder(tokenizer_json)
        for batch in batches:
            at = 0
            for part in slices(batch["text"]):
                rows = []
                for doc_id, ids in zip(batch["doc_id"].iloc[at:at + len(part)], tokenizer.encode(part)):
                    ids += end
                    rows += [(doc_id, i // 4, min(capacity, (len(ids) - i) // 4), len(ids) // 4,
                              ids[i:i + 4 * capacity]) for i in range(0, len(ids), 4 * capacity)]
                at += len(part)
                yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "doc_tokens", "ids"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        cut, f"doc_id {id_type}, start long, length long, doc_tokens long, ids binary")
