"""Small made-up documents for the tests, odd ones included."""

from __future__ import annotations

import random

SYLLABLES = "th an er on re he in ed nd ha at en es or ti st it is ou ar".split()
SCHEMA = "doc_id long, text string, doc string, id int, n_chars long"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n))


def odd_texts(rng: random.Random) -> list[str | None]:
    """Null, empty, blank, very long, repeated and oddly spaced texts."""
    same = sentence(rng, 60)
    return [None, "", "  \n\t ", "a", same, same, same.upper(), "x" * 50_000, sentence(rng, 20_000),
            "  double  spaces \r\n and\ttabs\x0b", "Ünïcödé Straße 中文 𝒳 é İstanbul", "a\x00b   wide space",
            "1.2.3.4 " * 300, "<|endoftext|> in <|startoftext|>text<|endoftext|>"]


def documents(spark, texts: list[str | None]):
    """The texts as rows with two more columns, whose names operators use themselves."""
    return spark.createDataFrame([(i, t, "doc", i % 3, None) for i, t in enumerate(texts)], SCHEMA)
