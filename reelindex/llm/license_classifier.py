"""Licence notices found by a trained paragraph classifier.

A logistic regression over sparse word n-grams tells licence families apart.
It is trained on variants of known notices and, as the unknown class, on a
bounded sample of the corpus. Its temperature and threshold are set on
variants kept from training, and a prediction counts only if the paragraph
also resembles a notice of that family.

Defined cases: a paragraph is a run of lines that hold words, and a notice
takes one or more whole lines of it; null and empty texts have none; repeated
rows each report their notices.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Usual short notices of each family, as they stand in files and on pages.
NOTICES = {
    "Apache": ("Licensed under the Apache License, Version 2.0.",
               "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    "BSD": ("Released under the BSD License.",
            "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    "CC BY": ("Licensed under CC BY 4.0.",
              "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC BY-NC": ("Licensed under CC BY-NC 4.0.",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "CC BY-SA": ("Licensed under CC BY-SA 4.0.",
                 "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "CC0": ("Released under CC0 1.0.", "To the extent possible under law, the author has dedicated this work to the public domain under CC0 1.0 Universal."),
    "GPL": ("This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation."),
    "LGPL": ("Licensed under the GNU Lesser General Public License, version 3.",
             "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License."),
    "MIT": ("Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files."),
    "MPL": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
            "Licensed under the Mozilla Public License, version 2.0."),
    "All rights reserved": ("Copyright 2020 the authors. All rights reserved.", "All rights reserved. No part of this work may be reproduced.",
                            "All rights reserved."),
}
# Names that are notices where they stand alone, but not within a sentence.
NAMES = {"BSD": "BSD License", "GPL": "GNU General Public License", "LGPL": "GNU Lesser General Public License",
         "MIT": "MIT License", "MPL": "Mozilla Public License"}
LINE_GAIN = 3  # n-grams of a notice that each further line must add to it
UNKNOWN = "unknown"
WORD = re.compile(r"[^\W_]+")


def ngrams(text: str, longest: int = 3) -> set[str]:
    """The distinct word n-grams of a text, in small letters."""
    found = WORD.findall(text.lower())
    return {" ".join(found[i:i + n]) for n in range(1, longest + 1) for i in range(len(found) - n + 1)}


def variants(text: str, rng: np.random.Generator, count: int) -> list[str]:
    """A notice with some words left out, other numbers, or words around it."""
    tokens = text.split()
    out = [text]
    for _ in range(count - 1):
        kept = [re.sub(r"\d", lambda _: str(rng.integers(10)), w) if rng.random() < 0.2 else w
                for w in tokens if rng.random() > 0.06]
        out.append(" ".join(kept))
    return out


class NoticeClassifier:
    """Tells the licence family of a paragraph; ``others`` are paragraphs that are no notices."""

    def __init__(self, others: list[str], seed: int = 11, copies: int = 40, steps: int = 400):
        rng = np.random.default_rng(seed)
        self.families = [*NOTICES, UNKNOWN]
        self.templates = {f: [ngrams(t) for t in texts] for f, texts in NOTICES.items()}
        everyday = Counter(g for t in others for g in ngrams(t, 1))
        often = {g for g, n in everyday.items() if n > 0.01 * len(others)}
        known = sorted({g for ts in self.templates.values() for t in ts for g in t} - often)
        self.index = {g: i for i, g in enumerate(known)}
        self.words = {w for g in known for w in g.split()}
        self.names = {f: ngrams(t) for f, t in NAMES.items()}
        self.longest = max(len(WORD.findall(t)) for texts in NOTICES.values() for t in texts)
        rows = [(v, k) for k, f in enumerate(NOTICES) for t in NOTICES[f] for v in variants(t, rng, copies)]
        rows += [(t, self.families.index(f)) for f, t in NAMES.items() for _ in range(copies)]
        # Half notices and single words of them belong to no family.
        rows += [(w, len(NOTICES)) for w in sorted(self.words)] + [(t, len(NOTICES)) for t in ["", *others]]
        x = np.zeros((len(rows), len(known)))
        for i, (text, _) in enumerate(rows):
            x[i, [self.index[g] for g in ngrams(text) if g in self.index]] = 1
        y = np.array([k for _, k in rows])
        held = rng.random(len(rows)) < 0.2
        self.weights = self._train(x[~held], y[~held], len(self.families), steps)
        self._calibrate(x[held] @ self.weights[:-1] + self.weights[-1], y[held])

    @staticmethod
    def _train(x: np.ndarray, y: np.ndarray, classes: int, steps: int) -> np.ndarray:
        """Full-batch gradient steps with class balance; small weights are set to zero."""
        x = np.hstack([x, np.ones((len(x), 1))])
        target = np.eye(classes)[y]
        balance = (1 / np.bincount(y, minlength=classes).clip(1))[y][:, None]
        balance /= balance.mean()
        weights = np.zeros((x.shape[1], classes))
        for _ in range(steps):
            p = np.exp((z := x @ weights) - z.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            weights -= 2.0 * x.T @ ((p - target) * balance) / len(x)
            weights[:-1] = np.sign(weights[:-1]) * np.maximum(np.abs(weights[:-1]) - 1e-4, 0)
        return weights

    def _calibrate(self, scores: np.ndarray, y: np.ndarray) -> None:
        """The temperature with the best held-out likelihood, and a threshold above all held-out errors."""
        def probabilities(t: float) -> np.ndarray:
            e = np.exp((scores - scores.max(axis=1, keepdims=True)) / t)
            return e / e.sum(axis=1, keepdims=True)

        row = np.arange(len(y))
        self.temperature = min((0.1, 0.2, 0.35, 0.5, 0.75, 1.0, 1.5), key=lambda t: -np.log(
            probabilities(t)[row, y].clip(1e-12)).mean())
        p = probabilities(self.temperature)
        best = p.argmax(axis=1)
        wrong = p.max(axis=1)[(best != y) & (best != len(self.families) - 1)]
        self.threshold = float(np.clip(np.quantile(wrong, 0.95) if len(wrong) else 0.5, 0.5, 0.9))

    def classify(self, paragraph: str) -> tuple[str, float, float] | None:
        """``family, probability, similarity`` of a licence notice; None for anything else."""
        grams = ngrams(paragraph)
        known = [self.index[g] for g in grams if g in self.index]
        if not known:
            return None
        z = (self.weights[known].sum(axis=0) + self.weights[-1]) / self.temperature
        p = np.exp(z - z.max())
        p /= p.sum()
        family = self.families[int(p.argmax())]
        if family == UNKNOWN or p.max() < self.threshold:
            return None
        likeness = max(len(grams & t) / len(t) for t in self.templates[family])
        if name := self.names.get(family):
            likeness = max(likeness, len(grams & name) / len(grams | name))
        return (family, float(p.max()), likeness) if likeness >= 0.5 else None

    def notices(self, lines: list[str]) -> list[tuple]:
        """``first, last, family, probability, similarity`` of the notices in a paragraph, in order.

        A notice may be wrapped over several lines. Of overlapping ones, the most similar counts.
        """
        whole = ngrams(" ".join(lines))
        # No part of a paragraph holds more of a notice than all of it.
        if not any(2 * len(whole & t) >= len(t) for ts in (*self.templates.values(), self.names.values()) for t in ts):
            return []
        sizes = [len(WORD.findall(line)) for line in lines]
        found = []
        for first in range(len(lines)):
            n_words = 0
            for last in range(first, len(lines)):
                n_words += sizes[last]
                if last > first and n_words > 2 * self.longest:
                    break
                text = " ".join(lines[first:last + 1])
                if notice := self.classify(text):
                    grams = ngrams(text)
                    gain = max((len(grams & t) - LINE_GAIN * (last - first)) / len(t) for t in self.templates[notice[0]])
                    found.append((-max(gain, notice[2] if last == first else 0), last - first, first, last, *notice))
        chosen, taken = [], set()
        for _, _, first, last, *notice in sorted(found):
            if taken.isdisjoint(range(first, last + 1)):
                taken.update(range(first, last + 1))
                chosen.append((first, last, *notice))
        return sorted(chosen)


def find_notices(docs: DataFrame, sample_lines: int = 2000) -> DataFrame:
    """``doc_id, line_no, start, end, family, probability, similarity`` of every licence notice.

    ``line_no`` is that of its first line.
    ``docs`` has ``doc_id, text``. The unknown class is learned from at most
    ``sample_lines`` lines, chosen by a hash; lines that resemble a notice are left out of it.
    """
    sample = docs.select(F.explode(F.split("text", "\n")).alias("line")).where("trim(line) <> ''").orderBy(
        F.xxhash64("line"), "line").limit(sample_lines).collect()
    notices = [ngrams(t) for texts in NOTICES.values() for t in texts]
    others = [r["line"] for r in sample]
    others = [o for o in others if max(len((g := ngrams(o)) & t) / len(t) for t in notices) < 0.3]
    model = NoticeClassifier(others)

    def scan(batches):
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                start, places, lines = 0, [], []
                for line_no, line in enumerate([*(text or "").split("\n"), ""]):
                    if WORD.search(line):
                        places.append((line_no, start, start + len(line)))
                        lines.append(line)
                    elif lines:
                        # Without a word of some notice, the score is that of an empty text.
                        if not model.words.isdisjoint(WORD.findall(" ".join(lines).lower())):
                            rows += [(doc_id, places[first][0], places[first][1], places[last][2], *notice)
                                     for first, last, *notice in model.notices(lines)]
                        places, lines = [], []
                    start += len(line) + 1
            yield pd.DataFrame(rows, columns=["doc_id", "line_no", "start", "end", "family",
                                              "probability", "similarity"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        scan, f"doc_id {id_type}, line_no int, start long, end long, family string, "
              "probability double, similarity double")
