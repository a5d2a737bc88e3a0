"""Personal data against plain expressions, licence notices against held-out variants.

All names, numbers and secrets here are made up for the tests.
"""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from reelindex.llm import license_classifier as lc
from reelindex.llm import personal_data as pd_

from .rows import documents, odd_texts, sentence

PLAIN = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def luhn(number: str) -> bool:
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(number))) % 10 == 0


def plain_spans(text: str | None) -> list[tuple]:
    found = []
    for kind, pattern in enumerate(PLAIN):
        for m in re.finditer(pattern, text or ""):
            number = re.sub("[^0-9]", "", m.group())
            if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in m.group().split("."))
                    or kind == 2 and 13 <= len(number) <= 19 and luhn(number)
                    or kind == 3 and 9 <= len(number) <= 15):
                found.append((kind, m.start(), m.end()))
    return found


PRIVATE = ["ann.lee+1@mail.example.com", "a@b.c@d.e", "a@b.c_d@e.fg", "x@y", "10.0.0.255", "1.2.3.4.5.6.7.8", "300.1.1.1",
           "0001.2.3.4", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (286) 555-5136", "+49 30 1234567+1 222 333 4444",
           "+12", "𝒳 4111111111111111", "a" * 3000 + "@", "1" * 3000, ".1" * 3000, "x@" + "a." * 3000 + "b"]


def test_fixed_spans_equal_plain_expressions(spark):
    rng = random.Random(1)
    texts = odd_texts(rng) + PRIVATE
    texts += [" ".join(rng.choices(PRIVATE[:14], k=5) + [sentence(rng, 5)]) for _ in range(60)]
    texts += ["".join(rng.choices("1234.@ -+ab", k=200)) for _ in range(60)]
    rows = {r["doc_id"]: r["_found"] for r in pd_.find(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        assert [tuple(s) for s in rows[i] if s["kind"] < 4] == plain_spans(text), repr(text)[:120]


def test_words_and_groups_of_digits_after_a_cue(spark):
    # These secrets are made up for the test.
    texts = ["my password: Sommernacht and more", "token: 4821", "secret: 123 45 6789 then", "API_KEY = 'abc'",
             "the password was lost, a token of 12 words", "no secret here: nothing", None, ""]
    rows = pd_.mask(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r["text"] for r in rows] == [
        "my password: <IDENTIFIER> and more", "token: <IDENTIFIER>", "secret: <IDENTIFIER> then", "API_KEY = <IDENTIFIER>",
        *texts[4:]]


def test_a_learned_label_tells_what_follows(spark):
    # These account numbers are made up for the test.
    texts = [f"password: {v} Account: {v}" for v in ("a1b2c3d4", "77 88 99", "zz-9-zz-9", "Q7Q7Q7Q", "55555x", "#9#9#9")]
    rows = pd_.mask(documents(spark, [*texts, "Account: new/77-form", "Chapter: new/77-text"])).orderBy("doc_id").collect()
    assert [r["text"] for r in rows[-2:]] == ["Account: <IDENTIFIER>", "Chapter: new/77-text"]


def test_one_text_of_very_many_numbers(spark):
    text = " ".join(f"n{i:06d}" for i in range(100_000))
    found = documents(spark, [text]).select(F.explode(pd_.candidates(F.col("text"))).alias("c")).select(
        F.count("*"), F.sum((F.col("c.start") % 8 == 0).cast("int")), F.max("c.end")).first()
    assert tuple(found) == (100_000, 100_000, len(text))


def test_patterns_discover_values_without_cue(spark):
    rng = random.Random(2)
    key = lambda: "".join(rng.choices("0123456789abcdef", k=29)) + "7"
    unseen = [key() for _ in range(3)]
    texts = [f"{sentence(rng, 9)} password={key()} {sentence(rng, 9)}" for _ in range(60)]
    texts += [f"{sentence(rng, 9)} {k} {sentence(rng, 9)}" for k in unseen] + ["chapter12 follows page1234"] * 9
    found = {r["doc_id"]: [r["text"][s["start"]:s["end"]] for s in r["_found"]] for r in pd_.find(documents(spark, texts)).collect()}
    assert [found[60 + i] for i in range(3)] == [[k] for k in unseen]
    assert found[65] == []


def test_masking(spark):
    docs = documents(spark, ["Write to ann@example.com or +1 (286) 555-5136.", None, "", "𝒳 10.0.0.1", "clean"])
    masked = pd_.mask(docs)
    assert masked.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in masked.collect()} == {
        0: "Write to <EMAIL> or <PHONE>.", 1: None, 2: "", 3: "𝒳 <IP>", 4: "clean"}
    assert pd_.mask(docs.limit(0)).count() == 0


def test_classifier_on_new_variants():
    rng = random.Random(3)
    model = lc.NoticeClassifier([sentence(rng, 12) for _ in range(300)])
    new = [(f, v) for f, texts in lc.NOTICES.items() for t in texts for v in lc.variants(t, np.random.default_rng(99), 20)]
    right = [(model.classify(v) or [None])[0] == f for f, v in new]
    assert sum(right) >= 0.9 * len(right)
    wrong = [t for t in ("The public library opens at nine.", "He took a free work permit.", sentence(rng, 30), "",
                         "License plates of 2020", "All the software notes") if model.classify(t)]
    assert wrong == []


def test_notices_in_documents(spark):
    rng = random.Random(4)
    texts = odd_texts(rng) + [f"{sentence(rng, 20)}\nReleased under the MIT License.\n{sentence(rng, 9)}"]
    rows = lc.find_notices(documents(spark, texts)).collect()
    assert [(r["doc_id"], r["line_no"], r["family"], texts[-1][r["start"]:r["end"]]) for r in rows] == [
        (len(texts) - 1, 1, "MIT", "Released under the MIT License.")]
    assert lc.find_notices(documents(spark, [])).count() == 0


def test_short_and_wrapped_notices(spark):
    rng = random.Random(5)
    header = ("# This program is free software: you can redistribute it\n# and/or modify it under the terms of the GNU\n"
              "# General Public License as published by\n# the Free Software Foundation.")
    texts = [f"{sentence(rng, 20)}\nAll rights reserved.\n{sentence(rng, 20)}", f"{sentence(rng, 9)}\n\n{header}\n\n{sentence(rng, 9)}",
             f"{sentence(rng, 9)}\n{header}\n{sentence(rng, 9)}", "MIT License\n\nCopyright 2020 Ann", "Her talk compared every MIT License ever seen."]
    rows = lc.find_notices(documents(spark, texts)).collect()
    assert sorted((r["doc_id"], r["line_no"], r["family"], texts[r["doc_id"]][r["start"]:r["end"]]) for r in rows) == [
        (0, 1, "All rights reserved", "All rights reserved."), (1, 2, "GPL", header), (2, 1, "GPL", header),
        (3, 0, "MIT", "MIT License")]


def test_a_value_counts_with_all_its_contexts(spark):
    # The keys are made up for the test.
    rng = random.Random(6)
    key = lambda: "".join(rng.choices("0123456789abcdef", k=29)) + "7a"
    hidden, plain = [key() for _ in range(10)], [key() for _ in range(200)]
    texts = [f"{sentence(rng, 5)} login password={key()}" for _ in range(60)]
    texts += [f"{sentence(rng, 5)} {k} {sentence(rng, 5)}" for k in plain + hidden * 5]
    texts += [f"{sentence(rng, 5)} login {k}" for k in hidden]
    rows = pd_.find(documents(spark, texts)).collect()
    found = {r["text"][s["start"]:s["end"]] for r in rows for s in r["_found"] if s["kind"] == 4}
    assert set(hidden) <= found and found.isdisjoint(plain)
