"""Tokenizer, stop words, stemmers and the possessive rule."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from reelindex.functions.porter import porter_stem
from reelindex.functions.snowball_russian import russian_stem
from reelindex.functions.text import ENGLISH_STOP_WORDS, RUSSIAN_STOP_WORDS, analysed_lists, osa_distance
from reelindex.operators.analysis import token_array
from reelindex.operators import analysis as A

PORTER = {
    "caresses": "caress", "ponies": "poni", "ties": "ti", "cats": "cat", "feed": "feed",
    "agreed": "agre", "plastered": "plaster", "motoring": "motor", "sing": "sing",
    "conflated": "conflat", "troubled": "troubl", "sized": "size", "hopping": "hop",
    "falling": "fall", "filing": "file", "happy": "happi", "sky": "sky",
    "relational": "relat", "conditional": "condit", "digitizer": "digit",
    "conformabli": "conform", "radicalli": "radic", "vietnamization": "vietnam",
    "sensibiliti": "sensibl", "triplicate": "triplic", "formative": "form",
    "electrical": "electr", "hopeful": "hope", "goodness": "good", "adjustment": "adjust",
    "adoption": "adopt", "homologous": "homolog", "effective": "effect", "controll": "control",
    "generalizations": "gener", "archaeology": "archaeolog", "lucas's": "lucas'",
    "is": "is", "иван": "иван",
}

RUSSIAN = {
    "вавиловка": "вавиловк", "вагнера": "вагнер", "вагонной": "вагон", "важная": "важн",
    "важнее": "важн", "важнейшие": "важн", "важничаешь": "важнича", "вбежала": "вбежа",
    "веселость": "весел", "вдохновение": "вдохновен", "ведь": "вед", "весенние": "весен",
    "читавшись": "чита", "книгами": "книг", "войны": "войн", "петров": "петр",
    "иван": "ива", "отличнейшему": "отличн", "звёздные": "звездн",
}


def test_porter_published_examples():
    assert {w: porter_stem(w) for w in PORTER} == PORTER


def test_russian_published_examples():
    assert {w: russian_stem(w) for w in RUSSIAN} == RUSSIAN


def test_stop_word_lists():
    assert len(ENGLISH_STOP_WORDS) == 33 and len(set(ENGLISH_STOP_WORDS)) == 33
    assert len(RUSSIAN_STOP_WORDS) == 151 and "между" in RUSSIAN_STOP_WORDS


def test_osa_distance_counts_adjacent_swaps_once():
    assert osa_distance("camp", "capm") == 1
    assert osa_distance("ca", "abc") == 3
    assert osa_distance("bold", "old") == 1
    assert osa_distance("жук", "жёк") == 1


def test_tokenizer_and_analysis(spark):
    text = "Hello World's N.A. don’t x_y 42 café Ёлка ВОЙНЫ -- The runners' camps"
    df = spark.createDataFrame([(1, text)], "id int, value string")
    tokens = [r["token"] for r in A.tokenize(df).orderBy("position").collect()]
    assert tokens == ["hello", "world's", "n.a", "don’t", "x_y", "42", "café", "ёлка", "войны",
                      "the", "runners", "camps"]
    terms = df.select(A.analyzed_terms(F.col("value")).alias("t")).collect()[0]["t"]
    assert terms == ["hello", "world'", "n.a", "don’t", "x_y", "42", "café", "елк", "войн",
                     "runner", "camp"]


def test_upper_case_text_gives_the_same_terms(spark):
    text = "Lucas's Journeys and ЗВЁЗДНЫЕ войны of the Generalizations"
    df = spark.createDataFrame([(text,), (text.upper(),)], "value string")
    a, b = [r["t"] for r in df.select(A.analyzed_terms(F.col("value")).alias("t")).collect()]
    assert a == b


def test_possessive_rule(spark):
    df = spark.createDataFrame([("dog's",), ("dog’s",), ("dog＇s",), ("dogs'",), ("dog",)], "t string")
    out = [r[0] for r in df.select(A.strip_possessive(F.col("t"))).collect()]
    assert out == ["dog", "dog", "dog", "dogs'", "dog"]


def test_long_run_of_dotted_parts(spark):
    text = ".".join(["ab"] * 50_000)
    tokens = spark.createDataFrame([(text,), ("a..b 'c' d'e f. ’g",)], "t string").select(token_array(F.col("t")).alias("x"))
    assert [r["x"] for r in tokens.collect()] == [[text], ["a", "b", "c", "d'e", "f", "g"]]


def test_terms_of_long_documents_take_little_memory():
    words = [f"word{i} The running" for i in range(500)]
    lists = pa.array([None, [], ["the"], *[" ".join(words).lower().split()] * 400])
    tracemalloc.start()
    found = analysed_lists(lists)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.to_pylist()[:3] == [None, [], []]
    assert found[3].as_py() == found[402].as_py() == [t for i in range(500) for t in (f"word{i}", "run")]
    assert peak < 16_000_000  # 600,000 tokens would take over 30 MB as Python strings
    assert analysed_lists(lists.slice(2, 2)).to_pylist() == found.to_pylist()[2:4]
