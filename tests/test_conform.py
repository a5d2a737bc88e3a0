"""Strict checking of raw JSON document requests. Bodies are made up for the test."""

from __future__ import annotations

import datetime as dt

from reelindex.operators.conform import classify_requests, latest_accepted

T0 = dt.datetime(2024, 1, 1)


def run(spark, rows):
    df = spark.createDataFrame(
        [(i, index, doc, body, T0 + dt.timedelta(seconds=i)) for i, (index, doc, body) in enumerate(rows)],
        "request_id long, index_name string, doc_id string, body string, sent_at timestamp")
    return classify_requests(df)


def reasons(out):
    return {r["request_id"]: r["reason"] for r in out["rejected"].collect()}


def test_reasons_in_order(spark):
    out = run(spark, [
        ("films", "x", '{"id": "x"}'),
        ("movies", "a", ""),
        ("movies", "b", "[1, 2]"),
        ("movies", "c", '{"id": "c", "modified": "2024"}'),
        ("movies", "d", '{"id": "d", "actors": [{"id": "p", "name": "n", "role": "actor"}]}'),
        ("movies", "e", '{"id": "e", "title": {"en": "x"}}'),
        ("movies", "f", '{"id": "f", "imdb_rating": "n/a"}'),
        ("movies", "g", '{"id": "g", "title": {"en": "x"}, "extra": 1}'),
        ("person", "h", '{"id": "h", "films": [{"id": "f", "role": "actor", "character": "x"}]}'),
        ("genre", "i", '{"id": "i", "name": ["x"]}'),
        ("movies", "j", '{"id": "j", "imdb_rating": "7.5", "director": "Solo", "genre": null, '
                        '"actors": [null, {"id": 5, "name": true}], "writers_names": ["a", null]}'),
        ("person", "k", '{"id": "k", "full_name": 12, "films": {"id": "f1"}}'),
    ])
    assert reasons(out) == {0: "unknown_index", 1: "malformed_json", 2: "malformed_json",
                            3: "undeclared_field", 4: "undeclared_field", 5: "bad_value",
                            6: "bad_value", 7: "undeclared_field", 8: "undeclared_field",
                            9: "bad_value"}
    movie = latest_accepted(out["movies"], "movies").where("doc_id = 'j'").collect()[0]
    assert movie["imdb_rating"] == 7.5
    assert movie["director"] == ["Solo"]
    assert movie["genre"] == []
    assert movie["actors"][0] is None and movie["actors"][1]["id"] == "5"
    assert movie["actors"][1]["name"] == "true"
    assert movie["writers_names"] == ["a", None]
    assert movie["title"] is None
    person = latest_accepted(out["person"], "person").collect()[0]
    assert person["full_name"] == "12" and person["films"][0]["id"] == "f1"
    assert list(person["films"][0]["role"]) == []


def test_latest_accepted_version_wins(spark):
    out = run(spark, [
        ("genre", "g", '{"id": "g", "name": "Old"}'),
        ("genre", "g", '{"id": "g", "name": "New"}'),
        ("genre", "g", '{"id": "g", "name": "Bad", "x": 1}'),
        ("genre", "G", '{"id": "G", "name": "Upper"}'),
    ])
    rows = {r["doc_id"]: r["name"] for r in latest_accepted(out["genre"], "genre").collect()}
    assert rows == {"g": "New", "G": "Upper"}


def test_text_after_the_object_is_refused(spark):
    good = '{"id":"a","name":"x"}'
    out = run(spark, [("genre", "a", body) for body in (
        good, good + " trailing", good + good, good + ",1", good + "]", f" {good}\n")])
    assert reasons(out) == dict.fromkeys(range(1, 5), "malformed_json")


def test_numbers_in_text_fields_stay_as_written(spark):
    out = run(spark, [("movies", "a", '{"id": 1.50, "title": 2e3, "imdb_rating": 7.50, "director": [1.0, "x 2.50"], '
                                      '"actors": [{"id": -0.10, "name": "7.0 \\"8.0\\" 9.0"}], "description": true}')])
    row = out["movies"].collect()[0]
    assert (row["id"], row["title"], row["imdb_rating"], row["director"]) == ("1.50", "2e3", 7.5, ["1.0", "x 2.50"])
    assert tuple(row["actors"][0]) == ("-0.10", '7.0 "8.0" 9.0') and row["description"] == "true"
