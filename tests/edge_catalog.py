"""A tiny catalogue with the awkward cases: films without credits or a
timestamp, namesakes, a Cyrillic title and name, unknown roles, a credit naming
an unknown person and one naming an unknown film. All rows are made up."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from reelindex import schemas


def ts(day: int, month: int = 6) -> dt.datetime:
    return dt.datetime(2021, month, day)


FILMS = [
    ("f1", "Star Camp", "A summer camp in space", 8.6, ts(1)),
    ("f2", "Звёздные войны", None, None, ts(2)),
    ("f3", "Lonely Lamp", "No cast at all", 5.0, ts(3)),
    ("f4", "Ghost", None, 1.0, None),
]
PEOPLE = [
    ("p1", "Greg Camp", ts(1, 5)),
    ("p2", "Ann Lee", ts(2, 5)),
    ("p3", "Ann Lee", ts(2, 5)),
    ("p4", "Иван Петров", ts(10)),
    ("p5", "Sam Idle", ts(3, 5)),
]
GENRES = [("g1", "Sci-Fi", ts(1, 5)), ("g2", "Drama", ts(10)), ("g3", "Western", ts(1, 5))]
CREDITS = [("f1", "p1", "actor"), ("f1", "p1", "actor"), ("f1", "p1", "director"),
           ("f1", "p2", "actor"), ("f1", "p3", "actor"), ("f1", "p9", "writer"),
           ("f2", "p4", "writer"), ("f2", "p2", "producer"), ("f9", "p3", "actor")]
LINKS = [("f1", "g1"), ("f1", "g2"), ("f2", "g1")]


def cursors(value: dt.datetime | None):
    return [(k, value) for k in schemas.CURSOR_KEYS]


def write_catalog(spark, state=None, folder: str | None = None) -> str:
    """Write the catalogue as Parquet tables into a new folder and return it."""
    folder = folder or tempfile.mkdtemp(prefix="reelindex-edge-")
    tables = {
        "film_work": (FILMS, schemas.FILM_WORK),
        "person": (PEOPLE, schemas.PERSON),
        "genre": (GENRES, schemas.GENRE),
        "person_film_work": (CREDITS, schemas.PERSON_FILM_WORK),
        "genre_film_work": (LINKS, schemas.GENRE_FILM_WORK),
        "sync_state": (state if state is not None else cursors(None), schemas.SYNC_STATE),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder
