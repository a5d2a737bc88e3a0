"""What keeps large shuffles small: packed ids, and no credits that no document shows."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelindex.functions.columns import packed_id, unpacked_id
from reelindex.operators import documents as D
from reelindex.plans.catalogue import open_catalog

from .edge_catalog import write_catalog
from .test_plans import plan_text

UUID = "25f8b7b4-1f4c-4c65-a9c9-8d907f8369a8"


def test_packed_ids_come_back_and_stay_apart(spark):
    ids = [UUID, UUID.upper(), UUID + "\n", UUID.replace("-", ""), UUID[:35] + "g", "", " ", "p1", "sixteen letters.", "Ж" * 18, None]
    rows = spark.createDataFrame([(i,) for i in ids], "id string").select("id", packed_id(F.col("id")).alias("packed"))
    found = rows.select("id", "packed", unpacked_id(F.col("packed")).alias("back")).collect()
    assert [r["back"] for r in found] == ids
    assert len({bytes(r["packed"]) for r in found}) == len(ids) and len(found[0]["packed"]) == 16


def test_movies_documents_shuffle_packed_ids_of_shown_credits(spark):
    c = open_catalog(spark, write_catalog(spark))
    text = plan_text(D.movies_full(c.film_work(), c.person_film_work(), c.person(), c.genre_film_work(), c.genre()))
    assert "In(role, [actor,director,writer])" in text and "unhex(" in text
