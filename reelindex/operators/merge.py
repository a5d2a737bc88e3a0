"""Merging a feed of whole-row versions into the film table (last version wins).

A film's versions are its stored row and its feed rows. Among versions with a
change timestamp, the greatest ``modified`` wins; on a tie a feed row beats
the stored row, and the larger ``change_seq`` wins among feed rows. A film
with no timestamped version keeps its stored row. The ordering is carried in
the rows, so merging is idempotent and order-free: replaying the feed, or a
late version older than the current one, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSION_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("modified", T.TimestampType()),
    T.StructField("_has_modified", T.IntegerType()),
    T.StructField("_is_change", T.IntegerType()),
    T.StructField("_seq", T.LongType()),
])

VERSION_ORDER = ("_has_modified", "modified", "_is_change", "_seq")


def film_versions(films: DataFrame | None, changes: DataFrame | None) -> DataFrame:
    """Stored rows and feed rows as comparable versions."""
    parts = []
    if films is not None:
        parts.append(films.select(
            "id", "title", "description", "rating", "modified",
            F.col("modified").isNotNull().cast("int").alias("_has_modified"),
            F.lit(0).alias("_is_change"), F.lit(None).cast("long").alias("_seq")))
    if changes is not None:
        parts.append(changes.where(F.col("modified").isNotNull()).select(
            "id", "title", "description", "rating", "modified",
            F.lit(1).alias("_has_modified"), F.lit(1).alias("_is_change"),
            F.col("change_seq").alias("_seq")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def latest_versions(versions: DataFrame) -> DataFrame:
    """The winning version per id (one row per id)."""
    w = Window.partitionBy("id").orderBy(*[F.col(c).desc_nulls_last() for c in VERSION_ORDER])
    return versions.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def merge_film_versions(versions: DataFrame) -> DataFrame:
    """The film table (``id, title, description, rating, modified``) of the winners."""
    return latest_versions(versions).select("id", "title", "description", "rating", "modified")


def version_history(films: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version a film had while the feed arrived: ``id, version``, its values, ``valid_from``, ``valid_to``.

    ``films`` is the table before the feed, whose rows are the first versions,
    valid from the start (null). In order of ``change_seq``, a change with a
    timestamp becomes the next version unless the current one is newer. As
    versions never get older, that is so if no earlier row was newer.
    """
    values = ["id", "title", "description", "rating", "modified"]
    rows = films.select(*values, F.lit(None).cast("long").alias("_seq"), F.lit(None).cast("timestamp").alias(
        "valid_from")).unionByName(changes.where("modified is not null").dropDuplicates(["change_seq"]).select(
            *values, F.col("change_seq").alias("_seq"), F.col("arrived_at").alias("valid_from")))
    order = Window.partitionBy("id").orderBy(F.col("_seq").asc_nulls_first())
    newest = F.max("modified").over(order.rowsBetween(Window.unboundedPreceding, -1))
    versions = rows.withColumn("_newest", newest).where("_seq is null or _newest is null or modified >= _newest")
    return versions.select("id", F.row_number().over(order).cast("int").alias("version"), *values[1:], "valid_from",
                           F.lead("valid_from").over(order).alias("valid_to"))
