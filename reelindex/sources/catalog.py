"""Scanning the catalogue tables with their declared schemas.

A ``Catalog`` names where the tables live: a folder of Parquet files, or a JDBC
database. Each scan applies the declared schema of ``reelindex.schemas``, so
nothing is inferred, and column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from .. import schemas


@dataclass
class Catalog:
    """Location of the catalogue tables.

    ``root`` holds ``<table>.parquet`` files (or folders). With ``jdbc_url``
    set, the five relational tables are read from the database instead, in
    ``jdbc_schema``, split into ``jdbc_partitions`` range reads on ``id``-less
    hash predicates so the read is parallel.
    """

    spark: SparkSession
    root: str | None = None
    jdbc_url: str | None = None
    jdbc_properties: dict = field(default_factory=dict)
    jdbc_schema: str = "content"
    jdbc_partitions: int = 8

    def path(self, table: str) -> str:
        if self.root is None:
            raise ValueError("this catalog has no file root")
        return os.path.join(self.root, f"{table}.parquet")

    def table(self, table: str) -> DataFrame:
        """The named table with its declared columns (S1, scan_table)."""
        return scan_table(self, table)

    def film_work(self) -> DataFrame:
        return self.table("film_work")

    def person(self) -> DataFrame:
        return self.table("person")

    def genre(self) -> DataFrame:
        return self.table("genre")

    def person_film_work(self) -> DataFrame:
        return self.table("person_film_work")

    def genre_film_work(self) -> DataFrame:
        return self.table("genre_film_work")

    def sync_state(self) -> DataFrame:
        return self.table("sync_state")


JDBC_TABLES = ("film_work", "person", "genre", "person_film_work", "genre_film_work")


def scan_table(catalog: Catalog, table: str) -> DataFrame:
    """Read one catalogue table with exactly its declared columns."""
    schema = schemas.TABLES[table]
    spark = catalog.spark
    if catalog.jdbc_url is not None and table in JDBC_TABLES:
        return _scan_jdbc(catalog, table, schema)
    df = spark.read.schema(schema).parquet(catalog.path(table))
    return df.select(*schema.fieldNames())


def _scan_jdbc(catalog: Catalog, table: str, schema) -> DataFrame:
    # Parallel read: one predicate per hash slice of the row, so every
    # partition reads a disjoint part of the table without a numeric key.
    n = catalog.jdbc_partitions
    key = "film_work_id" if table.endswith("_film_work") else "id"
    predicates = [f"mod(abs(hashtext(CAST({key} AS text))), {n}) = {i}" for i in range(n)]
    columns = ", ".join(
        f"CAST({f.name} AS text) AS {f.name}" if f.name.endswith("id") else f.name
        for f in schema.fields
    )
    query = f"(SELECT {columns} FROM {catalog.jdbc_schema}.{table}) AS t"
    df = catalog.spark.read.jdbc(catalog.jdbc_url, query, predicates=predicates,
                                 properties=dict(catalog.jdbc_properties))
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Shorthand: one declared table from a Parquet folder."""
    return scan_table(Catalog(spark, root), table)
