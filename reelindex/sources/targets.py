"""Document targets: plain Parquet tables with upsert by key, and the stored cursors.

A target is at most two tables written by the DataFrame writer, each in a new
folder: the ``whole`` table of its last full write, and the ``changes`` since.
A small table of versions names the two. Reading takes the changed keys from
the changes and all others from the whole. An upsert writes only the changes
anew, until they reach a share of the whole (``FOLD_SHARE``); then it writes a
new whole table.

A version is published after its data is complete, so readers never see a
half-written load, and what a stopped load leaves behind neither shows nor
hinders the next one. Replaying an upsert gives the same rows. One writer per
target is assumed.
"""

from __future__ import annotations

import uuid
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.conform import conform_frame
from ..session import made_folder, remove_made

FOLD_SHARE = 0.1


def no_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema])


class Versions:
    """A small table whose every version is written once, as a whole; the largest counts."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self._own: list[int] = []

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(f"{self.schema}, version int").parquet(self.root)
        except Exception as exc:  # nothing is stored yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def version(self) -> int:
        log = self._log()
        latest = None if log is None else log.agg(F.max("version")).first()[0]
        return -1 if latest is None else latest

    def read(self) -> DataFrame | None:
        """The rows of the newest version, or None before the first."""
        version = self.version()
        return None if version < 0 else self._log().where(F.col("version") == version).drop("version")

    def newest_row(self):
        """The row of the newest version with its ``version``, for tables of one row; or None."""
        log = self._log()
        return None if log is None else log.agg(F.max_by(F.struct("*"), "version")).first()[0]

    def commit(self, table: DataFrame, version: int | None = None) -> int:
        """Store ``table`` as the next version: one small file, so it is either there or not."""
        version = self.version() + 1 if version is None else version
        table.coalesce(1).withColumn("version", F.lit(version)).write.mode("append").partitionBy(
            "version").parquet(self.root)
        made_folder(f"{self.root}/version={version}")
        self._own.append(version)
        return version

    def remove_older(self) -> int:
        """Free the versions before the newest that this object has stored; returns their number."""
        removed = 0
        while len(self._own) > 1:
            removed += remove_made(self.spark, f"{self.root}/version={self._own[0]}")
            self._own.pop(0)
        return removed


class CursorStore(Versions):
    """The sync cursors (``key, watermark``); older versions stay for audit and rollback."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, "key string, watermark timestamp")


class DocumentTarget:
    """A keyed document table with idempotent upserts."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType,
                 key: str = "id", order: Sequence[str] = (), group_rows: bool = False):
        """``order`` names columns that decide which version of a key wins
        (largest wins; stored rows compete with updates). Without it, updates
        always replace stored rows. With ``group_rows`` a key owns many rows,
        and an update replaces the whole group."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.key = key
        self.order = list(order)
        self.group_rows = group_rows
        self.versions = Versions(spark, f"{self.root}/current",
                                 "whole string, changes string, whole_rows long, changed_rows long")
        self._superseded: list[str] = []

    def _publish(self, before, whole: str | None, changes: str | None, whole_rows: int, changed_rows: int) -> None:
        """Make these tables the current ones, after ``before``."""
        table = self.spark.range(1).select(
            F.lit(whole).cast("string").alias("whole"), F.lit(changes).cast("string").alias("changes"),
            F.lit(whole_rows).cast("long").alias("whole_rows"), F.lit(changed_rows).cast("long").alias("changed_rows"))
        self.versions.commit(table, 0 if before is None else before["version"] + 1)
        if before is not None:
            self._superseded += [p for p in (before["whole"], before["changes"]) if p not in (None, whole, changes)]

    def _write(self, table: DataFrame) -> str:
        path = made_folder(f"{self.root}/tables/{uuid.uuid4().hex}")
        table.write.parquet(path)
        return path

    def exists(self) -> bool:
        return self.versions.newest_row() is not None

    def create_if_absent(self) -> None:
        """Create an empty target with its declared schema; keep an existing one."""
        if not self.exists():
            self._publish(None, None, None, 0, 0)

    def read(self) -> DataFrame:
        """The current rows (empty with the declared schema when nothing is stored)."""
        return self._read(self.versions.newest_row())

    def _read(self, current) -> DataFrame:
        if current is None or current["whole"] is None:
            return no_rows(self.spark, self.schema)
        whole = self.spark.read.schema(self.schema).parquet(current["whole"])
        if current["changes"] is None:
            return whole
        changes = self._changes(current["changes"])
        return whole.join(changes.select(self.key).distinct(), self.key, "left_anti").select(
            *self.schema.fieldNames()).unionByName(changes.where("not _gone").drop("_gone"))

    def _changes(self, path: str) -> DataFrame:
        """All rows of every changed key; a key without rows has one that is ``_gone``."""
        return self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField("_gone", T.BooleanType())])
                                      ).parquet(path)

    def upsert(self, updates: DataFrame, refuse_undeclared: bool = True, replaced: DataFrame | None = None) -> int:
        """Insert new keys and replace stored ones. Returns the keys written.

        ``replaced`` names keys whose stored rows go even if ``updates`` has
        none for them, as for a changed document that has lost its last term.
        Updates are conformed to the declared schema; undeclared fields are refused.
        """
        updates = conform_frame(updates, self.schema, refuse_undeclared=refuse_undeclared)
        current = self.versions.newest_row()
        if current is None or current["whole"] is None:
            path = self._write(self._one_version(updates))
            rows, written = self._size(path, repeated=self.group_rows)
            self._publish(current, path if rows else None, None, rows, 0)
            return written
        arrived = self._write(updates)
        rows, written = self._size(arrived, repeated=True)
        if replaced is not None:
            replaced = replaced.select(self.key).distinct()
        if rows or replaced is not None and not replaced.isEmpty():
            self._merge(current, self.spark.read.schema(self.schema).parquet(arrived), rows, replaced)
        remove_made(self.spark, arrived)
        return written

    def _size(self, path: str, repeated: bool = False) -> tuple[int, int]:
        """Rows and keys of a table, whose keys may be repeated."""
        keys = F.countDistinct(self.key) if repeated else F.count("*")
        rows = self.spark.read.schema(self.schema).parquet(path).agg(F.count("*"), keys).first()
        return rows[0], rows[1]

    def _merge(self, current, updates: DataFrame, rows: int, replaced: DataFrame | None) -> None:
        touched = updates.select(self.key).distinct()
        if replaced is not None:
            touched = touched.unionByName(replaced).distinct()
        stored = self._read(current)
        if self.order:
            updates = updates.unionByName(stored.join(touched, self.key, "left_semi").select(*updates.columns))
        latest = self._one_version(updates)
        if current["changed_rows"] + rows > FOLD_SHARE * current["whole_rows"]:
            whole = self._write(stored.join(touched, self.key, "left_anti").select(
                *latest.columns).unionByName(latest))
            self._publish(current, whole, None, self._size(whole)[0], 0)
            return
        changes = latest.withColumn("_gone", F.lit(False))
        if replaced is not None:
            changes = changes.unionByName(touched.join(latest, self.key, "left_anti").withColumn(
                "_gone", F.lit(True)), allowMissingColumns=True)
        if current["changes"] is not None:
            changes = changes.unionByName(self._changes(current["changes"]).join(
                touched, self.key, "left_anti").select(*changes.columns))
        self._publish(current, current["whole"], self._write(changes), current["whole_rows"],
                      current["changed_rows"] + rows)

    def delete(self, keys: DataFrame) -> None:
        """Remove the rows of these keys; unknown keys change nothing."""
        known = keys.join(self.read().select(self.key), self.key, "left_semi")
        self.upsert(no_rows(self.spark, self.schema), replaced=known)

    def remove_superseded(self) -> int:
        """Free what this object has written and later replaced; returns the number of folders.

        Current documents stay readable at every moment. Readers that still use
        an older version must have finished. Folders of other runs are never touched.
        """
        removed = self.versions.remove_older()
        while self._superseded:
            removed += remove_made(self.spark, self._superseded[0])
            self._superseded.pop(0)
        return removed

    def _one_version(self, rows: DataFrame) -> DataFrame:
        """The winning row of each key, or all rows of a grouped target."""
        if self.group_rows:
            return rows
        if not self.order:
            return rows.dropDuplicates([self.key])
        newest = Window.partitionBy(self.key).orderBy(*[F.col(c).desc_nulls_last() for c in self.order])
        return rows.withColumn("_rn", F.row_number().over(newest)).where("_rn = 1").drop("_rn")
