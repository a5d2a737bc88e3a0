"""Shards of near-equal bytes by sampled splitters.

Records are ordered by a hash of their text, so equal texts lie together. A
size-weighted sample of the keys gives the boundaries of many small ranges;
ranges that turn out overfull, such as that of a text with very many copies,
are subdivided. Running sums over the ranges then cut the order into shards.

Defined cases: a null text counts as empty; repeated rows each get a slot; a
null ``doc_id`` sorts first among equal texts; an empty table gives no rows.
Other columns of the input are not read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import staged

ROW_BYTES = 8


def splitters(records: DataFrame, ranges: int, sample_rows: int = 20_000) -> list[int]:
    """At most ``ranges - 1`` boundaries at the quantiles of a size-weighted key sample.

    A record is drawn with a chance in proportion to its size: each gets an
    exponential waiting time with its size as the rate, and the first
    ``sample_rows`` are kept. The waiting times come from hashes, so a repeated
    run draws the same sample.
    """
    uniform = (F.pmod(F.xxhash64("doc_id", "key"), F.lit(1 << 52)) + 1) / float((1 << 52) + 1)
    drawn = (records.select("key", (-F.log(uniform) / F.col("size")).alias("wait"))
             .orderBy("wait", "key").limit(sample_rows).select("key").collect())
    keys = sorted(r["key"] for r in drawn)
    return sorted({keys[len(keys) * i // ranges] for i in range(1, ranges)}) if keys else []


def shard_by_bytes(docs: DataFrame, shards: int = 24, ranges_per_shard: int = 16) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` of every row of ``docs`` (``doc_id, text``).

    ``size`` is the text's UTF-8 bytes plus eight. Shards differ in their sum
    of sizes by less than two of the largest records; slots count from 0 within
    a shard without gaps.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    records = staged(docs.select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("key")), "records")

    ranges = shards * ranges_per_shard
    bounds = F.array(*[F.lit(b).cast("long") for b in splitters(records, ranges)]).cast("array<long>")
    records = records.withColumn("range", F.size(F.filter(bounds, lambda b: b <= F.col("key"))))

    total = records.agg(F.sum("size")).first()[0] or 1
    parts = records.groupBy("range").agg(
        F.ceil(F.sum("size") / F.lit(total / ranges)).alias("parts"))
    # At most one row for each of the ranges, whatever the input.
    records = records.join(F.broadcast(parts), "range").withColumn(
        "part", F.pmod(F.xxhash64("doc_id"), F.col("parts")))

    order = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    cells = records.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    # A range has one part for each fair share it holds, so there are at most twice as many cells as ranges.
    before = cells.select("range", "part",
                          F.coalesce(F.sum("bytes").over(order), F.lit(0)).alias("bytes_before"),
                          F.coalesce(F.sum("rows").over(order), F.lit(0)).alias("rows_before"))
    within = Window.partitionBy("range", "part").orderBy("key", "doc_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    placed = staged(
        records.join(F.broadcast(before), ["range", "part"])
        .withColumn("end", F.col("bytes_before") + F.sum("size").over(within))
        .withColumn("place", F.col("rows_before") + F.count("*").over(within))
        .select("doc_id", "size", "text_crc32", "place",
                F.expr(f"cast((end - size) * {shards} div {total} as int)").alias("shard")), "placed")
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"))


def write_shards(docs: DataFrame, placed: DataFrame, path: str) -> None:
    """Write the rows of ``docs`` (unique ``doc_id``) as one folder ``shard=<n>`` a shard."""
    (docs.join(placed.select(F.col("doc_id").alias("_id"), "shard"), F.col("doc_id") == F.col("_id"))
     .drop("_id").repartition("shard", F.pmod(F.xxhash64("doc_id"), F.lit(16)))
     .write.partitionBy("shard").parquet(path))
