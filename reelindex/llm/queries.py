"""The operators applied to whole tables: each takes ``(spark, folder)`` and returns its full result.

``folder`` holds ``documents``, ``labels`` and ``embeddings`` as Parquet. The
tokenizer files lie in the folder named by the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (bpe, genetic_packing, language_model, license_classifier, line_dedup, neighbours, packing,
               personal_data, quality_rules, ranked_search, sharding, simhash, tokens)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """The content of a tokenizer file; it is sent to the tasks, so executors need no copy."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as source:
        return source.read()


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the documents that another, similar one stands for, with the line that stays."""
    return line_dedup.repeated_lines(_table(spark, folder, "documents")).select(
        "doc.doc_id", "line_no", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.line_no").alias("kept_line_no"))


def judged(docs: DataFrame, rules: list[quality_rules.Rule]) -> DataFrame:
    """``docs`` with the counts of their text, ``base_failed`` for very short or repetitive texts, and ``kept``."""
    counts = quality_rules.text_counts(F.col("text"))
    n = F.col("_counts.n_words")
    return (docs.withColumn("_counts", counts)
            .withColumn("base_failed", (n < 50) | (100 * F.col("_counts.n_repeat_words") > 50 * n))
            .withColumn("rule", quality_rules.rule_number(rules, quality_rules.features(F.col("_counts"))))
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, verdict and deciding rule of every document, by rules learned from the labelled ones."""
    docs = _table(spark, folder, "documents")
    rules = quality_rules.learn_from(docs, _table(spark, folder, "labels"))
    return judged(docs.select("doc_id", "text"), rules).select(
        "doc_id", "_counts.n_words", "_counts.word_chars", "_counts.n_symbols",
        F.col("_counts.lines.n_dup_lines").alias("n_dup_lines"), "_counts.n_repeat_words", "base_failed", "kept", "rule")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every tokenised document in training sequences of 2048 tokens."""
    pieces = packing.token_pieces(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def fewest_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every tokenised document in as few sequences of 4096 tokens as can be found."""
    pieces = tokens.token_pieces(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"),
                                 tokens.WordEncoder, capacity=4096)
    return genetic_packing.pack(pieces.select(
        "doc_id", (F.col("start") / 4096).cast("int").alias("piece"), "start", "length",
        F.crc32("ids").alias("ids_crc32")))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that score highest for every benchmark item."""
    return ranked_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the smallest id among its near duplicates."""
    return simhash.near_duplicates(_table(spark, folder, "documents")).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, in 24 shards of near-equal bytes."""
    return sharding.shard_by_bytes(_table(spark, folder, "documents")).withColumn("law", F.lit("bytes")).withColumn(
        "grown_shard", F.lit(None).cast("int"))


def document_probability(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document under a model trained on six sevenths of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = language_model.train(docs.where(~language_model.held_out(F.col("doc_id"))))
    return language_model.score(docs, model).select(
        "doc_id", language_model.held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known",
        F.lit(model[2]).cast("long").alias("train_tokens"), "base_score", "score")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    return license_classifier.find_notices(_table(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document and digests of its token ids and of the text decoded from them."""
    return bpe.encode(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json")).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of the personal data in every document."""
    def listed(spans: Column) -> Column:
        kinds = F.array(*[F.lit(k) for k in personal_data.KINDS])
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long")

    found = F.col("_found")
    return personal_data.find(_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", *[count(i).alias(f"n_{k}") for i, k in enumerate(personal_data.KINDS[:4])],
        F.sha2(listed(F.filter(found, lambda s: s["kind"] < 4)), 256).alias("base_sha256"),
        listed(found).alias("spans"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return neighbours.search(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
