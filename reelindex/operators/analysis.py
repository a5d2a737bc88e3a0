"""Text analysis as Spark jobs over token and term tables.

``field_values``   - one row per (id, field, element) text value of documents;
                     a single explode over all fields, one pass over the rows.
``tokenize``       - tokens with their 0-based positions (JVM regex + lower).
``analyzed_terms`` - the full analysis of each value as an array of terms.
                     Tokens are found by Spark; the rest is one Arrow-batched
                     pass with a per-worker memo, so each distinct token is
                     analysed once per Python worker.
``term_table``     - ``(id, field, element, term, tf)``, the indexed terms.
``field_lengths``  - terms per (id, field): the length statistic of ranking.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import (ENGLISH_STOP_WORDS, POSSESSIVE_PATTERN, RUSSIAN_STOP_WORDS,
                              TOKEN_PATTERN, analysed_arrays, english_stem, russian_stem_udf)
from ..session import shuffle_partitions

# Text fields of a movies document; dotted names are fields of nested objects.
MOVIE_TEXT_FIELDS = ("title", "description", "director", "actors_names", "writers_names",
                     "genre.name", "actors.name", "writers.name")

# Fields a fuzzy search and its ranking look at (nested ones add nothing).
FUZZY_FIELDS = ("actors_names", "writers_names", "title", "description")

# Fields a free-text search over all non-nested fields looks at.
FLAT_TEXT_FIELDS = ("title", "description", "director", "actors_names", "writers_names")


def _field_entries(schema: T.StructType, field: str) -> Column:
    """array<struct<field, element, value>> of one (possibly nested) field."""
    name = F.lit(field)
    if "." in field:
        outer, inner = field.split(".", 1)
        values = F.transform(F.col(outer), lambda x: x[inner])
        return F.transform(values, lambda v, i: F.struct(
            name.alias("field"), i.alias("element"), v.alias("value")))
    dtype = schema[field].dataType
    if isinstance(dtype, T.ArrayType):
        return F.transform(F.col(field), lambda v, i: F.struct(
            name.alias("field"), i.alias("element"), v.alias("value")))
    return F.array(F.struct(name.alias("field"), F.lit(0).alias("element"),
                            F.col(field).alias("value")))


def field_values(docs: DataFrame, fields: Sequence[str] = MOVIE_TEXT_FIELDS,
                 key: str = "id") -> DataFrame:
    """``key, field, element, value`` for every non-null element of the fields."""
    entries = F.concat(*[_field_entries(docs.schema, f) for f in fields])
    return (
        docs.select(F.col(key), F.explode(entries).alias("e"))
        .select(key, F.col("e.field").alias("field"),
                F.col("e.element").cast("int").alias("element"), F.col("e.value").alias("value"))
        .where(F.col("value").isNotNull())
    )


def token_array(text: Column) -> Column:
    """Lower-cased tokens of a text (T1).

    Tokens are found on the original text and lower-cased one by one, so
    lower-casing never changes where tokens break.
    """
    return F.transform(F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0), lambda t: F.lower(t))


def tokenize(values: DataFrame, text_col: str = "value") -> DataFrame:
    """Replace ``text_col`` with ``position, token`` rows."""
    keep = [c for c in values.columns if c != text_col]
    return values.select(*keep, F.posexplode(token_array(F.col(text_col))).alias(
        "position", "token")).withColumn("position", F.col("position").cast("int"))


def remove_stopwords(tokens: DataFrame, col: str = "token", english: bool = True,
                     russian: bool = True) -> DataFrame:
    """Drop English and/or Russian stop words from a token table, keeping positions (T2)."""
    words = (list(ENGLISH_STOP_WORDS) if english else []) + (list(RUSSIAN_STOP_WORDS) if russian else [])
    return tokens.where(~F.col(col).isin(words))


def stem_english(col: Column) -> Column:
    """Porter stem of a token column (T3)."""
    return english_stem(col)


def strip_possessive(col: Column) -> Column:
    """Remove a trailing apostrophe + ``s`` (T4)."""
    return F.regexp_replace(col, POSSESSIVE_PATTERN, "")


def stem_russian(col: Column) -> Column:
    """Snowball Russian stem of a token column; non-Cyrillic tokens pass (T5)."""
    return russian_stem_udf(col)


def analyze_tokens(tokens: Column) -> Column:
    """The full analysis of a token array: the array of its terms.

    Order: English stop words, Porter stem, possessive, Russian stop words,
    Russian stem. Dropped tokens leave no gap in the result.
    """
    return analysed_arrays(tokens)


def analyzed_terms(text: Column) -> Column:
    """Array of the analysed terms of a text column."""
    return analyze_tokens(token_array(text))


def with_terms(values: DataFrame, text_col: str = "value") -> DataFrame:
    """``values`` plus ``terms``, the analysed terms of ``text_col``."""
    return values.withColumn("terms", analyzed_terms(F.col(text_col)))


def term_table(docs: DataFrame, fields: Sequence[str] = MOVIE_TEXT_FIELDS,
               key: str = "id", values: DataFrame | None = None) -> DataFrame:
    """``key, field, element, term, tf`` of the documents' text fields (T6)."""
    if values is None:
        values = field_values(docs, fields, key)
    return terms_of_values(with_terms(values), key)


def by_document(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` with all of a document in one partition.

    Whatever is then counted or joined per document, such as its hits in a
    log of searches, stays there and isn't shuffled again.
    """
    return rows.repartition(shuffle_partitions(rows.sparkSession), key)


def terms_of_values(analysed: DataFrame, key: str = "id") -> DataFrame:
    """Term frequencies of analysed values (which carry ``terms``), dealt out by ``key``."""
    return (
        by_document(analysed.select(key, "field", "element", "terms"), key)
        .select(key, "field", "element", F.explode_outer("terms").alias("term"))
        .where(F.col("term").isNotNull())
        .groupBy(key, "field", "element", "term")
        .agg(F.count(F.lit(1)).alias("tf"))
    )


def field_lengths(analysed: DataFrame, key: str = "id") -> DataFrame:
    """``key, field, length, elements`` for fields with a non-empty value.

    ``analysed`` holds one row per non-null element with its ``terms``.
    ``length`` counts analysed terms over all elements (0 when only stop
    words or separators); ``elements`` counts non-null elements.
    """
    sizes = by_document(analysed.select(
        key, "field", F.size("terms").alias("_size"), (F.length("value") > 0).cast("int").alias("_filled")), key)
    return (
        sizes.groupBy(key, "field").agg(
            F.sum("_size").cast("long").alias("length"),
            F.count(F.lit(1)).cast("int").alias("elements"),
            F.max("_filled").alias("_nonempty"))
        .where(F.col("_nonempty") == 1)
        .select(key, "field", "length", "elements")
    )


def term_document_frequency(terms: DataFrame, key: str = "id") -> DataFrame:
    """Per ``field, term``: ``df`` documents holding it and ``cf`` total occurrences."""
    per_doc = terms.groupBy("field", "term", key).agg(F.sum("tf").alias("tf"))
    return per_doc.groupBy("field", "term").agg(
        F.count(F.lit(1)).alias("df"), F.sum("tf").cast("long").alias("cf"))


def single_field_terms(docs: DataFrame, key: str, text_col: str) -> DataFrame:
    """``key, term, tf`` of one single-valued text column."""
    analysed = by_document(docs.select(key, analyzed_terms(F.col(text_col)).alias("terms")), key)
    return (
        analysed.select(key, F.explode_outer("terms").alias("term"))
        .where(F.col("term").isNotNull())
        .groupBy(key, "term").agg(F.count(F.lit(1)).alias("tf"))
    )


def corpus_term_table(docs: DataFrame, key: str = "doc_id", text_col: str = "text",
                      partitions: int | None = None) -> DataFrame:
    """``key, term, tf, length`` of a prose corpus analysed as one field.

    ``length`` (the document's term count) is taken from the analysed array
    before it is exploded, so one aggregation gives both statistics.
    ``partitions`` deals the rows out anew before the analysis, for a table
    stored in fewer splits than there are cores.
    """
    # explode_outer: a plain explode lets the optimizer add a size filter that
    # would evaluate the analysis a second time.
    rows = docs.select(key, text_col)
    if partitions:
        rows = rows.repartition(partitions)
    analysed = rows.select(
        key, analyzed_terms(F.col(text_col)).alias("terms"))
    return (
        analysed.select(key, F.size("terms").cast("long").alias("length"),
                        F.explode_outer("terms").alias("term"))
        .where(F.col("term").isNotNull())
        .groupBy(key, "term", "length").agg(F.count(F.lit(1)).alias("tf"))
        .select(key, "term", "tf", "length")
    )


def value_terms(analysed: DataFrame) -> DataFrame:
    """``field, term`` of every term of analysed values, repeats included."""
    return analysed.select("field", F.explode_outer("terms").alias("term")).where(F.col("term").isNotNull())


def value_vocabulary(analysed: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Distinct ``field, term`` pairs of the analysed values of some fields."""
    return value_terms(analysed.where(F.col("field").isin(list(fields)))).distinct()


def vocabulary(terms: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """Distinct ``field, term`` pairs (optionally of some fields)."""
    t = terms if fields is None else terms.where(F.col("field").isin(list(fields)))
    return t.select("field", "term").distinct()
