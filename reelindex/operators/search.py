"""Searching the documents: every search is a join of a query table with the
term table, so one query and a whole replayed log use the same plan.

Queries are a DataFrame ``qid, text``. Their terms come from the same
analysis as the documents. Fuzzy expansion finds, per query term and field,
the vocabulary terms within the edit budget (0 edits up to 2 characters, 1 up
to 5, 2 beyond; an adjacent swap costs 1), at most ``max_expansions`` of them,
fewest edits first, then in code-point order. Candidates come from an
equi-join on deletion variants (a term and every string made by deleting up
to its budget of characters): two strings within k such edits always share a
variant, so nothing is missed, and no pair of query and vocabulary terms is
enumerated. The exact distance is computed only for candidates.

The documents' terms lie together by document. Query terms and their
expansions, which are few even for a whole log, are broadcast to them, so the
hits of a document are counted and scored where its terms are. Hits, the
largest table of a replayed log, are never shuffled before they are reduced.

Ranking is BM25 per field (k1 = 1.2, b = 0.75) with a fuzzy term weighted
by ``1 - edits / min(len(query term), len(term))``; a document's score is its
best field. Top-k per query uses a window limit that Spark applies map-side.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import osa_distance_udf
from .analysis import analyzed_terms
from .hit_counts import hit_counts, term_key

MAX_EXPANSIONS = 50
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
K1 = 1.2
B = 0.75


# --------------------------------------------------------------------------
# Query terms
# --------------------------------------------------------------------------

def query_table(spark, texts: Sequence[str] | str) -> DataFrame:
    """A query table ``qid, text`` of literal texts (qid 0, 1, ...)."""
    if isinstance(texts, str):
        texts = [texts]
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "qid long, text string")


def query_terms(queries: DataFrame, key: str = "qid", text_col: str = "text") -> DataFrame:
    """``key, qpos, qterm`` for every analysed term of every query (repeats kept)."""
    return (
        queries.select(key, F.posexplode_outer(analyzed_terms(F.col(text_col))).alias("qpos", "qterm"))
        .where(F.col("qterm").isNotNull())
    )


def budget(length: Column) -> Column:
    """Edit budget of a query term of ``length`` code points."""
    return F.when(length <= 2, 0).when(length <= 5, 1).otherwise(2)


# --------------------------------------------------------------------------
# Fuzzy expansion
# --------------------------------------------------------------------------

def deletion_variants(df: DataFrame, term_col: str, max_deletions: Column) -> DataFrame:
    """``df`` plus ``variant, dels``: the term with 0..max_deletions characters removed.

    Variants are generated with JVM array functions (no Python); a term of
    length L yields at most 1 + L + L(L-1)/2 variants.
    """
    t = term_col
    zero = f"array(named_struct('variant', {t}, 'dels', 0))"
    one = (f"transform(sequence(1, char_length({t})), i -> named_struct("
           f"'variant', concat(substring({t}, 1, i - 1), substring({t}, i + 1)), 'dels', 1))")
    two = (f"flatten(transform(sequence(1, char_length({t})), i -> "
           f"transform(filter(sequence(1, char_length({t})), j -> j > i), j -> named_struct("
           f"'variant', concat(substring({t}, 1, i - 1), substring({t}, i + 1, j - i - 1), "
           f"substring({t}, j + 1)), 'dels', 2))))")
    variants = (F.when(max_deletions >= 2, F.expr(f"concat({zero}, {one}, {two})"))
                .when(max_deletions >= 1, F.expr(f"concat({zero}, {one})"))
                .otherwise(F.expr(zero)))
    return (df.select("*", F.explode(F.array_distinct(variants)).alias("_v"))
            .select(*df.columns, F.col("_v.variant").alias("variant"), F.col("_v.dels").alias("dels")))


def vocabulary_variants(vocab: DataFrame) -> DataFrame:
    """Deletion variants of the distinct terms of a vocabulary.

    A vocabulary term of length L can only meet query terms whose budget
    allows it: two deletions are useful from length 4, one from length 2.
    """
    n = F.char_length("term")
    max_dels = F.when(n >= 4, 2).when(n >= 2, 1).otherwise(0)
    return deletion_variants(vocab.select("term").distinct(), "term", max_dels)


def terms_within_budget(qterms: DataFrame, vocab: DataFrame) -> DataFrame:
    """``qterm, field, term, edits``: all vocabulary terms within each distinct query term's budget.

    ``qterms`` has a ``qterm`` column; ``vocab`` is ``field, term``. Terms of a
    length that no query term reaches are dropped before variants are made.
    """
    distinct_q = qterms.select("qterm").distinct().withColumn(
        "qbudget", budget(F.char_length("qterm")))
    q_variants = deletion_variants(distinct_q, "qterm", F.col("qbudget")).withColumnRenamed(
        "dels", "qdels")
    reached = distinct_q.select(F.char_length("qterm").alias("n"), "qbudget").distinct().select(
        F.explode(F.sequence(F.col("n") - F.col("qbudget"), F.col("n") + F.col("qbudget"))).alias("n")).distinct()
    vocab_variants = vocabulary_variants(vocab.join(reached, F.char_length("term") == F.col("n"), "left_semi"))
    candidates = (
        q_variants.join(vocab_variants, "variant")
        .where((F.col("dels") <= F.col("qbudget"))
               & (F.abs(F.char_length("qterm") - F.char_length("term")) <= F.col("qbudget")))
        .select("qterm", "qbudget", "term")
        .distinct()
    )
    near = candidates.withColumn("edits", osa_distance_udf(F.col("qterm"), F.col("term")).cast("int")).where(
        F.col("edits") <= F.col("qbudget"))
    return near.join(vocab.select("field", "term"), "term").select("qterm", "field", "term", "edits")


def expand_terms(qterms: DataFrame, vocab: DataFrame, max_expansions: int = MAX_EXPANSIONS) -> DataFrame:
    """``qterm, field, term, edits``: the best ``max_expansions`` terms for each distinct query term and field."""
    best = Window.partitionBy("qterm", "field").orderBy("edits", "term")
    return (terms_within_budget(qterms, vocab).withColumn("_rn", F.row_number().over(best))
            .where(F.col("_rn") <= max_expansions).drop("_rn"))


def suggested_terms(words: DataFrame, known: DataFrame) -> DataFrame:
    """``word, suggestion, edits``: the nearest known term within the budget of each of ``words``, if any.

    ``known`` is ``term, docs``. Of equally near terms the one in most
    documents is taken, then the first in code-point order.
    """
    near = terms_within_budget(words.select(F.col("word").alias("qterm")),
                               known.select(F.lit("").alias("field"), "term")).join(known, "term")
    return near.groupBy(F.col("qterm").alias("word")).agg(
        F.min(F.struct("edits", (-F.col("docs")).alias("docs"), "term")).alias("best")).select(
            "word", F.col("best.term").alias("suggestion"), "best.edits")


def exact_expansions(qterms: DataFrame, vocab: DataFrame) -> DataFrame:
    """Expansions without typos: each query term only matches itself."""
    return (qterms.select("qterm").distinct()
            .join(vocab.withColumnRenamed("term", "qterm"), "qterm")
            .select("qterm", "field", F.col("qterm").alias("term"), F.lit(0).alias("edits")))


# --------------------------------------------------------------------------
# Matching and ranking
# --------------------------------------------------------------------------

def doc_field_terms(terms: DataFrame, key: str = "id",
                    fields: Sequence[str] | None = None) -> DataFrame:
    """``key, field, term, tf`` with tf summed over elements."""
    t = terms if fields is None else terms.where(F.col("field").isin(list(fields)))
    return t.groupBy(key, "field", "term").agg(F.sum("tf").alias("tf"))


def fuzzy_matches(qterms: DataFrame, expansions: DataFrame, field_terms: DataFrame,
                  key: str = "id") -> DataFrame:
    """``qid, key, best_edits``: documents holding an expansion of a query term."""
    hits = field_terms.select(key, "field", "term").join(F.broadcast(expansions), ["field", "term"]).join(
        F.broadcast(qterms.select("qid", "qterm").distinct()), "qterm")
    return hits.groupBy("qid", key).agg(F.min("edits").cast("int").alias("best_edits"))


def bm25_scores(qterms: DataFrame, expansions: DataFrame, field_terms: DataFrame,
                lengths: DataFrame, key: str = "id", weighted: bool = True) -> DataFrame:
    """``qid, key, score``: BM25 of each matching document, best field.

    ``field_terms`` is ``key, field, term, tf``; ``lengths`` is
    ``key, field, length`` (one row per document with the field).
    """
    stats = lengths.groupBy("field").agg(
        F.count(F.lit(1)).alias("n_total"), F.avg("length").alias("avgdl"))
    multiplicity = qterms.groupBy("qid", "qterm").agg(F.count(F.lit(1)).alias("mult"))
    held = field_terms.select(key, "field", "term", "tf").join(
        F.broadcast(expansions.select("field", "term").distinct()), ["field", "term"], "left_semi")
    n_docs = held.groupBy("field", "term").agg(F.count(F.lit(1)).alias("n_holding"))
    weight = (1 - F.col("edits") / F.least(F.char_length("qterm"), F.char_length("term"))) \
        if weighted else F.lit(1.0)
    idf = F.log(1 + (F.col("n_total") - F.col("n_holding") + 0.5) / (F.col("n_holding") + 0.5))
    norm = F.col("tf") * (K1 + 1) / (
        F.col("tf") + K1 * (1 - B + B * F.col("length") / F.col("avgdl")))
    weights = expansions.join(n_docs, ["field", "term"]).join(F.broadcast(stats), "field").select(
        "qterm", "field", "term", "avgdl", (weight * idf).alias("weight"))
    # Joined by the document alone, as its terms are dealt out.
    of_document = lengths.groupBy(key).agg(F.collect_list(F.struct("field", "length")).alias("_lengths"))
    contrib = (
        held.join(of_document, key)
        .select(key, "field", "term", "tf", F.explode(F.filter("_lengths", lambda x: x["field"] == F.col("field"))).alias("_own"))
        .select(key, "field", "term", "tf", F.col("_own.length").alias("length"))
        .join(F.broadcast(weights), ["field", "term"])
        .select(key, "field", "qterm", (F.col("weight") * norm).alias("part"))
        .join(F.broadcast(multiplicity), "qterm")
        .select("qid", key, "field", (F.col("mult") * F.col("part")).alias("part"))
    )
    per_field = contrib.groupBy("qid", key, "field").agg(F.sum("part").alias("score"))
    return per_field.groupBy("qid", key).agg(F.max("score").alias("score"))


def top_hits(scores: DataFrame, k: int | Column = 10, key: str = "id",
             k_max: int | None = None) -> DataFrame:
    """``qid, rank, key, score``: the best ``k`` per query by score rounded to 4
    decimals (descending), ties by key. ``k`` may be a per-row column, bounded
    by the literal ``k_max``."""
    order = Window.partitionBy("qid").orderBy(F.round("score", 4).desc(), F.col(key).asc())
    limit = k_max if k_max is not None else k
    ranked = scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)
    if not isinstance(k, int):
        ranked = ranked.where(F.col("rank") <= k)
    return ranked.select("qid", F.col("rank").cast("int").alias("rank"), key, "score")


def all_fields_matches(queries: DataFrame, qterms: DataFrame, docs: DataFrame,
                       field_terms: DataFrame, key: str = "id") -> DataFrame:
    """``qid, id, matched_terms``: any query term in a non-nested text field, or the
    text equal to the id or the title, or a decimal text equal to the rating."""
    q = qterms.select("qid", "qterm").distinct()
    term_hits = field_terms.select(key, "term").distinct().join(
        F.broadcast(q.withColumnRenamed("qterm", "term")), "term"
    ).groupBy("qid", key).agg(F.count("*").cast("int").alias("matched_terms"))
    exact = exact_only(exact_matches(queries, docs, key), q.withColumnRenamed("qterm", "term"), field_terms, key)
    return term_hits.select("qid", key, "matched_terms").unionByName(exact.withColumn("matched_terms", F.lit(0)))


def exact_only(exact: DataFrame, words: DataFrame, field_terms: DataFrame, key: str = "id") -> DataFrame:
    """The ``exact`` matches (``qid, key``) whose document holds none of the query's ``words`` (``qid, term``)."""
    also_by_term = field_terms.select(key, "term").join(exact.join(words, "qid"), [key, "term"]).select("qid", key)
    return exact.join(also_by_term, ["qid", key], "left_anti")


def exact_matches(queries: DataFrame, docs: DataFrame, key: str = "id") -> DataFrame:
    """``qid, key``: the text equals the document's id or title, or as a decimal number its rating."""
    texts = queries.select("qid", "text").where(F.col("text").isNotNull())
    by_id = docs.select(key).join(texts.withColumnRenamed("text", key), key).select("qid", key)
    by_title = docs.select(key, "title").join(
        texts.withColumnRenamed("text", "title"), "title").select("qid", key)
    numeric = texts.where(F.col("text").rlike(DECIMAL)).select(
        "qid", F.col("text").cast("double").alias("imdb_rating"))
    by_rating = docs.select(key, "imdb_rating").join(numeric, "imdb_rating").select("qid", key)
    return by_id.unionByName(by_title).unionByName(by_rating).distinct()


def _whole_keys(id_: Column, title: Column, rating: Column) -> Column:
    return F.array(*[F.when(value.isNotNull(), term_key(F.lit(f"whole {name}"), value)) for name, value in (
        ("id", id_), ("title", title), ("rating", rating.cast("double") + F.lit(0.0)))])  # so that -0 equals 0


def whole_text_keys(text: Column) -> Column:
    """The keys of a text taken as an id, a title and a rating, for ``document_keys``; null where it is no number."""
    return _whole_keys(text, text, F.when(text.rlike(DECIMAL), text))


def document_keys() -> Column:
    """The keys of a document's own id, title and rating."""
    return F.array_compact(_whole_keys(F.col("id"), F.col("title"), F.col("imdb_rating")))


def nested_matches(clauses: DataFrame, terms: DataFrame, field: str = "actors.name",
                   key: str = "id") -> DataFrame:
    """``qid, key, elements``: documents where one element of the nested field
    meets every clause of the query (a clause is met by any of its terms).

    ``clauses`` is ``qid, clause, text``; a clause without terms is never met.
    """
    clause_terms = (clauses.select("qid", "clause", F.explode_outer(analyzed_terms(F.col("text"))).alias("term"))
                    .where(F.col("term").isNotNull()).distinct())
    n_clauses = clauses.groupBy("qid").agg(F.countDistinct("clause").alias("_need"))
    element_terms = terms.where(F.col("field") == field).select(key, "element", "term").distinct()
    met = (element_terms.join(F.broadcast(clause_terms), "term")
           .groupBy("qid", key, "element").agg(F.countDistinct("clause").alias("_met"))
           .join(F.broadcast(n_clauses), "qid")
           .where(F.col("_met") == F.col("_need")))
    return met.groupBy("qid", key).agg(F.count(F.lit(1)).cast("int").alias("elements"))


def match_all_page(docs: DataFrame, size: int = 10, key: str = "id") -> DataFrame:
    """``rank, id, total``: the first page in id order and the total count."""
    total = docs.count()
    page = docs.select(key).orderBy(key).limit(size)
    w = Window.orderBy(key)
    return page.select(F.row_number().over(w).cast("int").alias("rank"), key,
                       F.lit(total).cast("long").alias("total"))


def term_lookup(docs: DataFrame, value: str, field: str = "id") -> DataFrame:
    """Stored documents whose keyword ``field`` equals ``value`` exactly."""
    return docs.where(F.col(field) == F.lit(value))


def raw_field(docs: DataFrame, field: str, value: str | None = None) -> DataFrame:
    """The unanalysed twin of a text field: exact match on ``value`` when given,
    otherwise every document ordered by the raw field (code points, nulls last)."""
    if value is not None:
        return docs.where(F.col(field) == F.lit(value))
    return docs.orderBy(F.col(field).asc_nulls_last(), F.col("id"))


def terms_facet(docs: DataFrame, path: str, size: int = 100, name: str = "name") -> DataFrame:
    """``rank, <name>, count``: documents per value of a (nested) keyword field,
    the ``size`` most frequent, ties by value. ``path`` is ``array.field`` or a
    plain array or scalar column. Counting is a partial aggregation, so a value
    held by a third of all documents costs no more than any other."""
    if "." in path:
        outer, inner = path.split(".", 1)
        values = F.transform(outer, lambda g: g[inner])
    elif isinstance(docs.schema[path].dataType, T.ArrayType):
        values = F.col(path)
    else:
        values = F.array(F.col(path))
    per_doc = docs.select(F.explode(F.array_distinct(values)).alias(name))
    counts = per_doc.where(F.col(name).isNotNull()).groupBy(name).agg(F.count(F.lit(1)).alias("count"))
    top = counts.orderBy(F.desc("count"), F.asc(name)).limit(size)
    w = Window.orderBy(F.desc("count"), F.asc(name))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), name, "count")


def genre_facet(docs: DataFrame, size: int = 100) -> DataFrame:
    """``rank, name, count``: documents per genre name, the ``size`` most frequent."""
    return terms_facet(docs, "genre.name", size)


def facet_of_matches(words: DataFrame, variants: DataFrame, held: DataFrame, docs: DataFrame, size: int = 100,
                     key: str = "id") -> DataFrame:
    """``qid, name, count``: per query, documents per genre name among its matches.

    Matches are given as for ``hit_counts``, which counts them without listing them.
    """
    names = docs.select(key, F.array_compact(F.array_distinct(F.transform("genre", lambda g: g["name"]))).alias("names"))
    w = Window.partitionBy("qid").orderBy(F.desc("count"), F.asc("name"))
    return (hit_counts(words, variants, held, names, key).withColumn("_r", F.row_number().over(w))
            .where(F.col("_r") <= size).select("qid", "name", "count"))


def completions(docs: DataFrame, fields: Sequence[str], size: int = 10, key: str = "id") -> DataFrame:
    """``prefix, rank, name, films``: for every beginning of a name, the ``size`` names in most documents.

    Names are all values of ``fields``, text or lists of text, in lower case
    and with single spaces. Most names of a frequent beginning are dropped
    before the shuffle, by the window limit that Spark applies in each task.
    """
    values = F.flatten(F.array(*[
        F.col(f) if isinstance(docs.schema[f].dataType, T.ArrayType) else F.array(f) for f in fields]))
    names = docs.select(key, F.explode(values).alias("name")).select(
        key, F.trim(F.regexp_replace(F.lower("name"), r"(?U)\s+", " ")).alias("name")).where("name <> ''")
    counted = names.distinct().groupBy("name").agg(F.count("*").alias("films"))
    prefixes = counted.select("name", "films", F.explode(F.sequence(F.lit(1), F.char_length("name"))).alias("_n")).select(
        F.substring("name", F.lit(1), F.col("_n")).alias("prefix"), "name", "films")
    order = Window.partitionBy("prefix").orderBy(F.desc("films"), "name")
    return prefixes.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size).select(
        "prefix", F.col("rank").cast("int").alias("rank"), "name", "films")
