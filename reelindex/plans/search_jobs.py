"""Search jobs over the movies, person and corpus indexes, and search-log replay.

Single-query jobs take their parameter as an argument with a default: either a
fixed text or, where marked, the query most often asked of that kind in the
search log (so the job serves the catalogue's own hottest request). Replay jobs
run every logged request: distinct texts are searched once, as one query table
joined to the index, and results are joined back to the log rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import canonical_uuid
from ..operators import analysis as A
from ..operators import documents as D
from ..operators import search as S
from ..operators.hit_counts import held_terms, hit_counts, term_key
from ..operators.ranking import ordered_positions
from ..session import new_run_dir, shuffle_partitions, staged
from .catalogue import MovieIndex, open_catalog
from .jobs import ALL_FIELDS_TEXT, DOCUMENTS_TEXT, FUZZY_TEXT, GENRE_NAME

TEXT_KINDS = ("fuzzy", "all_fields", "nested_actor", "id_lookup", "person_name")


def most_asked(catalog, kind: str) -> str | None:
    """The most frequent non-null logged query text of a kind (ties: code-point order)."""
    row = (catalog.table("search_log").where((F.col("kind") == kind) & F.col("query_text").isNotNull())
           .groupBy("query_text").count().orderBy(F.desc("count"), "query_text").limit(1).collect())
    return row[0]["query_text"] if row else None


# --------------------------------------------------------------------------
# Movies searches
# --------------------------------------------------------------------------

def match_all_page(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total number of movies documents and the first page of ten by id."""
    return S.match_all_page(MovieIndex(open_catalog(spark, source_dir)).docs(), 10)


def _fuzzy_setup(index: MovieIndex, queries: DataFrame):
    qterms = staged(S.query_terms(queries), "query-terms")
    return qterms, staged(S.expand_terms(qterms, A.value_vocabulary(index.analysed(), A.FUZZY_FIELDS)), "expansions")


def fuzzy_multi_match(spark: SparkSession, source_dir: str, text: str = FUZZY_TEXT) -> DataFrame:
    """Movies documents matching ``text`` within the typo budget: ``id, best_edits``."""
    index = MovieIndex(open_catalog(spark, source_dir), A.FUZZY_FIELDS)
    qterms, expansions = _fuzzy_setup(index, S.query_table(spark, text))
    return S.fuzzy_matches(qterms, expansions, index.fuzzy_terms()).select("id", "best_edits")


def rank_bm25_top10(spark: SparkSession, source_dir: str, text: str = FUZZY_TEXT) -> DataFrame:
    """The ten best fuzzy matches of ``text`` by BM25: ``rank, id, score``."""
    index = MovieIndex(open_catalog(spark, source_dir), A.FUZZY_FIELDS)
    qterms, expansions = _fuzzy_setup(index, S.query_table(spark, text))
    scores = S.bm25_scores(qterms, expansions, index.fuzzy_terms(), index.fuzzy_lengths())
    return S.top_hits(scores, 10).select("rank", "id", "score")


def search_all_fields(spark: SparkSession, source_dir: str, text: str = ALL_FIELDS_TEXT) -> DataFrame:
    """Documents with any term of ``text`` in a non-nested field, or an exact
    id, title or rating match: ``id, matched_terms``."""
    index = MovieIndex(open_catalog(spark, source_dir), A.FLAT_TEXT_FIELDS)
    queries = S.query_table(spark, text)
    flat = index.terms().where(F.col("field").isin(list(A.FLAT_TEXT_FIELDS)))
    return S.all_fields_matches(queries, S.query_terms(queries), index.docs(), flat).select(
        "id", "matched_terms")


def nested_actor_match(spark: SparkSession, source_dir: str, clauses=None) -> DataFrame:
    """Films where one actor meets every clause: ``id, elements``.

    Default clauses: the most asked nested-actor query of the log.
    """
    catalog = open_catalog(spark, source_dir)
    index = MovieIndex(catalog, ("actors.name",))
    if clauses is None:
        clauses = [most_asked(catalog, "nested_actor") or ""]
    table = spark.createDataFrame([(0, i, c) for i, c in enumerate(clauses)],
                                  "qid long, clause int, text string")
    return S.nested_matches(table, index.terms()).select("id", "elements")


def term_lookup_by_id(spark: SparkSession, source_dir: str, value: str | None = None) -> DataFrame:
    """The movies document whose id equals ``value`` exactly (default: the most
    asked id lookup of the log, as typed)."""
    catalog = open_catalog(spark, source_dir)
    if value is None:
        value = most_asked(catalog, "id_lookup") or ""
    return S.term_lookup(MovieIndex(catalog).docs(), value)


def genre_facet(spark: SparkSession, source_dir: str) -> DataFrame:
    """The hundred most frequent genre names with their document counts."""
    return S.genre_facet(MovieIndex(open_catalog(spark, source_dir)).docs(), 100)


def titles_in_raw_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """All movies documents by raw title (code points, nulls last), then id."""
    docs = MovieIndex(open_catalog(spark, source_dir)).docs().select("id", "title")
    return ordered_positions(docs, [F.col("title").asc_nulls_last(), F.col("id")]).select(
        "position", "id", "title")


# --------------------------------------------------------------------------
# Person and genre searches
# --------------------------------------------------------------------------

def people_terms(catalog) -> DataFrame:
    """``id, field, terms`` of the analysed full names of the person documents."""
    people = D.people_full(catalog.person(), catalog.person_film_work())
    return people.select("id", F.lit("full_name").alias("field"), A.analyzed_terms(F.col("full_name")).alias("terms")).where(
        "terms is not null")


def _person_index(catalog):
    people = D.people_full(catalog.person(), catalog.person_film_work())
    terms = A.single_field_terms(people, "id", "full_name").withColumn("field", F.lit("full_name"))
    lengths = terms.groupBy("id", "field").agg(F.sum("tf").alias("length"))
    return terms, lengths


def person_name_search(spark: SparkSession, source_dir: str, text: str | None = None) -> DataFrame:
    """The ten people whose full name best matches ``text`` (fuzzy, BM25).

    Default text: the most asked person-name query of the log."""
    catalog = open_catalog(spark, source_dir)
    if text is None:
        text = most_asked(catalog, "person_name") or ""
    terms, lengths = _person_index(catalog)
    qterms = S.query_terms(S.query_table(spark, text))
    expansions = S.expand_terms(qterms, A.vocabulary(terms))
    scores = S.bm25_scores(qterms, expansions, terms, lengths)
    return S.top_hits(scores, 10).select("rank", "id", "score")


def genre_name_lookup(spark: SparkSession, source_dir: str, value: str = GENRE_NAME) -> DataFrame:
    """Genre documents whose raw name equals ``value`` exactly."""
    c = open_catalog(spark, source_dir)
    return S.term_lookup(D.genres_full(c.genre()), value, "name").select("id", "name")


# --------------------------------------------------------------------------
# The prose corpus
# --------------------------------------------------------------------------

def _corpus(spark, catalog):
    terms = A.corpus_term_table(catalog.table("documents"), partitions=shuffle_partitions(spark)).withColumn(
        "field", F.lit("text")).checkpoint(eager=True)
    return terms


def documents_fuzzy_search(spark: SparkSession, source_dir: str, text: str = DOCUMENTS_TEXT) -> DataFrame:
    """Corpus documents holding an expansion of a term of ``text``: ``doc_id, best_edits``."""
    terms = _corpus(spark, open_catalog(spark, source_dir))
    qterms = S.query_terms(S.query_table(spark, text))
    expansions = S.expand_terms(qterms, A.vocabulary(terms))
    return S.fuzzy_matches(qterms, expansions, terms, key="doc_id").select("doc_id", "best_edits")


def documents_ranked_search(spark: SparkSession, source_dir: str, text: str = DOCUMENTS_TEXT) -> DataFrame:
    """The ten corpus documents most relevant to ``text`` by BM25 (exact terms)."""
    terms = _corpus(spark, open_catalog(spark, source_dir))
    qterms = S.query_terms(S.query_table(spark, text))
    expansions = S.exact_expansions(qterms, A.vocabulary(terms))
    lengths = terms.select("doc_id", "field", "length").distinct()
    scores = S.bm25_scores(qterms, expansions, terms, lengths, key="doc_id", weighted=False)
    return S.top_hits(scores, 10, key="doc_id").select("rank", "doc_id", "score")


# --------------------------------------------------------------------------
# Search-log replay
# --------------------------------------------------------------------------

def _log(catalog, kind=None):
    log = catalog.table("search_log")
    return log if kind is None else log.where(F.col("kind") == kind)


def _distinct_texts(rows: DataFrame) -> DataFrame:
    """Distinct non-null texts as a query table keyed by the text itself."""
    return rows.where(F.col("query_text").isNotNull()).select(
        F.col("query_text").alias("qid"), F.col("query_text").alias("text")).distinct()


def search_log_fuzzy_top10(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every logged fuzzy search, ranked: ``query_id, rank, id, score`` (page size
    from the log, 10 when null)."""
    catalog = open_catalog(spark, source_dir)
    index = MovieIndex(catalog, A.FUZZY_FIELDS)
    rows = _log(catalog, "fuzzy").select("query_id", "query_text",
                                         F.coalesce("size", F.lit(10)).alias("k"))
    k_max = rows.agg(F.max("k")).collect()[0][0] or 10
    queries = _distinct_texts(rows)
    qterms, expansions = _fuzzy_setup(index, queries)
    scores = S.bm25_scores(qterms, expansions, index.fuzzy_terms(), index.fuzzy_lengths())
    pages = S.top_hits(scores, k_max, k_max=k_max)
    return (rows.join(pages.withColumnRenamed("qid", "query_text"), "query_text")
            .where(F.col("rank") <= F.col("k"))
            .select("query_id", "rank", "id", "score"))


def _fuzzy_words(qterms: DataFrame, expansions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fuzzy searches as the words and their variants that ``hit_counts`` takes."""
    word = F.xxhash64(F.lit("fuzzy"), "qterm").alias("word")
    return qterms.select("qid", word), expansions.select(word, term_key("field", "term").alias("term"))


def _exact_words(queries: DataFrame, fields) -> DataFrame:
    """``qid, word, term`` of searches for documents that hold any analysed term of the text in any of ``fields``."""
    return S.query_terms(queries).select(
        "qid", F.xxhash64(F.lit(",".join(fields)), "qterm").alias("word"),
        F.explode(F.array(*[term_key(F.lit(f), F.col("qterm")) for f in fields])).alias("term"))


def hits_by_text(spark: SparkSession, catalog, index: MovieIndex) -> DataFrame:
    """``kind, query_text, hits`` for every distinct logged text of a text kind that has hits."""
    log = _log(catalog)

    def texts(kind: str) -> DataFrame:
        return _distinct_texts(log.where(F.col("kind") == kind))

    def of_kind(kind: str, words: DataFrame) -> DataFrame:
        return words.select(F.concat(F.lit(f"{kind}:"), "qid").alias("qid"), "word")

    fuzzy, variants = _fuzzy_words(*_fuzzy_setup(index, texts("fuzzy")))
    anywhere = _exact_words(texts("all_fields"), A.FLAT_TEXT_FIELDS)
    whole = texts("all_fields").select("qid", F.xxhash64(F.lit("whole"), "text").alias("word"), F.explode(
        S.whole_text_keys(F.col("text"))).alias("term")).where("term is not null")
    actors = _exact_words(texts("nested_actor"), ["actors.name"])  # one clause: any actor with any of its terms
    exact = anywhere.unionByName(whole).unionByName(actors)
    words = of_kind("fuzzy", fuzzy).unionByName(of_kind("all_fields", anywhere.unionByName(whole))).unionByName(
        of_kind("nested_actor", actors)).distinct()
    held = held_terms(index.analysed()).unionByName(index.docs().select("id", S.document_keys().alias("held")))
    films = hit_counts(words, variants.unionByName(exact.select("word", "term")), held)

    looked = texts("id_lookup").join(index.docs().select(F.col("id").alias("qid")), "qid", "left_semi")

    people = staged(people_terms(catalog), "people")
    asked = staged(S.query_terms(texts("person_name")), "query-terms")
    named = hit_counts(*_fuzzy_words(asked, staged(S.expand_terms(
        asked, A.value_vocabulary(people, ["full_name"])), "expansions")), held_terms(people))
    return films.select(F.substring_index("qid", ":", 1).alias("kind"), F.expr("substring(qid, instr(qid, ':') + 1)").alias(
        "query_text"), F.col("count").alias("hits")).unionByName(
        looked.select(F.lit("id_lookup").alias("kind"), F.col("qid").alias("query_text"), F.lit(1).cast("long").alias("hits"))
    ).unionByName(named.select(F.lit("person_name").alias("kind"), F.col("qid").alias("query_text"), F.col("count").alias("hits")))


def search_log_hit_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hits of every logged request by its kind: ``query_id, kind, hits``."""
    catalog = open_catalog(spark, source_dir)
    index = MovieIndex(catalog, (*A.FLAT_TEXT_FIELDS, "actors.name"))
    total = index.docs().count()
    by_text = hits_by_text(spark, catalog, index)
    log = _log(catalog).select("query_id", "kind", "query_text")
    joined = log.join(by_text, ["kind", "query_text"], "left")
    hits = (F.when(F.col("kind").isin("match_all", "genre_facet"), F.lit(total))
            .when(F.col("kind").isin(list(TEXT_KINDS)) & F.col("query_text").isNotNull(),
                  F.coalesce(F.col("hits"), F.lit(0)))
            .otherwise(F.lit(0)))
    return joined.select("query_id", "kind", hits.cast("long").alias("hits"))


def zero_result_queries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Logged texts that found nothing, with how often and when they were asked."""
    catalog = open_catalog(spark, source_dir)
    counts = search_log_hit_counts(spark, source_dir)
    log = _log(catalog).select("query_id", "query_text", "issued_at")
    return (counts.where(F.col("hits") == 0).join(log, "query_id")
            .where(F.col("query_text").isNotNull())
            .groupBy("kind", "query_text")
            .agg(F.count(F.lit(1)).alias("queries"), F.min("issued_at").alias("first_issued"),
                 F.max("issued_at").alias("last_issued")))


def lookup_key_normalize(spark: SparkSession, source_dir: str) -> DataFrame:
    """Logged id lookups as canonical UUIDs, and whether each names a document."""
    catalog = open_catalog(spark, source_dir)
    ids = MovieIndex(catalog).docs().select(F.col("id").alias("canonical"), F.lit(True).alias("_hit"))
    rows = _log(catalog, "id_lookup").select("query_id", canonical_uuid(F.col("query_text")).alias("canonical"))
    return rows.join(ids, "canonical", "left").select(
        "query_id", "canonical", F.coalesce("_hit", F.lit(False)).alias("found"))


def suggest_spelling(spark: SparkSession, source_dir: str) -> DataFrame:
    """A known word for every word of the logged text searches that no film document holds."""
    catalog = open_catalog(spark, source_dir)
    known = A.remove_stopwords(A.tokenize(A.field_values(MovieIndex(catalog).docs()))).groupBy(
        F.col("token").alias("term")).agg(F.countDistinct("id").alias("docs")).checkpoint()
    asked = _log(catalog).where(F.col("kind").isin("fuzzy", "all_fields")).select(
        F.explode(F.array_distinct(A.token_array(F.col("query_text")))).alias("word"))
    unknown = (A.remove_stopwords(asked, "word").groupBy("word").agg(F.count("*").alias("searches"))
               .join(known.select(F.col("term").alias("word")), "word", "left_anti").checkpoint())
    return unknown.join(S.suggested_terms(unknown, known), "word", "left").select(
        "word", "searches", "suggestion", "edits")


def name_completions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored table that completes film titles and people's names while a user types."""
    docs = MovieIndex(open_catalog(spark, source_dir)).docs()
    path = new_run_dir(spark, "completions")
    S.completions(docs, ("title", "director", "actors_names", "writers_names")).write.parquet(path)
    return spark.read.parquet(path)


def related_films(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored table of the ten films most closely related to each film through their people."""
    from ..operators.related import related_films as related
    c = open_catalog(spark, source_dir)
    path = new_run_dir(spark, "related-films")
    related(c.film_work(), c.person_film_work(), c.person()).write.parquet(path)
    return spark.read.parquet(path)


def facet_of_search_hits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per logged fuzzy search, its matching films per genre name (top 100)."""
    catalog = open_catalog(spark, source_dir)
    index = MovieIndex(catalog, A.FUZZY_FIELDS)
    rows = _log(catalog, "fuzzy").select("query_id", "query_text")
    words, variants = _fuzzy_words(*_fuzzy_setup(index, _distinct_texts(rows)))
    facets = S.facet_of_matches(words, variants, held_terms(index.analysed()), index.docs(), 100)
    return (rows.join(facets.withColumnRenamed("qid", "query_text"), "query_text")
            .select("query_id", "name", "count"))
