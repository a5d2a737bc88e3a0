"""Runnable jobs: each takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` holds the catalogue tables as ``<table>.parquet``. Jobs that
load targets write them to a new folder under the session's checkpoint root
and return what the target holds afterwards. Parameterised searches use the
defaults below; the operators in ``reelindex.operators`` take any value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions.columns import canonical_uuid
from ..operators import analysis as A
from ..operators import changes as C
from ..operators import documents as D
from ..operators import nesting as N
from ..operators import reports as R
from ..operators import search as S
from ..operators.conform import classify_requests, latest_accepted
from ..operators.ranking import ordered_positions
from ..session import shuffle_partitions
from ..sources.targets import DocumentTarget
from .catalogue import MovieIndex, open_catalog
from .sync import Targets, full_load, load_cursors, month_bounds, next_cursors, sync_cycle

# Default parameters of the single-query jobs.
FUZZY_TEXT = "camp"
ALL_FIELDS_TEXT = "N//A"
GENRE_NAME = "Sci-Fi"
DOCUMENTS_TEXT = "orantion nicht"


# --------------------------------------------------------------------------
# Documents
# --------------------------------------------------------------------------

def movies_full_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build every movies document, upsert them into a new movies target, store
    the three movies cursors, and return the target's contents."""
    catalog = open_catalog(spark, source_dir)
    targets = Targets.fresh(spark, "movies-full-load")
    full_load(catalog, targets, "movies")
    return targets.movies.read()


def person_full_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build every person document (filmography with roles) into a new target."""
    catalog = open_catalog(spark, source_dir)
    targets = Targets.fresh(spark, "person-full-load")
    full_load(catalog, targets, "person")
    return targets.person.read()


def genre_full_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load one document per genre with a change timestamp into a new target."""
    catalog = open_catalog(spark, source_dir)
    targets = Targets.fresh(spark, "genre-full-load")
    full_load(catalog, targets, "genre")
    return targets.genre.read()


def film_credit_objects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per film, its distinct ``{role, id, name}`` credits (every role kept)."""
    c = open_catalog(spark, source_dir)
    return N.film_credit_objects(c.film_work(), c.person_film_work(), c.person())


def film_genre_objects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per film, its distinct ``{id, name}`` genres."""
    c = open_catalog(spark, source_dir)
    return N.film_genre_objects(c.film_work(), c.genre_film_work(), c.genre())


def person_film_roles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per (person, film) of the credit table, all roles with repeats."""
    c = open_catalog(spark, source_dir)
    return N.collect_roles(c.person_film_work()).select("person_id", "film_work_id", "roles")


def apply_user_transform(spark: SparkSession, source_dir: str, fn=None) -> DataFrame:
    """The movies documents passed through an optional batch function (identity)."""
    c = open_catalog(spark, source_dir)
    return R.apply_transform(MovieIndex(c).docs(), fn)


def bulk_export_actions(spark: SparkSession, source_dir: str, batch_size: int = 500) -> DataFrame:
    """Every movies document as a bulk index action line, in batches of 500 ids,
    written as one text file per batch; returns ``batch, id, line``."""
    from ..sources.export import bulk_actions, write_batches
    from ..session import new_run_dir
    c = open_catalog(spark, source_dir)
    actions = bulk_actions(MovieIndex(c).docs(), "movies", batch_size)
    write_batches(actions, new_run_dir(spark, "bulk-export"))
    return actions


def upsert_film_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the film edit feed to the film table; the merged table is written
    to a keyed target and returned."""
    from ..operators.merge import film_versions, merge_film_versions
    from ..session import new_run_dir
    c = open_catalog(spark, source_dir)
    target = DocumentTarget(spark, new_run_dir(spark, "film-table"), merge_versions_schema(),
                            key="id", order=("_has_modified", "modified", "_is_change", "_seq"))
    target.upsert(film_versions(c.film_work(), None))
    target.upsert(film_versions(None, c.table("film_work_changes")))
    return merge_film_versions(target.read())


def film_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which version of each film the catalogue held when, as a stored table; applying the feed again adds none."""
    from ..operators.merge import version_history
    from ..session import new_run_dir
    c = open_catalog(spark, source_dir)
    history = version_history(c.film_work(), c.table("film_work_changes"))
    target = DocumentTarget(spark, new_run_dir(spark, "film-history"), history.schema, group_rows=True)
    target.upsert(history)
    return target.read()


def merge_versions_schema():
    from ..operators.merge import VERSION_SCHEMA
    return VERSION_SCHEMA


# --------------------------------------------------------------------------
# Change detection and sync
# --------------------------------------------------------------------------

def _stored(spark, source_dir):
    c = open_catalog(spark, source_dir)
    return c, C.read_cursors(c.sync_state())


def changed_since_cursor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of each entity changed since its index's cursor, numbered in change order."""
    c, cur = _stored(spark, source_dir)
    parts = []
    for entity, key in (("film_work", "movies_index_modified_filmwork"),
                        ("person", "person_index_modified"), ("genre", "genre_index_modified")):
        parts.append(C.changed_since(c.table(entity), cur[key]).select(
            F.lit(entity).alias("entity"), "id", "modified"))
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return ordered_positions(rows, ["modified", "id"], ["entity"], name="seq").select(
        "entity", "id", "modified", "seq")


def next_watermarks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five cursors after one cycle, committed as a new version of a cursor table."""
    c, cur = _stored(spark, source_dir)
    targets = Targets.fresh(spark, "cursors")
    targets.cursors.commit(C.cursor_table(spark, next_cursors(c, cur)))
    return targets.cursors.read()


def movie_delta_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Films the next movies sync rebuilds, with the path(s) that reach them."""
    c, cur = _stored(spark, source_dir)
    return C.movie_delta(c.film_work(), c.person_film_work(), c.person(), c.genre_film_work(),
                         c.genre(), C.Bounds.from_cursors(cur))


def films_of_changed_people(spark: SparkSession, source_dir: str) -> DataFrame:
    """Already-synced films crediting a person changed since the person cursor."""
    c, cur = _stored(spark, source_dir)
    return C.films_of_people(
        C.already_synced(c.film_work(), cur["movies_index_modified_filmwork"]),
        c.person_film_work(),
        C.changed_since(c.person(), cur["movies_index_modified_person"]))


def films_of_changed_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    """Already-synced films linked to a genre changed since the genre cursor."""
    c, cur = _stored(spark, source_dir)
    return C.films_of_genres(
        C.already_synced(c.film_work(), cur["movies_index_modified_filmwork"]),
        c.genre_film_work(),
        C.changed_since(c.genre(), cur["movies_index_modified_genre"]))


def change_page(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first keyset page of the 100 oldest people changed after the cursor."""
    c, cur = _stored(spark, source_dir)
    return C.change_page(C.changed_since(c.person(), cur["movies_index_modified_person"]), 100)


def change_pages_drain(spark: SparkSession, source_dir: str) -> DataFrame:
    """All changed people in keyset pages of 100; a restart resumes after the last stored page."""
    from ..operators.paging import drain_pages
    from ..session import new_run_dir
    c, cur = _stored(spark, source_dir)
    changed = C.changed_since(c.person(), cur["movies_index_modified_person"])
    return drain_pages(changed, new_run_dir(spark, "change-pages"), page_size=100)


def person_refresh_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Synced people credited in films changed after the film cursor."""
    c, cur = _stored(spark, source_dir)
    return R.person_refresh_gap(c.film_work(), c.person(), c.person_film_work(), cur)


def movies_incremental_sync(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild and upsert the movies delta since the stored cursors; returns the
    documents sent (the target's rows for the delta ids)."""
    return _incremental(spark, source_dir, "movies")


def person_incremental_sync(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild and upsert the people changed since the person cursor."""
    return _incremental(spark, source_dir, "person")


def genre_incremental_sync(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the genres changed since the genre cursor."""
    return _incremental(spark, source_dir, "genre")


def _incremental(spark, source_dir, index):
    catalog = open_catalog(spark, source_dir)
    targets = Targets.fresh(spark, f"{index}-incremental")
    sync_cycle(catalog, targets, indexes=(index,))
    return targets.index(index).read()


def sync_cycle_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """One cycle over the three targets; documents written per target."""
    catalog = open_catalog(spark, source_dir)
    targets = Targets.fresh(spark, "sync-cycle")
    written = sync_cycle(catalog, targets)
    rows = [(k, int(written.get(k, 0))) for k in ("movies", "person", "genre")]
    return spark.createDataFrame(rows, "index_name string, documents long")


def multi_cycle_sync(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay month-by-month cycles from the stored cursors to the end of the data."""
    catalog = open_catalog(spark, source_dir)
    targets = Targets.fresh(spark, "multi-cycle")
    bounds = month_bounds(catalog, C.read_cursors(catalog.sync_state()))
    rows = []
    for bound in bounds:
        written = sync_cycle(catalog, targets, upper=bound)
        rows += [(bound, k, int(written.get(k, 0))) for k in ("movies", "person", "genre")]
    df = spark.createDataFrame(rows, "bound string, index_name string, documents long")
    return df.select(F.col("bound").cast("timestamp").alias("bound"), "index_name", "documents")


def late_changes_missed_by_cursor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed rows a modified-cursor reader skips: late or without timestamp."""
    c = open_catalog(spark, source_dir)
    return C.late_changes(c.table("film_work_changes"))


def unsynced_rows_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue rows without a change timestamp."""
    c = open_catalog(spark, source_dir)
    return C.unsynced_rows(c.film_work(), c.person(), c.genre())


def dangling_credits_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credit rows naming a person or film missing from the catalogue."""
    c = open_catalog(spark, source_dir)
    return R.dangling_credits(c.person_film_work(), c.person(), c.film_work())


def duplicate_links_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Link rows stored more than once."""
    c = open_catalog(spark, source_dir)
    return R.duplicate_links(c.person_film_work(), c.genre_film_work())


# --------------------------------------------------------------------------
# Strict loading of raw requests
# --------------------------------------------------------------------------

def _conform(spark, source_dir, index):
    from ..operators.conform import conform_requests, distinct_requests
    from ..session import new_run_dir
    c = open_catalog(spark, source_dir)
    requests = distinct_requests(c.table("index_requests")).where(F.col("index_name") == index)
    conformed = conform_requests(requests, index).checkpoint(eager=True)
    root = new_run_dir(spark, f"strict-{index}")
    quarantine = DocumentTarget(spark, f"{root}/quarantine", R.QUARANTINE_SCHEMA, key="request_id")
    quarantine.upsert(conformed.where(F.col("reason").isNotNull()).select(
        "request_id", "index_name", "doc_id", "body", "reason"))
    target = DocumentTarget(spark, f"{root}/{index}", R.keyed_schema(index), key="doc_id")
    target.upsert(latest_accepted(conformed, index))
    return target.read()


def conform_strict_movies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted raw movies documents, typed, latest per document id."""
    return _conform(spark, source_dir, "movies")


def conform_strict_person(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted raw person documents, latest per document id."""
    return _conform(spark, source_dir, "person")


def conform_strict_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted raw genre documents, latest per document id."""
    return _conform(spark, source_dir, "genre")


def rejected_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every refused request with its reason, written to a quarantine table."""
    from ..session import new_run_dir
    c = open_catalog(spark, source_dir)
    rejects = classify_requests(c.table("index_requests"))["rejected"]
    quarantine = DocumentTarget(spark, new_run_dir(spark, "quarantine"), R.QUARANTINE_SCHEMA,
                                key="request_id")
    quarantine.upsert(rejects)
    return quarantine.read()


# --------------------------------------------------------------------------
# Analysis
# --------------------------------------------------------------------------

def tokenize_text_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lower-cased word tokens with positions of every movies text field."""
    c = open_catalog(spark, source_dir)
    return A.tokenize(A.field_values(MovieIndex(c).docs())).select(
        "id", "field", "element", "position", "token")


def remove_stopwords(spark: SparkSession, source_dir: str) -> DataFrame:
    """The token table without English and Russian stop words."""
    return A.remove_stopwords(tokenize_text_fields(spark, source_dir))


def stem_english_vocabulary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct non-stop token with its Porter stem."""
    tokens = remove_stopwords(spark, source_dir).select("token").distinct()
    return tokens.select("token", A.stem_english(F.col("token")).alias("stem"))


def stem_russian_vocabulary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct non-stop Cyrillic token with its Snowball Russian stem."""
    from ..functions.text import CYRILLIC
    tokens = remove_stopwords(spark, source_dir).select("token").distinct().where(
        F.col("token").rlike(CYRILLIC))
    return tokens.select("token", A.stem_russian(F.col("token")).alias("stem"))


def strip_possessive_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct token with its possessive ending removed."""
    tokens = tokenize_text_fields(spark, source_dir).select("token").distinct()
    return tokens.select("token", A.strip_possessive(F.col("token")).alias("stripped"))


def movies_term_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The analysed terms of every movies text field, written as a term table
    keyed by document id (so it can be refreshed per changed document)."""
    from ..session import new_run_dir
    c = open_catalog(spark, source_dir)
    terms = MovieIndex(c).terms()
    target = DocumentTarget(spark, new_run_dir(spark, "term-table"), R.TERM_SCHEMA, key="id",
                            group_rows=True)
    target.upsert(terms)
    return target.read()


def field_lengths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Analysed terms and elements per document and text field."""
    return MovieIndex(open_catalog(spark, source_dir)).lengths()


def term_document_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per field and term: documents holding it and total occurrences."""
    return A.term_document_frequency(MovieIndex(open_catalog(spark, source_dir)).terms())


def name_index_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Analysed terms of person full names and genre names."""
    c = open_catalog(spark, source_dir)
    people = A.single_field_terms(D.people_full(c.person(), c.person_film_work()), "id", "full_name")
    genres = A.single_field_terms(D.genres_full(c.genre()), "id", "name")
    return (people.select(F.lit("person").alias("index_name"), "id", "term", "tf")
            .unionByName(genres.select(F.lit("genre").alias("index_name"), "id", "term", "tf")))


def documents_term_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The prose corpus analysed into ``doc_id, term, tf, length``."""
    c = open_catalog(spark, source_dir)
    return A.corpus_term_table(c.table("documents"), partitions=shuffle_partitions(spark))


def approx_vocabulary_size(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct terms per movies text field (exact below 1,000)."""
    terms = A.value_terms(MovieIndex(open_catalog(spark, source_dir)).analysed())
    return R.distinct_estimate(terms, ["field"], "term", "distinct_terms")


def approx_genre_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct people credited in each genre's films (exact below 1,000)."""
    c = open_catalog(spark, source_dir)
    return R.genre_reach(c.genre(), c.genre_film_work(), c.film_work(), c.person_film_work(),
                         c.person())


# --------------------------------------------------------------------------
# Streams
# --------------------------------------------------------------------------

def movies_sync_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the film edit feed as a stream to its end; return the movies target."""
    from ..session import new_run_dir
    from ..streaming.sync_stream import MoviesStream, run_to_end
    c = open_catalog(spark, source_dir)
    stream = MoviesStream(c, new_run_dir(spark, "movies-stream"))
    run_to_end(stream.start(c.path("film_work_changes")))
    return stream.movies.read()


def bulk_requests_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the raw requests as a stream to its end; return the movies target."""
    from ..session import new_run_dir
    from ..streaming.sync_stream import RequestsStream, run_to_end
    c = open_catalog(spark, source_dir)
    stream = RequestsStream(spark, new_run_dir(spark, "requests-stream"))
    run_to_end(stream.start(c.path("index_requests")))
    return stream.read("movies")
