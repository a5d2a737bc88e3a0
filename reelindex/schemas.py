"""Declared schemas of the catalogue tables and of the three document layouts.

Every reader applies these schemas instead of inferring one, and every load
checks documents against them, so an undeclared field never reaches a target.
"""

from pyspark.sql import types as T

ID = T.StringType()

FILM_WORK = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("modified", T.TimestampType()),
])

PERSON = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("modified", T.TimestampType()),
])

GENRE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("modified", T.TimestampType()),
])

PERSON_FILM_WORK = T.StructType([
    T.StructField("film_work_id", T.StringType()),
    T.StructField("person_id", T.StringType()),
    T.StructField("role", T.StringType()),
])

GENRE_FILM_WORK = T.StructType([
    T.StructField("film_work_id", T.StringType()),
    T.StructField("genre_id", T.StringType()),
])

SYNC_STATE = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("watermark", T.TimestampType()),
])

FILM_WORK_CHANGES = T.StructType([
    T.StructField("change_seq", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("modified", T.TimestampType()),
    T.StructField("arrived_at", T.TimestampType()),
])

INDEX_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("index_name", T.StringType()),
    T.StructField("doc_id", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
])

SEARCH_LOG = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("issued_at", T.TimestampType()),
    T.StructField("index_name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("query_text", T.StringType()),
    T.StructField("size", T.IntegerType()),
])

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
])

# Past versions of films, with the links they had, and former names of people and genres.
FILM_WORK_HISTORY = T.StructType([
    T.StructField("version_id", T.LongType()),
    *FILM_WORK.fields,
    T.StructField("credits", T.ArrayType(T.StructType([
        T.StructField("person_id", T.StringType()), T.StructField("role", T.StringType())]))),
    T.StructField("genre_ids", T.ArrayType(T.StringType())),
    T.StructField("valid_from", T.TimestampType()),
    T.StructField("valid_to", T.TimestampType()),
])

NAME_HISTORY = T.StructType([
    T.StructField("version_id", T.LongType()),
    T.StructField("entity", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("valid_from", T.TimestampType()),
    T.StructField("valid_to", T.TimestampType()),
])

TABLES = {
    "film_work": FILM_WORK,
    "person": PERSON,
    "genre": GENRE,
    "person_film_work": PERSON_FILM_WORK,
    "genre_film_work": GENRE_FILM_WORK,
    "sync_state": SYNC_STATE,
    "film_work_changes": FILM_WORK_CHANGES,
    "index_requests": INDEX_REQUESTS,
    "search_log": SEARCH_LOG,
    "documents": DOCUMENTS,
    "film_work_history": FILM_WORK_HISTORY,
    "name_history": NAME_HISTORY,
}

# A link to another document: {id, name}, id first.
REF = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
])

MOVIES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("imdb_rating", T.DoubleType()),
    T.StructField("genre", T.ArrayType(REF)),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("director", T.ArrayType(T.StringType())),
    T.StructField("actors_names", T.ArrayType(T.StringType())),
    T.StructField("writers_names", T.ArrayType(T.StringType())),
    T.StructField("actors", T.ArrayType(REF)),
    T.StructField("writers", T.ArrayType(REF)),
])

FILMOGRAPHY_ENTRY = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("role", T.ArrayType(T.StringType())),
])

PERSON_DOC = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("films", T.ArrayType(FILMOGRAPHY_ENTRY)),
])

GENRE_DOC = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
])

DOCUMENT_SCHEMAS = {"movies": MOVIES, "person": PERSON_DOC, "genre": GENRE_DOC}

# The five cursors the sync keeps, one per (target, source table) pair.
CURSOR_KEYS = (
    "movies_index_modified_filmwork",
    "movies_index_modified_person",
    "movies_index_modified_genre",
    "person_index_modified",
    "genre_index_modified",
)

# Which source table drives each cursor.
CURSOR_SOURCES = {
    "movies_index_modified_filmwork": "film_work",
    "movies_index_modified_person": "person",
    "movies_index_modified_genre": "genre",
    "person_index_modified": "person",
    "genre_index_modified": "genre",
}
