"""Declared schemas of the source tables, the control tables and the documents.

The document schemas are declared once here.  Each field's metadata names its
search-index kind (keyword, text, nested, float, integer), so validation, the
strict-mapping check and the term tables all derive from the same declaration.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampType()


def _f(name, dtype, kind=None):
    meta = {"index": kind} if kind else {}
    return T.StructField(name, dtype, True, meta)


# --- sources ---------------------------------------------------------------

FILM_WORK = T.StructType([
    _f("id", S), _f("title", S), _f("description", S), _f("rating", T.DoubleType()),
    _f("length", T.IntegerType()), _f("modified", TS)])

PERSON = T.StructType([_f("id", S), _f("full_name", S), _f("modified", TS)])

GENRE = T.StructType([_f("id", S), _f("name", S), _f("description", S), _f("modified", TS)])

PERSON_FILM_WORK = T.StructType([_f("film_work_id", S), _f("person_id", S), _f("role", S)])

GENRE_FILM_WORK = T.StructType([_f("film_work_id", S), _f("genre_id", S)])

CHANGE_FEED = T.StructType([
    _f("seq", T.LongType()), _f("source_table", S), _f("row_id", S),
    _f("modified", TS), _f("received_at", TS)])

SYNC_STATE = T.StructType([_f("key", S), _f("value", S), _f("saved_at", TS)])

BULK_RESPONSES = T.StructType([_f("batch_id", T.LongType()), _f("sent_at", TS), _f("body", S)])

INDEXED_DOCS = T.StructType([
    _f("_id", S), _f("_index", S), _f("_version", T.LongType()),
    _f("indexed_at", TS), _f("_source", S)])

SOURCE_SCHEMAS = {
    "film_work": FILM_WORK,
    "person": PERSON,
    "genre": GENRE,
    "person_film_work": PERSON_FILM_WORK,
    "genre_film_work": GENRE_FILM_WORK,
    "change_feed": CHANGE_FEED,
    "sync_state": SYNC_STATE,
    "bulk_responses": BULK_RESPONSES,
    "indexed_docs": INDEXED_DOCS,
}

# --- documents -------------------------------------------------------------

#: Nested ``{id, name}`` object of genre and person arrays.
REF = T.StructType([_f("id", S, "keyword"), _f("name", S, "text")])

MOVIE = T.StructType([
    _f("id", S, "keyword"),
    _f("imdb_rating", T.DoubleType(), "float"),
    _f("length", T.IntegerType(), "integer"),
    _f("genre", T.ArrayType(REF), "nested"),
    _f("title", S, "text+raw"),
    _f("description", S, "text"),
    _f("director", T.ArrayType(S), "text"),
    _f("actors_names", T.ArrayType(S), "text"),
    _f("writers_names", T.ArrayType(S), "text"),
    _f("actors", T.ArrayType(REF), "nested"),
    _f("writers", T.ArrayType(REF), "nested"),
    _f("directors", T.ArrayType(REF), "nested"),
])

GENRE_DOC = T.StructType([
    _f("id", S, "keyword"), _f("name", S, "text+raw"), _f("description", S, "text"),
    _f("films_count", T.IntegerType(), "integer")])

PERSON_DOC = T.StructType([_f("id", S, "keyword"), _f("name", S, "text+raw")])

#: Collection name -> document schema.
COLLECTIONS = {"movies": MOVIE, "genres": GENRE_DOC, "persons": PERSON_DOC}

#: A bulk row: collection, document id and the document as JSON text.
BULK_ROW = T.StructType([_f("_index", S), _f("_id", S), _f("_source", S)])

#: A stored collection row.
STORED_DOC = T.StructType([_f("_index", S), _f("_id", S), _f("_source", S),
                           _f("_version", T.LongType())])


def field_kind(schema: T.StructType, name: str) -> str | None:
    return schema[name].metadata.get("index")


def fields_of_kind(schema: T.StructType, *kinds: str) -> list[str]:
    return [f.name for f in schema.fields if f.metadata.get("index") in kinds]
