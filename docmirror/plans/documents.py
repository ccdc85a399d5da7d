"""Jobs that build, validate and serialise the documents of the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmirror.functions.ids import uuid_key
from docmirror.functions.json import document_json as to_json_text
from docmirror.operators import documents as D
from docmirror.operators import validate as V
from docmirror.operators.delivery import checked_rows, stop_on_invalid, write_rejects
from docmirror.plans.common import hot_people, load
from docmirror.session import scratch_dir
from docmirror.sources.tables import read_table


def movie_documents(spark: SparkSession, base: str) -> DataFrame:
    """One nested movie document per film, before validation."""
    cat = load(spark, base)
    return D.movie_documents(cat.film_work, cat.person, cat.genre, cat.person_film_work,
                             cat.genre_film_work, hot=hot_people(spark, base, cat))


def genre_documents(spark: SparkSession, base: str) -> DataFrame:
    """One document per linked genre with its link-row count, before validation."""
    cat = load(spark, base)
    return D.genre_documents(cat.genre, cat.genre_film_work)


def person_documents(spark: SparkSession, base: str) -> DataFrame:
    """One document per credited person, before validation."""
    cat = load(spark, base)
    return D.person_documents(cat.person, cat.person_film_work)


def all_documents(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    cat = load(spark, base)
    return D.catalog_documents(cat, hot=hot_people(spark, base, cat))


def validate_documents(spark: SparkSession, base: str, sink: str | None = None,
                       on_invalid: str = "reject") -> DataFrame:
    """Validity and faulty fields of every built document.

    Rejected documents go to the rejects table of ``sink`` (a new work folder by
    default); with ``on_invalid='fail'`` an invalid document stops the job instead.
    """
    root = scratch_dir(spark, "validate")
    rows = checked_rows(all_documents(spark, base))
    # Only rejected documents are needed in full.
    (rows.withColumn("_source", F.when(F.size("faults") > 0, F.col("_source")))
     .write.parquet(root + "/checked"))
    staged = spark.read.parquet(root + "/checked")
    if on_invalid == "fail":
        stop_on_invalid(staged)
    write_rejects(spark, staged, sink or root)
    return staged.select("_index", F.col("_id").alias("id"), (F.size("faults") == 0).alias("valid"), "faults")


def reject_summary(spark: SparkSession, base: str) -> DataFrame:
    """Rejected documents per collection and faulty field."""
    return V.reject_summary(V.validate_documents(all_documents(spark, base)))


def document_json(spark: SparkSession, base: str) -> DataFrame:
    """Each movie document as JSON text with explicit nulls."""
    docs = movie_documents(spark, base)
    return docs.select("id", to_json_text(docs).alias("json"))


def lookup_by_ids(spark: SparkSession, base: str) -> DataFrame:
    """Movie documents of only the films the change feed names.

    The id set is semi-joined to the films and to both link tables before any
    aggregation, so only the selected films' links are shuffled.
    """
    cat = load(spark, base)
    feed = read_table(spark, base, "change_feed")
    ids = (feed.where(F.col("source_table") == "film_work")
           .select(uuid_key("row_id").alias("k")).distinct())
    return movie_documents_for(cat, ids, hot_people(spark, base, cat))


def movie_documents_for(cat, ids: DataFrame, hot=None) -> DataFrame:
    """Movie documents restricted to the film keys in ``ids`` (column ``k``)."""
    films = cat.film_work.join(ids, uuid_key(cat.film_work["id"]) == ids["k"], "left_semi")
    pfw = cat.person_film_work.join(ids, uuid_key(cat.person_film_work["film_work_id"]) == ids["k"],
                                    "left_semi")
    gfw = cat.genre_film_work.join(ids, uuid_key(cat.genre_film_work["film_work_id"]) == ids["k"],
                                   "left_semi")
    return D.movie_documents(films, cat.person, cat.genre, pfw, gfw, hot=hot)


def films_without_links(spark: SparkSession, base: str) -> DataFrame:
    """Films whose document has no genre, or no person in any of its six arrays."""
    docs = movie_documents(spark, base)
    people = ["director", "actors_names", "writers_names", "actors", "writers", "directors"]
    no_genre = F.size("genre") == 0
    no_people = F.lit(True)
    for c in people:
        no_people = no_people & (F.size(c) == 0)
    return (docs.select("id", no_genre.alias("no_genre"), no_people.alias("no_people"))
            .where(F.col("no_genre") | F.col("no_people")))


# --- DuckDB SQL stating the results above -----------------------------------------

def _k(expr: str) -> str:
    from docmirror.functions.ids import uuid_key_sql
    return uuid_key_sql(expr)


def _sorted_refs(agg: str) -> str:
    """Sort ``{id, name}`` objects by id, then name, nulls first."""
    return (f"list_transform(list_sort(list_transform({agg}, lambda x: {{'a': x.id IS NOT NULL, "
            f"'b': x.id, 'c': x.name IS NOT NULL, 'd': x.name}})), lambda y: {{'id': y.b, 'name': y.d}})")


def _role_cols() -> str:
    cols = []
    for role, (names, refs) in D.ROLE_FIELDS.items():
        name_list = (f"list(DISTINCT p.full_name) FILTER (WHERE pl.role = '{role}'"
                     f" AND p.full_name IS NOT NULL)")
        ref_list = ("list(DISTINCT {'id': p.id, 'name': p.full_name})"
                    f" FILTER (WHERE pl.role = '{role}')")
        cols.append(f"coalesce(list_sort({name_list}), []) AS {names}")
        cols.append(f"coalesce({_sorted_refs(ref_list)}, []) AS {refs}")
    return ",\n       ".join(cols)


#: Movie documents as one direct join of films, both link tables and both entity
#: tables, grouped per film (independent of the per-link-table plan above).
MOVIE_DOCUMENTS_SQL = f"""
WITH f AS (SELECT {_k('id')} AS id, rating, length, title, description FROM film_work),
p AS (SELECT {_k('id')} AS id, full_name FROM person),
g AS (SELECT {_k('id')} AS id, name FROM genre),
pl AS (SELECT {_k('film_work_id')} AS film, {_k('person_id')} AS person, role FROM person_film_work
       WHERE role IN ('director', 'actor', 'writer')),
gl AS (SELECT {_k('film_work_id')} AS film, {_k('genre_id')} AS genre FROM genre_film_work),
gs AS (SELECT gl.film, {_sorted_refs("list(DISTINCT {'id': g.id, 'name': g.name})")} AS genre
       FROM gl JOIN g ON g.id = gl.genre GROUP BY gl.film),
ps AS (SELECT pl.film,
       {_role_cols()}
       FROM pl LEFT JOIN p ON p.id = pl.person GROUP BY pl.film)
SELECT f.id, coalesce(f.rating, 0.0) AS imdb_rating, coalesce(f.length, 0) AS length,
       coalesce(gs.genre, []) AS genre, f.title, f.description,
       coalesce(ps.director, []) AS director, coalesce(ps.actors_names, []) AS actors_names,
       coalesce(ps.writers_names, []) AS writers_names, coalesce(ps.actors, []) AS actors,
       coalesce(ps.writers, []) AS writers, coalesce(ps.directors, []) AS directors
FROM f LEFT JOIN gs ON gs.film = f.id LEFT JOIN ps ON ps.film = f.id
"""

#: Genres with link rows and the number of their link rows.
GENRE_DOCUMENTS_SQL = f"""
SELECT g.id, g.name, g.description, CAST(count(*) AS INTEGER) AS films_count
FROM (SELECT {_k('id')} AS id, name, description FROM genre) g
JOIN (SELECT {_k('genre_id')} AS gid FROM genre_film_work) l ON l.gid = g.id
GROUP BY g.id, g.name, g.description
"""

#: People named by at least one link row.
PERSON_DOCUMENTS_SQL = f"""
SELECT DISTINCT p.id, p.full_name AS name
FROM (SELECT {_k('id')} AS id, full_name FROM person) p
JOIN (SELECT {_k('person_id')} AS pid FROM person_film_work) l ON l.pid = p.id
"""

#: Movie documents of the films the change feed names.
LOOKUP_BY_IDS_SQL = f"""
SELECT * FROM ({MOVIE_DOCUMENTS_SQL}) d
WHERE d.id IN (SELECT {_k('row_id')} FROM change_feed WHERE source_table = 'film_work')
"""

#: Films whose document lacks genres or people.
FILMS_WITHOUT_LINKS_SQL = f"""
SELECT id, len(genre) = 0 AS no_genre,
       len(director) + len(actors_names) + len(writers_names) + len(actors) + len(writers)
         + len(directors) = 0 AS no_people
FROM ({MOVIE_DOCUMENTS_SQL}) d
WHERE len(genre) = 0 OR len(director) + len(actors_names) + len(writers_names) + len(actors)
      + len(writers) + len(directors) = 0
"""


def _faults_sql(checks: list[tuple[str, str]]) -> str:
    items = ", ".join(f"CASE WHEN {cond} THEN '{name}' END" for name, cond in checks)
    return f"list_sort(list_filter([{items}], lambda f: f IS NOT NULL))"


def _refs_bad(col: str) -> str:
    from docmirror.functions.ids import canonical_uuid_sql
    return (f"{col} IS NULL OR len(list_filter({col}, lambda x: x IS NULL OR x.name IS NULL OR "
            f"{canonical_uuid_sql('x.id')} IS NULL)) > 0")


def _names_bad(col: str) -> str:
    return f"{col} IS NULL OR len(list_filter({col}, lambda x: x IS NULL)) > 0"


def _id_bad(col: str = "id") -> str:
    from docmirror.functions.ids import canonical_uuid_sql
    return f"{canonical_uuid_sql(col)} IS NULL"


_MOVIE_FAULTS = _faults_sql([
    ("actors", _refs_bad("actors")), ("actors_names", _names_bad("actors_names")),
    ("description", "description IS NULL"), ("director", _names_bad("director")),
    ("directors", _refs_bad("directors")), ("genre", _refs_bad("genre")), ("id", _id_bad()),
    ("imdb_rating", "imdb_rating IS NULL"), ("length", "length IS NULL"),
    ("title", "title IS NULL"), ("writers", _refs_bad("writers")),
    ("writers_names", _names_bad("writers_names"))])
_GENRE_FAULTS = _faults_sql([("description", "description IS NULL"),
                             ("films_count", "films_count IS NULL"), ("id", _id_bad()),
                             ("name", "name IS NULL")])
_PERSON_FAULTS = _faults_sql([("id", _id_bad()), ("name", "name IS NULL")])

#: Validity and faulty fields of every built document.
VALIDATE_DOCUMENTS_SQL = f"""
WITH v AS (
  SELECT 'movies' AS _index, id, {_MOVIE_FAULTS} AS faults FROM ({MOVIE_DOCUMENTS_SQL}) m
  UNION ALL
  SELECT 'genres', id, {_GENRE_FAULTS} FROM ({GENRE_DOCUMENTS_SQL}) g
  UNION ALL
  SELECT 'persons', id, {_PERSON_FAULTS} FROM ({PERSON_DOCUMENTS_SQL}) p)
SELECT _index, id, len(faults) = 0 AS valid, faults FROM v
"""

#: Rejected documents per collection and fault.
REJECT_SUMMARY_SQL = f"""
SELECT _index, fault, count(*) AS documents
FROM (SELECT _index, unnest(faults) AS fault FROM ({VALIDATE_DOCUMENTS_SQL}) v WHERE NOT valid) r
GROUP BY ALL
"""
