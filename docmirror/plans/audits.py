"""Jobs reporting on catalogue quality: links, names, roles and per-entity counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docmirror.functions.ids import uuid_key_sql as _k
from docmirror.operators import audits as A
from docmirror.plans.common import load
from docmirror.session import prepare_session


def person_filmography(spark: SparkSession, base: str) -> DataFrame:
    """Films per credited person, overall and as actor, writer and director."""
    cat = load(spark, base)
    return A.person_filmography(cat.film_work, cat.person, cat.person_film_work)


def co_credits(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of people credited together on at least two films."""
    cat = load(spark, base)
    return A.co_credits(cat.film_work, cat.person, cat.person_film_work)


def related_films(spark: SparkSession, base: str) -> DataFrame:
    """The ten films closest to each film by shared credited people."""
    prepare_session(spark)
    cat = load(spark, base)
    return A.related_films(cat.film_work, cat.person, cat.person_film_work)


def genre_film_stats(spark: SparkSession, base: str) -> DataFrame:
    """Films, rated films, mean rating and mean length per linked genre."""
    cat = load(spark, base)
    return A.genre_film_stats(cat.film_work, cat.genre, cat.genre_film_work)


def genre_name_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Genres whose names coincide ignoring case and surrounding spaces."""
    return A.genre_name_conflicts(load(spark, base).genre)


def namesakes(spark: SparkSession, base: str) -> DataFrame:
    """Names held by more than one person."""
    return A.namesakes(load(spark, base).person)


def dangling_links(spark: SparkSession, base: str) -> DataFrame:
    """Link rows pointing at a missing film, person or genre."""
    cat = load(spark, base)
    return A.dangling_links(cat.film_work, cat.person, cat.genre, cat.person_film_work,
                            cat.genre_film_work)


def duplicate_links(spark: SparkSession, base: str) -> DataFrame:
    """Link rows occurring more than once."""
    cat = load(spark, base)
    return A.duplicate_links(cat.person_film_work, cat.genre_film_work)


def unknown_roles(spark: SparkSession, base: str) -> DataFrame:
    """Role values the film documents ignore."""
    return A.unknown_roles(load(spark, base).person_film_work)


def unlinked_entities(spark: SparkSession, base: str) -> DataFrame:
    """People and genres without any link row."""
    cat = load(spark, base)
    return A.unlinked_entities(cat.person, cat.genre, cat.person_film_work, cat.genre_film_work)


# --- DuckDB SQL stating the results above -----------------------------------------

_ROLES = "('actor', 'writer', 'director')"

#: Distinct existing films per credited person, overall and per role.
PERSON_FILMOGRAPHY_SQL = f"""
WITH f AS (SELECT {_k('id')} AS film FROM film_work),
l AS (SELECT {_k('film_work_id')} AS film, {_k('person_id')} AS id, role FROM person_film_work
      WHERE {_k('film_work_id')} IN (SELECT film FROM f)),
p AS (SELECT DISTINCT p.id, p.full_name AS name
      FROM (SELECT {_k('id')} AS id, full_name FROM person) p
      JOIN (SELECT {_k('person_id')} AS pid FROM person_film_work) x ON x.pid = p.id)
SELECT p.id, p.name,
  (SELECT count(DISTINCT film) FROM l WHERE l.id = p.id) AS films,
  (SELECT count(DISTINCT film) FROM l WHERE l.id = p.id AND role = 'actor') AS as_actor,
  (SELECT count(DISTINCT film) FROM l WHERE l.id = p.id AND role = 'writer') AS as_writer,
  (SELECT count(DISTINCT film) FROM l WHERE l.id = p.id AND role = 'director') AS as_director
FROM p
"""

#: Pairs of people sharing at least two films.
CO_CREDITS_SQL = f"""
WITH l AS (SELECT DISTINCT {_k('film_work_id')} AS film, {_k('person_id')} AS pid
           FROM person_film_work WHERE role IN {_ROLES}
             AND {_k('film_work_id')} IN (SELECT {_k('id')} FROM film_work)
             AND {_k('person_id')} IN (SELECT {_k('id')} FROM person))
SELECT a.pid AS person_a, b.pid AS person_b, count(*) AS shared_films
FROM l a JOIN l b ON a.film = b.film AND a.pid < b.pid
GROUP BY 1, 2 HAVING count(*) >= 2
"""

#: Per film, the ten others it shares the most people with.
RELATED_FILMS_SQL = f"""
WITH f AS (SELECT {_k('id')} AS film, CASE WHEN rating IS NULL OR isnan(rating) THEN 0 ELSE rating END AS rating
           FROM film_work),
l AS (SELECT DISTINCT {_k('film_work_id')} AS film, {_k('person_id')} AS pid
      FROM person_film_work WHERE role IN {_ROLES}
        AND {_k('film_work_id')} IN (SELECT film FROM f)
        AND {_k('person_id')} IN (SELECT {_k('id')} FROM person)),
p AS (SELECT a.film AS id, b.film AS related_id, count(*) AS shared_people
      FROM l a JOIN l b ON a.pid = b.pid AND a.film != b.film GROUP BY 1, 2)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY shared_people DESC, rating DESC, related_id) AS rank,
       related_id, shared_people
FROM p JOIN f ON f.film = related_id QUALIFY rank <= 10
"""

#: Per linked genre, its existing films and their mean rating and length.
GENRE_FILM_STATS_SQL = f"""
WITH g AS (SELECT g.id AS genre_id, g.name FROM (SELECT {_k('id')} AS id, name FROM genre) g
           WHERE g.id IN (SELECT {_k('genre_id')} FROM genre_film_work)),
l AS (SELECT DISTINCT {_k('film_work_id')} AS film, {_k('genre_id')} AS gid FROM genre_film_work),
f AS (SELECT {_k('id')} AS film, rating, length FROM film_work),
s AS (SELECT gid, count(*) AS films, count(rating) AS rated_films, avg(rating) AS avg_rating,
             avg(length) AS avg_length FROM l JOIN f ON f.film = l.film GROUP BY gid)
SELECT genre_id, name, coalesce(films, 0) AS films, coalesce(rated_films, 0) AS rated_films,
       avg_rating, avg_length
FROM g LEFT JOIN s ON s.gid = g.genre_id
"""

#: Genre names equal up to case and surrounding spaces.
GENRE_NAME_CONFLICTS_SQL = f"""
SELECT lower(regexp_replace(name, '^\\s+|\\s+$', '', 'g')) AS name_key, count(*) AS genres,
       list_sort(list({_k('id')})) AS ids, list_sort(list(DISTINCT name)) AS names
FROM genre WHERE name IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""

#: Names held by several people.
NAMESAKES_SQL = f"""
SELECT full_name, count(*) AS persons, list_sort(list({_k('id')})) AS ids
FROM person WHERE full_name IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""

#: Link groups whose film or target is missing.
DANGLING_LINKS_SQL = f"""
WITH f AS (SELECT {_k('id')} AS id FROM film_work),
p AS (SELECT {_k('id')} AS id FROM person),
g AS (SELECT {_k('id')} AS id FROM genre),
l AS (SELECT 'person_film_work' AS link_table, {_k('film_work_id')} AS film_work_id,
             {_k('person_id')} AS target_id,
             {_k('film_work_id')} IN (SELECT id FROM f) AS film_ok,
             coalesce({_k('person_id')} IN (SELECT id FROM p), false) AS target_ok
      FROM person_film_work
      UNION ALL
      SELECT 'genre_film_work', {_k('film_work_id')}, {_k('genre_id')},
             {_k('film_work_id')} IN (SELECT id FROM f),
             coalesce({_k('genre_id')} IN (SELECT id FROM g), false)
      FROM genre_film_work)
SELECT link_table, film_work_id, target_id,
       CASE WHEN NOT film_ok AND NOT target_ok THEN 'both' WHEN NOT film_ok THEN 'film'
            ELSE 'target' END AS missing,
       count(*) AS rows
FROM l WHERE NOT film_ok OR NOT target_ok GROUP BY ALL
"""

#: Repeated link rows.
DUPLICATE_LINKS_SQL = f"""
SELECT 'person_film_work' AS link_table, {_k('film_work_id')} AS film_work_id,
       {_k('person_id')} AS target_id, role, count(*) AS copies
FROM person_film_work GROUP BY ALL HAVING count(*) >= 2
UNION ALL
SELECT 'genre_film_work', {_k('film_work_id')}, {_k('genre_id')}, NULL, count(*)
FROM genre_film_work GROUP BY ALL HAVING count(*) >= 2
"""

#: Unrecognised role values.
UNKNOWN_ROLES_SQL = f"""
SELECT role, count(*) AS links, count(DISTINCT {_k('film_work_id')}) AS films,
       count(DISTINCT {_k('person_id')}) AS people
FROM person_film_work WHERE role IS NULL OR role NOT IN {_ROLES} GROUP BY role
"""

#: People and genres without links.
UNLINKED_ENTITIES_SQL = f"""
SELECT 'person' AS entity, {_k('id')} AS id, full_name AS name FROM person
WHERE {_k('id')} NOT IN (SELECT {_k('person_id')} FROM person_film_work WHERE person_id IS NOT NULL)
UNION ALL
SELECT 'genre', {_k('id')}, name FROM genre
WHERE {_k('id')} NOT IN (SELECT {_k('genre_id')} FROM genre_film_work WHERE genre_id IS NOT NULL)
"""
