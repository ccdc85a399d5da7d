"""Jobs over the change side: cursors, changed rows, affected films, paging and the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmirror.functions.ids import canonical_uuid as canonical_expr
from docmirror.operators import changes as C
from docmirror.plans.common import cursors, entity_tables, hot_people, load
from docmirror.session import prepare_session
from docmirror.sources.tables import read_table


def watermark_state(spark: SparkSession, base: str) -> DataFrame:
    """Current saved cursor per key from the append-only state log."""
    prepare_session(spark)
    return C.watermark_state(read_table(spark, base, "sync_state"))


def watermark_text(spark: SparkSession, base: str) -> DataFrame:
    """Saved cursor text parsed to an instant and written back."""
    prepare_session(spark)
    return C.watermark_text(read_table(spark, base, "sync_state"))


def changed_rows(spark: SparkSession, base: str) -> DataFrame:
    """Entity rows changed since their table's saved cursor."""
    cat = load(spark, base)
    return C.changed_rows(entity_tables(cat), cursors(spark, base))


def high_watermark(spark: SparkSession, base: str) -> DataFrame:
    """The cursor each table would save after reading its changes."""
    cat = load(spark, base)
    return C.high_watermark(entity_tables(cat), cursors(spark, base))


def _changed_sets(spark, base, cat, bounds=None):
    cur = cursors(spark, base)
    b = bounds or {}
    return (C.changed_ids(cat.film_work, cur["film_work"], b.get("film_work")),
            C.changed_ids(cat.person, cur["person"], b.get("person")),
            C.changed_ids(cat.genre, cur["genre"], b.get("genre")))


def affected_films(spark: SparkSession, base: str) -> DataFrame:
    """Every film to rebuild after the changes since the cursors, with the reasons."""
    cat = load(spark, base)
    films, people, genres = _changed_sets(spark, base, cat)
    return C.affected_films(cat.film_work, cat.person_film_work, cat.genre_film_work,
                            films, people, genres, hot_people(spark, base, cat))


def fanout_per_change(spark: SparkSession, base: str) -> DataFrame:
    """Per changed person or genre, how many films its change rebuilds."""
    cat = load(spark, base)
    _, people, genres = _changed_sets(spark, base, cat)
    return (C.fanout_per_change(cat.film_work, cat.person_film_work, "person_id", people, "person",
                                hot_people(spark, base, cat))
            .unionByName(C.fanout_per_change(cat.film_work, cat.genre_film_work, "genre_id",
                                             genres, "genre")))


def page_by_modified(spark: SparkSession, base: str) -> DataFrame:
    """The oldest page of film changes after the cursor."""
    cat = load(spark, base)
    return C.page_by_modified(cat.film_work, cursors(spark, base)["film_work"])


def page_by_id(spark: SparkSession, base: str) -> DataFrame:
    """The first page, by film id, of films reached through changed people."""
    aff = affected_films(spark, base)
    return C.page_by_id(aff.where(F.col("via_person")))


def paged_change_scan(spark: SparkSession, base: str) -> DataFrame:
    """All film changes after the cursor, in pages of 100 by (modified, id)."""
    cat = load(spark, base)
    return C.paged_change_scan(cat.film_work, cursors(spark, base)["film_work"])


def dedupe_change_feed(spark: SparkSession, base: str) -> DataFrame:
    """The change feed without repeated records of one row and modified time."""
    prepare_session(spark)
    return C.dedupe_change_feed(read_table(spark, base, "change_feed"))


def late_changes(spark: SparkSession, base: str) -> DataFrame:
    """Change records that arrived with a modified time already behind the cursor."""
    prepare_session(spark)
    return C.late_changes(read_table(spark, base, "change_feed"),
                          read_table(spark, base, "sync_state"))


def changes_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Daily change arrivals per table, with redeliveries and late records apart."""
    prepare_session(spark)
    return C.changes_by_day(read_table(spark, base, "change_feed"),
                            read_table(spark, base, "sync_state"))


def change_lag_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate quantiles of change arrival delay per table."""
    prepare_session(spark)
    return C.change_lag_quantiles(read_table(spark, base, "change_feed"))


def canonical_uuid(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct id text of the links and the feed, checked and normalised."""
    prepare_session(spark)
    raws = (read_table(spark, base, "person_film_work").select(F.col("person_id").alias("raw"))
            .unionByName(read_table(spark, base, "genre_film_work")
                         .select(F.col("genre_id").alias("raw")))
            .unionByName(read_table(spark, base, "change_feed").select(F.col("row_id").alias("raw")))
            .where(F.col("raw").isNotNull()).distinct())
    canon = canonical_expr("raw")
    return raws.select("raw", canon.alias("canonical"),
                       F.coalesce(F.col("raw") == canon, F.lit(False)).alias("is_canonical"))


# --- DuckDB SQL stating the results above -----------------------------------------

def _k(expr: str) -> str:
    from docmirror.functions.ids import uuid_key_sql
    return uuid_key_sql(expr)


def _c(expr: str) -> str:
    from docmirror.functions.ids import canonical_uuid_sql
    return canonical_uuid_sql(expr)


#: Cursor text to a UTC instant, null for any other form.
PARSE_CURSOR_SQL = (
    "(CASE WHEN regexp_full_match(value, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?"
    "\\+00:00') THEN timezone('UTC', TRY_CAST(substr(value, 1, 19) AS TIMESTAMP) + "
    "to_microseconds(CAST(coalesce(rpad(nullif(regexp_extract(value, '\\.(\\d+)', 1), ''), 6, '0'),"
    " '0') AS BIGINT))) END)")

#: Current cursor per key: latest save, ties broken by the latest value.
WATERMARK_STATE_SQL = f"""
WITH s AS (SELECT key, saved_at, {PARSE_CURSOR_SQL} AS lm FROM sync_state)
SELECT key, arg_max({{'v': lm}}, (saved_at, lm IS NOT NULL, lm)).v AS last_modified,
       max(saved_at) AS saved_at,
       count(*) AS saves
FROM s GROUP BY key
"""

_CURSORS = f"""cur AS (SELECT
  max(last_modified) FILTER (WHERE key = 'film_work_last_modified') AS wf,
  max(last_modified) FILTER (WHERE key = 'person_last_modified') AS wp,
  max(last_modified) FILTER (WHERE key = 'genre_last_modified') AS wg
  FROM ({WATERMARK_STATE_SQL}) w)"""

#: Entity rows after their table's cursor.
CHANGED_ROWS_SQL = f"""
WITH {_CURSORS}
SELECT 'film_work' AS source_table, {_k('id')} AS id, modified FROM film_work, cur
  WHERE modified IS NOT NULL AND (wf IS NULL OR modified > wf)
UNION ALL
SELECT 'person', {_k('id')}, modified FROM person, cur
  WHERE modified IS NOT NULL AND (wp IS NULL OR modified > wp)
UNION ALL
SELECT 'genre', {_k('id')}, modified FROM genre, cur
  WHERE modified IS NOT NULL AND (wg IS NULL OR modified > wg)
"""

#: New cursor per table after reading its changes.
HIGH_WATERMARK_SQL = f"""
WITH ch AS ({CHANGED_ROWS_SQL}),
old AS ({WATERMARK_STATE_SQL}),
keys AS (SELECT unnest(['film_work', 'person', 'genre']) AS t)
SELECT t || '_last_modified' AS key,
       coalesce((SELECT max(modified) FROM ch WHERE source_table = t),
                (SELECT last_modified FROM old WHERE old.key = t || '_last_modified')) AS last_modified
FROM keys
"""

#: Films to rebuild, with the reasons that reach them.
AFFECTED_FILMS_SQL = f"""
WITH ch AS ({CHANGED_ROWS_SQL}),
f AS (SELECT {_k('id')} AS id, modified FROM film_work),
vp AS (SELECT DISTINCT {_k('film_work_id')} AS id FROM person_film_work
       WHERE {_k('person_id')} IN (SELECT id FROM ch WHERE source_table = 'person')),
vg AS (SELECT DISTINCT {_k('film_work_id')} AS id FROM genre_film_work
       WHERE {_k('genre_id')} IN (SELECT id FROM ch WHERE source_table = 'genre'))
SELECT * FROM (
  SELECT f.id, f.modified,
         f.id IN (SELECT id FROM ch WHERE source_table = 'film_work') AS via_film,
         f.id IN (SELECT id FROM vp) AS via_person,
         f.id IN (SELECT id FROM vg) AS via_genre
  FROM f) q
WHERE via_film OR via_person OR via_genre
"""

#: Per changed person or genre, distinct existing films linked to it.
FANOUT_PER_CHANGE_SQL = f"""
WITH ch AS ({CHANGED_ROWS_SQL}),
f AS (SELECT {_k('id')} AS id FROM film_work),
pl AS (SELECT DISTINCT {_k('film_work_id')} AS film, {_k('person_id')} AS t FROM person_film_work
       WHERE {_k('film_work_id')} IN (SELECT id FROM f)),
gl AS (SELECT DISTINCT {_k('film_work_id')} AS film, {_k('genre_id')} AS t FROM genre_film_work
       WHERE {_k('film_work_id')} IN (SELECT id FROM f))
SELECT 'person' AS source_table, ch.id, (SELECT count(*) FROM pl WHERE pl.t = ch.id) AS films
FROM ch WHERE source_table = 'person'
UNION ALL
SELECT 'genre', ch.id, (SELECT count(*) FROM gl WHERE gl.t = ch.id)
FROM ch WHERE source_table = 'genre'
"""

#: Oldest page of film changes after the cursor.
PAGE_BY_MODIFIED_SQL = f"""
WITH ch AS ({CHANGED_ROWS_SQL})
SELECT id, modified, CAST(row_number() OVER (ORDER BY modified, id) AS INTEGER) AS rank
FROM ch WHERE source_table = 'film_work' ORDER BY modified, id LIMIT 100
"""

#: First page by id of films reached through changed people.
PAGE_BY_ID_SQL = f"""
SELECT id, modified, CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS rank
FROM ({AFFECTED_FILMS_SQL}) a WHERE via_person ORDER BY id LIMIT 100
"""

#: Every film change after the cursor, paged by (modified, id).
PAGED_CHANGE_SCAN_SQL = f"""
WITH ch AS ({CHANGED_ROWS_SQL}),
r AS (SELECT id, modified, row_number() OVER (ORDER BY modified, id) - 1 AS p
      FROM ch WHERE source_table = 'film_work')
SELECT id, modified, CAST(p // 100 + 1 AS INTEGER) AS page, CAST(p % 100 + 1 AS INTEGER) AS pos FROM r
"""

#: One record per (table, row, modified): the first to arrive.
DEDUPE_CHANGE_FEED_SQL = f"""
SELECT arg_min(seq, (received_at, seq)) AS seq, source_table, {_k('row_id')} AS row_id, modified,
       min(received_at) AS received_at, count(*) AS copies
FROM change_feed GROUP BY source_table, {_k('row_id')}, modified
"""

_IN_FORCE = f"""
saves AS (SELECT key, saved_at, max({PARSE_CURSOR_SQL}) AS cursor FROM sync_state
          GROUP BY key, saved_at),
rec AS (SELECT c.*, (SELECT arg_max({{'v': s.cursor}}, s.saved_at).v FROM saves s
                     WHERE s.key = c.source_table || '_last_modified'
                       AND s.saved_at <= c.received_at) AS cursor
        FROM change_feed c)"""

#: Records that arrived with modified at or behind the cursor in force.
LATE_CHANGES_SQL = f"""
WITH {_IN_FORCE}
SELECT seq, source_table, row_id, modified, received_at, cursor FROM rec
WHERE cursor IS NOT NULL AND modified IS NOT NULL AND modified <= cursor
"""

#: Daily arrivals per table.
CHANGES_BY_DAY_SQL = f"""
WITH {_IN_FORCE}
SELECT source_table, CAST(timezone('UTC', received_at) AS DATE) AS day, count(*) AS deliveries,
       count(DISTINCT seq) AS records,
       count(*) FILTER (WHERE cursor IS NOT NULL AND modified IS NOT NULL
                        AND modified <= cursor) AS late
FROM rec GROUP BY 1, 2
"""

#: Distinct raw ids of links and feed with their canonical form.
CANONICAL_UUID_SQL = f"""
WITH r AS (SELECT person_id AS raw FROM person_film_work UNION SELECT genre_id FROM genre_film_work
           UNION SELECT row_id FROM change_feed)
SELECT raw, {_c('raw')} AS canonical, coalesce(raw = {_c('raw')}, false) AS is_canonical
FROM r WHERE raw IS NOT NULL
"""

#: Each saved row with its value parsed and written back.
WATERMARK_TEXT_SQL = f"""
WITH s AS (SELECT key, value, saved_at, {PARSE_CURSOR_SQL} AS lm FROM sync_state)
SELECT key, value, saved_at, lm AS last_modified,
       CASE WHEN lm IS NOT NULL THEN strftime(timezone('UTC', lm), '%Y-%m-%d %H:%M:%S')
         || CASE WHEN microsecond(timezone('UTC', lm)) % 1000000 <> 0
                 THEN '.' || lpad(CAST(microsecond(timezone('UTC', lm)) % 1000000 AS VARCHAR), 6, '0')
                 ELSE '' END || '+00:00' END AS text
FROM s
"""
