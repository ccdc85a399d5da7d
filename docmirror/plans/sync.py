"""The sync jobs: full load, incremental pass, and the store-side reports.

A pass runs in four steps:

1. fix the bounds: read the saved cursors and the newest ``modified`` per
   table (a handful of values on the driver), so rows committed during the
   pass wait for the next one;
2. build and validate every affected document in one pass, staged as a
   Parquet table in the work folder (this cuts the lineage: the rejects and
   the upserts read the staged rows instead of rebuilding);
3. bring the rejects table up to date and merge the valid documents into the
   parts of each collection that they belong to; readers see both at once;
4. only then append the new cursors to the state log.

``source`` is the folder of the catalogue's tables or a :class:`Catalog` read from
elsewhere, such as a database (``sources.jdbc.read_catalog``).

A stop anywhere before step 4 leaves the cursors unchanged, so a rerun
rebuilds and rewrites the same documents; the upsert by id makes that
harmless (delivery is at least once, duplicates never stored).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmirror import schemas
from docmirror.functions.cursor import cursor_text
from docmirror.functions.ids import packed_key, uuid_key
from docmirror.operators import bulk as B
from docmirror.operators import changes as C
from docmirror.operators import documents as D
from docmirror.operators import stored as S
from docmirror.operators import validate as V
from docmirror.operators.delivery import checked_rows, deliver
from docmirror.plans.common import entity_tables, hot_people
from docmirror.session import COMPRESSION, literal_frame, prepare_session, scratch_dir, staged
from docmirror.sources import store
from docmirror.sources.tables import Catalog, read_table


@dataclass
class PassResult:
    """What one pass wrote, as readable tables."""

    written: DataFrame          # (_index, _id, _source) of valid documents written
    rejected: DataFrame         # (_index, id, faults, document)
    cursors: dict               # table -> new cursor (None when unchanged and unset)
    work: str                   # folder of the staged, validated documents

    def discard(self) -> None:
        """Remove the staged documents; ``written`` and ``rejected`` cannot be read afterwards."""
        store.discard(self.written.sparkSession, self.work + "/documents")
        store.discard(self.written.sparkSession, self.work + "/affected")


def _stage(spark: SparkSession, docs: dict[str, DataFrame], path: str) -> DataFrame:
    """Validate and serialise all documents in one pass and write them to ``path``."""
    checked_rows(docs).write.mode("errorifexists").parquet(store.new_folder(path), compression=COMPRESSION)
    return spark.read.parquet(path)


def run_dir(spark: SparkSession, sink: str) -> str:
    """A new staging folder for one pass on shared storage.

    It lies under the cluster's ``spark.checkpoint.dir`` when that is set, and
    beside the collections otherwise.
    """
    import uuid
    root = spark.conf.get("spark.checkpoint.dir", None) or f"{sink.rstrip('/')}/_work"
    stamp = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    return f"{root.rstrip('/')}/docmirror-pass-{stamp}"


def save_cursors(spark: SparkSession, state: str, cursors: dict) -> None:
    """Append the new cursors to the state log (``key, value, saved_at``)."""
    now = dt.datetime.now(dt.timezone.utc)
    rows = [(C.cursor_key(t), cursor_text(v), now) for t, v in cursors.items() if v is not None]
    if rows:
        literal_frame(spark, rows, schemas.SYNC_STATE).write.mode("append").parquet(state)


def read_state(spark: SparkSession, state: str | None) -> DataFrame | None:
    if state is None or not store.exists(spark, state):
        return None
    return spark.read.schema(schemas.SYNC_STATE).parquet(state)


def run_full_sync(spark: SparkSession, source: str | Catalog, sink: str, state: str,
                  on_invalid: str = "reject", work: str | None = None,
                  rows_per_part: int = store.ROWS_PER_PART) -> PassResult:
    """Build, validate and write every document, then save one cursor per table.

    ``sink`` holds the collections and the rejects table, ``state`` the cursor log.
    """
    prepare_session(spark)
    cat = Catalog.load(spark, source)
    work = work or run_dir(spark, sink)
    bounds = C.table_bounds(entity_tables(cat))
    docs = D.catalog_documents(cat, hot=hot_people(spark, source, cat))
    staged = _stage(spark, docs, work + "/documents")
    written = deliver(spark, staged, sink, on_invalid, rows_per_part=rows_per_part)
    save_cursors(spark, state, bounds)
    return PassResult(written, staged.where(F.size("faults") > 0), bounds, work)


def affected_catalog(cat: Catalog, films: DataFrame, links: bool = True) -> Catalog:
    """The catalogue restricted to the film keys in ``films`` (column ``id``).

    Films and both link tables are semi-joined to the ids before any
    aggregation, so only the affected films' links are shuffled.  Without ``links``
    the link tables stay whole: when most films are affected, finding their links
    moves more than it saves, and film documents leave out the others anyway.
    """
    ids = films.select(F.col("id").alias("k"))
    # Documents are joined by the packed key too, so films stay where this join puts them.
    fw = cat.film_work.join(ids, packed_key(cat.film_work["id"]) == packed_key(ids["k"]), "left_semi")
    if not links:
        return Catalog(fw, cat.person, cat.genre, cat.person_film_work, cat.genre_film_work)
    pfw = cat.person_film_work.join(ids, uuid_key(cat.person_film_work["film_work_id"]) == ids["k"],
                                    "left_semi")
    gfw = cat.genre_film_work.join(ids, uuid_key(cat.genre_film_work["film_work_id"]) == ids["k"],
                                   "left_semi")
    return Catalog(fw, cat.person, cat.genre, pfw, gfw)


def target_documents(cat: Catalog, genres: DataFrame, people: DataFrame) -> dict[str, DataFrame]:
    """Documents of the given genres and people (column ``id``), from their own links only."""
    def only(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
        return rows.join(ids.select(F.col("id").alias("k")), uuid_key(rows[column]) == F.col("k"), "left_semi")

    return {"genres": D.genre_documents(only(cat.genre, "id", genres), only(cat.genre_film_work, "genre_id", genres)),
            "persons": D.person_documents(only(cat.person, "id", people), only(cat.person_film_work, "person_id", people))}


def plan_incremental(spark: SparkSession, source: str | Catalog, state_df: DataFrame | None,
                     bounds: dict | None = None, stage: str | None = None, key: str | None = None):
    """The changed sets and rebuilt documents of one pass (lazy DataFrames).

    With ``stage``, the affected film set is written there once and read back,
    so the three semi-joins that restrict the build reuse it instead of
    recomputing the fan-out.  ``key`` is as in :func:`documents.movie_documents`.
    """
    cat = Catalog.load(spark, source)
    tables = entity_tables(cat)
    cursors = C.read_cursors(state_df)
    bounds = bounds or C.table_bounds(tables)
    films = C.changed_ids(cat.film_work, cursors["film_work"], bounds["film_work"])
    people = C.changed_ids(cat.person, cursors["person"], bounds["person"])
    genres = C.changed_ids(cat.genre, cursors["genre"], bounds["genre"])
    hot = hot_people(spark, source, cat)
    affected = C.affected_films(cat.film_work, cat.person_film_work, cat.genre_film_work,
                                films, people, genres, hot)
    few = True
    if stage is not None:
        affected.write.mode("errorifexists").parquet(store.new_folder(stage + "/affected"), compression=COMPRESSION)
        affected = spark.read.parquet(stage + "/affected")
        few = 2 * affected.count() < cat.film_work.count()
    sub = affected_catalog(cat, affected, links=few)
    movies = D.movie_documents(sub.film_work, sub.person, sub.genre, sub.person_film_work,
                               sub.genre_film_work, hot=hot, key=key)
    targets = target_documents(cat, genres.select("id"), people.select("id"))
    if key:
        targets = {index: d.withColumn(key, packed_key("id")) for index, d in targets.items()}
    docs = {"movies": movies} | targets
    return cat, docs, affected, (films, people, genres), cursors, bounds


def run_incremental_sync(spark: SparkSession, source: str | Catalog, sink: str, state: str,
                         state_out: str | None = None, on_invalid: str = "reject",
                         work: str | None = None, rows_per_part: int = store.ROWS_PER_PART) -> PassResult:
    """One incremental pass from the cursors in ``state`` to the newest rows now present.

    New cursors are appended to ``state_out`` (default: ``state``) after the
    documents are written.  A table without changes keeps its cursor.
    """
    prepare_session(spark)
    state_df = read_state(spark, state)
    work = work or run_dir(spark, sink)
    cat, docs, affected, changed_sets, cursors, bounds = plan_incremental(spark, source, state_df,
                                                                          stage=work)
    staged = _stage(spark, docs, work + "/documents")
    written = deliver(spark, staged, sink, on_invalid, rows_per_part=rows_per_part)
    new = advance_cursors(spark, state_out or state, cursors, bounds)
    return PassResult(written, staged.where(F.size("faults") > 0), new, work)


def advance_cursors(spark: SparkSession, state: str, cursors: dict, bounds: dict) -> dict:
    """Save the cursors that a pass up to ``bounds`` moves; returns all of them.

    The newest changed row of a table is its bound whenever the bound passes the
    cursor (the bound is the table's greatest modified), so no extra scan is needed.
    """
    new = {}
    for t in C.ENTITY_TABLES:
        hi, old = bounds[t], cursors[t]
        new[t] = hi if hi is not None and (old is None or hi > old) else old
    save_cursors(spark, state, {t: v for t, v in new.items() if v is not None and v != cursors[t]})
    return new


# --- registered jobs ---------------------------------------------------------------

def full_sync(spark: SparkSession, base: str) -> DataFrame:
    """Full load from empty state into a fresh sink; returns the documents written."""
    root = scratch_dir(spark, "full-sync")
    run_full_sync(spark, base, root + "/sink", root + "/state", work=root)
    return _collections(spark, root + "/sink")


def _collections(spark: SparkSession, sink: str) -> DataFrame:
    parts = [store.read_collection(spark, sink, i).select("_index", "_id", "_source")
             for i in schemas.COLLECTIONS]
    return B.union_collections(parts)


def incremental_sync(spark: SparkSession, base: str) -> DataFrame:
    """One incremental pass from the saved cursors; returns the documents written."""
    root = scratch_dir(spark, "incremental-sync")
    run_incremental_sync(spark, base, root + "/sink", f"{base.rstrip('/')}/sync_state.parquet",
                         state_out=root + "/state", work=root)
    return _collections(spark, root + "/sink")


def built_rows(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The valid documents of each collection as bulk rows, with their packed id in ``_key``."""
    prepare_session(spark)
    cat = Catalog.load(spark, base)
    docs = D.catalog_documents(cat, hot=hot_people(spark, base, cat), key="_key")
    return {index: B.bulk_rows(index, V.split_valid(d, schemas.COLLECTIONS[index])[0], "_key")
            for index, d in docs.items()}


def full_build(spark: SparkSession, base: str) -> DataFrame:
    """The valid documents a full sync writes, as bulk rows (no writes)."""
    return B.union_collections([rows.drop("_key") for rows in built_rows(spark, base).values()])


def _figures(df: DataFrame, figures: dict) -> DataFrame:
    """``(metric, value)`` rows of several aggregates of ``df``, worked out in one pass."""
    rows = [F.struct(F.lit(name).alias("metric"), F.col(name).cast("bigint").alias("value")) for name in figures]
    return df.agg(*[value.alias(name) for name, value in figures.items()]).select(F.inline(F.array(*rows)))


def sync_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Counts describing one incremental pass from the saved cursors (no collection is written)."""
    prepare_session(spark)
    _, docs, affected, changed, _, _ = plan_incremental(
        spark, base, read_table(spark, base, "sync_state"), stage=scratch_dir(spark, "sync-metrics"))
    checked = (checked_rows(docs).where(F.col("_id").isNotNull())
               .select("_index", "_id", (F.size("faults") == 0).alias("valid")).distinct())
    valid, index = F.col("valid"), F.col("_index")
    parts = [_figures(rows, {f"changed_{table}": F.countDistinct("id")})
             for table, rows in zip(("film_work", "person", "genre"), changed)]
    parts.append(_figures(affected, {
        "films_via_person": F.count_if("via_person"), "films_via_genre": F.count_if("via_genre"),
        "affected_films": F.count("id")}))
    parts.append(_figures(checked, {
        "movies_written": F.count_if((index == "movies") & valid),
        "movies_rejected": F.count_if((index == "movies") & ~valid),
        "genres_written": F.count_if((index == "genres") & valid),
        "persons_written": F.count_if((index == "persons") & valid)}))
    return B.union_collections(parts)


def bulk_chunks(spark: SparkSession, base: str) -> DataFrame:
    """Bulk chunk of each document a full sync writes, 100 per chunk and collection."""
    return B.bulk_chunks(staged(full_build(spark, base).select("_index", "_id"), "bulk-ids"))


def bulk_export(spark: SparkSession, base: str) -> DataFrame:
    """Action-and-document payload of every valid document, written per collection."""
    payload = staged(B.bulk_payload(full_build(spark, base)), "bulk-payload")
    B.write_payload(payload, scratch_dir(spark, "bulk-export"))
    return payload


def index_diff(spark: SparkSession, base: str) -> DataFrame:
    """Stored documents compared with a fresh full build."""
    return S.index_diff(full_build(spark, base), read_table(spark, base, "indexed_docs"))


def bulk_deletes(spark: SparkSession, base: str) -> DataFrame:
    """Delete actions for stored documents that a full build no longer produces."""
    built = full_build(spark, base).select("_index", "_id")
    stored = (read_table(spark, base, "indexed_docs").where(F.col("_index").isin(*schemas.COLLECTIONS))
              .select("_index", uuid_key("_id").alias("_id")))
    payload = staged(B.delete_payload(stored.join(built, ["_index", "_id"], "left_anti")), "delete-payload")
    B.write_payload(payload, scratch_dir(spark, "bulk-deletes"))
    return payload


def upsert_collection(spark: SparkSession, base: str) -> DataFrame:
    """Fresh valid documents merged into the stored collections, which readers see all at once."""
    prepare_session(spark)
    stored = read_table(spark, base, "indexed_docs").select("_index", "_id", "_source", "_version")
    root = scratch_dir(spark, "upsert")
    built = built_rows(spark, base)
    parts = [S.upsert_keyed(stored.where(F.col("_index") == index), rows, index) for index, rows in built.items()]
    others = stored.where(~F.col("_index").isin(*built))
    parts.append(others.select("_index", uuid_key("_id").alias("_id"), "_source", "_version", F.lit("kept").alias("origin")))
    B.union_collections(parts).write.parquet(root + "/merge", compression=COMPRESSION)
    merged = spark.read.parquet(root + "/merge")
    counts = {r["_index"]: r["count"] for r in merged.groupBy("_index").count().collect()}
    change = store.Change(spark, root + "/sink")
    for index, model in schemas.COLLECTIONS.items():
        change.merge(index, store.collection_schema(model), ["_id"], merged.where(F.col("_index") == index),
                     counts.get(index, 0), lambda old, new: new,
                     lambda rows, model=model: store.with_declared_fields(rows, model))
    change.publish()
    return merged


def enforce_mapping(spark: SparkSession, base: str) -> DataFrame:
    """Stored documents breaking their collection's strict mapping."""
    prepare_session(spark)
    return S.enforce_mapping(read_table(spark, base, "indexed_docs"))


def parse_stored_documents(spark: SparkSession, base: str) -> DataFrame:
    """Stored movie documents read back into the typed movie schema."""
    prepare_session(spark)
    return S.parse_stored_documents(read_table(spark, base, "indexed_docs"))


def bulk_error_report(spark: SparkSession, base: str) -> DataFrame:
    """Every item the search store refused, from the raw bulk replies."""
    prepare_session(spark)
    return B.bulk_error_report(read_table(spark, base, "bulk_responses"))


def bulk_outcome_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily health of the bulk writes."""
    prepare_session(spark)
    return B.bulk_outcome_daily(read_table(spark, base, "bulk_responses"))


def retry_failed_items(spark: SparkSession, base: str) -> DataFrame:
    """Documents whose latest bulk outcome was a retryable refusal."""
    prepare_session(spark)
    return B.retry_failed_items(read_table(spark, base, "bulk_responses"))


def bulk_write(spark: SparkSession, base: str, transport_factory=None) -> DataFrame:
    """Send every valid document in chunks of at most 100 through a bulk transport.

    Returns one reply row per chunk.  Without a transport nothing is sent: the
    chunks are written to the work folder and returned with ``state`` "written".
    """
    from docmirror.operators.bulk_writer import bulk_bodies, bulk_write as send
    payload = B.bulk_payload(full_build(spark, base))
    if transport_factory is None:
        folder = scratch_dir(spark, "bulk-write")
        bulk_bodies(payload).write.parquet(folder)
        return spark.read.parquet(folder).withColumn("state", F.lit("written"))
    root = scratch_dir(spark, "bulk-replies")
    send(payload, transport_factory).write.parquet(root)
    return spark.read.parquet(root)


# --- DuckDB SQL stating some results above ----------------------------------------

#: One row per element of each reply's items array.
REPLY_ITEMS_SQL = """
WITH b AS (SELECT batch_id, sent_at, body FROM bulk_responses
           WHERE body IS NOT NULL AND json_valid(body) AND json_type(body, '$.items') = 'ARRAY'),
e AS (SELECT batch_id, sent_at, i AS item_pos, json_extract(body, '$.items[' || i || ']') AS item
      FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.items') AS BIGINT))) AS i FROM b)),
kv AS (SELECT batch_id, sent_at, item_pos, unnest(json_keys(item)) AS action, item FROM e
       WHERE json_type(item) = 'OBJECT')
SELECT batch_id, sent_at, CAST(item_pos AS INTEGER) AS item_pos, action,
       json_extract_string(item, '$.' || action || '._index') AS _index,
       json_extract_string(item, '$.' || action || '._id') AS _id,
       CAST(json_extract(item, '$.' || action || '.status') AS INTEGER) AS status,
       coalesce(json_type(item, '$.' || action || '.error') NOT IN ('NULL'), false) AS failed,
       json_extract_string(item, '$.' || action || '.error.type') AS error_type,
       json_extract_string(item, '$.' || action || '.error.reason') AS error_reason
FROM kv
"""

#: Items refused by the store.
BULK_ERROR_REPORT_SQL = f"""
SELECT batch_id, item_pos, action, _index, _id, status, error_type, error_reason
FROM ({REPLY_ITEMS_SQL}) i WHERE failed
"""

#: Daily health of bulk writes.
BULK_OUTCOME_DAILY_SQL = f"""
WITH c AS (SELECT CAST(timezone('UTC', sent_at) AS DATE) AS day, count(*) AS calls,
                  count(*) FILTER (WHERE body IS NULL) AS calls_without_reply
           FROM bulk_responses GROUP BY 1),
i AS (SELECT CAST(timezone('UTC', sent_at) AS DATE) AS day,
             count(*) FILTER (WHERE NOT failed) AS items_ok,
             count(*) FILTER (WHERE failed) AS items_failed,
             count(*) FILTER (WHERE failed AND status = 429) AS items_retryable
      FROM ({REPLY_ITEMS_SQL}) x GROUP BY 1)
SELECT c.day, calls, calls_without_reply, coalesce(items_ok, 0) AS items_ok,
       coalesce(items_failed, 0) AS items_failed, coalesce(items_retryable, 0) AS items_retryable
FROM c LEFT JOIN i ON i.day = c.day
"""

#: Documents whose latest outcome was a 429 refusal.
RETRY_FAILED_ITEMS_SQL = f"""
WITH i AS (SELECT * FROM ({REPLY_ITEMS_SQL}) x WHERE _index IS NOT NULL AND _id IS NOT NULL)
SELECT _index, _id, count(*) AS attempts,
       arg_max(sent_at, (sent_at, batch_id, item_pos)) AS last_sent_at
FROM i GROUP BY _index, _id
HAVING arg_max({{'s': status}}, (sent_at, batch_id, item_pos)).s = 429
"""


def store_lag(spark: SparkSession, base: str) -> DataFrame:
    """Stored documents whose source row changed after they were indexed."""
    prepare_session(spark)
    cat = Catalog.load(spark, base)
    return S.store_lag(read_table(spark, base, "indexed_docs"),
                       {"movies": cat.film_work, "persons": cat.person, "genres": cat.genre})


def _k(expr: str) -> str:
    from docmirror.functions.ids import uuid_key_sql
    return uuid_key_sql(expr)


#: Stored documents indexed before their row's last change.
STORE_LAG_SQL = f"""
WITH s AS (SELECT _index, {_k('_id')} AS _id, indexed_at FROM indexed_docs),
e AS (SELECT 'movies' AS _index, {_k('id')} AS _id, modified FROM film_work
      UNION ALL SELECT 'persons', {_k('id')}, modified FROM person
      UNION ALL SELECT 'genres', {_k('id')}, modified FROM genre)
SELECT s._index, s._id, s.indexed_at, e.modified,
       (epoch_us(e.modified) - epoch_us(s.indexed_at)) / 1e6 AS lag_seconds
FROM s JOIN e ON e._index = s._index AND e._id = s._id
WHERE e.modified > s.indexed_at
"""


def _bulk_chunks_sql() -> str:
    from docmirror.plans.documents import VALIDATE_DOCUMENTS_SQL
    return f"""
SELECT _index, id AS _id,
       CAST((row_number() OVER (PARTITION BY _index ORDER BY id) - 1) // 100 AS INTEGER) AS chunk
FROM ({VALIDATE_DOCUMENTS_SQL}) v WHERE valid
"""


#: Bulk chunk of each valid document, 100 per chunk and collection.
BULK_CHUNKS_SQL = _bulk_chunks_sql()


def _sync_metrics_sql() -> str:
    from docmirror.plans.changes import AFFECTED_FILMS_SQL, CHANGED_ROWS_SQL
    from docmirror.plans.documents import VALIDATE_DOCUMENTS_SQL
    return f"""
WITH ch AS ({CHANGED_ROWS_SQL}), a AS ({AFFECTED_FILMS_SQL}), v AS ({VALIDATE_DOCUMENTS_SQL})
SELECT 'changed_film_work' AS metric, count(DISTINCT id) AS value FROM ch WHERE source_table = 'film_work'
UNION ALL SELECT 'changed_person', count(DISTINCT id) FROM ch WHERE source_table = 'person'
UNION ALL SELECT 'changed_genre', count(DISTINCT id) FROM ch WHERE source_table = 'genre'
UNION ALL SELECT 'films_via_person', count(*) FROM a WHERE via_person
UNION ALL SELECT 'films_via_genre', count(*) FROM a WHERE via_genre
UNION ALL SELECT 'affected_films', count(*) FROM a
UNION ALL SELECT 'movies_written', count(*) FROM a JOIN v ON v._index = 'movies' AND v.id = a.id AND v.valid
UNION ALL SELECT 'movies_rejected', count(*) FROM a JOIN v ON v._index = 'movies' AND v.id = a.id AND NOT v.valid
UNION ALL SELECT 'genres_written', count(*) FROM ch JOIN v ON v._index = 'genres' AND v.id = ch.id AND v.valid
  WHERE ch.source_table = 'genre'
UNION ALL SELECT 'persons_written', count(*) FROM ch JOIN v ON v._index = 'persons' AND v.id = ch.id AND v.valid
  WHERE ch.source_table = 'person'
"""


#: Counts describing one incremental pass.
SYNC_METRICS_SQL = _sync_metrics_sql()
