"""Jobs that keep the store and the catalogue in order.

Incremental passes never see deleted rows or edited links, refused documents, or
people entered twice.  These jobs find and mend what the passes leave behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docmirror import schemas
from docmirror.functions.ids import uuid_key_sql
from docmirror.operators import bulk as B
from docmirror.operators import bulk_delivery as BD
from docmirror.operators import catalogue as K
from docmirror.operators import changes as C
from docmirror.operators import documents as D
from docmirror.operators import stored as S
from docmirror.operators.bulk_writer import Backoff
from docmirror.operators.delivery import checked_rows, write_rejects
from docmirror.plans.changes import AFFECTED_FILMS_SQL, affected_films
from docmirror.plans.common import hot_people, load
from docmirror.plans.sync import advance_cursors, plan_incremental, read_state
from docmirror.session import COMPRESSION, prepare_session, scratch_dir, staged
from docmirror.sources import store
from docmirror.sources.tables import Catalog, read_table, table_path

_SOURCES = ("_index", "_id", "_source")


# --- the store against the catalogue --------------------------------------------------

def import_documents(spark: SparkSession, documents: DataFrame, sink: str) -> None:
    """Take over the documents another store holds, as they are, into the collections of ``sink``."""
    counts = {r["_index"]: r["count"] for r in documents.groupBy("_index").count().collect()}
    change = store.Change(spark, sink)
    for index, model in schemas.COLLECTIONS.items():
        change.merge(index, store.collection_schema(model), ["_id"], documents.where(F.col("_index") == index),
                     counts.get(index, 0), lambda old, new: new,
                     lambda rows, model=model: store.with_declared_fields(rows, model))
    change.publish()


def run_repair(spark: SparkSession, source: str | Catalog, sink: str, payload: str | None = None) -> DataFrame:
    """Bring the collections of ``sink`` into full agreement with the catalogue; returns the actions taken.

    Deletes and link edits, which incremental passes never see, are found by comparing
    all documents; only the parts holding a difference are written.  With ``payload``
    the bulk lines are also written there, for a search endpoint fed from ``sink``.
    """
    prepare_session(spark)
    cat = Catalog.load(spark, source)
    built = staged(checked_rows(D.catalog_documents(cat, hot=hot_people(spark, source, cat))), "built")
    held = B.union_collections([store.read_collection(spark, sink, i).select(*_SOURCES) for i in schemas.COLLECTIONS])
    found = S.repair_actions(built.where(F.size("faults") == 0).select(*_SOURCES), held)
    # The bulk lines repeat the documents, so they are made again when read.
    actions = S.with_payload(staged(found.drop("payload"), "actions"))
    write_rejects(spark, built, sink)
    if payload:
        B.write_payload(actions, payload)
    counts = {r["_index"]: r["count"] for r in actions.groupBy("_index").count().collect()}
    change = store.Change(spark, sink)
    for index, rows in counts.items():
        model = schemas.COLLECTIONS[index]
        change.merge(index, store.collection_schema(model), ["_id"], actions.where(F.col("_index") == index), rows,
                     S.apply_actions, lambda rows, model=model: store.with_declared_fields(rows, model))
    change.publish()
    return actions


def repair_store(spark: SparkSession, base: str) -> DataFrame:
    """The bulk actions that bring the stored documents into agreement with the catalogue, applied to a copy of them."""
    prepare_session(spark)
    root = scratch_dir(spark, "repair")
    import_documents(spark, read_table(spark, base, "indexed_docs"), root + "/sink")
    return run_repair(spark, base, root + "/sink", root + "/payload").select("_index", "_id", "action", "payload")


# --- typed tables and the catalogue from stored documents --------------------------------

def write_typed(spark: SparkSession, indexed_docs: DataFrame, out: str) -> DataFrame:
    """Write one table per collection with its declared columns, and ``out``/quarantine; returns the accepted rows."""
    checked = staged(S.strict_documents(indexed_docs), "strict")
    fits = F.size("faults") == 0
    for index, schema in schemas.COLLECTIONS.items():
        checked.where(fits & (F.col("_index") == index)).select(schema.names).write.parquet(f"{out}/{index}")
    checked.where(~fits).select(*indexed_docs.columns, "faults").write.parquet(f"{out}/quarantine")
    return checked.where(fits).drop("faults")


def typed_collections(spark: SparkSession, base: str) -> DataFrame:
    """The stored documents that fit their collection's schema, as typed columns."""
    prepare_session(spark)
    typed = write_typed(spark, read_table(spark, base, "indexed_docs"), scratch_dir(spark, "typed"))
    every = dict.fromkeys(name for schema in schemas.COLLECTIONS.values() for name in schema.names)
    return typed.select("_index", "_id", *every)


#: Columns of all rebuilt tables in one: a link holds its film in ``id``.
RESTORED = T.StructType([T.StructField(n, t) for n, t in (
    ("source_table", T.StringType()), ("id", T.StringType()), ("target_id", T.StringType()), ("role", T.StringType()),
    ("name", T.StringType()), ("description", T.StringType()), ("rating", T.DoubleType()), ("length", T.IntegerType()))])

_SHARED_NAMES = {"title": "name", "full_name": "name", "film_work_id": "id", "person_id": "target_id", "genre_id": "target_id"}


def restore_catalogue(spark: SparkSession, indexed_docs: DataFrame, out: str) -> dict[str, DataFrame]:
    """Rebuild the catalogue's five tables in the folder ``out`` from stored documents, which jobs can then read."""
    tables = S.restored_tables(write_typed(spark, indexed_docs, out + "/typed"))
    for name, table in tables.items():
        table.write.parquet(table_path(out, name))
    return {name: spark.read.schema(table.schema).parquet(table_path(out, name)) for name, table in tables.items()}


def restore_tables(spark: SparkSession, base: str) -> DataFrame:
    """The rows of the relational tables rebuilt from the stored documents."""
    prepare_session(spark)
    tables = restore_catalogue(spark, read_table(spark, base, "indexed_docs"), scratch_dir(spark, "restored"))
    parts = []
    for name, table in tables.items():
        have = {_SHARED_NAMES.get(c, c): F.col(c) for c in table.columns} | {"source_table": F.lit(name)}
        parts.append(table.select([have.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in RESTORED]))
    return B.union_collections(parts)


# --- cleaning the catalogue --------------------------------------------------------------

def clean_links(spark: SparkSession, base: str) -> DataFrame:
    """Both link tables without broken and repeated links; broken ones are set aside with their reason."""
    cat = load(spark, base)
    out = scratch_dir(spark, "clean-links")
    counted = staged(K.counted_links(K.checked_links(cat, hot_people(spark, base, cat))), "checked-links")
    K.broken_links(counted).write.parquet(out + "/quarantine", compression=COMPRESSION)
    links = counted.where("reason is null").drop("reason", "copies")
    for table, (column, _) in K.LINK_TABLES.items():
        rows = links.where(F.col("link_table") == table).withColumnRenamed("target_id", column)
        rows.select(schemas.SOURCE_SCHEMAS[table].names).write.parquet(table_path(out, table), compression=COMPRESSION)
    return links


#: Sound links, each once.
CLEAN_LINKS_SQL = f"""
WITH l AS (SELECT 'person_film_work' AS link_table, {uuid_key_sql('film_work_id')} AS film_work_id,
                  {uuid_key_sql('person_id')} AS target_id, role FROM person_film_work
           UNION ALL
           SELECT 'genre_film_work', {uuid_key_sql('film_work_id')}, {uuid_key_sql('genre_id')}, NULL FROM genre_film_work),
t AS (SELECT 'person_film_work' AS link_table, {uuid_key_sql('id')} AS id FROM person
      UNION ALL SELECT 'genre_film_work', {uuid_key_sql('id')} FROM genre)
SELECT DISTINCT link_table, film_work_id, target_id, role FROM l
WHERE film_work_id IN (SELECT {uuid_key_sql('id')} FROM film_work)
  AND EXISTS (SELECT 1 FROM t WHERE t.link_table = l.link_table AND t.id = l.target_id)
"""


def merge_people(spark: SparkSession, base: str) -> DataFrame:
    """For each person row the row kept for it, once same-named people of one film are one person."""
    cat = load(spark, base)
    out = scratch_dir(spark, "merged-people")
    same = staged(K.same_people(cat.film_work, cat.person, cat.person_film_work, hot_people(spark, base, cat)), "same-people")
    people, links = K.merged_people(cat.person, cat.person_film_work, same)
    people.write.parquet(table_path(out, "person"))
    links.write.parquet(table_path(out, "person_film_work"))
    return same


# --- what one pass offers, and its delivery through a bulk endpoint ---------------------------

def drop_seen(spark: SparkSession, base: str) -> DataFrame:
    """Films that each step of an incremental pass offers, and whether the step passes them on."""
    return C.first_offers(affected_films(spark, base))


#: Offers per step; a film is passed on in the first step that offers it.
DROP_SEEN_SQL = f"""
WITH a AS ({AFFECTED_FILMS_SQL})
SELECT 'genre' AS step, id, modified, true AS passed FROM a WHERE via_genre
UNION ALL SELECT 'person', id, modified, NOT via_genre FROM a WHERE via_person
UNION ALL SELECT 'film_work', id, modified, NOT (via_genre OR via_person) FROM a WHERE via_film
"""


def run_bulk_sync(spark: SparkSession, source: str | Catalog, state: str, sink: str, make_transport,
                  state_out: str | None = None, prepare=None, backoff: Backoff | None = None) -> DataFrame:
    """One incremental pass delivered through a bulk endpoint; returns each document's outcome.

    Rejected documents go to the rejects table of ``sink`` and finally refused ones to
    its ``_refused`` table.  The cursors in ``state`` advance only after both are stored,
    so a pass that stops earlier sends the same documents again.  ``prepare(index, rows)``
    may add columns for the transport to the rows of a collection, which lie by their
    packed id in ``_key``.
    """
    prepare_session(spark)
    work = scratch_dir(spark, "bulk-sync")
    _, docs, _, _, cursors, bounds = plan_incremental(spark, source, read_state(spark, state), stage=work, key="_key")
    rows = {index: checked_rows({index: d}, beside=("_key",)) for index, d in docs.items()}
    if prepare:
        rows = {index: prepare(index, r) for index, r in rows.items()}
    built = staged(B.union_collections([r.drop("_key") for r in rows.values()]), "built")
    added = [c for c in built.columns if c not in (*_SOURCES, "faults")]
    payload = B.bulk_payload(built.where(F.size("faults") == 0), *added)
    outcomes = staged(BD.deliver_bulk(payload, make_transport, backoff=backoff), "outcomes")
    write_rejects(spark, built, sink)
    refused = outcomes.where(~F.col("written"))
    change = store.Change(spark, sink)
    # A document written now leaves the table of refused ones.
    change.merge("_refused", outcomes.schema, ["_index", "_id"],
                 outcomes if "_refused" in change.tables else refused, refused.count(),
                 lambda old, new: S.replace_rows(old, new, ["_index", "_id"]).where(~F.col("written")))
    change.publish()
    advance_cursors(spark, state_out or state, cursors, bounds)
    return outcomes


def bulk_sync(spark: SparkSession, base: str) -> DataFrame:
    """Rehearse the delivery of one incremental pass: each document gets the answers recorded for it."""
    root = scratch_dir(spark, "bulk-rehearsal")
    answers = BD.recorded_answers(read_table(spark, base, "bulk_responses"))
    return run_bulk_sync(spark, base, table_path(base, "sync_state"), root + "/sink", BD.Rehearsal, root + "/state",
                         lambda index, rows: BD.with_answers(rows, answers, index), Backoff(base=0))
