"""Syncing further collections through the same change, build, validate and write steps.

A :class:`CollectionSpec` names a collection, its document schema, a builder
from the catalogue (optionally restricted to some document keys) and the
links through which changes of other tables reach its documents.
:func:`sync_collection` then runs a full or incremental pass exactly as the
built-in collections do: fixed bounds, changed keys, fan-out through links,
one staged build with validation, rejects, an upsert by id, and the cursors
saved last.

``PERSON_ROLES`` is an example: one document per credited person with the
number of films they hold each role on.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docmirror.functions.ids import packed_key, unpacked_key, uuid_key
from docmirror.operators import changes as C
from docmirror.operators.delivery import checked_rows, deliver
from docmirror.plans.sync import read_state, save_cursors
from docmirror.session import scratch_dir, prepare_session
from docmirror.sources import store
from docmirror.sources.tables import Catalog


@dataclass(frozen=True)
class Related:
    """Changes of ``table`` reach documents through ``link``: ``link.target_col`` names
    the changed row, ``link.key_col`` the document key."""

    table: str
    link: str
    target_col: str
    key_col: str


@dataclass(frozen=True)
class CollectionSpec:
    name: str
    schema: T.StructType
    key_table: str                                  # entity table whose id is the document id
    build: Callable[[Catalog, DataFrame | None], DataFrame]   # keys (column ``id``) or None
    related: list[Related] = field(default_factory=list)


def distinct_credits(links: DataFrame, films: DataFrame, links_per_task: int = 200_000) -> DataFrame:
    """The different rows of ``links`` whose ``film`` is among ``films``.

    They are dealt to tasks by their number, so that one task holds no more of a larger catalogue.
    """
    tasks = (links.count() + films.count()) // links_per_task + 1
    # A semi-join would be made before rows are dealt out, in tasks that grow with the catalogue.
    return links.repartition(tasks, "film").join(films.repartition(tasks, "film"), "film").distinct()


def _person_roles(cat: Catalog, keys: DataFrame | None) -> DataFrame:
    """Per credited person: the distinct existing films they hold each role on.

    Roles per person are few, so each document stays small however many films
    a person is credited on; the counts are partial aggregations.
    """
    links = cat.person_film_work
    if keys is not None:
        links = links.join(keys.select(F.col("id").alias("k")), uuid_key("person_id") == F.col("k"), "left_semi")
    links = links.select(packed_key("person_id").alias("id"), packed_key("film_work_id").alias("film"),
                         F.coalesce(F.col("role"), F.lit("")).alias("role"))
    films = cat.film_work.select(packed_key("id").alias("film"))
    per_role = (distinct_credits(links, films).groupBy("id", "role").agg(F.count(F.lit(1)).cast("int").alias("films"))
                .withColumn("id", unpacked_key("id")))
    roles = per_role.groupBy("id").agg(F.sort_array(F.collect_list(
        F.struct(F.col("role"), F.col("films")))).alias("roles"))
    people = cat.person.select(uuid_key("id").alias("id"), F.col("full_name").alias("name"))
    if keys is not None:
        people = people.join(keys, "id", "left_semi")
    return people.join(roles, "id", "inner").select("id", "name", "roles")


PERSON_ROLES = CollectionSpec(
    name="person_roles",
    schema=T.StructType([
        T.StructField("id", T.StringType(), True, {"index": "keyword"}),
        T.StructField("name", T.StringType(), True, {"index": "text+raw"}),
        T.StructField("roles", T.ArrayType(T.StructType([
            T.StructField("role", T.StringType()), T.StructField("films", T.IntegerType())])),
            True, {"index": "nested"}),
    ]),
    key_table="person",
    build=_person_roles,
    related=[Related("film_work", "person_film_work", "film_work_id", "person_id")],
)


def sync_collection(spark: SparkSession, spec: CollectionSpec, source: str | Catalog, sink: str,
                    state: str, incremental: bool = True,
                    work: str | None = None) -> DataFrame:
    """One pass for ``spec``; returns the documents written as bulk rows.

    Its cursors are saved in a log of their own beside ``state``, named after the
    collection: how far other collections have come says nothing about this one.
    Its first pass finds no log and builds every document.
    """
    own_log = f"{state.rstrip('/')}-{spec.name}"
    prepare_session(spark)
    cat = Catalog.load(spark, source)
    tables = {"film_work": cat.film_work, "person": cat.person, "genre": cat.genre}
    links = {"person_film_work": cat.person_film_work, "genre_film_work": cat.genre_film_work}
    state_df = read_state(spark, own_log) if incremental else None
    cursors = C.read_cursors(state_df)
    bounds = C.table_bounds(tables)
    if state_df is None:
        keys = None
    else:
        keys = C.changed_ids(tables[spec.key_table], cursors[spec.key_table],
                             bounds[spec.key_table]).select("id")
        for rel in spec.related:
            changed = C.changed_ids(tables[rel.table], cursors[rel.table], bounds[rel.table])
            reached = (links[rel.link].select(uuid_key(rel.target_col).alias("t"),
                                              uuid_key(rel.key_col).alias("id"))
                       .join(changed.select(F.col("id").alias("t")), "t", "left_semi")
                       .select("id"))
            keys = keys.unionByName(reached)
        keys = keys.distinct()
    stage = (work or scratch_dir(spark, "collection")) + "/documents"
    (checked_rows({spec.name: spec.build(cat, keys)}, {spec.name: spec.schema})
     .write.mode("errorifexists").parquet(stage))
    valid = deliver(spark, spark.read.parquet(stage), sink, models={spec.name: spec.schema})
    save_cursors(spark, own_log, {t: bounds[t] for t in
                                             [spec.key_table] + [r.table for r in spec.related]})
    return valid


def custom_collection(spark: SparkSession, base: str) -> DataFrame:
    """Full sync of the example ``person_roles`` collection; returns the documents written."""
    root = scratch_dir(spark, "custom-collection")
    sync_collection(spark, PERSON_ROLES, base, root + "/sink", root + "/state",
                    incremental=False, work=root)
    return store.read_collection(spark, root + "/sink", PERSON_ROLES.name).select(
        "_index", "_id", "_source")
