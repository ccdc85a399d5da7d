"""Merging, building and storing documents move each row once."""

import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from docmirror import schemas
from docmirror.functions.ids import packed_key, unpacked_key, uuid_key
from docmirror.operators import bulk_delivery as BD
from docmirror.operators import catalogue as K
from docmirror.operators import documents as D
from docmirror.operators import stored as S
from docmirror.plans import sync
from docmirror.plans.collections import distinct_credits
from docmirror.plans.upkeep import clean_links
from docmirror.session import work_dir
from docmirror.sources import store
from docmirror.sources.tables import Catalog
from docmirror.streaming.feed import apply_batch
from tests import fixture


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


STORED = "_index string, _id string, _source string, _version bigint"


def test_upsert_reads_new_documents_once(spark):
    stored = spark.createDataFrame([("movies", "a", "{}", 3), ("movies", "b", "{}", 1)], STORED)
    new = spark.createDataFrame([("movies", "a", "{1}"), ("movies", "c", "{2}")], "_index string, _id string, _source string")
    merged = S.upsert(stored, new)
    assert plan(merged).count("Join ") == 1
    assert {tuple(r) for r in merged.collect()} == {
        ("movies", "a", "{1}", 4, "replaced"), ("movies", "b", "{}", 1, "kept"), ("movies", "c", "{2}", 1, "created")}


def test_actions_are_applied_in_one_join(spark):
    stored = spark.createDataFrame([("movies", "a", "{}", 3), ("movies", "b", "{}", 1), ("movies", "d", "{}", 1)], STORED)
    actions = spark.createDataFrame([("movies", "a", "index", "{1}"), ("movies", "b", "delete", None), ("movies", "c", "index", "{2}")],
                                    "_index string, _id string, action string, _source string")
    result = S.apply_actions(stored, actions)
    assert plan(result).count("Join ") == 1
    assert {tuple(r) for r in result.collect()} == {("movies", "a", "{1}", 4), ("movies", "c", "{2}", 1), ("movies", "d", "{}", 1)}


def test_names_are_read_from_the_objects(spark):
    links = spark.createDataFrame([("f", "actor", "2", "Bo"), ("f", "actor", "1", "Bo"), ("f", "actor", "3", "Al"), ("f", "actor", "4", None),
                                   ("f", "genre", "g", "Noir")], "film string, kind string, rid string, rname string")
    arrays = D.film_arrays(links)
    assert plan(arrays).count("collect_set(") == 4
    row = arrays.first()
    assert row["actors_names"] == ["Al", "Bo"] and [r["id"] for r in row["actors"]] == ["1", "2", "3", "4"] and row["director"] == []


def test_packed_keys_are_short_and_tell_ids_apart(spark):
    uuid = "b4d928d3-007d-4e72-9139-7179d944a57d"
    ids = [uuid, "{" + uuid.upper() + "}", "", "0000000000000000", "\0" * 16, "жук x", None]
    rows = (spark.createDataFrame([(i,) for i in ids], "id string").select(uuid_key("id").alias("key"), packed_key("id").alias("packed"))
            .select("key", "packed", unpacked_key("packed").alias("back")).collect())
    assert [r["back"] for r in rows] == [r["key"] for r in rows] == [uuid, uuid, *ids[2:]]
    assert len(rows[0]["packed"]) == 16 and len({r["packed"] and bytes(r["packed"]) for r in rows}) == 6


def test_links_move_to_their_film_with_packed_ids(spark, tmp_path):
    cat = Catalog.load(spark, fixture.write(spark, str(tmp_path)))
    links = D.film_links(cat.genre_film_work, cat.genre, cat.person_film_work, cat.person)
    assert dict(links.dtypes) == {"film": "binary", "kind": "string", "rid": "binary", "rname": "string"}


def test_equal_links_are_counted_where_they_lie(spark, tmp_path):
    cat = Catalog.load(spark, fixture.write(spark, str(tmp_path)))
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        checked = K.checked_links(cat)
        moves = [df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
                 for df in (checked, K.counted_links(checked))]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert moves[0] == moves[1] > 0


def test_repeated_broken_links_are_all_set_aside(spark):
    sound, broken = ("person_film_work", "f", "p", "actor", None), ("person_film_work", "f", None, None, "missing_target")
    checked = spark.createDataFrame([sound, sound, broken, broken, broken],
                                    "link_table string, film_work_id string, target_id string, role string, reason string")
    assert [tuple(r) for r in K.broken_links(K.counted_links(checked)).collect()] == [broken] * 3


def codecs(folder):
    files = glob.glob(f"{folder}/**/part-*.parquet", recursive=True)
    return {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in files if pq.read_metadata(f).num_row_groups}


def test_cleaned_links_are_stored_small(spark, tmp_path):
    before = set(glob.glob(f"{work_dir(spark).removeprefix('file:')}/*-links-*"))
    clean_links(spark, fixture.write(spark, str(tmp_path)))
    made = set(glob.glob(f"{work_dir(spark).removeprefix('file:')}/*-links-*")) - before
    assert made and set().union(*map(codecs, made)) == {"ZSTD"}


@pytest.mark.parametrize("rows", [0, 3])
def test_columns_are_completed_after_rows_have_moved(spark, tmp_path, rows):
    model = schemas.COLLECTIONS["persons"]
    new = spark.createDataFrame([("persons", str(i), f'{{"id": "{i}", "name": "N{i}"}}', 1) for i in range(3)], STORED).limit(rows)
    change = store.Change(spark, str(tmp_path / "sink"))
    change.merge("persons", store.collection_schema(model), ["_id"], new, rows, lambda old, new: new,
                 lambda moved: store.with_declared_fields(moved, model))
    change.publish()
    got = store.read_collection(spark, str(tmp_path / "sink"), "persons").select("_id", "name").collect()
    assert {tuple(r) for r in got} == {(str(i), f"N{i}") for i in range(rows)}


def test_a_streamed_batch_is_staged_small(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "discard", lambda spark, path: None)
    cat = Catalog.load(spark, fixture.write(spark, str(tmp_path / "src")))
    changes = spark.createDataFrame([("film_work", fixture.F(1))], "source_table string, row_id string")
    apply_batch(spark, cat, changes, str(tmp_path / "sink"))
    assert codecs(tmp_path / "sink" / "_stage") == {"ZSTD"}


def moves(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


@pytest.fixture
def no_broadcast(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_built_documents_stay_where_they_are_when_merged(spark, tmp_path, no_broadcast):
    new = sync.built_rows(spark, fixture.write(spark, str(tmp_path)))["movies"]
    stored = spark.createDataFrame([("movies", fixture.F(1).upper(), "{}", 3), ("movies", "gone", "{}", 1)], STORED)
    merged = S.upsert_keyed(stored, new, "movies")
    assert moves(merged) == moves(new) + 1
    keyed = {tuple(r) for r in merged.collect()}
    assert keyed == {tuple(r) for r in S.upsert(stored, new).collect()} and {r[4] for r in keyed} == {"kept", "replaced", "created"}


def test_documents_stay_where_they_are_when_they_get_their_answers(spark, tmp_path, no_broadcast):
    docs = sync.built_rows(spark, fixture.write(spark, str(tmp_path)))["movies"]
    one = docs.first()["_id"]
    answers = spark.createDataFrame([("movies", one, 2, True, 400, "mapper"), ("movies", "{" + one + "}", 5, False, 200, None),
                                     ("genres", one, 7, False, 200, None)],
                                    "_index string, _id string, busy bigint, refused boolean, status int, error_type string")
    met = BD.with_answers(docs, answers, "movies")
    assert moves(met) == moves(docs) + 1
    got = {r["_id"]: (r["busy"], r["refused"], r["status"]) for r in met.collect()}
    assert got.pop(one) == (2, True, 400) and set(got.values()) == {(0, False, None)}


def test_links_are_not_searched_when_most_films_are_affected(spark, tmp_path, no_broadcast):
    base = fixture.write(spark, str(tmp_path / "src"))
    staged = sync.plan_incremental(spark, base, None, stage=str(tmp_path / "stage"))[1]["movies"]
    searched = sync.plan_incremental(spark, base, None)[1]["movies"]
    assert plan(staged).count("LeftSemi") == 1 and plan(searched).count("LeftSemi") > 2
    assert sorted(map(str, staged.collect())) == sorted(map(str, searched.collect()))


def test_credits_are_dealt_to_tasks_by_their_number(spark):
    links = spark.range(4000).selectExpr("cast(id % 1000 as string) as film", "cast(id % 7 as string) as id", "'actor' as role")
    films = spark.range(500).selectExpr("cast(id as string) as film")
    found = distinct_credits(links, films, links_per_task=100)
    sizes = [r["count"] for r in found.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    assert sum(sizes) == links.join(films, "film").distinct().count() and len(sizes) > 20 and max(sizes) <= 200
