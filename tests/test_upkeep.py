"""Repair, typed reading, restoring, cleaning and bulk delivery, against brute force and their own laws."""

import json
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from docmirror import schemas
from docmirror.operators import bulk_delivery as BD
from docmirror.operators import catalogue as K
from docmirror.operators import stored as S
from docmirror.operators.bulk_writer import Backoff
from docmirror.operators.delivery import read_rejects
from docmirror.plans import documents, sync, upkeep
from docmirror.sources import store
from docmirror.sources.tables import Catalog, read_table
from tests import fixture
from tests.oracle import assert_same, data_dir, spark_rows

SMALL = data_dir("sf0.001")
UUID = re.compile(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}")


@pytest.mark.parametrize("job,sql", [(upkeep.clean_links, upkeep.CLEAN_LINKS_SQL), (upkeep.drop_seen, upkeep.DROP_SEEN_SQL)],
                         ids=["clean_links", "drop_seen"])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


def test_every_affected_film_is_passed_on_once(spark):
    from docmirror.plans.changes import affected_films
    passed = [r["id"] for r in upkeep.drop_seen(spark, SMALL).where("passed").collect()]
    assert sorted(passed) == sorted(r["id"] for r in affected_films(spark, SMALL).collect())


# --- links and people -------------------------------------------------------------------

def test_cleaning_links_twice_changes_nothing(spark, tmp_path):
    cat = Catalog.load(spark, fixture.write(spark, str(tmp_path / "src")))
    checked = K.checked_links(cat)
    reasons = {(r["film_work_id"], r["target_id"]): r["reason"] for r in checked.where("reason is not null").collect()}
    assert reasons == {(fixture.F(5), fixture.P(9)): "missing_target", (fixture.F(2), fixture.G(9)): "missing_target"}
    once = K.sound_links(checked)
    people = once.where("link_table = 'person_film_work'").select("film_work_id", F.col("target_id").alias("person_id"), "role")
    genres = once.where("link_table = 'genre_film_work'").select("film_work_id", F.col("target_id").alias("genre_id"))
    again = K.checked_links(Catalog(cat.film_work, cat.person, cat.genre, people, genres))
    assert again.where("reason is not null").count() == 0
    assert spark_rows(K.sound_links(again)) == spark_rows(once) == spark_rows(again.drop("reason"))


def brute_force_people(people, links, films):
    """Union of same-named people that one film links, row by row."""
    parent = {i: i for i, _, _ in people}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    names = {i: " ".join(n.split()).lower() for i, n, _ in people if n and n.split()}
    cast = defaultdict(set)
    for film, person, _ in links:
        if film in films and person in names:
            cast[film, names[person]].add(person)
    for group in cast.values():
        first, *others = sorted(group)
        for other in others:
            parent[root(other)] = root(first)
    groups = defaultdict(list)
    for row in people:
        groups[root(row[0])].append(row)
    out = set()
    for group in groups.values():
        kept = min(group, key=lambda r: (r[2] is None, -r[2].timestamp() if r[2] else 0, r[0]))
        out |= {(i, kept[0], kept[1]) for i, _, _ in group}
    return out


def test_people_entered_twice_become_one(spark):
    day = fixture.d
    # People and credits made up for the test: a chain of matches, blanks, nulls and names that differ in spacing only.
    people = [(fixture.P(1), "Ann Lee", day("2021-01-01")), (fixture.P(2), " ann  LEE", day("2021-03-01")),
              (fixture.P(3), "Ann Lee", None), (fixture.P(4), "Ann Lee", day("2021-05-01")), (fixture.P(5), " ", None),
              (fixture.P(6), " ", None), (fixture.P(7), None, None), (fixture.P(8), None, None)]
    links = [(fixture.F(1), fixture.P(1), "actor"), (fixture.F(1), fixture.P(2), None), (fixture.F(2), fixture.P(2), "x"),
             (fixture.F(2), fixture.P(3), "writer"), (fixture.F(99), fixture.P(4), "actor"), (fixture.F(99), fixture.P(1), "actor")]
    links += [(fixture.F(1), fixture.P(n), "actor") for n in (5, 6, 7, 8)]
    film_work = spark.createDataFrame(fixture.FILM_WORK, schemas.FILM_WORK)
    person = spark.createDataFrame(people, schemas.PERSON)
    credits = spark.createDataFrame(links, schemas.PERSON_FILM_WORK)
    same = K.same_people(film_work, person, credits)
    got = {tuple(r) for r in same.collect()}
    assert got == brute_force_people(people, links, {f[0] for f in fixture.FILM_WORK})
    assert (fixture.P(3), fixture.P(2), " ann  LEE") in got and (fixture.P(4), fixture.P(4), "Ann Lee") in got
    merged, relinked = K.merged_people(person, credits, same)
    again = K.same_people(film_work, merged, relinked)
    assert merged.count() == 6 and again.where("id != kept_id").count() == 0


# --- typed reading and restoring ----------------------------------------------------------

def fits(index, source):
    """Whether a stored document has exactly its collection's fields, each of its declared type."""
    try:
        doc = json.loads(source)
    except ValueError:
        return False

    def text(v):
        return isinstance(v, str)

    def number(v):
        return isinstance(v, (int, float)) and not isinstance(v, bool)

    def whole(v):
        return number(v) and v == int(v) and -2**31 <= v < 2**31

    def ref(v):
        return isinstance(v, dict) and set(v) == {"id", "name"} and text(v["name"]) and text(v["id"]) and bool(UUID.fullmatch(v["id"]))

    model = schemas.COLLECTIONS[index]
    if not isinstance(doc, dict) or set(doc) != set(model.names):
        return False
    for f in model.fields:
        v, kind = doc[f.name], f.dataType.simpleString()
        good = {"int": whole, "double": number, "string": text, "array<string>": lambda v: isinstance(v, list) and all(map(text, v)),
                "array<struct<id:string,name:string>>": lambda v: isinstance(v, list) and all(map(ref, v))}[kind]
        if not good(v) or (f.name == "id" and not UUID.fullmatch(v)):
            return False
    return True


def genre_doc(**changes):
    doc = {"id": fixture.G(1), "name": "N", "description": "", "films_count": 2} | changes
    return json.dumps({k: v for k, v in doc.items() if v != "absent"})


# Stored documents made up for the test, with what keeps each from fitting.
GENRES = [(genre_doc(), []), (genre_doc(films_count=2.0), []), (genre_doc(films_count=2.5), ["films_count"]),
          (genre_doc(films_count=2**31), ["films_count"]), (genre_doc(films_count="2"), ["films_count"]), (genre_doc(name=None), ["name"]),
          (genre_doc(description="absent"), ["description"]), (genre_doc(poster=1, id="x"), ["id", "poster"]),
          (genre_doc(name={"x": 1}), ["name"]), ("[1]", ["_source"]), (genre_doc() + "{}", ["_source"]), (None, ["_source"])]


def test_strict_documents_name_what_does_not_fit(spark):
    rows = [(str(n), "genres", source) for n, (source, _) in enumerate(GENRES)] + [("x", "other", "{}")]
    got = {r["_id"]: r["faults"] for r in S.strict_documents(spark.createDataFrame(rows, "_id string, _index string, _source string")).collect()}
    assert got == {str(n): faults for n, (_, faults) in enumerate(GENRES)} | {"x": ["_index"]}


def test_typed_collections_keep_exactly_the_documents_that_fit(spark):
    held = read_table(spark, SMALL, "indexed_docs").collect()
    want = {(r["_index"], r["_id"]): json.loads(r["_source"]) for r in held if fits(r["_index"], r["_source"])}
    got = {(r["_index"], r["_id"]): r.asDict(recursive=True) for r in upkeep.typed_collections(spark, SMALL).collect()}
    assert got.keys() == want.keys() and 0 < len(want) < len(held)
    for key, doc in want.items():
        assert {n: got[key][n] for n in schemas.COLLECTIONS[key[0]].names} == doc


def test_restored_tables_build_the_stored_documents(spark, tmp_path):
    indexed = read_table(spark, SMALL, "indexed_docs")
    upkeep.restore_catalogue(spark, indexed, str(tmp_path))
    stored = {r["_id"]: json.loads(r["_source"]) for r in indexed.collect() if r["_index"] == "movies" and fits("movies", r["_source"])}
    built = {r["id"]: r.asDict(recursive=True) for r in documents.movie_documents(spark, str(tmp_path)).collect()}
    assert built.keys() == stored.keys()
    for key, doc in stored.items():
        for name in ("title", "description", "imdb_rating", "length"):
            assert built[key][name] == doc[name]
        for name in ("genre", "actors", "writers", "directors"):
            assert {r["id"] for r in built[key][name]} == {r["id"] for r in doc[name]}


def test_undeclared_fields_at_any_level(spark):
    # Stored documents made up for the test.
    docs = {"object under text": ({"title": {"x": 1}}, ["title.x"]), "text like an object": ({"title": '{"x": 1}'}, []),
            "objects in an array": ({"director": ["a", {"y": 1}]}, ["director.y"]), "below an id": ({"actors": [{"id": {"z": 1}}]}, ["actors.id.z"]),
            "one for an array": ({"genre": {"id": "g", "rank": 1}, "new": {"a": 1}}, ["genre.rank", "new"])}
    rows = [(name, "movies", json.dumps(doc)) for name, (doc, _) in docs.items()]
    got = {r["_id"]: r["undeclared"] for r in S.enforce_mapping(spark.createDataFrame(rows, "_id string, _index string, _source string")).collect()}
    assert got == {name: paths for name, (_, paths) in docs.items() if paths}


# --- repair -----------------------------------------------------------------------------

def test_repair_leaves_exactly_the_wanted_documents(spark, tmp_path):
    base, sink = fixture.write(spark, str(tmp_path / "src")), str(tmp_path / "sink")
    wanted = {(r["_index"], r["_id"]): json.loads(r["_source"]) for r in sync.full_build(spark, base).collect()}
    right, stale, missing = sorted(wanted)[:3]
    held = [(*right, json.dumps(wanted[right]), 4), (*stale, json.dumps(wanted[stale] | {"name": "old"}), 5),
            ("persons", fixture.P(77), "{}", 1), ("movies", "urn:uuid:" + fixture.F(1), "{}", 1), ("genres", "broken", "[", 1)]
    held += [(*key, json.dumps(doc), 1) for key, doc in wanted.items() if key not in (right, stale, missing)]
    rows = spark.createDataFrame(held, schemas.STORED_DOC)
    upkeep.import_documents(spark, rows, sink)
    actions = {(r["_index"], r["_id"]): r for r in upkeep.run_repair(spark, base, sink, str(tmp_path / "payload")).collect()}
    gone = {("persons", fixture.P(77)), ("movies", "urn:uuid:" + fixture.F(1)), ("genres", "broken")}
    assert {k: r["action"] for k, r in actions.items()} == {stale: "index", missing: "index"} | dict.fromkeys(gone, "delete")
    assert json.loads(actions["genres", "broken"]["payload"]) == {"delete": {"_index": "genres", "_id": "broken"}}
    stored = [r for i in schemas.COLLECTIONS for r in store.read_collection(spark, sink, i).collect()]
    assert {(r["_index"], r["_id"]): json.loads(r["_source"]) for r in stored} == wanted and len(stored) == len(wanted)
    assert {(r["_index"], r["_id"]): r["_version"] for r in stored if (r["_index"], r["_id"]) in (right, stale, missing)} == {
        right: 4, stale: 6, missing: 1}
    assert read_rejects(spark, sink).count() == 3

    def files():
        return {i: table["files"] for i, table in store.current_tables(spark, sink)[1].items() if i in schemas.COLLECTIONS}

    before = files()
    assert upkeep.run_repair(spark, base, sink).count() == 0 and files() == before


# --- bulk delivery ------------------------------------------------------------------------

class Endpoint:
    """A made-up endpoint: ids ending in 1 are busy twice, those ending in 2 are refused for good."""

    def __init__(self):
        self.calls = []

    def __call__(self, body, rows):
        ids = [json.loads(line)["index"]["_id"] for line in body.split("\n")[0:-1:2]]
        self.calls.append(ids)
        times = sum(ids[0] in call for call in self.calls)
        busy = {"index": {"status": 429, "error": {"type": "busy"}}}
        bad = {"index": {"status": 400, "error": {"type": "mapper"}}}
        return json.dumps({"items": [busy if i[-1] == "1" and times < 3 else bad if i[-1] == "2" else {"index": {"status": 201}} for i in ids]})


def chunk(*ids):
    return [{"_index": "m", "_id": i, "payload": json.dumps({"index": {"_index": "m", "_id": i}}) + "\n{}"} for i in ids]


def test_only_busy_documents_are_sent_again():
    send, waits = Endpoint(), []
    got = sorted(BD.settle(chunk("a1", "a2", "a3"), send, Backoff(), waits.append))
    assert got == [("m", "a1", 3, True, None, None), ("m", "a2", 1, False, 400, "mapper"), ("m", "a3", 1, True, None, None)]
    assert send.calls == [["a1", "a2", "a3"], ["a1"], ["a1"]] and len(waits) == 2


def test_an_endpoint_that_stays_busy_or_loses_items_fails_the_task():
    always = lambda body, rows: json.dumps({"items": [{"index": {"status": 429, "error": {}}} for _ in rows]})
    waits = []
    with pytest.raises(TimeoutError):
        list(BD.settle(chunk("a"), always, Backoff(budget=300), waits.append))
    assert 200 < sum(waits) <= 300
    with pytest.raises(ValueError, match="0 items for 1"):
        list(BD.settle(chunk("a"), lambda body, rows: "{}", Backoff(), waits.append))


def test_bulk_pass_follows_the_recorded_answers(spark):
    answers = defaultdict(list)
    from docmirror.operators.bulk import reply_items
    items = reply_items(read_table(spark, SMALL, "bulk_responses")).orderBy("sent_at", "batch_id", "item_pos").collect()
    for r in items:
        answers[r["_index"], r["_id"]].append((r["error"], r["status"], r["error_type"]))
    want = {}
    for r in sync.incremental_sync(spark, SMALL).collect():
        key, sent = (r["_index"], r["_id"]), 1
        for error, status, kind in answers[key]:
            if error is None or status != 429:
                want[key] = (sent, error is None, *((None, None) if error is None else (status, kind)))
                break
            sent += 1
        else:
            want[key] = (sent, True, None, None)
    got = {(r[0], r[1]): tuple(r)[2:] for r in upkeep.bulk_sync(spark, SMALL).collect()}
    assert got == want and len({w[0] for w in want.values()}) > 1


class Down:
    def __call__(self, body, rows):
        raise ValueError("down")


def test_cursors_stay_until_all_documents_are_settled(spark, tmp_path):
    base, sink, state = fixture.write(spark, str(tmp_path / "src")), str(tmp_path / "sink"), str(tmp_path / "state")
    with pytest.raises(Exception, match="down"):
        upkeep.run_bulk_sync(spark, base, state, sink, Down)
    assert sync.read_state(spark, state) is None
    first = upkeep.run_bulk_sync(spark, base, state, sink, Endpoint, backoff=Backoff(base=0))
    refused = {r["_id"] for r in first.where("not written").collect()}
    assert refused and refused == {r["_id"] for r in store.read_table(spark, sink + "/_refused", first.schema).collect()}
    assert upkeep.run_bulk_sync(spark, base, state, sink, Endpoint).count() == 0
