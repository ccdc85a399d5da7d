"""Incremental passes write only the parts they touch, and show all tables at once."""

import datetime as dt
import os

import pytest

from docmirror import schemas
from docmirror.operators import delivery
from docmirror.plans import sync
from docmirror.sources import store
from tests import fixture

FILMS = [(fixture.F(i), f"Film {i}", "x", 5.0, 90, dt.datetime(2021, 1, 1)) for i in range(1, 401)]


@pytest.fixture
def synced(spark, tmp_path):
    """A catalogue of 400 films in parts of about ten documents, after a full load."""
    base, sink, state = (str(tmp_path / d) for d in ("src", "sink", "state"))
    fixture.write(spark, base)
    fixture.write(spark, base, {"film_work": FILMS})
    sync.run_full_sync(spark, base, sink, state, work=str(tmp_path / "w"), rows_per_part=10)
    return base, sink, state


def change_films(spark, base, ids):
    fixture.write(spark, base, {"film_work": [
        (*f[:1], "New title", *f[2:5], dt.datetime(2021, 4, 1)) if f[0] in ids else f for f in FILMS]})


def part_files(sink, table):
    return {os.path.join(d, f) for d, _, files in os.walk(os.path.join(sink, table)) for f in files if f.endswith(".parquet")}


def test_few_changes_leave_other_parts_alone(spark, synced, tmp_path):
    base, sink, state = synced
    before = store.current_tables(spark, sink)[1]
    old_files = part_files(sink, "movies")
    changed = [fixture.F(i) for i in (3, 77, 150, 222, 390)]
    change_films(spark, base, changed)
    sync.run_incremental_sync(spark, base, sink, state, work=str(tmp_path / "w1"), rows_per_part=10)
    after = store.current_tables(spark, sink)[1]
    movies = after["movies"]["files"]
    moved = [k for k in movies if movies[k] != before["movies"]["files"][k]]
    assert len(movies) >= 16 and 1 <= len(moved) <= 5
    assert {t: after[t] for t in after if t != "movies"} == {t: before[t] for t in before if t != "movies"}
    new_files = part_files(sink, "movies") - old_files
    assert old_files <= part_files(sink, "movies") and len(new_files) == len(moved)
    rows = store.read_collection(spark, sink, "movies").collect()
    assert len(rows) == len({r["_id"] for r in rows}) == 399  # one film has a credit without a person
    assert {r["_id"] for r in rows if r["title"] == "New title"} == set(changed)
    assert {r["_version"] for r in rows if r["title"] == "New title"} == {2}


def test_readers_never_see_half_a_pass(spark, synced, tmp_path, monkeypatch):
    base, sink, state = synced
    change_films(spark, base, [fixture.F(3)])
    genres = [(g[0], "Renamed", g[2], dt.datetime(2021, 4, 1)) for g in fixture.GENRE]
    fixture.write(spark, base, {"genre": genres})

    def titles():
        return sorted((str(r[c]) for i, c in (("movies", "title"), ("genres", "name"))
                       for r in store.read_collection(spark, sink, i).collect()))

    before, publish = titles(), store.Change.publish

    def stop(change):
        assert change.changed and titles() == before
        raise KeyboardInterrupt

    monkeypatch.setattr(store.Change, "publish", stop)
    with pytest.raises(KeyboardInterrupt):
        sync.run_incremental_sync(spark, base, sink, state, work=str(tmp_path / "w1"))
    assert titles() == before
    monkeypatch.setattr(store.Change, "publish", publish)
    sync.run_incremental_sync(spark, base, sink, state, work=str(tmp_path / "w2"))
    assert {"New title", "Renamed"} <= set(titles())


def test_overlapping_passes_are_told_apart(spark, tmp_path):
    sink = str(tmp_path / "sink")
    rows = spark.createDataFrame([("persons", "a", '{"id": "a", "name": "A"}')], schemas.BULK_ROW)
    first, second = store.Change(spark, sink), store.Change(spark, sink)
    for change in (first, second):
        delivery.merge_documents(change, "persons", schemas.PERSON_DOC, rows, 1)
    first.publish()
    with pytest.raises(RuntimeError, match="meanwhile"):
        second.publish()
    assert store.read_collection(spark, sink, "persons").count() == 1


def test_superseded_files_of_this_process_go(spark, tmp_path):
    sink = str(tmp_path / "sink")
    foreign = tmp_path / "sink" / "persons" / "other"
    foreign.mkdir(parents=True)
    for n in range(store.KEPT_LISTS + 4):
        rows = spark.createDataFrame([("persons", "a", f'{{"id": "a", "name": "{n}"}}')], schemas.BULK_ROW)
        change = store.Change(spark, sink)
        delivery.merge_documents(change, "persons", schemas.PERSON_DOC, rows, 1)
        change.publish()
    row = store.read_collection(spark, sink, "persons").first()
    assert (row["name"], row["_version"]) == (str(n), n + 1)
    assert len(os.listdir(tmp_path / "sink" / "persons")) == store.KEPT_LISTS + 1 and foreign.exists()
