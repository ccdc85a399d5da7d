"""Properties of the sync jobs: reruns change nothing, a crash before the
cursor save loses nothing, and incremental passes agree with a full load."""

import os

import pytest
from pyspark.sql import functions as F

from docmirror import schemas
from docmirror.operators.delivery import read_rejects
from docmirror.operators.validate import InvalidDocumentError
from docmirror.plans import sync
from docmirror.sources import store
from tests import fixture


def collection_rows(spark, sink):
    rows = []
    for index in schemas.COLLECTIONS:
        rows += [(r["_index"], r["_id"], r["_source"]) for r in
                 store.read_collection(spark, sink, index).collect()]
    return sorted(rows)


def test_full_sync_twice_is_stable(spark, tmp_path):
    base = fixture.write(spark, str(tmp_path / "src"))
    sink, state = str(tmp_path / "sink"), str(tmp_path / "state")
    sync.run_full_sync(spark, base, sink, state, work=str(tmp_path / "w1"))
    first = collection_rows(spark, sink)
    sync.run_full_sync(spark, base, sink, state, work=str(tmp_path / "w2"))
    assert collection_rows(spark, sink) == first
    versions = {r["_id"]: r["_version"] for r in store.read_collection(spark, sink, "movies").collect()}
    assert set(versions.values()) == {2}
    saved = spark.read.parquet(state).where(F.col("key") == "film_work_last_modified").collect()
    assert {r["value"] for r in saved} == {"2021-01-03 00:00:00+00:00"}


def test_rejects_are_stored(spark, tmp_path):
    base = fixture.write(spark, str(tmp_path / "src"))
    sink = str(tmp_path / "sink")
    sync.run_full_sync(spark, base, sink, str(tmp_path / "state"), work=str(tmp_path / "w"))
    # A second pass must not repeat them.
    sync.run_full_sync(spark, base, sink, str(tmp_path / "state"), work=str(tmp_path / "w2"))
    rej = sorted((r["_index"], r["id"]) for r in read_rejects(spark, sink).collect())
    assert rej == [("genres", fixture.G(3)), ("movies", fixture.F(4)), ("movies", fixture.F(5))]


def test_fail_mode_stops_before_writing(spark, tmp_path):
    base = fixture.write(spark, str(tmp_path / "src"))
    with pytest.raises(InvalidDocumentError):
        sync.run_full_sync(spark, base, str(tmp_path / "sink"), str(tmp_path / "state"),
                           on_invalid="fail", work=str(tmp_path / "w"))
    assert not os.path.exists(tmp_path / "state")


def test_incremental_after_full_load_writes_nothing(spark, tmp_path):
    base = fixture.write(spark, str(tmp_path / "src"))
    sink, state = str(tmp_path / "sink"), str(tmp_path / "state")
    sync.run_full_sync(spark, base, sink, state, work=str(tmp_path / "w1"))
    before = collection_rows(spark, sink)
    result = sync.run_incremental_sync(spark, base, sink, state, work=str(tmp_path / "w2"))
    assert result.written.count() == 0
    assert collection_rows(spark, sink) == before


def test_rerun_after_stop_before_save(spark, tmp_path):
    """A pass that wrote but did not save its cursors is simply run again."""
    base = fixture.write(spark, str(tmp_path / "src"))
    state_log = os.path.join(base, "sync_state.parquet")
    sink = str(tmp_path / "sink")
    a = sync.run_incremental_sync(spark, base, sink, state_log, state_out=str(tmp_path / "s1"),
                                  work=str(tmp_path / "w1"))
    once = collection_rows(spark, sink)
    # The cursors went to s1, so the log at state_log still holds the old ones.
    b = sync.run_incremental_sync(spark, base, sink, state_log, state_out=str(tmp_path / "s2"),
                                  work=str(tmp_path / "w2"))
    assert sorted(r["_id"] for r in a.written.collect()) == sorted(r["_id"] for r in b.written.collect())
    assert collection_rows(spark, sink) == once


def test_incremental_passes_equal_full_load(spark, tmp_path):
    """Without deletes or link edits, a full load plus incremental passes equals one full load."""
    import datetime as dt
    base = fixture.write(spark, str(tmp_path / "src"))
    sink, state = str(tmp_path / "sink"), str(tmp_path / "state")
    sync.run_full_sync(spark, base, sink, state, work=str(tmp_path / "w1"))
    # A new film with a link to an existing person, and a renamed genre.
    f7 = (fixture.F(7), "New Film", "fresh", 6.0, 95, dt.datetime(2021, 3, 1))
    genres = [(g[0], "Drama!" if g[0] == fixture.G(1) else g[1], g[2],
               dt.datetime(2021, 3, 2) if g[0] == fixture.G(1) else g[3]) for g in fixture.GENRE]
    fixture.write(spark, base, {"film_work": fixture.FILM_WORK + [f7],
                                "person_film_work": fixture.PERSON_FILM_WORK
                                + [(fixture.F(7), fixture.P(4), "writer")],
                                "genre": genres})
    result = sync.run_incremental_sync(spark, base, sink, state, work=str(tmp_path / "w2"))
    written = sorted((r["_index"], r["_id"]) for r in result.written.collect())
    assert written == [("genres", fixture.G(1)), ("movies", fixture.F(1)), ("movies", fixture.F(7))]
    full_sink = str(tmp_path / "full")
    sync.run_full_sync(spark, base, full_sink, str(tmp_path / "fs"), work=str(tmp_path / "w3"))
    assert collection_rows(spark, sink) == collection_rows(spark, full_sink)
