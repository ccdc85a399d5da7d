"""The hand-built catalogue's edge cases, end to end."""

import pytest

from docmirror.plans import changes, documents, sync
from tests import fixture
from tests.fixture import F, G, P


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    return fixture.write(spark, str(tmp_path_factory.mktemp("fixture")))


@pytest.fixture(scope="module")
def movies(spark, base):
    return {r["id"]: r for r in documents.movie_documents(spark, base).collect()}


def refs(arr):
    return [(x["id"], x["name"]) for x in arr]


def test_one_document_per_film(movies):
    assert sorted(movies) == [F(i) for i in range(1, 7)]


def test_namesakes_collapse_in_names_not_objects(movies):
    f1 = movies[F(1)]
    assert refs(f1["genre"]) == [(G(1), "Drama"), (G(2), "Sci-Fi")]
    assert refs(f1["actors"]) == [(P(1), "Ann Lee"), (P(2), "Ann Lee")]
    assert f1["actors_names"] == ["Ann Lee"]
    assert refs(f1["writers"]) == [(P(3), "Bo Kim")] and refs(f1["directors"]) == [(P(3), "Bo Kim")]
    assert f1["director"] == ["Bo Kim"] and f1["writers_names"] == ["Bo Kim"]


def test_defaults_and_skipped_links(movies):
    f2 = movies[F(2)]
    assert f2["imdb_rating"] == 0.0 and f2["length"] == 0
    assert refs(f2["genre"]) == [(G(2), "Sci-Fi")]
    for c in ("director", "actors_names", "writers_names", "actors", "writers", "directors"):
        assert f2[c] == []


def test_dangling_person_gives_null_object(movies):
    assert refs(movies[F(5)]["actors"]) == [(None, None)]


def test_validation_split(spark, base):
    v = {(r["_index"], r["id"]): list(r["faults"])
         for r in documents.validate_documents(spark, base).collect()}
    assert v[("movies", F(3))] == []
    assert v[("movies", F(4))] == ["description"]
    assert v[("movies", F(5))] == ["actors"]
    assert v[("movies", F(6))] == []
    assert v[("genres", G(1))] == [] and v[("genres", G(3))] == ["description"]
    assert ("genres", G(4)) not in v


def test_genre_counts_and_people(spark, base):
    g = {r["id"]: r["films_count"] for r in documents.genre_documents(spark, base).collect()}
    assert g == {G(1): 2, G(2): 2, G(3): 1}
    p = sorted(r["id"] for r in documents.person_documents(spark, base).collect())
    assert p == [P(1), P(2), P(3), P(4)]


def test_changes_since_cursor(spark, base):
    ch = sorted((r["source_table"], r["id"]) for r in changes.changed_rows(spark, base).collect())
    assert ch == [("genre", G(2)), ("person", P(3)), ("person", P(5))]
    aff = {r["id"]: (r["via_film"], r["via_person"], r["via_genre"])
           for r in changes.affected_films(spark, base).collect()}
    assert aff == {F(1): (False, True, True), F(2): (False, False, True),
                   F(6): (False, True, False)}


def test_incremental_pass_writes_affected(spark, base):
    rows = sync.incremental_sync(spark, base).collect()
    got = sorted((r["_index"], r["_id"]) for r in rows)
    assert got == [("genres", G(2)), ("movies", F(1)), ("movies", F(2)), ("movies", F(6)),
                   ("persons", P(3))]


def test_custom_collection_person_roles(spark, base):
    import json
    from docmirror.plans import collections
    rows = {r["_id"]: json.loads(r["_source"]) for r in
            collections.custom_collection(spark, base).collect()}
    assert sorted(rows) == [P(1), P(2), P(3), P(4)]
    assert rows[P(3)]["roles"] == [{"role": "actor", "films": 1}, {"role": "director", "films": 1},
                                   {"role": "writer", "films": 1}]
    assert rows[P(4)]["roles"] == [{"role": "producer", "films": 1}]


def test_custom_collection_starts_with_every_document(spark, tmp_path):
    """A collection added beside a synced catalogue is filled first, then follows the changes."""
    import datetime as dt
    from docmirror.plans import collections, sync
    from docmirror.sources import store
    from tests import fixture
    base, sink, state = (str(tmp_path / d) for d in ("src", "sink", "state"))
    fixture.write(spark, base)
    sync.run_full_sync(spark, base, sink, state, work=str(tmp_path / "w0"))

    def one_pass(work):
        docs = collections.sync_collection(spark, collections.PERSON_ROLES, base, sink, state, work=str(tmp_path / work))
        return sorted(r["_id"] for r in docs.collect())

    assert one_pass("w1") == [P(1), P(2), P(3), P(4)]
    assert one_pass("w2") == []
    renamed = [(i, "Bo Kim!" if i == P(3) else n, dt.datetime(2021, 3, 1) if i == P(3) else m) for i, n, m in fixture.PERSON]
    fixture.write(spark, base, {"person": renamed})
    assert one_pass("w3") == [P(3)]
    names = {r["_id"]: r["name"] for r in store.read_collection(spark, sink, "person_roles").collect()}
    assert sorted(names) == [P(1), P(2), P(3), P(4)] and names[P(3)] == "Bo Kim!"


def test_custom_collection_leaves_other_cursors_alone(spark, base, tmp_path):
    import os
    from docmirror.plans import collections
    state = str(tmp_path / "state")
    collections.sync_collection(spark, collections.PERSON_ROLES, base, str(tmp_path / "sink"), state,
                                incremental=False, work=str(tmp_path / "w"))
    assert not os.path.exists(state) and os.path.exists(f"{state}-person_roles")
