"""Queries without a DuckDB statement, checked against plain-Python versions or round trips."""

import json
import math
import os

import pytest
import regex

from docmirror import schemas
from docmirror.plans import documents, sync
from docmirror.sources.tables import read_table

SAMPLES = ["sf0.01", "odd"]


def base_of(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def _doc_dict(row):
    out = {}
    for f in schemas.MOVIE.fields:
        v = row[f.name]
        if isinstance(v, list):
            v = [x.asDict() if hasattr(x, "asDict") else x for x in v]
        out[f.name] = v
    return out


@pytest.mark.parametrize("sample", SAMPLES)
def test_document_json_round_trip(spark, sample):
    base = base_of(sample)
    docs = {r["id"]: _doc_dict(r) for r in documents.movie_documents(spark, base).collect()}
    js = {r["id"]: json.loads(r["json"]) for r in documents.document_json(spark, base).collect()}
    assert js == docs


@pytest.mark.parametrize("sample", SAMPLES)
def test_full_sync_writes_exactly_the_valid_documents(spark, sample):
    base = base_of(sample)
    valid = {(r["_index"], r["id"]) for r in documents.validate_documents(spark, base).collect()
             if r["valid"]}
    written = sync.full_sync(spark, base).collect()
    assert len(written) == len({(r["_index"], r["_id"]) for r in written})
    assert {(r["_index"], r["_id"]) for r in written} == valid
    movies = {r["id"]: _doc_dict(r) for r in documents.movie_documents(spark, base).collect()}
    for r in written:
        src = json.loads(r["_source"])
        assert list(src) == [f.name for f in schemas.COLLECTIONS[r["_index"]].fields]
        if r["_index"] == "movies":
            assert src == movies[r["_id"]]


def test_bulk_export_pairs(spark, sf001):
    rows = sync.bulk_export(spark, sf001).collect()
    built = {(r["_index"], r["_id"]): r["_source"] for r in sync.full_build(spark, sf001).collect()}
    assert len(rows) == len(built)
    for r in rows:
        action, doc = r["payload"].split("\n")
        assert json.loads(action) == {"index": {"_index": r["_index"], "_id": r["_id"]}}
        assert json.loads(doc) == json.loads(built[(r["_index"], r["_id"])])


@pytest.mark.parametrize("sample", SAMPLES)
def test_bulk_deletes_are_the_orphans(spark, sample):
    base = base_of(sample)
    orphans = {(r["_index"], r["_id"]) for r in sync.index_diff(spark, base).collect()
               if r["status"] == "orphan"}
    rows = sync.bulk_deletes(spark, base).collect()
    assert {(r["_index"], r["_id"]) for r in rows} == orphans
    for r in rows:
        assert json.loads(r["payload"]) == {"delete": {"_index": r["_index"], "_id": r["_id"]}}


# --- stored documents, re-implemented with the json module ----------------------------

DECLARED = {i: [f.name for f in s.fields] for i, s in schemas.COLLECTIONS.items()}
NESTED = {"movies": ["genre", "actors", "writers", "directors"], "genres": [], "persons": []}


def _is_num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def brute_mapping(index, source):
    try:
        doc = json.loads(source)
    except ValueError:
        doc = None
    if not isinstance(doc, dict):
        return ["_source"], []
    undeclared = {k for k in doc if k not in DECLARED[index]}
    for parent in NESTED[index]:
        for e in doc.get(parent) or [] if isinstance(doc.get(parent), list) else []:
            if isinstance(e, dict):
                undeclared |= {f"{parent}.{k}" for k in e if k not in ("id", "name")}
    bad = []
    for f in ("films_count", "imdb_rating", "length"):
        if f not in DECLARED[index] or doc.get(f) is None:
            continue
        v = doc[f]
        if f == "imdb_rating":
            ok = _is_num(v) and math.isfinite(v) and abs(v) <= 3.4028234663852886e38
        else:
            ok = _is_num(v) and float(v).is_integer() and -2**31 <= v <= 2**31 - 1
        if not ok:
            bad.append(f)
    return sorted(undeclared), sorted(bad)


@pytest.mark.parametrize("sample", SAMPLES)
def test_enforce_mapping_brute_force(spark, sample):
    base = base_of(sample)
    want = {}
    for r in read_table(spark, base, "indexed_docs").collect():
        if r["_index"] in DECLARED:
            u, b = brute_mapping(r["_index"], r["_source"])
            if u or b:
                want[(r["_index"], r["_id"])] = (u, b)
    got = {(r["_index"], r["_id"]): (list(r["undeclared"]), list(r["out_of_range"]))
           for r in sync.enforce_mapping(spark, base).collect()}
    assert got == want


def brute_parse(doc):
    def s(v):
        return v if isinstance(v, str) else None

    def ref(v):
        return (s(v.get("id")), s(v.get("name"))) if isinstance(v, dict) else None

    out = {"id": s(doc.get("id")), "title": s(doc.get("title")),
           "description": s(doc.get("description"))}
    r = doc.get("imdb_rating")
    out["imdb_rating"] = float(r) if _is_num(r) else None
    n = doc.get("length")
    if _is_num(n) and math.isfinite(n):
        t = math.trunc(n)
        out["length"] = t if -2**31 <= t <= 2**31 - 1 else None
    else:
        out["length"] = None
    for f in ("director", "actors_names", "writers_names"):
        v = doc.get(f)
        out[f] = [s(x) for x in v] if isinstance(v, list) else None
    for f in ("genre", "actors", "writers", "directors"):
        v = doc.get(f)
        out[f] = [ref(x) for x in v] if isinstance(v, list) else None
    return out


@pytest.mark.parametrize("sample", SAMPLES)
def test_parse_stored_documents_brute_force(spark, sample):
    base = base_of(sample)
    want = {}
    for r in read_table(spark, base, "indexed_docs").where("_index = 'movies'").collect():
        try:
            doc = json.loads(r["_source"])
        except ValueError:
            continue
        if isinstance(doc, dict):
            want[r["_id"]] = brute_parse(doc)
    got = {}
    for r in sync.parse_stored_documents(spark, base).collect():
        d = r.asDict()
        for f in ("genre", "actors", "writers", "directors"):
            if d[f] is not None:
                d[f] = [None if x is None else (x["id"], x["name"]) for x in d[f]]
        got[d.pop("_id")] = d
    assert got == want


# --- text, with an independent tokenizer --------------------------------------------


def _valid_docs(spark, base):
    docs = documents.all_documents(spark, base)
    valid = {(r["_index"], r["id"]) for r in documents.validate_documents(spark, base).collect()
             if r["valid"]}
    return {i: [r for r in d.collect() if (i, r["id"]) in valid] for i, d in docs.items()}
