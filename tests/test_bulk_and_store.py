"""Bulk payloads, chunking, the bulk writer, and stored-document checks."""

import json
import random

import pytest
from pyspark.sql import functions as F

from docmirror.operators import bulk as B
from docmirror.operators import stored as S
from docmirror.operators.bulk_writer import Backoff, bulk_write, send_with_retry

ROWS_SCHEMA = "_index string, _id string, _source string"


def test_chunks_match_brute_force(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["movies", "genres", "persons"]), f"{rng.getrandbits(64):016x}", "{}")
            for _ in range(2345)]
    df = spark.createDataFrame(rows, ROWS_SCHEMA).repartition(7)
    got = {(r["_index"], r["_id"]): r["chunk"] for r in B.bulk_chunks(df, 100).collect()}
    want = {}
    for index in ("movies", "genres", "persons"):
        ids = sorted(i for x, i, _ in rows if x == index)
        for pos, i in enumerate(ids):
            want[(index, i)] = pos // 100
    assert got == want


def test_payload_keeps_action_with_document(spark):
    df = spark.createDataFrame([("movies", "a", '{"title": "x\\ny"}')], ROWS_SCHEMA)
    payload = B.bulk_payload(df).first()["payload"]
    action, doc = payload.split("\n")
    assert json.loads(action) == {"index": {"_index": "movies", "_id": "a"}}
    assert json.loads(doc) == {"title": "x\ny"}


def test_reply_items(spark):
    # Bulk replies made up for the test.
    bodies = [
        (1, '{"took": 3, "errors": true, "items": [{"index": {"_index": "movies", "_id": "a", '
            '"status": 429, "error": {"type": "es_rejected", "reason": "busy"}}}, '
            '{"index": {"_index": "movies", "_id": "b", "status": 200}}]}'),
        (2, '{"items": [{"index": {"error": {"type": "mapper", "reason": "bad"}}}]}'),
        (3, "{}"), (4, None), (5, "not json"),
    ]
    df = spark.createDataFrame([(b, "2024-01-01 00:00:00", t) for b, t in bodies],
                               "batch_id long, sent_at string, body string") \
        .withColumn("sent_at", F.col("sent_at").cast("timestamp"))
    errors = sorted((r["batch_id"], r["item_pos"], r["_id"], r["status"], r["error_type"])
                    for r in B.bulk_error_report(df).collect())
    assert errors == [(1, 0, "a", 429, "es_rejected"), (2, 0, None, None, "mapper")]
    daily = B.bulk_outcome_daily(df).first()
    assert (daily["calls"], daily["calls_without_reply"], daily["items_ok"], daily["items_failed"],
            daily["items_retryable"]) == (5, 1, 1, 2, 1)
    retry = [(r["_id"], r["attempts"]) for r in B.retry_failed_items(df).collect()]
    assert retry == [("a", 1)]


def test_retry_waits_grow_and_stop_at_budget():
    waits, now = [], [0.0]

    def sleep(s):
        waits.append(s)
        now[0] += s

    def send(body):
        raise ConnectionError("down")

    with pytest.raises(ConnectionError):
        send_with_retry(send, "x", Backoff(base=1, cap=60, budget=300), sleep=sleep,
                        clock=lambda: now[0], rng=random.Random(1))
    assert sum(waits) <= 300 and len(waits) >= 5
    assert all(0.5 * min(60, 2 ** i) <= w <= min(60, 2 ** i) for i, w in enumerate(waits))


def test_retry_succeeds_after_timeouts():
    calls = []

    def send(body):
        calls.append(body)
        if len(calls) < 3:
            raise TimeoutError()
        return "ok"

    assert send_with_retry(send, "b", Backoff(base=0.001), sleep=lambda s: None) == ("ok", 3)


class FlakyTransport:
    """Fails every second call with a connection error."""

    def __init__(self):
        self.n = 0

    def __call__(self, body):
        self.n += 1
        if self.n % 2 == 1:
            raise ConnectionError("flaky")
        lines = body.strip().split("\n")
        return json.dumps({"items": [{"index": {"status": 201}} for _ in lines[0::2]]})


def test_bulk_write_chunks_and_retries(spark):
    rows = [("movies", f"id{i:04d}", json.dumps({"n": i})) for i in range(250)]
    payload = B.bulk_payload(spark.createDataFrame(rows, ROWS_SCHEMA).repartition(2))
    out = bulk_write(payload, FlakyTransport, max_docs=100,
                     backoff=Backoff(base=0.001, cap=0.002)).collect()
    assert sum(r["docs"] for r in out) == 250
    assert all(r["docs"] <= 100 and r["attempts"] == 2 for r in out)


def test_upsert_semantics(spark):
    stored = spark.createDataFrame(
        [("movies", "A0000000-0000-4000-8000-000000000001", '{"x": 1, "old": 1}', 3),
         ("movies", "00000000-0000-4000-8000-000000000002", '{"x": 2}', 5)],
        "_index string, _id string, _source string, _version long")
    new = spark.createDataFrame(
        [("movies", "a0000000-0000-4000-8000-000000000001", '{"x": 9}'),
         ("movies", "00000000-0000-4000-8000-000000000003", '{"x": 3}')], ROWS_SCHEMA)
    got = {r["_id"]: (r["_source"], r["_version"], r["origin"]) for r in S.upsert(stored, new).collect()}
    assert got == {"a0000000-0000-4000-8000-000000000001": ('{"x": 9}', 4, "replaced"),
                   "00000000-0000-4000-8000-000000000002": ('{"x": 2}', 5, "kept"),
                   "00000000-0000-4000-8000-000000000003": ('{"x": 3}', 1, "created")}


def test_enforce_mapping(spark):
    # Stored documents made up for the test.
    docs = spark.createDataFrame([
        ("m1", "movies", '{"id": "m1", "length": 3000000000, "poster": "p", '
                         '"actors": [{"id": "x", "name": "y", "role": "lead"}]}'),
        ("m2", "movies", '{"id": "m2", "length": 90, "imdb_rating": 7.5, "title": null}'),
        ("m3", "movies", "[1, 2]"),
        ("g1", "genres", '{"id": "g1", "films_count": 2.5}'),
    ], "_id string, _index string, _source string")
    got = {r["_id"]: (list(r["undeclared"]), list(r["out_of_range"]))
           for r in S.enforce_mapping(docs).collect()}
    assert got == {"m1": (["actors.role", "poster"], ["length"]), "m3": (["_source"], []),
                   "g1": ([], ["films_count"])}


def test_parse_stored_documents(spark):
    docs = spark.createDataFrame([
        ("m1", "movies", '{"id": "m1", "length": 90.9, "imdb_rating": "7", "genre": '
                         '[{"id": "g", "name": "n", "x": 1}, 5], "director": "solo", "poster": 1}'),
        ("m2", "movies", '{"id": "m2", "length": 3000000000, "actors_names": ["a", null, 3]}'),
    ], "_id string, _index string, _source string")
    got = {r["_id"]: r for r in S.parse_stored_documents(docs).collect()}
    m1, m2 = got["m1"], got["m2"]
    assert m1["length"] == 90 and m1["imdb_rating"] is None and m1["director"] is None
    assert [None if g is None else (g["id"], g["name"]) for g in m1["genre"]] == [("g", "n"), None]
    assert m2["length"] is None and m2["actors_names"] == ["a", None, None]


def test_index_diff(spark):
    fresh = spark.createDataFrame([
        ("persons", "00000000-0000-4000-9000-000000000001", '{"id": "00000000-0000-4000-9000-000000000001", "name": "A"}'),
        ("persons", "00000000-0000-4000-9000-000000000002", '{"id": "00000000-0000-4000-9000-000000000002", "name": "B"}'),
        ("movies", "00000000-0000-4000-8000-000000000001", '{"id": "00000000-0000-4000-8000-000000000001", "imdb_rating": 7.0, "director": ["x", "y"]}'),
    ], ROWS_SCHEMA)
    stored = spark.createDataFrame([
        ("persons", "00000000-0000-4000-9000-000000000001", '{"id": "00000000-0000-4000-9000-000000000001", "name": "A2"}'),
        ("persons", "00000000-0000-4000-9000-000000000003", '{"id": "00000000-0000-4000-9000-000000000003", "name": "C"}'),
        ("movies", "00000000-0000-4000-8000-000000000001", '{"id": "00000000-0000-4000-8000-000000000001", "imdb_rating": 7, "director": ["y", "x"], "poster": "p"}'),
    ], ROWS_SCHEMA)
    got = {(r["_index"], r["_id"][-1]): (r["status"], list(r["fields"]))
           for r in S.index_diff(fresh, stored).collect()}
    assert got == {("persons", "1"): ("stale", ["name"]), ("persons", "2"): ("missing", []),
                   ("persons", "3"): ("orphan", []), ("movies", "1"): ("stale", ["poster"])}


def test_payload_folders_keep_pairs(spark, tmp_path):
    import os
    rows = [("movies", "a", '{"n": 1}'), ("genres", "b", '{"n": "x\\ny"}'), ("movies", "c", "{}")]
    B.write_payload(B.bulk_payload(spark.createDataFrame(rows, ROWS_SCHEMA)), str(tmp_path / "out"))
    folders = sorted(d for d in os.listdir(tmp_path / "out") if d.startswith("_index="))
    assert folders == ["_index=genres", "_index=movies"]
    lines = spark.read.text(str(tmp_path / "out" / "_index=movies")).collect()
    text = [r["value"] for r in lines]
    assert len(text) == 4
    pairs = list(zip(text[0::2], text[1::2]))
    assert sorted(json.loads(a)["index"]["_id"] for a, _ in pairs) == ["a", "c"]


def test_http_error_status_is_not_retried(monkeypatch):
    import urllib.error

    from docmirror.operators import bulk_writer as W
    calls = []

    def refuse(request, timeout):
        calls.append(request.full_url)
        raise urllib.error.HTTPError(request.full_url, 413, "Payload Too Large", None, None)

    monkeypatch.setattr(W.urllib.request, "urlopen", refuse)
    with pytest.raises(urllib.error.HTTPError):
        W.send_with_retry(W.HttpTransport("http://store.invalid"), "{}\n", W.Backoff(), sleep=calls.append)
    assert calls == ["http://store.invalid/_bulk"]


def test_bulk_write_without_endpoint_reports_written_chunks(spark, sf001):
    from docmirror.plans import sync
    chunks = sync.bulk_write(spark, sf001).collect()
    assert {c["state"] for c in chunks} == {"written"} and max(c["docs"] for c in chunks) <= 100
    sent = [json.loads(line)["index"] for c in chunks for line in c["payload"].split("\n")[0:-1:2]]
    assert len(sent) == sum(c["docs"] for c in chunks)
    want = {(r["_index"], r["_id"]) for r in sync.bulk_export(spark, sf001).select("_index", "_id").collect()}
    assert {(a["_index"], a["_id"]) for a in sent} == want and len(sent) == len(want)
