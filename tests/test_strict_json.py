"""Stored documents and bulk replies count only when they are exactly one JSON object."""

import datetime as dt

from docmirror.operators import bulk, stored


def test_stored_documents(spark):
    # Made up for the test: broken and unusual stored texts.
    texts = {"plain": '{"id":"x"}', "tail": '{"id":"x"} junk', "quotes": "{'id':'x'}",
             "twice": '{"id":"x","id":"y"}', "single": '{"id":"x","actors":{"id":"a","name":"b","role":"c"}}'}
    docs = spark.createDataFrame([(k, "movies", v) for k, v in texts.items()], "_id string, _index string, _source string")
    assert {r["_id"]: r["id"] for r in stored.parse_stored_documents(docs).collect()} == {
        "plain": "x", "twice": "y", "single": "x"}
    assert {r["_id"]: r["undeclared"] for r in stored.enforce_mapping(docs).collect()} == {
        "tail": ["_source"], "quotes": ["_source"], "single": ["actors.role"]}


def test_bulk_replies(spark):
    # Made up for the test: one good reply, and three that hold no error object.
    good = '{"items":[{"index":{"_id":"a","status":429,"error":{"type":"t","reason":"r"}}}]}'
    bodies = [good, good + " junk", good.replace('"', "'"), '{"items":[{"index":{"_id":"b","error":"text"}}]}']
    replies = spark.createDataFrame([(i, dt.datetime(2021, 1, 1), b) for i, b in enumerate(bodies)],
                                    "batch_id long, sent_at timestamp, body string")
    assert [(r["batch_id"], r["error_type"]) for r in bulk.bulk_error_report(replies).collect()] == [(0, "t")]
