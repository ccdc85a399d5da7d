"""Type coercion to the declared schema and the seen-set filter."""

import datetime as dt

from docmirror import schemas
from docmirror.operators.changes import drop_seen
from docmirror.operators.coerce import coerce_types


def test_coerce_types(spark):
    df = spark.createDataFrame([("a", "t", None, "7.5", 90.9, "2021-01-01 00:00:00"),
                                ("b", "t", "d", "x", 120.0, "nope")],
                               "ID string, title string, description string, rating string, "
                               "length double, modified string")
    got = {r["id"]: r for r in coerce_types(df, schemas.FILM_WORK).collect()}
    assert got["a"]["rating"] == 7.5 and got["a"]["length"] == 90
    assert got["a"]["modified"] == dt.datetime(2021, 1, 1)
    assert got["b"]["rating"] is None and got["b"]["modified"] is None and got["b"]["length"] == 120


def test_drop_seen(spark):
    t1, t2 = dt.datetime(2021, 1, 1), dt.datetime(2021, 1, 2)
    seen = spark.createDataFrame([("a", t1), ("n", None)], "id string, modified timestamp")
    batch = spark.createDataFrame([("a", t1), ("a", t2), ("n", None), ("b", t1), ("b", t1)],
                                  "id string, modified timestamp")
    new, grown = drop_seen(batch, seen)
    assert sorted((r["id"], r["modified"]) for r in new.collect()) == [("a", t2), ("b", t1)]
    assert grown.count() == 4
