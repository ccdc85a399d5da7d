"""Property tests: id spellings, cursor text, and independence from partitioning."""

import datetime as dt
import uuid

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from docmirror.functions.cursor import cursor_text, format_cursor, parse_cursor
from docmirror.functions.ids import canonical_uuid, uuid_key
from docmirror.operators import documents as D
from docmirror.sources.tables import Catalog

SPELLINGS = [
    lambda u: str(u), lambda u: str(u).upper(), lambda u: u.hex, lambda u: u.hex.upper(),
    lambda u: "{" + str(u) + "}", lambda u: "{" + u.hex + "}", lambda u: "urn:uuid:" + str(u),
    lambda u: "URN:UUID:" + str(u).upper(), lambda u: "  " + str(u) + "\t",
]
BROKEN = [lambda u: str(u)[:-1], lambda u: "{" + str(u), lambda u: str(u).replace("-", "", 1),
          lambda u: "urn:uuid:" + u.hex, lambda u: str(u) + "x", lambda u: ""]


@settings(max_examples=20, deadline=None)
@given(st.uuids(), st.integers(0, len(SPELLINGS) - 1), st.integers(0, len(BROKEN) - 1))
def test_uuid_spellings(spark, u, good, bad):
    df = spark.createDataFrame([(SPELLINGS[good](u),), (BROKEN[bad](u),)], "raw string")
    rows = df.select(canonical_uuid("raw").alias("c"), uuid_key("raw").alias("k")).collect()
    assert rows[0]["c"] == str(u) and rows[0]["k"] == str(u)
    assert rows[1]["c"] is None and rows[1]["k"] == BROKEN[bad](u)


@settings(max_examples=20, deadline=None)
@given(st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2030, 1, 1)))
def test_cursor_text_round_trip(spark, when):
    text = cursor_text(when)
    row = (spark.createDataFrame([(text,)], "v string")
           .select(parse_cursor("v").alias("t")).select("t", format_cursor("t").alias("back"))
           .first())
    assert row["t"] == when and row["back"] == text


def test_documents_do_not_depend_on_partitioning(spark, sf001):
    cat = Catalog.load(spark, sf001)

    def build(parts):
        tables = [t.repartition(parts) for t in (cat.film_work, cat.person, cat.genre,
                                                  cat.person_film_work, cat.genre_film_work)]
        return {r["id"]: r["j"] for r in D.movie_documents(*tables)
                .select("id", F.to_json(F.struct("*")).alias("j")).collect()}

    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = build(1)
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = build(13)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert a == b
