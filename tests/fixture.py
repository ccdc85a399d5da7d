"""A small hand-built catalogue with the awkward cases: null fields, namesakes,
duplicate and dangling links, an unused genre, a film without modified."""

from __future__ import annotations

import datetime as dt
import os

from docmirror import schemas


def F(n):
    return f"00000000-0000-4000-8000-{n:012d}"


def P(n):
    return f"00000000-0000-4000-9000-{n:012d}"


def G(n):
    return f"00000000-0000-4000-a000-{n:012d}"


def d(s):
    return dt.datetime.fromisoformat(s)


FILM_WORK = [
    (F(1), "Star Road", "John's running wars", 8.1, 121, d("2021-01-01")),
    (F(2), "Фильмы", "Он и книга", None, None, d("2021-01-02")),
    (F(3), "Empty", "", 0.0, 0, d("2021-01-02")),
    (F(4), "No Text", None, 5.0, 90, d("2021-01-02")),
    (F(5), "Broken Link", "x", 6.5, 100, d("2021-01-03")),
    (F(6), "Undated", "x", 7.0, 80, None),
]
PERSON = [
    (P(1), "Ann Lee", d("2021-01-01")), (P(2), "Ann Lee", d("2021-01-01")),
    (P(3), "Bo Kim", d("2021-02-01")), (P(4), "Cy Fox", d("2021-01-01")),
    (P(5), "Di Orr", d("2021-02-01")),
]
GENRE = [
    (G(1), "Drama", "Serious", d("2021-01-01")), (G(2), "Sci-Fi", "Space", d("2021-02-01")),
    (G(3), "Noir", None, d("2021-01-01")), (G(4), "Unused", "No links", d("2021-01-01")),
]
PERSON_FILM_WORK = [
    (F(1), P(1), "actor"), (F(1), P(1), "actor"), (F(1), P(2), "actor"),
    (F(1), P(3), "director"), (F(1), P(3), "writer"), (F(2), P(4), "producer"),
    (F(5), P(9), "actor"), (F(6), P(3), "actor"),
]
GENRE_FILM_WORK = [
    (F(1), G(1)), (F(1), G(1)), (F(1), G(2)), (F(2), G(2)), (F(2), G(9)), (F(4), G(3)),
]
#: A state log with every cursor at 2021-01-15.
SYNC_STATE = [
    ("film_work_last_modified", "2021-01-15 00:00:00+00:00", d("2021-01-15 00:05:00")),
    ("person_last_modified", "2021-01-15 00:00:00+00:00", d("2021-01-15 00:05:00")),
    ("genre_last_modified", "2021-01-15 00:00:00+00:00", d("2021-01-15 00:05:00")),
]

TABLES = {
    "film_work": FILM_WORK, "person": PERSON, "genre": GENRE,
    "person_film_work": PERSON_FILM_WORK, "genre_film_work": GENRE_FILM_WORK,
    "sync_state": SYNC_STATE,
}


def write(spark, folder: str, tables: dict | None = None) -> str:
    """Write the fixture tables as ``<folder>/<table>.parquet``; returns ``folder``."""
    for name, rows in (tables or TABLES).items():
        (spark.createDataFrame(rows, schemas.SOURCE_SCHEMAS[name]).coalesce(1)
         .write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet")))
    return folder
