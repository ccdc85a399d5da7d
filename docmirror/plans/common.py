"""Shared loading for the jobs."""

from __future__ import annotations


from pyspark.sql import SparkSession

from docmirror.session import prepare_session
from docmirror.sources.tables import Catalog, read_table
from docmirror.operators import changes as C
from docmirror.operators import documents as D


def load(spark: SparkSession, base: str) -> Catalog:
    prepare_session(spark)
    return Catalog.load(spark, base)


def entity_tables(cat: Catalog) -> dict:
    return {"film_work": cat.film_work, "person": cat.person, "genre": cat.genre}


def cursors(spark: SparkSession, base: str) -> dict:
    """Saved cursors of the catalogue at ``base`` (from its ``sync_state`` log)."""
    return C.read_cursors(read_table(spark, base, "sync_state"))


_HOT: dict = {}


def hot_people(spark: SparkSession, base: str | Catalog, cat: Catalog) -> list:
    """Person keys whose link rows need the split join; computed once per table location."""
    if not isinstance(base, str):
        return D.person_hot_keys(cat.person_film_work)
    key = (id(spark), base)
    if key not in _HOT:
        _HOT[key] = D.person_hot_keys(cat.person_film_work)
    return _HOT[key]
