"""Read catalogue tables with their declared schemas.

Tables are read as Parquet with an explicit schema, so no inference pass runs
and Catalyst can prune columns and push filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from docmirror import schemas


def table_path(base: str, name: str) -> str:
    base = base.rstrip("/")
    return f"{base}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table ``<base>/<name>.parquet`` with its declared schema."""
    schema = schemas.SOURCE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))


@dataclass(frozen=True)
class Catalog:
    """The five relational tables of the film catalogue."""

    film_work: DataFrame
    person: DataFrame
    genre: DataFrame
    person_film_work: DataFrame
    genre_film_work: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, base: "str | Catalog") -> "Catalog":
        """The tables in folder ``base``; a catalogue already loaded is returned as it is."""
        if isinstance(base, cls):
            return base
        return cls(*(read_table(spark, base, name) for name in
                     ("film_work", "person", "genre", "person_film_work", "genre_film_work")))
