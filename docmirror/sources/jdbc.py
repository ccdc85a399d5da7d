"""Read a relational catalogue over JDBC, split into parallel id ranges.

The changed-row filter (``modified > lo AND modified <= hi``) is expressed on
the DataFrame and Spark pushes it into the database query.  Splitting on the
leading hex digit of the UUID key gives sixteen (or more) independent ranges, so
the scan runs as parallel tasks instead of one connection fetching everything.

:func:`read_catalog` gives the five tables to the sync passes, which read a
database exactly as they read a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docmirror import schemas
from docmirror.operators.coerce import coerce_types
from docmirror.sources.tables import Catalog

#: Column whose ranges split the scan of each catalogue table.
SPLIT_KEYS = {"film_work": "id", "person": "id", "genre": "id",
              "person_film_work": "film_work_id", "genre_film_work": "film_work_id"}


def id_range_predicates(key: str = "id", splits: int = 16) -> list[str]:
    """Predicates that cover every key in ``splits`` disjoint ranges.

    ``splits`` must be 16 or 256: the ranges follow the first one or two hex
    digits.  The bounds are whole UUIDs, so they compare with ``uuid`` columns as
    well as with text.  Null keys and other text fall into the ranges at the ends.
    """
    if splits not in (16, 256):
        raise ValueError("splits must be 16 or 256")
    width = 1 if splits == 16 else 2
    bounds = [format(i, "x").zfill(width).ljust(8, "0") + "-0000-0000-0000-000000000000" for i in range(1, splits)]
    inner = [f"{key} >= '{lo}' AND {key} < '{hi}'" for lo, hi in zip(bounds, bounds[1:])]
    return [f"{key} < '{bounds[0]}' OR {key} IS NULL", *inner, f"{key} >= '{bounds[-1]}'"]


def read_jdbc_table(spark: SparkSession, url: str, table: str, name: str | None = None,
                    properties: dict | None = None, key: str = "id", splits: int = 16,
                    fetch_size: int = 10_000) -> DataFrame:
    """Read ``table`` over JDBC as parallel id ranges, cast to its declared schema."""
    props = {"fetchsize": str(fetch_size)}
    props.update(properties or {})
    df = spark.read.jdbc(url, table, predicates=id_range_predicates(key, splits),
                         properties=props)
    schema = schemas.SOURCE_SCHEMAS.get(name or table.split(".")[-1])
    if schema is None:
        return df
    return coerce_types(df, schema)


def read_catalog(spark: SparkSession, url: str, namespace: str | None = None, properties: dict | None = None,
                 splits: int = 16) -> Catalog:
    """The five catalogue tables of a database, in ``namespace`` (its schema) when given.

    Each pass reads rows as they are when its tasks run.  A row changed meanwhile
    has a ``modified`` past the pass's bound and comes again in the next one.
    """
    prefix = f"{namespace}." if namespace else ""
    return Catalog(**{name: read_jdbc_table(spark, url, prefix + name, name, properties, key, splits)
                      for name, key in SPLIT_KEYS.items()})
