"""Document JSON text, written by Spark's JSON writer (JVM side)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def document_json(df: DataFrame, explicit_nulls: bool = True) -> Column:
    """All columns of ``df`` as one JSON object; nulls written as ``null``."""
    options = {"ignoreNullFields": "false"} if explicit_nulls else {}
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]), options)


def index_action(index_col, id_col, action: str = "index") -> Column:
    """The bulk action line ``{"<action>": {"_index": ..., "_id": ...}}``."""
    return F.to_json(F.struct(F.struct(F.col(index_col).alias("_index") if isinstance(index_col, str) else index_col.alias("_index"),
                                       F.col(id_col).alias("_id") if isinstance(id_col, str) else id_col.alias("_id")).alias(action)))


def strict_object(text: Column) -> Column:
    """``text`` as a VARIANT if it is exactly one JSON object, else null; of repeated keys the last counts.

    Spark's parsers stop after the first value.  Inside an array that ends with the
    text's own hash, anything after the object breaks the array or moves the hash.
    """
    mark = F.xxhash64(text)
    whole = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    value = F.when(F.try_variant_get(whole, "$[1]", "bigint") == mark, F.try_variant_get(whole, "$[0]", "variant"))
    return F.when(F.schema_of_variant(value).startswith("OBJECT"), value)
