"""Check documents against their collection's model; split valid from rejected.

The rules derive from the declared document schema: no field may be null, no
nested object may have a null field, no name array may hold a null, and
every id (nested ones too) must be UUID text.  The builders write every id
that is a UUID in canonical form, so the id check is one anchored regex.  Each document gets a sorted
``faults`` array of the top-level fields that break a rule; all checks are
column expressions, evaluated in one projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docmirror import schemas
from docmirror.functions.ids import is_uuid_text


class InvalidDocumentError(ValueError):
    """Raised when a job runs with ``on_invalid='fail'`` and a document is rejected."""


def _field_fault(field: T.StructField) -> Column:
    c = F.col(field.name)
    dtype = field.dataType
    if isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.StructType):
        def broken(x: Column) -> Column:
            out = x.isNull()
            for name in dtype.elementType.names:
                out |= ~F.coalesce(is_uuid_text(x[name]), F.lit(False)) if name == "id" else x[name].isNull()
            return out
        bad = F.exists(c, broken)
        return c.isNull() | bad
    if isinstance(dtype, T.ArrayType):
        return c.isNull() | F.exists(c, lambda x: x.isNull())
    if field.name == "id":
        return ~F.coalesce(is_uuid_text(c), F.lit(False))
    return c.isNull()


def faults(schema: T.StructType) -> Column:
    """Sorted names of the fields of ``schema`` that break a rule."""
    checks = [F.when(_field_fault(f), F.lit(f.name)) for f in schema.fields]
    return F.sort_array(F.filter(F.array(*checks), lambda x: x.isNotNull()))


def with_faults(docs: DataFrame, schema: T.StructType) -> DataFrame:
    return docs.withColumn("faults", faults(schema))


def validate_documents(collections: dict[str, DataFrame]) -> DataFrame:
    """``(_index, id, valid, faults)`` for every document of every collection."""
    out = None
    for index, docs in collections.items():
        schema = schemas.COLLECTIONS[index]
        part = (with_faults(docs, schema)
                .select(F.lit(index).alias("_index"), "id",
                        (F.size("faults") == 0).alias("valid"), "faults"))
        out = part if out is None else out.unionByName(part)
    return out


def split_valid(docs: DataFrame, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """(valid documents, rejected documents with a ``faults`` column)."""
    checked = with_faults(docs, schema)
    valid = checked.where(F.size("faults") == 0).drop("faults")
    rejected = checked.where(F.size("faults") > 0)
    return valid, rejected


def reject_summary(validated: DataFrame) -> DataFrame:
    """Rejected documents per collection and faulty field."""
    return (validated.where(~F.col("valid"))
            .select("_index", F.explode("faults").alias("fault"))
            .groupBy("_index", "fault").agg(F.count(F.lit(1)).alias("documents")))
