"""Deliver checked documents: valid ones into their collections, the others to the rejects table.

Every pass -- full, incremental, streamed or of a further collection -- ends
here.  Both sides are replaced by key, so a pass that runs twice changes nothing,
and only the parts of a table that hold one of the keys are written.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docmirror import schemas
from docmirror.functions.json import document_json
from docmirror.operators import stored as S
from docmirror.operators import validate as V
from docmirror.sources import store

#: Documents whose latest build was rejected, with their faulty fields.
REJECTS = T.StructType([
    T.StructField("_index", T.StringType()), T.StructField("id", T.StringType()),
    T.StructField("faults", T.ArrayType(T.StringType())), T.StructField("document", T.StringType())])


def checked_rows(docs: dict[str, DataFrame], models: dict[str, T.StructType] | None = None,
                 beside: tuple[str, ...] = ()) -> DataFrame:
    """``(_index, _id, _source, faults)`` of the documents of several collections; columns ``beside`` them are kept apart."""
    out = None
    for index, d in docs.items():
        checked = V.with_faults(d, (models or schemas.COLLECTIONS)[index])
        part = checked.select(F.lit(index).alias("_index"), F.col("id").alias("_id"),
                              document_json(d.drop(*beside)).alias("_source"), "faults", *beside)
        out = part if out is None else out.unionByName(part)
    return out


def stop_on_invalid(staged: DataFrame) -> None:
    """Raise :class:`InvalidDocumentError` if any document is invalid."""
    first = staged.where(F.size("faults") > 0).select("_index", "_id", "faults").first()
    if first:
        raise V.InvalidDocumentError(f"invalid document {first['_index']}/{first['_id']}:"
                                     f" faults {list(first['faults'])}")


def read_rejects(spark: SparkSession, sink: str) -> DataFrame:
    """The documents of ``sink`` whose latest build was rejected."""
    return store.read_table(spark, f"{sink.rstrip('/')}/_rejects", REJECTS)


def merge_rejects(change: store.Change, staged: DataFrame, rejected: int) -> None:
    """Bring the rejects table up to date: the ``rejected`` new ones come in, documents now valid leave."""
    invalid = F.size("faults") > 0
    built = staged.select("_index", F.col("_id").alias("id"), "faults", F.when(invalid, F.col("_source")).alias("document"))
    new = built.where(invalid)
    if "_rejects" in change.tables:
        known = change.read("_rejects").select("_index", "id")
        new = new.unionByName(built.where(~invalid).join(known, ["_index", "id"], "left_semi"))
    change.merge("_rejects", REJECTS, ["_index", "id"], new, rejected, lambda old, new:
                 S.replace_rows(old, new, ["_index", "id"]).where(invalid))


def write_rejects(spark: SparkSession, staged: DataFrame, sink: str) -> None:
    """Bring only the rejects table of ``sink`` up to date with ``staged`` documents."""
    change = store.Change(spark, sink)
    merge_rejects(change, staged, staged.where(F.size("faults") > 0).count())
    change.publish()


def merge_documents(change: store.Change, index: str, model: T.StructType, valid: DataFrame, rows: int) -> None:
    """Merge valid ``(_index, _id, _source)`` rows into the collection ``index``, created with ``model`` if absent."""
    change.merge(index, store.collection_schema(model), ["_id"], valid, rows,
                 S.upsert, lambda rows: store.with_declared_fields(rows, model))


def deliver(spark: SparkSession, staged: DataFrame, sink: str, on_invalid: str = "reject",
            models: dict[str, T.StructType] | None = None,
            rows_per_part: int = store.ROWS_PER_PART) -> DataFrame:
    """Write ``staged`` documents (see :func:`checked_rows`) to ``sink``; returns the valid ones.

    ``staged`` is read several times and should be a written table.  With
    ``on_invalid='fail'`` an invalid document stops the pass before it writes.
    Readers of ``sink`` see the whole pass at once.  A collection without valid
    documents is left as it is.
    """
    if on_invalid == "fail":
        stop_on_invalid(staged)
    models = models or schemas.COLLECTIONS
    # One row per collection, whose number is fixed by the caller's schemas.
    counts = {r["_index"]: r for r in staged.groupBy("_index").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.size("faults") == 0).alias("valid")).collect()}
    valid = staged.where(F.size("faults") == 0).select("_index", "_id", "_source")
    change = store.Change(spark, sink, rows_per_part)
    merges = [(merge_rejects, change, staged, sum(r["rows"] - r["valid"] for r in counts.values()))] if counts else []
    merges += [(merge_documents, change, index, models[index], valid.where(F.col("_index") == index), r["valid"])
               for index, r in counts.items() if r["valid"]]
    # The tables do not depend on each other, so small ones need not wait for large ones.
    with ThreadPoolExecutor(len(merges) or 1) as pool:
        for done in [pool.submit(*merge) for merge in merges]:
            done.result()
    change.publish()
    return valid
