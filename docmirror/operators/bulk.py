"""Bulk payloads for a search store, and analysis of its bulk replies.

A bulk row is ``(_index, _id, _source)``.  The payload pairs each document with
its action line in one value, so no partitioning or file split can separate
an action from its document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docmirror.functions.json import document_json, index_action, strict_object
from docmirror.operators.ranking import global_position

#: Most documents per bulk call, per collection.
CHUNK_SIZE = 100


def bulk_rows(index: str, docs: DataFrame, *beside: str) -> DataFrame:
    """``(_index, _id, _source)`` for the documents of one collection; columns ``beside`` them are kept apart."""
    return docs.select(F.lit(index).alias("_index"), F.col("id").alias("_id"),
                       document_json(docs.drop(*beside)).alias("_source"), *beside)


def union_collections(rows: list[DataFrame]) -> DataFrame:
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def bulk_payload(rows: DataFrame, *beside: str) -> DataFrame:
    """Action line and document joined by one newline, per document, with the columns ``beside`` them."""
    return rows.select("_index", "_id",
                       F.concat_ws("\n", index_action("_index", "_id"), "_source").alias("payload"), *beside)


def delete_payload(rows: DataFrame) -> DataFrame:
    """The delete action line per ``(_index, _id)``."""
    return rows.select("_index", "_id", index_action("_index", "_id", "delete").alias("payload"))


def write_payload(payload: DataFrame, path: str) -> None:
    """Write payload rows as newline-delimited text, one folder per ``_index``.

    Each task writes its own files into the folders of the collections it
    holds; a collection is never gathered into one task.
    """
    (payload.select("_index", "payload")
     .write.mode("overwrite").partitionBy("_index").text(path))


def bulk_chunks(rows: DataFrame, size: int = CHUNK_SIZE) -> DataFrame:
    """Chunk number of each document: position by ``_id`` within its collection, over ``size``.

    Positions come from :func:`global_position`, so no collection is ranked in
    a single task.
    """
    ranked = global_position(rows.select("_index", "_id"), ["_id"], "_index")
    return ranked.select("_index", "_id",
                         F.floor(F.col("position") / size).cast("int").alias("chunk"))


# --- bulk replies ------------------------------------------------------------

_ITEM = T.StructType([
    T.StructField("_index", T.StringType()), T.StructField("_id", T.StringType()),
    T.StructField("status", T.LongType()),
    T.StructField("error", T.StringType()),
])

_ERROR = T.StructType([T.StructField("type", T.StringType()),
                       T.StructField("reason", T.StringType())])

_REPLY = T.StructType([T.StructField("items", T.ArrayType(T.MapType(T.StringType(), _ITEM)))])


def reply_items(responses: DataFrame) -> DataFrame:
    """One row per element of each reply's ``items`` array.

    Columns: batch_id, sent_at, item_pos, action, _index, _id, status, error
    (the error object as JSON text or null), error_type, error_reason.  Null or
    unparsable bodies and replies without an items array give nothing.
    """
    whole = F.when(strict_object(F.col("body")).isNotNull(), F.col("body"))
    parsed = responses.select("batch_id", "sent_at",
                              F.from_json(whole, _REPLY, {"mode": "PERMISSIVE"}).alias("r"))
    items = parsed.select("batch_id", "sent_at",
                          F.posexplode(F.col("r.items")).alias("item_pos", "item"))
    entries = items.select("batch_id", "sent_at", "item_pos",
                           F.explode_outer(F.map_entries("item")).alias("e"))
    err = F.col("e.value.error")
    err_obj = F.from_json(err, _ERROR)
    has_error = strict_object(err).isNotNull()
    return entries.select(
        "batch_id", "sent_at", F.col("item_pos").cast("int").alias("item_pos"),
        F.col("e.key").alias("action"),
        F.col("e.value._index").alias("_index"), F.col("e.value._id").alias("_id"),
        F.col("e.value.status").cast("int").alias("status"),
        F.when(has_error, err).alias("error"),
        F.when(has_error, err_obj["type"]).alias("error_type"),
        F.when(has_error, err_obj["reason"]).alias("error_reason"))


def bulk_error_report(responses: DataFrame) -> DataFrame:
    return (reply_items(responses).where(F.col("error").isNotNull())
            .select("batch_id", "item_pos", "action", "_index", "_id", "status",
                    "error_type", "error_reason"))


def utc_date(ts) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / 86_400_000_000).cast("int"))


def bulk_outcome_daily(responses: DataFrame) -> DataFrame:
    """Calls, calls without reply, and written, refused and retryable items per UTC day."""
    calls = (responses.groupBy(utc_date("sent_at").alias("day"))
             .agg(F.count(F.lit(1)).alias("calls"),
                  F.count(F.when(F.col("body").isNull(), 1)).alias("calls_without_reply")))
    failed = F.col("error").isNotNull()
    items = (reply_items(responses).groupBy(utc_date("sent_at").alias("day"))
             .agg(F.count(F.when(~failed, 1)).alias("items_ok"),
                  F.count(F.when(failed, 1)).alias("items_failed"),
                  F.count(F.when(failed & (F.col("status") == 429), 1)).alias("items_retryable")))
    return (calls.join(items, "day", "left")
            .select("day", "calls", "calls_without_reply",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("items_ok", "items_failed", "items_retryable")]))


def retry_failed_items(responses: DataFrame) -> DataFrame:
    """Documents whose latest bulk outcome was a 429 refusal, with attempt counts.

    ``max_by`` over a struct ordering keeps this one aggregation per document,
    with a partial step before the shuffle.
    """
    items = reply_items(responses).where(F.col("_index").isNotNull() & F.col("_id").isNotNull())
    order = F.struct("sent_at", "batch_id", "item_pos")
    latest = (items.groupBy("_index", "_id")
              .agg(F.count(F.lit(1)).alias("attempts"),
                   F.max_by(F.struct("status", "sent_at"), order).alias("last")))
    return (latest.where(F.col("last.status") == 429)
            .select("_index", "_id", "attempts", F.col("last.sent_at").alias("last_sent_at")))
