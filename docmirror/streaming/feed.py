"""Change-feed streams: de-duplication, latest change per row, and the live sync.

The feed is read with ``readStream`` and a declared schema.  Each query keeps
its progress (and any operator state) in a checkpoint folder, so a stopped
query restarts where it left off:

* :func:`start_dedupe` keeps the seen record numbers in checkpointed state
  (a streaming aggregate) and appends each record number once, in the
  micro-batch that first sees it;
* :func:`start_latest` keeps, per entity row, a streaming aggregate in the
  state store and upserts the updated rows of each micro-batch into a keyed
  table, writing only the parts they fall into;
* :func:`start_sync` rebuilds, in ``foreachBatch``, the documents each
  micro-batch's records touch and upserts them by id into the collections.
  Replacing by key makes a replayed batch harmless.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docmirror import schemas
from docmirror.functions.ids import uuid_key
from docmirror.operators import documents as D
from docmirror.operators import stored as S
from docmirror.operators.changes import films_linked_to
from docmirror.operators.delivery import checked_rows, deliver
from docmirror.plans.sync import affected_catalog, target_documents
from docmirror.session import COMPRESSION, literal_frame
from docmirror.sources import store
from docmirror.sources.tables import Catalog


def read_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The change feed at ``path`` (a Parquet file or folder) as a stream."""
    reader = spark.readStream.schema(schemas.CHANGE_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_as_stream_path(spark, path))


def _as_stream_path(spark: SparkSession, path: str) -> str:
    """A file stream watches a folder; a single file is watched through a glob of its name."""
    if store.is_file(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        return f"{parent}/{name[:-1]}[{name[-1]}]"
    return path


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "5 minutes")


def _start(spark: SparkSession, writer, state_partitions: int | None):
    """Start a query; a new checkpoint fixes ``state_partitions`` state partitions.

    The query takes a copy of the session settings when it starts, so the
    setting is restored right after.
    """
    if not state_partitions:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, old)


# --- de-duplication by record number -------------------------------------------------

DEDUPE_OUT = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("source_table", T.StringType()),
    T.StructField("row_id", T.StringType()), T.StructField("modified", T.TimestampType()),
    T.StructField("received_at", T.TimestampType())])


def dedupe_stream(feed: DataFrame) -> DataFrame:
    """Per record number: its earliest delivery and the micro-batches that saw it.

    A streaming aggregate keeps one state row per record number.  ``min`` over
    (received_at, source_table, row_id, modified) picks the earliest delivery
    (nulls first); ``current_timestamp()`` is the micro-batch's timestamp,
    recorded with the offsets, so ``first_batch == last_batch`` holds exactly
    in the batch where a record number is first seen.
    """
    order = F.struct("received_at", "source_table", "row_id", "modified")
    return (feed.withColumn("batch_ts", F.current_timestamp())
            .groupBy("seq")
            .agg(F.min(order).alias("first"), F.min("batch_ts").alias("first_batch"),
                 F.max("batch_ts").alias("last_batch")))


def start_dedupe(spark: SparkSession, feed_path: str, out: str, checkpoint: str,
                 available_now: bool = True, interval: str | None = None,
                 max_files_per_trigger: int | None = None, state_partitions: int | None = None):
    """Start the de-duplicating stream into the Parquet folder ``out``.

    Each micro-batch writes the record numbers it saw first to a folder of its
    own, ``out/stream=<id>/batch=<id>``, which a replay overwrites.  The stream's id
    belongs to its checkpoint: a stream with a new checkpoint leaves earlier
    output alone and adds only record numbers that it lacks.
    """
    stream = dedupe_stream(read_feed(spark, feed_path, max_files_per_trigger))
    root = out.rstrip("/")

    def sink(batch: DataFrame, batch_id: int) -> None:
        new = (batch.where(F.col("first_batch") == F.col("last_batch"))
               .select("seq", "first.source_table", "first.row_id", "first.modified",
                       "first.received_at"))
        own = f"stream={_stream_id(spark, checkpoint)}"
        earlier = [f"{root}/{d}" for d in store.list_dirs(spark, root) if d.startswith("stream=") and d != own]
        if earlier:
            seen = spark.read.option("basePath", root).parquet(*earlier).select("seq")
            new = new.join(seen, "seq", "left_anti")
        new.write.mode("overwrite").parquet(f"{root}/{own}/batch={batch_id}")

    writer = (stream.writeStream.outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    return _start(spark, _trigger(writer, available_now, interval), state_partitions)


def _stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id Spark gave the stream when it made the checkpoint; restarts keep it."""
    return json.loads(spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0])["id"]


def read_dedupe(spark: SparkSession, out: str) -> DataFrame:
    """All records the de-duplicating stream has emitted."""
    if not store.exists(spark, out):
        return literal_frame(spark, [], DEDUPE_OUT)
    return spark.read.parquet(out).select("seq", "source_table", "row_id", "modified",
                                          "received_at")


# --- latest change per entity row ------------------------------------------------------

LATEST_TABLE = T.StructType([
    T.StructField("source_table", T.StringType()), T.StructField("row_id", T.StringType()),
    T.StructField("modified", T.TimestampType()), T.StructField("first_received_at", T.TimestampType()),
    T.StructField("records", T.LongType())])


def latest_stream(feed: DataFrame) -> DataFrame:
    """Streaming aggregate per (table, row): newest modified, its first arrival, deliveries.

    ``min`` over (modified missing, newer first, earlier arrival) picks the
    newest non-null modified and, among its records, the earliest arrival; a
    late record with an older modified can never win.
    """
    order = F.struct(F.col("modified").isNull().alias("missing"),
                     (-F.coalesce(F.unix_micros("modified"), F.lit(0))).alias("newer"),
                     F.col("received_at").alias("received_at"),
                     F.col("modified").alias("modified"))
    return (feed.withColumn("row_key", uuid_key("row_id"))
            .groupBy("source_table", "row_key")
            .agg(F.min(order).alias("best"), F.count(F.lit(1)).alias("records"))
            .select("source_table", F.col("row_key").alias("row_id"),
                    F.col("best.modified").alias("modified"),
                    F.col("best.received_at").alias("first_received_at"), "records"))


def start_latest(spark: SparkSession, feed_path: str, table_dir: str, checkpoint: str,
                 available_now: bool = True, interval: str | None = None,
                 max_files_per_trigger: int | None = None, state_partitions: int | None = None):
    """Start the stream keeping the latest change per entity row in ``table_dir``.

    Each micro-batch replaces its rows by key, so a replayed one changes nothing.
    A new checkpoint reads the feed from its start and ends at the same table.
    """
    stream = latest_stream(read_feed(spark, feed_path, max_files_per_trigger))

    root, name = table_dir.rstrip("/").rsplit("/", 1)
    keys = ["source_table", "row_id"]

    def sink(batch: DataFrame, batch_id: int) -> None:
        folder = store.new_folder(f"{root}/_stage/{uuid.uuid4().hex}")
        batch.write.parquet(folder)
        rows = spark.read.schema(LATEST_TABLE).parquet(folder)
        change = store.Change(spark, root)
        change.merge(name, LATEST_TABLE, keys, rows, rows.count(), lambda old, new: S.replace_rows(old, new, keys))
        change.publish()
        store.discard(spark, folder)

    writer = (stream.writeStream.outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    return _start(spark, _trigger(writer, available_now, interval), state_partitions)


# --- the live sync -----------------------------------------------------------------

def documents_for_changes(spark: SparkSession, cat: Catalog, changes: DataFrame, stage: str,
                          hot: list | None = None) -> dict[str, DataFrame]:
    """Documents touched by a set of change records, from the tables' current values.

    A film record yields its movie; a person or genre record yields its own
    document and the movies of every film linked to it.  Records naming rows
    that do not exist yield nothing.  The ids of the films are written to ``stage``
    once, for the three tables that are restricted to them.
    """
    keys = changes.select("source_table", uuid_key("row_id").alias("k")).distinct()

    def ids(table):
        return keys.where(F.col("source_table") == table).select(F.col("k").alias("id"))

    # Records naming no existing row yield nothing.
    people = ids("person").join(cat.person.select(uuid_key("id").alias("id")), "id", "left_semi")
    genres = ids("genre").join(cat.genre.select(uuid_key("id").alias("id")), "id", "left_semi")
    reached = (films_linked_to(cat.person_film_work, "person_id", people, hot)
               .unionByName(films_linked_to(cat.genre_film_work, "genre_id", genres)))
    films = ids("film_work").unionByName(reached.select(F.col("film").alias("id"))).distinct()
    films.write.parquet(store.new_folder(stage + "/films"), compression=COMPRESSION)
    sub = affected_catalog(cat, spark.read.parquet(stage + "/films"))
    movies = D.movie_documents(sub.film_work, sub.person, sub.genre, sub.person_film_work,
                               sub.genre_film_work, hot=hot)
    return {"movies": movies} | target_documents(cat, genres, people)


def apply_batch(spark: SparkSession, cat: Catalog, changes: DataFrame, sink: str,
                hot: list | None = None) -> None:
    """Rebuild, validate and upsert the documents one micro-batch touches.

    Documents and rejects are replaced by key, so a replayed batch changes nothing.
    What was staged on the way is removed.
    """
    stage = f"{sink.rstrip('/')}/_stage/{uuid.uuid4().hex}"
    docs = checked_rows(documents_for_changes(spark, cat, changes, stage, hot))
    docs.write.parquet(store.new_folder(stage + "/documents"), compression=COMPRESSION)
    deliver(spark, spark.read.parquet(stage + "/documents"), sink)
    for name in ("/documents", "/films"):
        store.discard(spark, stage + name)


def start_sync(spark: SparkSession, feed_path: str, source: str, sink: str, checkpoint: str,
               available_now: bool = True, interval: str | None = "5 minutes",
               max_files_per_trigger: int | None = None, hot: list | None = None):
    """Start the live sync: each micro-batch of change records updates the collections."""
    feed = read_feed(spark, feed_path, max_files_per_trigger)

    def each(batch: DataFrame, batch_id: int) -> None:
        cat = Catalog.load(spark, source)
        apply_batch(spark, cat, batch, sink, hot)

    writer = feed.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()
