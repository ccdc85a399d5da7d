"""Jobs that run the change-feed streams to completion and return their tables.

Each run uses fresh output and checkpoint folders under the session's work
folder and the ``availableNow`` trigger, which processes everything present
in the feed and stops.  A fresh checkpoint gets one state partition per core.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docmirror import schemas
from docmirror.operators import bulk as B
from docmirror.plans.common import hot_people, load
from docmirror.session import scratch_dir, prepare_session
from docmirror.sources import store
from docmirror.sources.tables import table_path
from docmirror.streaming import feed as S


def stream_dedupe_changes(spark: SparkSession, base: str) -> DataFrame:
    """The change feed as a stream with each record number kept once."""
    prepare_session(spark)
    root = scratch_dir(spark, "stream-dedupe")
    q = S.start_dedupe(spark, table_path(base, "change_feed"), root + "/out", root + "/checkpoint",
                       state_partitions=spark.sparkContext.defaultParallelism)
    q.awaitTermination()
    return S.read_dedupe(spark, root + "/out")


def stream_latest_changes(spark: SparkSession, base: str) -> DataFrame:
    """The latest known change per entity row, kept from the feed read as a stream."""
    prepare_session(spark)
    root = scratch_dir(spark, "stream-latest")
    q = S.start_latest(spark, table_path(base, "change_feed"), root + "/table",
                       root + "/checkpoint", state_partitions=spark.sparkContext.defaultParallelism)
    q.awaitTermination()
    return store.read_table(spark, root + "/table", S.LATEST_TABLE)


def sync_stream(spark: SparkSession, base: str) -> DataFrame:
    """The three collections kept current from the feed; returns their documents."""
    cat = load(spark, base)
    root = scratch_dir(spark, "sync-stream")
    q = S.start_sync(spark, table_path(base, "change_feed"), base, root + "/sink",
                     root + "/checkpoint", hot=hot_people(spark, base, cat))
    q.awaitTermination()
    return B.union_collections([store.read_collection(spark, root + "/sink", i)
                                .select("_index", "_id", "_source") for i in schemas.COLLECTIONS])


# --- DuckDB SQL stating the final tables above -----------------------------------

_FIRST = "(received_at, source_table, row_id, modified IS NOT NULL, modified)"

#: Each record number once, from its earliest delivery (ties: table, row, then
#: modified with nulls first).
STREAM_DEDUPE_CHANGES_SQL = f"""
SELECT seq, r.source_table, r.row_id, r.modified, r.received_at FROM (
  SELECT seq, arg_min({{'source_table': source_table, 'row_id': row_id, 'modified': modified,
                       'received_at': received_at}}, {_FIRST}) AS r
  FROM change_feed GROUP BY seq) q
"""


def _latest_sql() -> str:
    from docmirror.functions.ids import uuid_key_sql
    k = uuid_key_sql("row_id")
    return f"""
WITH r AS (SELECT source_table, {k} AS row_id, modified, received_at FROM change_feed),
m AS (SELECT source_table, row_id, max(modified) AS modified, count(*) AS records
      FROM r GROUP BY 1, 2)
SELECT m.source_table, m.row_id, m.modified,
       (SELECT min(received_at) FROM r WHERE r.source_table = m.source_table
          AND r.row_id = m.row_id AND r.modified IS NOT DISTINCT FROM m.modified)
         AS first_received_at,
       m.records
FROM m
"""


#: Latest change per entity row.
STREAM_LATEST_CHANGES_SQL = _latest_sql()
