"""Shards of near-equal bytes from a k-d tree over document metadata.

The tree splits at weighted medians along the widest metadata dimension until a
leaf holds the target bytes, so a shard holds similar documents and costs about
as much to read as any other.  Rows carry only their metadata while the tree
grows; each level costs a few aggregations over that narrow table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docmirror.llm.positions import running_total, shuffled_order
from docmirror.llm.tables import staged
from docmirror.session import literal_frame

#: A split key holds the dimension's scaled value, then hash bits that settle equal values.
VALUE_BITS = 30
TIE_BITS = 32
#: Key bits settled by one aggregation while a median is searched.
STEP_BITS = 12
#: A median is settled once it is off by at most this share of its node's bytes.
TOLERANCE = 0.0005


def _small_table(spark: SparkSession, rows: list[tuple], columns: str) -> DataFrame:
    """A table with a row per tree node, made without Python tasks."""
    return literal_frame(spark, rows, T.StructType.fromDDL(columns))


def _split_keys(rows: DataFrame, dimensions: dict[str, Column], ties: Column) -> DataFrame:
    """Add ``_keys``, one split key per dimension; text dimensions are placed by their hash."""
    types = dict(rows.select([c.alias(n) for n, c in dimensions.items()]).dtypes)
    values = {n: (F.xxhash64(c) if types[n] == "string" else c).cast("double") for n, c in dimensions.items()}
    ends = rows.agg(*[f(v).alias(f"_{end}_{n}") for n, v in values.items()
                      for end, f in (("low", F.min), ("high", F.max))]).first()
    keys = []
    for n, v in values.items():
        low, high = ends[f"_low_{n}"], ends[f"_high_{n}"]
        share = (v - low) / (high - low) if low is not None and high > low else F.lit(0.0)
        scaled = F.coalesce((share * ((1 << VALUE_BITS) - 1)).cast("long"), F.lit(0).cast("long"))
        keys.append(F.shiftleft(scaled, TIE_BITS) + F.shiftright(ties, 63 - TIE_BITS))
    return rows.withColumn("_keys", F.array(*keys))


def _weighted_medians(rows: DataFrame, parts: dict[int, tuple[int, int]], dimensions: int) -> list[tuple]:
    """Split each node of ``parts`` along its widest dimension: (node, dimension, highest left key).

    ``parts`` says how many leaves go left and right; bytes are split in that
    ratio.  Keys are settled from the highest bits down: one aggregation counts
    the bytes of every node by its next key bits, and one row per node comes back.
    """
    spark = rows.sparkSession
    spans = rows.where(F.col("_node").isin(list(parts))).groupBy("_node").agg(
        F.sum("_size").alias("bytes"),
        F.array(*[F.shiftright(F.max(F.col("_keys")[i]), TIE_BITS) - F.shiftright(F.min(F.col("_keys")[i]), TIE_BITS)
                  for i in range(dimensions)]).alias("widths"))
    done, search = [], []
    for r in spans.collect():
        left, right = parts[r["_node"]]
        search.append((r["_node"], r["widths"].index(max(r["widths"])), 0,
                       r["bytes"] * left / (left + right), r["bytes"] * TOLERANCE))
    shift = VALUE_BITS + TIE_BITS
    while search:
        step = min(STEP_BITS, shift)
        at = _small_table(spark, search, "_node int, _dim int, _prefix long, _want double, _near double")
        key = F.element_at("_keys", F.col("_dim") + 1)
        cells = (rows.join(F.broadcast(at), "_node")  # one row per node
                 .where(F.shiftright(key, shift) == F.col("_prefix"))
                 .groupBy(*at.columns, F.shiftright(key, shift - step).alias("_cell"))
                 .agg(F.sum("_size").alias("_bytes")))
        line = cells.groupBy(*at.columns).agg(F.array_sort(F.collect_list(F.struct("_cell", "_bytes"))).alias("_cells"))
        shift -= step
        search = []
        for r in line.select(*at.columns, F.aggregate(
                "_cells", F.struct(F.lit(0).cast("long").alias("cell"), F.lit(0).cast("long").alias("bytes"),
                                   F.lit(0).cast("long").alias("before")),
                lambda s, c: F.when((s["before"] + s["bytes"] >= F.col("_want")) & (s["bytes"] > 0), s).otherwise(
                    F.struct(c["_cell"].alias("cell"), c["_bytes"].alias("bytes"),
                             (s["before"] + s["bytes"]).alias("before")))).alias("at")).collect():
            cell, size, before = r["at"]
            if size <= r["_near"] or shift == 0:
                goes_left = r["_want"] - before >= size / 2
                done.append((r["_node"], r["_dim"], ((cell + goes_left) << shift) - 1))
            else:
                search.append((r["_node"], r["_dim"], cell, r["_want"] - before, r["_near"]))
    return done


def shard_by_metadata(docs: DataFrame, dimensions: dict[str, Column], ids: list[str], size: str,
                      shards: int | None = None, target_bytes: int | None = None) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    ``size`` names a positive integer column; ``ids`` settle the order of rows
    with equal metadata, and rows equal there too stay in one shard.  Give the
    number of ``shards`` or the ``target_bytes`` of one.  Nulls in a dimension
    sort with its lowest value.  An empty table gives an empty result.
    Input columns named ``shard`` or ``slot`` are replaced.
    """
    spark = docs.sparkSession
    rows = docs.drop("shard", "slot").withColumn("_order", shuffled_order(0, *ids)).withColumn("_size", F.col(size))
    rows = staged(_split_keys(rows, dimensions, F.col("_order")), "shard-metadata")
    if shards is None:
        shards = max(1, -(-(rows.agg(F.sum("_size")).first()[0] or 0) // target_bytes))
    nodes, tree = {0: shards}, rows.withColumn("_node", F.lit(0))
    while parts := {n: (k // 2, k - k // 2) for n, k in nodes.items() if k > 1}:
        cuts = _weighted_medians(tree, parts, len(dimensions))
        nodes = {n + i * (k // 2): (k - k // 2 if i else k // 2) for n, k in nodes.items() if k > 1 for i in (0, 1)} | {
            n: k for n, k in nodes.items() if k == 1}
        if not cuts:
            break
        at = _small_table(spark, [(n, d, c, parts[n][0]) for n, d, c in cuts],
                          "_node int, _dim int, _cut long, _left int")
        right = F.element_at("_keys", F.col("_dim") + 1) > F.col("_cut")
        tree = (tree.join(F.broadcast(at), "_node", "left")  # one row per node
                .withColumn("_node", F.col("_node") + F.when(right, F.col("_left")).otherwise(0))
                .drop("_dim", "_cut", "_left"))
    placed = running_total(tree.withColumnRenamed("_node", "shard").drop("_keys"), "shard", "_order", ids, "slot")
    return placed.drop("_order", "_size")
