"""Global row positions without funnelling a table through one task.

``row_number()`` over an unpartitioned window moves every row to a single
task.  :func:`global_position` range-partitions by the ordering columns, sorts
within partitions, takes each row's local position and adds the row count of
all earlier partitions, read from a small per-partition table (at most one row
per partition and group, so it is safe to broadcast).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docmirror.session import staged


def global_position(df: DataFrame, order_cols: list[str], group_col: str | None = None,
                    name: str = "position") -> DataFrame:
    """Add ``name``: the 0-based position of each row by ``order_cols`` (within ``group_col``).

    Order columns must make the order total (ties give arbitrary but distinct
    positions).  The partitioned rows are written once: counts and positions then
    rest on the same partitions.
    """
    keys = ([group_col] if group_col else []) + list(order_cols)
    tagged = staged(df.repartitionByRange(*keys).sortWithinPartitions(*keys)
                    .withColumn("_part", F.spark_partition_id())
                    .withColumn("_mono", F.monotonically_increasing_id()), "positions")
    gcols = ["_part"] + ([group_col] if group_col else [])
    stats = tagged.groupBy(*gcols).agg(F.min("_mono").alias("_first"),
                                       F.count(F.lit(1)).alias("_n"))
    w = (Window.partitionBy(group_col) if group_col else Window.partitionBy(F.lit(0))) \
        .orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    joined = tagged.join(F.broadcast(offsets.drop("_n")), gcols)
    return (joined.withColumn(name, F.col("_mono") - F.col("_first") + F.col("_offset"))
            .drop("_part", "_mono", "_first", "_offset"))
