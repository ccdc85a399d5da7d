"""Running totals inside groups of any size.

A window over one group would bring a hot group (one source with a third of
all rows) into a single task.  Here rows are ordered by a hash, the hash range
is cut into slices, each slice is summed on its own, and the totals of the
earlier slices are added from a table with one row per group and slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SIGN = 0x7FFFFFFFFFFFFFFF


def shuffled_order(seed: int, *ids: str) -> Column:
    """A pseudo-random 63-bit order of the rows that is the same on every run."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in ids]).bitwiseAND(F.lit(_SIGN))


def running_total(df: DataFrame, group: str, order: str, ties: list[str], name: str,
                  weight: str | None = None) -> DataFrame:
    """Add ``name``: the total ``weight`` (or number) of the rows before each row of its group.

    ``group`` must not be null; ``order`` is a column of :func:`shuffled_order`
    and ``ties`` settle equal values.  Rows equal in all of them follow each
    other in any order.  The slices only spread the work: totals do not depend
    on how many there are.
    """
    width = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bits = max(1, (width - 1).bit_length())
    value = F.col(weight) if weight else F.lit(1).cast("long")
    rows = df.withColumn("_slice", F.shiftright(F.col(order), 63 - bits).cast("int"))
    before = Window.unboundedPreceding, -1
    inner = Window.partitionBy(group, "_slice").orderBy(order, *ties).rowsBetween(*before)
    outer = Window.partitionBy(group).orderBy("_slice").rowsBetween(*before)
    slices = (rows.groupBy(group, "_slice").agg(F.sum(value).alias("_sum"))
              .select(group, "_slice", F.coalesce(F.sum("_sum").over(outer), F.lit(0)).alias("_before")))
    return (rows.withColumn("_within", F.coalesce(F.sum(value).over(inner), F.lit(0)))
            .join(slices, [group, "_slice"])
            .withColumn(name, F.col("_before") + F.col("_within"))
            .drop("_slice", "_before", "_within"))
