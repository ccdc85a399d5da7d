"""Joins that stay balanced when one key holds a large share of the rows.

A link table can name one entity on a large fraction of its rows (one person
credited on a tenth of all films, one genre on most of them).  A plain shuffle
join sends all of that key's rows to one task.  :func:`hot_keys` finds the keys
holding at least ``1/max_keys`` of the rows -- there can be at most
``max_keys`` of them, so the list has a proven size bound -- and
:func:`split_join` joins those rows against a broadcast of just the matching
dimension rows, while every other row takes the ordinary shuffle join.
Adaptive execution's skew splitting stays on as a second line of defence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmirror.functions.ids import packed_key


def hot_keys(df: DataFrame, key: str, max_keys: int = 1000) -> list:
    """Keys of ``df`` holding at least ``rows / max_keys`` rows.

    ``rows`` counts the rows with a non-null key.  At most ``max_keys`` keys can
    qualify, so the returned list is bounded.
    One scan counts rows per key (a partial, map-side aggregation); the
    per-key counts are kept for the two small reads that follow (the total,
    then the keys over the threshold).
    """
    from pyspark import StorageLevel

    counts = (df.where(F.col(key).isNotNull()).groupBy(key).count()
              .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        total = counts.agg(F.sum("count")).first()[0] or 0
        threshold = max(-(-total // max_keys), 1)
        rows = counts.where(F.col("count") >= threshold).select(key).collect()
        return [r[0] for r in rows]
    finally:
        counts.unpersist()


def split_join(fact: DataFrame, dim: DataFrame, key: str, how: str = "inner",
               hot: list | None = None, keep_key: bool = True) -> DataFrame:
    """``fact.join(dim, key, how)`` with the rows of ``hot`` keys broadcast-joined.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti`` (the fact side
    is kept).  ``dim`` must hold at most one row per key for the hot part, which
    is broadcast; its size is bounded by ``len(hot)``.  Without ``keep_key`` the result
    lacks ``key``, an id, and rows that are shuffled carry it packed.
    """
    def shuffled(fact: DataFrame, dim: DataFrame) -> DataFrame:
        if keep_key:
            return fact.join(dim, key, how)
        return fact.withColumn(key, packed_key(key)).join(dim.withColumn(key, packed_key(key)), key, how).drop(key)

    if not hot:
        return shuffled(fact, dim)
    is_hot: Column = F.col(key).isin(hot)
    not_hot = F.coalesce(~is_hot, F.lit(True))
    hot_part = fact.where(is_hot).join(F.broadcast(dim.where(is_hot)), key, how)
    cold_part = shuffled(fact.where(not_hot), dim.where(not_hot))
    return (hot_part if keep_key else hot_part.drop(key)).unionByName(cold_part)
