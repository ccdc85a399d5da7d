"""Mixing sources to target weights.

Each source is a stream of its documents in random order, repeated as often as
its target asks and cut into blocks of equal words.  A splitting tree of
multivariate hypergeometric draws deals every source's exact number of blocks
to groups of output shards, as if all blocks had been shuffled together.  Each
group is then shuffled on its own and cut into shards of a few megabytes, so any
number of tasks can work on it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmirror.llm.positions import running_total, shuffled_order

#: Bits of a draw's position that tell its shard inside the group.
SHARD_BITS = 31


def share_targets(sizes: list[int], weights: list[float], total: float, most: float) -> list[float]:
    """Share ``total`` by weight; a target stops at ``most`` times its source's size.

    What a stopped source leaves is shared again by weight among the others,
    until no target is above its limit.
    """
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    left = float(total)
    while open_:
        weight = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / weight > most * sizes[i]}
        if not full:
            for i in open_:
                targets[i] = left * weights[i] / weight
            break
        for i in full:
            targets[i] = float(most * sizes[i])
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def deal_blocks(blocks: list[int], groups: int, seed: int) -> np.ndarray:
    """Deal each source's blocks to ``groups`` groups of near-equal length: counts[group, source].

    Every node of the tree draws its left half's counts from the multivariate
    hypergeometric distribution, so quotas are exact at every level.
    """
    random = np.random.default_rng(seed)
    counts = np.zeros((groups, len(blocks)), dtype=np.int64)
    stack = [(0, groups, np.array(blocks, dtype=np.int64))]
    while stack:
        first, n, have = stack.pop()
        if n == 1:
            counts[first] = have
            continue
        take = int(have.sum()) * (n // 2) // n
        left = random.multivariate_hypergeometric(have, take, method="marginals")
        stack += [(first + n // 2, n - n // 2, have - left), (first, n // 2, left)]
    return counts


def mix_sources(docs: DataFrame, source: str, size: str, ids: list[str], weights: tuple[float, ...] = (3, 1, 2),
                share: float = 1.5, most: int = 2, groups: int = 16, blocks: int = 1 << 20,
                shard_size: int = 2_000_000, seed: int = 17) -> DataFrame:
    """Say for every document how often, and where, the mix takes it.

    ``weights`` apply to the sources in code-point order, null last, and repeat.
    Together the sources get ``share`` of all words, none more than ``most``
    times its own.  A copy of a document is taken when its middle lies before
    the end of its source's target, so a source misses its target by at most
    half a document.  Documents without words are taken once.

    The mix is cut into about ``blocks`` blocks, dealt to ``groups`` groups, and each
    group into shards of about ``shard_size`` words.  Only the groups are planned on
    the driver, so its work does not grow with the mix.

    Adds ``source_size``, ``target`` (both of the row's source) and ``draws``,
    one struct per copy taken: ``shard`` and ``position``, a random order inside
    the shard.  The number of sources must fit the driver; documents never pass
    through it.  Reruns give the same mix, an empty table gives an empty one,
    and repeated rows are documents of their own.  ``ids`` settle the order of
    the documents.  Input columns with the names of added ones are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("source_size", "target", "draws")
    totals = sorted(((r[0], r[1]) for r in docs.groupBy(source).agg(F.sum(size)).collect()),
                    key=lambda r: (r[0] is None, (r[0] or "").encode()))
    sizes = [n for _, n in totals]
    weight = [float(weights[i % len(weights)]) for i in range(len(totals))]
    targets = share_targets(sizes, weight, share * sum(sizes), most)
    block_size = max(1, int(sum(targets)) // blocks)
    quotas = [int(-(-t // block_size)) for t in targets]
    ends = np.cumsum(deal_blocks(quotas, groups, seed), axis=0).T.tolist()
    shards = int(sum(targets)) // (groups * shard_size) + 1  # of one group
    plan = spark.createDataFrame([(i, s, n, t, e) for i, ((s, n), t, e) in enumerate(zip(totals, targets, ends))],
                                 "_source int, _name string, source_size long, target double, _ends array<long>")
    named = (docs.withColumn("_order", shuffled_order(seed, *ids))
             .join(F.broadcast(plan), F.col(source).eqNullSafe(F.col("_name"))))  # one row per source
    placed = running_total(named, "_source", "_order", ids, "_start", size)

    def start(copy: Column) -> Column:
        return F.col("_start") + copy * F.col("source_size")

    def shard(copy: Column, position: Column) -> Column:
        block = F.floor(start(copy) / block_size)
        group = F.least(F.size(F.filter("_ends", lambda end: end <= block)), F.lit(groups - 1))
        return group * F.lit(shards).cast("long") + F.shiftright(
            F.shiftrightunsigned(position, 64 - SHARD_BITS) * F.lit(shards), SHARD_BITS)

    copies = F.filter(F.sequence(F.lit(0), F.lit(most - 1)), lambda copy: F.when(
        F.col(size) > 0, start(copy) + F.col(size) / 2 <= F.col("target")).otherwise(copy == 0))

    def draw(copy: Column) -> Column:
        position = F.xxhash64(F.lit(seed + 1), copy, F.col("_order"))
        return F.struct(shard(copy, position).alias("shard"), position.alias("position"))

    draws = F.transform(copies, draw)
    return placed.withColumn("draws", draws).select(*docs.columns, "source_size", "target", "draws")


def mixed_rows(mixed: DataFrame) -> DataFrame:
    """The mix itself: a row per draw, each shard's rows together and in their random order."""
    drawn = mixed.select("*", F.explode("draws").alias("_draw"))
    return (drawn.repartition("_draw.shard").sortWithinPartitions("_draw.shard", "_draw.position")
            .drop("_draw", "draws", "source_size", "target"))
