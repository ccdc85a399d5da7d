"""Near-duplicate documents by MinHash signatures and an inverted join.

Every different shingle set is posted under its signature's coordinate-value
pairs.  Two similar sets agree on many coordinates, so the first few of them
are enough to meet (prefix).  Where postings meet, agreements are counted, and
sets that already belong together are skipped.  This gives groups of candidates;
inside each, links are confirmed on the full sets.  Pairs are never listed:
each comparison passes on one link per set, which keeps its components whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmirror.llm.components import components
from docmirror.llm.shingles import mixed, shingle_set, signature
from docmirror.llm.tables import staged

#: Coordinates of a signature, and how many of them a candidate pair shares.  A
#: pair at a similarity of 0.8 shares fewer with a chance of two in a million.
COORDINATES = 20
MATCHES = 7
#: Sets compared in one task: larger groups are cut into blocks that meet pairwise.
BLOCK = 2048


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Per text: set size, two hashes that identify the set, and its signature."""
    for batch in batches:
        rows = []
        for text in batch.column(1):
            s = shingle_set(text.as_py() or "", words)
            rows.append((len(s), s.sum(dtype=np.uint64), mixed(s).sum(dtype=np.uint64),
                         signature(s, COORDINATES) if len(s) else None))
        size, one, two, signs = zip(*rows) if rows else ((),) * 4
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(size, pa.int64()), *(pa.array(np.array(x, np.uint64).view(np.int64)) for x in (one, two)),
             pa.array([None if s is None else s.view(np.int64) for s in signs], pa.list_(pa.int64()))],
            names=["doc_id", "n_shingles", "one", "two", "signature"])


def _in_blocks(items: DataFrame, key: str) -> DataFrame:
    """Give items that share ``key`` to tasks so that any two meet; lone items go.

    Up to ``BLOCK`` items meet in one place.  More are dealt to blocks by hash, and
    every two blocks meet in a place of their own.
    """
    counts = items.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    blocks = F.ceil(F.col("_n") / BLOCK).cast("int")
    dealt = (items.join(counts, key).withColumn("_own", F.pmod(F.xxhash64("doc_id"), blocks).cast("int"))
             .withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1))))
    place = F.xxhash64(key, F.least("_own", "_other"), F.greatest("_own", "_other"))
    return (dealt.withColumn("_place", place).drop("_n", "_own", "_other", key)
            .repartition("_place").sortWithinPartitions("_place", "doc_id"))


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The runs of equal ``_place``, also across batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        place = batch.column("_place").to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(place)) + 1).tolist(), len(place)]
        if held and held[-1].column("_place")[0].as_py() != place[0]:
            yield pa.Table.from_batches(held)
            held = []
        for start, end in zip(edges, edges[1:]):
            if start:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def _spread(n: int, related: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that join everything related, directly or through others: at most one per member.

    ``related(x, others)`` tells which of ``others`` belong to ``x``; members found
    once are skipped from then on.
    """
    left = np.arange(n)
    while len(left) > 1:
        queue, left = [int(left[0])], left[1:]
        while queue and len(left):
            x = queue.pop()
            near = related(x, left)
            found = left[near]
            left = left[~near]
            queue += found.tolist()
            yield from ((x, int(y)) for y in found)


def _links(ids: np.ndarray, pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    at = np.array(pairs, dtype=np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(ids[at[:, 0]]), pa.array(ids[at[:, 1]])], names=["a", "b"])


def _candidate_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in _groups(batches):
        ids = group.column("doc_id").to_numpy()
        signs = group.column("signature").combine_chunks().flatten().to_numpy().reshape(len(ids), COORDINATES)
        pairs = list(_spread(len(ids), lambda x, rest: (signs[rest] == signs[x]).sum(axis=1) >= MATCHES))
        if pairs:
            yield _links(ids, pairs)


def _confirmed_links(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for group in _groups(batches):
        ids = group.column("doc_id").to_numpy()
        sets = [np.frombuffer(s.as_py(), dtype=np.uint64) for s in group.column("shingles")]
        size = np.array([len(s) for s in sets])
        number = np.unique(np.concatenate(sets), return_inverse=True)[1]
        starts = np.concatenate([[0], np.cumsum(size)[:-1]])
        marked = np.zeros(number.max() + 1, dtype=bool)

        def similar(x: int, rest: np.ndarray) -> np.ndarray:
            own = number[starts[x]: starts[x] + size[x]]
            marked[own] = True
            near = (100 * size[rest] >= percent * size[x]) & (100 * size[x] >= percent * size[rest])
            shared = np.zeros(len(rest), dtype=np.int64)
            at = rest[near]
            if 4 * len(at) > len(ids):
                shared[near] = np.add.reduceat(marked[number], starts, dtype=np.int64)[at]
            else:
                shared[near] = [np.count_nonzero(marked[number[starts[y]: starts[y] + size[y]]]) for y in at]
            marked[own] = False
            return 100 * shared >= percent * (size[rest] + size[x] - shared)

        pairs = list(_spread(len(ids), similar))
        if pairs:
            yield _links(ids, pairs)


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5,
                    percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles overlap by at least ``percent`` % of their union.

    Returns a row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id linked to it, directly or through others) and ``kept``, true for
    that document.  A text with fewer words is one shingle; a null or empty text
    has none and is linked with nothing.  Ids must be integers; rows that repeat
    an id belong to one document.  Other columns are ignored, and an empty table
    gives an empty result.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    schema = "doc_id long, n_shingles long, one long, two long, signature array<long>"
    sets = staged(rows.mapInArrow(lambda b: _sets(b, words), schema), "shingle-sets")
    same = ["n_shingles", "one", "two"]
    filled = sets.where("n_shingles > 0 and doc_id is not null")
    first = staged(filled.groupBy(*same).agg(F.min("doc_id").alias("first"), F.min("signature").alias("signature")),
                   "different-sets")
    posts = first.select(F.col("first").alias("doc_id"), "signature",
                         F.posexplode(F.slice("signature", 1, COORDINATES - MATCHES + 1)).alias("_at", "_value"))
    posts = posts.select("doc_id", "signature", F.xxhash64("_at", "_value").alias("_key"))
    near = components(_in_blocks(posts, "_key").mapInArrow(_candidate_links, "a long, b long"))
    group = near.select(F.col("node").alias("doc_id"), F.col("root").alias("_group"))
    group = staged(group.unionByName(group.select(F.col("_group").alias("doc_id"), "_group").distinct()), "candidates")

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(t.as_py() or "", words).tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("_group"), pa.array(found, pa.binary())],
                                             names=["doc_id", "_group", "shingles"])

    members = rows.join(group.hint("merge"), "doc_id").mapInArrow(full_sets, "doc_id long, _group long, shingles binary")
    members = staged(members.where(F.length("shingles") > 0), "candidate-sets")
    confirmed = _in_blocks(members, "_group").mapInArrow(lambda b: _confirmed_links(b, percent), "a long, b long")
    copies = filled.join(first.drop("signature"), same).where("doc_id != first").select(
        F.col("doc_id").alias("a"), F.col("first").alias("b"))
    roots = components(confirmed.unionByName(copies))
    joined = sets.join(roots, sets["doc_id"] == roots["node"], "left")
    component = F.coalesce("root", "doc_id")
    return joined.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
