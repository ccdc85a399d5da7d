"""Exact search for the largest inner products.

Vectors are taken longest first.  A rotation that gathers most of their length
in the first coordinates gives a partial sum; by Cauchy-Schwarz the rest cannot
add more than the product of the remaining lengths, so most pairs are ruled out
before their full score is worked out.  Scores are exact integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docmirror.llm.tables import staged

#: Vectors the rotation is fitted on; it only affects speed, never the result.
ROTATION_SAMPLE = 10_000
#: Queries searched in one pass over the vectors, and vectors compared with them at once.
QUERY_BLOCK = 2048
VECTOR_BLOCK = 1024


def integer_vectors(rows: DataFrame, row_id: str, vector: str, scale: int = 256) -> DataFrame:
    """(``vec_id``, ``v``) with components ``floor(scale * x)``.

    Rows whose id or vector is null, or whose vector holds a null or non-finite
    component, take no part.  An id names one vector: of rows that repeat an id,
    the smallest vector counts.
    """
    x = F.transform(F.col(vector), lambda c: c.cast("double"))
    finite = F.forall(x, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)) & ~F.isnan(c))
    return (rows.where(F.col(row_id).isNotNull() & F.col(vector).isNotNull() & finite)
            .groupBy(F.col(row_id).cast("long").alias("vec_id"))
            .agg(F.min(F.transform(x, lambda c: F.floor(c * scale).cast("long"))).alias("v")))


def _matrix(vectors: list, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors end in zeros."""
    out = np.zeros((len(vectors), width), dtype=np.int64)
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    return out


class _Best:
    """The best scores of a block of queries so far, ties to the smaller id."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, rotation: np.ndarray, k: int):
        self.ids, self.queries, self.rotation, self.k = ids, queries, rotation, k
        self.head = max(1, queries.shape[1] // 4)
        turned = queries @ rotation
        self.front, self.rest = turned[:, : self.head], np.linalg.norm(turned[:, self.head:], axis=1)
        self.length = np.linalg.norm(turned, axis=1)
        self.scores = np.full((len(ids), k), np.iinfo(np.int64).min)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        turned = vectors @ self.rotation
        length = np.linalg.norm(turned, axis=1)
        worst = self.scores[:, -1].astype(float)
        slack = 1 + 1e-9 * self.length * length.max()
        open_ = np.flatnonzero(self.length * length.max() + slack >= worst)
        if not len(open_):
            return
        most = self.front[open_] @ turned[:, : self.head].T
        most += np.outer(self.rest[open_], np.linalg.norm(turned[:, self.head:], axis=1)) + slack[open_, None]
        may = most >= worst[open_, None]
        rows, columns = np.flatnonzero(may.any(axis=1)), np.flatnonzero(may.any(axis=0))
        if not len(rows):
            return
        q, at = open_[rows], columns
        exact = float if self.length.max() * length.max() < 2**52 else np.int64
        scores = (self.queries[q].astype(exact) @ vectors[at].astype(exact).T).astype(np.int64)
        scores[self.ids[q][:, None] == ids[at]] = np.iinfo(np.int64).min
        better = (scores >= self.scores[q, -1][:, None]).any(axis=1)
        q, scores = q[better], np.hstack([self.scores[q[better]], scores[better]])
        found = np.hstack([self.found[q], np.broadcast_to(ids[at], (len(q), len(at)))])
        found = np.where(scores == np.iinfo(np.int64).min, np.iinfo(np.int64).max, found)
        order = np.lexsort((found, -scores.astype(object) if exact is np.int64 else -(scores.astype(float))), axis=-1)
        order = order[:, : self.k]
        self.scores[q], self.found[q] = np.take_along_axis(scores, order, 1), np.take_along_axis(found, order, 1)


def search(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of every query with all other vectors.

    Both tables hold ``vec_id`` and integer ``v`` (:func:`integer_vectors`); a
    vector is not compared with the query of its own id.  Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; equal scores rank by smaller id, and
    a query with fewer than ``k`` others gets all of them.  Queries are searched
    in blocks, each with one pass over the vectors, so memory does not grow
    with their number.
    """
    spark = vectors.sparkSession
    empty = spark.range(0).selectExpr("id query_id", "cast(id as int) rank", "id vec_id", "id score")
    width = vectors.agg(F.max(F.size("v"))).first()[0]
    if not width:
        width = 1
    sample = _matrix([r[0] for r in vectors.select("v").limit(ROTATION_SAMPLE).collect()], width).astype(float)
    rotation = np.linalg.svd(sample.T @ sample)[0]
    norm = F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    longest_first = vectors.withColumn("_norm", norm).sortWithinPartitions(F.desc("_norm")).select("vec_id", "v")
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = empty
    for block in batched(queries.select("vec_id", "v").toLocalIterator(), QUERY_BLOCK):
        ids = np.array([r[0] for r in block], dtype=np.int64)
        wanted = _matrix([r[1] for r in block], width)

        def compare(batches: Iterator[pa.RecordBatch], ids=ids, wanted=wanted) -> Iterator[pa.RecordBatch]:
            best = _Best(ids, wanted, rotation, k)
            for batch in batches:
                for at in range(0, batch.num_rows, VECTOR_BLOCK):
                    part = batch.slice(at, VECTOR_BLOCK)
                    best.add(part.column(0).to_numpy(), _matrix(part.column(1).to_pylist(), width))
            row, column = np.nonzero(best.found < np.iinfo(np.int64).max)
            yield pa.RecordBatch.from_pydict({"query_id": ids[row], "vec_id": best.found[row, column],
                                              "score": best.scores[row, column]})

        top = (longest_first.mapInArrow(compare, "query_id long, vec_id long, score long")
               .withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k))
        found = found.unionByName(staged(top, "top-scores"))
    return found
