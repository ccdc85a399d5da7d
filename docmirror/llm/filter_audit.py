"""How document filters interact: what each removes in every order they can be applied in.

Each document gets a mask with one bit per filter that it fails.  All figures of
all orders are sums over the few different masks, so the documents are counted
once.

The filter for repeated texts needs to compare whole texts.  A counting Bloom
filter over their hashes first clears the texts that are certainly unique, and
only the others are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmirror.llm.tables import staged

FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")
_UPPER = bytes(range(65, 91))
_SYMBOLS = b"#$%&*|"

SLOTS_PER_TEXT = 16
HASHES = 3
#: The sketch has one bit for each of at most this many slots (32 MB).  A larger corpus
#: fills it up: more texts are then compared whole, and the result stays the same.
MAX_SLOTS = 1 << 28
_CHUNK_BITS = 16


def text_faults(text: str) -> int:
    """Mask of the filters a single text fails: few words, few different words, capitals, symbols."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()  # at ASCII white space only, since these are bytes
    few = len(words) < 200
    dull = 100 * len(set(words)) < 50 * len(words)
    loud = 100 * (len(data) - len(data.translate(None, _UPPER))) > 2 * len(text)
    marked = len(data.translate(None, _SYMBOLS)) < len(data)
    return few | dull << 1 | loud << 2 | marked << 3


def _slot(key: Column, n: int, slots: int) -> Column:
    """The ``n``-th slot of a 64-bit text hash."""
    return F.pmod(F.xxhash64(key, F.lit(n)), F.lit(slots))


def repeated_slots(keys: DataFrame, rows: int) -> np.ndarray:
    """Bits of the slots that the counting filter saw more than once, for ``rows`` text hashes in ``key``.

    The counters are kept as rows: every task adds up its own before they are merged.
    What reaches the driver is one bit per slot.
    """
    slots = 1 << _CHUNK_BITS
    while slots < min(SLOTS_PER_TEXT * rows, MAX_SLOTS):
        slots *= 2
    hit = keys.select(F.explode(F.array(*[_slot(F.col("key"), n, slots) for n in range(HASHES)])).alias("slot"))
    full = hit.groupBy("slot").count().where("count > 1")
    chunk = F.shiftright("slot", _CHUNK_BITS)
    inside = F.col("slot").bitwiseAND(F.lit((1 << _CHUNK_BITS) - 1)).cast("int")
    bits = np.zeros(slots, dtype=bool)
    for r in full.groupBy(chunk.alias("chunk")).agg(F.collect_list(inside).alias("at")).toLocalIterator():
        bits[(r["chunk"] << _CHUNK_BITS) + np.array(r["at"], dtype=np.int64)] = True
    return np.packbits(bits)


def maybe_repeated(keys: DataFrame, bits: np.ndarray) -> Column:
    """Whether the hash in column ``key`` may belong to several rows; false is certain."""
    shared, slots = keys.sparkSession.sparkContext.broadcast(bits), 8 * len(bits)

    @F.pandas_udf("boolean")
    def every_slot_full(*at):
        found = np.ones(len(at[0]), dtype=bool)
        for slot in at:
            slot = slot.to_numpy()
            found &= (shared.value[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8) & 1).astype(bool)
        return pd.Series(found)

    return every_slot_full(*[_slot(F.col("key"), n, slots) for n in range(HASHES)])


def fault_masks(docs: DataFrame) -> DataFrame:
    """``(doc_id, part, mask)`` of every row of ``docs`` (``doc_id``, ``source``, ``text``), one bit per filter it fails."""
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text"), F.xxhash64(text).alias("key"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masks = pa.array([text_faults(t.as_py()) for t in batch.column("text")], pa.int32())
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in ("doc_id", "part", "key")], masks],
                                             names=["doc_id", "part", "key", "mask"])

    judged = staged(keyed.mapInArrow(judge, f"doc_id {dict(docs.dtypes)['doc_id']}, part string, key long, mask int"), "faults")
    maybe = maybe_repeated(judged, repeated_slots(judged, judged.count()))
    # One row of each text has its smallest id; all other rows of it repeat that one.
    first = (keyed.where(maybe).groupBy("text").agg(F.min("doc_id").alias("doc_id"))
             .select("doc_id", F.xxhash64("text").alias("key"), F.lit(True).alias("first")))
    flagged = judged.withColumn("maybe", maybe)
    repeats = F.col("maybe") & F.col("first").isNull() & F.col("doc_id").isNotNull()
    return flagged.join(first, ["doc_id", "key"], "left").select(
        "doc_id", "part", (F.col("mask") + F.when(repeats, REPEATED).otherwise(0)).alias("mask"))


def order_figures(counts: np.ndarray) -> Iterator[tuple]:
    """Figures of every order and step from ``counts``: per mask its documents, good ones and toxic ones.

    Yields (order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley).
    """
    masks = np.arange(1 << len(FILTERS))
    failed = np.array([m.bit_count() for m in masks.tolist()])
    orders = factorial(len(FILTERS))
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, n in enumerate(order, 1):
            fails = (masks >> n & 1).astype(bool)
            gone = (masks & before) > 0
            removed = counts[fails & ~gone].sum(axis=0)
            before |= 1 << n
            # In an equal share of all orders, each of a document's failed filters comes first.
            shapley = (counts[fails, 0] * orders // failed[fails]).sum()
            yield ("".join(FILTERS[i] for i in order), step, counts[(masks & before) == 0, 0].sum(), removed[0],
                   counts[fails & gone, 0].sum(), counts[1 << n, 0], removed[1], removed[2], shapley)


FIGURES = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
           "good_lost long, toxic_lost long, shapley long")


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What five filters keep and remove in each part of ``docs``, for all 120 orders and their steps.

    Filters: A under 200 words, B under half of the words different, C over 2% capitals,
    D any of ``#$%&*|``, E the same text under a smaller ``doc_id``.  Parts are the values
    of ``source``; null counts as an empty string.  ``labels`` tells good (``quality`` 1)
    and toxic (``toxic`` 1) documents.  A null text is an empty one, rows repeated with
    their ``doc_id`` don't repeat each other for E, a null ``doc_id`` never fails it, other
    columns are ignored, and an empty table gives an empty result.
    """
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("int")).alias("bad"))
    counts = (fault_masks(docs).join(marks, "doc_id", "left").groupBy("part", "mask")
              .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")))
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "bad")).alias("counts"))

    def figures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in FIGURES.split(", ")]
        for batch in batches:
            for part, rows in zip(*[batch.column(c).to_pylist() for c in ("part", "counts")]):
                table = np.zeros((1 << len(FILTERS), 3), dtype=np.int64)
                for r in rows:
                    table[r["mask"]] = r["n"], r["good"], r["bad"]
                found = list(zip(*[(part, *f) for f in order_figures(table)]))
                kinds = [pa.string(), pa.string(), pa.int32()] + [pa.int64()] * 7
                yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(found, kinds)], names=names)

    return parts.mapInArrow(figures, FIGURES)
