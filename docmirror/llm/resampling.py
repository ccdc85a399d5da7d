"""Draw the documents that look most like a target set, by importance weights.

Every run of one to three words counts into one of 10,000 buckets.  A bucket gains
what its share in the target set exceeds its share in the corpus by, and a
document weighs the sum of its gains.  Random noise turns the heaviest documents
into a sample: the highest scores are drawn (Gumbel top-k).

Only the bucket counts, a fixed number of them, pass through the driver.  The
score that ends the draw is found without sorting the corpus: a quantile sketch
brackets it, exact counts outside the bracket prove or widen it, and only the
bracket is sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmirror.llm.tables import staged
from docmirror.operators.ranking import global_position

BUCKETS = 10_000
LONGEST_RUN = 3
#: Bytes in words: digits, lower-case letters (also written for A-Z) and all of other scripts.
_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


@cache
def _crc_shift(bit: int) -> np.ndarray:
    """What ``2**bit`` zero bytes make of a CRC-32, as one table per byte of it."""
    if bit:
        half = _crc_shift(bit - 1)
        return shift_crc(shift_crc(_basis(), half), half)
    step = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], dtype=np.uint32)
    value = _basis()
    return step[value & np.uint32(255)] ^ (value >> np.uint32(8))


@cache
def _basis() -> np.ndarray:
    return (np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None])


def shift_crc(crc: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Apply a table of :func:`_crc_shift`; the CRC is linear, so its bytes are looked up one by one."""
    return (table[0][crc & np.uint32(255)] ^ table[1][crc >> np.uint32(8) & np.uint32(255)]
            ^ table[2][crc >> np.uint32(16) & np.uint32(255)] ^ table[3][crc >> np.uint32(24)])


def joined_crc(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of two strings put together, from those of both and the length of the second."""
    out = first.copy()
    for bit in range(int(length.max(initial=0)).bit_length()):
        on = (length >> bit & 1).astype(bool)
        out[on] = shift_crc(out[on], _crc_shift(bit))
    return out ^ second


def run_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all runs of 1 to 3 words of all ``texts``, the text each belongs to, and the words per text."""
    words = [t.encode("utf-8", "surrogatepass").translate(_TO_WORDS).split() for t in texts]
    counts = np.array([len(w) for w in words], dtype=np.int64)
    flat = [w for ws in words for w in ws]
    owner = np.repeat(np.arange(len(texts)), counts)
    crc = np.fromiter(map(zlib.crc32, flat), np.uint32, len(flat))
    length = np.fromiter(map(len, flat), np.int64, len(flat))
    spaced = joined_crc(np.full(len(flat), zlib.crc32(b" "), np.uint32), crc, length)
    runs, owners = [crc], [owner]
    for n in range(1, LONGEST_RUN):
        size = max(len(flat) - n, 0)
        longer = joined_crc(runs[-1][:size], spaced[n:], length[n:] + 1)
        runs.append(longer)
        owners.append(np.where(owner[:size] == owner[n:], owner[:size], -1))
    buckets, owners = np.concatenate(runs) % BUCKETS, np.concatenate(owners)
    return buckets[owners >= 0], owners[owners >= 0], counts


def _text_blocks(batches: Iterator[pa.RecordBatch], size: int = 1 << 20) -> Iterator[tuple[list, list[str]]]:
    """First column and text of the rows, in blocks of about ``size`` characters."""
    ids, texts, total = [], [], 0
    for batch in batches:
        for i, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids.append(i)
            texts.append(text.as_py() or "")
            total += len(texts[-1])
            if total >= size:
                yield ids, texts
                ids, texts, total = [], [], 0
    if texts:
        yield ids, texts


def bucket_counts(texts: DataFrame, text: str = "text") -> np.ndarray:
    """How many runs of words of all rows fall into each bucket.

    Each task counts its rows into one array, and these are added by bucket, so
    what reaches the driver is one number per bucket however large the table is.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for _, block in _text_blocks(batches):
            total += np.bincount(run_buckets(block)[0], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    rows = (texts.select(F.lit(0).alias("id"), text).mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    out = np.zeros(BUCKETS, dtype=np.int64)
    for r in rows:
        out[r["bucket"]] = r["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm by which a bucket is more common in the target set, each count raised by one."""
    s_all, t_all = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * s_all / ((s + 1.0) * t_all)))
                     for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``(doc_id, n_words, n_features, weight)`` of every row of ``docs`` (``doc_id``, ``text``)."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _text_blocks(batches):
            buckets, owner, words = run_buckets(texts)
            features = np.bincount(owner, minlength=len(texts))
            # Sums of whole numbers this small are exact in doubles.
            weight = np.bincount(owner, weights=gains[buckets], minlength=len(texts)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(words), pa.array(features), pa.array(weight)],
                                             names=["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "doc_id long, n_words long, n_features long, weight long")


def bracket(scores: DataFrame, k: int, accuracy: int = 10_000) -> tuple[int, int, int]:
    """Scores ``low`` and ``high`` with the ``k``-th highest between them, and how many rows lie above ``high``.

    The sketch only proposes the bracket: both sides are counted exactly, and a side
    that fails moves outwards, at last beyond all scores.
    """
    n, margin = scores.count(), 2.0 / accuracy
    while True:
        share = 1 - k / n
        ends = [max(share - margin, 0.0), min(share + margin, 1.0)]
        low, high = scores.agg(F.percentile_approx("score", ends, accuracy)).first()[0]
        if margin >= 1:
            low, high = scores.agg(F.min("score"), F.max("score")).first()
        above, within = scores.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score") >= low)).first()
        if above < k <= within:
            return low, high, above
        margin *= 8


def draw_top(scored: DataFrame, k: int) -> DataFrame:
    """Add ``rank`` (from 1) to the ``k`` eligible rows of highest ``score``, ties by smaller ``doc_id``; null for others.

    ``scored`` is a written table with ``doc_id``, ``score`` and ``eligible``.  Of rows
    equal in both, any may be the last one drawn.
    """
    unranked = F.lit(None).cast("long").alias("rank")
    if k < 1:
        return scored.select("*", unranked)
    able = scored.where("eligible")
    low, high, above = bracket(able, k)
    edge = able.where(F.col("score").between(low, high)).select((-F.col("score")).alias("down"), "doc_id")
    last = global_position(edge, ["down", "doc_id"]).where(F.col("position") == k - above - 1).first()
    goes = F.col("eligible") & ((F.col("score") > -last["down"]) | ((F.col("score") == -last["down"]) & (F.col("doc_id") <= last["doc_id"])))
    drawn = global_position(scored.where(goes).withColumn("_down", -F.col("score")), ["_down", "doc_id"]).drop("_down")
    ranked = drawn.select(*scored.columns, F.when(F.col("position") < k, F.col("position") + 1).alias("rank"))
    return ranked.unionByName(scored.where(~F.coalesce(goes, F.lit(False))).select("*", unranked))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` words or more, those like ``target`` first.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``.  Returns every row's
    ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` (null when not
    drawn).  A null text has no words and weighs nothing; repeated rows are drawn
    independently of each other but with equal scores; a null ``doc_id`` has no score and
    isn't drawn; other columns are ignored; an empty table gives an empty result.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    weighed = weigh(docs, gains)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / F.lit(4294967296.0)
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    scored = staged(weighed.withColumn("score", F.col("weight") + noise).withColumn(
        "eligible", (F.col("n_words") >= least_words) & F.col("score").isNotNull()), "scored")
    k = percent * scored.where("eligible").count() // 100
    return draw_top(scored, k).drop("eligible")
