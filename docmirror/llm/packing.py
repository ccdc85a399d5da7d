"""Packing tokenized documents into sequences of a fixed length.

Documents longer than a sequence are cut into whole sequences, the first piece
taking the rest.  How pieces share sequences depends only on how many pieces
there are of each length, a table with at most ``capacity`` rows, so the plan is
made from those counts and then joined back to the pieces: no task ever holds
more than its share of them.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmirror.llm.positions import running_total, shuffled_order
from docmirror.llm.tables import staged

#: How the vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_ID = 2
#: Characters (of a text) above which a text is handed to the slower encoder that has no length limit.
LONG_RUN = 100_000


@cache
def _encoders(path: str):
    """The tokenizer of ``path`` and a faster encoder over the same vocabulary."""
    import tiktoken
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    whole = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as f:
        model = json.load(f)
    special = {t["content"] for t in model["added_tokens"]}
    # The vocabulary spells bytes as printable characters: those Latin-1 prints
    # stand for themselves, the others follow from code point 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
    ranks = {bytes(byte[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
    return whole, tiktoken.Encoding("pieces", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), special


def token_ids(text: str, tokenizer: str) -> list[int]:
    """Token ids of ``text``, in which the strings of special tokens stand for these tokens.

    The faster encoder fails on very long runs with or without white space, and knows
    no special tokens; such texts take the other one.
    """
    whole, fast, special = _encoders(tokenizer)
    long_run = len(text) > LONG_RUN and max(map(len, re.findall(r"\s+|\S+", text))) > LONG_RUN
    if long_run or any(token in text for token in special):
        return whole.encode(text, add_special_tokens=False).ids
    return fast.encode_ordinary(text)


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int) -> DataFrame:
    """Tokenize and cut: a row per piece with its document, number, start, length and the CRC-32 of its ids."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array(token_ids(text.as_py() or "", tokenizer) + [END_ID], dtype="<u4")
                first = (len(ids) - 1) % capacity + 1
                for piece, end in enumerate(range(first, len(ids) + 1, capacity)):
                    start = max(0, end - capacity) if piece else 0
                    rows.append((doc, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
            yield pa.RecordBatch.from_pylist(
                [dict(zip(schema.names, r)) for r in rows], schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                        ("length", pa.int64()), ("ids_crc32", pa.int64())])
    return docs.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Fill sequences with pieces of the given lengths: (lengths in one sequence, number of such sequences).

    Pieces above a third of the capacity go first, longest first, each with the
    longest partner that still fits; at most two of them fit in a sequence.
    The rest, longest first, go where the least room is left that holds them.
    Equal steps are taken together, so the work depends on the number of
    different lengths and not on the number of pieces.
    """
    left = {n: c for n, c in counts.items() if c}
    bins: dict[int, list] = defaultdict(list)  # room -> [(lengths, number)]
    large = sorted((n for n in left if 3 * n > capacity), reverse=True)
    for n in large:
        while left.get(n):
            partner = next((m for m in large if m <= capacity - n and left.get(m, 0) > (m == n)), None)
            if partner is None:
                bins[capacity - n].append(((n,), left.pop(n)))
                break
            pairs = left[n] // 2 if partner == n else min(left[n], left[partner])
            bins[capacity - n - partner].append(((n, partner), pairs))
            left[n] -= pairs
            left[partner] -= pairs
    for n in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[n]:
            room = min((r for r, b in bins.items() if r >= n and b), default=None)
            if room is None:
                bins[capacity].append(((), -(-left[n] // (capacity // n))))
                continue
            lengths, number = bins[room].pop()
            each = min(room // n, left[n])
            used = min(number, left[n] // each)
            if number > used:
                bins[room].append((lengths, number - used))
            bins[room - each * n].append((lengths + (n,) * each, used))
            left[n] -= each * used
    return [b for group in bins.values() for b in group if b[0]]


def pack_documents(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text",
                   capacity: int = 1024) -> DataFrame:
    """Pack all documents into as few sequences of at most ``capacity`` tokens as the plan finds.

    A document is its token ids and an end id; a null text is an empty one.
    Returns a row per piece: ``doc_id``, ``piece``, ``start`` (the document's ids
    before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` (its place
    there, without gaps).  Repeated rows are packed as often as they occur, other
    columns are ignored, and an empty table gives an empty result.
    """
    pieces = staged(cut_documents(docs.select(F.col(doc_id).cast("long"), text), tokenizer, capacity), "pieces")
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    slots = defaultdict(list)  # per length: first rank, first sequence, offset
    used, sequences = defaultdict(int), 0
    for lengths, number in plan_sequences(counts, capacity):
        offset = 0
        for n in lengths:
            slots[n].append((used[n], sequences, offset))
            used[n] += number
            offset += n
        sequences += number
    table = {n: np.array(s, dtype=np.int64) for n, s in slots.items()}
    ranked = running_total(pieces.withColumn("_order", shuffled_order(1, "doc_id", "piece")), "length", "_order",
                           ["doc_id", "piece", "ids_crc32"], "_rank").drop("_order")
    names = [c for c in ranked.columns if c != "_rank"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = batch.column("_rank").to_numpy()
            sequence, offset = np.zeros(len(rank), np.int64), np.zeros(len(rank), np.int64)
            for n in np.unique(length):
                at, slot = np.flatnonzero(length == n), table[n]
                s = slot[np.searchsorted(slot[:, 0], rank[at], side="right") - 1]
                sequence[at], offset[at] = s[:, 1] + rank[at] - s[:, 0], s[:, 2]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in names], pa.array(sequence), pa.array(offset)],
                                             names=[*names, "sequence_id", "offset"])

    kinds = ", ".join(f"{c} {t}" for c, t in ranked.select(names).dtypes)
    return ranked.mapInArrow(place, f"{kinds}, sequence_id long, offset long").select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
