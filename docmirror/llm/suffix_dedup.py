"""Repeated passages: remove every byte inside a long enough string that starts earlier in the corpus.

Sorting every suffix of a large corpus would move many times its size.  Any two
equal strings of ``length`` bytes choose the same inner position, the one whose
next few bytes have the smallest hash, so only suffixes at chosen positions are
sorted, and of those only the ones whose first bytes occur twice.  The sort is a
distributed merge sort: tasks send sorted runs front-coded (each suffix without
the prefix it shares with the one before), and runs are merged by a loser tree
that remembers common prefixes and never compares them again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmirror.llm.shingles import mixed
from docmirror.llm.tables import staged

#: Bytes that choose a position; texts are scanned in blocks of this many positions.
SEED = 24
SCAN = 1 << 18
#: Suffixes sorted into one run.
RUN = 50_000
_VALUES = np.random.default_rng(7).integers(0, 2**64, 256, dtype=np.uint64)
_PLACE = np.uint64((1 << 20) - 1)


def _seed_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``SEED`` bytes from each position, built by doubling."""
    h, width = _VALUES[data], 1
    out, done = None, 0
    while width <= SEED:
        if SEED & width:
            out = h if out is None else mixed(out[: len(h) - done] * np.uint64(5) + h[done: done + len(out)][: len(h) - done])
            done += width
        h = (h[:-width] * np.uint64(0x9E3779B97F4A7C15)) ^ (h[width:] + (h[width:] >> np.uint64(29)))
        width *= 2
    return out


def chosen_positions(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """The chosen positions with their hashes, and the first and last string start that chose each."""
    parts = []
    for at in range(0, len(text) - length + 1, SCAN):
        data = np.frombuffer(text[at: at + SCAN + length - 1], dtype=np.uint8)
        hashes = _seed_hashes(data)
        best = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
        window, width = length - SEED + 1, 1
        while 2 * width <= window:
            best, width = np.minimum(best[:-width], best[width:]), 2 * width
        if width < window:
            best = np.minimum(best[: len(best) - (window - width)], best[window - width:])
        chosen = (best & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.diff(chosen, prepend=-1))
        last = np.append(first[1:], len(chosen)) - 1
        parts.append((chosen[first] + at, hashes[chosen[first]], first + at, last + at))
    return tuple(map(np.concatenate, zip(*parts))) if parts else (np.empty(0, np.int64),) * 4


def front_code(strings: list[bytes]) -> tuple[list[int], list[bytes]]:
    """For sorted strings: how much each shares with the one before, and its remaining bytes."""
    shared, tails, last = [], [], b""
    for s in strings:
        n = common_prefix(last, s, 0)
        shared.append(n)
        tails.append(s[n:])
        last = s
    return shared, tails


def common_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two strings that agree on the first ``known`` bytes."""
    n = min(len(a), len(b))
    if a[known:n] == b[known:n]:
        return n
    low, step = known, 8
    while a[low: low + step] == b[low: low + step]:
        low += step
    while a[low] == b[low]:
        low += 1
    return low


def merge_runs(runs: list[Iterator[tuple[int, bytes, object]]]) -> Iterator[tuple[int, bytes, object]]:
    """Merge front-coded runs of (shared, string, item) into one, front-coded against its own order.

    A loser tree keeps, for every run, how much its string shares with the last
    winner on its path.  Of two strings, the one that shares more with that
    winner is the smaller; only when both share equally much are bytes compared,
    from that length on.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    heads: list[tuple[int, bytes, object] | None] = [next(r, None) for r in runs] + [None] * (size - len(runs))
    shares = [0] * size

    def loses(a: int, b: int) -> bool:
        """Whether run ``a`` loses to ``b``; the loser then knows what it shares with the winner."""
        x, y = heads[a], heads[b]
        if x is None or y is None:
            return x is None
        if shares[a] != shares[b]:
            return shares[a] < shares[b]
        n = common_prefix(x[1], y[1], shares[a])
        lost = x[1][n:n + 1] > y[1][n:n + 1] or n == len(x[1]) == len(y[1]) and a > b
        shares[a if lost else b] = n
        return lost

    losers = [0] * size

    def play(node: int) -> int:
        if node >= size:
            return node - size
        a, b = play(2 * node), play(2 * node + 1)
        a, b = (b, a) if loses(a, b) else (a, b)
        losers[node] = b
        return a

    winner = play(1)
    while heads[winner] is not None:
        yield shares[winner], heads[winner][1], heads[winner][2]
        heads[winner] = head = next(runs[winner], None)
        shares[winner] = head[0] if head else 0
        node = (winner + size) // 2
        while node:
            if loses(winner, losers[node]):
                winner, losers[node] = losers[node], winner
            node //= 2


def _pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress each text before it is moved; long texts shrink to about a third."""
    pack = zstandard.ZstdCompressor(level=3).compress
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([pack(t.as_py()) for t in batch.column(1)], pa.binary())], names=["doc", "packed"])


def _unpacked(texts: pa.Array) -> Iterator[bytes]:
    unpack = zstandard.ZstdDecompressor().decompress
    return (unpack(t.as_py()) for t in texts)


def _seeds(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The different hashes each document's chosen positions have, and how often."""
    for batch in batches:
        ids, found, twice = [], [], []
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            hashes, n = np.unique(chosen_positions(text.as_py(), length)[1], return_counts=True)
            ids.append(np.full(len(hashes), doc, dtype=np.int64))
            found.append(hashes.view(np.int64))
            twice.append(n > 1)
        if ids:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (ids, found, twice)],
                                             names=["doc", "seed", "twice"])


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by seed, those whose seed occurs again."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        part = pa.Table.from_batches([held, batch] if held is not None else [batch]).combine_chunks().to_batches()[0]
        seed = part.column("seed").to_numpy()
        same = np.concatenate([[False], seed[1:] == seed[:-1]])
        again = same | np.append(same[1:], False) | part.column("twice").to_numpy(zero_copy_only=False)
        if held is not None:
            again[0] |= held.column("twice")[0].as_py()
        # The last row waits for its successor; it carries whether it is known to repeat.
        yield part.slice(0, part.num_rows - 1).filter(pa.array(again[:-1])).select(["doc", "seed"])
        last = part.slice(part.num_rows - 1)
        held = pa.RecordBatch.from_arrays([last.column(0), last.column(1), pa.array([bool(again[-1])])], names=last.schema.names)
    if held is not None and held.column("twice")[0].as_py():
        yield held.select(["doc", "seed"])


_RUNS = "range int, run binary, doc long, first long, last long"


def _sorted_runs(batches: Iterator[pa.RecordBatch], length: int, ranges: int) -> Iterator[pa.RecordBatch]:
    """Sort the repeated suffixes of a task's documents into runs, cut into ranges of their hashes.

    A suffix starts with its seed's hash, scrambled again: chosen seeds have
    small hashes, which would all fall into the first ranges.  Of equal
    suffixes in a run only the earliest is sent; the strings of the others are
    repeats, reported as (doc, first, last).
    """
    schema = pa.schema([(c.split()[0], {"int": pa.int32(), "binary": pa.binary(), "long": pa.int64()}[c.split()[1]])
                        for c in _RUNS.split(", ")])

    def range_of(item: tuple) -> int:
        return int.from_bytes(item[0][:4]) * ranges >> 32

    def run(items: list[tuple]) -> pa.RecordBatch:
        items.sort()
        rows, kept, last, same = [], [], None, None
        for item in items:
            if last is not None and item[:2] == last:
                if item != same:  # a row that repeats its document says nothing new
                    rows.append((item[2] % ranges, None, item[2], item[3], item[3] + item[4]))
            else:
                kept.append(item)
                last = item[:2]
            same = item
        groups: dict[int, list] = {}
        for item in kept:
            groups.setdefault(range_of(item), []).append(item)
        for at, part in groups.items():
            shared, tails = front_code([x[0] for x in part])
            head = np.array([(n, len(t), len(x[1]), x[4]) for n, t, x in zip(shared, tails, part)], dtype=np.uint16)
            place = np.array([x[2:4] for x in part], dtype=np.int64)
            data = b"".join([len(part).to_bytes(8), head.tobytes(), place.tobytes(), *tails, *(x[1] for x in part)])
            rows.append((at, pack(data), None, None, None))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    pack = zstandard.ZstdCompressor(level=3).compress
    items: list[tuple] = []
    for batch in batches:
        for doc, text, seeds in zip(batch.column("doc").to_pylist(), _unpacked(batch.column("packed")), batch.column("seeds")):
            at, hashes, first, last = chosen_positions(text, length)
            again = np.isin(hashes.view(np.int64), seeds.values.to_numpy())
            for a, h, f, e in zip(*(x[again].tolist() for x in (at, mixed(hashes), first, last))):
                items.append((h.to_bytes(8) + text[a: e + length], text[f:a], doc, f, e - f))
            if len(items) >= RUN:
                yield run(items)
                items = []
    if items:
        yield run(items)


def _read_run(packed: bytes) -> Iterator[tuple[int, bytes, tuple]]:
    data = zstandard.ZstdDecompressor().decompress(packed)
    count = int.from_bytes(data[:8])
    head = np.frombuffer(data, np.uint16, 4 * count, 8).reshape(-1, 4)
    place = np.frombuffer(data, np.int64, 2 * count, 8 + 8 * count).reshape(-1, 2)
    at, last = 8 + 24 * count, b""
    left = at + int(head[:, 1].sum(dtype=np.int64))
    for (shared, size, width, more), (doc, first) in zip(head.tolist(), place.tolist()):
        last = last[:shared] + data[at: at + size]
        yield shared, last, (data[left: left + width], doc, first, more)
        at, left = at + size, left + width


def _repeats(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Merge each range's runs and report the string starts that an earlier equal string precedes."""

    def compare(group: list[tuple]) -> Iterator[tuple[int, int, int]]:
        seen: set[bytes] = set()
        for doc, first, more, text in sorted(group):
            start = None
            for i in range(more + 1):
                window = text[i: i + length]
                if window in seen:
                    start = i if start is None else start
                    continue
                seen.add(window)
                if start is not None:
                    yield doc, first + start, first + i - 1
                    start = None
            if start is not None:
                yield doc, first + start, first + more

    def merged(runs: list[bytes]) -> Iterator[pa.RecordBatch]:
        group, found = [], []
        for shared, suffix, (left, doc, first, more) in merge_runs([_read_run(r) for r in runs]):
            if shared < 8 + SEED:
                found += compare(group) if len(group) > 1 or group and group[0][2] else ()
                group = []
            group.append((doc, first, more, left + suffix[8:]))
            if len(found) > 100_000:
                yield batch_of(found)
                found = []
        found += compare(group)
        if found:
            yield batch_of(found)

    def batch_of(found: list[tuple]) -> pa.RecordBatch:
        rows = np.array(found, dtype=np.int64)
        order = np.lexsort((rows[:, 1], rows[:, 0]))
        rows = rows[order]
        new = np.concatenate([[True], (rows[1:, 0] != rows[:-1, 0]) | (rows[1:, 1] > rows[:-1, 2] + 1)])
        starts = np.flatnonzero(new)
        ends = np.append(starts[1:], len(rows)) - 1
        return pa.RecordBatch.from_arrays([pa.array(rows[starts, 0]), pa.array(rows[starts, 1]), pa.array(rows[ends, 2])],
                                          names=["doc", "first", "last"])

    runs: list[bytes] = []
    at = None
    for batch in batches:
        spans = batch.filter(pc.is_null(batch.column("run"))).select(["doc", "first", "last"])
        if spans.num_rows:  # found while the runs were made
            yield spans
        for place, run in zip(batch.column("range").to_pylist(), batch.column("run")):
            if place != at and runs:
                yield from merged(runs)
                runs = []
            at = place
            if run.is_valid:
                runs.append(run.as_py())
    if runs:
        yield from merged(runs)


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Take the covered bytes out of each text."""
    for batch in batches:
        rows = []
        for doc, text, spans in zip(batch.column("doc").to_pylist(), _unpacked(batch.column("packed")), batch.column("spans").to_pylist()):
            kept, end, removed, runs = [], 0, 0, 0
            for s in spans:
                first, last = s["first"], s["last"] + length
                runs += first > end or not runs
                if first > end:
                    kept.append(text[end:first])
                removed += max(0, last - max(first, end))
                end = max(end, last)
            kept = b"".join([*kept, text[end:]])
            rows.append((doc, removed, runs, kept))
        doc, removed, runs, kept = zip(*rows) if rows else ((),) * 4
        yield pa.RecordBatch.from_arrays([pa.array(doc, pa.int64()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()),
                                          pa.array(kept, pa.binary())], names=["doc", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 100) -> DataFrame:
    """Remove each byte covered by a ``length``-byte string that also starts earlier.

    Earlier means in a document with a smaller id, or before in the same one.
    Texts are UTF-8 bytes, strings never cross documents, and all strings are
    judged on the input.  Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (removed runs) and ``kept``, the remaining bytes, or null where nothing was
    removed.  A null or short text loses nothing.  Ids are integers that
    name one text each: rows that repeat an id are one document, judged by one of
    them, and get the same answer.  A row without an id loses nothing.  Other
    columns are ignored, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(doc_id).cast("long").alias("doc"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    long = rows.where((F.octet_length("text") >= length) & F.col("doc").isNotNull())
    seeds = (long.mapInArrow(lambda b: _seeds(b, length), "doc long, seed long, twice boolean")
             .repartition(ranges, "seed").sortWithinPartitions("seed")
             .mapInArrow(_repeated, "doc long, seed long"))
    by_doc = seeds.groupBy("doc").agg(F.collect_set("seed").alias("seeds"))
    packed = long.mapInArrow(_pack_texts, "doc long, packed binary")

    def with_text(column: str, found: DataFrame) -> DataFrame:
        """Join the texts to ``found``, by one plan at every size; ids that repeat get one text."""
        return (packed.join(found.hint("merge"), "doc").groupBy("doc")
                .agg(F.min("packed").alias("packed"), F.first(column).alias(column)))

    spans = (with_text("seeds", by_doc).mapInArrow(lambda b: _sorted_runs(b, length, ranges), _RUNS)
             .repartition(ranges, "range").sortWithinPartitions("range")
             .mapInArrow(lambda b: _repeats(b, length), "doc long, first long, last long"))
    spans = staged(spans.groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("spans")), "repeats")
    cut = with_text("spans", spans).mapInArrow(lambda b: _cut(b, length), "doc long, n_removed long, n_spans long, kept binary")
    whole = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
                        F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256).alias("text_sha256"))
    return (whole.join(cut, whole["doc_id"] == cut["doc"], "left")
            .select("doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0).cast("long")).alias("n_removed"),
                    F.coalesce("n_spans", F.lit(0).cast("long")).alias("n_spans"), "kept",
                    F.coalesce(F.sha2("kept", 256), "text_sha256").alias("kept_sha256")))
