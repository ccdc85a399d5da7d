"""SentencePiece BPE encoding and decoding of whole texts with numpy.

A text is a row of characters.  Two neighbours can only end up in one piece if
some piece of the vocabulary holds them side by side, so the text falls into
short words that never influence each other.  All words of many texts are
merged together, in rounds: every word merges the pair of best rank it holds,
from the left, and words without a pair left drop out.  Very long words are merged
one by one.

The result equals that of the sentencepiece library, which merges one pair at a
time: a round stops within a word where a merge brings up a pair that would go
before the next one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from docmirror.llm.shingles import mixed

SPACE = "▁"
NONE = np.iinfo(np.int32).max
#: Characters merged at once; a longer text is taken alone.
BLOCK = 1 << 20
#: Words of more characters, such as long runs of spaces, could take as many rounds and are merged by themselves.
LONG_WORD = 256


class Pieces:
    """Vocabulary of a BPE model with byte pieces, as arrays."""

    def __init__(self, model: str):
        import sentencepiece
        lib = sentencepiece.SentencePieceProcessor(model_file=model)
        every = range(lib.get_piece_size())
        text = {i: lib.id_to_piece(i) for i in every}
        plain = {text[i]: i for i in every if not (lib.is_byte(i) or lib.is_control(i) or lib.is_unknown(i))}
        self.byte_ids = np.array([lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)], dtype=np.int32)
        # Characters that only stand inside longer pieces are symbols without an id.
        inside = sorted({c for piece in plain for c in piece} - plain.keys())
        self.symbols = plain | {c: len(text) + i for i, c in enumerate(inside)}
        self.n_ids = len(text)
        scores = np.array([lib.get_score(i) for i in every])
        rank = np.unique(-scores, return_inverse=True)[1].astype(np.int32)
        pairs = sorted((self.symbols[p[:k]] << 32 | self.symbols[p[k:]], i) for p, i in plain.items()
                       for k in range(1, len(p)) if p[:k] in self.symbols and p[k:] in self.symbols)
        # The last key is above all others, so every search ends inside the table.
        self.keys = np.array([key for key, _ in pairs] + [np.iinfo(np.int64).max])
        self.merged = np.array([i for _, i in pairs] + [0], dtype=np.int32)
        self.ranks = np.append(rank[self.merged[:-1]], NONE).astype(np.int32)
        self.pairs = {(key >> 32, key & 0xFFFFFFFF): (int(rank[i]), i) for key, i in pairs}
        chars = [c for c in self.symbols if len(c) == 1]
        self.char_symbol = np.full(0x110000, -1, dtype=np.int32)
        self.char_symbol[[ord(c) for c in chars]] = [self.symbols[c] for c in chars]
        self.char_class = np.zeros(0x110000, dtype=np.int32)
        self.char_class[[ord(c) for c in chars]] = np.arange(1, len(chars) + 1)
        self.touching = np.zeros((len(chars) + 1, len(chars) + 1), dtype=bool)
        for piece in plain:
            at = self.char_class[[ord(c) for c in piece]]
            self.touching[at[:-1], at[1:]] = True
        self.spelling = [b"" if lib.is_control(i) else " ⁇ ".encode() if lib.is_unknown(i) else
                         bytes([int(text[i][3:5], 16)]) if lib.is_byte(i) else text[i].replace(SPACE, " ").encode() for i in every]
        self.decode_any = lib.decode

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Place of each pair in the table, its last place when the vocabulary doesn't hold it."""
        key = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.keys, key)
        return np.where((self.keys[at] == key) & (left >= 0), at, len(self.keys) - 1)


@cache
def load_pieces(model: str) -> Pieces:
    return Pieces(model)


def merge_long_word(symbols: np.ndarray, pieces: Pieces) -> np.ndarray:
    """:func:`merge_words` for one word, pair by pair in the order of a heap: time grows with its length only."""
    table, out = pieces.pairs, symbols.tolist()
    after, before = [*range(1, len(out)), -1], [*range(-1, len(out) - 1)]
    found = pieces.find(symbols[:-1], symbols[1:])
    at = np.flatnonzero(found < len(pieces.keys) - 1)
    heap = list(zip(pieces.ranks[found[at]].tolist(), at.tolist(), symbols[at].tolist(), symbols[at + 1].tolist()))
    heapify(heap)
    while heap:
        _, i, left, right = heappop(heap)
        j = after[i]
        if out[i] != left or j < 0 or out[j] != right:
            continue  # one of the two was merged with another neighbour
        out[i], out[j], after[i] = table[left, right][1], -2, after[j]
        if after[i] >= 0:
            before[after[i]] = i
        for a, b in ((before[i], i), (i, after[i])):
            if a >= 0 and b >= 0 and (out[a], out[b]) in table:
                heappush(heap, (table[out[a], out[b]][0], a, out[a], out[b]))
    return np.array(out, dtype=np.int32)


def merge_words(symbols: np.ndarray, word: np.ndarray, pieces: Pieces) -> np.ndarray:
    """Merge the symbols of every word; returns one symbol per first character of a piece and -2 elsewhere.

    ``word`` numbers the words in ascending order.
    """
    out = np.full(len(symbols), -2, dtype=np.int32)
    place = np.arange(len(symbols))
    starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
    sizes = np.diff(np.append(starts, len(word)))
    if sizes.max() > LONG_WORD:
        for start, size in zip(starts[sizes > LONG_WORD], sizes[sizes > LONG_WORD]):
            out[start: start + size] = merge_long_word(symbols[start: start + size], pieces)
        short = np.repeat(sizes <= LONG_WORD, sizes)
        symbols, word, place = symbols[short], word[short], place[short]
    pair = np.full(len(symbols), len(pieces.keys) - 1)
    inner = np.flatnonzero(word[1:] == word[:-1])
    pair[inner] = pieces.find(symbols[inner], symbols[inner + 1])
    rank = pieces.ranks[pair]
    while len(symbols):
        starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
        sizes = np.diff(np.append(starts, len(word)))
        best = np.minimum.reduceat(rank, starts)
        done = best == NONE
        if done.any():
            over = np.repeat(done, sizes)
            out[place[over]] = symbols[over]
            symbols, word, place, pair, rank = (a[~over] for a in (symbols, word, place, pair, rank))
            best, sizes = best[~done], sizes[~done]
            if not len(symbols):
                break
        best = np.repeat(best, sizes)
        at = np.flatnonzero(rank == best)
        # Of pairs that overlap in a row, every second one can go.
        first = np.concatenate([[True], at[1:] != at[:-1] + 1])
        row = np.flatnonzero(first)
        at = at[(np.arange(len(at)) - np.repeat(row, np.diff(np.append(row, len(at))))) % 2 == 0]
        new = pieces.merged[pair[at]]
        # A merge that brings up a pair of the same or a better rank ends the round for its word.
        left = np.where(at > 0, symbols[at - 1], -1)
        follows = np.flatnonzero(at[1:] == at[:-1] + 2) + 1
        left[follows] = new[follows - 1]
        left[(at == 0) | (word[at - 1] != word[at])] = -1
        after = np.minimum(at + 2, len(symbols) - 1)
        right = np.where((at + 2 < len(symbols)) & (word[after] == word[at]), symbols[after], -1)
        before, behind = pieces.find(left, new), pieces.find(new, right)
        ahead = np.minimum(pieces.ranks[before], pieces.ranks[behind]) <= best[at]
        if ahead.any():
            seen = np.cumsum(ahead) - ahead
            own = np.flatnonzero(np.concatenate([[True], word[at[1:]] != word[at[:-1]]]))
            go = seen == np.repeat(seen[own], np.diff(np.append(own, len(at))))
            at, new, before, behind = (a[go] for a in (at, new, before, behind))
        symbols[at] = new
        stay = np.ones(len(symbols), dtype=bool)
        stay[at + 1] = False
        symbols, word, place, pair, rank = (a[stay] for a in (symbols, word, place, pair, rank))
        at = at - np.arange(len(at))
        # Between two merges side by side, the pair found from the right one is the current one.
        for where, found in ((at, behind), (at - 1, before)):
            pair[where], rank[where] = found, pieces.ranks[found]
    return out


def _merge_distinct(points: np.ndarray, starts: np.ndarray, pieces: Pieces) -> np.ndarray:
    """:func:`merge_words` for the words that begin at ``starts``, each distinct one merged once."""
    sizes = np.diff(np.append(starts, len(points)))
    inside = np.arange(len(points)) - np.repeat(starts, sizes)
    hashes = np.add.reduceat(mixed(points.astype(np.uint64) | inside.astype(np.uint64) << np.uint64(21)), starts)
    _, model, same = np.unique(hashes, return_index=True, return_inverse=True)
    twin = model[same]
    if (sizes != sizes[twin]).any() or (points[np.repeat(starts[twin], sizes) + inside] != points).any():
        model = same = np.arange(len(starts))  # two words share a hash: take every word by itself
    lengths = sizes[model]
    begins = np.cumsum(lengths) - lengths
    word = np.repeat(np.arange(len(model)), lengths)
    chosen = points[np.arange(len(word)) - begins[word] + starts[model][word]]
    merged = merge_words(pieces.char_symbol[chosen], word, pieces)
    return merged[np.repeat(begins[same], sizes) + inside]


def encode(texts: list[str], pieces: Pieces) -> list[np.ndarray]:
    """Ids of each text, without begin or end ids; an empty text has none."""
    # The library puts a space in front of every text that isn't empty.
    marked = [(SPACE + t.replace(" ", SPACE)) if t else "" for t in texts]
    points = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    if not len(points):
        return [np.empty(0, np.int32) for _ in texts]
    ends = np.cumsum([len(t) for t in marked])
    classes = pieces.char_class[points]
    cut = np.concatenate([[True], ~pieces.touching[classes[:-1], classes[1:]]])
    cut[[e for e in ends if e < len(cut)]] = True
    symbols = _merge_distinct(points, np.flatnonzero(cut), pieces)
    kept = np.flatnonzero(symbols != -2)
    ids = symbols[kept]
    spelled = (ids < 0) | (ids >= pieces.n_ids)
    if spelled.any():
        # Characters without an id of their own are written as their bytes.
        chars = points[kept[spelled]]
        counts = np.ones(len(ids), dtype=np.int64)
        counts[spelled] = 1 + (chars >= 0x80) + (chars >= 0x800) + (chars >= 0x10000).astype(np.int64)
        data = np.frombuffer(chars.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass").encode("utf-8", "surrogatepass"), np.uint8)
        kept, spelled, ids = (np.repeat(a, counts) for a in (kept, spelled, ids))
        ids[spelled] = pieces.byte_ids[data]
    return np.split(ids, np.searchsorted(kept, ends[:-1]))


def decode(ids: np.ndarray, pieces: Pieces) -> str:
    """The text of ``ids``."""
    data = b"".join(map(pieces.spelling.__getitem__, ids.tolist()))
    try:
        return data.decode().removeprefix(" ")
    except UnicodeDecodeError:
        return pieces.decode_any(ids.tolist())  # bytes that form no character


def _blocks(column: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Texts in blocks of about ``BLOCK`` characters, each with its first row."""
    first, texts, size = 0, [], 0
    for i, value in enumerate(column):
        text = value.as_py() or ""
        if texts and size + len(text) > BLOCK:
            yield first, texts
            first, texts, size = i, [], 0
        texts.append(text)
        size += len(text)
    if texts:
        yield first, texts


def encode_texts(docs: DataFrame, model: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Replace the column ``text`` by ``ids``, its pieces' ids (array of int) under the model file ``model``.

    A null text has no ids, like an empty one.  Other columns and repeated rows are
    kept, an empty table gives an empty result, and texts may have any length.
    """
    others = [c for c in docs.columns if c not in (text, ids)]
    kinds = "".join(f"`{c}` {t}, " for c, t in docs.select(others).dtypes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(model)
        for batch in batches:
            for first, texts in _blocks(batch.column(text)):
                found = encode(texts, pieces)
                offsets = np.concatenate([[0], np.cumsum([len(f) for f in found])]).astype(np.int32)
                rows = batch.slice(first, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(c) for c in others] + [pa.ListArray.from_arrays(offsets, np.concatenate(found))], names=[*others, ids])

    return docs.select(*others, text).mapInArrow(run, f"{kinds}`{ids}` array<int>")


def decode_ids(encoded: DataFrame, model: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the column ``text``: what the ids in column ``ids`` spell.  Null ids spell an empty text."""
    others = [c for c in encoded.columns if c != text]
    kinds = "".join(f"`{c}` {t}, " for c, t in encoded.select(others).dtypes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(model)
        for batch in batches:
            texts = [decode(row.values.to_numpy() if row.is_valid else np.empty(0, int), pieces) for row in batch.column(ids)]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in others], pa.array(texts, pa.string())], names=[*others, text])

    return encoded.select(others).mapInArrow(run, f"{kinds}`{text}` string")
