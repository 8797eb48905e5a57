"""Removal of every long byte string that occurs more than once in a corpus.

Each byte covered by a ``LENGTH``-byte string that also starts anywhere else, in
another document or the same one, is removed.

The suffixes of all texts are indexed by their first ``LENGTH`` bytes.  A key range
of that index is a family of sorted suffix arrays: each chunk of documents arrives
as a new batch with its own array, is merge-scanned against the arrays already
there for long matches, and then joins the family, where arrays of about equal
size merge, so that every suffix is merged a logarithmic number of times.  Suffixes
are ordered by the 64-bit fingerprint of those bytes instead of by the bytes: equal
prefixes are neighbours either way, and no text has to travel.

Most suffixes are unique and need no place in the index.  Every string of
``LENGTH`` bytes has an anchor, its lowest-hashed ``ANCHOR`` bytes, which equal
strings share.  A first round of questions finds the anchors that occur more than
once; only suffixes at such anchors are sent.

Null texts are empty.  Texts shorter than ``LENGTH`` lose nothing.  Repeated rows
are documents like any others, so they remove each other's text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from emporium.llm import text_keys as tk
from emporium.llm.chunk_exchange import Chunks, answer, bits, both, hit, key_ranges, range_flags

LENGTH = 400
ANCHOR = 32
PIECE_BYTES = 1_000_000


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values, from running minima of blocks of that width."""
    n = len(values) - width + 1
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    padded = padded.reshape(blocks, width)
    forward = np.minimum.accumulate(padded, axis=1).ravel()
    backward = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:n], forward[width - 1 : width - 1 + n])


def _suffixes(data: np.ndarray, bounds: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For pieces of a buffer: valid suffix starts, the anchor position of each, and the anchors with their fingerprints."""
    anchor = min(ANCHOR, length)
    inside = tk.runs_inside(bounds, length, len(data) - length + 1)
    for at in range(0, len(inside), PIECE_BYTES):
        starts = np.flatnonzero(inside[at : at + PIECE_BYTES])
        if not len(starts):
            continue
        keys = tk.mix(tk.RangeHash(data[at : at + PIECE_BYTES + length - 1]).fixed(anchor))
        # The hash decides in the upper half of a value, the position (the first of equals) in the lower one.
        ranked = (keys & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(keys), dtype=np.uint64)
        lowest = (_window_minimum(ranked, length - anchor + 1)[starts] & np.uint64(0xFFFFFFFF)).astype(np.int32)
        own = lowest[np.diff(lowest, prepend=-1) != 0]  # a window's anchor never lies before the previous one's
        yield (starts + at).astype(np.int64), lowest + np.int64(at), own + np.int64(at), keys[own]


class SuffixFamily:
    """Sorted suffix arrays of geometrically growing size, and the keys found more than once.

    A key is filed once, in the level where it first arrived, so levels share none.
    """

    def __init__(self):
        self.levels: list[np.ndarray] = []
        self.matches: list[np.ndarray] = []

    def add(self, batch: np.ndarray) -> None:
        """Scan a new batch's sorted suffix keys against themselves and every level, then file the new ones."""
        again = batch[1:] == batch[:-1]
        self.matches.append(batch[1:][again])
        batch = batch[np.concatenate([np.ones(min(len(batch), 1), bool), ~again])]
        for level in self.levels:
            known = hit(level, batch)
            self.matches.append(batch[known])
            batch = batch[~known]
        self.levels.append(batch)
        while len(self.levels) > 1 and len(self.levels[-2]) < 2 * len(self.levels[-1]):
            last = self.levels.pop()
            self.levels[-1] = _merged([self.levels[-1], last])

    def repeated(self) -> np.ndarray:
        keys = _merged([np.zeros(0, np.uint64), *self.matches])
        return keys[np.diff(keys, prepend=~keys[:1]) != 0]


def _merged(arrays: list[np.ndarray]) -> np.ndarray:
    """Sorted arrays as one; the stable sort merges the sorted runs that it finds."""
    return np.sort(np.concatenate(arrays), kind="stable")


def _pack(keys: np.ndarray) -> bytes:
    """Sorted keys as gaps of six bytes where all gaps fit in them, else as they are."""
    gaps = np.diff(keys, prepend=keys[:1])
    if len(keys) and gaps.max() < 1 << 48:
        return b"g" + keys[:1].tobytes() + gaps.view(np.uint8).reshape(-1, 8)[:, :6].tobytes()
    return b"k" + keys.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    if packed[:1] == b"k":
        return np.frombuffer(packed[1:], np.uint64)
    first = np.frombuffer(packed[1:9], np.uint64)
    gaps = np.zeros((len(packed) // 6 - 1, 8), np.uint8)
    gaps[:, :6] = np.frombuffer(packed[9:], np.uint8).reshape(-1, 6)
    return first + np.cumsum(gaps.view(np.uint64).ravel(), dtype=np.uint64)


def _scan_batches(batches: list[bytes]) -> list[bytes]:
    """For each chunk's suffix keys, whether the same key occurs anywhere else."""
    family = SuffixFamily()
    for batch in batches:
        family.add(_unpack(batch))
    repeated = family.repeated()
    return [bits(hit(repeated, _unpack(batch))) for batch in batches]


def _anchors(pieces: Iterable[tuple]) -> tuple[np.ndarray, np.ndarray]:
    """Positions and fingerprints of the chunk's anchors, sorted by fingerprint."""
    pieces = list(pieces)
    at = np.concatenate([np.zeros(0, np.int64), *[piece[2] for piece in pieces]])
    key = np.concatenate([np.zeros(0, np.uint64), *[piece[3] for piece in pieces]])
    at, first = np.unique(at, return_index=True)  # neighbouring pieces can share an anchor
    order = np.argsort(key[first])
    return at[order], key[first][order]


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH, carry: bool = False) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept (bytes) and kept_text for every document.

    ``kept_text`` is ``kept`` with the characters completed that a removed string cuts
    in two.  With ``carry``, the input row comes along as the struct ``row``.
    """
    chunks = Chunks(docs, carry=carry)
    parts = chunks.count

    def ask_anchors(texts: pa.Table, _: dict[int, bytes]) -> dict[int, bytes]:
        _, keys = _anchors(_suffixes(*tk.text_buffer(texts["text"]), length))
        return {part: _pack(keys[a:b]) for part, a, b in key_ranges(keys, parts)}

    def candidates(data: np.ndarray, bounds: np.ndarray, replies: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Starts and keys of the suffixes at repeated anchors, sorted by key."""
        pieces = list(_suffixes(data, bounds, length))
        at, keys = _anchors(pieces)
        repeated = np.zeros(len(data), bool)
        repeated[at[range_flags(keys, parts, replies)]] = True
        starts, found = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for begin, anchor, _, _ in pieces:
            begin = begin[repeated[anchor]]
            if len(begin):
                offset = begin[0]
                hashed = tk.RangeHash(data[offset : begin[-1] + length], seed=12)
                starts.append(begin)
                found.append(tk.mix(hashed.of(begin - offset, begin - offset + length)))
        starts, found = np.concatenate(starts), np.concatenate(found)
        order = np.argsort(found)
        return starts[order], found[order]

    def ask_suffixes(texts: pa.Table, replies: dict[int, bytes]) -> dict[int, bytes]:
        _, keys = candidates(*tk.text_buffer(texts["text"]), replies)
        return {part: _pack(keys[a:b]) for part, a, b in key_ranges(keys, parts)}

    def cut(texts: pa.Table, replies: dict[int, bytes]) -> pa.Table:
        data, bounds = tk.text_buffer(texts["text"])
        starts, keys = candidates(data, bounds, replies)
        flags = np.zeros(len(data), bool)
        flags[starts[range_flags(keys, parts, replies, first=parts)]] = True
        removed = tk.covered(flags, length, len(data)) if len(data) >= length else flags
        begins = removed.copy()
        begins[1:] &= ~removed[:-1]
        begins[bounds[:-1][np.diff(bounds) > 0]] = removed[bounds[:-1][np.diff(bounds) > 0]]

        def per_text(flag: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(flag)])[bounds]).astype(np.int64)

        def kept(flag: np.ndarray) -> pa.Array:
            offsets = np.concatenate([[0], np.cumsum(per_text(flag))]).astype(np.int64)
            return pa.LargeStringArray.from_buffers(texts.num_rows, pa.py_buffer(offsets), pa.py_buffer(data[flag]))

        whole = ~removed
        heads = np.flatnonzero((data & 0xC0) != 0x80)
        if len(heads):
            whole = np.repeat(np.logical_or.reduceat(whole, heads), np.diff(heads, append=len(data)))
        columns = {
            "doc_id": texts["doc_id"],
            "n_bytes": np.diff(bounds).astype(np.int64),
            "n_removed": per_text(removed),
            "n_spans": per_text(begins),
            "kept": kept(~removed).view(pa.large_binary()).cast(pa.binary()),
            "kept_text": kept(whole).cast(pa.string()),
        }
        return pa.table(columns | ({"row": texts["row"]} if carry else {}))

    schema = T.StructType.fromDDL(
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_text string"
    )
    if carry:
        schema = schema.add(chunks.rows.schema["row"])
    repeated = answer(chunks.ask(ask_anchors), _scan_batches)
    found = answer(chunks.ask(ask_suffixes, repeated), _scan_batches)
    return chunks.finish(cut, both(repeated, found, parts), schema)
