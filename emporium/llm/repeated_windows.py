"""Removal of passages that another document already holds.

A window is ``WINDOW`` consecutive words of one document.  Every word covered by a
window whose word sequence also starts in a document with a smaller id is removed.

Two rounds of questions find those windows.  First each chunk of documents counts
its windows in a count-min sketch; merged over all chunks, a cell's count is never
below the true number of any window in it, so windows in cells counted once are
unique for certain.  The sketch has one row that is wide instead of several narrow
ones (``CELLS_PER_BYTE`` cells for each byte of text) and is kept sparse, so its
width costs little.  Only the windows estimated as repeated, which lose none of
the true ones, are then grouped exactly, by a 96-bit fingerprint of their words.

Null and empty texts have no words and lose none.  Documents with a null id are
compared with nothing: they are kept whole and remove nothing.  Rows that share an
id are one document's parts: none removes words of another.  Words are kept as
they are, joined by one space.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from emporium.llm import text_keys as tk
from emporium.llm.chunk_exchange import Chunks, answer, bits, both, hit, key_ranges, range_flags, range_start

WINDOW = 13
CELLS_PER_BYTE = 4
#: Texts are hashed in pieces of about this many bytes, to bound the memory of the byte-wise steps.
PIECE_BYTES = 2_000_000

RESULT = "doc_id long, n_words long, n_removed long, kept_text string"


class _Windows:
    """The words and windows of one chunk's texts, in order."""

    def __init__(self, texts: pa.Table, size: int):
        self.data, self.bounds = tk.text_buffer(texts["text"])
        self.starts, self.ends, self.words = tk.word_ranges(self.data, self.bounds)
        first, second = [], []
        cuts = np.searchsorted(self.starts, np.arange(PIECE_BYTES, len(self.data) + PIECE_BYTES, PIECE_BYTES))
        for a, b in zip(np.concatenate([[0], cuts[:-1]]), cuts):
            if b > a:
                at, to = self.starts[a], self.ends[b - 1]
                for seed, into in ((11, first), (12, second)):
                    hashed = tk.RangeHash(self.data[at:to], seed).of(self.starts[a:b] - at, self.ends[a:b] - at)
                    into.append(tk.mix(hashed))
        none = [np.zeros(0, np.uint64)]
        self.keys = tk.sequence_keys(np.concatenate(first or none), size)
        self.checks = tk.sequence_keys(np.concatenate(second or none), size).astype(np.uint32)
        ids = texts["doc_id"].combine_chunks()
        self.doc = np.repeat(np.arange(texts.num_rows), np.diff(self.words))[: len(self.keys)]
        self.ids = ids.fill_null(0).to_numpy()[self.doc]
        self.valid = tk.runs_inside(self.words, size, len(self.keys)) & ids.is_valid().to_numpy(zero_copy_only=False)[self.doc]


def _gaps(sorted_cells: np.ndarray) -> bytes:
    """Sorted cells as 16-bit gaps; 65535 stands for a longer gap that goes on in the next value."""
    gaps = np.diff(sorted_cells, prepend=np.uint64(0)).astype(np.int64)
    more = gaps // 65535
    out = np.full(len(gaps) + int(more.sum()), 65535, np.uint16)
    out[np.cumsum(more + 1) - 1] = gaps % 65535
    return out.tobytes()


def _sketch(sorted_keys: np.ndarray, parts: int, width: int) -> dict[int, bytes]:
    """The packed cells of each key range.

    A window's cell is the top bits of its key, so that cells sort as keys do.  Cells are numbered
    from the start of their range: with numbers from 0 in all ranges, the gap before the first
    cell would take more room the larger the corpus is, in every message.
    """
    widest = np.uint64((1 << 64) // width + 1)
    return {part: _gaps(sorted_keys[a:b] // widest - range_start(part, parts) // widest) for part, a, b in key_ranges(sorted_keys, parts)}


def _cells_of(packed: bytes) -> np.ndarray:
    gaps = np.frombuffer(packed, np.uint16)
    return np.cumsum(gaps.astype(np.uint64))[gaps != 65535]


def _merge_sketches(sketches: list[bytes]) -> list[bytes]:
    """For each chunk's cells, which of them hold two windows or more in all chunks together."""
    cells = [_cells_of(s) for s in sketches]
    total = np.sort(np.concatenate(cells))
    repeated = np.unique(total[1:][total[1:] == total[:-1]])
    return [bits(hit(repeated, c)) for c in cells]


_ENTRY = np.dtype([("key", np.uint64), ("check", np.uint32), ("id", np.int64)])


def _find_earlier(chunks: list[bytes]) -> list[bytes]:
    """For each chunk's windows, whether another chunk has them in a document with a smaller id."""
    entries = [np.frombuffer(c, _ENTRY) for c in chunks]
    every = np.concatenate(entries)
    order = np.lexsort((every["id"], every["check"], every["key"]))
    key, check = every["key"][order], every["check"][order]
    new = np.ones(len(every), bool)
    new[1:] = (key[1:] != key[:-1]) | (check[1:] != check[:-1])
    smallest = every["id"][order][np.flatnonzero(new)[np.cumsum(new) - 1]]
    earlier = np.zeros(len(every), bool)
    earlier[order] = smallest < every["id"][order]
    cuts = np.cumsum([len(e) for e in entries])[:-1]
    return [bits(flags) for flags in np.split(earlier, cuts)]


def _kept_texts(w: _Windows, removed: np.ndarray) -> pa.Array:
    """Each text's remaining words joined by one space, cut out of the buffer in one go."""
    keep = ~removed
    doc = np.repeat(np.arange(len(w.words) - 1), np.diff(w.words))
    kept = np.flatnonzero(keep)
    step = np.zeros(len(w.data) + 1, np.int8)
    step[w.starts[kept]] += 1
    step[w.ends[kept]] -= 1
    mask = np.cumsum(step[:-1], dtype=np.int8).astype(bool)
    # A kept word that another one follows in its text keeps the separator after it, as a space.
    followed = kept[:-1][doc[kept[:-1]] == doc[kept[1:]]] if len(kept) else kept
    data = w.data.copy()
    data[w.ends[followed]] = 0x20
    mask[w.ends[followed]] = True
    offsets = np.concatenate([[0], np.cumsum(mask)])[w.bounds].astype(np.int64)
    texts = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data[mask]))
    return texts.cast(pa.string())


def remove_repeated_passages(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """doc_id, n_words, n_removed and kept_text for every document."""
    chunks = Chunks(docs)
    parts, width = chunks.count, max(1 << 16, CELLS_PER_BYTE * chunks.bytes)

    def sketch(texts: pa.Table, _: dict[int, bytes]) -> dict[int, bytes]:
        w = _Windows(texts, size)
        return _sketch(np.sort(w.keys[w.valid]), parts, width)

    def estimated(w: _Windows, replies: dict[int, bytes]) -> np.ndarray:
        """Indices of the valid windows in cells counted more than once, in key order."""
        order = np.flatnonzero(w.valid)
        order = order[np.argsort(w.keys[order], kind="stable")]
        return order[range_flags(w.keys[order], parts, replies)]

    def firsts(w: _Windows, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One row for each distinct window of the chunk (the one with the smallest id), and each window's row."""
        at = at[np.lexsort((w.ids[at], w.checks[at], w.keys[at]))]
        new = np.ones(len(at), bool)
        new[1:] = (w.keys[at][1:] != w.keys[at][:-1]) | (w.checks[at][1:] != w.checks[at][:-1])
        return at, new

    def candidates(texts: pa.Table, replies: dict[int, bytes]) -> dict[int, bytes]:
        w = _Windows(texts, size)
        at, new = firsts(w, estimated(w, replies))
        rows = np.zeros(int(new.sum()), _ENTRY)
        rows["key"], rows["check"], rows["id"] = w.keys[at][new], w.checks[at][new], w.ids[at][new]
        return {part: rows[a:b].tobytes() for part, a, b in key_ranges(rows["key"], parts)}

    def cut(texts: pa.Table, replies: dict[int, bytes]) -> pa.Table:
        w = _Windows(texts, size)
        at, new = firsts(w, estimated(w, replies))
        elsewhere = range_flags(w.keys[at][new], parts, replies, first=parts)
        row = np.cumsum(new) - 1
        starts = np.zeros(len(w.starts), bool)
        if len(at):
            smallest = w.ids[at][new][row]
            starts[at] = elsewhere[row] | (smallest < w.ids[at])
        removed = tk.covered(starts, size, len(w.starts))
        gone = np.concatenate([[0], np.cumsum(removed)])[w.words]
        return pa.table(
            {
                "doc_id": texts["doc_id"],
                "n_words": np.diff(w.words).astype(np.int64),
                "n_removed": np.diff(gone).astype(np.int64),
                "kept_text": _kept_texts(w, removed),
            }
        )

    repeated = answer(chunks.ask(sketch), _merge_sketches)
    earlier = answer(chunks.ask(candidates, repeated), _find_earlier)
    return chunks.finish(cut, both(repeated, earlier, parts), RESULT)
