"""Vectorised fingerprints of words, byte strings and shingles.

Texts are handled as UTF-8 bytes in one numpy buffer.  A polynomial prefix hash
gives the 64-bit fingerprint of any byte range in constant time, so a batch of
texts is processed without a Python loop over words.  Texts that hold lone
surrogates cannot occur in Spark strings, so every string encodes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BYTE_VALUES = {
    seed: np.random.default_rng(seed).integers(1, 2**63, 256, dtype=np.uint64) | U64(1) for seed in (11, 12)
}

#: Word separators: space and the five ASCII controls tab, line feed, vertical tab, form feed, carriage return.
_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> U64(30))
    x = x * U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


def text_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column (null: empty) and the n + 1 offsets of its texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = column.fill_null("").cast(pa.large_binary())
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    flat = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return flat[bounds[0] : bounds[-1]], bounds - bounds[0]


def pieces(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text at most; a longer text is a batch of its own."""
    for batch in batches:
        _, bounds = text_buffer(batch["text"])
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, U64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=U64)


class RangeHash:
    """64-bit fingerprints of arbitrary ranges of one byte buffer.

    Nothing is kept for the next buffer: Python workers outlive a stage, and what they keep
    adds to the memory of every later one.
    """

    def __init__(self, data: np.ndarray, seed: int = 11):
        values = _BYTE_VALUES[seed][data]
        values *= _powers(_BASE, len(data))
        self._sums = np.zeros(len(data) + 1, U64)
        np.cumsum(values, out=self._sums[1:])
        self._inverses = _powers(pow(_BASE, -1, 2**64), len(data) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        out = self._sums[ends] - self._sums[starts]
        out *= self._inverses[starts]
        return out

    def fixed(self, length: int) -> np.ndarray:
        """Fingerprints of all ranges of one length, by start position."""
        n = len(self._sums) - length
        if n <= 0:
            return np.zeros(0, U64)
        out = self._sums[length:] - self._sums[:n]
        out *= self._inverses[:n]
        return out


def word_ranges(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the n + 1 offsets of each text's words.

    A word is a longest run of bytes that are not separators; a text's end also ends a word.
    """
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(_SEPARATOR[data], out=inside[:-1])
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    starts = np.flatnonzero(inside & (~before | cut))
    ends = np.flatnonzero(before & (~inside | cut))
    return starts, ends, np.searchsorted(starts, bounds)


def sequence_keys(words: np.ndarray, size: int) -> np.ndarray:
    """Fingerprints of every run of ``size`` consecutive word fingerprints, by its first word."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, U64)
    out = np.zeros(n, U64)
    for k in range(size):
        out *= U64(0xD6E8FEB86659FD93)
        out += words[k : k + n]
    return mix(out)


def runs_inside(offsets: np.ndarray, size: int, total: int) -> np.ndarray:
    """Which of the ``total`` run starts keep ``size`` items inside one text with these item offsets."""
    ok = np.zeros(max(total, 0), bool)
    if total <= 0:
        return ok
    step = np.zeros(offsets[-1] + 1, np.int64)
    last = offsets[1:] - size + 1
    long = last > offsets[:-1]
    np.add.at(step, offsets[:-1][long], 1)
    np.add.at(step, last[long], -1)
    return np.cumsum(step)[:total] > 0


def covered(starts: np.ndarray, size: int, total: int) -> np.ndarray:
    """Which of ``total`` positions lie in a range of ``size`` that begins at one of the flagged starts."""
    step = np.zeros(total + 1, np.int32)
    at = np.flatnonzero(starts)
    step[at] += 1
    step[at + size] -= 1
    return np.cumsum(step[:-1]) > 0
