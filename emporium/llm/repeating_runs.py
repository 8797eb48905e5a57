"""Stretches of a text that repeat the same few words over and over.

A run is a stretch of words with smallest period q (words q apart are identical)
that no neighbouring word extends.  Runs are found while words are appended, by
catchers over completed blocks of 8, 16, 32, ... words: a catcher waits for its
block to come again one to two block lengths later.  Each appended word completes
one suffix for every block size, which is compared with the catchers in its reach.
When a block returns, the words before and after it are compared as far as they
agree; if that makes a square (two periods), the square is reported, and squares
with the same start and period merge into one run.

numpy advances the catchers over all words appended together, so the words of many
documents, with a border between documents that equals no word, cost a few array
operations for each block size.

Null and empty texts have no words and no runs.  Repeated rows are documents like
any others.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from emporium.llm import text_keys as tk

#: A run has this many words at least, and this many periods.
SHORTEST, PERIODS = 24, 3
#: A run of SHORTEST words with a period of 8 or less holds a whole block of 8 words and its return.
SMALLEST_BLOCK = 8
#: Texts are searched in pieces of about this many bytes; a longer text is a piece of its own.
PIECE_BYTES = 1_000_000

U64 = np.uint64
_BASE = U64(0xD6E8FEB86659FD93)

RESULT = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


class RunFinder:
    """The runs in a stream of words, each given as a 64-bit fingerprint."""

    def __init__(self):
        self.words = np.zeros(0, U64)
        self._sums = np.zeros(1, U64)
        self._powers = np.ones(1, U64)
        #: start, end and period of every square so far, grown as far as the words allow
        self._found = np.zeros((0, 3), np.int64)

    def append(self, words: np.ndarray) -> None:
        """Advance all catchers over further words."""
        before = len(self.words)
        self.words = np.concatenate([self.words, words])
        steps = np.full(len(self.words) + 1, _BASE)
        steps[0] = 1
        self._powers = np.cumprod(steps, dtype=U64)
        self._sums = np.concatenate([[U64(0)], np.cumsum(self.words * self._powers[:-1], dtype=U64)])
        still_open = self._found[:, 1] == before
        start, _, period = self._found[still_open].T
        self._found = np.concatenate([self._found[~still_open], self._squares(start, period)])
        size = SMALLEST_BLOCK
        while size < len(self.words):
            suffixes = np.arange(max(0, before - size + 1), len(self.words) - size + 1)
            for blocks_back in (0, 1) if size == SMALLEST_BLOCK else (1,):
                block = (suffixes // size - blocks_back) * size
                apart = suffixes - block
                possible = (block >= 0) & (apart > 0)
                block, apart = block[possible], apart[possible]
                back = self._same(block, apart, size)
                self._report(block[back], apart[back], size)
            size *= 2

    def runs(self) -> np.ndarray:
        """Rows of start, end and period, by start and period."""
        order = np.lexsort((self._found[:, 2], self._found[:, 1], self._found[:, 0]))
        found = self._found[order]
        # A stretch also has the multiples of its period; the least comes first.
        new = np.ones(len(found), bool)
        new[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
        found = found[new]
        length = found[:, 1] - found[:, 0]
        found = found[(length >= SHORTEST) & (length >= PERIODS * found[:, 2])]
        return found[np.lexsort((found[:, 2], found[:, 0]))]

    def _same(self, at: np.ndarray, apart: np.ndarray, length: int) -> np.ndarray:
        """Whether the ``length`` words at each position come again ``apart`` words later."""
        first = self._sums[at + length] - self._sums[at]
        return first * self._powers[apart] == self._sums[at + apart + length] - self._sums[at + apart]

    def _report(self, block: np.ndarray, apart: np.ndarray, size: int) -> None:
        """Merge the squares around returned blocks into the runs, but for those inside a run of smaller period."""
        reach = np.zeros(len(self.words) + 1, np.int64)
        np.maximum.at(reach, self._found[:, 0], self._found[:, 1])
        new = np.maximum.accumulate(reach)[block] < block + apart + size
        if new.any():
            self._found = np.unique(np.concatenate([self._found, self._squares(block[new], apart[new])]), axis=0)

    def _squares(self, at: np.ndarray, period: np.ndarray) -> np.ndarray:
        """The longest stretch of each period around a position, where it holds two periods."""
        left, right = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
        step = 1 << len(self.words).bit_length()
        while step := step // 2:
            fits = np.flatnonzero(at + right + period + step <= len(self.words))
            right[fits] += step * self._same((at + right)[fits], period[fits], step)
            fits = np.flatnonzero(at - left >= step)
            left[fits] += step * self._same((at - left)[fits] - step, period[fits], step)
        found = np.stack([at - left, at + right + period, period], axis=1)
        found = found[found[:, 1] - found[:, 0] >= 2 * period]
        return np.array([self._checked(*row) for row in np.unique(found, axis=0)], np.int64).reshape(-1, 3)

    def _checked(self, start: int, end: int, period: int) -> tuple[int, int, int]:
        """The stretch as it is by the words themselves; sums of some artificial sequences agree without them."""
        differs = np.flatnonzero(self.words[start : end - period] != self.words[start + period : end])
        if len(differs):
            cuts = np.concatenate([[-1], differs, [end - period - start]])
            longest = np.argmax(np.diff(cuts))
            start, end = start + cuts[longest] + 1, start + cuts[longest + 1] + period
        return start, end, period


def _fingerprints(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A fingerprint of every word, hashed in pieces to bound the memory of long texts."""
    out, at = np.zeros(len(starts), U64), 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + PIECE_BYTES)))
        offset = starts[at]
        out[at:to] = tk.mix(tk.RangeHash(data[offset : ends[to - 1]]).of(starts[at:to] - offset, ends[at:to] - offset))
        at = to
    return out


def _search(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The runs of one piece of documents, and their texts without the repeats."""
    data, bounds = tk.text_buffer(batch["text"])
    starts, ends, first = tk.word_ranges(data, bounds)
    doc = np.repeat(np.arange(batch.num_rows), np.diff(first))
    # Every document is followed by a border that equals no word.
    stream = tk.mix(np.arange(len(starts) + batch.num_rows, dtype=U64) + U64(1 << 63))
    place = np.arange(len(starts)) + doc
    stream[place] = _fingerprints(data, starts, ends)
    finder = RunFinder()
    finder.append(stream)
    runs = finder.runs()
    begin = first[:-1] + np.arange(batch.num_rows)  # where each document begins in the stream
    owner = np.searchsorted(begin, runs[:, 0], side="right") - 1

    step = np.zeros(len(stream) + 1, np.int64)
    np.add.at(step, runs[:, 0] + runs[:, 2], 1)
    np.add.at(step, runs[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(step)[place] == 0)
    texts = _joined(data, bounds, starts[kept], ends[kept], doc[kept])

    fields = [runs[:, 0] - begin[owner], runs[:, 1] - runs[:, 0], runs[:, 2]]
    offsets = np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype(np.int32)
    listed = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
    return pa.record_batch([batch["doc_id"], pa.array(np.diff(first).astype(np.int64)), listed, texts], ["doc_id", "n_words", "runs", "collapsed"])


def _joined(data: np.ndarray, bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray, doc: np.ndarray) -> pa.Array:
    """The given words of each document joined by one space."""
    step = np.zeros(len(data) + 1, np.int8)
    step[starts] += 1
    step[ends] -= 1
    taken = np.cumsum(step[:-1], dtype=np.int8).astype(bool)
    followed = ends[:-1][doc[:-1] == doc[1:]]
    data = data.copy()
    data[followed] = 0x20
    taken[followed] = True
    offsets = np.concatenate([[0], np.cumsum(taken)])[bounds].astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(offsets), pa.py_buffer(data[taken])).cast(pa.string())


def find_runs(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, runs (by start and period, in words from 0) and the text with each run cut to its first period."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_search, tk.pieces(batches, PIECE_BYTES))

    return docs.selectExpr("CAST(doc_id AS LONG) AS doc_id", "text").mapInArrow(search, RESULT)
