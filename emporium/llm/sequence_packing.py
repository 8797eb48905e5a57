"""Token ids of a corpus packed into rows of equal length, ready for binary output.

Each task encodes its documents and packs them by best fit, longest first: a piece
goes into the open row with the least room that still takes it, found in a segment
tree over the possible amounts of room.  A document longer than a row is split into
full rows and a rest, losing nothing.  Rows hold ids as unsigned 16-bit integers
(32-bit for larger vocabularies), padded at the end.

``positions`` holds the position of each id within its segment, from 0 at each start, as
unsigned 16-bit integers (32-bit for rows of more than 65,536 ids); padding has 0.
``ends`` are the cumulative segment lengths, from 0.  ``doc_ids`` and ``offsets`` say
which document a segment belongs to and at which of its tokens it starts, so texts can
be put together again.

Null and empty texts have no tokens and take no place.  Repeated rows are packed
each; null ids stay null; other input columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

ROW_TOKENS = 2048
#: Tokens that are packed together; more leave less padding and take more memory.
PACK_TOKENS = 4_000_000

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

ROWS = "ids binary, positions binary, n_tokens int, ends array<int>, doc_ids array<long>, offsets array<long>"


class RoomTree:
    """Open rows by free room, with a segment tree that finds the least sufficient room."""

    def __init__(self, most: int):
        self.size = 1 << most.bit_length()
        self.open = [0] * (2 * self.size)
        self.rows: list[list[int]] = [[] for _ in range(most + 1)]

    def _count(self, room: int, change: int) -> None:
        node = room + self.size
        while node:
            self.open[node] += change
            node >>= 1

    def add(self, row: int, room: int) -> None:
        self.rows[room].append(row)
        self._count(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return the row with the least room of ``need`` or more, and its room."""
        node = need + self.size
        if not self.open[node]:
            while node > 1 and (node & 1 or not self.open[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if self.open[2 * node] else 2 * node + 1
        room = node - self.size
        self._count(room, -1)
        return self.rows[room].pop(), room


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Items of each row, longest item first; no length exceeds the capacity."""
    tree, rows = RoomTree(capacity), []
    for item in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[item])
        found = tree.take(need)
        if found is None:
            rows.append([])
            found = len(rows) - 1, capacity
        rows[found[0]].append(item)
        tree.add(found[0], found[1] - need)
    return rows


def _packed(tokens: list[np.ndarray], ids: list[int | None], capacity: int, kind: type, padding: int) -> pa.RecordBatch:
    pieces = [(doc, at) for doc, t in enumerate(tokens) for at in range(0, len(t), capacity)]
    lengths = np.array([min(capacity, len(tokens[doc]) - at) for doc, at in pieces], np.int64)
    columns: list[list] = [[] for _ in range(6)]
    places = np.uint16 if capacity <= 1 << 16 else np.uint32
    for row in best_fit(lengths, capacity):
        positions = np.zeros(capacity, places)
        line, ends = np.full(capacity, padding, kind), np.concatenate([[0], np.cumsum(lengths[row])])
        for item, start, end in zip(row, ends, ends[1:]):
            doc, at = pieces[item]
            line[start:end] = tokens[doc][at : at + end - start]
            positions[start:end] = np.arange(end - start)
        for column, value in zip(
            columns,
            (line.tobytes(), positions.tobytes(), int(ends[-1]), ends, [ids[pieces[i][0]] for i in row], [pieces[i][1] for i in row]),
        ):
            column.append(value)
    kinds = (pa.binary(), pa.binary(), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64()))
    names = ("ids", "positions", "n_tokens", "ends", "doc_ids", "offsets")
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def pack_tokens(docs: DataFrame, ranks: dict[bytes, int], row_tokens: int = ROW_TOKENS) -> DataFrame:
    """Rows of ``row_tokens`` ids each that hold every token of every document once; padding is the first free id."""
    padding = max(ranks.values()) + 1
    kind = np.uint16 if padding < 1 << 16 else np.uint32
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=shared.value, special_tokens={})
        tokens, ids, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                if text.as_py():
                    tokens.append(np.array(coder.encode_ordinary(text.as_py()), kind))
                    ids.append(doc_id.as_py())
                    held += len(tokens[-1])
                if held >= PACK_TOKENS:
                    yield _packed(tokens, ids, row_tokens, kind, padding)
                    tokens, ids, held = [], [], 0
        if tokens:
            yield _packed(tokens, ids, row_tokens, kind, padding)

    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(pack, ROWS)
