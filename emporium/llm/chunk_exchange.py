"""Questions from chunks of documents to ranges of keys, and the answers back.

To learn which fingerprints of a text occur elsewhere, whole texts need not meet.
Documents are dealt into chunks of bounded size.  A chunk sends its sorted
fingerprints, packed into one binary value per key range; each range is answered
by one task that sees every chunk's values for it; the answers return to the
chunk they concern.  Chunks are hashed by ``doc_id``, so the shuffled texts serve
every round of questions.

Both chunks and key ranges are evenly filled whatever the texts hold: a string
that occurs in a third of all documents is one key per chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: UTF-8 bytes of text in a chunk, on average.  A task holds some fifty times a chunk's words in memory.
CHUNK_BYTES = 6_000_000

PACKED = "part int, chunk int, packed binary"


class Chunks:
    """A table's doc_id and text in chunks, with the rounds of questions that may be asked about them."""

    def __init__(self, docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, carry: bool = False):
        """With ``carry``, whole input rows travel along as the struct ``row``."""
        size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
        self.count = max(1, -(-size // chunk_bytes))
        self.bytes = size
        self.rows = docs.select(
            F.pmod(F.xxhash64("doc_id"), F.lit(self.count)).cast("int").alias("chunk"),
            F.col("doc_id").cast("long").alias("doc_id"),
            "text",
            *([F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")] if carry else []),
        )

    def ask(self, question: Callable[[pa.Table, dict[int, bytes]], dict[int, bytes]], answers: DataFrame | None = None) -> DataFrame:
        """Send what ``question(texts, answers so far)`` packs for each key range."""

        def pack(texts: pa.Table, replies: dict[int, bytes]) -> pa.Table:
            if not texts.num_rows:
                return pa.table({"part": pa.array([], pa.int32()), "chunk": pa.array([], pa.int32()), "packed": pa.array([], pa.binary())})
            packed = question(texts, replies)
            chunk = texts["chunk"][0].as_py()
            return pa.table(
                {
                    "part": pa.array(packed.keys(), pa.int32()),
                    "chunk": pa.array([chunk] * len(packed), pa.int32()),
                    "packed": pa.array(packed.values(), pa.binary()),
                }
            )

        return self._each(pack, answers, PACKED)

    def finish(self, result: Callable[[pa.Table, dict[int, bytes]], pa.Table], answers: DataFrame, schema: str | T.StructType) -> DataFrame:
        """The rows that ``result(texts, answers)`` makes of each chunk."""
        empty = self.rows.sparkSession.createDataFrame([], schema).toArrow()

        def rows(texts: pa.Table, replies: dict[int, bytes]) -> pa.Table:
            return result(texts, replies) if texts.num_rows else empty

        return self._each(rows, answers, schema)

    def _each(self, work: Callable, answers: DataFrame | None, schema: str) -> DataFrame:
        chunks = self.rows.groupBy("chunk")
        if answers is None:
            return chunks.applyInArrow(lambda texts: work(texts, {}), schema)

        def joined(texts: pa.Table, replies: pa.Table) -> pa.Table:
            return work(texts, dict(zip(replies["part"].to_pylist(), replies["packed"].to_pylist())))

        return chunks.cogroup(answers.groupBy("chunk")).applyInArrow(joined, schema)


def answer(questions: DataFrame, reply: Callable[[list[bytes]], list[bytes]]) -> DataFrame:
    """For each key range, ``reply`` gets every chunk's packed keys and gives one answer to each chunk."""

    def replies(asked: pa.Table) -> pa.Table:
        asked = asked.sort_by("chunk")
        return pa.table(
            {"part": asked["part"], "chunk": asked["chunk"], "packed": pa.array(reply(asked["packed"].to_pylist()), pa.binary())}
        )

    return questions.groupBy("part").applyInArrow(replies, PACKED)


def both(first: DataFrame, second: DataFrame, parts: int) -> DataFrame:
    """Two rounds of answers at once; the second one's ranges are numbered from ``parts`` on."""
    return first.union(second.select((F.col("part") + parts).alias("part"), "chunk", "packed"))


def range_flags(keys: np.ndarray, parts: int, replies: dict[int, bytes], first: int = 0) -> np.ndarray:
    """The answered flag of each sorted key."""
    flags = [flags_of(replies[first + part], b - a) for part, a, b in key_ranges(keys, parts)]
    return np.concatenate(flags) if flags else np.zeros(0, bool)


def range_start(part: int, parts: int) -> np.uint64:
    """The smallest key of a range, the key space cut into equal ranges."""
    return np.uint64(part * ((1 << 64) // parts + 1))


def key_ranges(keys: np.ndarray, parts: int) -> Iterator[tuple[int, int, int]]:
    """(range, from, to) of the non-empty ranges in sorted 64-bit keys."""
    starts = np.array([range_start(part, parts) for part in range(1, parts)], np.uint64)
    cuts = np.searchsorted(keys, starts)
    cuts = np.concatenate([[0], cuts, [len(keys)]]).astype(int)
    for part in range(parts):
        if cuts[part + 1] > cuts[part]:
            yield part, cuts[part], cuts[part + 1]


def bits(flags: np.ndarray) -> bytes:
    return np.packbits(flags).tobytes()


def flags_of(packed: bytes, n: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(packed, np.uint8), count=n).astype(bool)


def hit(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which ``keys`` are among the sorted ones."""
    if not len(sorted_keys):
        return np.zeros(len(keys), bool)
    at = np.searchsorted(sorted_keys, keys)
    at[at == len(sorted_keys)] = 0
    return sorted_keys[at] == keys
