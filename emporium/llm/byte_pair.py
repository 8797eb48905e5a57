"""Byte-level BPE encoding and decoding of a corpus.

A text is cut into words by the tokenizer's split pattern, and every word is
encoded by itself: starting from its single bytes, a fold merges the neighbours
whose joint piece has the lowest rank until no two form a piece.

Most occurrences are of few distinct words.  The ``COMMON_WORDS`` most frequent
words of the whole corpus are encoded once, by Spark's higher-order functions over
arrays of their bytes, with the ranks as a literal in the plan: an array of small
maps, addressed by a checksum of the piece.  Their ids go to every task.  All other
words are merged where they stand, by the same rule, since that fold takes about
0.1 ms a word as a Spark expression and a tenth of it in Python.  No text is
shuffled, and what tasks receive does not grow with the corpus.  Decoding looks up
each id's bytes and concatenates them, again as a Spark expression.

Bytes are written as characters U+0000 to U+00FF inside the Spark fold, since map
keys must be strings.  Null texts are empty and have no ids.  Repeated rows are
encoded each, an empty table gives an empty result, and input columns keep to a
struct.
"""

from __future__ import annotations

import base64
import heapq
import json
import os
import re
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The split pattern of the rank files, with white space spelled out as Unicode defines it.
SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{IsWhite_Space}\p{L}\p{N}]+"
    r"|\p{IsWhite_Space}+(?!\P{IsWhite_Space})|\p{IsWhite_Space}+"
)
#: The same for texts of ASCII characters alone, which the standard library splits faster.
ASCII_SPLIT = r"'(?:[stmd]|re|ve|ll)| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+"
COMMON_WORDS = 100_000
#: Ids of other words that a task remembers; it starts afresh when there are more.
MEMORY_WORDS = 300_000
#: Bytes of the longest word whose merges are searched for in a list.
SHORT_WORD = 64
_BUCKETS = 1 << 16


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Pieces and their ids from a rank file: a base64 piece and its rank on each line."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in (line.split() for line in lines if line.strip())}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value standing in the plan, and being computed, only once."""
    return F.get(F.transform(F.array(value), body), 0)


def _literal_map(entries: Iterable[tuple[str, object]], value_type: str) -> Column:
    """A literal with many string keys: buckets by checksum, so that a look-up reads only a few keys."""
    buckets: list[dict[str, object]] = [{} for _ in range(_BUCKETS)]
    for key, value in entries:
        buckets[zlib.crc32(key.encode()) % _BUCKETS][key] = value
    return F.from_json(F.lit(json.dumps(buckets)), f"array<map<string,{value_type}>>")


@contextmanager
def _short_plan_texts(spark: SparkSession) -> Iterator[None]:
    """Cut the descriptions of plans that Spark keeps on the driver; each would hold the literal ranks many times."""
    setting = "spark.sql.maxPlanStringLength"
    before = spark.conf.get(setting)
    spark.conf.set(setting, 10_000)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def _look_up(literal: Column, key: Column) -> Column:
    bucket = F.pmod(F.crc32(F.encode(key, "UTF-8")), F.lit(_BUCKETS)).cast("int")
    return F.try_element_at(F.get(literal, bucket), key)


def fold_word(word: Column, ranks: Column) -> Column:
    """The ids of one word: repeatedly merge the first pair with the lowest rank."""
    none = F.array().cast("array<int>")

    def rank(piece: Column) -> Column:
        return _look_up(ranks, piece)

    def merge(state: Column, _: Column) -> Column:
        parts, pairs = state["parts"], state["pairs"]

        def at_lowest(at: Column) -> Column:  # from 1; null when nothing merges
            joined = F.concat(F.get(parts, at - 1), F.get(parts, at))
            before = F.when(at > 1, F.array(rank(F.concat(F.get(parts, at - 2), joined)))).otherwise(none)
            after = F.when(at < F.size(pairs), F.array(rank(F.concat(joined, F.get(parts, at + 1))))).otherwise(none)
            size = F.size(parts)
            return F.when(at.isNull(), state).otherwise(
                F.struct(
                    F.concat(F.slice(parts, F.lit(1), at - 1), F.array(joined), F.slice(parts, at + 2, size)).alias("parts"),
                    F.concat(
                        F.slice(pairs, F.lit(1), F.greatest(at - 2, F.lit(0))), before, after, F.slice(pairs, at + 2, size)
                    ).alias("pairs"),
                )
            )

        return _let(F.array_position(pairs, F.array_min(pairs)).cast("int"), at_lowest)

    def fold(as_bytes: Column) -> Column:
        length = F.length(as_bytes)
        places = F.sequence(F.lit(1), length)
        parts = F.transform(places, lambda i: F.substring(as_bytes, i, F.lit(1)))
        pairs = F.transform(F.slice(places, F.lit(1), length - 1), lambda i: rank(F.substring(as_bytes, i, F.lit(2))))
        start = F.struct(parts.alias("parts"), pairs.alias("pairs"))
        folded = F.aggregate(pairs, start, merge, lambda state: F.transform(state["parts"], rank))
        return _let(rank(as_bytes), lambda whole: F.when(whole.isNotNull(), F.array(whole)).otherwise(folded))

    return _let(F.decode(F.encode(word, "UTF-8"), "ISO-8859-1"), fold)


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one word."""
    if word in ranks:
        return [ranks[word]]
    return _merge_by_list(word, ranks) if len(word) <= SHORT_WORD else _merge_by_heap(word, ranks)


def _merge_by_list(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merges found by a search through all pairs, the quickest way for few of them."""
    none = 1 << 32  # above every id
    parts = [word[i : i + 1] for i in range(len(word))]
    pairs = [ranks.get(word[i : i + 2], none) for i in range(len(word) - 1)]
    while pairs and (lowest := min(pairs)) < none:
        at = pairs.index(lowest)
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
        del pairs[at]
        if at:
            pairs[at - 1] = ranks.get(parts[at - 1] + parts[at], none)
        if at < len(pairs):
            pairs[at] = ranks.get(parts[at] + parts[at + 1], none)
    return [ranks[part] for part in parts]


def _merge_by_heap(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merges taken from a heap, so that very long words stay cheap."""
    size = len(word)
    ends, before = list(range(1, size + 1)), list(range(-1, size))
    merges: list[tuple[int, int, int]] = []

    def offer(start: int) -> None:
        if start >= 0 and ends[start] < size:
            end = ends[ends[start]]
            rank = ranks.get(word[start:end])
            if rank is not None:
                heapq.heappush(merges, (rank, start, end))

    for start in range(size - 1):
        offer(start)
    while merges:
        _, start, end = heapq.heappop(merges)
        middle = ends[start]
        if not 0 < middle < size or ends[middle] != end:
            continue  # one of the two parts has merged with another since
        ends[start], ends[middle] = end, 0
        if end < size:
            before[end] = start
        offer(start)
        offer(before[start])
    ids, at = [], 0
    while at < size:
        ids.append(ranks[word[at : ends[at]]])
        at = ends[at]
    return ids


class _PackedIds(dict):
    """A task's memory of words and their packed ids: the common words, and others as they come."""

    def __init__(self, ranks: dict[bytes, int], common: pa.Table):
        words = zip(common["word"].to_pylist(), common["ids"].to_pylist())
        super().__init__((word, struct.pack(f"<{len(ids)}I", *ids)) for word, ids in words)
        self._ranks, self._rare = ranks, []

    def __missing__(self, word: str) -> bytes:
        if len(self._rare) >= MEMORY_WORDS:
            for rare in self._rare:
                del self[rare]
            self._rare.clear()
        ids = merge_word(word.encode(), self._ranks)
        packed = self[word] = struct.pack(f"<{len(ids)}I", *ids)
        self._rare.append(word)
        return packed


class BytePairs:
    """Encoder and decoder for one rank file."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    def common_words(self, texts: DataFrame, count: int = COMMON_WORDS) -> pa.Table:
        """The ids of the most frequent words of a corpus, ``count`` at most."""
        ranks = _literal_map(((piece.decode("latin-1"), rank) for piece, rank in self.ranks.items()), "int")
        words = texts.select(F.explode(split_words(F.col("text"))).alias("word")).groupBy("word").count()
        common = words.orderBy(F.desc("count"), "word").limit(count).repartition(12, "word")
        encoded = common.select("word", _let(ranks, lambda ranks: fold_word(F.col("word"), ranks)).alias("ids"))
        with _short_plan_texts(texts.sparkSession):
            return encoded.toArrow()

    def encode(self, docs: DataFrame, common: int = COMMON_WORDS) -> DataFrame:
        """Each input row as the struct ``doc``, with the ``ids`` of its text.

        ``packed`` holds the same ids as unsigned 32-bit integers, least significant byte first.
        """
        shared = docs.sparkSession.sparkContext.broadcast((self.ranks, self.common_words(docs, common)))

        def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ranks, common_ids = shared.value
            any_words = regex.compile(SPLIT.replace("IsWhite_Space", "White_Space")).findall
            ascii_words = re.compile(ASCII_SPLIT, re.ASCII).findall

            def ids_of(text: str) -> bytes:
                words = ascii_words(text) if text.isascii() else any_words(text)
                return b"".join(map(packed_ids.__getitem__, words))

            packed_ids = _PackedIds(ranks, common_ids)
            for batch in batches:
                for row in range(0, batch.num_rows, 256):
                    part = batch.slice(row, 256)
                    packed = [ids_of(text or "") for text in part["text"].to_pylist()]
                    offsets = np.cumsum([0, *map(len, packed)]) // 4
                    flat = np.frombuffer(b"".join(packed), "<i4")
                    ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat, pa.int32()))
                    yield pa.RecordBatch.from_arrays([part["doc"], ids, pa.array(packed, pa.binary())], ["doc", "ids", "packed"])

        rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), "text")
        return rows.mapInArrow(
            encoded, T.StructType([rows.schema["doc"]]).add("ids", T.ArrayType(T.IntegerType())).add("packed", T.BinaryType())
        )

    def decode(self, ids: Column) -> Column:
        """The bytes that ids stand for."""
        pieces: list[str | None] = [None] * (max(self.ranks.values()) + 1)
        for piece, rank in self.ranks.items():
            pieces[rank] = piece.hex()
        by_id = F.from_json(F.lit(json.dumps(pieces)), "array<string>")
        return F.unhex(F.array_join(_let(by_id, lambda table: F.transform(ids, lambda i: F.get(table, i))), ""))


def split_words(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(SPLIT), F.lit(0))
