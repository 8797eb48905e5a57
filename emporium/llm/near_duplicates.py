"""Groups of near-duplicate documents by fast similarity sketching.

A document is the set of its distinct shingles, runs of some words each, in lower
case for A-Z.  Two documents are linked when their sets overlap by a given percentage
or more of their union, and linked documents form groups.

1. Each set gets a sketch of coordinates, in bands of some rows.  A round hashes every
   shingle to one coordinate, where the smallest hash stays; coordinates still empty
   are filled by later rounds, and from round t on, round t + i puts all shingles
   into coordinate i, so every coordinate fills.  Two sets agree in a coordinate
   with a probability of their similarity, concentrated as with independent hashes,
   at a cost that hardly grows with the number of coordinates.
2. Documents with equal sets form one class, which stands for all its copies.
3. Classes that agree in a whole band are candidates: each links to the smallest id
   of its bucket.  Bands and rows follow the percentage asked for: a pair that just
   reaches it misses all bands at most once in four million times.  Connected
   candidates form a family.
4. Within a family, links are confirmed on the full sets.  The search walks from one
   set to its linked ones and compares each only with those not reached yet, so a
   group of many similar texts costs little more than its size.  A family too large
   for one task is compared in pairs of blocks.

Documents without words are linked with nothing.  Null ids take no part and are
kept.  Rows that share an id count as one document.  An empty table gives an empty
result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm import text_keys as tk
from emporium.llm.components import connected_components, stored

SHINGLE = 3
SIMILARITY = 85
#: How often a pair that just reaches the similarity may share no band.
MISSED = 1 / 4_000_000
#: Shingles of a family that one block holds; a task compares two blocks.
BLOCK_SHINGLES = 1_000_000
#: Texts are read in pieces of about this many bytes.
PIECE_BYTES = 4_000_000


def banding(similarity: int) -> tuple[int, int]:
    """Number of bands, and rows of each, that find pairs of this similarity in percent."""
    share = similarity / 100
    rows = max((n for n in range(1, 9) if share**n >= 0.25), default=1)
    return math.ceil(math.log(MISSED) / math.log1p(-min(share**rows, 0.99))), rows


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle fingerprints of each text, ascending, in one array with its n + 1 offsets."""
    data, bounds = tk.text_buffer(texts)
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    starts, ends, words = tk.word_ranges(data, bounds)
    hashed = tk.mix(tk.RangeHash(data).of(starts, ends))
    runs = tk.sequence_keys(hashed, size)
    sets = []
    for a, b in zip(words[:-1], words[1:]):
        if b - a >= size:
            sets.append(np.unique(runs[a : b - size + 1]))
        else:
            sets.append(tk.sequence_keys(hashed[a:b], b - a) + np.uint64(b - a) if b > a else hashed[:0])
    offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)
    return (np.concatenate(sets) if sets else hashed[:0]), offsets


def sketches(items: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """One row of ``size`` coordinates for each non-empty set."""
    out = np.zeros((len(offsets) - 1, size), np.uint64)
    open_ = np.flatnonzero(np.diff(offsets))
    counts = np.diff(offsets)[open_]
    filled = np.zeros((len(open_), size), bool)
    for turn in range(2 * size):
        if not len(open_):
            break
        row = np.repeat(np.arange(len(open_)), counts)
        hashed = tk.mix(items + np.uint64((turn * 0x9E3779B97F4A7C15 + 1) % 2**64))
        at = (hashed >> np.uint64(32)) % np.uint64(size) if turn < size else np.full(len(items), turn - size, np.uint64)
        least = np.full(len(open_) * size, np.iinfo(np.uint64).max, np.uint64)
        np.minimum.at(least, row * size + at.astype(np.int64), tk.mix(hashed))
        least = least.reshape(-1, size)
        new = ~filled & (least != np.iinfo(np.uint64).max)
        out[open_] = np.where(new, least, out[open_])
        filled |= new
        left = ~filled.all(axis=1)
        items = items[left[row]]
        open_, counts, filled = open_[left], counts[left], filled[left]
    return out


def _marks(batches: Iterator[pa.RecordBatch], shingle: int, n_bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    """Set size, a 128-bit name of the set, and its bands."""
    for batch in tk.pieces(batches, PIECE_BYTES):
        items, offsets = shingle_sets(batch["text"], shingle)
        coordinates = sketches(items, offsets, n_bands * rows).reshape(-1, n_bands, rows)
        bands = np.zeros(coordinates.shape[:2], np.uint64)
        for row in range(rows):
            bands = tk.mix(bands + coordinates[:, :, row])
        bands = tk.mix(bands + np.arange(n_bands, dtype=np.uint64))
        names = [
            np.diff(np.concatenate([[np.uint64(0)], np.cumsum(tk.mix(items + np.uint64(salt)), dtype=np.uint64)])[offsets])
            for salt in (1, 2)
        ]
        flat = pa.array(bands.ravel().view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [
                batch["doc_id"],
                pa.array(np.diff(offsets)),
                pa.array(names[0].view(np.int64)),
                pa.array(names[1].view(np.int64)),
                pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, n_bands, dtype=np.int32)), flat),
            ],
            ["doc_id", "n_shingles", "name_1", "name_2", "bands"],
        )


def _family_sets(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in tk.pieces(batches, PIECE_BYTES):
        items, offsets = shingle_sets(batch["text"], shingle)
        packed = [items[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["family"], batch["blocks"], pa.array(packed, pa.binary())],
            ["doc_id", "family", "blocks", "shingles"],
        )


def linked_sets(sets: list[np.ndarray], similarity: int) -> np.ndarray:
    """For each set, the index of the first set of its group of linked ones."""
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    own = np.split(codes, np.cumsum(sizes)[:-1])
    group = np.full(len(sets), -1)
    rest, rest_codes = np.arange(len(sets)), codes
    marked = np.zeros(codes.max(initial=-1) + 1, np.int32)
    for first in range(len(sets)):
        if group[first] >= 0:
            continue
        group[first], queue = first, [first]
        while queue:
            pivot = queue.pop()
            waiting = group[rest] < 0
            if waiting.sum() < 0.8 * len(rest):
                rest_codes = rest_codes[np.repeat(waiting, sizes[rest])]
                rest = rest[waiting]
            if not len(rest):
                break
            marked[own[pivot]] = 1
            shared = np.add.reduceat(marked[rest_codes], np.cumsum(sizes[rest]) - sizes[rest])
            marked[own[pivot]] = 0
            near = rest[100 * shared >= similarity * (sizes[rest] + sizes[pivot] - shared)]
            near = near[group[near] < 0]
            group[near] = first
            queue.extend(near.tolist())
    return group


def _confirmed(rows: pa.Table, similarity: int) -> pa.Table:
    sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"].to_pylist()]
    ids, group = rows["doc_id"].to_numpy(), linked_sets(sets, similarity)
    linked = group != np.arange(len(ids))
    return pa.table({"a": ids[linked], "b": ids[group[linked]]})


def duplicate_groups(docs: DataFrame, shingle: int = SHINGLE, similarity: int = SIMILARITY) -> DataFrame:
    """doc_id, n_shingles, component_id (the smallest id of the document's group) and kept for every document.

    ``shingle`` is the number of words in a shingle, ``similarity`` the percentage that links two documents.
    """
    n_bands, rows = banding(similarity)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    marks = stored(
        texts.mapInArrow(
            lambda batches: _marks(batches, shingle, n_bands, rows),
            "doc_id long, n_shingles long, name_1 long, name_2 long, bands array<long>",
        ),
        "set-marks",
    )
    classes = stored(
        marks.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("name_1", "name_2")
        .agg(F.min("doc_id").alias("class_id"), F.max("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")),
        "set-classes",
    )
    banded = classes.select("class_id", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("class_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    candidates = banded.join(buckets, "band").select(F.col("class_id").alias("a"), F.col("first").alias("b"))
    families = connected_components(candidates).withColumnRenamed("component", "family")

    members = families.join(classes.select(F.col("class_id").alias("id"), "n_shingles"), "id")
    blocks = members.groupBy("family").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    chosen = stored(members.join(blocks, "family").select(F.col("id").alias("doc_id"), "family", "blocks").distinct(), "families")
    sets = texts.join(chosen, "doc_id").mapInArrow(
        lambda batches: _family_sets(batches, shingle), "doc_id long, family long, blocks int, shingles binary"
    )
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    paired = sets.where(F.length("shingles") > 0).withColumn("own", own).withColumn(
        "other", F.explode(F.when(F.col("blocks") > 1, F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: b != F.col("own"))).otherwise(F.array(F.lit(0))))
    )
    tasks = paired.select("doc_id", "shingles", "family", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))
    links = tasks.groupBy("family", "x", "y").applyInArrow(lambda pair: _confirmed(pair, similarity), "a long, b long")

    # Copies link to their class, so one search over both kinds of links names every group.
    same = marks.where("doc_id IS NOT NULL").join(classes.drop("bands", "n_shingles"), ["name_1", "name_2"])
    copies = same.where("doc_id > class_id").select(F.col("doc_id").alias("a"), F.col("class_id").alias("b"))
    groups = connected_components(links.union(copies))
    component = F.coalesce("component", "doc_id")
    return marks.join(groups, F.col("doc_id") == F.col("id"), "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def keep_one_of_each(docs: DataFrame, shingle: int = SHINGLE, similarity: int = SIMILARITY) -> DataFrame:
    """The documents without those that stand behind another one of their group, with all their columns."""
    behind = duplicate_groups(docs, shingle, similarity).where("NOT kept").select("doc_id").distinct()
    return docs.join(behind, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
