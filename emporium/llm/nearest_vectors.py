"""Exact search for the highest inner products by vector approximation.

Components become integers, ``floor(64 * x)``.  Each block of vectors keeps a
coarse copy in which every component is known only to lie in a cell of
``CELL`` neighbouring integers.  Scanning the cells gives an upper and a lower
bound of each score; the exact vectors are then read in the order of their upper
bounds until no unread one can reach the k best.

Queries and candidates meet in blocks of bounded size, one task per pair of
blocks, and each task passes on at most k rows a query.

Vectors that are null, empty or hold a null or non-finite component take no part,
nor do rows without an id.  Only vectors of equal length are compared.  A row is
no candidate for a query with its own id; of several query rows with one id the
smallest vector is used.  An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 64
CELL = 4
QUERY_BLOCK = 512
CANDIDATE_BLOCK = 16384


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    values = np.asarray(flat.flatten().to_numpy(zero_copy_only=False), np.float64)
    return values.reshape(len(flat), -1)


def best_in_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query id, candidate id and score of the k best candidates of each query, ties to the smaller id."""
    low = np.floor(vectors / CELL) * CELL
    middle = (low + (CELL - 1) / 2).T
    out_q, out_v, out_s = [], [], []
    for q, query in enumerate(queries):
        # Half a cell's width in every component bounds what the coarse copy can be off by.
        if q % 64 == 0:
            coarse = queries[q : q + 64] @ middle
            coarse[query_ids[q : q + 64, None] == ids] = -np.inf
        about, slack = coarse[q % 64], np.abs(query).sum() * (CELL - 1) / 2
        certain = np.partition(about, len(ids) - k)[len(ids) - k] - slack if len(ids) > k else -np.inf
        open_ = np.flatnonzero((about + slack >= certain) & (about > -np.inf))
        open_ = open_[np.argsort(-about[open_], kind="stable")]
        scores, done, kth = np.zeros(0), 0, -np.inf
        while done < len(open_) and about[open_[done]] + slack >= kth:
            step = open_[done : done + 4 * k]
            scores = np.concatenate([scores, vectors[step] @ query])
            done += len(step)
            if len(scores) >= k:
                kth = np.partition(scores, len(scores) - k)[len(scores) - k]
        read = open_[:done]
        best = np.lexsort((ids[read], -scores))[:k]
        out_q.append(np.full(len(best), query_ids[q]))
        out_v.append(ids[read[best]])
        out_s.append(scores[best])
    if not out_q:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(out_q), np.concatenate(out_v), np.concatenate(out_s).astype(np.int64)


def top_scores(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """For every row chosen by ``is_query``: the k best other rows as (query_id, rank, vec_id, score)."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite).select(
        F.col("vec_id").cast("long").alias("id"), whole.alias("v"), F.size("embedding").alias("length"), is_query.alias("asks")
    )
    sizes = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if("asks").alias("asked")).first()
    candidate_blocks, query_blocks = -(-sizes["n"] // CANDIDATE_BLOCK) or 1, -(-sizes["asked"] // QUERY_BLOCK) or 1

    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return df.select(
            "id", "v", "length",
            F.pmod(F.xxhash64("id"), F.lit(own_blocks)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))).alias(other),
        ).groupBy("length", "query_block", "candidate_block")

    queries = rows.where("asks").groupBy("id", "length").agg(F.min("v").alias("v"))
    asked = dealt(queries, "query_block", query_blocks, "candidate_block", candidate_blocks)
    offered = dealt(rows, "candidate_block", candidate_blocks, "query_block", query_blocks)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = (np.zeros(0, np.int64),) * 3
        if left.num_rows and right.num_rows:
            found = best_in_block(
                left["id"].to_numpy(), _matrix(left["v"]), right["id"].to_numpy(), _matrix(right["v"]), k
            )
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found)))

    found = asked.cogroup(offered).applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
