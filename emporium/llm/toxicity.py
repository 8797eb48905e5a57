"""Toxicity scores from averaged subword embeddings.

A text is the bag of its words' character n-grams, each with an embedding shared by
all words that contain it, so a misspelt or inflected insult still scores.  The
embeddings are averaged and fed to a linear softmax; both are trained together.
Once trained, an n-gram's share in the score is a single number, which makes
scoring one table look-up for each n-gram.

The model is fitted on at most ``TRAINING_TEXTS`` labelled documents, those with
the lowest hash of their id; every document is scored whole.  Null and empty texts
have no n-grams and get the score of the bias alone.  Without usable labels the
score is 0 for all.  Labels of null or for unknown documents are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm import text_keys as tk

TRAINING_TEXTS = 6000
LENGTHS = (3, 4, 5, 6)
TABLE_BITS = 18
DIMENSIONS = 4
STEPS = 500
BATCH = 64
#: An n-gram needs this many training texts to get an embedding.
MIN_TEXTS = 5
#: Damps the steps of embeddings with hardly any gradient, those of rare n-grams.
SMOOTHING = 1e-6
PIECE_BYTES = 1_000_000

#: Bytes that words consist of: ASCII letters and digits, and all bytes of other characters.
_WORD = np.zeros(256, bool)
_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def subwords(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length: the table slot at every start, and which starts are n-grams of one word.

    An n-gram may take in the character before and after its word, which marks the word's ends.
    """
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    inner = _WORD[data]
    data = np.where(inner, data, 0x20).astype(np.uint8)
    hashed = tk.RangeHash(data)
    outside = np.concatenate([[0], np.cumsum(~inner)])
    for n in LENGTHS:
        keys = tk.mix(hashed.fixed(n)) >> np.uint64(64 - TABLE_BITS)
        starts = len(keys)
        whole = outside[n - 1 : n - 1 + starts] == outside[1 : 1 + starts]
        yield keys.astype(np.int32), whole & tk.runs_inside(bounds, n, starts)


@dataclass
class Model:
    shares: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        data, bounds = tk.text_buffer(texts)
        total, count = np.zeros(len(texts)), np.zeros(len(texts))
        for slots, valid in subwords(data, bounds):
            to = np.minimum(bounds, len(slots))
            total += np.diff(np.concatenate([[0.0], np.cumsum(np.where(valid, self.shares[slots], 0.0))])[to])
            count += np.diff(np.concatenate([[0], np.cumsum(valid)])[to])
        return 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + self.bias, -50, 50)))


def fit(texts: pa.Array, labels: np.ndarray, seed: int = 1) -> Model:
    """Train embeddings and softmax together by Adam on small batches of documents."""
    if not len(labels) or labels.min() == labels.max():
        return Model(np.zeros(1 << TABLE_BITS), -50.0 if not len(labels) or not labels.max() else 50.0)
    bags = []
    for i in range(len(texts)):
        found = np.concatenate([slots[valid] for slots, valid in subwords(*tk.text_buffer(texts.slice(i, 1)))])
        slots, counts = np.unique(found, return_counts=True)
        bags.append((slots, (counts / max(1, len(found))).astype(np.float32)))
    # N-grams of a few texts only would be learnt by heart, so they keep no embedding.
    used = np.flatnonzero(np.bincount(np.concatenate([slots for slots, _ in bags]), minlength=1 << TABLE_BITS) >= MIN_TEXTS)
    if not len(used):
        return Model(np.zeros(1 << TABLE_BITS), float(np.log(labels.mean() / (1 - labels.mean()))))
    place = np.full(1 << TABLE_BITS, -1)
    place[used] = np.arange(len(used))
    bags = [(place[slots][place[slots] >= 0], counts[place[slots] >= 0]) for slots, counts in bags]
    random = np.random.default_rng(seed)
    table = random.normal(0, 0.01, (len(used), DIMENSIONS)).astype(np.float32)
    head = random.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.log([np.mean(labels == 0), np.mean(labels == 1)]).astype(np.float32)
    weights = [table, head, bias]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    while step < STEPS:
        for rows in np.array_split(random.permutation(len(bags)), max(1, len(bags) // BATCH)):
            slots = np.concatenate([bags[r][0] for r in rows])
            share = np.concatenate([bags[r][1] for r in rows])[:, None]
            row = np.repeat(np.arange(len(rows)), [len(bags[r][0]) for r in rows])
            mean = np.stack([np.bincount(row, table[slots, d] * share[:, 0], len(rows)) for d in range(DIMENSIONS)], 1)
            logits = mean @ head + bias
            chance = np.exp(logits - logits.max(1, keepdims=True))
            error = chance / chance.sum(1, keepdims=True)
            error[np.arange(len(rows)), labels[rows]] -= 1
            error /= len(rows)
            back = (error @ head.T)[row] * share
            slope = np.stack([np.bincount(slots, back[:, d], len(used)) for d in range(DIMENSIONS)], 1)
            step += 1
            for w, g, m, v in zip(weights, (slope, mean.T @ error, error.sum(0)), first, second):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + SMOOTHING)
    shares = np.zeros(1 << TABLE_BITS)
    shares[used] = table @ (head[:, 1] - head[:, 0])
    return Model(shares, float(bias[1] - bias[0]))


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit on a bounded sample of the labelled documents (labels: doc_id, toxic)."""
    chosen = (
        labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_TEXTS)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").toArrow().sort_by("doc_id")
    return fit(rows["text"].combine_chunks(), rows["toxic"].to_numpy())


def score(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and score, between 0 and 1, for every document."""
    shared = docs.sparkSession.sparkContext.broadcast((model.shares, model.bias))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model(*shared.value)
        for batch in tk.pieces(batches, PIECE_BYTES):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.scores(batch["text"]))], ["doc_id", "score"])

    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(scored, "doc_id long, score double")
