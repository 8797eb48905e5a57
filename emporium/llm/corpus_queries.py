"""The corpus operators applied to a folder of Parquet tables, one function per question.

Each function takes a Spark session and the folder, reads the whole table it is
about and returns one row per document, page or query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm import (
    byte_pair, curriculum_mix, exact_copies, host_quality, near_duplicates, nearest_vectors, page_text, repeated_strings,
    repeated_windows, repeating_runs, sequence_packing, toxicity,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return host_quality.judge(_table(spark, folder, "documents"))


def training_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a weighted mix of the sources takes from every document."""
    return curriculum_mix.taken_words(_table(spark, folder, "documents"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest inner products for every twentieth vector."""
    return nearest_vectors.top_scores(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from every document because an earlier one holds them, and a digest of what is kept."""
    kept = repeated_windows.remove_repeated_passages(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes removed from every document because the same long string occurs elsewhere, and a digest of the rest."""
    kept = repeated_strings.remove_repeated_strings(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates each document belongs to, and which document stands for it."""
    return near_duplicates.duplicate_groups(_table(spark, folder, "documents"), shingle=3, similarity=85)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's token ids, and a digest of the bytes they decode to."""
    coder = byte_pair.BytePairs(byte_pair.read_ranks())
    encoded = coder.encode(_table(spark, folder, "documents"))
    return encoded.select(
        "doc.doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("packed", 256).alias("ids_sha256"),
        F.sha2(coder.decode(F.col("ids")), 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learnt from four fifths of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = _table(spark, folder, "documents")
    model = toxicity.train(docs, _table(spark, folder, "labels").where(~held_out).select("doc_id", "toxic"))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All token ids of the documents, packed into rows of equal length."""
    return sequence_packing.pack_tokens(_table(spark, folder, "documents"), byte_pair.read_ranks())


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    found = page_text.extract_text(_table(spark, folder, "pages"), page_text.train())
    return found.withColumn("n_chars", F.length("text").cast("long"))


def copy_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which row of each group of equal texts stays, white space aside."""
    return exact_copies.copy_groups(_table(spark, folder, "documents")).withColumnRenamed("digest", "text_sha256")


def run_summary(docs: DataFrame) -> DataFrame:
    """For every document: its runs of repeated words, the one with the most periods, and a digest of what is left."""
    found = repeating_runs.find_runs(docs)
    more = lambda a, b: F.when(b.length * a.period > a.length * b.period, b).otherwise(a)
    # The first of equals stays, and runs are sorted by start and period.
    best = F.reduce("runs", F.element_at("runs", 1), more)
    line = lambda run: F.concat_ws(",", run.start, run.length, run.period)
    return found.select(
        "doc_id", "collapsed", F.size("runs").cast("long").alias("n_runs"), F.when(F.size("runs") > 0, best).alias("best"),
        F.array_join(F.transform("runs", lambda run: F.concat(line(run), F.lit("\n"))), "").alias("lines"),
    ).select(
        "doc_id", "n_runs", "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
