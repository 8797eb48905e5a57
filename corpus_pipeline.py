"""From raw documents to an encoded training corpus, one stage after the other.

Each stage takes the documents its predecessor kept, as a table with the columns of
``documents``, and its decisions take effect for the next: rejected documents and
near-duplicates are gone, repeated strings are cut out, the mix leaves documents out
or repeats them, and the last stage returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm import byte_pair, curriculum_mix, host_quality, near_duplicates, repeated_strings
from emporium.llm.components import stored

#: The shortest passage that may not repeat; some 50 words of prose are longer in every language of the corpus.
PASSAGE_BYTES = 240


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their own text and of their host."""
    return host_quality.keep_good(docs)


def near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, which share 80 % of their five-word shingles."""
    return near_duplicates.keep_one_of_each(docs, shingle=5, similarity=80)


def repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without the passages that occur more than once among them."""
    cut = repeated_strings.remove_repeated_strings(docs, length=PASSAGE_BYTES, carry=True)
    changed = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    return cut.select(*[
        F.when(F.col("n_removed") > 0, changed[c]).otherwise(F.col("row")[c]).alias(c) if c in changed else F.col("row")[c].alias(c)
        for c in docs.columns
    ])


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the weighted mix takes them, in training order."""
    return curriculum_mix.training_order(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids."""
    return byte_pair.BytePairs(byte_pair.read_ranks()).encode(docs).select(
        "doc.doc_id", "doc.source", F.size("ids").cast("long").alias("n_tokens"), "ids"
    )


STAGES = [
    ("quality rules", quality),
    ("near-duplicates", near_duplicate),
    ("repeated strings", repeated_text),
    ("source mix", source_mix),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is stored as Parquet in the shared work folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
