"""Documents that are equal but for white space, and which row of each group stays.

Equal texts are combined in three steps, each of which compares the texts
themselves, grouped by a digest so that few of them meet:

1. every task combines the equal texts it reads (Spark's partial aggregate);
2. the results meet by digest and salt, so a text that a third of all documents
   share is spread over many tasks; no salted group lists more than about
   ``SALT_ROWS`` documents;
3. the winners of the salted groups meet by digest alone, one row for each salt.

The winner then travels back to the documents along the same lists of ids.

Null texts are empty, and all empty texts are equal.  Of equal rows the longest
text wins, then the smallest ``doc_id``; a null id comes after all others.  Rows
that share an id are members like any others.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Documents in a salted group, at most and on average.
SALT_ROWS = 100_000

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def copy_groups(docs: DataFrame, salt_rows: int = SALT_ROWS, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """doc_id, keep_id (the row that stays), group_size, kept and the digest of the text without white space."""
    salts = -(-docs.count() // salt_rows) or 1
    # Ordered so that the least member wins: the most characters, then the smallest id.
    member = F.struct((-F.length("text")).alias("shortness"), F.col("doc_id").isNull().alias("no_id"), "doc_id")
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        F.regexp_replace("text", WHITE_SPACE, "").alias("content"),
        F.coalesce(F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(salts)), F.lit(0)).alias("salt"),
        member.alias("member"),
    )
    # Digest and salt are never null, which Spark must know: else the join below adds a filter
    # to one of the two uses of the salted groups, and both are computed.
    salted = (
        rows.withColumn("digest", F.coalesce(digest(F.col("content")), F.lit("")))
        .groupBy("digest", "salt", "content")
        .agg(F.collect_list("member").alias("members"))
        .withColumn("first", F.array_min("members"))
    )
    whole = salted.groupBy("digest", "content").agg(
        F.min("first").alias("keep"),
        F.sum(F.size("members")).alias("group_size"),
        F.collect_list(F.struct("salt", "first")).alias("parts"),
    )
    verdicts = whole.select("digest", "keep", "group_size", F.inline("parts"))
    return (
        salted.select("digest", "salt", "first", "members")
        .join(verdicts, ["digest", "salt", "first"])
        .select("digest", "keep", "group_size", F.explode("members").alias("member"))
        .select(
            "member.doc_id",
            F.col("keep.doc_id").alias("keep_id"),
            "group_size",
            (F.col("member") == F.col("keep")).alias("kept"),
            "digest",
        )
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns; ``doc_id`` must be unique."""
    stay = copy_groups(docs).where("kept").select(F.col("doc_id").alias("_stays"))
    return docs.join(stay, docs["doc_id"].eqNullSafe(stay["_stays"]), "left_semi")
