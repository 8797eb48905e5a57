"""Reusable relational operators: reductions and ranks.

These are small compositions of built-in DataFrame operations.  They exist so
that every dataset uses the same, scale-safe pattern for the same problem.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.functions.columns import packed_text, unpacked_text


def packed(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` with these text columns packed, so that a join or another shuffle moves half of each id."""
    texts = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    return df.withColumns({c: packed_text(c) for c in columns if c in texts})


def unpacked(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` with these columns as text again after :func:`packed`."""
    return df.withColumns({c: unpacked_text(c) for c in columns})


def narrowed(df: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``key`` is NULL or may be among those of ``keys``, before anything is shuffled.

    Every key sets one of 2^26 bits.  The words of these bits are broadcast and never exceed
    2^20 rows, however many keys there are.  All rows of a key that is present stay; a few keys
    that are not present share a bit with one, and all of their rows stay as well.
    """
    bit = lambda c: F.xxhash64(c).bitwiseAND(F.lit((1 << 26) - 1))
    word, mask = F.shiftright(F.col("_bit"), 6), F.expr("shiftleft(1L, cast(_bit & 63 AS int))")
    words = keys.select(bit(F.col(key)).alias("_bit")).groupBy(word.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    marked = df.withColumn("_bit", bit(F.col(key))).join(F.broadcast(words), word == F.col("_word"), "left")
    present = F.coalesce(F.col("_bits").bitwiseAND(mask) != 0, F.lit(False))
    return marked.where(F.col(key).isNull() | present).select(*df.columns)


def keep_max_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per key: the one whose ``order`` values are greatest.

    Implemented as an aggregate of ``max(struct(order..., row))`` rather than a
    window, so it aggregates partially on the map side: a key that holds a large
    share of all rows is reduced before the shuffle instead of being sorted in
    one task.  The remaining columns act as the final tie-break, so the choice
    is deterministic.
    """
    rest = [c for c in df.columns if c not in keys]
    ordered = F.struct(
        *[o.alias(f"_o{i}") for i, o in enumerate(order)],
        *[F.col(c) for c in rest],
    )
    return (
        df.groupBy(*keys)
        .agg(F.max(ordered).alias("_best"))
        .select(*keys, *[F.col(f"_best.{c}").alias(c) for c in rest])
        .select(*df.columns)
    )


def count_not_null(cols: Iterable[str]) -> Column:
    """Number of non-NULL values among the given columns of one row."""
    return sum((F.col(c).isNotNull().cast("int") for c in cols), F.lit(0))


def global_rank(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Add ``name``: the 1-based position of each row in the total order ``order``.

    A window with no partition would move every row into one task.  Instead the
    rows are range-partitioned and sorted by a distributed sort, numbered within
    their partition, and materialized with a reliable checkpoint so the numbering
    is fixed.  Each partition's offset is the number of rows in the partitions
    before it; that table has one row per partition, so broadcasting it is safe
    however large the data grows.  ``order`` must be a total order for the rank
    to be deterministic.
    """
    from emporium.sources.store import checkpoint_dir

    checkpoint_dir(df.sparkSession)
    numbered = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return numbered.join(F.broadcast(offsets), "_pid").select(
        *df.columns, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).alias(name)
    )


def ntile_of_rank(rank: Column, n: int, k: int) -> Column:
    """Group number 1..k of a 1-based rank among ``n`` rows split into ``k`` groups.

    Group sizes differ by at most one and the earlier groups take the extra
    rows, exactly as SQL's NTILE.
    """
    q, r = divmod(n, k)
    big = r * (q + 1)
    return (
        F.when(rank <= F.lit(big), ((rank - 1) / F.lit(q + 1)).cast("long") + 1)
        .otherwise(F.lit(r) + ((rank - 1 - F.lit(big)) / F.lit(max(q, 1))).cast("long") + 1)
        .cast("int")
    )
