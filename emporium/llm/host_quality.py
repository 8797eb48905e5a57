"""Quality rules for documents, judged per text and per host.

Every text is measured with built-in column functions.  A text fails on its own
when it is too short or repeats itself too much.  The failures are then counted
per host; a host's failure rate is shrunk towards the rate of all hosts with a
beta prior fitted to the hosts themselves, so that a host with three documents is
not condemned by two of them, and documents of hosts that mostly fail are
rejected as well.

Null texts count as empty and fail as too short.  Documents without a host form
one host of their own.  Repeated rows are judged one by one, and an empty table
gives an empty result.  Columns of the input are never overwritten: measures come
in a struct, or next to ``doc_id`` alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.components import stored

SEPARATORS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_HOST_FAILURE_RATE = 0.5


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def word_list(text: Column) -> Column:
    """The words of a text: longest runs of characters that are not ASCII white space."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def _covered_words(windows: Column) -> Column:
    """Number of words in three-word windows that occur at least twice, given the windows sorted by key."""
    repeated = F.filter(
        windows,
        lambda w, i: (F.get(windows, i - 1)["key"].eqNullSafe(w["key"]))
        | (F.get(windows, i + 1)["key"].eqNullSafe(w["key"])),
    )
    return F.size(F.array_distinct(F.flatten(F.transform(repeated, lambda w: F.array(w["at"], w["at"] + 1, w["at"] + 2)))))


def measure(docs: DataFrame, *keep: str) -> DataFrame:
    """The kept columns and a struct ``measures`` with the counts and the verdict on each text alone."""
    text = F.coalesce(F.col("text"), F.lit(""))
    row = F.struct(*[F.col(c) for c in keep]).alias("row")
    words = docs.select(row, text.alias("text"), word_list(text).alias("words"))
    windows = F.transform(
        F.when(F.size("words") >= 3, F.sequence(F.lit(0), F.size("words") - 3)).otherwise(F.array().cast("array<int>")),
        lambda i: F.struct(
            F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)).alias("key"), i.alias("at")
        ),
    )
    lines = F.filter(F.split("text", "\n"), lambda line: _without(line, SEPARATORS) != "")
    counted = words.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.length(_without(F.col("text"), SEPARATORS)).cast("long").alias("word_chars"),
        (F.length("text") - F.length(_without(F.col("text"), SYMBOLS))).cast("long").alias("n_symbols"),
        lines.alias("lines"),
        F.sort_array(windows).alias("windows"),
    ).select(
        "row", "n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _covered_words(F.col("windows")).cast("long").alias("n_repeat_words"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return counted.select("row.*", F.struct(*columns, failed.alias("base_failed")).alias("measures"))


def host_verdicts(measured: DataFrame) -> DataFrame:
    """One row per host: documents, failures, the shrunk failure rate and whether the host is rejected.

    The prior's mean and strength come from the hosts' own rates by the method of
    moments: hosts that hardly differ give a strong prior, hosts that differ much a
    weak one.
    """
    hosts = measured.groupBy(F.col("source").alias("host")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("measures.base_failed").cast("long")).alias("failures")
    )
    rate = F.col("failures") / F.col("n")
    prior = hosts.agg(
        (F.sum("failures") / F.sum("n")).alias("mean"),
        F.coalesce(F.var_samp(rate), F.lit(0.0)).alias("variance"),
    ).select(
        "mean",
        F.greatest(F.lit(1.0), F.col("mean") * (1 - F.col("mean")) / F.greatest("variance", F.lit(1e-6)) - 1).alias("strength"),
    )
    shrunk = (F.col("failures") + F.col("mean") * F.col("strength")) / (F.col("n") + F.col("strength"))
    return hosts.join(F.broadcast(prior)).select(  # the prior is one row
        "host", "n", "failures", shrunk.alias("failure_rate"), (shrunk > MAX_HOST_FAILURE_RATE).alias("rejected")
    )


def judge(docs: DataFrame) -> DataFrame:
    """doc_id, the measures, ``base_failed`` and ``kept`` for every document."""
    measured = stored(measure(docs, "doc_id", "source"), "quality-measures")
    hosts = host_verdicts(measured).select("host", "rejected", "failure_rate")
    return measured.join(hosts, F.col("source").eqNullSafe(F.col("host")), "left").select(
        "doc_id",
        "measures.*",
        (~F.col("measures.base_failed") & ~F.col("rejected")).alias("kept"),
        F.col("failure_rate").alias("host_failure_rate"),
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns.

    They are stored with their measures first, so that texts are measured once and
    need not be shuffled to meet their host's verdict.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), "source", "text")
    measured = stored(measure(rows, "doc", "source"), "measured-documents")
    rejected = stored(host_verdicts(measured).where("rejected").select("host"), "rejected-hosts")
    passed = measured.where("NOT measures.base_failed")
    return passed.join(rejected, F.col("source").eqNullSafe(F.col("host")), "left_anti").select("doc.*")
