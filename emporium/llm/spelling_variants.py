"""Spelling variants of words, found through an index of variable-length grams.

Two words are near if they differ by exactly one inserted, deleted or replaced
character.  A word's form is its commonest near word, where that is common enough;
following forms leads to the word's root.

1. Words are counted over all texts.
2. A dictionary is made of the grams (short strings) that many words hold.  A gram
   is only made longer where it is in this dictionary, so rare strings stay short
   and common ones are told apart by one more letter.
3. Every word, with a mark at each end, is cut into the gram that begins at each of
   its characters.  One edit changes only the grams that cover its place.  The
   largest number that any single edit can change bounds how many grams a near word
   must share.
4. Words that must share several grams meet by ``SHARED`` of their rarest ones at
   once, instead of by the long lists of words that hold a single gram.  A word is
   filed under dozens of such sets, of which Spark's size estimates know nothing, so
   the joins ask for a merge: else the whole index would be collected and broadcast.
5. Pairs that meet are verified by their edit distance.

Null and empty texts have no words; repeated rows count as often as they occur.
An empty table gives no rows.
"""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm import text_keys as tk
from emporium.llm.components import stored

#: Lengths of grams.  With at most 4 characters, any edit of a word of 6 leaves two grams as they are.
SHORT, LONG = 3, 4
#: Grams by which words meet, where so many must be shared.
SHARED = 3
#: The dictionary holds fewer grams than this, whatever the number of words.
DICTIONARY = 50_000

LETTERS = "a-zÀ-ÿ"
PIECE_BYTES = 4_000_000
#: Words counted in a task before it hands on its counts.
HELD = 500_000


def word_counts(docs: DataFrame, shortest: int) -> DataFrame:
    """Runs of Latin letters with A-Z in lower case, of ``shortest`` characters or more, and how often each occurs."""
    runs = re.compile(f"[{LETTERS}]{{{shortest},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for piece in tk.pieces(batches, PIECE_BYTES):
            text = "\n".join(filter(None, piece["text"].to_pylist()))
            found.update(runs.findall(text.encode().lower().decode()))  # lower() of bytes leaves all but A-Z alone
            if len(found) > HELD:
                yield pa.record_batch([list(found), list(found.values())], ["word", "n"])
                found.clear()
        yield pa.record_batch([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _marked(word: str) -> str:
    return f"^{word}$"


def common_grams(words: DataFrame) -> dict[str, int]:
    """The grams with more than their share of all occurrences, fewer than ``DICTIONARY``, and their number of words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[str] = Counter()
            for word in map(_marked, batch["word"].to_pylist()):
                found.update({word[i : i + q] for q in range(SHORT, LONG + 1) for i in range(len(word) - q + 1)})
            yield pa.record_batch([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["gram", "n"])

    grams = stored(words.select("word").mapInArrow(count, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n")), "grams")
    total = grams.agg(F.sum("n")).first()[0] or 0
    return dict(map(tuple, grams.where(F.col("n") * DICTIONARY > total).collect()))


def grams_of(word: str, common: dict[str, int]) -> tuple[list[str], int]:
    """The distinct grams of a word, rarest first, and how many of them are left by the edit that changes most."""
    word = _marked(word)
    found, ends = [], []
    for i in range(len(word) - 1):
        end = min(i + SHORT, len(word))
        while end < min(i + LONG, len(word)) and word[i:end] in common:
            end += 1
        found.append(word[i:end])
        ends.append(end)
    left = min(len({g for i, g in enumerate(found) if i > edit or ends[i] <= edit}) for edit in range(1, len(word) - 1))
    return sorted(set(found), key=lambda gram: (common.get(gram, 0), gram)), left


def meeting_points(word: str, common: dict[str, int]) -> list[str]:
    """Sets of grams such that near words have one of them in common.

    Two words that share t grams share k of the first n - t + k of their n grams, in
    any one order.  A word of which an edit may leave fewer than ``SHARED`` grams also
    meets others of its kind by fewer.
    """
    grams, left = grams_of(word, common)
    return [
        " ".join(some)
        for k in range(1, SHARED + 1)
        if k == SHARED or left <= k
        for some in itertools.combinations(grams[: len(grams) - max(left, k) + k], k)
    ]


def near_pairs(words: DataFrame) -> DataFrame:
    """Every two words (columns ``word`` and ``n``) at an edit distance of one, in both orders."""
    common = common_grams(words)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = pa.array([meeting_points(word, common) for word in batch["word"].to_pylist()], pa.list_(pa.string()))
            yield pa.record_batch([batch["word"], batch["n"], points], ["word", "n", "points"])

    filed = words.select("word", "n").mapInArrow(index, "word string, n long, points array<string>")
    filed = filed.select(F.explode("points").alias("point"), "word", "n").select(F.xxhash64("point").alias("point"), "word", "n")
    other = filed.select("point", F.col("word").alias("near"), F.col("n").alias("near_n"))
    met = filed.join(other.hint("merge"), "point").where(
        "word < near AND abs(length(word) - length(near)) <= 1 AND levenshtein(word, near, 1) = 1"
    )
    pairs = met.select("word", "n", "near", "near_n").distinct()
    return pairs.select(F.inline(F.array(
        F.struct("word", "near", "near_n"),
        F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")),
    )))


def _roots(forms: DataFrame) -> DataFrame:
    """word and root, from word and form: the end of each chain of forms.

    Each pass doubles the steps taken.  A form is several times as common as its word,
    so chains are short and never return.
    """
    roots = stored(forms.select("word", F.coalesce("form", "word").alias("root")), "roots")
    while True:
        following = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = stored(roots.join(following.hint("merge"), "root").select("word", "root", "next"), "roots")
        roots = ahead.select("word", F.col("next").alias("root"))
        if ahead.where("root <> next").isEmpty():
            return roots


def variant_forms(docs: DataFrame, shortest: int = 6, least: int = 5, ratio: int = 5) -> DataFrame:
    """word, form, root, n, n_near and form_n for words of ``shortest`` letters or more that occur ``least`` times or more.

    A word's form is its near word with the most occurrences, the first in code-point
    order of equals, if it occurs at least ``ratio`` times as often as the word.
    """
    if shortest < 4:
        raise ValueError("an edit can change all grams of words of fewer than 4 letters")
    if ratio < 2:
        raise ValueError("forms must be more common than their words")
    words = stored(word_counts(docs, shortest).where(F.col("n") >= least), "words")
    near = near_pairs(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    )
    is_form = -F.col("best.rank") >= ratio * F.col("n")
    forms = stored(
        words.join(near, "word", "left").select(
            "word",
            F.when(is_form, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, -F.col("best.rank")).alias("form_n"),
        ),
        "forms",
    )
    return forms.join(_roots(forms).hint("merge"), "word").select("word", "form", "root", "n", "n_near", "form_n")
