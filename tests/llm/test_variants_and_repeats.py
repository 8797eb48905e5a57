"""Exact copies, repeating runs and spelling variants against plain Python.  All texts are made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import random
import re
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from emporium.llm import corpus_queries, exact_copies, repeating_runs, spelling_variants
from emporium.llm.components import stored

SCHEMA = "doc_id long, text string, digest string, word string, n long"  # the last three clash with result names


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", None, 1) for i, t in texts], SCHEMA).repartition(3)


def result(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


# ------------------------------------------------------------ exact copies

COPIES = [
    (1, "a b c"), (2, "abc"), (3, "a  b\tc"), (4, "ab c"), (5, None), (6, " \n"), (7, ""), (8, "A b c"), (9, "a  b c\r"),
    (None, "a  b\n c "), (None, "only"), (12, "x" * 100_000), (13, "x" * 50_000 + " " + "x" * 50_000), (2, "abc"),
    *((100 + i, "very common  " if i == 70 else "very common") for i in range(90)),
]


@pytest.mark.parametrize("salt_rows, digest", [
    (100_000, exact_copies.sha256),
    (4, exact_copies.sha256),
    (4, lambda text: F.length(text).cast("string")),  # many different texts share this digest
])
def test_copies_are_grouped_by_their_whole_text(spark, salt_rows, digest):
    groups = collections.defaultdict(list)
    for i, text in COPIES:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i is None, i))
    expected = [(i, min(g)[2], len(g), (short, no_id, i) == min(g)) for g in groups.values() for short, no_id, i in g]
    got = exact_copies.copy_groups(table(spark, COPIES), salt_rows, digest)
    assert result(got, "doc_id", "keep_id", "group_size", "kept") == sorted(expected, key=repr)


def test_copies_are_dropped_with_all_columns_kept(spark):
    docs = table(spark, [(1, "a b"), (2, "ab"), (3, None), (4, "c")])
    assert result(exact_copies.drop_copies(docs), *SCHEMA.replace(" long", "").replace(" string", "").split(", ")) == [
        (1, "a b", "x", None, 1), (3, None, "x", None, 1), (4, "c", "x", None, 1)
    ]


# ------------------------------------------------------------ repeating runs


def runs_of(words):
    """Every run by comparing the words at each distance."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i < len(words) - q:
            start = i
            while i < len(words) - q and words[i] == words[i + q]:
                i += 1
            if i - start + q >= max(24, 3 * q):
                found.setdefault((start, i - start + q), q)
            i += 1
    return sorted((start, length, q) for (start, length), q in found.items())


def repetitive_texts():
    rng = random.Random(3)
    texts = [(0, None), (1, ""), (2, " \n"), (3, "go " * 23), (4, "go " * 24), (5, "é ü " * 2000), (5, "go\t" * 30), (None, "a b " * 20)]
    for i in range(10, 80):
        many = rng.choice([1, 2, 3, 50])
        words = [f"w{rng.randrange(many)}" for _ in range(rng.randrange(90))]
        for _ in range(rng.randrange(4)):
            period = [f"w{rng.randrange(many)}" for _ in range(rng.randrange(1, 40))]
            words += (period * rng.randrange(1, 9))[: rng.randrange(250)] + [f"w{rng.randrange(many)}"]
        texts.append((i, " ".join(words)))
    return texts


def test_runs_match_all_distances(spark, monkeypatch):
    monkeypatch.setattr(repeating_runs, "PIECE_BYTES", 3_000)
    texts = repetitive_texts()
    expected = []
    for i, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = runs_of(words)
        gone = {k for start, length, q in runs for k in range(start + q, start + length)}
        left = " ".join(w for k, w in enumerate(words) if k not in gone)
        best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)
        row = (*best, 1000 * best[1] // best[2]) if best else (None,) * 4
        lines = "".join(f"{a},{b},{q}\n" for a, b, q in runs)
        expected.append((i, len(runs), *row, *(hashlib.sha256(t.encode()).hexdigest() for t in (lines, left))))
    got = corpus_queries.run_summary(table(spark, texts))
    assert sum(row[1] for row in expected) > 60
    assert result(got, *got.columns) == sorted(expected, key=repr)


def test_runs_are_the_same_however_words_arrive():
    rng = random.Random(4)
    for _, text in repetitive_texts():
        words = np.array([hash(w) % 2**63 for w in (text or "").split()], np.uint64)
        finder, at = repeating_runs.RunFinder(), 0
        while at < len(words):
            step = rng.choice([1, 1, 3, 40])
            finder.append(words[at : at + step])
            at += step
        assert [(a, b - a, q) for a, b, q in finder.runs().tolist()] == runs_of(words.tolist())


def test_equal_sums_of_different_words_make_no_run():
    sequence = np.array([i.bit_count() % 2 for i in range(1 << 13)], np.uint64)  # the Thue-Morse sequence holds no cube
    finder = repeating_runs.RunFinder()
    finder.append(sequence + np.uint64(5))
    assert len(finder.runs()) == 0


# ------------------------------------------------------------ spelling variants


def near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) > len(b):
        a, b = b, a
    i = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def misspelt_texts():
    rng = random.Random(6)
    words = ["".join(rng.choices(["an", "th", "er", "é", "o", "ing", "ÿ"], k=rng.randrange(2, 6))) for _ in range(150)] + ["aaaaaaa", "aaaaaa", "ababab"]
    counts = collections.Counter({w: rng.choice([4, 5, 30, 200]) for w in words})
    for w in words:
        at, c = rng.randrange(len(w)), rng.choice("aeoß")
        for v in (w[:at] + w[at + 1 :], w[:at] + c + w[at:], w[:at] + c + w[at + 1 :]):
            counts[v] += rng.choice([0, 5, 6, 40])
    counts |= {"spelling": 900, "speling": 150, "spelng": 25, "spelngg": 5}
    drawn = [w.upper() if w.isascii() and rng.random() < 0.2 else w for w in counts.elements()]
    rng.shuffle(drawn)
    cut = [" 1".join(drawn[i : i + 500]) for i in range(0, len(drawn), 500)]
    return [*enumerate(cut), (900, None), (901, ""), (902, "12 ∂ " * 9)]


def test_variants_match_all_pairs(spark):
    texts = misspelt_texts()
    counts = collections.Counter(
        re.sub("[A-Z]", lambda m: m[0].lower(), run) for _, text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    )
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    form, n_near = {}, {}
    for w, n in counts.items():
        others = sorted((-m, v) for v, m in counts.items() if near(w, v))
        n_near[w] = len(others)
        form[w] = others[0][1] if others and -others[0][0] >= 5 * n else None
    expected = []
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        expected.append((w, form[w], root, n, n_near[w], counts.get(form[w])))
    assert sum(row[1] is not None and row[2] != row[1] for row in expected) > 1
    got = spelling_variants.variant_forms(table(spark, texts))
    assert result(got, *got.columns) == sorted(expected, key=repr)


def test_the_index_of_words_is_not_broadcast(spark):
    words = stored(spark.createDataFrame([("spelling", 9), ("speling", 5)], "word string, n long"), "words")
    plan = spelling_variants.near_pairs(words)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert exact_copies.copy_groups(none).count() == 0
    assert repeating_runs.find_runs(none).count() == 0
    assert spelling_variants.variant_forms(none).count() == 0
