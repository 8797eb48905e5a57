"""Corpus operators against plain Python on small tables with odd rows.  All texts are made up for the tests."""

from __future__ import annotations

import collections
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from emporium.llm import (
    byte_pair, chunk_exchange, curriculum_mix, host_quality, near_duplicates, nearest_vectors, page_text,
    repeated_strings, repeated_windows, sequence_packing, toxicity,
)
from emporium.llm.components import connected_components, stored

SCHEMA = "doc_id long, text string, source string, size string, kept string"  # the last two clash with result names
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdéü日", k=rng.randint(1, 6))) for _ in range(400)]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", "\n", "\t "]) for _ in range(n))
    passage, base = text(130), text(120)
    texts = [None, "", "  \n", "one", "one", text(5000), passage, passage, "x " + passage + " y", text(40) + passage + text(40)]
    texts += [base, base.upper(), base + " tail", "head " + base, text(14) * 3, "a" * 1000] + [text(rng.randint(1, 200)) for _ in range(25)]
    return [(i, t, f"s{i % 3}" if i % 7 else None, "x", None) for i, t in enumerate(texts)] + [(3, "one", "s0", "x", None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def result(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


def test_a_sketch_takes_a_few_bytes_for_each_window_in_a_large_corpus():
    keys = np.sort(np.random.default_rng(1).integers(0, 2**64, 500_000, np.uint64, endpoint=False))
    sketch = repeated_windows._sketch(keys, parts=1000, width=24 * 10**9)
    assert sum(map(len, sketch.values())) < 4 * len(keys)
    assert sum(len(repeated_windows._cells_of(packed)) for packed in sketch.values()) == len(keys)


@pytest.mark.parametrize("chunk_bytes", [2_000, 10**9])
def test_repeated_windows_and_strings(docs, rows, monkeypatch, chunk_bytes):
    make = chunk_exchange.Chunks
    small = lambda docs, carry=False: make(docs, chunk_bytes, carry)
    monkeypatch.setattr(repeated_windows, "Chunks", small)
    monkeypatch.setattr(repeated_strings, "Chunks", small)
    first = {}
    for i, text, *_ in rows:
        words = WORD.findall(text or "")
        for at in range(len(words) - 12):
            key = tuple(words[at : at + 13])
            first[key] = min(i, first.get(key, i))
    expected = []
    for i, text, *_ in rows:
        words = WORD.findall(text or "")
        gone = {k for at in range(len(words) - 12) if first[tuple(words[at : at + 13])] < i for k in range(at, at + 13)}
        expected.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    got = repeated_windows.remove_repeated_passages(docs)
    assert result(got, "doc_id", "n_words", "n_removed", "kept_text") == sorted(expected, key=repr)

    data = [(i, (text or "").encode()) for i, text, *_ in rows]
    seen = collections.Counter(b[at : at + 60] for _, b in data for at in range(len(b) - 59))
    expected = []
    for i, b in data:
        gone = {k for at in range(len(b) - 59) if seen[b[at : at + 60]] > 1 for k in range(at, at + 60)}
        expected.append((i, len(b), len(gone), sum(k - 1 not in gone for k in gone), bytearray(c for k, c in enumerate(b) if k not in gone)))
    got = repeated_strings.remove_repeated_strings(docs, length=60)
    assert result(got, "doc_id", "n_bytes", "n_removed", "n_spans", "kept") == sorted(expected, key=repr)


def test_suffix_family_merges_levels_and_keeps_every_match():
    rng, family, every = np.random.default_rng(1), repeated_strings.SuffixFamily(), []
    for _ in range(40):
        every.append(np.sort(rng.integers(0, 3000, 30).astype(np.uint64)))
        family.add(every[-1])
    keys, counts = np.unique(np.concatenate(every), return_counts=True)
    assert (family.repeated() == keys[counts > 1]).all()
    assert len(family.levels) <= 7


def test_near_duplicates_match_all_pairs(docs, rows):
    sets = {}
    for i, text, *_ in rows:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k : k + 3]) for k in range(len(w) - 2)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = near_duplicates.duplicate_groups(docs)
    expected = sorted(((i, len(sets[i]), group[i], group[i] == i) for i, *_ in rows), key=repr)
    assert result(got, "doc_id", "n_shingles", "component_id", "kept") == expected
    more = docs.withColumn("behind", F.lit(1))
    kept = near_duplicates.keep_one_of_each(more)
    assert kept.columns == more.columns
    assert result(kept, "doc_id") == sorted(((i,) for i, *_ in rows if group[i] == i), key=repr)


def test_corpus_keeps_one_of_documents_that_share_five_word_shingles(spark):
    words = [f"w{i}" for i in range(200)]
    passage = [f"new{i}" if 50 <= i < 67 else w for i, w in enumerate(words)]  # 0.81 of the five-word shingles, 0.82 of the three-word ones
    scattered = [f"new{i}" if i % 40 == 20 else w for i, w in enumerate(words)]  # 0.77 and 0.86
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate([words, passage, scattered])], "doc_id long, text string")
    assert result(corpus_pipeline.near_duplicate(spark, docs, ""), "doc_id") == [(0,), (2,)]
    assert result(near_duplicates.keep_one_of_each(docs, shingle=3, similarity=85), "doc_id") == [(0,), (1,)]


@pytest.mark.parametrize("similarity", [50, 80, 85, 95, 100])
def test_bands_find_pairs_at_the_similarity_asked_for(similarity):
    bands, rows = near_duplicates.banding(similarity)
    assert (1 - (similarity / 100) ** rows) ** bands <= near_duplicates.MISSED


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert result(connected_components(links), "id", "component") == sorted(((i, 0) for i in range(200)), key=repr)


def test_components_around_large_stars(spark):
    """The centre's place among the ids does not matter."""
    stars = [(0, i) for i in range(1, 3000)] + [(9999, i) for i in range(3000, 6000)] + [(8000, i) for i in range(7000, 9000)]
    chain = [(i, i + 1) for i in range(10_000, 10_200)] + [(10_200, 9999)]
    got = dict(result(connected_components(spark.createDataFrame(stars + chain, "a long, b long")), "id", "component"))
    starts = {0: range(3000), 3000: [*range(3000, 6000), 9999, *range(10_000, 10_201)], 7000: range(7000, 9000)}
    assert got == {i: first for first, members in starts.items() for i in members}


def test_quality_counts_and_verdicts(docs, rows):
    got = {r["doc_id"]: r for r in host_quality.judge(docs).collect()}
    for i, text, *_ in rows:
        words = WORD.findall(text or "")
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        often = collections.Counter(windows)
        repeated = {k + d for k, w in enumerate(windows) if often[w] > 1 for d in range(3)}
        assert (got[i]["n_words"], got[i]["word_chars"], got[i]["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
        assert got[i]["base_failed"] == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert not (got[i]["kept"] and got[i]["base_failed"])
    assert host_quality.keep_good(docs).columns == docs.columns


def test_mix_meets_targets(spark):
    sizes = [(i, "w " * (1 + i % 9), f"s{i % 20 // 9}") for i in range(3000)] + [(9999, None, None)]
    got = curriculum_mix.taken_words(spark.createDataFrame(sizes, "doc_id long, text string, source string")).toPandas()
    total = got.groupby("target", as_index=False).agg(taken=("taken", "sum"))
    assert (abs(total.target - total.taken) <= 9).all() and (got.taken <= 3 * got["size"]).all()
    assert total.target.sum() == pytest.approx(got["size"].sum())


def test_one_long_document_does_not_keep_a_source_from_its_target(spark):
    sizes = [(i, 3000 if i % 40 == 0 else 20 + i % 50, f"s{i % 3}") for i in range(600)]
    docs = spark.createDataFrame([(i, "w " * n, s) for i, n, s in sizes], "doc_id long, text string, source string")
    got = curriculum_mix.taken_words(docs).toPandas()
    total = got.groupby("target", as_index=False).agg(taken=("taken", "sum"))
    assert (abs(total.target - total.taken) < 0.02 * total.target).all(), total
    assert sorted(got["size"]) == sorted(n for _, n, _ in sizes)


def test_components_match_a_search(spark):
    rng = random.Random(7)
    pairs = [(rng.randrange(400), rng.randrange(400)) for _ in range(230)] + [(500, 501 + i) for i in range(300)] + [(900, 500)]
    component = {i: i for pair in pairs for i in pair}
    for _ in range(40):
        for a, b in pairs:
            component[a] = component[b] = min(component[a], component[b])
    alone = {a for a, b in pairs if a == b} - {i for a, b in pairs if a != b for i in (a, b)}
    got = result(connected_components(spark.createDataFrame(pairs, "a long, b long")), "id", "component")
    assert got == sorted(((i, c) for i, c in component.items() if i not in alone), key=repr)


def test_pipeline_stages_take_effect(spark, tmp_path):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(900)]
    text = lambda n: " ".join(rng.sample(words, n))
    passage = text(55)
    rows = [(i, f"{text(70)}\n{passage if i < 6 else text(55)}\n{text(60)}", "en", f"s{i % 2}") for i in range(40)]
    rows += [(100, rows[7][1], "en", "s1"), (101, "too short", "en", "s0"), (102, None, None, None), (103, "buy now " * 200, "en", "s0")]
    docs = spark.createDataFrame([(*row, len(row[1] or "")) for row in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stored(stage(spark, docs, str(tmp_path)), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = {r.doc_id: r for r in docs.collect()}
    assert set(kept["quality rules"]) == {*range(40), 100}
    assert set(kept["near-duplicates"]) == set(range(40))
    cut = kept["repeated strings"]
    assert all(passage not in cut[i].text and len(cut[i].text) == cut[i].n_chars for i in range(6))
    assert all(cut[i].text == rows[i][1] for i in range(6, 40))
    ids = corpus_pipeline.run(spark, str(tmp_path))
    assert set(ids.columns) == {"doc_id", "source", "n_tokens", "ids"}
    ranks = {rank: piece for piece, rank in byte_pair.read_ranks().items()}
    decoded = {r.doc_id: b"".join(ranks[i] for i in r.ids).decode() for r in ids.collect()}
    assert decoded and all(text == cut[i].text for i, text in decoded.items())
    nothing = spark.read.parquet(f"{tmp_path}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        nothing = stage(spark, nothing, str(tmp_path))
        assert nothing.count() == 0


def test_words_are_split_and_merged_alike_on_every_path():
    import random
    import re

    import regex

    draw = random.Random(5)
    ranks = byte_pair.read_ranks()
    any_words = regex.compile(byte_pair.SPLIT.replace("IsWhite_Space", "White_Space"))
    for _ in range(3000):
        text = "".join(draw.choices([*map(chr, range(128)), "'s", "'ll", "  ", "the", " in", "12"], k=draw.randrange(30)))
        assert re.findall(byte_pair.ASCII_SPLIT, text, re.ASCII) == any_words.findall(text)
        word = text.encode() or b"a"
        assert byte_pair._merge_by_list(word, ranks) == byte_pair._merge_by_heap(word, ranks)


def test_byte_pairs_match_a_public_encoder(docs, rows):
    import tiktoken

    ranks = byte_pair.read_ranks()
    coder = byte_pair.BytePairs(ranks)
    known = tiktoken.Encoding("own", pat_str=sequence_packing.SPLIT, mergeable_ranks=ranks, special_tokens={})
    encoded = coder.encode(docs, common=50)
    got = result(encoded.select("doc.doc_id", "ids", coder.decode(F.col("ids")).alias("bytes")), "doc_id", "ids", "bytes")
    assert got == sorted(((i, known.encode_ordinary(t or ""), bytearray((t or "").encode())) for i, t, *_ in rows), key=repr)
    assert all(np.frombuffer(row.packed, "<u4").tolist() == row.ids for row in encoded.select("ids", "packed").collect())

    packed = sequence_packing.pack_tokens(docs.where("doc_id <> 3"), ranks, 64).collect()
    parts = collections.defaultdict(dict)
    for row in packed:
        ids = np.frombuffer(row["ids"], np.uint16)
        assert len(ids) == 64
        restarting = [i for a, b in zip(row["ends"], row["ends"][1:]) for i in range(b - a)]
        assert np.frombuffer(row["positions"], np.uint16).tolist() == restarting + [0] * (64 - len(restarting))
        for doc, offset, a, b in zip(row["doc_ids"], row["offsets"], row["ends"], row["ends"][1:]):
            parts[doc][offset] = ids[a:b].tolist()
    texts = {i: t for i, t, *_ in rows if t and i != 3}
    assert {i: known.decode(sum((p[k] for k in sorted(p)), [])) for i, p in parts.items()} == texts


def test_vector_search_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, v) for i, v in enumerate(rng.normal(0, 0.1, (300, 16)).round(2).tolist())]
    odd = [(300, None), (301, [float("nan")] * 16), (302, [None] * 16), (None, [0.1] * 16), (303, [])]
    got = nearest_vectors.top_scores(spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, 5)
    whole = np.floor(64 * np.array([v for _, v in vectors]))
    expected = []
    for q in range(0, 300, 20):
        best = sorted((-int(s), i) for i, s in enumerate(whole @ whole[q]) if i != q)[:5]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert result(got, "query_id", "rank", "vec_id", "score") == sorted(expected, key=repr)


def test_toxicity_recognises_new_spellings():
    rng = random.Random(2)
    plain = ["".join(rng.choices("aeioutrsnl", k=6)) for _ in range(300)]
    insults = ["grumblewurst", "grumblewursty", "megagrumblewurst"]  # made up
    text = lambda bad: " ".join(rng.choices(plain, k=40) + ([rng.choice(insults)] * 2 if bad else []))
    labels = np.array([i % 2 for i in range(400)])
    model = toxicity.fit(pa.array([text(y) for y in labels]), labels)
    scores = model.scores(pa.array(["xgrumblewurstish " + text(0), text(0), "", None]))
    assert scores[0] > 0.5 > scores[1] and ((scores >= 0) & (scores <= 1)).all()


def test_page_blocks():
    page = "<head><title>t</title></head><nav><a href='/'>Home</a></nav><p>a <b>b</b>c &amp;\n d<p>e<script>var x='<p>';</script><!-- no -->f"
    assert [(text, path) for text, path, _ in page_text.blocks(page)] == [("Home", ("nav",)), ("a bc & d", ("p",)), ("ef", ("p",))]
    assert page_text.blocks("") == []


@pytest.mark.parametrize("page, texts", [
    ("<html><head><meta charset=utf-8><title>t</title><style>p {}</style><body><p>a<p>b", ["a", "b"]),
    ("<head><title>t</title><h1>a</h1>b", ["a", "b"]),
    ("<p>a <svg class='x'/>b</p><p>c", ["a b", "c"]),
    ("<p>a <math/>b</p><p>c", ["a b", "c"]),
    ("<p>a<svg><path d='M0'><p>b", ["a", "b"]),
    ("<span><svg><path></span>a<p>b", ["a", "b"]),
    ("<svg><title/><script href='x'/><svg><text>no</text></svg><text>no</text></svg>a", ["a"]),
    ("<svg><foreignObject><div>no<br>no</div></foreignObject><text>no</text></svg>a", ["a"]),
    ("a<script>no<p>no", ["a"]),
])
def test_hidden_elements_end_where_browsers_end_them(page, texts):
    assert [text for text, _, _ in page_text.blocks(page)] == texts


def test_empty_tables(none, spark):
    assert repeated_windows.remove_repeated_passages(none).count() == 0
    assert repeated_strings.remove_repeated_strings(none).count() == 0
    assert near_duplicates.duplicate_groups(none).count() == 0
    assert host_quality.judge(none).count() == 0
    assert curriculum_mix.training_order(none).count() == 0
    assert nearest_vectors.top_scores(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.col("vec_id") == 0).count() == 0
