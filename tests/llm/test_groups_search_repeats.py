"""Similar texts, ranked search and periodic repeats, against plain brute-force versions.

All texts are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import itertools
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from storepulse.llm import ngram_scores, ranked_search, repeats, similar_groups
from storepulse.llm.common import likely_among
from storepulse.llm.fuzzy_groups import connected

DOCS = "doc_id bigint, text string"
TERM = re.compile(ranked_search.TERM)


def _sentence(rng: random.Random, n: int, vocabulary: int = 400) -> str:
    return " ".join(f"w{int(rng.random() ** 2 * vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Texts with families of edited copies, exact copies and odd ones."""
    rng = random.Random(5)
    made = [_sentence(rng, rng.randrange(1, 120)) for _ in range(120)]
    for family in range(6):
        first = _sentence(rng, rng.choice([12, 60, 150])).split()
        for _ in range(25):
            edits = rng.randrange(0, 5)
            copy = list(first)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(10**6)}"
            made.append(" ".join(copy))
    return [*made, made[0], made[0].upper(), None, None, "", " \n\t", "one", "One", "one two", "é ü x\x1cy\x85z", "a,b;a. A-b", _sentence(rng, 9000)]


# Similar texts


def _components(texts, width, percent):
    sets = []
    for t in texts:
        words = (t or "").encode().lower().split()
        k = min(width, len(words))
        sets.append({tuple(words[i : i + k]) for i in range(len(words) - k + 1)} if words else set())
    top = list(range(len(texts)))

    def find(x):
        while top[x] != x:
            x = top[x]
        return x

    for i, j in itertools.combinations(range(len(texts)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            a, b = sorted((find(i), find(j)))
            top[b] = a
    return [(i, len(s), find(i)) for i, s in enumerate(sets)]


@pytest.mark.parametrize("block", [similar_groups.BLOCK, 300])
def test_similar_groups_match_brute_force(spark, texts, monkeypatch, block):
    monkeypatch.setattr(similar_groups, "BLOCK", block)  # small blocks cut the families apart
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).withColumn("digest", F.lit("x")).repartition(5)
    for width, percent in ((3, 85), (5, 80)):
        found = similar_groups.similar_text_groups(docs, width, percent).collect()
        assert sorted(map(tuple, found)) == _components(texts, width, percent)


def test_similar_groups_of_null_and_repeated_ids(spark):
    rows = [(None, "a b c d"), (None, "a b c d"), (7, "a b c d"), (7, "a b c d"), (3, "e f g"), (None, "h i"), (None, None)]
    found = similar_groups.similar_text_groups(spark.createDataFrame(rows, DOCS), 3, 85).collect()
    assert collections.Counter((r.doc_id, r.component_id) for r in found) == {(None, 7): 2, (7, 7): 2, (3, 3): 1, (None, None): 2}
    assert similar_groups.similar_text_groups(spark.createDataFrame([], DOCS)).collect() == []


def test_a_large_group_has_about_one_link_for_each_text(spark):
    rng = random.Random(3)
    near = {(a, leader) for a in range(20, 1000) for leader in rng.sample(range(20), 12)} | {(2001, 2000), (2002, 2001)}
    kept = similar_groups._smallest_first(spark.createDataFrame(sorted(near), "a bigint, b bigint"))
    assert kept.count() < 1200 < len(near)
    roots = {r.node: r.root for r in connected(kept).collect()}
    assert roots == {**dict.fromkeys(range(1000), 0), **dict.fromkeys(range(2000, 2003), 2000)}


def test_sketches_fill_every_place_and_estimate_similarity():
    rng = np.random.default_rng(4)
    for size in (1, 2, 40, 700, 20_000):
        sets = [np.unique(rng.integers(0, 1 << 63, size, np.uint64))] * 2
        sets[1] = np.unique(np.concatenate([sets[0][size // 5 :], rng.integers(0, 1 << 63, size // 5, np.uint64)]))
        one, other = map(similar_groups.sketch, sets)
        assert len(set(one.tolist())) == similar_groups.BINS
        similarity = len(np.intersect1d(*sets)) / len(np.union1d(*sets))
        assert (one == other).mean() == pytest.approx(similarity, abs=0.1)


# Ranked search


def _best(texts, items, k):
    lower = str.maketrans(ranked_search.UPPER, ranked_search.LOWER)
    docs = [collections.Counter(TERM.findall((t or "").translate(lower))) for t in texts]
    sizes = [sum(d.values()) for d in docs]
    n, total, df = sum(s > 0 for s in sizes), sum(sizes), collections.Counter(t for d in docs for t in d)
    out = []
    for item, text in items:
        scores = []
        for i, doc in enumerate(docs):
            m = 100 - 75 + 75 * sizes[i] * n // total
            score = 0
            for t in TERM.findall((text or "").translate(lower)):
                if t in doc:
                    score += math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * doc[t] // (1000 * doc[t] + 8 * m))
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_search_matches_brute_force(spark, texts, monkeypatch):
    rng = random.Random(9)
    items = [(i, _sentence(rng, rng.randrange(1, 40), 500)) for i in range(30)]
    items += [(30, texts[130]), (31, None), (32, ""), (33, "zzz nowhere"), (34, texts[0] + " " + texts[0]), (35, "A b É"), (36, texts[-1])]
    monkeypatch.setattr(ranked_search, "QUERY_TERMS", 200)  # several blocks of queries
    monkeypatch.setattr(ranked_search, "POOL_BYTES", 5000)
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).withColumn("block", F.lit("x")).repartition(3)
    found = ranked_search.best_documents(docs, spark.createDataFrame(items, "item_id bigint, text string"), k=4).collect()
    assert sorted(map(tuple, found)) == _best(texts, items, 4)


def test_search_of_null_and_repeated_rows(spark):
    rows = [(None, "red fox"), (5, "red fox"), (5, "red fox"), (2, "blue fox"), (None, None)] + [(9, "green")] * 5
    items = spark.createDataFrame([(1, "red"), (1, "red"), (None, "blue")], "item_id bigint, text string")
    found = ranked_search.best_documents(spark.createDataFrame(rows, DOCS), items, k=2).collect()
    assert collections.Counter((r.item_id, r["rank"], r.doc_id) for r in found) == {(1, 1, 5): 2, (1, 2, 5): 2, (None, 1, 2): 1}
    none = spark.createDataFrame([], DOCS)
    assert ranked_search.best_documents(none, items).collect() == []


def test_bounds_are_never_below_scores(texts):
    pool = [(i, t) for i, t in enumerate(texts) if t]
    rng = random.Random(2)
    items = [(i, {t: rng.randrange(9000) for t in set(ranked_search.terms(_sentence(rng, 50)))}) for i in range(20)]
    queries = ranked_search.Queries(items, len(pool), 9000)
    close = []
    for batch in ranked_search._blocks(pool):
        row = batch.to_pylist()[0]
        bounds = queries.bounds(row["sizes"], row["width"], row["slices"])
        for place, text in enumerate(row["texts"]):
            scores = [s["score"] for s in queries.score(text, queries.ids)]
            assert (bounds[:, place] >= scores).all()
            close += [b <= 1.05 * s for b, s in zip(bounds[:, place], scores) if s]
    assert sum(close) > 0.8 * len(close)


# Periodic repeats


def _runs(words, min_length, min_repeats):
    out = []
    for q in range(1, len(words) // min_repeats + 1):
        i = 0
        while i + q < len(words):
            if words[i] != words[i + q]:
                i += 1
                continue
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            start, length = i, j - i + q
            smaller = any(all(words[k] == words[k + r] for k in range(start, start + length - r)) for r in range(1, q))
            if length >= max(min_length, min_repeats * q) and not smaller:
                out.append((start, length, q))
            i = j
    return sorted(out, key=lambda r: (r[0], r[2]))


def test_runs_match_brute_force():
    rng = random.Random(1)
    for _ in range(1500):
        n, vocabulary = rng.randrange(60), rng.choice([1, 2, 3, 5])
        words = [rng.randrange(vocabulary) for _ in range(n)]
        if n and rng.random() < 0.6:
            at, period = rng.randrange(n), rng.randrange(1, n // 3 + 2)
            words = [words[i] if i < at else words[at + (i - at) % period] for i in range(n)]
        for bounds in ((6, 4), (2, 2), (9, 3)):
            assert repeats.find_runs(words, *bounds) == _runs(words, *bounds)


def test_repeats_are_collapsed_and_summarised(spark):
    texts = ["x a b a b  a b\ta b a y", "a " * 9 + "b c " * 5, "", None, " \n", "no repeats here", "é " * 7]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).withColumn("Runs", F.lit(1)).withColumn("lang", F.lit("en"))
    rows = sorted(repeats.collapse_repeats(docs).collect(), key=lambda r: r.doc_id)
    assert rows[0].__fields__ == ["doc_id", "text", "lang", "runs", "collapsed"]
    assert [r.collapsed for r in rows] == ["x a b y", "a b c", "", "", "", "no repeats here", "é"]
    assert [[tuple(x) for x in r.runs] for r in rows] == [[(1, 9, 2)], [(0, 9, 1), (9, 10, 2)], [], [], [], [], [(0, 7, 1)]]
    found = {r.doc_id: r for r in repeats.repeat_summary(docs).collect()}
    assert tuple(found[1])[1:6] == (2, 9, 10, 2, 5000)
    assert found[1].runs_sha256 == hashlib.sha256(b"0,9,1\n9,10,2\n").hexdigest()
    assert found[1].collapsed_sha256 == hashlib.sha256(b"a b c").hexdigest()
    for i in (2, 3, 4, 5):
        assert tuple(found[i])[1:7] == (0, None, None, None, None, hashlib.sha256(b"").hexdigest())


# Packed n-gram counts


def test_packed_codes_and_counts_come_back():
    rng = np.random.default_rng(3)
    for n in (1, 2, 1000):
        for top in (3 * n, 1 << 40, (1 << 64) - 1):
            codes = np.unique(rng.integers(0, top, n, np.uint64, endpoint=True))
            assert (ngram_scores.unpack_codes(ngram_scores.pack_codes(codes), len(codes)) == codes).all()
        for usual in (0, 1):
            counts = np.maximum(usual, rng.integers(-500, 500, n))
            assert (ngram_scores.unpack_counts(*ngram_scores.pack_counts(counts, usual), n, usual) == counts).all()


def test_totals_return_to_the_places_of_their_ngrams():
    codes, n_words = ngram_scores.all_codes(["a b a b", None, "b", "a b"], 2)
    places = codes.argsort()
    starts = ngram_scores.run_starts(codes[places])
    times = np.diff(starts, append=len(codes))
    assert n_words == [4, 0, 1, 2]
    # Any word; then a b a b, ab ba ab; b; a b, ab.
    assert ngram_scores.in_places(places, times, times).tolist() == [1, 3, 4, 3, 4, 3, 1, 3, 4, 3, 4, 3]


def test_likely_among_keeps_every_key_and_few_others(spark):
    rows = spark.range(0, 200_000).withColumn("text", F.lit("x"))
    keys = spark.range(0, 200_000, 7).select(F.col("id").alias("node"))
    kept = {r.id for r in likely_among(rows, "id", keys, "node").select("id").collect()}
    wanted = set(range(0, 200_000, 7))
    assert wanted <= kept and len(kept - wanted) < 1000
    assert likely_among(rows, "id", keys.limit(0), "node").isEmpty()
