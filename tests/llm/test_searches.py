"""Linked shingle sets, ranked search and hard negatives against plain Python versions."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from feira.llm import hard_negatives, jobs, lexical_search, minhash


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def shingles(text):
    own = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    return {tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set()


def linked_by_hand(documents):
    """Smallest id reachable for each row, by comparing all pairs."""
    sets = [shingles(t) for _, t in documents]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and None not in (documents[i][0], documents[j][0]) and 100 * len(a & b) >= 85 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    first = [min((documents[k][0] for k in range(len(sets)) if group[k] == g and documents[k][0] is not None), default=None) for g in group]
    return [(d, len(s), f if d is not None else None, d is None or d == f) for (d, _), s, f in zip(documents, sets, first, strict=True)]


@pytest.fixture(scope="module")
def copies():
    """A text with copies that differ in a few words, some too many, and odd rows."""
    chance = random.Random(3)
    base = [f"w{k}" for k in range(200)]
    out = [(100, " ".join(base))]
    for k in range(40):
        own = base[:]
        for _ in range(k % 8):
            own[chance.randrange(200)] = f"new{chance.random()}"
        out.append((101 + k, " ".join(own)))
    out += [(1, None), (2, ""), (3, " \t\n"), (4, "One two"), (5, "one  TWO"), (6, "one two three"), (7, "É one"), (8, "é one")]
    out += [(9, "again and again " * 4000), (10, "again and again " * 3999), (11, "a b c d e f"), (11, "a b c d e f"), (11, "quite another text of six words"), (None, "a b c d e f")]
    return out


def test_linked_documents_match_a_search_of_all_pairs(spark, copies, monkeypatch):
    docs = spark.createDataFrame([(*c, 1) for c in copies], "doc_id long, text string, set_hash int")
    key = lambda r: tuple((x is not None, x) for x in r)
    want = sorted(linked_by_hand(copies), key=key)
    assert sorted(map(tuple, minhash.near_duplicates(docs).collect()), key=key) == want
    monkeypatch.setattr(minhash, "PART", 1500)  # a group of copies is compared in parts
    monkeypatch.setattr("feira.llm.spread.LOT", 7)  # and frequent keys are dealt over tasks
    assert sorted(map(tuple, minhash.near_duplicates(docs).collect()), key=key) == want
    assert minhash.near_duplicates(docs.limit(0)).count() == 0


def test_each_pair_of_similar_sets_shares_a_band():
    chance = np.random.default_rng(1)
    for size in (8, 40, 300, 5000):
        missed = 0
        for _ in range(200):
            one = chance.integers(0, 1 << 64, size, np.uint64)
            other = one.copy()
            other[: int(size * 0.08)] = chance.integers(0, 1 << 64, int(size * 0.08), np.uint64)
            missed += not (minhash.bands(np.unique(one)) == minhash.bands(np.unique(other))).any()
        assert missed == 0


def ranked_by_hand(documents, items, top):
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
    held = [(d, Counter(terms(t))) for d, t in documents if terms(t) and d is not None]
    count, length = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scores = []
        for d, c in held:
            norm = 50 + 50 * sum(c.values()) * count // length
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * norm)) for t in set(terms(text)) if c[t])
            if score:
                scores.append((-score, d))
        out += [(item, rank, d, -s) for rank, (s, d) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("shard", [4096, 25])
def test_ranking_matches_a_sum_over_all_documents(spark, monkeypatch, shard):
    monkeypatch.setattr(lexical_search, "SHARD", shard)
    monkeypatch.setattr(lexical_search, "BUNDLE", 8)
    chance = random.Random(5)
    text = lambda n: " ".join(f"T{int(chance.paretovariate(0.7)) % 400}" for _ in range(n))
    documents = [(k, text(chance.randrange(1, 60))) for k in range(300)]
    documents += [(k + 300, t) for k, t in documents[:40]] + [(900, None), (901, ""), (902, "..."), (903, "t1 " * 50_000), (None, "t1 t2")]
    items = [(f"i{k}", text(12)) for k in range(20)] + [("null", None), ("empty", ""), ("unknown", "zzz"), ("é", "T3 É-t4 t4")]
    docs = spark.createDataFrame([(*d, 1) for d in documents], "doc_id long, text string, score int").repartition(3)
    queries = spark.createDataFrame([(*i, 1) for i in items], "item_id string, text string, doc_id int")
    got = lexical_search.search(docs, queries, top=10)
    assert sorted(map(tuple, got.collect())) == ranked_by_hand(documents, items, 10)
    assert lexical_search.search(docs.limit(0), queries).count() == lexical_search.search(docs, queries.limit(0)).count() == 0


def mined_by_hand(rows, anchors):
    own = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, label, vector in own:
        if a not in anchors:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, la) for i, la, v in own if i != a)
        for p, positive, la in [s for s in scored if s[2] == label][:5]:
            near = [(n, i) for n, i, other in scored if other != label and 80 * -p <= 100 * -n <= 100 * -p][:5]
            out += [(a, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("slice_size", [1 << 21, 300])
def test_hard_negatives_match_a_search_of_all_rows(spark, monkeypatch, slice_size):
    monkeypatch.setattr(hard_negatives, "SLICE", slice_size)
    chance = random.Random(9)
    rows = [(k, [chance.gauss(0.3, 0.3) for _ in range(6)], k % 3) for k in range(400)]
    rows += [(k + 400, v, (label + k) % 3) for k, v, label in rows[:60]]  # equal scores
    rows += [(500, None, 1), (510, [1.0, None], 1), (520, [math.nan] * 6, 1), (530, [math.inf] * 6, 1), (540, [0.1] * 6, None), (None, [0.1] * 6, 1), (550, [], 2), (560, [4e5] * 6, 0), (570, [0.5, 0.5], 1)]
    table = spark.createDataFrame([(*r, 7) for r in rows], "vec_id long, embedding array<double>, label int, anchor_id int").repartition(3)
    got = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == mined_by_hand(rows, set(range(0, 600, 10)))
    assert hard_negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.hard_negatives(table, F.lit(False)).count() == 0


def test_jobs_read_their_tables(spark, tmp_path, copies):
    spark.createDataFrame(copies[:60], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, "w3 w4")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert jobs.similar_documents(spark, str(tmp_path)).columns == ["doc_id", "n_shingles", "component_id", "kept"]
    found = jobs.benchmark_sources(spark, str(tmp_path))
    assert found.columns == ["item_id", "rank", "doc_id", "score"] and found.count() == 41
