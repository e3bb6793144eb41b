"""The quality classifier and the language model: exact statistics, and accuracy on rows not trained on."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feira.llm import language_model, quality
from feira.llm.texts import text_bytes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n ", "one", "a b c d e a b c d e f", "é é é é é é\né é é é é é\n\n\n", "x # | x\nx # | x\ny\n y\ny", "tab\tand\x0bfeed " * 9]


def plain_statistics(text):
    text = text or ""
    words, seen, again = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            again += line in seen
            seen.add(line)
    runs = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
    repeated = {k + j for k in range(len(words) - 4) if runs[tuple(words[k : k + 5])] > 1 for j in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated)


def test_text_statistics_match_a_plain_version():
    found = quality.text_statistics(*text_bytes(pa.array(ODD)))
    assert list(zip(*(found[s].tolist() for s in quality.STATISTICS), strict=True)) == [plain_statistics(t) for t in ODD]


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up documents: plain ones, ones full of signs, and ones with insults."""
    rng = random.Random(4)
    words = ["".join(rng.choices("aeionrst", k=rng.randint(3, 8))) for _ in range(300)]
    rows = []
    for k in range(600):
        own = rng.choices(words, k=rng.randint(30, 80))
        good, toxic = int(k % 3 != 0), int(k % 5 == 0)
        if not good:
            own = [w + rng.choice(("###", "$$$")) for w in own]
        if toxic:
            own[rng.randrange(30)] = rng.choice(("scumbag", "scummy", "scum"))
        rows.append((k, " ".join(own), good, toxic))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")


def test_classifier_is_right_on_rows_it_has_not_seen(spark, labelled):
    model = quality.train_from_labels(labelled.select("doc_id", "text"), labelled.where("doc_id < 400").select("doc_id", "quality", "toxic"))
    judged = quality.judge(labelled.where("doc_id >= 400").withColumnRenamed("quality", "good"), model).collect()
    right = sum(r.kept == (r.good == 1 and r.toxic == 0) for r in judged)
    assert right >= 0.97 * len(judged)


def test_good_documents_without_labels_follow_the_base_rules(spark, labelled):
    model = quality.train_from_labels(labelled.select("doc_id", "text"), labelled.select("doc_id", "quality", "toxic").limit(0))
    docs = spark.createDataFrame([(k, t, True) for k, t in enumerate(ODD)] + [(9, "ten different words are in this text as you see", None)], "doc_id long, text string, kept boolean")
    kept = quality.good_documents(docs, model)
    assert kept.dtypes == docs.dtypes and [r.doc_id for r in kept.collect()] == [6, 9]
    assert quality.good_documents(docs.limit(0), model).count() == 0


@pytest.mark.parametrize("order", [2, 3, 4])
def test_language_model_counts_and_probabilities(spark, order):
    texts = ["a b a b a c", "A b", None, "", "b a  c d", "a b a b a c", "zz a b", "q"]
    docs = spark.createDataFrame([(k, t, 0.5) for k, t in enumerate(texts)], "doc_id long, text string, score double").repartition(3)
    held = F.col("doc_id") >= 6
    got = {r.doc_id: r for r in language_model.score(docs, held, order=order).collect()}
    tokens = [[*WORD.findall((t or "").lower()), "\n"] for t in texts]
    words = Counter(w for own in tokens[:6] for w in own)
    n, v = sum(words.values()), len(words)

    def ending_at(own, k):
        return tuple((["\n"] * order + own)[k + 1 : k + 1 + order])

    counts = {order: Counter(ending_at(own, k) for own in tokens[:6] for k in range(len(own)))}
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(run[1:] for run in counts[length + 1])
    off = {k: language_model.discounts(np.array([sum(c == x for c in own.values()) for x in (1, 2, 3, 4)])) for k, own in counts.items()}

    def probability(run):
        if not run:
            return 1 / (v + 1)
        own = {x: c for x, c in counts[len(run)].items() if x[:-1] == run[:-1]}
        if not own:
            return probability(run[1:])
        taken = lambda c: off[len(run)][min(c, 3)]
        return (max(own.get(run, 0) - taken(own.get(run, 0)), 0) + sum(map(taken, own.values())) * probability(run[1:])) / sum(own.values())

    assert abs(sum(probability((*ending_at(["a", "b"], 1)[1:], w)) for w in [*words, "unknown"]) - 1) < 1e-9
    for k, own in enumerate(tokens):
        r = got[k]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (k >= 6, len(own), sum(w in words for w in own), n)
        assert math.isclose(r.base_score, sum(math.log10((words[w] + 1) / (n + v + 1)) for w in own))
        assert math.isclose(r.score, sum(math.log10(probability(ending_at(own, j))) for j in range(len(own))))


def test_language_model_without_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert language_model.score(docs.limit(0), F.lit(False)).count() == 0
    assert [r.score for r in language_model.score(docs, F.lit(True)).collect()] == [0, 0]


def test_sorted_keys_are_found_whole_or_in_halves():
    rng = np.random.default_rng(5)
    for top in (1 << 36, 1 << 63):
        keys = np.unique(rng.integers(0, top, 4000, np.uint64))
        held = language_model.SortedKeys.of(keys)
        assert bool(len(held.starts)) == (top == 1 << 36)
        assert (held.find(keys) == np.arange(len(keys))).all() and (held.at(np.arange(len(keys))) == keys).all()
        others = np.setdiff1d(np.append(keys + np.uint64(1), np.uint64(1 << 63)), keys)
        assert (held.find(others) == -1).all()
    assert language_model.SortedKeys.of(keys[:0]).find(keys[:2]).tolist() == [-1, -1]


def test_keys_are_found_in_ranges_of_every_size():
    rng = np.random.default_rng(3)
    upper = np.repeat([0, 2, 3, 9], [1, 700, 2, 61]).astype(np.uint64)
    keys = np.unique(upper << np.uint64(32) | rng.integers(0, 3000, len(upper)).astype(np.uint64))
    stored = language_model.SortedKeys.of(keys)
    assert len(stored.starts)
    wanted = np.concatenate([keys, keys + np.uint64(1), np.arange(12, dtype=np.uint64) << np.uint64(32)])
    places = {int(k): i for i, k in enumerate(keys)}
    assert stored.find(wanted).tolist() == [places.get(int(k), -1) for k in wanted]
