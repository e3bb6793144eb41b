"""Quality rules: simple text statistics, then a trained classifier with fixed thresholds.

The classifier is a logistic regression over hashed word and character n-grams with two outputs, good
quality and toxicity. It learns from labelled documents, is calibrated to probabilities on rows held
back from training, and scores all documents in Arrow batches.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, DoubleType, LongType, StructField

from feira.llm.texts import ALPHANUMERIC, LOWER, NOT_SPACE, Words, byte_class, free_name, map_texts, mix, slices, sums_by_text, text_bytes

#: Labelled documents to learn from, at most this many of each combination of labels.
ROWS_PER_CLASS = 1500
BITS = 18
KINDS = 5
#: Features that the model uses for each output, at most; each in so many texts at least, and so many deviations off.
FEATURES = 1000
MIN_TEXTS = 8
MIN_DEVIATION = 4
#: One row in so many calibrates the scores and is not learned from.
HELD_BACK = 4
MIN_QUALITY = 0.5
MAX_TOXICITY = 0.5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
NOT_CONTINUATION = ~byte_class((0x80, 0xBF))
NOT_NEWLINE = ~byte_class((0x0A, 0x0A))
SEED = np.uint64(0xC2B2AE3D27D4EB4F)


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Per text: words, code points in words, symbols, lines that repeat an earlier one, and words in repeated runs."""
    words = Words(data, offsets, NOT_SPACE)
    lines = Words(data, offsets, NOT_NEWLINE)
    letters = NOT_SPACE[data]
    filled = sums_by_text(letters, np.append(lines.starts, len(data))) > 0 if len(lines) else np.zeros(0, bool)
    text_of_line = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), lines.counts)
    keys = mix(text_of_line + SEED) ^ lines.hashes()
    again = np.ones(len(keys), bool)
    again[np.unique(keys, return_index=True)[1]] = False
    return {
        "n_words": words.counts,
        "word_chars": sums_by_text(letters & NOT_CONTINUATION[data], offsets),
        "n_symbols": sums_by_text(SYMBOLS[data], offsets),
        "n_dup_lines": sums_by_text(again & filled, lines.first),
        "n_repeat_words": _repeated_words(words),
    }


def _repeated_words(words: Words) -> np.ndarray:
    if len(words) < REPEAT_WINDOW:
        return np.zeros(len(words.counts), np.int64)
    hashes, last = words.hashes(), len(words) - REPEAT_WINDOW + 1
    text_of_word = np.repeat(np.arange(len(words.counts)), words.counts)
    runs = mix(text_of_word[:last].astype(np.uint64) + SEED)
    for k in range(REPEAT_WINDOW):
        runs = runs * SEED + hashes[k : k + last]
    starts = np.flatnonzero(text_of_word[:last] == text_of_word[REPEAT_WINDOW - 1 :])
    order = np.argsort(runs[starts])
    ordered = runs[starts][order]
    same = ordered[1:] == ordered[:-1]
    repeated = starts[order[np.append(same, False) | np.append(False, same)]]
    edges = np.zeros(len(words) + 1, np.int64)
    edges[repeated] += 1
    edges[repeated + REPEAT_WINDOW] -= 1
    return sums_by_text(np.cumsum(edges[:-1]) > 0, words.first)


def hashed_features(data: np.ndarray, offsets: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Feature numbers by kind, each with the index of every text's first one and the end of its last.

    The kinds are words, pairs of words, and runs of 3 bytes as written and of 5 and 7 in lower case.
    """
    lower = LOWER[data]
    words = Words(lower, offsets, ALPHANUMERIC)
    hashes = words.hashes()
    kinds = [(hashes, words.first, 1), (hashes, words.first, 2), (data, offsets, 3), (lower, offsets, 5), (lower, offsets, 7)]
    out = []
    for kind, (units, first, width) in enumerate(kinds):
        runs = np.zeros(max(len(units) - width + 1, 0), np.uint64)
        for k in range(width):
            runs = runs * SEED + units[k : k + len(runs)]
        ends = np.maximum(first[1:] - width + 1, first[:-1])
        out.append(((mix(runs) >> np.uint64(64 - BITS)).astype(np.int32) + (kind << BITS), np.stack([first[:-1], ends])))
    return out


def _present(kinds: list[tuple[np.ndarray, np.ndarray]], chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and feature number of each chosen feature that a text has, once each; chosen: flags by number."""
    found = []
    for features, (low, high) in kinds:
        at = np.flatnonzero(chosen[features])
        text = np.searchsorted(low, at, "right") - 1
        inside = at < high[text]
        found.append((text[inside] << 32) + features[at[inside]])
    pairs = np.unique(np.concatenate(found))
    return pairs >> 32, pairs & 0xFFFFFFFF


@dataclass
class QualityModel:
    """Weights of the chosen features for good quality and for toxicity, already calibrated."""

    weights: np.ndarray
    offsets: np.ndarray

    def probabilities(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Two columns: probability of good quality, probability of toxicity."""
        text, feature = _present(hashed_features(data, offsets), self.weights.any(0))
        total = np.stack([np.bincount(text, w[feature], len(offsets) - 1) for w in self.weights], 1) + self.offsets
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def labelled_sample(docs: DataFrame, labels: DataFrame, doc_id: str, text: str, quality: str, toxic: str) -> DataFrame:
    """The labelled documents to learn from: a fixed number of each combination of labels, picked by a hash of the id."""
    known = labels.where(F.col(quality).isin(0, 1) & F.col(toxic).isin(0, 1)).select(F.col(doc_id).alias("id"), F.col(quality).alias("good"), F.col(toxic).alias("toxic"))
    picked = None
    for good in (0, 1):
        for bad in (0, 1):
            of_class = known.where((F.col("good") == good) & (F.col("toxic") == bad)).orderBy(F.xxhash64("id"), "id").limit(ROWS_PER_CLASS)
            picked = of_class if picked is None else picked.unionAll(of_class)
    return docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(picked), "id")


def telling_features(sample: DataFrame, target: str) -> list[int]:
    """The features whose presence tells most about a label, by how far their counts are from chance."""

    def count(batches):
        total = np.zeros(KINDS << BITS, np.int64)
        for part in (p for batch in batches for p in slices(batch, "text")):
            _, features = _present(hashed_features(*text_bytes(part.column("text"))), np.ones(len(total), bool))
            total += np.bincount(features, minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen], pa.int64())], ["feature", "n"])

    total = sample.agg(F.count("*"), F.coalesce(F.avg(target), F.lit(0.0))).first()
    share = total[1]
    if not 0 < share < 1:
        return []
    counted = None
    for answer in (0, 1):
        part = sample.where(F.col(target) == answer).select("text").mapInArrow(count, "feature long, n long").withColumn("yes", F.col("n") * answer)
        counted = part if counted is None else counted.unionAll(part)
    sums = counted.groupBy("feature").agg(F.sum("n").alias("n"), F.sum("yes").alias("yes")).where(f"n >= {MIN_TEXTS}")
    far = F.abs(F.col("yes") - share * F.col("n")) / F.sqrt(share * (1 - share) * F.col("n"))
    return [r.feature for r in sums.where(far >= MIN_DEVIATION).orderBy(far.desc(), "feature").limit(FEATURES).collect()]


def train(sample: DataFrame, class_sizes: dict[tuple[int, int], int]) -> QualityModel:
    """Learn from rows of (id, text, good, toxic); class_sizes: labelled rows of each (good, toxic) in all.

    Without rows, or where all have the same label, that output accepts every document.
    """
    weights, offsets = np.zeros((2, KINDS << BITS), np.float32), np.array([50.0, -50.0])
    for k, target in enumerate(("good", "toxic")):
        chosen = np.array(telling_features(sample, target), np.int64)
        if not len(chosen):
            continue
        flags = np.zeros(KINDS << BITS, bool)
        flags[chosen] = True

        def features(batch: pa.RecordBatch, flags=flags) -> list:
            text, feature = _present(hashed_features(*text_bytes(batch.column("text"))), flags)
            cuts = np.searchsorted(text, np.arange(batch.num_rows + 1))
            return [pa.array([feature[a:b].astype(np.int32).tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())]

        rows = map_texts(sample, "text", [StructField("features", BinaryType())], features, ["id", "good", "toxic"]).collect()
        rows.sort(key=lambda r: (r.id, r.features))
        column = np.zeros(KINDS << BITS, np.int32)
        column[chosen] = np.arange(len(chosen))
        x = np.zeros((len(rows), len(chosen)), np.float32)
        for i, r in enumerate(rows):
            x[i, column[np.frombuffer(r.features, np.int32)]] = 1
        y = np.array([r[target] for r in rows], float)
        sampled = {c: sum((r.good, r.toxic) == c for r in rows) for c in class_sizes}
        share = np.array([class_sizes[r.good, r.toxic] / sampled[r.good, r.toxic] for r in rows])
        back = np.arange(len(rows)) % HELD_BACK == 0
        w, b = logistic_fit(x[~back], y[~back], share[~back], 1.0)
        slope, shift = logistic_fit((x[back] @ w + b)[:, None], y[back], share[back], 0.1) if 0 < y[back].mean() < 1 else (np.ones(1), 0.0)
        slope = max(float(slope[0]), 1e-3)
        weights[k, chosen], offsets[k] = w * slope, b * slope + shift
    return QualityModel(weights, offsets)


def logistic_fit(x: np.ndarray, y: np.ndarray, share: np.ndarray, ridge: float, steps: int = 25) -> tuple[np.ndarray, float]:
    """Weights and offset of a ridge logistic regression, by damped Newton steps."""
    x = np.column_stack([x, np.ones(len(x))]).astype(np.float64)
    share = share / share.mean()
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (share * np.maximum(p * (1 - p), 1e-6))) @ x + np.diag(penalty), x.T @ (share * (p - y)) + penalty * w)
        w -= step * min(1, 5 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-4:
            break
    return w[:-1], float(w[-1])


STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
VERDICT = ("base_failed", "quality", "toxicity", "kept")


def train_from_labels(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", quality: str = "quality", toxic: str = "toxic") -> QualityModel:
    """Train on a bounded sample of the labelled documents; labels other than 0 and 1 are ignored."""
    sizes = {(r.good, r.toxic): r["count"] for r in labels.where(F.col(quality).isin(0, 1) & F.col(toxic).isin(0, 1)).groupBy(F.col(quality).alias("good"), F.col(toxic).alias("toxic")).count().collect()}
    sample = labelled_sample(docs, labels, doc_id, text, quality, toxic).persist()
    try:
        return train(sample, sizes)
    finally:
        sample.unpersist()


def judge(docs: DataFrame, model: QualityModel, text: str = "text", keep: list[str] | None = None, into: tuple[str, ...] = STATISTICS + VERDICT) -> DataFrame:
    """Append text statistics, the two probabilities and the verdict to each document.

    A text fails the base rules if it has fewer than ten words, or more than a fifth of its words in
    five-word runs that it repeats; null and empty texts therefore fail. Other texts are kept if the
    model finds them of good quality and not toxic. Each row is judged by itself.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batch: pa.RecordBatch) -> list:
        data, offsets = text_bytes(batch.column(text))
        found = text_statistics(data, offsets)
        failed = (found["n_words"] < MIN_WORDS) | (100 * found["n_repeat_words"] > MAX_REPEAT_PERCENT * found["n_words"])
        good, toxic = shared.value.probabilities(data, offsets).T
        return [*(pa.array(found[s], pa.int64()) for s in STATISTICS), failed, good, toxic, ~failed & (good >= MIN_QUALITY) & (toxic < MAX_TOXICITY)]

    kinds = [LongType()] * len(STATISTICS) + [BooleanType(), DoubleType(), DoubleType(), BooleanType()]
    return map_texts(docs, text, [StructField(n, k) for n, k in zip(into, kinds, strict=True)], work, keep)


def good_documents(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """The documents that the rules and the model keep, with their columns as they are."""
    into = tuple(free_name(docs, n) for n in STATISTICS + VERDICT)
    return judge(docs, model, text, into=into).where(F.col(into[-1])).drop(*into)
