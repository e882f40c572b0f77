"""Quality rules: counts over each text, and a classifier trained on labelled documents.

The classifier is a logistic regression on hashed word and character n-grams. Its score is the mean
weight of a text's n-grams, so scoring costs a few array passes over each Arrow batch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.llm.words import Words, mix, run_hashes, text_chunks, words_of
from kestrel.sources.tables import read_table

BITS = 15  # hashed n-grams: so many bits each for words and for characters
MIN_WORDS, MAX_REPEAT_PERCENT, MIN_QUALITY = 50, 50, 0.5
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


@dataclass(frozen=True)
class QualityModel:
    """Weights of the hashed n-grams, and the line that turns a score into a probability."""

    weights: np.ndarray
    slope: float
    shift: float

    def probability(self, score: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * score + self.shift, -50, 50)))


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set in each text's bytes (or words)."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def _repeated(text: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item whether its value occurs twice or more in its text, and whether it did so before."""
    own = mix(value + mix(text.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(own, kind="stable")
    again = own[order][1:] == own[order][:-1]
    twice, before = np.zeros(len(own), bool), np.zeros(len(own), bool)
    before[order[1:][again]] = True
    twice[order[1:][again]] = True
    twice[order[:-1][again]] = True
    return twice, before


def counts_of(words: Words) -> dict[str, np.ndarray]:
    """The counts of ``judge_quality`` for each text."""
    data, bounds = words.data, words.bounds
    inside = np.zeros(len(data) + 1, np.int8)
    inside[words.start] += 1
    np.subtract.at(inside, words.end, 1)
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    n, h = len(words.hash), words.hash
    windows = max(0, n - 2)
    value = mix(mix(h[:windows] + h[1:][:windows] * np.uint64(3)) + h[2:][:windows] * np.uint64(5))
    whole = np.flatnonzero(words.text[:windows] == words.text[2:][:windows])
    twice, _ = _repeated(words.text[whole], value[whole])
    covered = np.zeros(n, bool)
    for i in range(3):
        covered[whole[twice] + i] = True
    breaks = np.union1d(np.flatnonzero(data == 10) + 1, bounds)
    line_start, line_end = breaks[:-1], breaks[1:]
    line_end = line_end - (data[line_end - 1] == 10) if len(line_end) else line_end
    used = _per_text(inside, np.append(line_start, len(data))) > 0 if len(line_start) else np.zeros(0, bool)
    line_start, line_end = line_start[used], line_end[used]
    line_text = np.searchsorted(bounds, line_start, side="right") - 1
    _, before = _repeated(line_text, run_hashes(data, line_start, line_end))
    return {
        "n_words": np.diff(words.first),
        "word_chars": _per_text(inside & ((data & 0xC0) != 0x80), bounds),
        "n_symbols": _per_text(_SYMBOL[data], bounds),
        "n_dup_lines": np.bincount(line_text[before], minlength=len(bounds) - 1),
        "n_repeat_words": _per_text(covered, words.first),
    }


def ngrams_of(words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """``(text, feature)`` of the hashed n-grams: single words and pairs, and runs of three bytes."""
    shift, text, h = np.uint64(64 - BITS), words.text, words.hash
    pair = text[1:] == text[:-1]
    both = mix(h[1:] * np.uint64(3) + h[:-1])[pair]
    found = [(np.concatenate([text, text[1:][pair]]), (np.concatenate([h, both]) >> shift).astype(np.int64))]
    data = words.data.astype(np.uint64)
    runs = mix(data[2:] | data[1:-1] << np.uint64(8) | data[:-2] << np.uint64(16))
    owner = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    whole = owner[2:] == owner[:-2]
    return [*found, (owner[2:][whole], (runs[whole] >> shift).astype(np.int64) + (1 << BITS))]


def scores_of(words: Words, weights: np.ndarray) -> np.ndarray:
    """Mean weight of each text's word n-grams plus that of its character n-grams."""
    n, total = len(words.bounds) - 1, np.zeros(len(words.bounds) - 1)
    for text, feature in ngrams_of(words):
        total += np.bincount(text, weights[feature], n) / np.maximum(1, np.bincount(text, minlength=n))
    return total


_SHARES = T.StructType([T.StructField("feature", T.ArrayType(T.IntegerType())), T.StructField("share", T.ArrayType(T.FloatType()))])


def _ngram_shares(column: pa.Array) -> pa.Array:
    """Each text's distinct hashed n-grams with their shares."""
    features, shares, sizes = [np.zeros(0, np.int32)], [np.zeros(0, np.float32)], [np.zeros(1, np.int64)]
    for _, data, bounds in text_chunks(column):
        keys, parts = [], []
        for text, feature in ngrams_of(words_of(data, bounds, lower=False)):
            key, count = np.unique(text * (2 << BITS) + feature, return_counts=True)
            keys.append(key)
            parts.append(count / np.bincount(text, minlength=len(bounds) - 1)[key // (2 << BITS)])
        key = np.concatenate(keys)
        order = np.argsort(key)
        features.append((key[order] % (2 << BITS)).astype(np.int32))
        shares.append(np.concatenate(parts)[order].astype(np.float32))
        sizes.append(np.bincount(key // (2 << BITS), minlength=len(bounds) - 1))
    ends = pa.array(np.cumsum(np.concatenate(sizes)).astype(np.int32))
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(ends, np.concatenate(x)) for x in (features, shares)], ["feature", "share"])


def train_quality(docs: DataFrame, labels: DataFrame, per_class: int = 1000, passes: int = 150) -> QualityModel | None:
    """Fit on at most ``per_class`` labelled documents of each class, chosen by a hash of their ids.

    Three quarters train the weights; the rest calibrate the probability, weighted to the classes'
    shares among all labels. The sample's n-gram counts (of bounded size) are all that reaches the
    driver. Labels other than 0 and 1, and labelled rows without a document, take no part; of rows that
    share an id, the first text in order counts. A model needs two documents of each class, one to train
    and one to calibrate on; without them there is None.
    """
    known = labels.where(F.col("quality").isin(0, 1)).select(F.col("doc_id").alias("__id"), F.col("quality").alias("__good"))
    sizes = {r["__good"]: r["count"] for r in known.groupBy("__good").count().collect()}
    by_hash = [F.xxhash64("__id"), "__id"]
    chosen = known.where("__good = 0").orderBy(*by_hash).limit(per_class).union(
        known.where("__good = 1").orderBy(*by_hash).limit(per_class))
    shares = F.arrow_udf(_ngram_shares, _SHARES)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("__id"))  # 2 * per_class rows at most
    texts = texts.groupBy("doc_id").agg(F.min("text").alias("text"), F.min("__good").alias("__good"))
    rows = texts.select("doc_id", "__good", shares("text").alias("x")).select("doc_id", "__good", "x.*").toArrow()
    if not len(rows):
        return None
    rows = rows.sort_by("doc_id").combine_chunks()
    good = rows["__good"].to_numpy().astype(float)
    if min(good.sum(), (1 - good).sum()) < 2:
        return None
    column = rows["feature"].combine_chunks()
    sizes_of = np.diff(column.offsets.to_numpy())
    owner = np.repeat(np.arange(len(good)), sizes_of)
    feature, share = column.flatten().to_numpy(), rows["share"].combine_chunks().flatten().to_numpy().astype(float)
    turn = np.where(good == 1, np.cumsum(good), np.cumsum(1 - good))  # each class's documents, numbered from 1
    held = turn % 4 == 2
    balance = np.where(good == 1, 0.5 / max(1, good[~held].sum()), 0.5 / max(1, (1 - good)[~held].sum())) * ~held
    weights, bias, speed = np.zeros(2 << BITS), 0.0, np.full(2 << BITS, 1e-8)
    for _ in range(passes):  # gradient steps, each weight slowed by its own past gradients
        score = np.bincount(owner, weights[feature] * share, len(good)) + bias
        error = balance * (good - 1 / (1 + np.exp(-np.clip(score, -50, 50))))
        slope = np.bincount(feature, error[owner] * share, 2 << BITS) - 1e-6 * weights
        speed += slope * slope
        weights += 0.5 * slope / np.sqrt(speed)
        bias += error.sum()
    score = np.bincount(owner, weights[feature] * share, len(good))
    return _calibrate(weights, score[held], good[held], sizes[1] / (sizes[0] + sizes[1]))


def _calibrate(weights: np.ndarray, score: np.ndarray, good: np.ndarray, prior: float) -> QualityModel:
    """Platt's line through held-out scores, by Newton steps on smoothed targets."""
    n1, n0 = max(1.0, good.sum()), max(1.0, (1 - good).sum())
    target = np.where(good == 1, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    weight = np.where(good == 1, prior / n1, (1 - prior) / n0)
    x, line = np.stack([score, np.ones(len(score))], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -50, 50)))
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2)
        line = line + np.clip(np.linalg.solve(curve, x.T @ (weight * (target - p)) - 1e-6 * line), -5, 5)
    if line[0] <= 0:  # a few held-out documents that fell on the wrong sides say nothing about the scale
        line = np.array([1.0, np.log(prior / (1 - prior))])
    return QualityModel(weights, float(line[0]), float(line[1]))


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_REPORT = T.StructType([*(T.StructField(c, T.LongType()) for c in COUNTS), T.StructField("quality", T.DoubleType())])


def judge_quality(docs: DataFrame, model: QualityModel | None, text: str = "text") -> DataFrame:
    """``docs`` with counts over the whole text, ``quality``, ``base_failed`` and ``kept``.

    * ``n_words``, ``word_chars``: words and the characters in them
    * ``n_symbols``: characters of ``#*$%&|<>``
    * ``n_dup_lines``: lines with a word that equal an earlier line
    * ``n_repeat_words``: words in runs of three that the text holds twice or more
    * ``base_failed``: under 50 words, or more than half of them repeated in that way
    * ``kept``: not ``base_failed``, and the probability ``quality`` of being a good document reaches 0.5

    Null texts count as empty and fail. Without a model, ``quality`` is null and the counts decide
    alone. Columns with the result's names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of fixed size: two weights for each of 2^BITS hashes

    def report(column: pa.Array) -> pa.Array:
        parts: dict[str, list[np.ndarray]] = {c: [] for c in (*COUNTS, "quality")}
        for _, data, bounds in text_chunks(column):
            words = words_of(data, bounds, lower=False)
            for name, value in counts_of(words).items():
                parts[name].append(value)
            if shared.value is not None:
                parts["quality"].append(shared.value.probability(scores_of(words, shared.value.weights)))
        arrays = [pa.array(np.concatenate(parts[c]) if parts[c] else [], pa.int64()) for c in COUNTS]
        scores = pa.array(np.concatenate(parts["quality"]), pa.float64()) if parts["quality"] else pa.nulls(len(column), pa.float64())
        return pa.StructArray.from_arrays([*arrays, scores], [*COUNTS, "quality"])

    judged = docs.withColumn("__report", F.arrow_udf(report, _REPORT)(text))
    failed = (F.col("__report.n_words") < MIN_WORDS) | (
        100 * F.col("__report.n_repeat_words") > MAX_REPEAT_PERCENT * F.col("__report.n_words"))
    return judged.withColumns({
        **{c: F.col(f"__report.{c}") for c in (*COUNTS, "quality")}, "base_failed": failed,
        "kept": ~failed & F.coalesce(F.col("__report.quality") >= MIN_QUALITY, F.lit(True)),
    }).drop("__report")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document judged by the quality rules."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_quality(docs, read_table(spark, data_dir, "labels"))
    return judge_quality(docs, model).select("doc_id", *COUNTS, "base_failed", "kept", "quality")
