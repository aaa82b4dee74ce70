"""Quality rules: fixed limits on what a text repeats, then a logistic regression on hashed n-grams.

The regression reads word and character n-grams, learns from labelled rows and
is calibrated on a part of them that it hasn't seen, so its threshold is a
probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidewater.llm.learning import BUCKETS, Features, Sample, char_ngrams, labelled_sample, unit, word_buckets

WHITE_SPACE, SYMBOLS = " \t\n\v\f\r", "#*$%&|<>"
#: Labelled rows that the regression learns from.
MOST_ROWS = 6000
#: Fewest words, and the largest share of words (percent) in three-word runs that occur again.
FEWEST_WORDS, MOST_REPEATED = 50, 50
#: Least probability of good quality.
LEAST_GOOD = 0.4


def features(text: str, words: list[bytes] | None = None) -> Features:
    """Character 4-grams, words and word pairs, each set damped and scaled to length one."""
    chars, n_chars = char_ngrams(text, 4)
    (words, n_words), (pairs, n_pairs) = word_buckets(
        text.encode("utf-8", "replace").split() if words is None else words)
    return (np.concatenate([chars.astype(np.int32), words.astype(np.int32) + BUCKETS, pairs.astype(np.int32) + 2 * BUCKETS]),
            np.concatenate([unit(np.sqrt(n_chars)), unit(np.sqrt(n_words)), unit(np.sqrt(n_pairs))]))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(sample: Sample, size: int, steps: int = 80) -> np.ndarray:
    """Weights, then the bias, of a calibrated logistic regression for labels 0 and 1."""
    n = len(sample.label)
    if n == 0 or sample.label.min() == sample.label.max():
        return np.append(np.zeros(size), 30.0 if n == 0 or sample.label[0] else -30.0).astype(np.float32)
    learn = np.arange(n) % 5 != 0
    weights, bias, seen = np.zeros(size), 0.0, np.full(size, 1e-6)
    for _ in range(steps):
        scores = bias + np.bincount(sample.row, weights[sample.index] * sample.value, n)
        error = (sigmoid(scores) - sample.label) * learn
        slope = np.bincount(sample.index, error[sample.row] * sample.value, size) + 0.01 * weights
        seen += slope * slope
        weights -= 0.3 * slope / np.sqrt(seen)
        bias -= 2 * error.sum() / learn.sum()
    scores = bias + np.bincount(sample.row, weights[sample.index] * sample.value, n)[~learn]
    truth, scale, shift = sample.label[~learn], 1.0, 0.0
    for _ in range(500):  # Platt's scaling; the small pull to 1 keeps it finite where the classes are apart
        error = sigmoid(scale * scores + shift) - truth
        scale -= 0.1 * ((error * scores).mean() + 0.01 * (scale - 1))
        shift -= 0.1 * error.mean()
    return np.append(scale * weights, scale * bias + shift).astype(np.float32)


def repeated_words(words: list[bytes]) -> int:
    """Words within runs of three that occur twice or more, each counted once."""
    if len(words) < 4:
        return 0
    ids: dict[bytes, int] = {}
    w = np.fromiter((ids.setdefault(x, len(ids)) for x in words), np.uint64, len(words))
    k = np.uint64(len(ids))
    if len(ids) < 2_000_000:  # three numbers fit into 64 bits
        runs = (w[:-2] * k + w[1:-1]) * k + w[2:]
    else:
        runs = np.unique(w[:-2] * k + w[1:-1], return_inverse=True)[1].astype(np.uint64) * k + w[2:]
    order = np.argsort(runs, kind="stable")
    same = np.diff(runs[order]) == 0
    again = np.zeros(len(runs), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    inside = np.zeros(len(words), bool)
    for i in range(3):
        inside[i : len(runs) + i] |= again
    return int(inside.sum())


def judged(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, the counts that the rules read, base_failed, good (the calibrated probability) and kept.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality; other columns
    are ignored. A NULL or empty text has no words and fails; repeated rows are
    judged alike; an empty table gives no rows. Without labels of both kinds the
    fixed rules alone decide.
    """
    model = spark.sparkContext.broadcast(fit(labelled_sample(docs, labels, "quality", features, MOST_ROWS),
                                             3 * BUCKETS))

    def judge(text: str) -> tuple:
        words = text.encode("utf-8", "replace").split()
        lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
        repeated = repeated_words(words)
        failed = len(words) < FEWEST_WORDS or 100 * repeated > MOST_REPEATED * len(words)
        index, value = features(text, words)
        good = float(sigmoid(model.value[index] @ value + model.value[-1]))
        return (len(words), len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, SYMBOLS)),
                len(lines) - len(set(lines)), repeated, failed, good, not failed and good >= LEAST_GOOD)

    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "good", "kept"]
    kinds = [pa.int64()] * 5 + [pa.bool_(), pa.float64(), pa.bool_()]

    def judge_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = zip(*[judge(text or "") for text in batch.column("text").to_pylist()])
            columns = [pa.array(c, k) for c, k in zip(list(found) or [[]] * 8, kinds)]
            yield pa.record_batch([batch.column("doc_id"), *columns], ["doc_id", *names])

    return docs.select("doc_id", "text").mapInArrow(
        judge_all, f"doc_id {dict(docs.dtypes)['doc_id']}, n_words bigint, word_chars bigint, n_symbols bigint, "
        "n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, good double, kept boolean")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its quality counts and whether it is kept."""
    return judged(spark, spark.read.parquet(f"{root}/documents.parquet"),
                  spark.read.parquet(f"{root}/labels.parquet"))
