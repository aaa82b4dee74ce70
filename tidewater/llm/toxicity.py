"""Toxicity by a factorization machine over hashed terms.

Beside a weight, each term has a short vector; the product of two terms' vectors
is what their meeting in one text adds, such as an insult with a mention of a
group, which weights alone can't express. Terms are words and word beginnings.
Terms enter the model if they differ between the classes beyond chance, alone or
together with another term, so the length of a text doesn't move its score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tidewater.llm.learning import Features, Sample, held_out, known_labels, labelled_sample
from tidewater.llm.storage import broadcast_below, freed

WORDS = re.compile(r"\w+")
TERM_BITS = 20
#: Labelled rows that the machine learns from, and the length of its terms' vectors.
MOST_ROWS, FACTORS = 12_000, 4
#: Words whose terms a worker remembers; it outlives the stage, so these take a few megabytes at most.
KEPT_WORDS = 60_000
#: Least chi-squared statistic of a term, and of a pair, of which there are far more to be right by chance.
LEAST_CHI2, LEAST_PAIR_CHI2 = 12.0, 60.0
#: Pairs are looked for among terms that at least this share of the labelled texts have.
OFTEN = 0.01
#: Scores from here on are toxic.
LIMIT = 0.3


def bucket(term: str) -> int:
    return crc32(term.encode("utf-8", "replace")) >> (32 - TERM_BITS)


def new_word_terms(word: str) -> tuple[int, ...]:
    """Buckets of a word without its punctuation, and of its first four and six letters."""
    found = []
    for w in (word,) if word.isalnum() else WORDS.findall(word):
        found.append(bucket(w))
        if len(w) > 4:
            found.append(bucket(w[:4] + "_"))
            if len(w) > 6:
                found.append(bucket(w[:6] + "_"))
    return tuple(found)


word_terms = lru_cache(KEPT_WORDS)(new_word_terms)


def terms(text: str) -> np.ndarray:
    """Buckets of all terms of the text in order, each once."""
    return np.array(sorted({b for word in set(text.lower().split()) for b in word_terms(word)}), np.int32)


def term_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """For each term, the labelled texts with it: ``toxic`` ones and ``clean`` ones. Term -1 is in every text."""
    def count_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((2, 1 + (1 << TERM_BITS)), np.int64)
        for batch in freed(batches):
            for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist()):
                own = found[int(toxic == 1)]
                own[terms(text.as_py() or "")] += 1
                own[-1] += 1
        there = np.flatnonzero(found.any(0))
        term = np.where(there < 1 << TERM_BITS, there, -1)
        yield pa.record_batch([pa.array(x) for x in (term, found[1, there], found[0, there])], ["term", "toxic", "clean"])

    rows = docs.select("doc_id", "text").join(broadcast_below(known_labels(labels, "toxic")), "doc_id")
    counts = rows.dropDuplicates(["doc_id"]).select("text", "toxic").mapInArrow(
        count_all, "term long, toxic long, clean long")
    return counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def telling_terms(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Buckets, in order, that tell something alone or may do so in pairs, and which of them do so alone.

    The former's presence differs between the classes beyond chance over all
    labelled texts, for which it takes four texts; the others are frequent.
    """
    counts = term_counts(docs, labels).where("term < 0 or toxic + clean >= 4").orderBy("term").toArrow()
    term, in1, in0 = (counts[c].to_numpy() for c in ("term", "toxic", "clean"))
    n1, n0 = in1[term < 0].sum(), in0[term < 0].sum()
    if not n1 or not n0:
        return np.zeros(0, np.int32), np.zeros(0, bool)
    both = in1 + in0
    expected = both * n1 / (n1 + n0)
    spread = expected * n0 / (n1 + n0) * (1 - both / (n1 + n0)) + 1e-9
    alone = (in1 - expected) ** 2 / spread >= LEAST_CHI2
    used = (term >= 0) & (alone | (both >= OFTEN * (n1 + n0)))
    return term[used].astype(np.int32), alone[used]


def telling_pairs(sample: Sample, size: int, error: np.ndarray, width: int = 512) -> np.ndarray:
    """For each of ``size`` terms, whether texts that have it with some other term are toxic
    more or less often than foreseen, by the ``error`` of each text.

    A pair's error can't exceed that of all texts with either term, which rules out
    most terms at once. ``width`` of the others at a time meet as many, so memory
    doesn't grow with the pairs.
    """
    n, share = len(sample.label), float(np.mean(sample.label))
    least = LEAST_PAIR_CHI2 * share * (1 - share)
    possible = np.bincount(sample.index, error[sample.row] ** 2, size) >= least
    sample, size, found = only(sample, possible), int(possible.sum()), np.zeros(int(possible.sum()), bool)
    order = np.argsort(sample.index, kind="stable")
    row, index = sample.row[order], sample.index[order]

    def texts_with(first: int) -> np.ndarray:
        own = slice(*np.searchsorted(index, [first, first + width]))
        there = np.zeros((n, min(width, size - first)), np.float32)
        there[row[own], index[own] - first] = 1
        return there

    for a in range(0, size, width):
        one = texts_with(a)
        missed = one * error[:, None].astype(np.float32)
        for b in range(a, size, width):
            other = one if a == b else texts_with(b)
            telling = (missed.T @ other) ** 2 >= least * np.maximum(one.T @ other, 1)
            if a == b:
                np.fill_diagonal(telling, False)
            found[a : a + width] |= telling.any(1)
            found[b : b + width] |= telling.any(0)
    possible[possible] = found
    return possible


def only(sample: Sample, kept: np.ndarray) -> Sample:
    """The sample with those of its terms that are ``kept``, numbered anew."""
    there = kept[sample.index]
    return Sample(sample.label, sample.row[there], (np.cumsum(kept) - 1)[sample.index[there]], sample.value[there])


def foreseen(sample: Sample, theta: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """The machine's score of each text of the sample."""
    own = np.hstack([theta, (theta[:, 1:] ** 2).sum(1, keepdims=True)])
    own = np.stack([np.bincount(sample.row, c[sample.index], len(sample.label)) for c in own.T], 1)
    return 1 / (1 + np.exp(-np.clip(score(bias, own[:, 0], own[:, 1:-1], own[:, -1]), -30, 30)))


def fit(sample: Sample, size: int, steps: int = 300) -> tuple[np.ndarray, np.ndarray]:
    """Parameters of ``size`` terms (weight, then vector) and the bias, for labels 0 and 1.

    The sample's features are places among the terms. Only terms that a text has
    are stored and summed, so memory and time follow the texts, not their number times ``size``.
    """
    n = len(sample.label)
    share = (float(sample.label.sum()) + 1) / (n + 2) if n else 0.01
    bias = np.array([np.log(share / (1 - share))])
    theta = np.random.default_rng(5).normal(0, 0.05, (size, 1 + FACTORS))
    theta[:, 0] = 0
    if not size or not n:
        return theta, bias
    row, index = sample.row.astype(np.int64), sample.index.astype(np.int64)
    by_text = lambda x: np.stack([np.bincount(row, c[index], n) for c in np.ascontiguousarray(x.T)], 1)
    by_term = lambda x: np.stack([np.bincount(index, c[row], size) for c in np.ascontiguousarray(x.T)], 1)
    means, squares = [0.0, 0.0], [0.0, 0.0]
    for step in range(1, steps + 1):
        own = by_text(np.hstack([theta, (theta[:, 1:] ** 2).sum(1, keepdims=True)]))
        sums = own[:, 1:-1]
        error = 1 / (1 + np.exp(-np.clip(score(bias, own[:, 0], sums, own[:, -1]), -30, 30))) - sample.label
        slope = by_term(np.hstack([error[:, None], error[:, None] * sums]))
        slope[:, 1:] -= slope[:, :1] * theta[:, 1:]
        slopes = [np.array([error.mean()]), slope / n + 1e-4 * theta]
        for i, (slope, target) in enumerate(zip(slopes, (bias, theta))):  # Adam's steps
            means[i] = 0.9 * means[i] + 0.1 * slope
            squares[i] = 0.99 * squares[i] + 0.01 * slope**2
            target -= 0.05 * means[i] / (1 - 0.9**step) / (np.sqrt(squares[i] / (1 - 0.99**step)) + 1e-8)
    return theta, bias


def learned(train: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The telling terms, their parameters and the bias.

    A first machine knows the terms that tell something alone. Those whose pairs
    explain what it misses then join them in a second one.
    """
    chosen, telling = telling_terms(train, labels)

    def places(text: str) -> Features:
        found = np.flatnonzero(np.isin(chosen, terms(text), assume_unique=True))
        return found, np.ones(len(found))

    sample = labelled_sample(train, labels, "toxic", places, MOST_ROWS)
    known = only(sample, telling)
    theta, bias = fit(known, int(telling.sum()))
    paired = telling_pairs(sample, len(chosen), sample.label - foreseen(known, theta, bias)) if len(chosen) else telling
    if (paired & ~telling).any():
        telling = telling | paired
        theta, bias = fit(only(sample, telling), int(telling.sum()))
    return chosen[telling], theta, bias


def score(bias, linear, sums, squares):
    """The machine's value from the present terms' summed weights, vectors and squared lengths of vectors."""
    return bias[0] + linear + 0.5 * ((sums**2).sum(-1) - squares)


def scored(spark: SparkSession, docs: DataFrame, train: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` as the struct ``record``, each with its score from 0 to 1.

    The machine learns from ``train`` (doc_id, text) and ``labels`` (doc_id,
    toxic). The score depends on the text alone. A NULL or empty text scores as
    one without any telling term; repeated rows score alike; an empty table
    gives no rows; without labels of both kinds all scores are low. ``record``
    holds all columns of ``docs``, so none can clash.
    """
    model = spark.sparkContext.broadcast(learned(train, labels))

    def rate_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen, theta, bias = model.value
        place = {int(b): i for i, b in enumerate(chosen)}

        @lru_cache(KEPT_WORDS)
        def places(word: str) -> tuple[int, ...]:
            return tuple([place[b] for b in new_word_terms(word) if b in place])

        def rate(text: str) -> float:
            own = theta[list({i for word in set(text.lower().split()) for i in places(word)})]
            value = score(bias, own[:, 0].sum(), own[:, 1:].sum(0), (own[:, 1:] ** 2).sum())
            return float(1 / (1 + np.exp(-np.clip(value, -30, 30))))

        for batch in freed(batches):
            texts = batch.column("record").field("text")
            yield batch.append_column("score", pa.array([rate(t.as_py() or "") for t in texts], pa.float64()))

    records = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("record"))
    return records.mapInArrow(rate_all, StructType([*records.schema.fields, StructField("score", DoubleType())]))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its toxicity score and whether that reaches the limit."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    rated = scored(spark, docs, docs, spark.read.parquet(f"{root}/labels.parquet"))
    return rated.select("record.doc_id", held_out("record.doc_id").alias("held_out"), "score",
                        (F.col("score") >= LIMIT).cast("int").alias("predicted"))
