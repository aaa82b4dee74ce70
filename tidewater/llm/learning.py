"""What the text classifiers share: hashed features, and a bounded sample of labelled rows to learn from.

Features are taken on the executors. Only the sample's features, at most a
stated number of rows, come to the driver, where a model is fitted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

#: Hash buckets of one kind of feature. Sixteen bits sort fast.
BUCKETS = 1 << 16

Features = tuple[np.ndarray, np.ndarray]


def held_out(doc_id: str = "doc_id") -> Column:
    """Rows that no classifier learns from: a quarter, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def drawn(rate: float | Column, seed: int) -> Column:
    """True for a share ``rate`` of the rows, by a hash of doc_id: the same rows however a table is stored."""
    return F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 30)) < rate * F.lit(float(1 << 30))


def char_ngrams(text: str, n: int) -> Features:
    """Buckets of the text's byte ``n``-grams in order, and how often each occurs."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    if len(raw) < n:
        raw = np.pad(raw, (0, n - len(raw)))
    grams = np.zeros(len(raw) - n + 1, np.uint32)
    for i in range(n):
        grams = grams * np.uint32(0x01000193) + raw[i : len(raw) - n + 1 + i]
    return np.unique(((grams * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.uint16), return_counts=True)


def word_buckets(words: list[bytes]) -> tuple[Features, Features]:
    """Buckets of the words in order, and how often each occurs; the same for pairs of neighbours."""
    codes = np.fromiter(map(crc32, words), np.uint32, len(words))
    pairs = (codes[:-1] * np.uint32(0x01000193) + codes[1:]) * np.uint32(0x9E3779B1) >> np.uint32(16)
    return (np.unique(codes.astype(np.uint16), return_counts=True),
            np.unique(pairs.astype(np.uint16), return_counts=True))


def unit(values: np.ndarray) -> np.ndarray:
    return values / max(float(np.sqrt((values * values).sum())), 1e-9)


@dataclass
class Sample:
    """Sparse feature rows one after the other: ``index`` and ``value``, with ``row`` naming each one's row."""

    label: np.ndarray
    row: np.ndarray
    index: np.ndarray
    value: np.ndarray


def collect_features(rows: DataFrame, label: str, features: Callable[[str], Features]) -> Sample:
    """Features of the texts in ``rows``, which must be few enough for the driver, by doc_id; a repeated one counts once."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(text or "") for text in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), batch.column(label),
                                   pa.array([f[0].astype(np.int32) for f in found], pa.list_(pa.int32())),
                                   pa.array([f[1].astype(np.float32) for f in found], pa.list_(pa.float32()))],
                                  ["doc_id", label, "index", "value"])

    kinds = dict(rows.dtypes)
    got = rows.select("doc_id", label, "text").mapInArrow(
        extract, f"doc_id {kinds['doc_id']}, {label} {kinds[label]}, index array<int>, value array<float>")
    got = got.dropDuplicates(["doc_id"]).toArrow().sort_by("doc_id").combine_chunks()
    sizes = np.array([len(x) for x in got["index"]], np.int64)
    flat = lambda name, kind: (np.concatenate([c.flatten().to_numpy() for c in got[name].chunks])
                               if len(got) else np.zeros(0, kind))
    return Sample(np.array(got[label].to_pylist()), np.repeat(np.arange(len(sizes)), sizes),
                  flat("index", np.int32), flat("value", np.float32))


def known_labels(labels: DataFrame, label: str) -> DataFrame:
    """doc_id and its non-NULL ``label``, each id once and none of them held out."""
    return (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
            .groupBy("doc_id").agg(F.max(label).alias(label)))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, features: Callable[[str], Features],
                    most: int, seed: int = 17) -> Sample:
    """Features of about ``most`` rows with a non-NULL ``label``, none of them held out."""
    known = known_labels(labels, label)
    rate = most / max(known.count(), 1)
    # At most about ``most`` small rows, so every task can hold them.
    chosen = known.where(drawn(rate, seed))
    return collect_features(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), label, features)
