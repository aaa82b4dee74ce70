"""Language identification by the nearest of several centroids per language.

A text is a vector of character trigrams weighted by TF-IDF and scaled to length
one. The training vectors of each language are clustered, and a text takes the
language of the centroid with the largest cosine. A text farther from it than
nearly all of the centroid's own members is marked as not sure.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater.llm.learning import BUCKETS, Features, Sample, char_ngrams, collect_features, drawn, held_out, unit

UNKNOWN = "und"
OTHERS = re.compile(r"[\W\d_]+")
#: Texts of each language that the centroids are clustered from, and centroids a language.
MOST_ROWS, CENTROIDS = 1200, 4
#: Share of a centroid's members that may lie farther away than a sure text.
FARTHEST = 0.01


def trigrams(text: str) -> Features:
    """Trigrams of the letters alone; case, digits and signs tell nothing about the language."""
    return char_ngrams(OTHERS.sub(" ", text.lower()), 3)


def has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """For each bucket, the texts that have it: counted on the executors, one number a bucket comes back."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column("text").to_pylist():
                seen[trigrams(text)[0]] += 1
        at = np.flatnonzero(seen)
        yield pa.record_batch([pa.array(at, pa.int64()), pa.array(seen[at])], ["bucket", "n"])

    rows = docs.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n"))
    seen = np.zeros(BUCKETS)
    for bucket, n in rows.collect():
        seen[bucket] = n
    return seen


def cluster(vectors: np.ndarray, k: int, steps: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of length one by k-means on cosines, and the least cosine of a sure member of each."""
    centres = vectors[:1]
    while len(centres) < min(k, len(vectors)):  # each start lies farthest from those before
        centres = np.vstack([centres, vectors[(vectors @ centres.T).max(1).argmin()]])
    for _ in range(steps):
        own = (vectors @ centres.T).argmax(1)
        centres = np.vstack([unit(vectors[own == i].mean(0)) if (own == i).any() else c for i, c in enumerate(centres)])
    near = vectors @ centres.T
    own = near.argmax(1)
    return centres, np.array([np.quantile(near[own == i, i], FARTHEST) if (own == i).any() else 1.0
                              for i in range(len(centres))])


def fit(sample: Sample, idf: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Each centroid's language, the centroids as columns, and their limits."""
    names, centres, limits = [], [np.zeros((0, BUCKETS), np.float32)], [np.zeros(0)]
    for lang in sorted(set(sample.label)):
        rows = np.flatnonzero(sample.label == lang)
        own = np.isin(sample.row, rows)
        # Only trigrams that the language's texts have take room while it is clustered.
        seen, at = np.unique(sample.index[own], return_inverse=True)
        vectors = np.zeros((len(rows), len(seen)), np.float32)
        vectors[np.searchsorted(rows, sample.row[own]), at] = np.sqrt(sample.value[own]) * idf[sample.index[own]]
        vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
        near, least = cluster(vectors, CENTROIDS)
        found = np.zeros((len(near), BUCKETS), np.float32)
        found[:, seen] = near
        names += [str(lang)] * len(found)
        centres.append(found)
        limits.append(least)
    return names, np.ascontiguousarray(np.vstack(centres).T), np.concatenate(limits)


def identified(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """doc_id, held_out, lang_pred, score (the cosine) and sure, for every row of ``docs``.

    Learns from the rows of ``docs`` (doc_id, text, lang) that have a language
    and aren't held out; trigram statistics cover all of these. A text that is
    NULL or has no letter is ``und`` with score 0, as is every text if nothing
    can be learned. Repeated rows get the same answer; an empty table gives no
    rows; other columns are ignored.
    """
    known = docs.where(~held_out() & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    seen = document_frequencies(known)
    idf = np.log((1 + sum(sizes.values())) / (1 + seen)).astype(np.float32) + 0.1
    rates = spark.createDataFrame([(k, MOST_ROWS / n) for k, n in sizes.items()], "lang string, rate double")
    chosen = known.join(F.broadcast(rates), "lang").where(drawn(F.col("rate"), 11))
    sample = collect_features(chosen, "lang", trigrams)
    model = spark.sparkContext.broadcast((*fit(sample, idf), idf))

    def identify(text: str | None) -> tuple[str, float, bool]:
        names, centres, limits, weights = model.value
        if not names or not has_letter(text):
            return UNKNOWN, 0.0, False
        index, count = trigrams(text)
        near = unit(np.sqrt(count) * weights[index]) @ centres[index]
        best = int(near.argmax())
        return names[best], float(near[best].clip(0, 1)), bool(near[best] >= limits[best])

    def identify_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [identify(text) for text in batch.column("text").to_pylist()]
            columns = [pa.array([f[i] for f in found], k) for i, k in enumerate((pa.string(), pa.float64(), pa.bool_()))]
            yield pa.record_batch([*batch.select(["doc_id", "held_out"]).columns, *columns],
                                  ["doc_id", "held_out", "lang_pred", "score", "sure"])

    return docs.select("doc_id", held_out().alias("held_out"), "text").mapInArrow(
        identify_all, f"doc_id {dict(docs.dtypes)['doc_id']}, held_out boolean, lang_pred string, score double, "
        "sure boolean")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language."""
    return identified(spark, spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang"))
