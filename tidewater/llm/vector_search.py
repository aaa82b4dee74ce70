"""Exact top-k search by inner product, by MaxScore.

Each component of a query is a term: its sign says which items it rewards, those
whose component has the same sign. A term's list holds these items, and its bound is
what the best of them can gain. Terms whose bounds together stay below a query's
threshold, its k-th best score so far, are not essential: an item found in their
lists alone can't compete. The lists of the other terms are traversed, and the rest
is looked up only for items that can still reach the threshold. Embeddings have no
zeros to skip, so a list is stored as the components of all items of a block, and
those of the wrong sign lower the score. Every task searches its own shard of the
items; the shards' results are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater.llm.storage import Tables
from tidewater.operators.rows import top_n_per_group

#: Queries that are sent to all tasks at a time, and items between two looks at the thresholds.
QUERY_BLOCK, ITEM_BLOCK = 20_000, 1024
#: Terms that are looked up before weak items are dropped again.
STEP = 8


class Best:
    """The k best items of each query so far; an equal score goes to the smaller id."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.ids: list[np.ndarray] = [np.zeros(0, np.int64)] * queries
        self.scores: list[np.ndarray] = [np.zeros(0, np.int64)] * queries
        self.threshold = np.full(queries, np.iinfo(np.int64).min)

    def add(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.append(self.ids[query], ids), np.append(self.scores[query], scores)
        if len(ids) > self.k:
            weakest = -np.partition(-scores, self.k - 1)[self.k - 1]
            ids, scores = ids[scores >= weakest], scores[scores >= weakest]
            order = np.lexsort((ids, -scores))[:self.k]
            ids, scores = ids[order], scores[order]
        self.ids[query], self.scores[query] = ids, scores
        if len(ids) == self.k:
            self.threshold[query] = scores.min()


def search_block(best: Best, queries: np.ndarray, query_ids: np.ndarray, items: np.ndarray, item_ids: np.ndarray) -> None:
    """Offer the ``items`` (one a column) to every one of the ``queries`` (one a row)."""
    gain = np.where(queries > 0, queries * np.maximum(items.max(1), 0), queries * np.minimum(items.min(1), 0))
    terms = np.argsort(gain, 1)
    # What the terms up to each one can gain together, from the least bound on.
    reach = np.cumsum(np.take_along_axis(gain, terms, 1), 1)
    weak = (reach < best.threshold[:, None]).sum(1)
    for i in range(len(queries)):
        own, rest = terms[i], int(weak[i])
        essential = own[rest:]
        if not len(essential):
            continue
        at, score = None, queries[i, essential] @ items[essential]
        while rest:
            left = np.flatnonzero(score + reach[i, rest - 1] >= best.threshold[i])
            at, score = left if at is None else at[left], score[left]
            if not len(at):
                break
            looked_up = own[max(rest - STEP, 0):rest]
            score = score + queries[i, looked_up] @ items[np.ix_(looked_up, at)]
            rest -= len(looked_up)
        found = np.flatnonzero(score >= best.threshold[i])
        ids, score = item_ids[found if at is None else at[found]], score[found]
        other = ids != query_ids[i]
        if other.any():
            best.add(i, ids[other], score[other].astype(np.int64))


def matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return np.asarray(vectors.flatten()).reshape(-1, width)


def nearest(spark: SparkSession, queries: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the ``k`` items with the greatest inner product.

    Both tables have id (long) and v (array of long); other columns are ignored. Equal
    scores go to the smaller id, and a query never finds its own id. NULL ids, NULL or
    empty vectors and vectors that hold a NULL take no part, nor do items with another
    number of components than the query. Of queries with the same id the one with the
    greatest vector counts; a repeated item is found as often as it occurs. With fewer
    than ``k`` items all are returned; empty tables give no rows. Scores must fit a long.

    Queries go to the tasks in blocks of bounded size. Each block's result is stored, so
    a lost executor costs at most the work of one block.
    """
    usable = F.col("id").isNotNull() & (F.size("v") > 0) & ~F.exists("v", lambda x: x.isNull())
    items = items.where(usable).select("id", "v")
    queries = queries.where(usable).groupBy("id").agg(F.max("v").alias("v"))
    tables, found = Tables(spark, "vector-search"), None
    for width, n in queries.groupBy(F.size("v")).count().collect():  # one row for each number of components
        own, of = F.size("v") == width, -(-n // QUERY_BLOCK)
        for block in range(of):
            part = queries.where(own & (F.pmod(F.xxhash64("id"), F.lit(of)) == block)).toArrow().combine_chunks()
            sent = spark.sparkContext.broadcast((np.asarray(part["id"]), matrix(part["v"], width)))
            results = items.where(own).mapInArrow(shard_search(sent, width, k), "query_id long, vec_id long, score long")
            best = top_n_per_group(results, ["query_id"], [F.desc("score"), F.asc("vec_id")], k)
            tables.store(best.select("query_id", "rank", "vec_id", "score"), f"width={width}/block={block}")
            found = tables.root
    if found is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    return spark.read.parquet(found).drop("width", "block")


def shard_search(sent, width: int, k: int):
    """The search of one task: its items against the block of queries that was ``sent``."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries = sent.value
        best, reach = Best(len(query_ids), k), int(np.abs(queries).max(initial=0))
        for batch in batches:
            ids, rows = np.asarray(batch.column("id")), matrix(batch.column("v"), width)
            # Doubles hold whole numbers below 2**53 exactly and are multiplied much faster.
            exact = width * reach * int(np.abs(rows).max(initial=0)) < 1 << 53
            kind = np.float64 if exact else np.int64
            for at in range(0, len(ids), ITEM_BLOCK):
                search_block(best, queries.astype(kind), query_ids, np.ascontiguousarray(rows[at:at + ITEM_BLOCK].T, kind),
                             ids[at:at + ITEM_BLOCK])
        counts = [len(own) for own in best.ids]
        yield pa.record_batch([pa.array(np.repeat(query_ids, counts)),
                               pa.array(np.concatenate([np.zeros(0, np.int64), *best.ids])),
                               pa.array(np.concatenate([np.zeros(0, np.int64), *best.scores]))],
                              ["query_id", "vec_id", "score"])

    return search


def whole_numbers(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """(id, v) of ``vectors`` (vec_id, embedding): components times ``scale``, rounded down; NULL if any is NULL or not finite."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # NaN exceeds infinity
    return vectors.select(F.col("vec_id").alias("id"), F.when(finite, F.transform(
        "embedding", lambda x: F.floor(scale * x.cast("double")))).alias("v"))


def nearest_embeddings(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` nearest other embeddings of every 20th one."""
    vectors = whole_numbers(spark.read.parquet(f"{root}/embeddings.parquet"))
    return nearest(spark, vectors.where("id % 20 = 0"), vectors, k)
