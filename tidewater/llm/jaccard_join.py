"""Exact similarity join of documents by the Jaccard similarity of their word n-grams.

Equal sets are joined first, so copies cost nothing more. Unrelated texts lie at
distance 1 from every pivot, where pivots can't tell them apart; so sets are
first dealt into neighbourhoods that no close pair crosses. For that, each set is
cut by hash into more blocks than a close pair can differ in: such a pair has some
blocks in common. Unrelated texts may share one by chance, in a large corpus most
of them; so only as many common blocks as a close pair must have, directly or
through other sets, make a neighbourhood.

Within a neighbourhood the Jaccard distance, a metric, does the rest. Pivots
gather the sets around them; a set close to a pivot is linked to it, and by the
triangle inequality only members in a narrow ring around a pivot can be close to
a set that isn't. No pair of members around one pivot is compared, as both are
linked to it already. Large neighbourhoods are cut into tiles, of which every
two meet in a task.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, floor, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidewater.llm.components import components
from tidewater.llm.storage import Tables, broadcast_below, freed

#: Words whose hashes a worker remembers, and sets that it knows it has given out.
KEPT_WORDS, KEPT_SETS = 30_000, 100_000
#: Sets of a neighbourhood that one task compares at most; two tiles have half of them each.
MOST_SETS = 8000
#: Texts that common runs are counted in, and the share of them from which a run is common.
SAMPLE, COMMON = 3000, 0.01
#: Blocks that close sets of many elements have in common for certain (7 at most).
MOST_SHARED = 6
#: Of a block that so many sets have at most, all pairs are counted.
FEW = 8
#: Each size class reaches this many times as far as the one before.
CLASS_RATIO = 1.25


@dataclass(frozen=True)
class Closeness:
    """Sets of runs of ``words`` words are close from ``percent`` % similarity."""

    words: int = 5
    percent: int = 80

    def close(self, common, union):
        return 100 * common >= self.percent * union

    def difference(self, size: int) -> int:
        """The most elements that two close sets, neither above ``size``, don't share."""
        return floor(2 * size * (100 - self.percent) / (100 + self.percent))


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= KEPT_WORDS:
            self.clear()
        found = self[word] = xxhash.xxh64_intdigest(word)
        return found


HASHES = WordHashes()


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit numbers evenly."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def shingles(text: str | None, words: int) -> np.ndarray:
    """Hashes of the text's distinct runs of ``words`` words in order; a shorter text is one run."""
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(HASHES.__getitem__, found), np.uint64, len(found))
    run = np.zeros(max(len(found) - words + 1, 1), np.uint64)
    for i in range(min(words, len(found))):
        run = run * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + len(run)]
    return np.unique(mixed(run + np.uint64(min(words, len(found)))))


def size_class(size: float) -> int:
    return floor(log(size) / log(CLASS_RATIO) + 1e-9)


def common_runs(texts: DataFrame, rows: int, how: Closeness) -> np.ndarray:
    """Shingles that many texts have, by a sample of ``SAMPLE`` texts: a few hundred for each word of a text at most."""
    def give(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(t, how.words) for t in batch.column("text").to_pylist()]
            yield pa.record_batch([pa.array(np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64))], ["run"])

    sample = texts.where(F.rand(29) < SAMPLE / max(rows, 1)).select("text").mapInArrow(give, "run bigint")
    often = sample.groupBy("run").count().where(F.col("count") >= max(COMMON * min(SAMPLE, rows), 3))
    return np.sort(np.array([r["run"] for r in often.collect()], np.int64).view(np.uint64))


def signatures(own: np.ndarray, how: Closeness, common: np.ndarray = np.zeros(0, np.uint64)) -> np.ndarray:
    """Hashes of blocks of a set, of which two close but different sets have one in common.

    ``common`` elements are left out of the blocks: without them two sets differ
    in no more than before, and a passage that many texts share doesn't make
    blocks alike.

    A class of sizes has half as many ``blocks`` again as close sets can differ
    in (``most``), so they share ``blocks - most`` at least. Small blocks are
    common to many sets. Each set leaves out its ``blocks - most - shared``
    smallest; the ``shared`` largest blocks that two close sets have in common are
    never among these. The last three bits of a hash hold ``shared``.
    """
    found, size = [], len(own)
    if len(common):
        own = own[common[np.searchsorted(common, own).clip(max=len(common) - 1)] != own]
    for c in range(size_class(size), size_class(size * 100 / how.percent) + 1):
        most = how.difference(ceil(CLASS_RATIO ** (c + 1)))
        if most == 0:
            continue  # close sets of this size are equal
        blocks, shared = most + 1 + most // 2, min(1 + most // 8, MOST_SHARED)
        ends = np.searchsorted(own, np.arange(1, blocks, dtype=np.uint64) * np.uint64(2**64 // blocks))
        ends = np.concatenate([[0], ends, [len(own)]])
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(own))])[ends]
        hashes = mixed(np.diff(sums) ^ (np.arange(blocks, dtype=np.uint64) + np.uint64(c << 40)))
        kept = hashes[np.argsort(np.diff(ends), kind="stable")[blocks - most - shared :]]
        found.append(kept & ~np.uint64(7) | np.uint64(shared))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def joined(sets: list[np.ndarray], how: Closeness) -> np.ndarray:
    """For each set, the number of one that stands for all linked to it, directly or through others."""
    flat, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets)])
    _, flat, spread = np.unique(flat, return_inverse=True, return_counts=True)
    sets = [flat[a:b] for a, b in zip(starts, starts[1:])]
    sizes, radius = np.array([len(s) for s in sets]), 1 - how.percent / 100 + 1e-9
    root = list(range(len(sets)))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    class Group:
        """The sets around a pivot, one after the other, to be compared with another at once."""

        def __init__(self):
            self.flat, self.used, self.starts, self.ids, self.far = np.zeros(64, np.int64), 0, [], [], []

        def add(self, i: int, far: float) -> None:
            while self.used + sizes[i] > len(self.flat):
                self.flat = np.concatenate([self.flat, np.zeros_like(self.flat)])
            self.flat[self.used : self.used + sizes[i]] = sets[i]
            self.starts.append(self.used)
            self.used += int(sizes[i])
            self.ids.append(i)
            self.far.append(far)

        def common(self, mark: np.ndarray) -> np.ndarray:
            return np.add.reduceat(mark[self.flat[: self.used]], self.starts)

    heads, members, mark = np.zeros(len(sets), np.int64), [], np.zeros(len(spread), np.int64)
    # Pivots by their rarer elements: one within reach has one of these in common, as the others are too few.
    holders: dict[int, list[int]] = defaultdict(list)
    # Sets in the middle of many others come first, as pivots that reach most of them.
    for i in sorted(range(len(sets)), key=lambda i: -spread[sets[i]].mean()):
        mark[sets[i]] = 1
        rarer = sets[i][np.lexsort((sets[i], spread[sets[i]]))][: floor(2 * radius * sizes[i]) + 1]
        elements = rarer[spread[rarer] > 1].tolist()
        pivots = np.array(sorted(set().union(*[holders[e] for e in elements if e in holders])), np.int64)
        common = np.array([mark[sets[h]].sum() for h in heads[pivots]], np.int64)
        union = sizes[heads[pivots]] + sizes[i] - common
        far = 1 - common / union
        near = how.close(common, union)
        for p in pivots[near]:
            root[top(heads[p])] = top(i)
        for p, away in zip(pivots[far <= 2 * radius], far[far <= 2 * radius]):
            if top(heads[p]) == top(i) or not members[p].ids:
                continue
            ring = np.abs(np.array(members[p].far) - away) <= radius
            if ring.any():
                shared = members[p].common(mark)
                if (how.close(shared, sizes[members[p].ids] + sizes[i] - shared) & ring).any():
                    root[top(heads[p])] = top(i)
        if near.any():
            members[pivots[near][far[near].argmin()]].add(i, far[near].min())
        else:
            for e in elements:
                holders[e].append(len(members))
            heads[len(members)] = i
            members.append(Group())
        mark[sets[i]] = 0
    return np.array([top(i) for i in range(len(sets))])


def document_sets(spark: SparkSession, docs: DataFrame, how: Closeness, keep: list[str]) -> DataFrame:
    """The columns ``keep`` with n_shingles, set_id (128 bits; NULL for an empty set), node (64 of them) and blocks.

    Of copies in one task, only some have the ``signatures`` of their set as blocks.
    """
    common = spark.sparkContext.broadcast(common_runs(docs, docs.count(), how))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given: set[bytes | None] = {None}
        # A few texts at a time, as their sets and blocks take several times their room.
        for batch in (b.slice(at, 500) for b in freed(batches) for at in range(0, len(b), 500)):
            sets = [shingles(t, how.words) for t in batch.column("text").to_pylist()]
            ids = [xxhash.xxh3_128_digest(s) if len(s) else None for s in sets]
            nodes = [i and int.from_bytes(i[:8], "big", signed=True) for i in ids]
            blocks = []
            for i, own in zip(ids, sets):
                blocks.append(None if i in given else signatures(own, how, common.value).view(np.int64))
                given.add(i)
            if len(given) > KEPT_SETS:
                given = {None}
            yield pa.record_batch([*batch.select(keep).columns, pa.array([len(s) for s in sets], pa.int64()),
                                   pa.array(ids, pa.binary()), pa.array(nodes, pa.int64()),
                                   pa.array(blocks, pa.list_(pa.int64()))], [*keep, "n_shingles", "set_id", "node", "blocks"])

    kinds = ", ".join(f"`{c}` {dict(docs.dtypes)[c]}" for c in keep)
    return docs.select(*keep, "text").mapInArrow(
        describe, f"{kinds}, n_shingles bigint, set_id binary, node bigint, blocks array<bigint>")


def neighbourhoods(spark: SparkSession, tables: Tables, sets: DataFrame) -> DataFrame:
    """(node, root) of all sets that have enough blocks in common with another.

    Two close sets share ``n`` blocks at least, which their hashes state. So they
    share half of them among the blocks of a ``FEW`` sets, or else more than half
    of the others. The former are counted for each pair. Of the latter each set
    leaves out its commonest, as many as may be missed, and all sets of a block
    are hung on the least of them: a block of very many sets makes no more rows.
    """
    blocks = sets.select("node", F.explode("blocks").alias("block"))
    shared = tables.store(blocks.groupBy("block").agg(F.min("node").alias("b"), F.max("node").alias("a"), F.count(F.lit(1)).alias("n"))
                          .where("a != b"), "shared")
    # Nearly all blocks belong to one set, and nearly all others to two, which are known by now.
    members = blocks.join(broadcast_below(shared.where("n > 2").select("block")), "block").distinct()
    members = tables.store(members, "block-members")
    members = members.join(broadcast_below(members.groupBy("block").agg(F.count(F.lit(1)).alias("n"))), "block")
    few, need = members.where(F.col("n") <= FEW), F.col("block").bitwiseAND(7)
    pairs = few.select("block", F.col("node").alias("a")).join(few.select("block", F.col("node").alias("b")), "block").where("a > b")
    pairs = (pairs.select("block", "a", "b").unionByName(shared.where("n = 2").select("block", "a", "b"))
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"), F.min(need).alias("need")).where("n >= need div 2 + need % 2"))
    commonest = Window.partitionBy("node", need).orderBy(F.desc("n"), "block")
    many = members.where(F.col("n") > FEW).withColumn("place", F.row_number().over(commonest)).where(F.col("place") > need / 2)
    many = tables.store(many.select("node", "block"), "common-blocks")
    least = many.groupBy("block").agg(F.min("node").alias("b"))
    edges = many.join(least, "block").select(F.col("node").alias("a"), "b").where("a != b")
    return components(spark, pairs.select("a", "b").unionByName(edges))


def linked(spark: SparkSession, docs: DataFrame, how: Closeness, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every row of ``docs``, with n_shingles, set_id and cluster.

    Rows with equal clusters are linked by close pairs. A text without words has
    no shingles, no set_id and no cluster. ``keep`` must include doc_id. Repeated
    rows are linked like other copies; an empty table gives no rows; other
    columns are ignored.
    """
    tables = Tables(spark, "jaccard-join")
    sets = tables.store(document_sets(spark, docs, how, keep), "sets")
    near = tables.store(neighbourhoods(spark, tables, sets), "neighbourhoods")
    sizes = near.groupBy("root").count()
    one = (sets.where("set_id is not null").groupBy("set_id", "node").agg(F.min("doc_id").alias("doc_id"))
           .join(near, "node").join(sizes, "root")
           .select("doc_id", "set_id", "root", F.ceil(2 * F.col("count") / MOST_SETS).alias("tiles")))
    one = tables.store(one.withColumn("tiles", F.when(F.col("tiles") <= 2, 1).otherwise(F.col("tiles"))), "members")

    def compare(tile: pa.Table) -> pa.Table:
        own = [shingles(t, how.words) for t in tile["text"].to_pylist()]
        ids = tile["set_id"].to_pylist()
        # An id may belong to several texts; only the one that was asked for counts.
        right = {xxhash.xxh3_128_digest(s): s for s in own}
        ids = [i for i in dict.fromkeys(ids) if i in right]
        roots = joined([right[i] for i in ids], how) if ids else []
        pa.default_memory_pool().release_unused()
        return pa.table({"set_id": pa.array(ids, pa.binary()), "cluster": pa.array([ids[r] for r in roots], pa.binary())})

    tile = F.pmod(F.xxhash64("set_id"), "tiles")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1))
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    meeting = (texts.join(broadcast_below(one), F.col("id").eqNullSafe(F.col("doc_id")))
               .select("set_id", "text", "root", tile.alias("tile"), other.alias("other"))
               .groupBy("root", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high")))
    found = tables.store(meeting.applyInArrow(compare, "set_id binary, cluster binary"), "links")
    if one.where("tiles > 1").limit(1).count():
        found = components(spark, found.select(F.col("set_id").alias("a"), F.col("cluster").alias("b"))).select(
            F.col("node").alias("set_id"), F.col("root").alias("cluster"))
    return sets.select(*keep, "n_shingles", "set_id").join(found, "set_id", "left").withColumn("cluster", F.coalesce("cluster", "set_id"))


def document_links(spark: SparkSession, root: str) -> DataFrame:
    """Every document's component of texts that share 90 % of their three-word runs, by its smallest doc_id."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = linked(spark, docs, Closeness(words=3, percent=90), ["doc_id"])
    # A document without links is its own component, so only clusters of several are looked up.
    first = found.where("cluster is not null").groupBy("cluster").agg(
        F.min("doc_id").alias("component_id"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return found.join(broadcast_below(first, 500_000), "cluster", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
