"""Interleave sources so that every stretch of the corpus keeps the target weights.

Each source is cut into blocks. If all sources flowed at once, each at its
weight, block j of a source would begin to flow at one time and end at another.
It may start in the slot of the first and must be done by the second (a
proportionate-fair schedule); of the blocks that may start, the one with the
earliest deadline goes next. No source is then ever a whole block ahead of or
behind its weight, however long the run and however many the sources.

When a source runs out, the others go on in their own proportions: no row is
dropped or repeated.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from heapq import heappop, heappush
from itertools import accumulate
from math import ceil, floor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidewater.llm.storage import Tables, broadcast_below

#: Times this close to a whole slot are that slot.
CLOSE = 1e-6


def turns(blocks: list[int], weights: list[float]) -> np.ndarray:
    """The source of every slot, for sources with so many blocks and such weights."""
    # A source with weight w has let j blocks flow at time j / w. Slots pass faster while more weight is left.
    ends = sorted((n / w, n, w) for n, w in zip(blocks, weights))
    times = [time for time, _, _ in ends]
    gone = [0, *accumulate(n for _, n, _ in ends)]
    left = [*accumulate(w for _, _, w in reversed(ends))][::-1]

    def slot(s: int, j: int) -> float:
        time = j / weights[s]
        i = min(bisect_left(times, time), len(times) - 1)
        return gone[i] + time * left[i]

    found, done = np.zeros(sum(blocks), np.int32), [0] * len(blocks)
    until, ready = [slot(s, 1) for s in range(len(blocks))], []
    starting = defaultdict(list, {0: list(range(len(blocks)))})
    for now in range(len(found)):
        for s in starting.pop(now if ready or now in starting else min(starting), ()):
            heappush(ready, (ceil(until[s] - CLOSE), s))
        s = found[now] = heappop(ready)[1]
        done[s] += 1
        if done[s] < blocks[s]:
            starting[max(floor(until[s] + CLOSE), now + 1)].append(s)
            until[s] = slot(s, done[s] + 1)
    return found


def full_weights(sizes: dict[str | None, int], weights: dict[str | None, float] | None) -> list[float]:
    """A weight for each source: as given, or by the square root of its rows."""
    given = {s: w for s, w in (weights or {}).items() if w > 0}
    rest = sum(n**0.5 for s, n in sizes.items() if s not in given)
    return [given[s] if s in given else min(given.values(), default=1.0) * n**0.5 / rest for s, n in sizes.items()]


def mixed(spark: SparkSession, docs: DataFrame, order: list[str], weights: dict[str | None, float] | None = None,
          block_rows: int = 16) -> DataFrame:
    """Every row of ``docs`` as the struct ``record``, with its source's block, that block's slot and its offset there.

    Sorting by (slot, offset) gives the mixture. ``weights`` maps values of the
    column source to target weights; without it, a source weighs the square root
    of its rows, which lifts small sources. Sources without a weight share the
    least of the given ones in that way. A source's rows keep the order of the
    columns ``order``, ties in any order. A NULL source is a source; an empty
    table gives no rows; ``record`` holds all columns of ``docs``, so none can
    clash.
    """
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("record"))
    # Ranks within a source without a window over it: the range sort splits large sources between tasks.
    tagged = rows.orderBy(*[f"record.{c}" for c in ["source", *order]]).withColumn("tag", F.monotonically_increasing_id())
    tables = Tables(spark, "mixing")
    stored = tables.store(tagged, "sorted").select("*", F.shiftright("tag", 33).alias("task"))
    runs = stored.groupBy(F.col("record.source").alias("source"), "task").agg(
        F.count(F.lit(1)).alias("n"), F.min("tag").alias("head"))
    own = Window.partitionBy("source")
    before = own.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    # The tag of its first row stands for a source.
    runs = tables.store(runs.select("*", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"),
                                    F.min("head").over(own).alias("part")), "runs")
    sources = runs.groupBy("part", "source").agg(F.sum("n").alias("n")).orderBy("part").collect()
    blocks = [ceil(r["n"] / block_rows) for r in sources]
    found = turns(blocks, full_weights({r["source"]: r["n"] for r in sources}, weights))
    plan = spark.createDataFrame(pa.table({
        "part": np.repeat(np.array([r["part"] for r in sources], np.int64), blocks),
        "block": np.concatenate([np.zeros(0, np.int64), *[np.arange(n) for n in blocks]]),
        "slot": np.argsort(found, kind="stable")}))
    heads = broadcast_below(runs.select("source", F.col("task").alias("of"), "head", "before", "part"))
    ranked = stored.join(heads, (F.col("task") == F.col("of")) & F.col("record.source").eqNullSafe(F.col("source")))
    ranked = ranked.withColumn("rank", F.col("before") + F.col("tag") - F.col("head")).withColumn(
        "block", F.expr(f"rank div {block_rows}"))
    return ranked.join(broadcast_below(plan), ["part", "block"]).select(
        "record", "block", "slot", (F.col("rank") % block_rows).alias("offset"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document in a mixture of all sources: slot by slot, and by offset within one."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "source")
    return mixed(spark, docs, ["doc_id"]).select("record.doc_id", "record.source", "block", "slot", "offset")
