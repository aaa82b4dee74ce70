"""Connected components of a graph of any size, by the alternation of large and small stars.

Each step hangs neighbours on the least node nearby, so long chains fold
quickly. A step is an aggregation and a join; its edges are stored, which keeps
plans short and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater.llm.storage import Tables


def _hung(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Edges (a, b), a > b, with the neighbours of each node hung on the least of them."""
    if both_ways:
        around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = edges
    least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    near = around.join(least, "a")
    if both_ways:
        moved = near.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = near.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b")))
    return moved.where("a != b").distinct()


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b); the root is the least node of its component."""
    tables, step = Tables(spark, "components"), 0
    now = tables.store(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                       .where("a != b").distinct(), "0")
    state = lambda e: e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
    was, found = None, state(now)
    while found != was:
        step += 1
        now = tables.store(_hung(_hung(now, True), False), str(step))
        was, found = found, state(now)
        tables.drop(str(step - 1))
    roots = now.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("root"))
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
