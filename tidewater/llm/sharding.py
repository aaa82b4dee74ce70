"""Two-pass external shuffle of a corpus into shards of equal row counts.

Pass one deals the rows into buckets by a seeded hash of each row's place in the
table, so copies of a row spread like any others, and takes as many buckets as
keep each within ``bucket_bytes``. Pass two puts each bucket in order of a second
hash, runs a seeded Fisher-Yates shuffle over it and writes it. The buckets one
after the other are a uniform permutation, which is then cut into shards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidewater.llm.storage import Tables, broadcast_below


def shuffled_shards(spark: SparkSession, docs: DataFrame, shards: int, seed: int = 0,
                    bucket_bytes: int = 32 << 20) -> DataFrame:
    """Every row of ``docs`` as the struct ``record``, with its shard and its slot there.

    Shards are numbered from 0 and differ by one row at most; slots are gapless
    from 0. Repeated rows and rows of NULLs are rows like others; an empty table
    gives no rows. ``docs`` needs a text column, by which buckets are sized; as
    ``record`` holds all columns, none can clash. Rows must come in a repeatable
    order, as those of stored tables do.
    """
    size = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).first()[0] or 0
    buckets = size // bucket_bytes + 1
    place = F.monotonically_increasing_id()
    dealt = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("record"), place.alias("place")).select(
        "record", F.xxhash64(F.lit(seed), "place").alias("dealt"),
        F.pmod(F.xxhash64(F.lit(seed + 1), "place"), F.lit(buckets)).alias("bucket"))

    def shuffle(bucket: pa.Table) -> pa.Table:
        bucket = bucket.take(pc.sort_indices(bucket, [("dealt", "ascending")]))
        order = np.random.default_rng([seed, bucket["bucket"][0].as_py()]).permutation(len(bucket))
        return bucket.select(["bucket", "record"]).take(order).append_column(
            "nth", pa.array(np.arange(len(bucket)), pa.int64()))

    kind = StructType([StructField("bucket", LongType()), dealt.schema["record"], StructField("nth", LongType())])
    stored = Tables(spark, "sharding").store(dealt.groupBy("bucket").applyInArrow(shuffle, kind), "buckets")
    sizes = stored.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    rows = stored.count()
    return (stored.join(broadcast_below(starts), "bucket")
            .withColumn("at", F.col("first") + F.col("nth"))
            .withColumn("shard", F.expr(f"int(at * {shards} div {max(rows, 1)})"))
            .select("record", "shard", F.expr(f"at - (shard * {rows}L + {shards - 1}) div {shards}").alias("slot")))


def write_shards(shards: DataFrame, path: str) -> None:
    """One folder a shard, its rows in the order of their slots. A column shard of the rows gives way to the new one."""
    ordered = shards.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    own = F.col("record").dropFields("shard").alias("record")
    ordered.select("shard", own).select("shard", "record.*").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 24 shards of equal row counts: where each went, its size and its text's checksum."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    text = F.coalesce(F.col("record.text"), F.lit(""))
    return shuffled_shards(spark, docs, 24).select(
        "record.doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
