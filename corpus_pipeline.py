"""From raw documents to packed training sequences.

The stages, in order: leave toxic documents out, keep one document of each group
of near copies, cut passages that other documents have already, mix the sources
to their target weights, and pack the result into sequences. Each stage reads
what the one before has written as Parquet.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater.llm.jaccard_join import Closeness, linked
from tidewater.llm.mixing import mixed
from tidewater.llm.packing import pack
from tidewater.llm.storage import Tables, broadcast_below
from tidewater.llm.suffix_dedup import without_repeats
from tidewater.llm.toxicity import LIMIT, scored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below the limit, learned from the labelled rows of all documents."""
    rated = scored(spark, docs, spark.read.parquet(f"{sf_dir}/documents.parquet"),
                   spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return rated.where(F.col("score") < LIMIT).select("record.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that is linked by shared five-word runs (80 % or more): that with the least doc_id.

    ``docs`` is a stored table: rows are told apart by their place in its files.
    """
    place = [F.xxhash64("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")]
    groups = linked(spark, docs.select("doc_id", "text", *place), Closeness(), ["doc_id", "_file", "_row"])
    groups = groups.where("cluster is not null").select("cluster", "doc_id", "_file", "_row")
    best = groups.groupBy("cluster").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_file", "_row")).alias("best"),
                                         F.count(F.lit(1)).alias("n")).where("n > 1")
    others = groups.join(best, "cluster").where("_file != best._file or _row != best._row").select("_file", "_row")
    others = Tables(spark, "near-copies").store(others, "others")
    kept = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("record"), *place).join(
        broadcast_below(others), ["_file", "_row"], "left_anti")
    return kept.select("record.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 50 words or more that an earlier one has."""
    return without_repeats(spark, docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents in an order that keeps the sources at their weights throughout."""
    return mixed(spark, docs, ["doc_id"]).orderBy("slot", "offset").select("record.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 1024 tokens, in the order of the mixture."""
    return pack(spark, docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeats),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents below ``sf_dir``."""
    tables = Tables(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = tables.store(stage(spark, docs, sf_dir), name)
    return docs
