"""Intermediate tables that several passes of one operator read.

They lie in the shared folder of ``spark.checkpoint.dir``, so any executor can
be lost: a task that runs again reads the same stored rows.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater.session import checkpoint_root


def shared_root(spark: SparkSession) -> str:
    """The shared folder; a temporary one only where none is set and everything runs in one process."""
    try:
        return checkpoint_root(spark)
    except RuntimeError:
        if not spark.sparkContext.master.startswith("local["):
            raise
        spark.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="tidewater-llm-"))
        return checkpoint_root(spark)


def freed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same batches. After each, Arrow gives back the memory that it would keep for later ones.

    A Python worker lives on from stage to stage, beside the memory of its executor.
    """
    for batch in batches:
        yield batch
        del batch
        pa.default_memory_pool().release_unused()


class Tables:
    """Tables written by one run of an operator; ``drop`` removes one of them again."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = f"{shared_root(spark)}/tidewater/{label}-{uuid.uuid4().hex}"

    def store(self, df: DataFrame, name: str, codec: str = "zstd") -> DataFrame:
        df.write.option("compression", codec).parquet(f"{self.root}/{name}")
        return self.spark.read.parquet(f"{self.root}/{name}")

    def drop(self, name: str) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def broadcast_below(df: DataFrame, most_rows: int = 2_000_000) -> DataFrame:
    """``df``, to be sent to all executors if it has few rows of a few numbers each, else joined by a shuffle."""
    return F.broadcast(df) if df.count() <= most_rows else df
