"""Publishing models into warehouse layers (staging, intermediate, marts).

A layer is a folder for stored tables plus a name prefix for session views,
so SQL text can refer to ``<layer>_<model>``. Views stay lazy (their plan is
inlined into every query that reads them); tables are written once and read
back, which cuts the lineage of everything built on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def publish(spark: SparkSession, df: DataFrame, layer: str, name: str, kind: str = "view",
            root: str | None = None) -> DataFrame:
    """Register ``df`` as ``<layer>_<name>``; ``kind='table'`` first writes it below ``root``."""
    if kind not in ("view", "table"):
        raise ValueError(f"unknown materialisation {kind!r}")
    if kind == "table":
        if root is None:
            raise ValueError("a table needs a root folder")
        path = f"{root.rstrip('/')}/{layer}/{name}"
        df.write.mode("overwrite").parquet(path)
        df = spark.read.parquet(path)
    df.createOrReplaceTempView(f"{layer}_{name}")
    return df


def drop_layer(spark: SparkSession, layer: str) -> list[str]:
    """Drop the session views of a layer; stored tables stay where they were written."""
    prefix = f"{layer}_"
    dropped = [t.name for t in spark.catalog.listTables() if t.isTemporary and t.name.startswith(prefix)]
    for name in dropped:
        spark.catalog.dropTempView(name)
    return dropped
