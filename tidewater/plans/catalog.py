"""The source tables at a glance: their row counts, and a catalog of their columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater.sources.tables import POSITION_TABLES, SOURCE_TABLES, read_source


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """UNION ALL of one labelled count per table (Parquet counts read only metadata)."""
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
              for name, df in tables.items()]
    return reduce(DataFrame.unionByName, counts)


def source_table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Labelled row count of every source table."""
    return table_counts({name: read_source(spark, root, name) for name in SOURCE_TABLES})


def describe_columns(name: str, table: DataFrame) -> DataFrame:
    """One row per top-level column of ``table``, from one pass over it.

    Distinct values are counted by sketches of less than 1 % standard error, over hashes of the
    values, so that nested columns count like any other. A struct is missing only if it
    is NULL itself.
    """
    columns = table.schema.fields
    own = [table[f"`{f.name}`"] for f in columns]
    found = table.agg(F.count(F.lit(1)).alias("n"), *[F.count(c).alias(f"c{i}") for i, c in enumerate(own)], *[
        F.hll_sketch_estimate(F.hll_sketch_agg(F.when(c.isNotNull(), F.xxhash64(c)), 14)).alias(f"d{i}") for i, c in enumerate(own)])
    return found.select(F.inline(F.array(*[F.struct(
        F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
        F.lit(f.dataType.simpleString()).alias("data_type"), F.col("n").alias("row_count"),
        (F.col("n") - F.col(f"c{i}")).alias("null_count"), F.col(f"d{i}").alias("distinct_count"))
        for i, f in enumerate(columns)])))


def column_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every column of every source table: type, rows, missing values and about how many different ones."""
    return reduce(DataFrame.unionByName, [
        describe_columns(name, read_source(spark, root, name)) for name in SOURCE_TABLES + POSITION_TABLES])


SOURCE_TABLE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in SOURCE_TABLES)
