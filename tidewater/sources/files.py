"""File sources and sinks: typed CSV, dialect CSV, inferred CSV, JSON documents,
format export, partitioned layouts and compaction."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType


# Spark's CSV writer trims values by default; text must survive a round trip unchanged.
CSV_WRITE_OPTIONS = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

# Rows of an exported text file at most.
TEXT_ROWS = 2_000_000
# Ranges that a compacted file is sorted in.
RANGES = 16


def read_csv_typed(spark: SparkSession, path: str, schema: StructType | str,
                   sep: str = ",", encoding: str = "UTF-8") -> DataFrame:
    """CSV with a header read with a declared schema; any value that does not fit
    its type fails the whole read (FAILFAST), so nothing downstream is written."""
    return (spark.read.schema(schema).option("header", True).option("mode", "FAILFAST")
            .option("sep", sep).option("encoding", encoding).option("enforceSchema", False)
            .csv(path))


def read_csv_dialect(spark: SparkSession, path: str, schema: StructType | str, sep: str,
                     encoding: str) -> DataFrame:
    """CSV in another separator and code page (for example ';' and windows-1257).

    Spark accepts only the standard Java charsets unless
    ``spark.sql.legacy.javaCharsets`` is true; it is enabled here when a code
    page outside UTF-8 is asked for.
    """
    if encoding.upper().replace("_", "-") not in ("UTF-8", "UTF8"):
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    return read_csv_typed(spark, path, schema, sep=sep, encoding=encoding)


def write_csv_dialect(df: DataFrame, path: str, sep: str, encoding: str) -> None:
    """Write CSV with a header in the given separator and code page.

    Each task writes its own part file (each with the header), so the export
    scales with the cluster; readers take the folder.
    """
    if encoding.upper().replace("_", "-") not in ("UTF-8", "UTF8"):
        df.sparkSession.conf.set("spark.sql.legacy.javaCharsets", "true")
    (df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).option("sep", sep)
     .option("encoding", encoding).csv(path))


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Query a CSV in place with column types inferred from its contents (one extra pass)."""
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


def read_json_documents(spark: SparkSession, paths: list[str] | str, schema: StructType | str) -> DataFrame:
    """Files holding one JSON array of objects or one object each; several files concatenate.

    A file holding JSON ``null`` yields one all-NULL row, which is dropped.
    """
    df = (spark.read.schema(schema).option("multiLine", True).option("recursiveFileLookup", True)
          .json(paths))
    return df.dropna(how="all")


def export_formats(df: DataFrame, root: str, formats: tuple[str, ...] = ("csv", "parquet", "json")) -> dict[str, str]:
    """Write the same rows in each format below ``root``; returns format -> path.

    Text takes several times the room of Parquet, so it is compressed. One task
    reads a compressed file, so no file has more than ``TEXT_ROWS`` rows.
    """
    out = {}
    for fmt in formats:
        path = f"{root.rstrip('/')}/{fmt}"
        writer = df.write.mode("overwrite")
        if fmt != "parquet":
            writer = writer.option("compression", "gzip").option("maxRecordsPerFile", TEXT_ROWS)
        if fmt == "csv":
            writer = writer.options(**CSV_WRITE_OPTIONS)
        writer.format(fmt).save(path)
        out[fmt] = path
    return out


def read_format(spark: SparkSession, path: str, fmt: str, schema: StructType) -> DataFrame:
    """Read back an exported dataset with a declared schema."""
    reader = spark.read.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", True).option("mode", "FAILFAST")
    return reader.format(fmt).load(path)


def write_partitioned(df: DataFrame, path: str, columns: list[str]) -> None:
    """Write one folder per value combination of ``columns`` (Hive layout)."""
    df.write.mode("overwrite").partitionBy(*columns).parquet(path)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch as one compressed value, with its partition and its place there."""
    own = TaskContext.get().partitionId()
    for place, batch in enumerate(batches):
        out = pa.BufferOutputStream()
        with pa.ipc.new_stream(out, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_batch(batch)
        yield pa.record_batch([pa.array([own], pa.int32()), pa.array([place], pa.int32()),
                               pa.array([out.getvalue().to_pybytes()], pa.binary())], ["range", "place", "rows"])


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in batch.column("rows"):
            yield from pa.ipc.open_stream(rows.as_buffer())


def compact(spark: SparkSession, src: str, dst: str, n_files: int,
            cluster_by: list[str | Column] | None = None) -> DataFrame:
    """Rewrite a Parquet dataset of many small files as at most ``n_files`` files.

    With ``cluster_by`` rows are range-partitioned on those columns and sorted
    within each file, so files cover disjoint, ordered ranges and readers can
    skip files by their min/max statistics. A file is put together from several
    ranges that are sorted in tasks of their own and sent on as compressed batches,
    so no task sorts the rows of a whole file.
    """
    df = spark.read.parquet(src)
    if cluster_by:
        ranges = df.repartitionByRange(RANGES * n_files, *cluster_by).sortWithinPartitions(*cluster_by)
        batches = ranges.mapInArrow(_packed, "range int, place int, rows binary")
        files = batches.repartitionById(n_files, F.expr(f"range div {RANGES}").cast("int"))
        out = files.sortWithinPartitions("range", "place").select("rows").mapInArrow(_unpacked, df.schema)
    else:
        out = df.repartition(n_files)
    out.write.mode("overwrite").parquet(dst)
    return spark.read.parquet(dst)


def data_file_count(spark: SparkSession, path: str) -> int:
    """Number of Parquet data files of a dataset (metadata only, no data read)."""
    return len(spark.read.parquet(path).inputFiles())
