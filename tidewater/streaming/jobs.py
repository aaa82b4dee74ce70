"""Streaming ingest: trips bronze to silver, hourly trips, exactly-once staged orders and staged weather.

Sources are folders of arriving Parquet files. Every query keeps a checkpoint
and runs with the ``availableNow`` trigger: it processes what has arrived,
in one or more micro-batches, and stops; a later start resumes from the
checkpoint. The trip sink is Spark's file sink, whose commit log makes it
exactly-once. The other sinks run in ``foreachBatch`` and merge each batch into
a table of hash buckets, of which only the touched ones are rewritten; each merge
is idempotent, so a batch replayed after a failure changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from tidewater.functions.numbers import exact_decimal
from tidewater.operators.buckets import BucketTable
from tidewater.operators.rows import latest_per_key
from tidewater.plans.orders import order_deliveries, public_staged, stage_orders
from tidewater.plans.taxi import silver_predicate, to_silver
from tidewater.plans.weather import public_weather, reduce_weather, weather_candidates


def read_file_stream(spark: SparkSession, folder: str, schema: StructType, file_glob: str | None = None,
                     max_files_per_trigger: int | None = None, recursive: bool = False) -> DataFrame:
    """A stream over the Parquet files arriving in ``folder`` (optionally filtered by name;
    ``recursive`` also picks up files that arrive in sub-folders)."""
    reader = spark.readStream.schema(schema)
    if recursive:
        reader = reader.option("recursiveFileLookup", True)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_available(query) -> None:
    """Wait until an ``availableNow`` query has processed its input and stopped."""
    query.awaitTermination()


def stream_clean_trips(spark: SparkSession, source: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Clean arriving trip records to silver and append them to a Parquet sink."""
    silver = to_silver(source)
    q = (silver.writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .outputMode("append").trigger(availableNow=True).start(sink))
    run_available(q)
    return spark.read.schema(silver.schema).parquet(sink)


def stream_upsert_orders(spark: SparkSession, source: DataFrame, table_path: str, checkpoint: str) -> DataFrame:
    """Upsert each micro-batch of API responses into the staged order table by order_id.

    A batch that arrives again, after a failure or under a new checkpoint, changes no order.
    """
    table = BucketTable(spark, table_path, ["order_id"])
    run_batches(source, lambda batch: table.change(
        stage_orders(order_deliveries(batch)),
        lambda stored, new: new if stored is None else stage_orders(new, stored)), checkpoint)
    return public_staged(table.read())


def stream_stage_weather(spark: SparkSession, source: DataFrame, table_path: str, checkpoint: str) -> DataFrame:
    """Flatten each micro-batch of weather responses and fold it into staged weather.

    A batch that arrives again, after a failure or under a new checkpoint, changes no row.
    """
    table = BucketTable(spark, table_path, ["city_id", "observation_date"])
    run_batches(source, lambda batch: table.change(
        reduce_weather(weather_candidates(batch)),
        lambda stored, new: reduce_weather(new if stored is None else stored.unionByName(new))), checkpoint)
    return public_weather(table.read())


def stream_hourly_trips(spark: SparkSession, source: DataFrame, table_path: str, checkpoint: str) -> DataFrame:
    """Trips and revenue per pickup hour and zip, each trip_id counted once.

    No trip is too late, so there is no watermark: the checkpoint remembers every trip_id
    and every hour, in a store on disk. A batch gives the new totals of the hours that it
    changes, and these replace the stored ones; a batch that runs again gives the same totals.
    """
    once = source.where(silver_predicate()).select(
        "trip_id", F.date_trunc("hour", "tpepPickupDateTime").cast("timestamp_ntz").alias("hour_start"),
        F.col("pickupZip").alias("pickup_zip"), exact_decimal("totalAmount").alias("amount")).dropDuplicates(["trip_id"])
    totals = once.groupBy("hour_start", "pickup_zip").agg(
        F.count(F.lit(1)).alias("trip_count"), F.sum("amount").alias("amount"))
    table = BucketTable(spark, table_path, ["hour_start", "pickup_zip"])
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    spark.conf.set(provider, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        # Totals only grow in their number of trips, so that tells which of two is newer.
        run_batches(totals, lambda batch: table.change(batch, newest_totals), checkpoint, "update")
    finally:
        spark.conf.set(provider, before)
    return table.read().select("hour_start", "pickup_zip", "trip_count",
                               F.round("amount", 2).cast("decimal(22,2)").alias("revenue"))


def newest_totals(stored: DataFrame | None, new: DataFrame) -> DataFrame:
    rows = new if stored is None else stored.unionByName(new)
    return latest_per_key(rows, ["hour_start", "pickup_zip"], ["trip_count"])


def run_batches(source: DataFrame, apply: Callable[[DataFrame], None], checkpoint: str, mode: str = "append") -> None:
    """Hand everything that has arrived to ``apply``, batch by batch, then stop."""
    run_available(source.writeStream.outputMode(mode).foreachBatch(lambda batch, _: apply(batch))
                  .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
