"""Streaming jobs over the source tables, each a function of (spark, root).

A table, one file or a folder of many, is read as a file stream;
sinks, state tables and checkpoints live in a fresh folder of the session's
checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater.session import work_dir
from tidewater.sources.tables import read_source
from tidewater.streaming.jobs import stream_clean_trips, stream_hourly_trips, stream_stage_weather, stream_upsert_orders


def table_stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Source table ``name`` as a file stream.

    The path is a pattern that matches the table alone: a stream over a plain path takes
    that path as the base of its partitions, which a single file can't be.
    """
    schema = read_source(spark, root, name).schema
    return spark.readStream.schema(schema).parquet(f"{root.rstrip('/')}/{name}.parque[t]")


def taxi_stream_clean(spark: SparkSession, root: str) -> DataFrame:
    """Trips consumed as a file stream, cleaned to silver and appended to a file sink."""
    out = work_dir(spark, "taxi-stream")
    return stream_clean_trips(spark, table_stream(spark, root, "taxi_trips"), f"{out}/silver",
                              f"{out}/checkpoint")


def order_stream_upsert(spark: SparkSession, root: str) -> DataFrame:
    """API responses consumed as a stream and upserted per micro-batch into staged orders."""
    out = work_dir(spark, "order-stream")
    return stream_upsert_orders(spark, table_stream(spark, root, "order_responses"), f"{out}/staged",
                                f"{out}/checkpoint")


def weather_stream_daily(spark: SparkSession, root: str) -> DataFrame:
    """Weather responses consumed as a stream and folded per micro-batch into staged weather."""
    out = work_dir(spark, "weather-stream")
    staged = stream_stage_weather(spark, table_stream(spark, root, "weather_responses"), f"{out}/staged",
                                  f"{out}/checkpoint")
    return staged.select("city_id", "observation_date", "temp_max_c", "temp_min_c", "precipitation_mm",
                         "wind_speed_max_kmh", "loaded_at")


def trip_stream_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Trips consumed as a stream and counted per pickup hour and zip, however often each is delivered."""
    out = work_dir(spark, "trip-stream-hourly")
    return stream_hourly_trips(spark, table_stream(spark, root, "taxi_trips"), f"{out}/hours", f"{out}/checkpoint")


# ---------------------------------------------------------------- reference SQL (DuckDB)

TRIP_STREAM_HOURLY_SQL = """
SELECT CAST(date_trunc('hour', tpepPickupDateTime) AS TIMESTAMP) AS hour_start, pickupZip AS pickup_zip,
       count(*) AS trip_count,
       CAST(round(sum(CAST(CAST(totalAmount AS VARCHAR) AS DECIMAL(38, 17))), 2) AS DECIMAL(22, 2)) AS revenue
FROM (SELECT DISTINCT ON (trip_id) * FROM taxi_trips)
WHERE fareAmount > 0 AND tripDistance > 0 AND tpepDropoffDateTime > tpepPickupDateTime
GROUP BY 1, 2
"""
