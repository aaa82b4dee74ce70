"""Tables stored as folders, long numbers and close means: nothing is cut, skipped or rounded twice."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tidewater.functions.text import format_code
from tidewater.plans import order_jobs
from tidewater.plans.taxi import daily_gold, taxi_silver
from tidewater.streaming.queries import taxi_stream_clean


def test_stream_reads_a_table_of_many_files(spark, sf001, tmp_path):
    spark.read.parquet(f"{sf001}/taxi_trips.parquet").repartition(3).write.parquet(str(tmp_path / "taxi_trips.parquet"))
    assert taxi_stream_clean(spark, str(tmp_path)).count() == taxi_silver(spark, sf001).count() > 0


def test_long_numbers_keep_their_digits(spark):
    rows = spark.createDataFrame([(7,), (123456789,), (123456780,)], "n long")
    assert [r[0] for r in rows.select(format_code("ORD-", "n", 8)).collect()] == [
        "ORD-00000007", "ORD-123456789", "ORD-123456780"]


def test_mean_minutes_are_rounded_once(spark):
    start = dt.datetime(2016, 5, 1, 8)
    trips = spark.range(30_000).select(
        F.lit(start).alias("pickup_ts"), F.lit(10.0).alias("total_amount"), F.lit(1.0).alias("trip_distance"),
        F.when(F.col("id") == 0, F.lit(start + dt.timedelta(seconds=182))).otherwise(
            F.lit(start + dt.timedelta(seconds=183))).alias("dropoff_ts"))
    assert str(daily_gold(trips).first().avg_trip_minutes) == "3.0"


def test_time_dimension_has_every_hour(spark, data_dir):
    hours = order_jobs.time_of_day_dim(spark, os.path.join(data_dir, "sf0.001")).collect()
    assert sorted(r.hour for r in hours) == list(range(24)) and sum(r.order_count for r in hours) > 0
