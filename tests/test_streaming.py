import pytest
from pyspark.sql import functions as F

from tests.helpers import as_multiset, duckdb_rows, spark_rows
from tidewater.plans import orders, taxi
from tidewater.streaming.jobs import (read_file_stream, stream_clean_trips, stream_hourly_trips, stream_stage_weather,
                                      stream_upsert_orders)
from tidewater.plans import weather
from tidewater.sources.tables import read_source
from tidewater.streaming import queries


def land(df, folder, parts):
    """Write ``df`` as ``parts`` files into a landing folder (a new sub-folder per call)."""
    df.repartition(parts).write.mode("overwrite").parquet(folder)


def test_trip_stream_survives_restart_without_duplicates(spark, sf001, tmp_path):
    src = taxi.trips(spark, sf001)
    landing = str(tmp_path / "landing")
    first, second = src.where("trip_id % 2 = 0"), src.where("trip_id % 2 = 1")
    land(first, f"{landing}/a", 3)
    def stream():
        return read_file_stream(spark, landing, src.schema, max_files_per_trigger=1, recursive=True)

    sink, ckpt = str(tmp_path / "silver"), str(tmp_path / "ckpt")
    stream_clean_trips(spark, stream(), sink, ckpt)
    stream_clean_trips(spark, stream(), sink, ckpt)
    land(second, f"{landing}/b", 2)
    out = stream_clean_trips(spark, stream(), sink, ckpt)
    want = taxi.to_silver(src)
    assert out.exceptAll(want).count() == 0 and want.exceptAll(out).count() == 0


def test_order_stream_replays_change_nothing(spark, sf001, tmp_path):
    resp = read_source(spark, sf001, "order_responses")
    landing = str(tmp_path / "landing")
    land(resp, f"{landing}/a", 4)
    land(resp.where("response_id % 3 = 0"), f"{landing}/replayed", 2)
    def stream():
        return read_file_stream(spark, landing, resp.schema, max_files_per_trigger=2, recursive=True)

    table, ckpt = str(tmp_path / "staged"), str(tmp_path / "ckpt")
    stream_upsert_orders(spark, stream(), table, ckpt)
    out = stream_upsert_orders(spark, stream(), table, ckpt)
    want = orders.public_staged(orders.stage_orders(orders.order_deliveries(resp)))
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, want.collect()))


def test_weather_stream_equals_batch_staging(spark, sf001, tmp_path):
    resp = weather._responses(spark, sf001)
    landing = str(tmp_path / "landing")
    land(resp, f"{landing}/a", 5)
    stream = read_file_stream(spark, landing, resp.schema, max_files_per_trigger=1, recursive=True)
    out = stream_stage_weather(spark, stream, str(tmp_path / "staged"), str(tmp_path / "ckpt"))
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, weather.stage_weather(resp).collect()))


def test_a_new_checkpoint_over_a_stored_table_loses_and_repeats_nothing(spark, sf001, tmp_path):
    resp = read_source(spark, sf001, "order_responses")
    table = str(tmp_path / "staged")
    for part in (0, 1):
        land(resp.where(F.col("response_id") % 2 == part), str(tmp_path / f"landing{part}"), 1)
        stream = read_file_stream(spark, str(tmp_path / f"landing{part}"), resp.schema, recursive=True)
        out = stream_upsert_orders(spark, stream, table, str(tmp_path / f"ckpt{part}"))
    want = orders.public_staged(orders.stage_orders(orders.order_deliveries(resp)))
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, want.collect()))


@pytest.mark.parametrize("files", [0, 3])
@pytest.mark.parametrize("job, name, batch", [
    (queries.taxi_stream_clean, "taxi_trips", lambda rows: taxi.to_silver(rows)),
    (queries.order_stream_upsert, "order_responses",
     lambda rows: orders.public_staged(orders.stage_orders(orders.order_deliveries(rows)))),
    (queries.weather_stream_daily, "weather_responses", lambda rows: weather.stage_weather(rows).select(
        "city_id", "observation_date", "temp_max_c", "temp_min_c", "precipitation_mm", "wind_speed_max_kmh", "loaded_at")),
])
def test_streams_read_a_table_of_one_file_and_of_many(spark, sf001, tmp_path, job, name, batch, files):
    rows, root = read_source(spark, sf001, name), sf001
    if files:
        root = str(tmp_path)
        rows.repartition(files).write.parquet(f"{root}/{name}.parquet")
    assert sorted(map(repr, job(spark, root).collect())) == sorted(map(repr, batch(rows).collect()))


def test_hourly_trips_count_each_trip_once_across_batches_and_restarts(spark, sf001, tmp_path):
    src = taxi.trips(spark, sf001)
    landing = str(tmp_path / "landing")

    def run():
        stream = read_file_stream(spark, landing, src.schema, max_files_per_trigger=1, recursive=True)
        return stream_hourly_trips(spark, stream, str(tmp_path / "hours"), str(tmp_path / "ckpt"))

    # Later months first, then earlier ones together with trips that were delivered before.
    land(src.where("month(tpepPickupDateTime) > 6"), f"{landing}/a", 2)
    run()
    land(src.where("month(tpepPickupDateTime) <= 6 or trip_id % 3 = 0"), f"{landing}/b", 2)
    run()
    assert as_multiset(spark_rows(run())) == as_multiset(duckdb_rows(sf001, queries.TRIP_STREAM_HOURLY_SQL, ["taxi_trips"]))
