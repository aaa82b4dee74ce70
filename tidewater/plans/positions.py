"""Weather at moving objects: the answer of one API is the request of the next.

An object's position was asked for every half hour, and then the weather at that
place and time. Both answers are recorded; here they are joined back by the request's
parameters. Objects at the same place share one request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater.operators.rows import latest_per_key
from tidewater.sources.api import fetch_outcome
from tidewater.sources.tables import read_source

PARAMETERS = ["latitude", "longitude", "position_at"]
CURRENT = "current struct<time string, temperature_2m double, wind_speed_10m double, weather_code int>"


def current_positions(responses: DataFrame) -> DataFrame:
    """One row per object and time; a position that was delivered again replaces the earlier one."""
    last = latest_per_key(responses, ["object_id", "fetched_at"], ["response_id"], ["latitude", "longitude"])
    return last.withColumnRenamed("fetched_at", "position_at")


def weather_answers(responses: DataFrame) -> DataFrame:
    """One row per request: its number of attempts and the last usable answer's ``current``, NULL if there is none."""
    parsed = responses.withColumn("current", F.from_json("body", CURRENT)["current"])
    usable = fetch_outcome(F.col("http_status"), F.col("current").isNotNull()) == "ok"
    return parsed.groupBy(*PARAMETERS).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by(F.when(usable, F.col("current")), F.when(usable, F.struct("fetched_at", "response_id"))).alias("current"))


def position_weather(positions: DataFrame, weather: DataFrame) -> DataFrame:
    """Every object's positions with the weather there.

    lookup_status is 'ok', 'failed' if no attempt gave a usable answer, 'not asked', or
    'no position'. Single values of a usable answer may be NULL.
    """
    answers = weather_answers(weather)
    rows = current_positions(positions).join(answers, PARAMETERS, "left")
    known = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    status = (F.when(~known, "no position").when(F.col("attempts").isNull(), "not asked")
              .when(F.col("current").isNull(), "failed").otherwise("ok"))
    return rows.select(
        "object_id", "position_at", "latitude", "longitude", status.alias("lookup_status"),
        F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
        F.try_to_timestamp(F.col("current.time")).alias("observed_at"), F.col("current.temperature_2m").alias("temperature_c"),
        F.col("current.wind_speed_10m").alias("wind_speed_kmh"), F.col("current.weather_code").alias("weather_code"))


def position_weather_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The weather at each recorded position of every object."""
    return position_weather(read_source(spark, root, "position_responses"),
                            read_source(spark, root, "position_weather_responses"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

POSITION_WEATHER_LOOKUP_SQL = """
WITH p AS (SELECT * FROM position_responses
           QUALIFY row_number() OVER (PARTITION BY object_id, fetched_at ORDER BY response_id DESC) = 1),
t AS (SELECT *, CASE WHEN http_status = 200 AND json_valid(body) AND json_type(body, '$.current') = 'OBJECT'
                     THEN json_extract(body, '$.current') END AS c FROM position_weather_responses),
w AS (SELECT latitude, longitude, position_at, count(*) AS attempts,
             arg_max(c, (fetched_at, response_id)) FILTER (c IS NOT NULL) AS c
      FROM t GROUP BY ALL)
SELECT object_id, fetched_at AS position_at, p.latitude, p.longitude,
       CASE WHEN p.latitude IS NULL OR p.longitude IS NULL THEN 'no position' WHEN attempts IS NULL THEN 'not asked'
            WHEN c IS NULL THEN 'failed' ELSE 'ok' END AS lookup_status,
       coalesce(attempts, 0) AS attempts, CAST((c->>'$.time') || ':00+00' AS TIMESTAMPTZ) AS observed_at,
       CAST(c->>'$.temperature_2m' AS DOUBLE) AS temperature_c, CAST(c->>'$.wind_speed_10m' AS DOUBLE) AS wind_speed_kmh,
       CAST(c->>'$.weather_code' AS INTEGER) AS weather_code
FROM p LEFT JOIN w ON p.latitude = w.latitude AND p.longitude = w.longitude AND p.fetched_at = w.position_at
"""
