"""Weather mart: country details, daily city weather from API responses, staging
by upsert on (city, date), cleaning, the one big table and validation.

Weather responses carry parallel daily arrays; each index becomes a row.
Staging keeps, per city and day, the measures of the latest fetch and the
coordinates of the earliest, both as partial aggregations (no window), so a
city fetched many times never concentrates in one task.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import (ArrayType, DecimalType, DoubleType, LongType, MapType, StringType,
                               StructField, StructType)

from tidewater.functions.numbers import exact_decimal
from tidewater.functions.text import capitalize_first
from tidewater.operators.changes import VersionedTable
from tidewater.operators.cleaning import clean_measurements
from tidewater.operators.rows import ranked_top_k
from tidewater.session import work_dir
from tidewater.sources.tables import read_source

# JSON numbers are read as exact decimals; 18 places keep every digit a
# measurement API sends, so rounding happens once, at the stated scale.
MEASURE = DecimalType(38, 18)
DAILY_SCHEMA = StructType([StructField("daily", StructType([
    StructField("time", ArrayType(StringType())),
    StructField("temperature_2m_max", ArrayType(MEASURE)),
    StructField("temperature_2m_min", ArrayType(MEASURE)),
    StructField("precipitation_sum", ArrayType(MEASURE)),
    StructField("wind_speed_10m_max", ArrayType(MEASURE))]))])
MEASURES = {"temp_max_c": "temperature_2m_max", "temp_min_c": "temperature_2m_min",
            "precipitation_mm": "precipitation_sum", "wind_speed_max_kmh": "wind_speed_10m_max"}
MEASURE_TYPES = {"temp_max_c": "decimal(5,1)", "temp_min_c": "decimal(5,1)",
                 "precipitation_mm": "decimal(7,1)", "wind_speed_max_kmh": "decimal(5,1)"}

COUNTRY_SCHEMA = StructType([
    StructField("cca3", StringType()),
    StructField("name", StructType([StructField("common", StringType()),
                                    StructField("official", StringType())])),
    StructField("region", StringType()),
    StructField("latlng", ArrayType(DoubleType())),
    StructField("population", LongType()),
    StructField("area", DecimalType(38, 18)),
    StructField("capital", ArrayType(StringType())),
    StructField("currencies", MapType(StringType(), StructType([
        StructField("name", StringType()), StructField("symbol", StringType())]))),
])

STAGED_COLUMNS = ["city_id", "city_name", "country_code", "latitude", "longitude", "observation_date",
                  "temp_max_c", "temp_min_c", "precipitation_mm", "wind_speed_max_kmh", "loaded_at"]


# ---------------------------------------------------------------- countries

def parse_countries(records: DataFrame, payload_col: str = "payload") -> DataFrame:
    return records.withColumn("_c", F.from_json(F.col(payload_col), COUNTRY_SCHEMA))


def country_detail_columns(c: str = "_c") -> list[Column]:
    """Flat country attributes for the weather mart from a parsed country struct."""
    first_currency = F.try_element_at(F.map_entries(F.col(f"{c}.currencies")), F.lit(1))
    return [
        F.col(f"{c}.cca3").alias("country_code"),
        F.col(f"{c}.name.common").alias("country_name"),
        F.try_element_at(F.col(f"{c}.capital"), F.lit(1)).alias("capital"),
        F.try_element_at(F.col(f"{c}.latlng"), F.lit(1)).alias("latitude"),
        F.try_element_at(F.col(f"{c}.latlng"), F.lit(2)).alias("longitude"),
        F.col(f"{c}.population").alias("population"),
        F.col(f"{c}.area").cast("double").alias("area_km2"),
        F.coalesce(first_currency["key"], F.lit("")).alias("currency_code"),
        F.coalesce(first_currency["value"]["name"], F.lit("")).alias("currency_name"),
    ]


def build_country_details(records: DataFrame) -> DataFrame:
    return parse_countries(records).select(*country_detail_columns())


def build_country_table(records: DataFrame) -> DataFrame:
    """Flat country table with defaults and population density (exact, half up)."""
    c = parse_countries(records)
    population = F.coalesce(F.col("_c.population"), F.lit(0)).cast("bigint")
    area = F.coalesce(F.col("_c.area").cast("bigint"), F.lit(0))
    density = F.when(area == 0, F.lit(0)).otherwise(
        F.round(population.cast("decimal(19,0)") / area.cast("decimal(19,0)"), 2))
    return c.select(
        F.col("_c.cca3").alias("country_code"),
        F.coalesce(F.col("_c.name.common"), F.lit("Unknown")).alias("name"),
        F.try_element_at(F.col("_c.capital"), F.lit(1)).alias("capital"),
        population.alias("population"), area.alias("area_km2"),
        capitalize_first("region_query").alias("continent"),
        density.cast("decimal(20,2)").alias("density"))


# ---------------------------------------------------------------- weather

def daily_rows(responses: DataFrame) -> DataFrame:
    """One row per usable response and index of ``daily.time`` (decimal measures)."""
    p = responses.where(F.col("http_status") == 200).withColumn("_w", F.from_json("body", DAILY_SCHEMA))
    e = p.select("*", F.posexplode(F.col("_w.daily.time")).alias("_i", "_t"))
    idx = F.col("_i") + 1
    return e.select(
        "response_id", "city_id", "city_name", "country_code", "latitude", "longitude",
        F.col("_t").try_cast("date").alias("observation_date"),  # NULL if it is no date
        *[F.try_element_at(F.col(f"_w.daily.{src}"), idx).alias(dst) for dst, src in MEASURES.items()],
        "fetched_at")


def build_daily_flat(responses: DataFrame) -> DataFrame:
    """Daily rows with measures as doubles; repeated fetches stay repeated."""
    d = daily_rows(responses)
    return d.select("response_id", "city_id", "city_name", "country_code", "latitude", "longitude",
                    "observation_date", *[F.col(m).cast("double").alias(m) for m in MEASURES], "fetched_at")


def weather_candidates(responses: DataFrame) -> DataFrame:
    """Daily rows in the mergeable staging form: per row a ``_win`` struct (what the
    latest fetch decides) and a ``_first`` struct (what the earliest fetch decides)."""
    d = daily_rows(responses)
    return d.select(
        "city_id", "observation_date",
        F.struct("fetched_at", "response_id", "city_name", "country_code", *MEASURES).alias("_win"),
        F.struct("fetched_at", "response_id", "latitude", "longitude").alias("_first"))


def reduce_weather(candidates: DataFrame) -> DataFrame:
    """One state row per (city, day): the latest ``_win`` and the earliest ``_first``.

    The reduction is associative and commutative, so staging a run, a backfill
    or a stream batch into an existing state gives the same table in any order,
    and each side is pre-reduced on its partitions before the shuffle.
    """
    win_order = F.struct(F.col("_win.fetched_at"), F.col("_win.response_id"))
    first_order = F.struct(F.col("_first.fetched_at"), F.col("_first.response_id"))
    return candidates.groupBy("city_id", "observation_date").agg(
        F.max_by("_win", win_order).alias("_win"), F.min_by("_first", first_order).alias("_first"))


def merge_weather_state(state: DataFrame, candidates: DataFrame) -> DataFrame:
    """Fold new candidates into a stored state; untouched keys pass through an anti join."""
    batch = reduce_weather(candidates)
    keys = batch.select(F.col("city_id").alias("_city"), F.col("observation_date").alias("_day"))
    same = F.col("city_id").eqNullSafe(F.col("_city")) & F.col("observation_date").eqNullSafe(F.col("_day"))
    untouched = state.join(keys, same, "left_anti")
    touched = state.join(keys, same, "left_semi")
    return untouched.unionByName(reduce_weather(touched.unionByName(batch)))


def public_weather(state: DataFrame) -> DataFrame:
    """Staged weather columns from the state: measures to one place, coordinates to four."""
    coord = DecimalType(20, 10)
    return state.select(
        "city_id", F.col("_win.city_name").alias("city_name"),
        F.col("_win.country_code").alias("country_code"),
        F.round(exact_decimal(F.col("_first.latitude"), coord), 4).cast("decimal(7,4)").alias("latitude"),
        F.round(exact_decimal(F.col("_first.longitude"), coord), 4).cast("decimal(7,4)").alias("longitude"),
        "observation_date",
        *[F.round(F.col(f"_win.{m}"), 1).cast(MEASURE_TYPES[m]).alias(m) for m in MEASURES],
        F.col("_win.fetched_at").alias("loaded_at"))


def stage_weather(responses: DataFrame) -> DataFrame:
    """Per (city, day): measures of the latest fetch (ties: higher response id), rounded
    half up to one place; coordinates of the earliest fetch, to four places."""
    return public_weather(reduce_weather(weather_candidates(responses)))


def clean_weather(staged: DataFrame) -> DataFrame:
    """Drop rows without a date or maximum; missing rain and wind become 0."""
    cleaned = clean_measurements(
        staged, {"temp_max_c": (1, "decimal(5,1)"), "temp_min_c": (1, "decimal(5,1)")},
        {"precipitation_mm": 0, "wind_speed_max_kmh": 0}, required=("observation_date", "temp_max_c"))
    return cleaned.select(*STAGED_COLUMNS)


def build_obt(clean: DataFrame, countries: DataFrame) -> DataFrame:
    """Clean city days with country attributes and the mean temperature."""
    c = countries.select("country_code", "country_name", "capital", "population", "currency_code")
    j = clean.join(c, "country_code", "left")
    avg = F.round((F.col("temp_max_c") + F.col("temp_min_c")) / 2, 1).cast("decimal(5,1)")
    return j.select("observation_date", "city_id", "city_name", "country_code", "country_name",
                    "capital", "population", "currency_code", "temp_max_c", "temp_min_c",
                    avg.alias("temp_avg_c"), "precipitation_mm", "wind_speed_max_kmh", "loaded_at")


def validation_row(staged: DataFrame, countries: DataFrame) -> DataFrame:
    """Row counts and missing temperatures in one aggregation over a labelled union."""
    w = staged.select(F.lit(1).alias("_w"), F.col("temp_max_c").isNull().cast("int").alias("_n"),
                      F.lit(0).alias("_c"))
    c = countries.select(F.lit(0).alias("_w"), F.lit(0).alias("_n"), F.lit(1).alias("_c"))
    agg = w.unionByName(c).agg(F.coalesce(F.sum("_w"), F.lit(0)).cast("bigint").alias("weather_rows"),
                               F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("countries_rows"),
                               F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("null_temperatures"))
    return agg.withColumn("status", F.when(F.col("null_temperatures") == 0, "OK").otherwise("WARNING"))


# ---------------------------------------------------------------- reports and runs

def _responses(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, "weather_responses")


def _countries(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, "country_records")


def country_load(spark: SparkSession, root: str) -> DataFrame:
    """Full refresh of the flat country table."""
    out = work_dir(spark, "country-load")
    build_country_table(_countries(spark, root)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def country_density_top20(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` most densely populated countries, numbered 1..k."""
    top = ranked_top_k(build_country_table(_countries(spark, root)),
                       [F.desc("density"), F.asc("country_code")], k, "density_rank")
    return top.select("density_rank", "country_code", "name", "capital", "population", "area_km2",
                      "continent", "density")


def countries_per_region(spark: SparkSession, root: str) -> DataFrame:
    """Country count and population per requested region, over the labelled extracts."""
    labelled = build_country_table(_countries(spark, root))
    return labelled.groupBy("continent").agg(F.count(F.lit(1)).alias("countries"),
                                             F.sum("population").cast("bigint").alias("total_population"))


def country_details(spark: SparkSession, root: str) -> DataFrame:
    """Country payloads flattened for the weather mart."""
    return build_country_details(_countries(spark, root))


def weather_daily_flat(spark: SparkSession, root: str) -> DataFrame:
    """One row per weather response and day of its daily arrays."""
    return build_daily_flat(_responses(spark, root))


def staged_weather(spark: SparkSession, root: str) -> DataFrame:
    """Staged weather: one row per city and day, latest fetch winning."""
    return stage_weather(_responses(spark, root))


def weather_clean(spark: SparkSession, root: str) -> DataFrame:
    """Staged weather without undated or maximum-less rows, missing rain and wind as 0."""
    return clean_weather(stage_weather(_responses(spark, root)))


def obt_daily_weather(spark: SparkSession, root: str) -> DataFrame:
    """One big table of clean city days with country attributes."""
    return build_obt(clean_weather(stage_weather(_responses(spark, root))),
                     build_country_details(_countries(spark, root)))


def weather_validation(spark: SparkSession, root: str) -> DataFrame:
    """End-of-run counts of staged weather, countries and missing temperatures."""
    return validation_row(stage_weather(_responses(spark, root)),
                          build_country_details(_countries(spark, root)))


class WeatherMart:
    """Stored tables of the weather mart under one folder.

    Staged weather is versioned; each run upserts the staged rows of its
    responses by (city_id, observation_date), ordered by the winning fetch.
    """

    def __init__(self, spark: SparkSession, path: str, new: bool = False):
        self.spark = spark
        self.path = path.rstrip("/")
        self.staged = VersionedTable(spark, f"{self.path}/staged_weather", new=new)
        self.countries_path = f"{self.path}/countries"
        self.countries_loaded = False

    def load_countries_if_missing(self, records: DataFrame) -> str:
        if self.countries_loaded:
            return "skipped"
        build_country_details(records).write.mode("overwrite").parquet(self.countries_path)
        self.countries_loaded = True
        return "success"

    def stage(self, responses: DataFrame) -> int:
        """Upsert the responses' daily rows by (city_id, observation_date)."""
        candidates = weather_candidates(responses)
        current = self.staged.latest_version()
        state = (reduce_weather(candidates) if current is None
                 else merge_weather_state(self.staged.read(current), candidates))
        return self.staged.commit(state, "UPSERT")

    def staged_rows(self) -> DataFrame:
        return public_weather(self.staged.read())

    def obt(self) -> DataFrame:
        return build_obt(clean_weather(self.staged_rows()), self.spark.read.parquet(self.countries_path))


DEFAULT_RUN_DATE = dt.date(2024, 6, 15)
DEFAULT_BACKFILL = (dt.date(2024, 3, 1), dt.date(2024, 3, 5))


def weather_daily_run(spark: SparkSession, root: str, day: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Daily run for ``day``: countries when missing, stage the runs up to ``day``,
    rebuild the one big table, write the validation; return the day's rows."""
    mart = WeatherMart(spark, work_dir(spark, "weather-run"), new=True)
    mart.load_countries_if_missing(_countries(spark, root))
    responses = _responses(spark, root).where(F.col("requested_date") <= F.lit(day))
    mart.stage(responses)
    countries = spark.read.parquet(mart.countries_path)
    validation_row(mart.staged_rows(), countries).write.mode("overwrite").parquet(f"{mart.path}/validation")
    obt = mart.obt().where(F.col("observation_date") == F.lit(day))
    return obt.select("observation_date", "city_id", "city_name", "country_code", "country_name",
                      "temp_max_c", "temp_min_c", "temp_avg_c", "precipitation_mm", "wind_speed_max_kmh")


def weather_backfill(spark: SparkSession, root: str, start: dt.date = DEFAULT_BACKFILL[0],
                     end: dt.date = DEFAULT_BACKFILL[1]) -> DataFrame:
    """Re-stage the responses requested in [start, end]; return that range's staged rows."""
    if start > end:
        raise ValueError(f"backfill start {start} is after end {end}")
    mart = WeatherMart(spark, work_dir(spark, "weather-backfill"), new=True)
    responses = _responses(spark, root).where(F.col("requested_date").between(F.lit(start), F.lit(end)))
    mart.stage(responses)
    mart.stage(responses)
    return mart.staged_rows().where(F.col("observation_date").between(F.lit(start), F.lit(end)))


# ---------------------------------------------------------------- reference SQL (DuckDB)

COUNTRY_TABLE_SQL = """
SELECT json_extract_string(payload, '$.cca3') AS country_code,
       coalesce(json_extract_string(payload, '$.name.common'), 'Unknown') AS name,
       json_extract_string(payload, '$.capital[0]') AS capital,
       coalesce(CAST(json_extract_string(payload, '$.population') AS BIGINT), 0) AS population,
       coalesce(CAST(trunc(CAST(json_extract_string(payload, '$.area') AS DECIMAL(38, 18))) AS BIGINT), 0)
         AS area_km2,
       upper(substr(region_query, 1, 1)) || lower(substr(region_query, 2)) AS continent
FROM country_records
"""

# Density to two places, half up, from whole people and whole square kilometres.
COUNTRY_LOAD_SQL = f"""
SELECT country_code, name, capital, population, area_km2, continent,
       CAST(CASE WHEN area_km2 = 0 THEN 0
                 ELSE ((200 * CAST(population AS HUGEINT) + area_km2) // (2 * area_km2)) / 100.0 END
            AS DECIMAL(20, 2)) AS density
FROM ({COUNTRY_TABLE_SQL})
"""

COUNTRY_DENSITY_TOP20_SQL = f"""
SELECT row_number() OVER (ORDER BY density DESC, country_code ASC NULLS FIRST) AS density_rank,
       country_code, name, capital, population, area_km2, continent, density
FROM ({COUNTRY_LOAD_SQL})
ORDER BY density DESC, country_code ASC NULLS FIRST LIMIT 20
"""

COUNTRIES_PER_REGION_SQL = f"""
SELECT continent, count(*) AS countries, sum(population) AS total_population
FROM ({COUNTRY_TABLE_SQL}) GROUP BY continent
"""

# The first currency is the first key of the currencies object, in document order.
COUNTRY_DETAILS_SQL = """
WITH c AS (SELECT payload, json_keys(payload, '$.currencies')[1] AS cur FROM country_records)
SELECT json_extract_string(payload, '$.cca3') AS country_code,
       json_extract_string(payload, '$.name.common') AS country_name,
       json_extract_string(payload, '$.capital[0]') AS capital,
       CAST(json_extract(payload, '$.latlng[0]') AS DOUBLE) AS latitude,
       CAST(json_extract(payload, '$.latlng[1]') AS DOUBLE) AS longitude,
       CAST(json_extract_string(payload, '$.population') AS BIGINT) AS population,
       CAST(CAST(json_extract_string(payload, '$.area') AS DECIMAL(38, 18)) AS DOUBLE) AS area_km2,
       coalesce(cur, '') AS currency_code,
       coalesce(json_extract_string(payload, '$.currencies."' || cur || '".name'), '') AS currency_name
FROM c
"""

WEATHER_DAILY_FLAT_SQL = """
WITH p AS (
  SELECT response_id, city_id, city_name, country_code, latitude, longitude, fetched_at,
         from_json(body, '{"daily": {"time": ["VARCHAR"], "temperature_2m_max": ["DECIMAL(38,18)"],
                            "temperature_2m_min": ["DECIMAL(38,18)"], "precipitation_sum": ["DECIMAL(38,18)"],
                            "wind_speed_10m_max": ["DECIMAL(38,18)"]}}').daily AS d
  FROM weather_responses WHERE http_status = 200 AND json_valid(body)),
r AS (
  SELECT *, unnest(d.time) AS t, generate_subscripts(d.time, 1) AS i FROM p)
SELECT response_id, city_id, city_name, country_code, latitude, longitude, CAST(t AS DATE) AS observation_date,
       CAST(d.temperature_2m_max[i] AS DOUBLE) AS temp_max_c, CAST(d.temperature_2m_min[i] AS DOUBLE) AS temp_min_c,
       CAST(d.precipitation_sum[i] AS DOUBLE) AS precipitation_mm,
       CAST(d.wind_speed_10m_max[i] AS DOUBLE) AS wind_speed_max_kmh, fetched_at
FROM r
"""

STAGED_WEATHER_SQL = """
WITH p AS (
  SELECT response_id, city_id, city_name, country_code, latitude, longitude, fetched_at,
         from_json(body, '{"daily": {"time": ["VARCHAR"], "temperature_2m_max": ["DECIMAL(38,18)"],
                            "temperature_2m_min": ["DECIMAL(38,18)"], "precipitation_sum": ["DECIMAL(38,18)"],
                            "wind_speed_10m_max": ["DECIMAL(38,18)"]}}').daily AS d
  FROM weather_responses WHERE http_status = 200 AND json_valid(body)),
r AS (
  SELECT response_id, city_id, city_name, country_code, latitude, longitude, fetched_at, d,
         unnest(d.time) AS t, generate_subscripts(d.time, 1) AS i FROM p),
rows_ AS (
  SELECT response_id, city_id, city_name, country_code, latitude, longitude, fetched_at,
         CAST(t AS DATE) AS observation_date, d.temperature_2m_max[i] AS tmax, d.temperature_2m_min[i] AS tmin,
         d.precipitation_sum[i] AS rain, d.wind_speed_10m_max[i] AS wind FROM r),
w AS (SELECT * FROM rows_ QUALIFY row_number() OVER (PARTITION BY city_id, observation_date
                                                    ORDER BY fetched_at DESC, response_id DESC) = 1),
f AS (SELECT city_id, observation_date, latitude AS lat0, longitude AS lon0 FROM rows_
      QUALIFY row_number() OVER (PARTITION BY city_id, observation_date ORDER BY fetched_at, response_id) = 1)
SELECT w.city_id, city_name, country_code,
       CAST(round(CAST(CAST(lat0 AS VARCHAR) AS DECIMAL(20, 10)), 4) AS DECIMAL(7, 4)) AS latitude,
       CAST(round(CAST(CAST(lon0 AS VARCHAR) AS DECIMAL(20, 10)), 4) AS DECIMAL(7, 4)) AS longitude,
       w.observation_date,
       CAST(round(tmax, 1) AS DECIMAL(5, 1)) AS temp_max_c, CAST(round(tmin, 1) AS DECIMAL(5, 1)) AS temp_min_c,
       CAST(round(rain, 1) AS DECIMAL(7, 1)) AS precipitation_mm,
       CAST(round(wind, 1) AS DECIMAL(5, 1)) AS wind_speed_max_kmh, fetched_at AS loaded_at
FROM w JOIN f ON w.city_id = f.city_id AND w.observation_date IS NOT DISTINCT FROM f.observation_date
"""
