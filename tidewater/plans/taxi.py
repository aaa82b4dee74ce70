"""Taxi lakehouse: bronze trips -> silver trips -> daily gold, plus trip analytics.

Bronze is the trip feed as delivered. Silver keeps valid trips (positive fare
and distance, drop-off after pick-up), renames to snake_case, casts the
payment code and derives trip minutes. Gold summarises silver per pickup day.
Money and distance are doubles in the feed; where results must be exact they
are read as the decimal of their shortest text before summing.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidewater.functions.dates import seconds_between
from tidewater.functions.numbers import band, exact_decimal, safe_ratio
from tidewater.operators.changes import VersionedTable, delete_where, merge_changes, update_where
from tidewater.operators.cleaning import coerce_and_impute
from tidewater.operators.rows import neighbour_values, ranked_top_k, top_n_per_group
from tidewater.session import work_dir
from tidewater.sources import files
from tidewater.sources.tables import read_source

# Holidays of 2016 used by the holiday reports (date, name).
HOLIDAYS_2016 = [
    ("2016-01-01", "New Year's Day"), ("2016-02-24", "Independence Day"),
    ("2016-03-25", "Good Friday"), ("2016-03-27", "Easter Sunday"),
    ("2016-05-01", "Spring Day"), ("2016-05-15", "Pentecost"),
    ("2016-06-23", "Victory Day"), ("2016-06-24", "Midsummer Day"),
    ("2016-08-20", "Restoration Day"), ("2016-12-24", "Christmas Eve"),
    ("2016-12-25", "Christmas Day"), ("2016-12-26", "Boxing Day"),
]

# Minimum tariff and the outlier distance of the table-change jobs.
MIN_FARE = 2.50
MAX_TRIP_MILES = 50
# Conversion factors: miles to kilometres, US dollars to euros.
KM_PER_MILE = 1.60934
EUR_PER_USD = 0.92

SILVER_COLUMNS = ["trip_id", "pickup_ts", "dropoff_ts", "passenger_count", "trip_distance",
                  "fare_amount", "total_amount", "payment_type", "trip_minutes"]
SILVER_DDL = ("trip_id bigint, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, "
              "passenger_count int, trip_distance double, fare_amount double, "
              "total_amount double, payment_type int, trip_minutes double")


def trips(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, "taxi_trips")


def silver_predicate() -> Column:
    """Valid trip: positive fare and distance, drop-off after pick-up (NULL fails)."""
    return F.coalesce((F.col("fareAmount") > 0) & (F.col("tripDistance") > 0)
                      & (F.col("tpepDropoffDateTime") > F.col("tpepPickupDateTime")), F.lit(False))


def to_silver(bronze: DataFrame) -> DataFrame:
    """Bronze to silver: filter valid trips, rename, cast and derive trip minutes."""
    return bronze.where(silver_predicate()).select(
        "trip_id",
        F.col("tpepPickupDateTime").alias("pickup_ts"),
        F.col("tpepDropoffDateTime").alias("dropoff_ts"),
        F.col("passengerCount").alias("passenger_count"),
        F.col("tripDistance").alias("trip_distance"),
        F.col("fareAmount").alias("fare_amount"),
        F.col("totalAmount").alias("total_amount"),
        F.trim("paymentType").try_cast("int").alias("payment_type"),
        (seconds_between("tpepPickupDateTime", "tpepDropoffDateTime") / F.lit(60.0)).alias("trip_minutes"))


def daily_gold(silver: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Per pickup day (and ``extra_keys``): trips, revenue, mean revenue, minutes and
    distance, exact and rounded half up."""
    seconds = seconds_between("pickup_ts", "dropoff_ts").cast("long")
    g = silver.groupBy(F.to_date("pickup_ts").alias("pickup_date"), *extra_keys).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum(exact_decimal("total_amount")).alias("_rev"),
        F.avg(exact_decimal("total_amount")).alias("_avg_rev"),
        F.sum(seconds).alias("_secs"),
        F.avg(exact_decimal("trip_distance")).alias("_avg_dist"))
    return g.select(
        "pickup_date", *extra_keys, "trip_count",
        F.round("_rev", 2).cast("decimal(18,2)").alias("total_revenue"),
        F.round("_avg_rev", 2).cast("decimal(12,2)").alias("avg_revenue_per_trip"),
        # Tenths of a minute in whole numbers, so that the mean is rounded once.
        F.expr("cast(sign(_secs) * ((20 * abs(_secs) + 60 * trip_count) div (120 * trip_count)) as decimal(12,0)) / 10")
        .cast("decimal(12,1)").alias("avg_trip_minutes"),
        F.round("_avg_dist", 2).cast("decimal(12,2)").alias("avg_trip_distance"))


def distance_band() -> Column:
    return band(F.col("tripDistance"), [(2, "0-2 mi"), (5, "2-5 mi")], "5+ mi")


def band_groups(bronze: DataFrame) -> DataFrame:
    """Trips, mean distance and mean fare per pickup zip and distance band (valid rows)."""
    valid = bronze.where(F.col("pickupZip").isNotNull() & (F.col("tripDistance") > 0)
                         & (F.col("fareAmount") > 0))
    g = valid.groupBy("pickupZip", distance_band().alias("distance_band")).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.avg(exact_decimal("tripDistance")).alias("_d"),
        F.avg(exact_decimal("fareAmount")).alias("_f"))
    return g.select("pickupZip", "distance_band", "trip_count",
                    F.round("_d", 2).cast("decimal(12,2)").alias("avg_trip_distance"),
                    F.round("_f", 2).cast("decimal(12,2)").alias("avg_fare_amount"))


def holidays(spark: SparkSession) -> DataFrame:
    """The holiday calendar as a small literal table."""
    return spark.createDataFrame(HOLIDAYS_2016, "holiday_date string, holiday_name string") \
        .select(F.to_date("holiday_date").alias("pickup_date"), "holiday_name")


def pickup_date() -> Column:
    return F.to_date("tpepPickupDateTime")


# ---------------------------------------------------------------- reports

def taxi_silver(spark: SparkSession, root: str) -> DataFrame:
    """Valid trips, renamed and cast, with trip minutes."""
    return to_silver(trips(spark, root))


def taxi_gold_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily trip count, revenue, mean revenue, minutes and distance over silver."""
    return daily_gold(to_silver(trips(spark, root)))


def taxi_layer_attrition(spark: SparkSession, root: str) -> DataFrame:
    """Rows lost between bronze and silver, counted in one scan of bronze."""
    agg = trips(spark, root).agg(F.count(F.lit(1)).alias("bronze_rows"),
                                 F.count_if(silver_predicate()).alias("silver_rows"))
    return agg.select("bronze_rows", "silver_rows",
                      (F.col("bronze_rows") - F.col("silver_rows")).alias("removed_rows"))


def taxi_medallion(spark: SparkSession, root: str) -> DataFrame:
    """Write bronze, silver and gold layers (overwriting on rerun); return gold."""
    out = work_dir(spark, "taxi-medallion")
    return run_medallion(spark, trips(spark, root), out)["gold"]


def run_medallion(spark: SparkSession, raw: DataFrame, out: str) -> dict[str, DataFrame]:
    """Raw copy to bronze, bronze cleaned to silver, silver summarised to gold.

    Each layer is read back from storage before the next is built, so the
    lineage of gold starts at the silver files.
    """
    raw.write.mode("overwrite").parquet(f"{out}/bronze")
    bronze = spark.read.parquet(f"{out}/bronze")
    to_silver(bronze).write.mode("overwrite").parquet(f"{out}/silver")
    silver = spark.read.parquet(f"{out}/silver")
    daily_gold(silver).write.mode("overwrite").parquet(f"{out}/gold")
    gold = spark.read.parquet(f"{out}/gold")
    attrition = bronze.agg(F.count(F.lit(1)).alias("bronze_rows")).first()[0] - silver.count()
    return {"bronze": bronze, "silver": silver, "gold": gold, "removed_rows": attrition}


def taxi_band_summary(spark: SparkSession, root: str) -> DataFrame:
    """Trips, mean distance and mean fare per pickup zip and distance band (valid rows only)."""
    return band_groups(trips(spark, root))


def taxi_busiest_zip_bands(spark: SparkSession, root: str, k: int = 30) -> DataFrame:
    """The ``k`` zip and band groups with the most trips, ranked."""
    order = [F.desc("trip_count"), F.asc("pickupZip"), F.asc("distance_band")]
    top = ranked_top_k(band_groups(trips(spark, root)), order, k, "group_rank")
    return top.select("group_rank", "pickupZip", "distance_band", "trip_count",
                      "avg_trip_distance", "avg_fare_amount")


def taxi_trip_classes(spark: SparkSession, root: str) -> DataFrame:
    """Trips per distance class: short below 1 mile, medium below 5, long otherwise."""
    cls = band(F.col("tripDistance"), [(1, "short"), (5, "medium")], "long")
    return trips(spark, root).groupBy(cls.alias("trip_class")).agg(F.count(F.lit(1)).alias("trips"))


def taxi_metric_units(spark: SparkSession, root: str) -> DataFrame:
    """Daily kilometres and euro fares, converted per trip before summing."""
    silver = to_silver(trips(spark, root))
    return silver.groupBy(F.to_date("pickup_ts").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(F.col("trip_distance") * F.lit(KM_PER_MILE)).alias("total_km"),
        F.sum(F.col("fare_amount") * F.lit(EUR_PER_USD)).alias("total_fare_eur"))


def taxi_profile(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of numeric columns, one scan."""
    cols = ["passengerCount", "tripDistance", "fareAmount", "totalAmount"]
    df = trips(spark, root)
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__n"), F.avg(x).alias(f"{c}__mean"),
                 F.stddev_samp(x).alias(f"{c}__sd"), F.min(x).alias(f"{c}__min"),
                 F.max(x).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}__n`, `{c}__mean`, `{c}__sd`, `{c}__min`, `{c}__max`" for c in cols)
    return wide.selectExpr(
        f"stack({len(cols)}, {stack}) as (column_name, n, mean, stddev, min_value, max_value)")


def taxi_impute_passengers(spark: SparkSession, root: str) -> DataFrame:
    """Missing passenger counts replaced by the mean over all non-null counts."""
    df = trips(spark, root).select("trip_id", F.col("passengerCount").alias("passenger_count"))
    return coerce_and_impute(df, ["passenger_count"])


def taxi_top_fare_days(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` pickup days with the highest mean fare."""
    g = (trips(spark, root).where(F.col("fareAmount").isNotNull())
         .groupBy(pickup_date().alias("pickup_date"))
         .agg(F.count(F.lit(1)).alias("trip_count"), F.avg(exact_decimal("fareAmount")).alias("_mean")))
    top = ranked_top_k(g, [F.desc("_mean"), F.asc("pickup_date")], k, "day_rank")
    return top.select("day_rank", "pickup_date", "trip_count",
                      F.round("_mean", 2).cast("decimal(12,2)").alias("avg_fare"))


def taxi_top3_fares_per_day(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The ``n`` highest fares of each pickup day."""
    df = (trips(spark, root).where(F.col("fareAmount").isNotNull())
          .select(pickup_date().alias("pickup_date"), "trip_id", "fareAmount"))
    top = top_n_per_group(df, ["pickup_date"], [F.desc("fareAmount"), F.asc("trip_id")], n, "fare_rank")
    return top.select("pickup_date", F.col("fare_rank").cast("int"), "trip_id", "fareAmount")


def taxi_fare_delta(spark: SparkSession, root: str) -> DataFrame:
    """Each trip's fare with the previous and next fare of its day and the change."""
    df = trips(spark, root).select("trip_id", pickup_date().alias("pickup_date"),
                                   "tpepPickupDateTime", "fareAmount")
    n = neighbour_values(df, ["pickup_date"], "tpepPickupDateTime", "trip_id", "fareAmount",
                         prev_col="prev_fare", next_col="next_fare")
    return n.select("trip_id", "pickup_date", "tpepPickupDateTime", "fareAmount", "prev_fare",
                    "next_fare", (F.col("fareAmount") - F.col("prev_fare")).alias("fare_change"))


def taxi_first_last_trip(spark: SparkSession, root: str) -> DataFrame:
    """First and last trip of each pickup day (partial aggregation, no window)."""
    g = trips(spark, root).groupBy(pickup_date().alias("pickup_date")).agg(
        F.min(F.struct("tpepPickupDateTime", "trip_id")).alias("_first"),
        F.max(F.struct("tpepPickupDateTime", "trip_id")).alias("_last"))
    return g.select("pickup_date", F.col("_first.trip_id").alias("first_trip_id"),
                    F.col("_first.tpepPickupDateTime").alias("first_pickup"),
                    F.col("_last.trip_id").alias("last_trip_id"),
                    F.col("_last.tpepPickupDateTime").alias("last_pickup"))


def _with_holiday(spark: SparkSession, root: str, how: str) -> DataFrame:
    days = F.broadcast(holidays(spark))
    return trips(spark, root).withColumn("pickup_date", pickup_date()).join(days, "pickup_date", how)


def taxi_holiday_flag(spark: SparkSession, root: str) -> DataFrame:
    """Trip count and mean fare on holidays against other days."""
    df = _with_holiday(spark, root, "left")
    g = df.groupBy(F.col("holiday_name").isNotNull().alias("is_holiday")).agg(
        F.count(F.lit(1)).alias("trips"), F.avg(exact_decimal("fareAmount")).alias("_f"))
    return g.select("is_holiday", "trips", F.round("_f", 2).cast("decimal(12,2)").alias("avg_fare"))


def taxi_holiday_trips(spark: SparkSession, root: str) -> DataFrame:
    """Trips that started on a holiday, with the holiday's name."""
    return _with_holiday(spark, root, "inner").select("trip_id", "pickup_date", "holiday_name", "fareAmount")


def taxi_non_holiday_trips(spark: SparkSession, root: str) -> DataFrame:
    """Trips that did not start on a holiday (anti join), source columns unchanged."""
    t = trips(spark, root)
    return (t.withColumn("pickup_date", pickup_date())
            .join(F.broadcast(holidays(spark)), "pickup_date", "left_anti").select(*t.columns))


def taxi_long_trip_fares(spark: SparkSession, root: str, miles: float = 5) -> DataFrame:
    """Fare per mile of trips longer than ``miles``; never raises on a bad divisor."""
    return (trips(spark, root).where(F.col("tripDistance") > miles)
            .select("trip_id", "tripDistance", "fareAmount",
                    safe_ratio("fareAmount", "tripDistance").alias("fare_per_mile")))


# ---------------------------------------------------------------- table changes

def trip_versions(spark: SparkSession, root: str, path: str) -> VersionedTable:
    """Build the four versions of the trips table: write, update, delete, merge."""
    table = VersionedTable(spark, path, new=True)
    silver = to_silver(trips(spark, root))
    table.commit(silver.select(*SILVER_COLUMNS), "WRITE")
    v0 = table.read(0)
    marked = v0.withColumn("_low", F.coalesce(F.col("fare_amount") < MIN_FARE, F.lit(False)))
    raised = update_where(marked, F.col("_low"), {"fare_amount": F.lit(MIN_FARE)})
    table.commit(raised, "UPDATE", affected=F.col("_low"), drop=("_low",))
    v1 = table.read(1)
    far = F.coalesce(F.col("trip_distance") > MAX_TRIP_MILES, F.lit(False))
    table.commit(v1, "DELETE", affected=far, keep=~far)
    v2 = table.read(2)
    merged, changed = merge_changes(v2, fare_corrections(spark, v2), ["trip_id"],
                                    updates={"fare_amount": "fare_amount"},
                                    inserts={"fare_amount": "fare_amount"})
    table.commit(merged, "MERGE", affected=changed, drop=("_changed",))
    return table


def fare_corrections(spark: SparkSession, current: DataFrame) -> DataFrame:
    """Corrections to merge: +1.00 for every distinct trip_id divisible by 1000,
    plus three new trips with only a fare."""
    bumped = (current.where(F.col("trip_id") % 1000 == 0)
              .groupBy("trip_id").agg((F.max("fare_amount") + F.lit(1.00)).alias("fare_amount")))
    new = spark.createDataFrame([(-1, 99.99), (-2, 88.88), (-3, 123.45)], "trip_id bigint, fare_amount double")
    return bumped.unionByName(new)


def _versions(spark: SparkSession, root: str) -> VersionedTable:
    return trip_versions(spark, root, work_dir(spark, "taxi-versions"))


def taxi_min_fare_update(spark: SparkSession, root: str) -> DataFrame:
    """Version 1 of the trips table: fares below the minimum tariff raised to it."""
    return _versions(spark, root).read(1)


def taxi_delete_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Version 2: trips longer than the outlier distance deleted."""
    return _versions(spark, root).read(2)


def taxi_fare_merge(spark: SparkSession, root: str) -> DataFrame:
    """Version 3: fare corrections merged (matched trips updated, new trips inserted)."""
    return _versions(spark, root).read(3)


def taxi_as_of_version(spark: SparkSession, root: str, version: int = 1) -> DataFrame:
    """The trips table as it stood at ``version``, restored as the newest version."""
    table = _versions(spark, root)
    restored = table.restore(version)
    return table.read(restored)


def taxi_change_summary(spark: SparkSession, root: str) -> DataFrame:
    """Operation and affected rows per version of the trips table."""
    return _versions(spark, root).history()


def taxi_partitioned_month_read(spark: SparkSession, root: str, year: int = 2016,
                                month: int = 3) -> DataFrame:
    """Write silver in year/month folders, then read one month back (partition pruned)."""
    out = work_dir(spark, "taxi-partitioned")
    silver = to_silver(trips(spark, root)).withColumns(
        {"pickup_year": F.year("pickup_ts"), "pickup_month": F.month("pickup_ts")})
    files.write_partitioned(silver, out, ["pickup_year", "pickup_month"])
    back = spark.read.parquet(out).where((F.col("pickup_year") == year) & (F.col("pickup_month") == month))
    return back.select(*SILVER_COLUMNS, F.col("pickup_year").cast("int"), F.col("pickup_month").cast("int"))


def taxi_format_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Silver written as CSV, Parquet and JSON; rows read back and whether they equal silver."""
    silver = to_silver(trips(spark, root))
    paths = files.export_formats(silver, f"{work_dir(spark, 'taxi-formats')}/export")
    schema = spark.createDataFrame([], SILVER_DDL).schema
    return same_rows(silver, {fmt: files.read_format(spark, path, fmt, schema) for fmt, path in paths.items()})


def same_rows(silver: DataFrame, copies: dict[str, DataFrame]) -> DataFrame:
    """Per copy its format, its number of rows and whether they equal ``silver``, repeated rows included.

    All copies are compared at once: equal rows meet in one group, which must
    have as many of each copy as of silver. So every row is shuffled once.
    """
    tagged = [df.select(*SILVER_COLUMNS, F.lit(i).cast("tinyint").alias("_copy")) for i, df in enumerate([silver, *copies.values()])]
    found = [F.count_if(F.col("_copy") == i).alias(f"_n{i}") for i in range(len(tagged))]
    groups = reduce(DataFrame.unionByName, tagged).groupBy(*SILVER_COLUMNS).agg(*found)
    totals = groups.agg(*[f(i) for i in range(1, len(tagged)) for f in (
        lambda i: F.coalesce(F.sum(f"_n{i}"), F.lit(0)).alias(f"_rows{i}"),
        lambda i: F.coalesce(F.every(F.col(f"_n{i}") == F.col("_n0")), F.lit(True)).alias(f"_same{i}"))])
    each = [F.struct(F.lit(fmt).alias("format"), F.col(f"_rows{i}").alias("rows_read"), F.col(f"_same{i}").alias("same_rows"))
            for i, fmt in enumerate(copies, 1)]
    return totals.select(F.inline(F.array(*each)))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# SQL over the source tables stating what some of the reports above return.

SILVER_TRIPS_SQL = """
SELECT trip_id, tpepPickupDateTime AS pickup_ts, tpepDropoffDateTime AS dropoff_ts,
       passengerCount AS passenger_count, tripDistance AS trip_distance, fareAmount AS fare_amount,
       totalAmount AS total_amount, TRY_CAST(trim(paymentType, ' ') AS INTEGER) AS payment_type,
       CAST(trunc(epoch(tpepDropoffDateTime) - epoch(tpepPickupDateTime)) AS BIGINT) / 60.0 AS trip_minutes
FROM taxi_trips
WHERE fareAmount > 0 AND tripDistance > 0 AND tpepDropoffDateTime > tpepPickupDateTime
"""

TAXI_LAYER_ATTRITION_SQL = """
SELECT count(*) AS bronze_rows,
       count(*) FILTER (WHERE fareAmount > 0 AND tripDistance > 0
                        AND tpepDropoffDateTime > tpepPickupDateTime) AS silver_rows,
       count(*) - count(*) FILTER (WHERE fareAmount > 0 AND tripDistance > 0
                                   AND tpepDropoffDateTime > tpepPickupDateTime) AS removed_rows
FROM taxi_trips
"""

TAXI_TRIP_CLASSES_SQL = """
SELECT CASE WHEN tripDistance < 1 THEN 'short' WHEN tripDistance < 5 THEN 'medium' ELSE 'long' END
       AS trip_class, count(*) AS trips
FROM taxi_trips GROUP BY 1
"""

TAXI_LONG_TRIP_FARES_SQL = """
SELECT trip_id, tripDistance, fareAmount, fareAmount / tripDistance AS fare_per_mile
FROM taxi_trips WHERE tripDistance > 5
"""

TAXI_FIRST_LAST_TRIP_SQL = """
SELECT CAST(tpepPickupDateTime AS DATE) AS pickup_date,
       arg_min(trip_id, (tpepPickupDateTime, trip_id)) AS first_trip_id, min(tpepPickupDateTime) AS first_pickup,
       arg_max(trip_id, (tpepPickupDateTime, trip_id)) AS last_trip_id, max(tpepPickupDateTime) AS last_pickup
FROM taxi_trips GROUP BY 1
"""

TAXI_TOP3_FARES_PER_DAY_SQL = """
SELECT pickup_date, fare_rank, trip_id, fareAmount FROM (
  SELECT CAST(tpepPickupDateTime AS DATE) AS pickup_date, trip_id, fareAmount,
         row_number() OVER (PARTITION BY CAST(tpepPickupDateTime AS DATE)
                            ORDER BY fareAmount DESC, trip_id) AS fare_rank
  FROM taxi_trips WHERE fareAmount IS NOT NULL) WHERE fare_rank <= 3
"""

TAXI_FARE_DELTA_SQL = """
SELECT trip_id, CAST(tpepPickupDateTime AS DATE) AS pickup_date, tpepPickupDateTime, fareAmount,
       lag(fareAmount) OVER w AS prev_fare, lead(fareAmount) OVER w AS next_fare,
       fareAmount - lag(fareAmount) OVER w AS fare_change
FROM taxi_trips
WINDOW w AS (PARTITION BY CAST(tpepPickupDateTime AS DATE) ORDER BY tpepPickupDateTime, trip_id)
"""

TAXI_NON_HOLIDAY_TRIPS_SQL = """
SELECT * FROM taxi_trips
WHERE CAST(tpepPickupDateTime AS DATE) NOT IN (
  DATE '2016-01-01', DATE '2016-02-24', DATE '2016-03-25', DATE '2016-03-27', DATE '2016-05-01',
  DATE '2016-05-15', DATE '2016-06-23', DATE '2016-06-24', DATE '2016-08-20', DATE '2016-12-24',
  DATE '2016-12-25', DATE '2016-12-26')
"""

TAXI_BAND_SUMMARY_SQL = """
WITH v AS (
  SELECT pickupZip,
         CASE WHEN tripDistance < 2 THEN '0-2 mi' WHEN tripDistance < 5 THEN '2-5 mi' ELSE '5+ mi' END AS distance_band,
         CAST(CAST(CAST(tripDistance AS VARCHAR) AS DECIMAL(24, 8)) * 100000000 AS HUGEINT) AS d,
         CAST(CAST(CAST(fareAmount AS VARCHAR) AS DECIMAL(24, 8)) * 100000000 AS HUGEINT) AS f
  FROM taxi_trips WHERE pickupZip IS NOT NULL AND tripDistance > 0 AND fareAmount > 0)
SELECT pickupZip, distance_band, count(*) AS trip_count,
       CAST(((2 * sum(d) + count(*) * 1000000) // (2 * count(*) * 1000000)) / 100.0 AS DECIMAL(12, 2))
         AS avg_trip_distance,
       CAST(((2 * sum(f) + count(*) * 1000000) // (2 * count(*) * 1000000)) / 100.0 AS DECIMAL(12, 2))
         AS avg_fare_amount
FROM v GROUP BY 1, 2
"""


# Exact decimals of the doubles, in units of 1e-8 (the scale of the exact reading).
_EXACT_UNITS = "CAST(CAST(CAST({c} AS VARCHAR) AS DECIMAL(24, 8)) * 100000000 AS HUGEINT)"

def _gold_sql(key_sql: str = "", key: str = "") -> str:
    """Daily gold over the silver rows, with an optional extra grouping key."""
    return f"""
WITH v AS (
  SELECT CAST(tpepPickupDateTime AS DATE) AS pickup_date{key_sql},
         {_EXACT_UNITS.format(c="totalAmount")} AS r,
         {_EXACT_UNITS.format(c="tripDistance")} AS d,
         CAST(trunc(epoch(tpepDropoffDateTime) - epoch(tpepPickupDateTime)) AS HUGEINT) AS s
  FROM taxi_trips
  WHERE fareAmount > 0 AND tripDistance > 0 AND tpepDropoffDateTime > tpepPickupDateTime)
SELECT pickup_date{key}, count(*) AS trip_count,
       CAST(sign(sum(r)) * ((2 * abs(sum(r)) + 1000000) // 2000000) / 100.0 AS DECIMAL(18, 2)) AS total_revenue,
       CAST(sign(sum(r)) * ((2 * abs(sum(r)) + count(r) * 1000000) // (2 * count(r) * 1000000)) / 100.0
            AS DECIMAL(12, 2)) AS avg_revenue_per_trip,
       CAST(((20 * sum(s) + count(*) * 60) // (120 * count(*))) / 10.0 AS DECIMAL(12, 1)) AS avg_trip_minutes,
       CAST(((2 * sum(d) + count(d) * 1000000) // (2 * count(d) * 1000000)) / 100.0 AS DECIMAL(12, 2))
         AS avg_trip_distance
FROM v GROUP BY ALL
"""


TAXI_GOLD_DAILY_SQL = _gold_sql()

# The holiday calendar as SQL rows (apostrophes doubled).
_HOLIDAY_ROWS = ", ".join("(DATE '{}', '{}')".format(d, n.replace("'", "''")) for d, n in HOLIDAYS_2016)

TAXI_HOLIDAY_TRIPS_SQL = f"""
SELECT t.trip_id, h.holiday_date AS pickup_date, h.holiday_name, t.fareAmount
FROM taxi_trips t JOIN (VALUES {_HOLIDAY_ROWS}) h(holiday_date, holiday_name)
  ON CAST(t.tpepPickupDateTime AS DATE) = h.holiday_date
"""

TAXI_HOLIDAY_FLAG_SQL = f"""
WITH v AS (
  SELECT coalesce(CAST(tpepPickupDateTime AS DATE) IN (SELECT holiday_date FROM (VALUES {_HOLIDAY_ROWS})
                                                       h(holiday_date, holiday_name)), false) AS is_holiday,
         {_EXACT_UNITS.format(c="fareAmount")} AS f
  FROM taxi_trips)
SELECT is_holiday, count(*) AS trips,
       CAST(sign(sum(f)) * ((2 * abs(sum(f)) + count(f) * 1000000) // (2 * count(f) * 1000000)) / 100.0
            AS DECIMAL(12, 2)) AS avg_fare
FROM v GROUP BY 1
"""

# Days ranked by the mean fare at the scale Spark averages decimals to (12 places).
TAXI_TOP_FARE_DAYS_SQL = f"""
WITH g AS (
  SELECT CAST(tpepPickupDateTime AS DATE) AS pickup_date, count(*) AS trip_count,
         sum({_EXACT_UNITS.format(c="fareAmount")}) AS total, count({_EXACT_UNITS.format(c="fareAmount")}) AS n
  FROM taxi_trips WHERE fareAmount IS NOT NULL GROUP BY 1),
m AS (
  SELECT pickup_date, trip_count, total, n,
         sign(total) * ((2 * abs(total) * 10000 + n) // (2 * n)) AS mean12
  FROM g)
SELECT row_number() OVER (ORDER BY mean12 DESC NULLS LAST, pickup_date ASC NULLS FIRST) AS day_rank,
       pickup_date, trip_count,
       CAST(sign(total) * ((2 * abs(total) + n * 1000000) // (2 * n * 1000000)) / 100.0 AS DECIMAL(12, 2)) AS avg_fare
FROM m ORDER BY mean12 DESC NULLS LAST, pickup_date ASC NULLS FIRST LIMIT 5
"""

TAXI_IMPUTE_PASSENGERS_SQL = """
SELECT trip_id, coalesce(TRY_CAST(CAST(passengerCount AS VARCHAR) AS DOUBLE),
                         avg(TRY_CAST(CAST(passengerCount AS VARCHAR) AS DOUBLE)) OVER ()) AS passenger_count
FROM taxi_trips
"""

TAXI_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(CAST({c} AS DOUBLE)) AS n, avg(CAST({c} AS DOUBLE)) AS mean, "
    f"stddev_samp(CAST({c} AS DOUBLE)) AS stddev, min(CAST({c} AS DOUBLE)) AS min_value, "
    f"max(CAST({c} AS DOUBLE)) AS max_value FROM taxi_trips"
    for c in ["passengerCount", "tripDistance", "fareAmount", "totalAmount"])


TAXI_BUSIEST_ZIP_BANDS_SQL = f"""
WITH b AS ({TAXI_BAND_SUMMARY_SQL})
SELECT row_number() OVER (ORDER BY trip_count DESC, pickupZip, distance_band) AS group_rank,
       pickupZip, distance_band, trip_count, avg_trip_distance, avg_fare_amount
FROM b ORDER BY trip_count DESC, pickupZip, distance_band LIMIT 30
"""

TAXI_METRIC_UNITS_SQL = """
SELECT CAST(tpepPickupDateTime AS DATE) AS pickup_date, count(*) AS trips,
       sum(tripDistance * 1.60934) AS total_km, sum(fareAmount * 0.92) AS total_fare_eur
FROM taxi_trips
WHERE fareAmount > 0 AND tripDistance > 0 AND tpepDropoffDateTime > tpepPickupDateTime
GROUP BY 1
"""

# Trips longer than this many miles are flagged as airport trips in the gold split.
AIRPORT_MILES = 10

TAXI_AIRPORT_DAILY_SQL = _gold_sql(f", tripDistance > {AIRPORT_MILES} AS is_airport", ", is_airport")


def taxi_airport_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily gold split by an airport flag (trip distance over ten miles)."""
    silver = to_silver(trips(spark, root)).withColumn("is_airport", F.col("trip_distance") > AIRPORT_MILES)
    return daily_gold(silver, ("is_airport",))
