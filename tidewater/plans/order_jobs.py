"""Reports and runs of the daily order pipeline, each a function of (spark, root).

``root`` is the folder of the source tables: ``order_responses`` (the
recorded API responses), ``shop_stores``, ``shop_products`` and ``run_log``.
Jobs that store tables write below a fresh folder of the session's
checkpoint directory.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidewater.functions.dates import local_hour, part_of_day, utc_date
from tidewater.operators.dimensional import time_dimension
from tidewater.operators.quality import repeated_keys, rule_summary, schema_matches, split_quarantine
from tidewater.operators.rows import first_per_key, latest_per_key, top_n_per_group
from tidewater.plans.orders import (BUSINESS_ZONE, DAILY_SALES_COLUMNS, STAGED_ORDER_SCHEMA,
                                    UNKNOWN_REGION, ExtractFailed, OrderWarehouse, build_daily_sales,
                                    dimension_members, enrich_orders, fetch_outcomes,
                                    load_dimensions_if_empty, order_deliveries, pending_days,
                                    public_staged, quality_rules, quarantine_rules, stage_orders)
from tidewater.session import work_dir
from tidewater.sources.tables import read_source

# Default parameters of the parameterised runs (a calendar year of 2024 data).
DEFAULT_START = dt.date(2024, 1, 1)
DEFAULT_END = dt.date(2024, 12, 31)
DEFAULT_BUSINESS_DATE = dt.date(2024, 12, 31)
DEFAULT_REBUILD_DATES = (dt.date(2024, 2, 1), dt.date(2024, 2, 2))
DEFAULT_GATE_DATE = dt.date(2024, 6, 3)
DEFAULT_BACKFILL = (dt.date(2024, 3, 1), dt.date(2024, 3, 7))


def _responses(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, "order_responses")


def _staged(spark: SparkSession, root: str) -> DataFrame:
    return public_staged(stage_orders(order_deliveries(_responses(spark, root))))


def _enriched(spark: SparkSession, root: str, staged: DataFrame | None = None) -> DataFrame:
    staged = _staged(spark, root) if staged is None else staged
    return enrich_orders(staged, read_source(spark, root, "shop_stores"),
                         read_source(spark, root, "shop_products"))


def _warehouse(spark: SparkSession, root: str, label: str, feed: str = "orders") -> OrderWarehouse:
    return OrderWarehouse(spark, work_dir(spark, label), _responses(spark, root),
                          read_source(spark, root, "shop_stores"),
                          read_source(spark, root, "shop_products"), feed=feed, new=True)


def order_fetch_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Each response classified as ok, retry or permanent, with the final attempt per page."""
    return fetch_outcomes(_responses(spark, root))


def staged_orders(spark: SparkSession, root: str) -> DataFrame:
    """One row per order_id from usable responses, the latest delivery winning."""
    return _staged(spark, root)


def orders_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Staged orders with store and product attributes and the line amount."""
    return _enriched(spark, root).drop("_store_key", "_product_key")


def daily_product_sales(spark: SparkSession, root: str) -> DataFrame:
    """Daily orders, units and gross sales per store and product over all staged orders."""
    return build_daily_sales(_enriched(spark, root))


def daily_sales_rebuild(spark: SparkSession, root: str,
                        dates: tuple[dt.date, ...] = DEFAULT_REBUILD_DATES) -> DataFrame:
    """Stage the orders, then replace the stored daily sales of ``dates`` only."""
    wh = _warehouse(spark, root, "daily-sales-rebuild")
    wh.stage(wh.responses)
    wh.rebuild(list(dates))
    return wh.daily_sales(list(dates))


def orders_backfill(spark: SparkSession, root: str,
                    start: dt.date = DEFAULT_BACKFILL[0], end: dt.date = DEFAULT_BACKFILL[1]) -> DataFrame:
    """Reprocess [start, end] from responses to daily sales; reruns change nothing."""
    wh = _warehouse(spark, root, "orders-backfill")
    days = wh.backfill(start, end)
    return wh.daily_sales(days)


def pending_dates(spark: SparkSession, root: str, start: dt.date = DEFAULT_START,
                  end: dt.date = DEFAULT_END,
                  business_date: dt.date = DEFAULT_BUSINESS_DATE) -> DataFrame:
    """Days each feed must still build, oldest first, else the open business day."""
    return pending_days(read_source(spark, root, "run_log"), start, end, business_date)


def scheduled_order_run(spark: SparkSession, root: str, feed: str | None = None,
                        start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END,
                        business_date: dt.date = DEFAULT_BUSINESS_DATE) -> DataFrame:
    """One scheduled run for ``feed`` (default: the first feed in the log).

    The staging layer is first brought up to date from the recorded responses,
    then the feed's next pending day is loaded and its daily sales rebuilt.
    """
    run_log = read_source(spark, root, "run_log")
    if feed is None:
        feed = run_log.agg(F.min("feed")).first()[0]
    wh = _warehouse(spark, root, "scheduled-order-run", feed=feed)
    wh.stage(wh.responses)
    try:
        day = wh.run_scheduled(run_log, start, end, business_date)
    except ExtractFailed:  # logged; the day has no sales yet and stays pending
        day = None
    if day is None:
        return spark.createDataFrame([], build_daily_sales(_enriched(spark, root)).schema)
    return wh.daily_sales([day])


def dimension_load_if_empty(spark: SparkSession, root: str, force: bool = False) -> DataFrame:
    """Store and product members loaded into an empty dimension target."""
    stores = read_source(spark, root, "shop_stores")
    products = read_source(spark, root, "shop_products")
    empty = spark.createDataFrame([], dimension_members(stores, products).schema)
    loaded, _status = load_dimensions_if_empty(empty, stores, products, force)
    return loaded


def order_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Row count and violations per quality rule of the staged orders, in one scan."""
    return rule_summary(_enriched(spark, root), quality_rules())


def order_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write valid and quarantined staged orders; return the quarantined rows with reasons."""
    enriched = _enriched(spark, root)
    valid, faulty = split_quarantine(enriched, quarantine_rules())
    out = work_dir(spark, "order-quarantine")
    cols = ["order_id", "order_date", "store_id", "product_id", "quantity", "unit_price_eur"]
    valid.select(*cols).write.mode("overwrite").parquet(f"{out}/clean")
    faulty.select(*cols, "reasons").write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def order_contract_check(spark: SparkSession, root: str) -> DataFrame:
    """Staged orders against their contract: schema, unique key, required values, rules."""
    staged = _staged(spark, root)
    enriched = _enriched(spark, root, staged)
    schema_bad = 0 if schema_matches(staged, STAGED_ORDER_SCHEMA) else 1
    schema_row = spark.range(1).select(F.lit("schema").alias("check_name"),
                                       F.lit(schema_bad).cast("bigint").alias("violations"))
    dup = repeated_keys(staged, ["order_id"]).agg(F.count(F.lit(1)).alias("violations")) \
        .select(F.lit("order_id_unique").alias("check_name"), "violations")
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in staged.columns])
    nulls = staged.agg(F.count_if(any_null).alias("violations")) \
        .select(F.lit("required_not_null").alias("check_name"), "violations")
    rules = enriched.agg(F.count_if(F.col("quantity") <= 0).alias("quantity_positive"),
                         F.count_if(F.col("store_name").isNull()).alias("known_store")) \
        .unpivot([], ["quantity_positive", "known_store"], "check_name", "violations")
    out = reduce(DataFrame.unionByName, [schema_row, dup, nulls, rules])
    return out.select("check_name", F.col("violations").cast("bigint"),
                      (F.col("violations") == 0).alias("passed"))


def order_gate(spark: SparkSession, root: str, day: dt.date = DEFAULT_GATE_DATE) -> DataFrame:
    """Staged ids of ``day`` missing from a dimension; the day's sales are built only if there are none."""
    wh = _warehouse(spark, root, "order-gate")
    wh.stage(wh.responses)
    return wh.rebuild_if_known(day)


def store_first_order(spark: SparkSession, root: str) -> DataFrame:
    """Each store's first staged order by source time, and its order count."""
    enriched = _enriched(spark, root)
    per_store = (enriched.where(F.col("_store_key").isNotNull())
                 .groupBy("_store_key")
                 .agg(F.min(F.when(F.col("source_updated_at").isNotNull(),
                                   F.struct("source_updated_at", "order_id"))).alias("_first"),
                      F.count(F.lit(1)).alias("orders")))
    stores = read_source(spark, root, "shop_stores").withColumn(
        "_store_key", F.lower(F.trim("store_id")))
    j = stores.join(per_store, "_store_key", "left")
    return j.select("store_id", "store_name", F.col("_first.order_id").alias("first_order_id"),
                    F.col("_first.source_updated_at").alias("first_order_at"),
                    F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"))


def store_role_grid(spark: SparkSession, root: str) -> DataFrame:
    """Every store with every staff role: the skeleton of a staffing table."""
    roles = F.array(*[F.lit(r) for r in ("manager", "cashier", "courier")])
    stores = read_source(spark, root, "shop_stores")
    return stores.select("store_id", "store_name", F.explode(roles).alias("role"))


def sales_by_part_of_day(spark: SparkSession, root: str) -> DataFrame:
    """Orders and gross sales per region and part of day in the shop's local time."""
    enriched = _enriched(spark, root)
    hour = local_hour("source_updated_at", BUSINESS_ZONE)
    return (enriched
            .select(F.coalesce("region", F.lit(UNKNOWN_REGION)).alias("region"),
                    part_of_day(hour).alias("part_of_day"), "total_amount_eur")
            .groupBy("region", "part_of_day")
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.sum("total_amount_eur").cast("decimal(20,2)").alias("gross_sales_eur")))


def run_audit_summary(spark: SparkSession, root: str) -> DataFrame:
    """Actions per feed, step, status and UTC day of the run log."""
    log = read_source(spark, root, "run_log")
    return (log.groupBy("feed", "step_name", "status", utc_date("started_at").alias("action_date"))
            .agg(F.count(F.lit(1)).alias("actions"),
                 F.sum("rows_loaded").cast("bigint").alias("rows_loaded"),
                 F.min("started_at").alias("first_at"), F.max("started_at").alias("last_at")))


def run_step_report(spark: SparkSession, root: str) -> DataFrame:
    """Attempts, final status, rows and time spent per feed, day and step."""
    log = read_source(spark, root, "run_log")
    seconds = (F.unix_micros("finished_at") - F.unix_micros("started_at")) / F.lit(1_000_000.0)
    g = log.groupBy("feed", "logical_date", "step_name").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_distinct("run_id").alias("runs"),
        F.max_by(F.struct("status", "rows_loaded"), F.struct("started_at", "id")).alias("_final"),
        F.sum(F.when(F.col("finished_at").isNotNull(), seconds)).alias("_secs"),
        F.min("started_at").alias("first_started_at"),
        F.max("finished_at").alias("last_finished_at"))
    return g.select("feed", "logical_date", "step_name", "attempts", "runs",
                    F.col("_final.status").alias("final_status"),
                    F.col("_final.rows_loaded").alias("final_rows"),
                    F.coalesce("_secs", F.lit(0.0)).cast("double").alias("total_seconds"),
                    "first_started_at", "last_finished_at")


# ---------------------------------------------------------------- reference SQL (DuckDB)

RUN_AUDIT_SUMMARY_SQL = """
SELECT feed, step_name, status, CAST(timezone('UTC', started_at) AS DATE) AS action_date,
       count(*) AS actions, sum(rows_loaded) AS rows_loaded, min(started_at) AS first_at, max(started_at) AS last_at
FROM run_log GROUP BY 1, 2, 3, 4
"""

STORE_ROLE_GRID_SQL = """
SELECT store_id, store_name, role
FROM shop_stores, (VALUES ('manager'), ('cashier'), ('courier')) AS r(role)
"""


def time_of_day_dim(spark: SparkSession, root: str) -> DataFrame:
    """The 24-hour time dimension (key hour + 1, part of day, business hours 8-17),
    with the staged orders of each hour in the shop's local time; hours without any have 0."""
    orders = _staged(spark, root).groupBy(local_hour("source_updated_at", BUSINESS_ZONE).alias("hour")).count()
    return time_dimension(spark).join(orders, "hour", "left").select(
        "time_key", "hour", "part_of_day", "is_business_hours", F.coalesce("count", F.lit(0)).alias("order_count"))


def sales_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Orders and gross sales per local hour of the staged orders, with the hour's part of
    day, business-hours flag and share of all gross sales in percent (one decimal)."""
    enriched = _enriched(spark, root)
    per_hour = (enriched.select(local_hour("source_updated_at", BUSINESS_ZONE).alias("hour"), "total_amount_eur")
                .groupBy("hour").agg(F.count(F.lit(1)).alias("order_count"),
                                     F.sum("total_amount_eur").cast("decimal(20,2)").alias("gross_sales_eur")))
    j = per_hour.join(F.broadcast(time_dimension(spark)), "hour", "left")
    total = F.sum("gross_sales_eur").over(Window.partitionBy())
    return j.select("hour", "part_of_day", "is_business_hours", "order_count", "gross_sales_eur",
                    F.round(F.col("gross_sales_eur") * 100 / total, 1).cast("decimal(5,1)").alias("share_pct"))


def run_latest_steps(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` most recent step rows of each feed in the run log, newest first."""
    log = read_source(spark, root, "run_log")
    top = top_n_per_group(log, ["feed"], [F.desc("started_at"), F.desc("id")], n, "recency_rank")
    return top.select("feed", F.col("recency_rank").cast("int"), "id", "run_id", "step_name", "logical_date",
                      "attempt_no", "status", "rows_loaded", "started_at", "finished_at")

STAGED_ORDERS_SQL = """
WITH usable AS (
  SELECT response_id, logical_date, requested_at,
         from_json(json_extract(body, '$.orders'),
                   '[{"order_id": "VARCHAR", "store_id": "VARCHAR", "product_id": "VARCHAR",
                      "quantity": "INTEGER", "unit_price_eur": "DECIMAL(10,2)", "source_updated_at": "VARCHAR"}]')
           AS items
  FROM order_responses
  WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.orders') = 'ARRAY'),
deliveries AS (
  SELECT response_id, logical_date, requested_at, unnest(items) AS o, generate_subscripts(items, 1) AS pos
  FROM usable)
SELECT o.order_id AS order_id, logical_date AS order_date, o.store_id AS store_id, o.product_id AS product_id,
       o.quantity AS quantity, o.unit_price_eur AS unit_price_eur,
       TRY_CAST(o.source_updated_at AS TIMESTAMPTZ) AS source_updated_at, requested_at AS loaded_at
FROM deliveries
WHERE o.order_id IS NOT NULL AND o.quantity IS NOT NULL AND o.unit_price_eur IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY requested_at DESC, response_id DESC, pos DESC) = 1
"""

RUN_STEP_REPORT_SQL = """
WITH last AS (
  SELECT feed, logical_date, step_name, status, rows_loaded FROM run_log
  QUALIFY row_number() OVER (PARTITION BY feed, logical_date, step_name ORDER BY started_at DESC, id DESC) = 1),
steps AS (
  SELECT feed, logical_date, step_name, count(*) AS attempts, count(DISTINCT run_id) AS runs,
         coalesce(sum(epoch_us(finished_at) - epoch_us(started_at)), 0) / 1e6 AS total_seconds,
         min(started_at) AS first_started_at, max(finished_at) AS last_finished_at
  FROM run_log GROUP BY ALL)
SELECT s.feed, s.logical_date, s.step_name, attempts, runs, status AS final_status, rows_loaded AS final_rows,
       total_seconds, first_started_at, last_finished_at
FROM steps s JOIN last l ON s.feed IS NOT DISTINCT FROM l.feed AND s.step_name IS NOT DISTINCT FROM l.step_name
  AND s.logical_date IS NOT DISTINCT FROM l.logical_date
"""

ENRICHED_ORDERS_CTE = f"""
WITH staged AS ({STAGED_ORDERS_SQL}),
stores AS (SELECT lower(trim(store_id, ' ')) AS store_key, store_name, city AS store_city, region FROM shop_stores
           QUALIFY row_number() OVER (PARTITION BY lower(trim(store_id, ' ')) ORDER BY store_id) = 1),
products AS (SELECT lower(trim(product_id, ' ')) AS product_key, product_name, category FROM shop_products
             QUALIFY row_number() OVER (PARTITION BY lower(trim(product_id, ' ')) ORDER BY product_id) = 1),
enriched AS (
  SELECT order_id, order_date, store_id, store_name, store_city, region, product_id, product_name, category, quantity,
         unit_price_eur, round(quantity * unit_price_eur, 2) AS total_amount_eur, source_updated_at
  FROM staged LEFT JOIN stores ON lower(trim(store_id, ' ')) = store_key
              LEFT JOIN products ON lower(trim(product_id, ' ')) = product_key)
"""

ORDERS_ENRICHED_SQL = ENRICHED_ORDERS_CTE + "SELECT * FROM enriched"

STORE_FIRST_ORDER_SQL = ENRICHED_ORDERS_CTE + """,
firsts AS (
  SELECT lower(trim(store_id, ' ')) AS k, count(*) AS orders,
         min(struct_pack(at := source_updated_at, id := order_id)) FILTER (source_updated_at IS NOT NULL) AS first
  FROM enriched GROUP BY k)
SELECT store_id, store_name, first.id AS first_order_id, first.at AS first_order_at, coalesce(orders, 0) AS orders
FROM shop_stores LEFT JOIN firsts ON lower(trim(store_id, ' ')) = k
"""

SALES_BY_PART_OF_DAY_SQL = ENRICHED_ORDERS_CTE + f"""
SELECT coalesce(region, '{UNKNOWN_REGION}') AS region,
       CASE WHEN h BETWEEN 6 AND 11 THEN 'morning' WHEN h BETWEEN 12 AND 13 THEN 'midday'
            WHEN h BETWEEN 14 AND 17 THEN 'afternoon' WHEN h BETWEEN 18 AND 22 THEN 'evening' ELSE 'night' END AS part_of_day,
       count(*) AS order_count, CAST(sum(total_amount_eur) AS DECIMAL(20,2)) AS gross_sales_eur
FROM (SELECT *, extract(hour FROM timezone('{BUSINESS_ZONE}', source_updated_at)) AS h FROM enriched) GROUP BY 1, 2
"""

ORDER_QUALITY_SUMMARY_SQL = ENRICHED_ORDERS_CTE + """
SELECT rule, count(*) AS row_count, count(*) FILTER (broken) AS violations,
       CASE WHEN count(*) FILTER (broken) = 0 THEN 'OK' ELSE 'WARNING' END AS status
FROM (SELECT unnest(['quantity_positive', 'price_positive', 'known_store', 'known_product']) AS rule,
             unnest([quantity <= 0, unit_price_eur <= 0, store_name IS NULL, product_name IS NULL]) AS broken FROM enriched)
GROUP BY rule
"""

ORDER_QUARANTINE_SQL = ENRICHED_ORDERS_CTE + """
SELECT * FROM (
  SELECT order_id, order_date, store_id, product_id, quantity, unit_price_eur,
         list_filter([CASE WHEN quantity <= 0 THEN 'non_positive_quantity' END,
                      CASE WHEN unit_price_eur <= 0 THEN 'non_positive_price' END,
                      CASE WHEN store_name IS NULL THEN 'unknown_store' END,
                      CASE WHEN product_name IS NULL THEN 'unknown_product' END], lambda r: r IS NOT NULL) AS reasons
  FROM enriched)
WHERE len(reasons) > 0
"""
