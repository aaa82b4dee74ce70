"""Daily order pipeline: API responses -> staged orders -> enriched orders -> daily sales.

The order API returns one page of a business day per response. Responses are
kept as delivered (the bronze layer); staging parses them with a declared
schema, keeps deliveries of usable responses and reduces them to one row per
order_id, the delivery of the latest response winning. Staging is an upsert
by an explicit order (requested_at, response_id, position in the body), so
replays, reruns and out-of-order loads converge to the same table.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import (ArrayType, BooleanType, DateType, DecimalType, IntegerType, StringType, StructField,
                               StructType, TimestampType)

from tidewater.functions.dates import local_hour, parse_instant, part_of_day
from tidewater.functions.numbers import line_amount
from tidewater.functions.text import normalize_key
from tidewater.operators.changes import VersionedTable, replace_partitions, upsert
from tidewater.operators.quality import (GateClosed, rule_summary, schema_matches,
                                         split_quarantine, with_reasons)
from tidewater.operators.rows import first_per_key, latest_per_key
from tidewater.sources.api import fetch_outcome
from tidewater.sources.tables import read_source

# Labels for members missing from the store and product dimensions.
UNKNOWN_STORE = "Tundmatu pood"
UNKNOWN_REGION = "Tundmatu piirkond"
UNKNOWN_PRODUCT = "Tundmatu toode"
UNKNOWN_CATEGORY = "Määramata"

# Business time zone of the shop: a day closes at local midnight.
BUSINESS_ZONE = "Europe/Tallinn"

ORDER_BODY_SCHEMA = StructType([
    StructField("dataset", StringType()), StructField("date", StringType()),
    StructField("is_final", BooleanType()),
    StructField("order_count", IntegerType()),
    StructField("orders", ArrayType(StructType([
        StructField("order_id", StringType()), StructField("store_id", StringType()),
        StructField("product_id", StringType()), StructField("quantity", IntegerType()),
        StructField("unit_price_eur", DecimalType(10, 2)),
        StructField("source_updated_at", StringType())]))),
])

STAGED_ORDER_SCHEMA = StructType([
    StructField("order_id", StringType()), StructField("order_date", DateType()),
    StructField("store_id", StringType()), StructField("product_id", StringType()),
    StructField("quantity", IntegerType()), StructField("unit_price_eur", DecimalType(10, 2)),
    StructField("source_updated_at", TimestampType()), StructField("loaded_at", TimestampType()),
])
STAGED_COLUMNS = [f.name for f in STAGED_ORDER_SCHEMA.fields]

# Order of deliveries of one order_id: the latest response wins, then the
# higher response id, then the later element of the body.
DELIVERY_ORDER = ["loaded_at", "_response_id", "_position"]

DAILY_SALES_COLUMNS = ["sales_date", "store_id", "store_name", "region", "product_id",
                       "product_name", "category", "order_count", "total_quantity",
                       "gross_sales_eur", "rebuilt_at"]


# ---------------------------------------------------------------- responses

def parse_responses(responses: DataFrame) -> DataFrame:
    """Add the parsed body and whether the response is usable (200 with an orders list)."""
    body = F.from_json(F.col("body"), ORDER_BODY_SCHEMA)
    return (responses.withColumn("_body", body)
            .withColumn("_usable", (F.col("http_status") == 200) & F.col("_body.orders").isNotNull()))


def fetch_outcomes(responses: DataFrame) -> DataFrame:
    """Classify each response by the extractor's retry rule and mark each page's final attempt."""
    p = parse_responses(responses)
    ok = F.col("_usable")
    w = Window.partitionBy("logical_date", "page_no").orderBy(F.desc("requested_at"), F.desc("response_id"))
    return p.select(
        "response_id", "logical_date", "page_no", "attempt_no", "http_status",
        fetch_outcome(F.col("http_status"), ok).alias("outcome"),
        F.when(ok, F.size("_body.orders")).cast("int").alias("order_rows"),
        F.when(ok, F.col("_body.is_final")).alias("is_final"),
        (F.row_number().over(w) == 1).alias("final_attempt"))


def order_deliveries(responses: DataFrame) -> DataFrame:
    """Every order element of every usable response, with its ordering columns.

    The body is parsed once, inside the generator: a 200 response whose body
    has no orders list explodes to nothing, which is exactly "not usable".
    """
    orders_list = F.when(F.col("http_status") == 200, F.from_json(F.col("body"), ORDER_BODY_SCHEMA)["orders"])
    e = (responses.where(F.col("http_status") == 200)
         .select("response_id", "logical_date", "requested_at",
                 F.posexplode(orders_list).alias("_position", "o")))
    e = e.where(F.col("o.order_id").isNotNull() & F.col("o.quantity").isNotNull()
                & F.col("o.unit_price_eur").isNotNull())
    return e.select(
        F.col("o.order_id").alias("order_id"), F.col("logical_date").alias("order_date"),
        F.col("o.store_id").alias("store_id"), F.col("o.product_id").alias("product_id"),
        F.col("o.quantity").alias("quantity"), F.col("o.unit_price_eur").alias("unit_price_eur"),
        parse_instant(F.col("o.source_updated_at")).alias("source_updated_at"),
        F.col("requested_at").alias("loaded_at"),
        F.col("response_id").alias("_response_id"), F.col("_position"))


def stage_orders(deliveries: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Upsert deliveries into the staged table by order_id (keeps the ordering columns)."""
    if target is None:
        return latest_per_key(deliveries, ["order_id"], DELIVERY_ORDER)
    return upsert(target, deliveries, ["order_id"], DELIVERY_ORDER)


def public_staged(staged: DataFrame) -> DataFrame:
    """The staged order table without its internal ordering columns."""
    return staged.select(*STAGED_COLUMNS)


def _dimension_on_key(df: DataFrame, id_col: str, cols: dict[str, str]) -> DataFrame:
    """Dimension rows keyed by the trimmed, lower-cased id (one row per normalised id)."""
    keyed = df.select(normalize_key(id_col).alias("_nk"), F.col(id_col).alias("_raw"),
                      *[F.col(src).alias(dst) for src, dst in cols.items()])
    return first_per_key(keyed, ["_nk"], ["_raw"]).drop("_raw")


def enrich_orders(staged: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Staged orders with store and product attributes matched on normalised ids.

    Both dimensions are small masters; Spark broadcasts them when their size
    is under the broadcast threshold and falls back to a sort-merge join
    otherwise, so the hot store never concentrates in one task.
    """
    s = _dimension_on_key(stores, "store_id", {"store_name": "store_name", "city": "store_city",
                                               "region": "region"}).withColumnRenamed("_nk", "_sk")
    p = _dimension_on_key(products, "product_id", {"product_name": "product_name",
                                                   "category": "category"}).withColumnRenamed("_nk", "_pk")
    o = staged.withColumn("_sk", normalize_key("store_id")).withColumn("_pk", normalize_key("product_id"))
    j = o.join(s, "_sk", "left").join(p, "_pk", "left")
    return j.select(
        "order_id", "order_date", "store_id", "store_name", "store_city", "region",
        "product_id", "product_name", "category", "quantity", "unit_price_eur",
        line_amount("quantity", "unit_price_eur").alias("total_amount_eur"),
        "source_updated_at", F.col("_sk").alias("_store_key"), F.col("_pk").alias("_product_key"))


def build_daily_sales(enriched: DataFrame, rebuilt_at: Column | None = None) -> DataFrame:
    """Order count, units and gross sales per date, raw store id and raw product id."""
    g = enriched.groupBy(F.col("order_date").alias("sales_date"), "store_id", "product_id").agg(
        F.max("store_name").alias("store_name"), F.max("region").alias("region"),
        F.max("product_name").alias("product_name"), F.max("category").alias("category"),
        F.count(F.lit(1)).cast("int").alias("order_count"),
        F.sum("quantity").cast("int").alias("total_quantity"),
        F.round(F.sum("total_amount_eur"), 2).cast("decimal(12,2)").alias("gross_sales_eur"))
    return g.select(
        "sales_date", "store_id",
        F.coalesce("store_name", F.lit(UNKNOWN_STORE)).alias("store_name"),
        F.coalesce("region", F.lit(UNKNOWN_REGION)).alias("region"),
        "product_id",
        F.coalesce("product_name", F.lit(UNKNOWN_PRODUCT)).alias("product_name"),
        F.coalesce("category", F.lit(UNKNOWN_CATEGORY)).alias("category"),
        "order_count", "total_quantity", "gross_sales_eur",
        (rebuilt_at if rebuilt_at is not None else F.current_timestamp()).alias("rebuilt_at"))


# ---------------------------------------------------------------- checks

def quality_rules() -> dict[str, Column]:
    """Violation test per quality rule of enriched staged orders."""
    return {
        "quantity_positive": ~(F.col("quantity") > 0),
        "price_positive": ~(F.col("unit_price_eur") > 0),
        "known_store": F.col("store_name").isNull(),
        "known_product": F.col("product_name").isNull(),
    }


def quarantine_rules() -> list[tuple[str, Column]]:
    """Reasons a staged order is quarantined, in reporting order."""
    return [("non_positive_quantity", F.col("quantity") <= 0),
            ("non_positive_price", F.col("unit_price_eur") <= 0),
            ("unknown_store", F.col("store_name").isNull()),
            ("unknown_product", F.col("product_name").isNull())]


def gate_rows(enriched: DataFrame) -> DataFrame:
    """Staged ids missing from the store or product dimension, with their order counts."""
    stores = (enriched.where(F.col("store_name").isNull())
              .groupBy(F.col("store_id").alias("raw_id")).agg(F.count(F.lit(1)).alias("order_count"))
              .select(F.lit("store").alias("key_type"), "raw_id", "order_count"))
    products = (enriched.where(F.col("product_name").isNull())
                .groupBy(F.col("product_id").alias("raw_id")).agg(F.count(F.lit(1)).alias("order_count"))
                .select(F.lit("product").alias("key_type"), "raw_id", "order_count"))
    return stores.unionByName(products)


def pending_days(run_log: DataFrame, start: dt.date, end: dt.date,
                 business_date: dt.date) -> DataFrame:
    """Per feed: closed days in [start, end] without a successful analytics build, oldest
    first; a feed with none gets the open business day when it lies in the range."""
    feeds = run_log.select("feed").distinct()
    last_closed = min(end, business_date - dt.timedelta(days=1))
    built = (run_log.where((F.col("step_name") == "build_analytics") & (F.col("status") == "success"))
             .select("feed", "logical_date").distinct())
    out_cols = ["feed", "logical_date", "kind", "pending_rank"]
    if start <= last_closed:
        days = feeds.select("feed", F.explode(F.sequence(F.lit(start), F.lit(last_closed))).alias("logical_date"))
        pending = days.join(built, ["feed", "logical_date"], "left_anti")
        w = Window.partitionBy("feed").orderBy("logical_date")
        closed = pending.select("feed", "logical_date", F.lit("closed").alias("kind"),
                                F.row_number().over(w).cast("int").alias("pending_rank"))
    else:
        closed = run_log.sparkSession.createDataFrame(
            [], "feed string, logical_date date, kind string, pending_rank int")
    if start <= business_date <= end:
        idle = feeds.join(closed.select("feed").distinct(), "feed", "left_anti")
        active = idle.select("feed", F.lit(business_date).alias("logical_date"),
                             F.lit("active").alias("kind"), F.lit(1).alias("pending_rank"))
        return closed.select(*out_cols).unionByName(active.select(*out_cols))
    return closed.select(*out_cols)


# ---------------------------------------------------------------- stateful warehouse

RUN_LOG_SCHEMA = ("id bigint, run_id string, feed string, step_name string, logical_date date, "
                  "attempt_no int, status string, rows_loaded int, message string, "
                  "started_at timestamp, finished_at timestamp")


class ExtractFailed(RuntimeError):
    """No response of a day is usable; nothing was staged or built for it."""


class OrderWarehouse:
    """Tables of the order pipeline under one folder, changed only by idempotent steps.

    * ``dimensions``: store and product members (versioned, loaded when empty or forced);
    * ``staged_orders``: versioned snapshots, each an upsert of the previous one;
    * ``daily_sales``: partitioned by ``sales_date``, rebuilt per date;
    * ``run_log``: one appended row per step attempt.
    """

    def __init__(self, spark: SparkSession, path: str, responses: DataFrame,
                 stores: DataFrame, products: DataFrame, feed: str = "orders",
                 new: bool = False):
        self.spark = spark
        self.path = path.rstrip("/")
        self.responses = responses
        self.stores = stores
        self.products = products
        self.feed = feed
        self.run_id = str(uuid.uuid4())
        self.dimensions = VersionedTable(spark, f"{self.path}/dimensions", new=new)
        self.staged = VersionedTable(spark, f"{self.path}/staged_orders", new=new)
        self.daily_path = f"{self.path}/daily_sales"
        self.log_path = f"{self.path}/run_log"
        self.last_counts: dict[str, int] = {}

    # -- log
    def log(self, step: str, day: dt.date, status: str, rows: int, message: str,
            started: dt.datetime, attempt: int = 1) -> None:
        self.log_many([(step, day, status, rows, message, started)], attempt)

    def log_many(self, entries: list[tuple], attempt: int = 1) -> None:
        """Append (step, day, status, rows, message, started) log rows in one write."""
        finished = dt.datetime.now(dt.timezone.utc)
        base = time.time_ns() // 1000
        rows = [(base + i, self.run_id, self.feed, step, day, attempt, status, int(n), message, started, finished)
                for i, (step, day, status, n, message, started) in enumerate(entries)]
        self.spark.createDataFrame(rows, RUN_LOG_SCHEMA).write.mode("append").parquet(self.log_path)

    def read_log(self) -> DataFrame:
        try:
            return self.spark.read.parquet(self.log_path)
        except AnalysisException:
            return self.spark.createDataFrame([], RUN_LOG_SCHEMA)

    # -- steps
    def load_dimensions(self, day: dt.date, force: bool = False) -> str:
        started = dt.datetime.now(dt.timezone.utc)
        current = self.dimensions.latest_version()
        if current is not None and not force and not self.dimensions.read(current).isEmpty():
            self.log("load_dimensions", day, "skipped", 0, "dimensions already loaded", started)
            return "skipped"
        members = dimension_members(self.stores, self.products)
        target = (self.dimensions.read(current) if current is not None
                  else self.spark.createDataFrame([], members.schema))
        merged = upsert(target.withColumn("_o", F.lit(0)), members.withColumn("_o", F.lit(1)),
                        ["dimension", "natural_id"], ["_o"]).drop("_o")
        self.dimensions.commit(merged, "LOAD")
        self.log("load_dimensions", day, "success", merged.count(), "dimensions loaded", started)
        return "success"

    def extract(self, day: dt.date) -> DataFrame:
        """The day's recorded responses.

        The step is logged as an error when a page has no usable final attempt.
        When no page has one, the run stops there and the day stays pending.
        """
        started = dt.datetime.now(dt.timezone.utc)
        day_responses = self.responses.where(F.col("logical_date") == F.lit(day))
        outcomes = fetch_outcomes(day_responses).where(F.col("final_attempt"))
        summary = outcomes.agg(F.count(F.lit(1)).alias("pages"),
                               F.count_if(F.col("outcome") != "ok").alias("failed"),
                               F.coalesce(F.sum("order_rows"), F.lit(0)).alias("rows"),
                               F.coalesce(F.max("attempt_no"), F.lit(1)).alias("attempt")).first()
        status = "success" if summary["pages"] and summary["failed"] == 0 else "error"
        self.log("extract_orders", day, status, summary["rows"],
                 f"{summary['pages']} pages, {summary['failed']} without a usable answer",
                 started, attempt=int(summary["attempt"]))
        if summary["failed"] == summary["pages"]:
            raise ExtractFailed(f"no usable response for {day}")
        return day_responses

    def stage(self, responses: DataFrame, day: dt.date | None = None) -> dict[str, int]:
        """Upsert the responses' deliveries; returns rows read and rows written."""
        started = dt.datetime.now(dt.timezone.utc)
        deliveries = order_deliveries(responses)
        current = self.staged.latest_version()
        target = self.staged.read(current) if current is not None else None
        read = deliveries.count()
        written = deliveries.select("order_id").distinct().count()
        version = self.staged.commit(stage_orders(deliveries, target), "UPSERT")
        self.last_counts = {"rows_read": read, "rows_written": written, "version": version}
        if day is not None:
            self.log("load_orders", day, "success", written, f"{read} deliveries read", started)
        return self.last_counts

    def staged_orders(self) -> DataFrame:
        current = self.staged.latest_version()
        if current is None:
            return self.spark.createDataFrame([], STAGED_ORDER_SCHEMA)
        return public_staged(self.staged.read(current))

    def rebuild(self, days: list[dt.date], check_gate: bool = False) -> None:
        """Replace the daily sales of ``days`` (and only those) from the staged orders.

        All days are rebuilt together: one aggregation over the staged orders
        of those days, one write that overwrites just their partitions, and
        one grouped read of the written rows for the per-day log counts. With
        ``check_gate``, the days before the first day holding store or product
        ids missing from the dimensions are rebuilt, that day is logged as an
        error and the run stops.
        """
        days = sorted(set(days))
        if not days:
            return
        started = dt.datetime.now(dt.timezone.utc)
        enriched = enrich_orders(self.staged_orders().where(F.col("order_date").isin(days)),
                                 self.stores, self.products)
        blocked = None
        if check_gate:
            unknown = F.col("store_name").isNull() | F.col("product_name").isNull()
            blocked = enriched.where(unknown).agg(F.min("order_date")).first()[0]
        ready = [d for d in days if blocked is None or d < blocked]
        if ready:
            rows = build_daily_sales(enriched.where(F.col("order_date").isin(ready)))
            replace_partitions(self.spark, rows, self.daily_path, "sales_date", ready)
            # One count per rebuilt day: as many rows as days were asked for.
            counts = dict(self.daily_sales(ready).groupBy("sales_date").count().collect())
            self.log_many([("build_analytics", d, "success", counts.get(d, 0), "daily sales rebuilt", started)
                           for d in ready])
        if blocked is not None:
            self.log("build_analytics", blocked, "error", 0, "unknown store or product ids", started)
            raise GateClosed(f"unknown dimension members on {blocked}")

    def rebuild_if_known(self, day: dt.date) -> DataFrame:
        """Rebuild the sales of ``day``, unless it names unknown stores or products; these are returned."""
        try:
            self.rebuild([day], check_gate=True)
        except GateClosed:  # logged; the day keeps the sales that it had
            pass
        staged = self.staged_orders().where(F.col("order_date") == F.lit(day))
        return gate_rows(enrich_orders(staged, self.stores, self.products))

    def daily_sales(self, days: list[dt.date] | None = None) -> DataFrame:
        df = self.spark.read.parquet(self.daily_path)
        if days is not None:
            df = df.where(F.col("sales_date").isin(list(days)))
        return df.select(*DAILY_SALES_COLUMNS)

    def run_day(self, day: dt.date, force_dimensions: bool = False) -> None:
        self.load_dimensions(day, force_dimensions)
        responses = self.extract(day)
        self.stage(responses, day)
        self.rebuild([day])

    def run_scheduled(self, run_log: DataFrame, start: dt.date, end: dt.date,
                      business_date: dt.date) -> dt.date | None:
        """Run the next pending day of this feed (source log plus this warehouse's log)."""
        log = run_log.select(*[c.split()[0] for c in RUN_LOG_SCHEMA.split(", ")]).unionByName(self.read_log())
        nxt = (pending_days(log.where(F.col("feed") == self.feed), start, end, business_date)
               .where(F.col("pending_rank") == 1).select("logical_date").first())
        if nxt is None:
            return None
        self.run_day(nxt[0])
        return nxt[0]

    def backfill(self, start: dt.date, end: dt.date) -> list[dt.date]:
        """Reprocess every day of [start, end]; rerunning changes nothing."""
        if start > end:
            raise ValueError(f"backfill start {start} is after end {end}")
        days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
        window = self.responses.where(F.col("logical_date").between(F.lit(start), F.lit(end)))
        self.stage(window)
        self.rebuild(days)
        return days


def dimension_members(stores: DataFrame, products: DataFrame) -> DataFrame:
    """Store and product members in one dimension table."""
    s = stores.select(F.lit("store").alias("dimension"), F.col("store_id").alias("natural_id"),
                      F.col("store_name").alias("name"), F.col("region").alias("attribute"))
    p = products.select(F.lit("product").alias("dimension"), F.col("product_id").alias("natural_id"),
                        F.col("product_name").alias("name"), F.col("category").alias("attribute"))
    return s.unionByName(p)


def load_dimensions_if_empty(target: DataFrame, stores: DataFrame, products: DataFrame,
                             force: bool = False) -> tuple[DataFrame, str]:
    """Dimension members upserted into ``target`` when it is empty or ``force``; else unchanged."""
    if not force and not target.isEmpty():
        return target, "skipped"
    members = dimension_members(stores, products)
    merged = upsert(target.select(*members.columns).withColumn("_o", F.lit(0)),
                    members.withColumn("_o", F.lit(1)), ["dimension", "natural_id"], ["_o"]).drop("_o")
    return merged, "success"
