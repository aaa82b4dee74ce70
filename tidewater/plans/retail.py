"""Retail star schema from the flat sales export, its snowflake and OLTP variants,
and the sales reports over it.

The export is at order-line grain without a line number. Dimensions get dense
surrogate keys in a stated order (text compared by code points, which is
Spark's binary string order); the fact swaps natural keys for those keys.
Revenue is always the sum of ``total_amount`` as delivered.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window, functions as F

from tidewater.functions.dates import date_key, day_name, iso_weekday
from tidewater.functions.text import first_word, format_code, hash_code, rest_words, squish
from tidewater.operators.changes import read_with_added
from tidewater.operators.dimensional import date_dimension
from tidewater.operators.keys import dense_keys, numbered_within
from tidewater.operators.quality import multiset_difference_count, repeated_keys
from tidewater.operators.rows import ranked_top_k
from tidewater.session import work_dir
from tidewater.sources.tables import read_source

# Order dates from which the stored fact has its added column.
DEFAULT_COLUMN_SINCE = dt.date(2024, 7, 1)

UNKNOWN_PAYMENT = "unknown"


def export(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, "retail_export")


def payment_label(c: str = "payment_type") -> Column:
    """Trimmed, lower-cased payment type; NULL becomes 'unknown'."""
    return F.coalesce(F.lower(F.trim(F.col(c))), F.lit(UNKNOWN_PAYMENT))


# ---------------------------------------------------------------- dimensions

def store_dim(src: DataFrame) -> DataFrame:
    stores = src.select("store_name", "store_city", "store_region").distinct()
    return dense_keys(stores, ["store_name", "store_city", "store_region"], "store_key")


def product_dim(src: DataFrame) -> DataFrame:
    products = src.select("product_name", "product_category", "product_brand").distinct()
    order = [F.asc("product_category"), F.asc("product_name"), F.asc_nulls_first("product_brand")]
    return dense_keys(products, order, "product_key")


def customer_attributes(src: DataFrame) -> DataFrame:
    """Latest non-NULL name, segment and city per customer (by order date, then order id;
    ties on both take the greatest value), as one partial aggregation."""
    name = squish("customer_name")

    def latest(value: Column) -> Column:
        return F.max(F.when(value.isNotNull(), F.struct(F.col("order_date"), F.col("order_id"), value)))

    g = src.groupBy("customer_id").agg(
        latest(name).alias("_n"), latest(F.col("customer_segment")).alias("_s"),
        latest(F.col("customer_city")).alias("_c"))
    return g.select("customer_id", F.col("_n.col3").alias("customer_name"),
                    F.col("_s.customer_segment").alias("customer_segment"),
                    F.col("_c.customer_city").alias("customer_city"))


def customer_dim(src: DataFrame) -> DataFrame:
    attrs = customer_attributes(src)
    keyed = dense_keys(attrs, ["customer_id"], "customer_key")
    return keyed.select("customer_key", "customer_id",
                        first_word("customer_name").alias("first_name"),
                        rest_words("customer_name").alias("last_name"),
                        "customer_segment", "customer_city")


def payment_dim(src: DataFrame) -> DataFrame:
    labels = src.select(payment_label().alias("payment_type")).distinct()
    return dense_keys(labels, ["payment_type"], "payment_key")


def date_dim(src: DataFrame) -> DataFrame:
    bounds = src.agg(F.min("order_date").alias("start"), F.max("order_date").alias("end"))
    return date_dimension(bounds)


def sales_fact(src: DataFrame, stores: DataFrame, products: DataFrame, customers: DataFrame,
               payments: DataFrame) -> DataFrame:
    """Each export line with the surrogate keys of its members (left joins, so a
    line without a member keeps a NULL key for the caller's check)."""
    f = src.withColumn("_pay", payment_label())
    s = stores.select(F.col("store_key"), F.col("store_name").alias("_sn"),
                      F.col("store_city").alias("_sc"), F.col("store_region").alias("_sr"))
    f = f.join(s, (f["store_name"] == s["_sn"]) & (f["store_city"] == s["_sc"]) & (f["store_region"] == s["_sr"]), "left")
    p = products.select(F.col("product_key"), F.col("product_name").alias("_pn"),
                        F.col("product_category").alias("_pc"), F.col("product_brand").alias("_pb"))
    f = f.join(p, (f["product_name"] == p["_pn"]) & (f["product_category"] == p["_pc"])
               & f["product_brand"].eqNullSafe(p["_pb"]), "left")
    f = f.join(customers.select("customer_id", "customer_key"), "customer_id", "left")
    f = f.join(payments.select(F.col("payment_type").alias("_pay"), "payment_key"), "_pay", "left")
    return f.select("order_id", date_key("order_date").alias("date_key"), "store_key", "product_key",
                    "customer_key", "payment_key", "quantity", "unit_price", "total_amount")


class MissingMember(RuntimeError):
    """A fact line found no member in one of its dimensions."""


def build_star(spark: SparkSession, src: DataFrame, out: str) -> dict[str, DataFrame]:
    """Write the five dimensions, then the fact, checking every fact key; rerun replaces."""
    dims = {"dim_date": date_dim(src), "dim_store": store_dim(src), "dim_product": product_dim(src),
            "dim_customer": customer_dim(src), "dim_payment": payment_dim(src)}
    for name, df in dims.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
    stored = {name: spark.read.parquet(f"{out}/{name}") for name in dims}
    fact = sales_fact(src, stored["dim_store"], stored["dim_product"], stored["dim_customer"],
                      stored["dim_payment"])
    # The calendar spans the export's own first to last date, so a line finds
    # its date member whenever it has a date; the other keys come from left
    # joins and are NULL when a member is missing. The count rides along the
    # single write of the fact.
    missing = (F.col("date_key").isNull() | F.col("store_key").isNull() | F.col("product_key").isNull()
               | F.col("customer_key").isNull() | F.col("payment_key").isNull())
    obs = Observation("fact_members")
    fact.observe(obs, F.count_if(missing).alias("missing")).write.mode("overwrite").parquet(f"{out}/fact_sales")
    if obs.get["missing"]:
        raise MissingMember(f"{obs.get['missing']} fact lines without a dimension member")
    stored["fact_sales"] = spark.read.parquet(f"{out}/fact_sales")
    return stored


def snowflake_products(products: DataFrame) -> dict[str, DataFrame]:
    """Category and brand tables with dense keys, and products referring to them."""
    categories = dense_keys(products.select("product_category").distinct(), ["product_category"],
                            "category_key")
    brands = dense_keys(products.select("product_brand").where(F.col("product_brand").isNotNull())
                        .distinct(), ["product_brand"], "brand_key")
    snow = (products.join(categories, "product_category", "left")
            .join(brands, "product_brand", "left")
            .select("product_key", "product_name", "category_key", "product_category",
                    "brand_key", "product_brand"))
    return {"dim_category": categories, "dim_brand": brands, "dim_product_snowflake": snow}


# ---------------------------------------------------------------- normalised source

def normalize_flat(src: DataFrame) -> dict[str, DataFrame]:
    """Split the export into category, product, customer, store, payment method,
    order header, order line and payment tables."""
    categories = dense_keys(src.select(F.col("product_category").alias("category_name")).distinct(),
                            ["category_name"], "category_id")
    prod = (src.groupBy("product_name", "product_category", "product_brand")
            .agg(F.min("unit_price").alias("base_price")))
    prod = dense_keys(prod, [F.asc("product_category"), F.asc("product_name"),
                             F.asc_nulls_first("product_brand")], "product_id")
    products = prod.join(categories, prod["product_category"] == categories["category_name"]) \
        .select("product_id", format_code("SKU-", "product_id", 5).alias("sku"), "product_name",
                "category_id", "product_brand", "base_price")
    customers = customer_attributes(src).select(
        "customer_id", first_word("customer_name").alias("first_name"),
        rest_words("customer_name").alias("last_name"), "customer_segment", "customer_city")
    stores = dense_keys(src.select("store_name", "store_city", "store_region").distinct(),
                        ["store_name", "store_city", "store_region"], "store_id")
    methods = dense_keys(src.select(payment_label().alias("method_name")).distinct(),
                         ["method_name"], "method_id")
    pk = prod.select("product_id", F.col("product_name").alias("_pn"),
                     F.col("product_category").alias("_pc"), F.col("product_brand").alias("_pb"))
    lines = src.join(pk, (src["product_name"] == pk["_pn"]) & (src["product_category"] == pk["_pc"])
                     & src["product_brand"].eqNullSafe(pk["_pb"]))
    # An order id that was used again, for another day, customer, store or payment method, is another order.
    lines = (lines.withColumn("method_name", payment_label()).join(methods, "method_name")
             .join(stores, ["store_name", "store_city", "store_region"]))
    header = ["order_id", "order_date", "customer_id", "store_id", "method_id"]
    headers = dense_keys(lines.select(*header).distinct(), header, "header_id", key_type="bigint")
    order_lines = numbered_within(
        lines.join(headers, header).select("header_id", "product_id", "quantity", "unit_price",
                                           F.col("total_amount").alias("line_total")),
        ["header_id"], ["product_id", "quantity", "unit_price", "line_total"], "line_no"
    ).select("header_id", "line_no", "product_id", "quantity", "unit_price", "line_total")
    payments = (order_lines.groupBy("header_id").agg(F.sum("line_total").alias("amount"))
                .join(headers.select("header_id", "order_id", "method_id"), "header_id").join(methods, "method_id"))
    # Card payments carry a transaction code: the upper-case MD5 prefix of order and amount.
    payments = payments.select("header_id", "order_id", "method_id", "amount", F.when(
        F.col("method_name") == "card", hash_code(["order_id", "amount"])).alias("transaction_code"))
    headers = headers.drop("method_id").withColumn("order_number", format_code("ORD-", "order_id", 8))
    return {"category": categories, "product": products, "customer": customers, "store": stores,
            "payment_method": methods, "order_header": headers, "order_line": order_lines,
            "payment": payments}


def fact_from_oltp(t: dict[str, DataFrame], star: dict[str, DataFrame]) -> DataFrame:
    """The sales fact rebuilt from the normalised tables: line, header, product,
    category, customer, store, payment and method, then the five dimensions."""
    line, head = t["order_line"], t["order_header"]
    f = (line.join(head, "header_id")
         .join(t["product"].select("product_id", "product_name", "category_id", "product_brand"), "product_id")
         .join(t["category"].select("category_id", F.col("category_name").alias("product_category")), "category_id")
         .join(t["customer"].select("customer_id"), "customer_id")
         .join(t["store"].select("store_id", "store_name", "store_city", "store_region"), "store_id")
         .join(t["payment"].select("header_id", "method_id"), "header_id")
         .join(t["payment_method"].select("method_id", F.col("method_name").alias("_pay")), "method_id"))
    f = f.join(star["dim_date"].select(F.col("full_date").alias("order_date"), "date_key"), "order_date")
    f = f.join(star["dim_store"], ["store_name", "store_city", "store_region"])
    p = star["dim_product"].select("product_key", F.col("product_name").alias("_pn"),
                                   F.col("product_category").alias("_pc"), F.col("product_brand").alias("_pb"))
    f = f.join(p, (f["product_name"] == p["_pn"]) & (f["product_category"] == p["_pc"]) & f["product_brand"].eqNullSafe(p["_pb"]))
    f = f.join(star["dim_customer"].select("customer_id", "customer_key"), "customer_id")
    f = f.join(star["dim_payment"].select(F.col("payment_type").alias("_pay"), "payment_key"), "_pay")
    return f.select("order_id", "date_key", "store_key", "product_key", "customer_key", "payment_key",
                    "quantity", "unit_price", F.col("line_total").alias("total_amount"))


# ---------------------------------------------------------------- jobs and reports

def retail_date_dim(spark: SparkSession, root: str) -> DataFrame:
    """Calendar from the first to the last order date of the export."""
    return date_dim(export(spark, root))


def retail_store_dim(spark: SparkSession, root: str) -> DataFrame:
    """Store dimension: distinct (name, city, region) with dense keys in that order."""
    return store_dim(export(spark, root))


def retail_product_dim(spark: SparkSession, root: str) -> DataFrame:
    """Product dimension on (name, category, brand), keyed in category, name, brand order."""
    return product_dim(export(spark, root))


def retail_customer_dim(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension: latest known attributes per id, name split in two, dense keys by id."""
    return customer_dim(export(spark, root))


def retail_payment_dim(spark: SparkSession, root: str) -> DataFrame:
    """Payment dimension: trimmed, lower-cased labels with an 'unknown' member, dense keys."""
    return payment_dim(export(spark, root))


def retail_sales_fact(spark: SparkSession, root: str) -> DataFrame:
    """Write the star and return its fact."""
    return build_star(spark, export(spark, root), work_dir(spark, "retail-star"))["fact_sales"]


def retail_star_build(spark: SparkSession, root: str) -> DataFrame:
    """Whole star load; row count per written table."""
    stored = build_star(spark, export(spark, root), work_dir(spark, "retail-star"))
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
              for name, df in stored.items()]
    return reduce(DataFrame.unionByName, counts)


def retail_snowflake(spark: SparkSession, root: str) -> DataFrame:
    """Write category, brand and product tables; return the snowflaked products."""
    out = work_dir(spark, "retail-snowflake")
    tables = snowflake_products(product_dim(export(spark, root)))
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
    return spark.read.parquet(f"{out}/dim_product_snowflake")


def reconcile_star_snowflake(spark: SparkSession, root: str) -> DataFrame:
    """Category revenue through the star and through the snowflake, side by side."""
    stored = build_star(spark, export(spark, root), work_dir(spark, "retail-star"))
    fact, products = stored["fact_sales"], stored["dim_product"]
    star = (fact.join(products.select("product_key", "product_category"), "product_key")
            .groupBy("product_category").agg(F.sum("total_amount").alias("star_revenue")))
    snow_t = snowflake_products(products)
    snow = (fact.join(snow_t["dim_product_snowflake"].select("product_key", "category_key"), "product_key")
            .join(snow_t["dim_category"], "category_key")
            .groupBy("product_category").agg(F.sum("total_amount").alias("snowflake_revenue")))
    j = star.join(snow, "product_category", "full_outer")
    return j.select("product_category", F.col("star_revenue").cast("decimal(20,2)"),
                    F.col("snowflake_revenue").cast("decimal(20,2)"),
                    F.col("star_revenue").eqNullSafe(F.col("snowflake_revenue")).alias("same"))


def retail_normalize_oltp(spark: SparkSession, root: str) -> DataFrame:
    """Write the normalised tables; row count per table."""
    out = work_dir(spark, "retail-oltp")
    tables = normalize_flat(export(spark, root))
    counts = []
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
        counts.append(spark.read.parquet(f"{out}/{name}").agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count"))
    return reduce(DataFrame.unionByName, counts)


def star_from_oltp(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the fact from the normalised tables and reconcile it with the flat route.

    One row per compared table: rows of each route and whether they agree as
    multisets (the fact is compared without its line order).
    """
    src = export(spark, root)
    out = work_dir(spark, "retail-star-oltp")
    star = build_star(spark, src, f"{out}/star")
    oltp = normalize_flat(src)
    for name, df in oltp.items():
        df.write.mode("overwrite").parquet(f"{out}/oltp/{name}")
    stored = {name: spark.read.parquet(f"{out}/oltp/{name}") for name in oltp}
    rebuilt = fact_from_oltp(stored, star)
    flat = star["fact_sales"]

    def compare(name: str, a: DataFrame, b: DataFrame) -> DataFrame:
        rows = (a.select(F.lit(1).alias("_a"), F.lit(0).alias("_b"))
                .unionByName(b.select(F.lit(0).alias("_a"), F.lit(1).alias("_b"))))
        counts = rows.agg(F.sum("_a").alias("flat_rows"), F.sum("_b").alias("oltp_rows"))
        diff = multiset_difference_count(a, b)
        return counts.unionByName(diff.select(F.lit(None).cast("bigint").alias("flat_rows"),
                                              F.lit(None).cast("bigint").alias("oltp_rows"),
                                              "differences"), allowMissingColumns=True) \
            .agg(F.lit(name).alias("table_name"), F.max("flat_rows").cast("bigint").alias("flat_rows"),
                 F.max("oltp_rows").cast("bigint").alias("oltp_rows"),
                 (F.coalesce(F.max("differences"), F.lit(0)) == 0).alias("same"))

    return compare("fact_sales", flat, rebuilt)


def order_totals(spark: SparkSession, root: str) -> DataFrame:
    """One payment per order: the sum of its lines."""
    return export(spark, root).groupBy("order_id").agg(
        F.min("order_date").alias("order_date"), F.min("customer_id").alias("customer_id"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum("total_amount").cast("decimal(20,2)").alias("order_total"))


def daily_store_sales(spark: SparkSession, root: str) -> DataFrame:
    """Lines, units and revenue per order date and store."""
    return export(spark, root).groupBy("order_date", "store_name").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.sum("total_amount").cast("decimal(20,2)").alias("revenue"))


def category_sales(spark: SparkSession, root: str) -> DataFrame:
    """Lines, units, revenue and mean line amount per product category."""
    g = export(spark, root).groupBy("product_category").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.sum("total_amount").cast("decimal(20,2)").alias("revenue"))
    return g.withColumn("avg_line_amount",
                        F.round(F.col("revenue") / F.col("line_count"), 2).cast("decimal(20,2)"))


def payment_share(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per payment type and its percent of all revenue.

    The grand total is a window over the grouped rows (one row per payment
    type), so the export is scanned once.
    """
    g = export(spark, root).groupBy(payment_label().alias("payment_type")).agg(
        F.sum("total_amount").cast("decimal(20,2)").alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy())
    return g.withColumn("share_pct", F.round(F.col("revenue") * 100 / total, 1).cast("decimal(5,1)"))


def segment_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customers, lines, revenue, mean line and revenue per customer by segment."""
    g = export(spark, root).groupBy("customer_segment").agg(
        F.count_distinct("customer_id").alias("customers"), F.count(F.lit(1)).alias("line_count"),
        F.sum("total_amount").cast("decimal(20,2)").alias("revenue"))
    return g.select("customer_segment", "customers", "line_count", "revenue",
                    F.round(F.col("revenue") / F.col("line_count"), 2).cast("decimal(20,2)").alias("avg_line_amount"),
                    F.round(F.col("revenue") / F.col("customers"), 2).cast("decimal(20,2)").alias("revenue_per_customer"))


def segment_category_sales(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and units per customer segment and product category."""
    return export(spark, root).groupBy("customer_segment", "product_category").agg(
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.sum("total_amount").cast("decimal(20,2)").alias("revenue"))


def weekday_sales(spark: SparkSession, root: str) -> DataFrame:
    """Lines and revenue per ISO weekday of the order date."""
    d = F.col("order_date")
    return export(spark, root).groupBy(iso_weekday(d).alias("iso_weekday"), day_name(d).alias("day_name")).agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("total_amount").cast("decimal(20,2)").alias("revenue"))


def product_revenue(src: DataFrame) -> DataFrame:
    return src.groupBy("product_name", "product_category", "product_brand").agg(
        F.sum("total_amount").cast("decimal(20,2)").alias("revenue"))


def top_products_by_revenue(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue, ranked without shared ranks."""
    order = [F.desc("revenue"), F.asc("product_name"), F.asc("product_category"),
             F.asc_nulls_first("product_brand")]
    top = ranked_top_k(product_revenue(export(spark, root)), order, k, "product_rank")
    return top.select("product_rank", "product_name", "product_category", "product_brand", "revenue")


def product_rank_in_category(spark: SparkSession, root: str) -> DataFrame:
    """Rank and dense rank of each product by revenue within its category."""
    w = Window.partitionBy("product_category").orderBy(F.desc("revenue"))
    return product_revenue(export(spark, root)).select(
        "product_category", "product_name", "product_brand", "revenue",
        F.rank().over(w).cast("int").alias("revenue_rank"),
        F.dense_rank().over(w).cast("int").alias("dense_revenue_rank"))


def regional_running_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue per region and its running total (RANGE frame up to the day)."""
    g = export(spark, root).groupBy("store_region", "order_date").agg(
        F.sum("total_amount").cast("decimal(20,2)").alias("daily_revenue"))
    w = (Window.partitionBy("store_region").orderBy("order_date")
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return g.withColumn("running_revenue", F.sum("daily_revenue").over(w).cast("decimal(22,2)"))


def line_grain_check(spark: SparkSession, root: str) -> DataFrame:
    """(order_id, product_name) pairs on more than one line: the assumed grain does not hold."""
    return repeated_keys(export(spark, root), ["order_id", "product_name"], "occurrences")


def sales_kpi_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and lines from store day up to store, region and grand total."""
    g = export(spark, root).rollup("store_region", "store_name", "order_date").agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("line_count"),
        F.sum("total_amount").cast("decimal(22,2)").alias("revenue"))
    level = (F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1)
             .when(F.col("_gid") == 3, 2).otherwise(3))
    return g.select(level.cast("int").alias("level"), "store_region", "store_name", "order_date",
                    "line_count", "revenue")


def role_filtered_sales(spark: SparkSession, root: str, region: str = "Põhjaranna") -> DataFrame:
    """Lines of one region without any customer column, as a regional analyst sees them."""
    return export(spark, root).where(F.col("store_region") == region).select(
        "order_id", "order_date", "store_name", "product_name", "product_category",
        "quantity", "total_amount")


def retail_fact_add_column(spark: SparkSession, root: str, since: dt.date = DEFAULT_COLUMN_SINCE) -> DataFrame:
    """A stored fact to which rows with a further column, ``amount_matches``, are appended from ``since`` on.

    The files written before stay as they are; their rows get the column when they are read.
    """
    path = f"{work_dir(spark, 'retail-fact-evolve')}/fact"
    rows = export(spark, root).select("order_id", "order_date", "customer_id", "quantity", "unit_price", "total_amount")
    matches = F.coalesce(F.col("total_amount") == F.col("quantity").cast("decimal(12,0)") * F.col("unit_price"), F.lit(False))
    late = F.col("order_date") >= F.lit(since)
    rows.where(~late).write.parquet(path)
    rows.where(late).withColumn("amount_matches", matches).write.mode("append").parquet(path)
    return read_with_added(spark, path, {"amount_matches": matches})


def customer_dense_keys(spark: SparkSession, root: str) -> DataFrame:
    """Dense keys over all customer ids in id order (extendable with ``extend_keys``)."""
    ids = export(spark, root).select("customer_id").distinct()
    return dense_keys(ids, ["customer_id"], "customer_key", key_type="bigint").select("customer_id", "customer_key")


# ---------------------------------------------------------------- reference SQL (DuckDB)
# SQL over the source tables that states what some of the reports above return;
# the test suite runs it in DuckDB and compares the rows with the Spark result.

DAILY_STORE_SALES_SQL = """
SELECT order_date, store_name, count(*) AS line_count, sum(quantity) AS total_quantity,
       sum(total_amount) AS revenue
FROM retail_export GROUP BY order_date, store_name
"""

SEGMENT_ANALYSIS_SQL = """
WITH g AS (
  SELECT customer_segment, count(DISTINCT customer_id) AS customers, count(*) AS line_count,
         sum(total_amount) AS revenue, CAST(sum(total_amount) * 100 AS HUGEINT) AS cents
  FROM retail_export GROUP BY customer_segment)
SELECT customer_segment, customers, line_count, CAST(revenue AS DECIMAL(20, 2)) AS revenue,
       CAST(sign(cents) * ((2 * abs(cents) + line_count) // (2 * line_count)) / 100.0 AS DECIMAL(20, 2))
         AS avg_line_amount,
       CAST(sign(cents) * ((2 * abs(cents) + customers) // (2 * customers)) / 100.0 AS DECIMAL(20, 2))
         AS revenue_per_customer
FROM g
"""

CATEGORY_SALES_SQL = """
SELECT product_category, count(*) AS line_count, sum(quantity) AS total_quantity,
       sum(total_amount) AS revenue,
       CAST(((2 * CAST(sum(total_amount) * 100 AS HUGEINT) + count(*)) // (2 * count(*))) / 100.0
            AS DECIMAL(20, 2)) AS avg_line_amount
FROM retail_export GROUP BY product_category
"""

SEGMENT_CATEGORY_SALES_SQL = """
SELECT customer_segment, product_category, sum(quantity) AS total_quantity, sum(total_amount) AS revenue
FROM retail_export GROUP BY customer_segment, product_category
"""

WEEKDAY_SALES_SQL = """
SELECT isodow(order_date) AS iso_weekday, dayname(order_date) AS day_name, count(*) AS line_count,
       sum(total_amount) AS revenue
FROM retail_export GROUP BY 1, 2
"""

ORDER_TOTALS_SQL = """
SELECT order_id, min(order_date) AS order_date, min(customer_id) AS customer_id, count(*) AS line_count,
       sum(total_amount) AS order_total
FROM retail_export GROUP BY order_id
"""

LINE_GRAIN_CHECK_SQL = """
SELECT order_id, product_name, count(*) AS occurrences
FROM retail_export GROUP BY order_id, product_name HAVING count(*) > 1
"""

ROLE_FILTERED_SALES_SQL = """
SELECT order_id, order_date, store_name, product_name, product_category, quantity, total_amount
FROM retail_export WHERE store_region = 'Põhjaranna'
"""

REGIONAL_RUNNING_REVENUE_SQL = """
WITH d AS (SELECT store_region, order_date, sum(total_amount) AS daily_revenue
           FROM retail_export GROUP BY store_region, order_date)
SELECT store_region, order_date, daily_revenue,
       sum(daily_revenue) OVER (PARTITION BY store_region ORDER BY order_date) AS running_revenue
FROM d
"""

PRODUCT_RANK_IN_CATEGORY_SQL = """
WITH p AS (SELECT product_category, product_name, product_brand, sum(total_amount) AS revenue
           FROM retail_export GROUP BY product_category, product_name, product_brand)
SELECT product_category, product_name, product_brand, revenue,
       rank() OVER (PARTITION BY product_category ORDER BY revenue DESC) AS revenue_rank,
       dense_rank() OVER (PARTITION BY product_category ORDER BY revenue DESC) AS dense_revenue_rank
FROM p
"""

TOP_PRODUCTS_BY_REVENUE_SQL = """
WITH p AS (SELECT product_name, product_category, product_brand, sum(total_amount) AS revenue
           FROM retail_export GROUP BY product_name, product_category, product_brand)
SELECT row_number() OVER (ORDER BY revenue DESC, product_name, product_category,
                          product_brand NULLS FIRST) AS product_rank,
       product_name, product_category, product_brand, revenue
FROM p ORDER BY product_rank LIMIT 10
"""

SALES_KPI_ROLLUP_SQL = """
SELECT CASE grouping(store_region, store_name, order_date) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2
            ELSE 3 END AS level,
       store_region, store_name, order_date, count(*) AS line_count, sum(total_amount) AS revenue
FROM retail_export GROUP BY ROLLUP (store_region, store_name, order_date)
"""

RETAIL_STORE_DIM_SQL = """
SELECT row_number() OVER (ORDER BY store_name, store_city,
                          store_region) AS store_key, store_name, store_city, store_region
FROM (SELECT DISTINCT store_name, store_city, store_region FROM retail_export)
"""

RETAIL_PRODUCT_DIM_SQL = """
SELECT row_number() OVER (ORDER BY product_category, product_name,
                          product_brand NULLS FIRST) AS product_key,
       product_name, product_category, product_brand
FROM (SELECT DISTINCT product_name, product_category, product_brand FROM retail_export)
"""

RETAIL_PAYMENT_DIM_SQL = """
SELECT row_number() OVER (ORDER BY payment_type) AS payment_key, payment_type
FROM (SELECT DISTINCT coalesce(lower(trim(payment_type)), 'unknown') AS payment_type FROM retail_export)
"""

CUSTOMER_DENSE_KEYS_SQL = """
SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS customer_key
FROM (SELECT DISTINCT customer_id FROM retail_export)
"""

RETAIL_DATE_DIM_SQL = """
WITH b AS (SELECT min(order_date) AS s, max(order_date) AS e FROM retail_export),
     d AS (SELECT CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS full_date FROM b)
SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_key, full_date,
       year(full_date) AS year, quarter(full_date) AS quarter, month(full_date) AS month,
       day(full_date) AS day_of_month, dayofyear(full_date) AS day_of_year, weekofyear(full_date) AS iso_week,
       isodow(full_date) AS iso_weekday, dayname(full_date) AS day_name, monthname(full_date) AS month_name,
       isodow(full_date) >= 6 AS is_weekend, isodow(full_date) < 6 AS is_workday
FROM d
"""

RETAIL_FACT_ADD_COLUMN_SQL = """
SELECT order_id, order_date, customer_id, quantity, unit_price, total_amount,
       coalesce(total_amount = quantity * unit_price, false) AS amount_matches FROM retail_export
"""
