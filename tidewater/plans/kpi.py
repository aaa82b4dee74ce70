"""Monthly sales metrics per region for a dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater.sources.tables import read_source

GROUP = ["month", "store_region"]


def monthly_sales(lines: DataFrame) -> DataFrame:
    """Revenue, orders, customers and their change per month and region.

    A customer returns if any region sold to them in an earlier month. The change is
    that from the calendar month before, so a region without sales then has none.
    Lines are reduced to one row per customer, and one per order, of each group before
    these are counted, so neither a busy region nor a busy customer is one task's work.
    """
    dated = lines.withColumn("month", F.trunc("order_date", "month"))
    bought = dated.groupBy(*GROUP, "customer_id").agg(F.sum("total_amount").alias("revenue"))
    first = bought.groupBy(F.col("customer_id").alias("_customer")).agg(F.min("month").alias("_first"))
    customers = bought.join(first, F.col("customer_id").eqNullSafe(F.col("_customer")), "left").groupBy(*GROUP).agg(
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"), F.count("customer_id").alias("customers"),
        F.count_if((F.col("_first") < F.col("month")) & F.col("customer_id").isNotNull()).alias("returning_customers"))
    orders = dated.select(*GROUP, "order_id").distinct().groupBy(*GROUP).agg(F.count("order_id").alias("orders"))
    rows = customers.join(orders, GROUP)
    previous = rows.select(F.add_months("month", 1).alias("month"), "store_region", F.col("revenue").alias("_previous"))
    change = F.try_divide(100 * (F.col("revenue") - F.col("_previous")), F.col("_previous"))
    return rows.join(previous, GROUP, "left").select(
        *GROUP, F.col("revenue").cast("decimal(22,2)").alias("revenue"), "orders",
        F.round(F.try_divide("revenue", "orders"), 2).cast("decimal(22,2)").alias("avg_order_value"), "customers",
        "returning_customers", F.round(change, 1).cast("decimal(22,1)").alias("revenue_change_pct"))


def monthly_sales_kpi(spark: SparkSession, root: str) -> DataFrame:
    """The metrics of the sales export."""
    return monthly_sales(read_source(spark, root, "retail_export"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

MONTHLY_SALES_KPI_SQL = """
WITH l AS (SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS m FROM retail_export),
f AS (SELECT customer_id, min(m) AS first FROM l GROUP BY 1),
g AS (SELECT m, store_region, CAST(sum(total_amount) * 100 AS HUGEINT) AS cents, count(DISTINCT order_id) AS orders,
             count(DISTINCT customer_id) AS customers, count(DISTINCT customer_id) FILTER (first < m) AS again
      FROM l JOIN f USING (customer_id) GROUP BY 1, 2)
SELECT g.m AS month, g.store_region, CAST(g.cents / 100.0 AS DECIMAL(22, 2)) AS revenue, g.orders,
       CAST(sign(g.cents) * ((2 * abs(g.cents) + g.orders) // (2 * g.orders)) / 100.0 AS DECIMAL(22, 2)) AS avg_order_value,
       g.customers, g.again AS returning_customers,
       CAST(CASE WHEN p.cents != 0 THEN sign(g.cents - p.cents) * sign(p.cents)
            * ((2000 * abs(g.cents - p.cents) + abs(p.cents)) // (2 * abs(p.cents))) / 10.0 END AS DECIMAL(22, 1)) AS revenue_change_pct
FROM g LEFT JOIN g AS p ON p.store_region = g.store_region AND p.m = g.m - INTERVAL 1 MONTH
"""
