"""Customer history from the change feed: type 2 versions, the current view,
a type 3 city view, and sales bound to the version valid on each order date.

The feed is cleaned first: exact copies (same update_id) count once, names and
attributes are trimmed, and of several updates of one customer on one day
only the latest received counts. After that a customer has at most one row
per effective date, which bounds the per-customer window that detects changes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tidewater.operators.dimensional import bind_versions
from tidewater.operators.keys import dense_keys
from tidewater.plans.customer_history import TRACKED, VERSION, CustomerHistory, clean_updates, versions_of
from tidewater.session import work_dir
from tidewater.sources.tables import read_source

# Updates received from this instant on are merged into the history stored before it.
DEFAULT_SINCE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

def customer_versions(updates: DataFrame) -> DataFrame:
    """Type 2 versions: valid_from, valid_to (inclusive, open at 9999-12-31), is_current."""
    return versions_of(clean_updates(updates)).withColumn("is_current", is_open())


def is_open() -> Column:
    return F.col("valid_to") == F.lit("9999-12-31").cast("date")


def _updates(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, "customer_updates")


def customer_scd2(spark: SparkSession, root: str) -> DataFrame:
    """All versions, with the surrogate keys that a stored history gives them in its first load.

    ``CustomerHistory`` stores them and keeps these keys when later updates are merged in.
    """
    keyed = dense_keys(customer_versions(_updates(spark, root)), ["customer_id", "valid_from"], "customer_key", key_type="bigint")
    return keyed.select("customer_key", *VERSION, "is_current")


def customer_history_merge(spark: SparkSession, root: str, since: dt.datetime = DEFAULT_SINCE) -> DataFrame:
    """The history of the updates received before ``since``, after those received later were merged in.

    Every version of the stored or the merged history, with what the merge did to it.
    """
    history = CustomerHistory(spark, work_dir(spark, "customer-history"))
    updates = _updates(spark, root)
    history.merge(updates.where(F.col("received_at") < F.lit(since)))
    changes = history.merge(updates.where(F.col("received_at") >= F.lit(since)))
    others = history.read().join(changes.select("customer_id").distinct(), "customer_id", "left_anti")
    columns = ["customer_key", *VERSION]
    return changes.select(*columns, "change").unionByName(others.select(*columns, F.lit("kept").alias("change")))


def customer_current_view(spark: SparkSession, root: str) -> DataFrame:
    """Current attributes, the date they hold from, and the number of versions."""
    v = customer_versions(_updates(spark, root))
    g = v.groupBy("customer_id").agg(
        F.max_by(F.struct(*TRACKED, "valid_from"), "valid_from").alias("_cur"),
        F.count(F.lit(1)).alias("versions"))
    return g.select("customer_id", *[F.col(f"_cur.{c}").alias(c) for c in TRACKED],
                    F.col("_cur.valid_from").alias("current_since"), "versions")


def customer_scd3(spark: SparkSession, root: str) -> DataFrame:
    """Current city beside the city it replaced, and when the current city began.

    Within a customer, consecutive versions with the same city form a run; the
    current run's first version gives ``city_changed_on`` and the version just
    before that run gives ``previous_city``.
    """
    v = customer_versions(_updates(spark, root)).select("customer_id", "city", "valid_from")
    w = Window.partitionBy("customer_id").orderBy("valid_from")
    runs = (v.withColumn("_prev_city", F.lag("city").over(w))
            .withColumn("_first", F.lag(F.lit(1)).over(w).isNull())
            .withColumn("_new_run", F.col("_first") | ~F.col("city").eqNullSafe(F.col("_prev_city"))))
    starts = runs.where(F.col("_new_run"))
    g = starts.groupBy("customer_id").agg(
        F.max_by(F.struct("city", "valid_from", "_prev_city", "_first"), "valid_from").alias("_run"))
    has_prev = ~F.col("_run._first")
    return g.select("customer_id", F.col("_run.city").alias("city"),
                    F.when(has_prev, F.col("_run._prev_city")).alias("previous_city"),
                    F.when(has_prev, F.col("_run.valid_from")).alias("city_changed_on"))


def bound_sales(spark: SparkSession, root: str) -> DataFrame:
    lines = read_source(spark, root, "retail_export").select(
        "order_id", "customer_id", "order_date", "total_amount")
    versions = customer_versions(_updates(spark, root))
    return bind_versions(lines, versions, "customer_id", "order_date")


def bind_sales_to_customer_version(spark: SparkSession, root: str) -> DataFrame:
    """Each export line with the valid_from of its customer's version on the order date."""
    return bound_sales(spark, root)


def sales_by_customer_version(spark: SparkSession, root: str) -> DataFrame:
    """Lines and revenue per history version; versions without sales stay at zero.

    Lines are pre-aggregated per (customer, version) before meeting the
    version table, so the join sees one row per version on each side.
    """
    per_version = (bound_sales(spark, root).where(F.col("version_valid_from").isNotNull())
                   .groupBy("customer_id", F.col("version_valid_from").alias("valid_from"))
                   .agg(F.count(F.lit(1)).alias("_n"), F.sum("total_amount").alias("_rev")))
    versions = customer_versions(_updates(spark, root)).select("customer_id", "valid_from", "is_current")
    j = versions.join(per_version, ["customer_id", "valid_from"], "left")
    return j.select("customer_id", "valid_from", "is_current",
                    F.coalesce("_n", F.lit(0)).cast("bigint").alias("line_count"),
                    F.coalesce("_rev", F.lit(0)).cast("decimal(20,2)").alias("revenue"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

CUSTOMER_CURRENT_VIEW_SQL = """
WITH u AS (SELECT * FROM customer_updates QUALIFY row_number() OVER (PARTITION BY update_id) = 1),
t AS (SELECT customer_id, effective_date, received_at, update_id, trim(first_name, ' ') AS first_name,
             trim(last_name, ' ') AS last_name, trim(segment, ' ') AS segment, trim(city, ' ') AS city FROM u),
d AS (SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY customer_id, effective_date
                                                 ORDER BY received_at DESC, update_id DESC) = 1),
c AS (SELECT *, row_number() OVER w AS rn, lag(first_name) OVER w AS p1, lag(last_name) OVER w AS p2,
             lag(segment) OVER w AS p3, lag(city) OVER w AS p4
      FROM d WINDOW w AS (PARTITION BY customer_id ORDER BY effective_date)),
v AS (SELECT * FROM c WHERE rn = 1 OR first_name IS DISTINCT FROM p1 OR last_name IS DISTINCT FROM p2
                         OR segment IS DISTINCT FROM p3 OR city IS DISTINCT FROM p4)
SELECT customer_id, first_name, last_name, segment, city, effective_date AS current_since,
       count(*) OVER (PARTITION BY customer_id) AS versions
FROM v QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY effective_date DESC) = 1
"""

CUSTOMER_SCD3_SQL = """
WITH u AS (SELECT * FROM customer_updates QUALIFY row_number() OVER (PARTITION BY update_id) = 1),
t AS (SELECT customer_id, effective_date, received_at, update_id, trim(first_name, ' ') AS first_name,
             trim(last_name, ' ') AS last_name, trim(segment, ' ') AS segment, trim(city, ' ') AS city FROM u),
d AS (SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY customer_id, effective_date
                                                 ORDER BY received_at DESC, update_id DESC) = 1),
r AS (SELECT customer_id, city, effective_date, lag(city) OVER w AS before, row_number() OVER w AS n
      FROM d WINDOW w AS (PARTITION BY customer_id ORDER BY effective_date))
SELECT customer_id, city, CASE WHEN n > 1 THEN before END AS previous_city,
       CASE WHEN n > 1 THEN effective_date END AS city_changed_on
FROM (SELECT * FROM r WHERE n = 1 OR city IS DISTINCT FROM before)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY effective_date DESC) = 1
"""

CUSTOMER_VERSIONS_CTE = """
WITH u AS (SELECT * FROM customer_updates QUALIFY row_number() OVER (PARTITION BY update_id) = 1),
t AS (SELECT customer_id, effective_date, received_at, update_id, trim(first_name, ' ') AS first_name,
             trim(last_name, ' ') AS last_name, trim(segment, ' ') AS segment, trim(city, ' ') AS city FROM u),
d AS (SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY customer_id, effective_date
                                                 ORDER BY received_at DESC, update_id DESC) = 1),
c AS (SELECT *, lag(struct_pack(first_name, last_name, segment, city)) OVER w AS before, row_number() OVER w AS n
      FROM d WINDOW w AS (PARTITION BY customer_id ORDER BY effective_date)),
versions AS (
  SELECT customer_id, first_name, last_name, segment, city, effective_date AS valid_from,
         coalesce(lead(effective_date) OVER (PARTITION BY customer_id ORDER BY effective_date) - 1,
                  DATE '9999-12-31') AS valid_to
  FROM c WHERE n = 1 OR struct_pack(first_name, last_name, segment, city) IS DISTINCT FROM before)
"""

CUSTOMER_SCD2_SQL = CUSTOMER_VERSIONS_CTE + """
SELECT row_number() OVER (ORDER BY customer_id NULLS FIRST, valid_from) AS customer_key, *,
       valid_to = DATE '9999-12-31' AS is_current
FROM versions
"""

BIND_SALES_TO_CUSTOMER_VERSION_SQL = CUSTOMER_VERSIONS_CTE + """
SELECT e.order_id, e.customer_id, e.order_date, e.total_amount, v.valid_from AS version_valid_from
FROM retail_export e LEFT JOIN versions v
  ON e.customer_id = v.customer_id AND e.order_date BETWEEN v.valid_from AND v.valid_to
"""

SALES_BY_CUSTOMER_VERSION_SQL = CUSTOMER_VERSIONS_CTE + """
SELECT v.customer_id, v.valid_from, v.valid_to = DATE '9999-12-31' AS is_current, count(e.customer_id) AS line_count,
       CAST(coalesce(sum(e.total_amount), 0) AS DECIMAL(20,2)) AS revenue
FROM versions v LEFT JOIN retail_export e
  ON e.customer_id = v.customer_id AND e.order_date BETWEEN v.valid_from AND v.valid_to
GROUP BY ALL
"""
