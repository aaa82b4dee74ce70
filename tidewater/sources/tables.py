"""Source tables of the warehouse, one Parquet dataset per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SOURCE_TABLES = [
    "taxi_trips", "order_responses", "shop_stores", "shop_products", "retail_export",
    "customer_updates", "user_profiles", "user_posts", "account_status", "country_records",
    "weather_responses", "run_log",
]
# The two feeds behind the weather at moving objects.
POSITION_TABLES = ["position_responses", "position_weather_responses"]


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan source table ``name`` below ``root``; filters and projections push down to Parquet."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
