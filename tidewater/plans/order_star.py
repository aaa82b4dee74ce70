"""A star schema of the order feed: stores, products and one fact row per staged order.

Orders may name stores or products that the master data lacks. Each dimension has an
unknown member for them; a load may also leave such orders out, or refuse to start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater.functions.dates import date_key
from tidewater.functions.numbers import line_amount
from tidewater.functions.text import normalize_key
from tidewater.operators.keys import dense_keys
from tidewater.plans.orders import (UNKNOWN_CATEGORY, UNKNOWN_PRODUCT, UNKNOWN_REGION, UNKNOWN_STORE, order_deliveries,
                                    public_staged, stage_orders)
from tidewater.session import work_dir
from tidewater.sources.tables import read_source

UNKNOWN_KEY = -1


class MissingMember(ValueError):
    """A fact row names a member that its dimension lacks."""


def keyed_dimension(members: DataFrame, id_col: str, key_col: str, unknown: dict[str, str]) -> DataFrame:
    """``members`` with keys 1, 2, ... in the order of their ids, and the unknown member."""
    keyed = dense_keys(members, [id_col], key_col)
    texts = {**unknown, key_col: UNKNOWN_KEY}
    extra = members.sparkSession.range(1).select(*[F.lit(texts.get(f.name)).cast(f.dataType).alias(f.name) for f in keyed.schema])
    return keyed.unionByName(extra)


def with_member_key(rows: DataFrame, dimension: DataFrame, id_col: str, key_col: str) -> DataFrame:
    """Add the key of the member with the same id, but for case and outer spaces (of several the lowest); NULL if none."""
    members = (dimension.where(F.col(key_col) != UNKNOWN_KEY).groupBy(normalize_key(id_col).alias("_id"))
               .agg(F.min(key_col).alias(key_col)))
    return rows.join(members, normalize_key(rows[id_col]) == F.col("_id"), "left").drop("_id")


def settle_missing(rows: DataFrame, keys: list[str], missing: str) -> DataFrame:
    """Rows that lack one of the ``keys``: give them the 'unknown' member, 'drop' them, or 'fail'."""
    if missing == "unknown":
        return rows.fillna(UNKNOWN_KEY, keys)
    if missing == "drop":
        return rows.dropna(subset=keys)
    if missing != "fail":
        raise ValueError(f"missing members can be 'unknown', 'drop' or 'fail', not {missing!r}")
    lacking = rows.where(F.greatest(*[F.col(k).isNull() for k in keys]))
    if not lacking.isEmpty():
        raise MissingMember(f"rows without a member in one of {keys}")
    return rows


def build_order_star(spark: SparkSession, staged: DataFrame, stores: DataFrame, products: DataFrame, path: str,
                     missing: str = "unknown") -> dict[str, DataFrame]:
    """Write dim_store, dim_product and then fact_order below ``path``; 'fail' stops before the fact is written."""
    def write(rows: DataFrame, name: str) -> DataFrame:
        rows.write.mode("overwrite").parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    star = {
        "dim_store": write(keyed_dimension(stores, "store_id", "store_key", {
            "store_name": UNKNOWN_STORE, "region": UNKNOWN_REGION}), "dim_store"),
        "dim_product": write(keyed_dimension(products, "product_id", "product_key", {
            "product_name": UNKNOWN_PRODUCT, "category": UNKNOWN_CATEGORY}), "dim_product"),
    }
    rows = with_member_key(staged, star["dim_store"], "store_id", "store_key")
    rows = with_member_key(rows, star["dim_product"], "product_id", "product_key").select(
        "order_id", date_key("order_date").alias("date_key"), "store_key", "product_key", "quantity", "unit_price_eur",
        line_amount("quantity", "unit_price_eur").alias("total_amount_eur"))
    star["fact_order"] = write(settle_missing(rows, ["store_key", "product_key"], missing), "fact_order")
    return star


def order_star_build(spark: SparkSession, root: str, missing: str = "unknown") -> DataFrame:
    """The fact of the order feed's star, one row per staged order."""
    staged = public_staged(stage_orders(order_deliveries(read_source(spark, root, "order_responses"))))
    return build_order_star(spark, staged, read_source(spark, root, "shop_stores"), read_source(spark, root, "shop_products"),
                            work_dir(spark, "order-star"), missing)["fact_order"]
