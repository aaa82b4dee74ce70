"""Loads of the order feed: the star with its unknown members, and days restated by late orders."""

import pytest
from pyspark.sql import functions as F
from tidewater.plans import order_star, orders


@pytest.fixture
def feed(spark):
    # Made-up orders, stores and products.
    stores = spark.createDataFrame([("S-B", "b", "t", "r"), ("S-A", "a", "t", "r"), ("s-a ", "again", "t", "r")],
                                   "store_id string, store_name string, city string, region string")
    products = spark.createDataFrame([("P-1", "p", "c")], "product_id string, product_name string, category string")
    staged = spark.createDataFrame(
        [("1", " s-A", "P-1", 2), ("2", "S-B", "p-1 ", 1), ("3", "S-?", "P-1", 1), ("4", None, "P-?", 3)],
        "order_id string, store_id string, product_id string, quantity int").withColumns({
            "order_date": F.lit("2024-02-03").cast("date"), "unit_price_eur": F.lit("1.25").cast("decimal(10,2)")})
    return staged, stores, products


def test_orders_without_a_member(spark, feed, tmp_path):
    star = order_star.build_order_star(spark, *feed, str(tmp_path / "a"))
    assert sorted((r.order_id, r.date_key, r.store_key, r.product_key, str(r.total_amount_eur)) for r in star["fact_order"].collect()) == [
        ("1", 20240203, 1, 1, "2.50"), ("2", 20240203, 2, 1, "1.25"), ("3", 20240203, -1, 1, "1.25"), ("4", 20240203, -1, -1, "3.75")]
    assert {r.store_key: r.store_id for r in star["dim_store"].collect()} == {1: "S-A", 2: "S-B", 3: "s-a ", -1: None}
    dropped = order_star.build_order_star(spark, *feed, str(tmp_path / "b"), missing="drop")["fact_order"]
    assert sorted(r.order_id for r in dropped.collect()) == ["1", "2"]


def test_a_load_that_may_not_miss_members_stops_before_the_fact(spark, feed, tmp_path):
    staged, stores, products = feed
    with pytest.raises(order_star.MissingMember):
        order_star.build_order_star(spark, staged, stores, products, str(tmp_path / "c"), missing="fail")
    assert (tmp_path / "c" / "dim_store").exists() and not (tmp_path / "c" / "fact_order").exists()
    whole = order_star.build_order_star(spark, staged.where("order_id < '3'"), stores, products, str(tmp_path / "d"), missing="fail")
    assert whole["fact_order"].count() == 2
