import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import as_multiset, duckdb_rows, spark_rows
from tidewater.operators.changes import read_with_added
from tidewater.plans import retail
from tidewater.session import work_dir


def test_star_build_counts_and_keys(spark, sf001):
    src = retail.export(spark, sf001)
    star = retail.build_star(spark, src, work_dir(spark, "star-test"))
    fact = star["fact_sales"]
    assert fact.count() == src.count()
    assert fact.where(F.col("store_key").isNull() | F.col("product_key").isNull()
                      | F.col("customer_key").isNull() | F.col("payment_key").isNull()).count() == 0
    assert star["dim_product"].count() == src.select("product_name", "product_category", "product_brand").distinct().count()
    assert star["dim_customer"].count() == src.select("customer_id").distinct().count()
    keys = [r.customer_key for r in star["dim_customer"].orderBy("customer_id").collect()]
    assert keys == list(range(1, len(keys) + 1))


def test_snowflake_restores_the_product_dimension(spark, sf001):
    products = retail.product_dim(retail.export(spark, sf001))
    t = retail.snowflake_products(products)
    back = (t["dim_product_snowflake"].select("product_key", "product_name", "category_key", "brand_key")
            .join(t["dim_category"], "category_key").join(t["dim_brand"], "brand_key", "left")
            .select("product_key", "product_name", "product_category", "product_brand"))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, products.collect()), key=str)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_oltp_route_reconciles_with_the_flat_route(spark, data_dir, scale):
    row = retail.star_from_oltp(spark, f"{data_dir}/{scale}").first()
    assert row.same and row.flat_rows == row.oltp_rows


def test_an_added_column_leaves_old_files_alone(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(3).write.parquet(path)
    before = set(os.listdir(path))
    added = {"even": F.col("id") % 2 == 0}
    assert {r.id: r.even for r in read_with_added(spark, path, added).collect()} == {0: True, 1: False, 2: True}
    spark.range(3, 4).select("id", F.lit(True).alias("even")).write.mode("append").parquet(path)
    assert {r.id: r.even for r in read_with_added(spark, path, added).collect()} == {0: True, 1: False, 2: True, 3: True}
    assert before - {"_SUCCESS", "._SUCCESS.crc"} <= set(os.listdir(path))


def test_fact_with_an_added_column(spark, sf001, odd_dir):
    for root in (sf001, odd_dir):
        want = duckdb_rows(root, retail.RETAIL_FACT_ADD_COLUMN_SQL, ["retail_export"])
        assert as_multiset(spark_rows(retail.retail_fact_add_column(spark, root))) == as_multiset(want)


def test_oltp_payments_equal_order_totals(spark, sf001):
    t = retail.normalize_flat(retail.export(spark, sf001))
    pay = t["payment"].select("order_id", F.col("amount").cast("decimal(20,2)").alias("a"))
    totals = retail.order_totals(spark, sf001).select("order_id", F.col("order_total").alias("a"))
    assert pay.exceptAll(totals).count() == 0 and totals.exceptAll(pay).count() == 0
    card = t["payment"].join(t["payment_method"], "method_id").where("method_name = 'card'")
    assert card.where(F.length("transaction_code") != 8).count() == 0
