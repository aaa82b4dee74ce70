"""Declared schemas of file inputs read with FAILFAST parsing."""

from pyspark.sql.types import (DateType, DecimalType, IntegerType, LongType, StringType,
                               StructField, StructType)

RETAIL_EXPORT_SCHEMA = StructType([
    StructField("order_id", LongType()), StructField("order_date", DateType()),
    StructField("store_name", StringType()), StructField("store_city", StringType()),
    StructField("store_region", StringType()), StructField("product_name", StringType()),
    StructField("product_category", StringType()), StructField("product_brand", StringType()),
    StructField("customer_id", LongType()), StructField("customer_name", StringType()),
    StructField("customer_segment", StringType()), StructField("customer_city", StringType()),
    StructField("payment_type", StringType()), StructField("quantity", IntegerType()),
    StructField("unit_price", DecimalType(10, 2)), StructField("total_amount", DecimalType(10, 2)),
])

STORE_SCHEMA = StructType([
    StructField("store_id", StringType()), StructField("store_name", StringType()),
    StructField("city", StringType()), StructField("region", StringType()),
])
