"""Table layouts of the raw table, the marts and the delivered extracts."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)
MONEY_TOTAL = T.DecimalType(28, 4)

RAW_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("amount", MONEY),
        T.StructField("profit", MONEY),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("sub_category", T.StringType()),
    ]
)
RAW_COLUMNS = tuple(RAW_SCHEMA.names)
TEXT_TARGETS = ("order_id", "order_date", "customer_id", "region", "product_id", "category", "sub_category")
ORDER_LEVEL_TARGETS = ("order_id", "order_date", "customer_id", "region")

DATE_DIM_SCHEMA = T.StructType(
    [
        T.StructField("date_key", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("month_name", T.StringType()),
        T.StructField("day_name", T.StringType()),
    ]
)

PRODUCT_DIM_SCHEMA = T.StructType(
    [
        T.StructField("product_key", T.LongType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("sub_category", T.StringType()),
    ]
)

CUSTOMER_DIM_SCHEMA = T.StructType(
    [
        T.StructField("customer_key", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("spellings", T.ArrayType(T.StringType())),
        T.StructField("state", T.StringType()),
        T.StructField("city", T.StringType()),
    ]
)

FACT_SCHEMA = T.StructType(
    [
        T.StructField("order_key", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("date_key", T.LongType()),
        T.StructField("product_key", T.LongType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("amount", MONEY),
        T.StructField("profit", MONEY),
        T.StructField("quantity", T.IntegerType()),
    ]
)

# Positional text columns of the two extract kinds: position k of a file's header
# names the k-th column below.
ORDER_CELLS = ("order_id", "order_date", "customer_name", "sales_region", "state", "city")
DETAIL_CELLS = ("order_id", "amount", "profit", "qty", "product_id", "category", "sub_category")
LINE_KEY = ("file_name", "line_no")
