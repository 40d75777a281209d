"""Reports over the stored star schema: profit, sales and order roll-ups.

Where a report joins the line-grain fact to a dimension, the fact is first
aggregated by the dimension key. Map-side partial aggregation collapses hot keys
(a best-selling product) before any shuffle, and the join then sees one row per
key instead of one per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.dates import calendar_columns
from ordermart.operators.conform import CONFORM_ORDERS_SQL
from ordermart.schemas import MONEY_TOTAL


def _money_total(c: str):
    return F.sum(c).cast(MONEY_TOTAL)


def _by_product(fact: DataFrame, *measures) -> DataFrame:
    return fact.groupBy("product_key").agg(*measures)


def profit_by_subcategory(fact: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Total profit per sub-category, highest first and NULL totals first.

    Facts without a product and products without a sub-category form one NULL group.
    """
    per_product = _by_product(fact, F.sum("profit").alias("_profit"))
    dim = product_dim.select("product_key", "sub_category")
    return (
        per_product.join(dim, "product_key", "left")
        .groupBy("sub_category")
        .agg(_money_total("_profit").alias("total_profit"))
        .orderBy(F.desc_nulls_first("total_profit"))
    )


PROFIT_BY_SUBCATEGORY_SQL = """
SELECT p.sub_category, CAST(SUM(f.profit) AS DECIMAL(28,4)) AS total_profit
FROM order_fact f LEFT JOIN product_dim p ON f.product_key = p.product_key
GROUP BY p.sub_category
ORDER BY total_profit DESC NULLS FIRST
"""


def profit_over_time(fact: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Lines, distinct orders, sales, profit and units per calendar month.

    Facts whose date key has no calendar row form one group with NULL year and month.
    """
    dim = date_dim.select("date_key", "year", "month")
    return (
        fact.join(dim, "date_key", "left")
        .groupBy("year", "month")
        .agg(
            F.count("*").alias("lines"),
            F.count_distinct("order_id").alias("orders"),
            _money_total("amount").alias("total_amount"),
            _money_total("profit").alias("total_profit"),
            F.sum("quantity").cast("bigint").alias("total_quantity"),
        )
    )


PROFIT_OVER_TIME_SQL = """
SELECT d.year, d.month, COUNT(*) AS lines, COUNT(DISTINCT f.order_id) AS orders,
       CAST(SUM(f.amount) AS DECIMAL(28,4)) AS total_amount,
       CAST(SUM(f.profit) AS DECIMAL(28,4)) AS total_profit,
       CAST(SUM(f.quantity) AS BIGINT) AS total_quantity
FROM order_fact f LEFT JOIN date_dim d ON f.date_key = d.date_key
GROUP BY d.year, d.month
"""


def share_by_category(fact: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Each category's total sales amount and its share of all categories' total.

    The grand total is a window over the grouped rows, one per category.
    """
    per_product = _by_product(fact, F.sum("amount").alias("_amount"))
    totals = (
        per_product.join(product_dim.select("product_key", "category"), "product_key", "left")
        .groupBy("category")
        .agg(_money_total("_amount").alias("total_amount"))
    )
    grand = F.sum("total_amount").over(Window.partitionBy())
    share = F.when(grand != 0, F.col("total_amount").cast("double") / grand.cast("double"))
    return totals.select("category", "total_amount", share.alias("share"))


SHARE_BY_CATEGORY_SQL = """
WITH t AS (
  SELECT p.category, CAST(SUM(f.amount) AS DECIMAL(28,4)) AS total_amount
  FROM order_fact f LEFT JOIN product_dim p ON f.product_key = p.product_key
  GROUP BY p.category
)
SELECT category, total_amount,
       CASE WHEN SUM(total_amount) OVER () <> 0
            THEN CAST(total_amount AS DOUBLE) / CAST(SUM(total_amount) OVER () AS DOUBLE) END AS share
FROM t
"""


def profit_by_region(fact: DataFrame) -> DataFrame:
    """Lines, sales and profit per stored region text; '' and NULL are separate groups."""
    return fact.groupBy("region").agg(
        F.count("*").alias("lines"),
        _money_total("amount").alias("total_amount"),
        _money_total("profit").alias("total_profit"),
    )


PROFIT_BY_REGION_SQL = """
SELECT region, COUNT(*) AS lines, CAST(SUM(amount) AS DECIMAL(28,4)) AS total_amount,
       CAST(SUM(profit) AS DECIMAL(28,4)) AS total_profit
FROM order_fact GROUP BY region
"""


def _by_date_and_product(fact: DataFrame) -> DataFrame:
    return fact.groupBy("date_key", "product_key").agg(
        F.count("*").alias("_lines"),
        F.sum("amount").alias("_amount"),
        F.sum("profit").alias("_profit"),
        F.sum("quantity").alias("_quantity"),
    )


def monthly_category_sales(fact: DataFrame, date_dim: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Lines, sales, profit and units per (year, month, category)."""
    dates = date_dim.select("date_key", "year", "month")
    return (
        _by_date_and_product(fact)
        .join(dates, "date_key", "left")
        .join(product_dim.select("product_key", "category"), "product_key", "left")
        .groupBy("year", "month", "category")
        .agg(
            F.sum("_lines").cast("bigint").alias("lines"),
            _money_total("_amount").alias("total_amount"),
            _money_total("_profit").alias("total_profit"),
            F.sum("_quantity").cast("bigint").alias("total_quantity"),
        )
    )


MONTHLY_CATEGORY_SALES_SQL = """
SELECT d.year, d.month, p.category, COUNT(*) AS lines,
       CAST(SUM(f.amount) AS DECIMAL(28,4)) AS total_amount,
       CAST(SUM(f.profit) AS DECIMAL(28,4)) AS total_profit,
       CAST(SUM(f.quantity) AS BIGINT) AS total_quantity
FROM order_fact f
LEFT JOIN date_dim d ON f.date_key = d.date_key
LEFT JOIN product_dim p ON f.product_key = p.product_key
GROUP BY d.year, d.month, p.category
"""


def quarterly_subcategory_profit(fact: DataFrame, date_dim: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Lines and profit per (year, quarter, sub-category)."""
    dates = date_dim.select("date_key", "year", "quarter")
    return (
        _by_date_and_product(fact)
        .join(dates, "date_key", "left")
        .join(product_dim.select("product_key", "sub_category"), "product_key", "left")
        .groupBy("year", "quarter", "sub_category")
        .agg(
            F.sum("_lines").cast("bigint").alias("lines"),
            _money_total("_profit").alias("total_profit"),
        )
    )


QUARTERLY_SUBCATEGORY_PROFIT_SQL = """
SELECT d.year, d.quarter, p.sub_category, COUNT(*) AS lines,
       CAST(SUM(f.profit) AS DECIMAL(28,4)) AS total_profit
FROM order_fact f
LEFT JOIN date_dim d ON f.date_key = d.date_key
LEFT JOIN product_dim p ON f.product_key = p.product_key
GROUP BY d.year, d.quarter, p.sub_category
"""


def top_products_by_profit(fact: DataFrame, product_dim: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest total profit; ties by product id.

    The limit runs as a distributed top-k: each partition keeps its best ``n``.
    """
    per_product = _by_product(fact.where(F.col("product_key").isNotNull()), F.sum("profit").alias("total_profit"))
    ranked = (
        per_product.where(F.col("total_profit").isNotNull())
        .join(product_dim.select("product_key", "product_id", "category", "sub_category"), "product_key")
        .orderBy(F.desc("total_profit"), F.asc("product_id"))
        .limit(n)
    )
    rank = F.row_number().over(Window.orderBy(F.desc("total_profit"), F.asc("product_id")))
    return ranked.select(
        rank.cast("int").alias("rank"),
        "product_id",
        "category",
        "sub_category",
        F.col("total_profit").cast(MONEY_TOTAL).alias("total_profit"),
    )


TOP_PRODUCTS_BY_PROFIT_SQL = """
WITH t AS (
  SELECT p.product_id, p.category, p.sub_category, SUM(f.profit) AS total_profit
  FROM order_fact f JOIN product_dim p ON f.product_key = p.product_key
  GROUP BY p.product_key, p.product_id, p.category, p.sub_category
  HAVING SUM(f.profit) IS NOT NULL
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_profit DESC, product_id) AS INTEGER) AS rank,
       product_id, category, sub_category, CAST(total_profit AS DECIMAL(28,4)) AS total_profit
FROM t ORDER BY rank LIMIT 10
"""


def customer_order_summary(fact: DataFrame) -> DataFrame:
    """Per stored customer text: orders, lines, sales, profit, first and last order date."""
    return fact.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count("*").alias("lines"),
        _money_total("amount").alias("total_amount"),
        _money_total("profit").alias("total_profit"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


CUSTOMER_ORDER_SUMMARY_SQL = """
SELECT customer_id, COUNT(DISTINCT order_id) AS orders, COUNT(*) AS lines,
       CAST(SUM(amount) AS DECIMAL(28,4)) AS total_amount,
       CAST(SUM(profit) AS DECIMAL(28,4)) AS total_profit,
       MIN(order_date) AS first_order_date, MAX(order_date) AS last_order_date
FROM order_fact GROUP BY customer_id
"""


def customer_retention(fact: DataFrame) -> DataFrame:
    """Customers by the month of their first order and the months since, with the size of their group and their profit.

    Customers are exact texts; lines without a customer or a date are left out. Lines are summed up by customer and month
    first, so a customer with very many orders is a few rows.
    """
    month = F.trunc("order_date", "month").alias("month")
    monthly = fact.where("customer_id is not null and order_date is not null").groupBy("customer_id", month).agg(F.sum("profit").alias("profit"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    groups = monthly.withColumn("cohort_month", first).groupBy("cohort_month", since).agg(
        F.count("*").alias("customers"), F.sum("profit").cast(MONEY_TOTAL).alias("total_profit"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return groups.select("cohort_month", "months_since", "customers", size.alias("cohort_size"), "total_profit")


CUSTOMER_RETENTION_SQL = """
WITH f AS (SELECT *, min(order_date) OVER (PARTITION BY customer_id) AS first FROM order_fact
           WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
g AS (SELECT date_trunc('month', first)::DATE AS cohort_month, datediff('month', first, order_date)::INTEGER AS months_since,
             COUNT(DISTINCT customer_id) AS customers, CAST(SUM(profit) AS DECIMAL(28,4)) AS total_profit
      FROM f GROUP BY ALL),
s AS (SELECT date_trunc('month', first)::DATE AS cohort_month, COUNT(DISTINCT customer_id) AS cohort_size FROM f GROUP BY ALL)
SELECT cohort_month, months_since, customers, cohort_size, total_profit FROM g JOIN s USING (cohort_month)
"""


def products_bought_together(fact: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Pairs of products with the orders that hold both, the orders that hold each, and their lift.

    A lift of 2 means twice as many common orders as chance would give. Lines without an order id or a product are left out, and a product
    counts once an order. The join that pairs products of an order is a plain one, so that Spark can split a very large order.
    """
    baskets = fact.where("order_id <> '' and product_key is not null").select("order_id", "product_key").distinct()
    orders = baskets.agg(F.count_distinct("order_id")).first()[0]
    a, b = (baskets.select("order_id", F.col("product_key").alias(f"product_key_{x}")) for x in "ab")
    together = a.join(b, "order_id").where("product_key_a < product_key_b").groupBy("product_key_a", "product_key_b").agg(
        F.count("*").alias("orders_together"))
    counts = baskets.groupBy("product_key").agg(F.count("*").alias("orders")).join(
        product_dim.select("product_key", "product_id"), "product_key", "left")
    for x in "ab":
        together = together.join(counts.select(*[F.col(c).alias(f"{c}_{x}") for c in counts.columns]), f"product_key_{x}")
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return together.select("product_key_a", "product_key_b", "product_id_a", "product_id_b", "orders_together", "orders_a", "orders_b",
                           (F.col("orders_together").cast("double") * F.lit(orders) / chance).alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH l AS (SELECT DISTINCT order_id, product_key FROM order_fact WHERE order_id <> '' AND product_key IS NOT NULL),
n AS (SELECT product_key, COUNT(*) AS orders FROM l GROUP BY 1),
t AS (SELECT a.product_key AS ka, b.product_key AS kb, COUNT(*) AS both_in
      FROM l a JOIN l b ON a.order_id = b.order_id AND a.product_key < b.product_key GROUP BY 1, 2)
SELECT ka, kb, pa.product_id, pb.product_id, both_in, na.orders, nb.orders,
       both_in::DOUBLE * (SELECT COUNT(DISTINCT order_id) FROM l) / (na.orders::DOUBLE * nb.orders)
FROM t JOIN n na ON na.product_key = ka JOIN n nb ON nb.product_key = kb
LEFT JOIN product_dim pa ON pa.product_key = ka LEFT JOIN product_dim pb ON pb.product_key = kb
"""


def order_totals(fact: DataFrame) -> DataFrame:
    """One row per order id: lines, units, sales, profit, earliest date, distinct customers."""
    return fact.groupBy("order_id").agg(
        F.count("*").alias("lines"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        _money_total("amount").alias("total_amount"),
        _money_total("profit").alias("total_profit"),
        F.min("order_date").alias("order_date"),
        F.count_distinct("customer_id").alias("customers"),
    )


ORDER_TOTALS_SQL = """
SELECT order_id, COUNT(*) AS lines, CAST(SUM(quantity) AS BIGINT) AS total_quantity,
       CAST(SUM(amount) AS DECIMAL(28,4)) AS total_amount,
       CAST(SUM(profit) AS DECIMAL(28,4)) AS total_profit,
       MIN(order_date) AS order_date, COUNT(DISTINCT customer_id) AS customers
FROM order_fact GROUP BY order_id
"""


def order_lines_wide(fact: DataFrame, date_dim: DataFrame, product_dim: DataFrame) -> DataFrame:
    """The fact with its date and product attributes, one row per fact row."""
    dates = date_dim.select("date_key", "year", "month", "quarter", "month_name")
    products = product_dim.select("product_key", "product_id", "category", "sub_category")
    return (
        fact.join(dates, "date_key", "left")
        .join(products, "product_key", "left")
        .select(
            "order_key", "order_id", "order_date", "customer_id", "region", "amount", "profit", "quantity",
            "year", "month", "quarter", "month_name", "product_id", "category", "sub_category",
        )
    )


ORDER_LINES_WIDE_SQL = """
SELECT f.order_key, f.order_id, f.order_date, f.customer_id, f.region, f.amount, f.profit, f.quantity,
       d.year, d.month, d.quarter, d.month_name, p.product_id, p.category, p.sub_category
FROM order_fact f
LEFT JOIN date_dim d ON f.date_key = d.date_key
LEFT JOIN product_dim p ON f.product_key = p.product_key
"""


def calendar_attributes(fact: DataFrame) -> DataFrame:
    """Calendar attributes of every distinct non-NULL order date in the fact."""
    d = F.col("date")
    dates = fact.where(F.col("order_date").isNotNull()).select(F.col("order_date").alias("date")).distinct()
    return dates.select("date", *[c.alias(n) for n, c in calendar_columns(d).items()])


CALENDAR_ATTRIBUTES_SQL = """
SELECT DISTINCT order_date AS date, CAST(year(order_date) AS INTEGER) AS year,
       CAST(month(order_date) AS INTEGER) AS month, CAST(day(order_date) AS INTEGER) AS day,
       CAST(quarter(order_date) AS INTEGER) AS quarter, strftime(order_date, '%b') AS month_name,
       rpad(strftime(order_date, '%A'), 9, ' ') AS day_name
FROM order_fact WHERE order_date IS NOT NULL
"""


#: The raw columns that the profit of a star built in memory needs.
PROFIT_COLUMNS = ("order_id", "profit", "product_id", "category", "sub_category")


def profit_by_subcategory_from_rows(raw: DataFrame) -> DataFrame:
    """Profit by sub-category of a star built in memory from raw rows, against empty marts.

    Facts are the rows with a non-NULL order id; each product id takes its
    smallest (category, sub_category) pair over all rows. Profits are summed per
    product and pair first: sums are hashed, whereas a minimum of texts would have all rows sorted.
    """
    is_fact = F.col("order_id").isNotNull()
    per_pair = raw.groupBy("product_id", "category", "sub_category").agg(
        F.sum(F.when(is_fact, F.col("profit"))).alias("_profit"), F.count_if(is_fact).alias("_facts"))
    per_product = per_pair.groupBy("product_id").agg(
        F.min(F.struct("category", "sub_category")).alias("_pair"), F.sum("_profit").alias("_profit"), F.sum("_facts").alias("_facts"))
    sub = F.when(F.col("product_id").isNotNull(), F.col("_pair.sub_category"))
    return (
        per_product.where(F.col("_facts") > 0)
        .groupBy(sub.alias("sub_category"))
        .agg(_money_total("_profit").alias("total_profit"))
        .orderBy(F.desc_nulls_first("total_profit"))
    )


PROFIT_BY_SUBCATEGORY_FROM_ROWS_SQL = """
WITH p AS (
  SELECT product_id, sub_category FROM (
    SELECT product_id, sub_category, row_number() OVER (
      PARTITION BY product_id ORDER BY category NULLS FIRST, sub_category NULLS FIRST) AS rn
    FROM conformed WHERE product_id IS NOT NULL
  ) WHERE rn = 1
)
SELECT p.sub_category, CAST(SUM(r.profit) AS DECIMAL(28,4)) AS total_profit
FROM conformed r LEFT JOIN p ON r.product_id = p.product_id
WHERE r.order_id IS NOT NULL
GROUP BY p.sub_category ORDER BY total_profit DESC NULLS FIRST
"""

PROFIT_BY_SUBCATEGORY_FROM_EXTRACTS_SQL = f"""
WITH conformed AS ({CONFORM_ORDERS_SQL})
SELECT * FROM ({PROFIT_BY_SUBCATEGORY_FROM_ROWS_SQL}) ORDER BY total_profit DESC NULLS FIRST
"""
