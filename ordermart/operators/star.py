"""Rows an incremental star-schema load adds: new dates, new products, new facts.

Stored rows are never changed: each function returns only the rows to append,
with surrogate keys above the stored maximum. Dimensions are insert-if-absent on
their natural key; the fact is incremental by order id, so every raw line of an
order not yet loaded goes in and late lines of a loaded order do not.

Raw rows may carry a ``load_no``. Then the new rows and their keys are those that one
star load after each raw load, in the order of these numbers, would have given.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.dates import YMD_FORMAT, calendar_columns, parse_order_date
from ordermart.operators.keys import assign_keys_counted
from ordermart.schemas import DATE_DIM_SCHEMA, FACT_SCHEMA, PRODUCT_DIM_SCHEMA
from ordermart.session import scratch_path


@dataclass
class KeyedRows:
    """Rows to append, already keyed (their lineage cut), and how many there are."""

    rows: DataFrame
    count: int


def max_key(table: DataFrame, key: str) -> int:
    """The largest stored key, 0 for an empty table (one scalar to the driver)."""
    value = table.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0


def _first_load(raw: DataFrame) -> list[Column]:
    """The number of the first load in a group of raw rows, if loads are numbered."""
    return [F.min("load_no").alias("load_no")] if "load_no" in raw.columns else []


def _by_load(rows: DataFrame) -> list[Column]:
    return [F.col("load_no")] if "load_no" in rows.columns else []


def first_load_lines(raw: DataFrame) -> DataFrame:
    """Raw rows with an order id that came with the first load of their order; what later loads bring of it is late."""
    raw = raw.where(F.col("order_id").isNotNull())
    return raw.join(raw.groupBy("order_id").agg(*_first_load(raw)), ["order_id", "load_no"], "left_semi")


def observed_dates(raw: DataFrame, strict: bool = False, formats: Sequence[str] = (YMD_FORMAT,)) -> DataFrame:
    """Distinct parsed order dates of raw rows, with the first load of each if loads are numbered.

    Distinct texts are taken before parsing, so each spelling is parsed once.
    """
    first = _first_load(raw)
    texts = raw.groupBy("order_date").agg(*first) if first else raw.select("order_date").distinct()
    dates = texts.withColumn("date", parse_order_date(F.col("order_date"), strict, formats)).drop("order_date").where("date is not null")
    return dates.groupBy("date").agg(*first) if first else dates.distinct()


def _start(table: DataFrame, key: str, start_after: int | None) -> int:
    return max_key(table, key) if start_after is None else start_after


def new_date_rows(
    raw: DataFrame, date_dim: DataFrame, strict: bool = False, start_after: int | None = None,
    formats: Sequence[str] = (YMD_FORMAT,),
) -> KeyedRows:
    """Calendar rows for observed dates the dimension lacks; gaps are not filled.

    Keys continue above ``start_after`` (by default the stored maximum).
    """
    stored = date_dim.select("date")
    fresh = observed_dates(raw, strict, formats).join(stored, "date", "left_anti")
    keyed, n = assign_keys_counted(
        fresh, [*_by_load(fresh), F.col("date")], "date_key", _start(date_dim, "date_key", start_after))
    attrs = calendar_columns(F.col("date"))
    rows = keyed.select("date_key", "date", *[attrs[c].alias(c) for c in DATE_DIM_SCHEMA.names[2:]])
    return KeyedRows(rows, n)


def product_candidates(raw: DataFrame) -> DataFrame:
    """One row per non-NULL product id with its smallest (category, sub_category) pair.

    ``min`` over the pair as a struct compares category first, NULL before text,
    so the pair is one that occurs; two separate minimums could invent one.
    If loads are numbered, only rows of a product's first load count, and its number is given too.
    """
    return (
        raw.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.min(F.struct(*_by_load(raw), "category", "sub_category")).alias("_pair"))
        .select("product_id", "_pair.*")
    )


def new_product_rows(raw: DataFrame, product_dim: DataFrame, start_after: int | None = None) -> KeyedRows:
    """Dimension rows for product ids not yet stored, keyed in product-id order."""
    fresh = product_candidates(raw).join(product_dim.select("product_id"), "product_id", "left_anti")
    start = _start(product_dim, "product_key", start_after)
    keyed, n = assign_keys_counted(fresh, [*_by_load(fresh), F.col("product_id")], "product_key", start)
    return KeyedRows(keyed.select(*PRODUCT_DIM_SCHEMA.names), n)


def fact_lines(
    raw: DataFrame, date_dim: DataFrame, product_dim: DataFrame, strict: bool = False,
    formats: Sequence[str] = (YMD_FORMAT,),
) -> DataFrame:
    """Raw lines with parsed date and both dimension keys, before key assignment."""
    dates = date_dim.select(F.col("date").alias("order_date"), "date_key")
    products = product_dim.select("product_id", "product_key")
    return (
        raw.withColumn("order_date", parse_order_date(F.col("order_date"), strict, formats))
        .join(dates, "order_date", "left")
        .join(products, "product_id", "left")
        .select(
            "order_id", "order_date", "date_key", "product_key", "customer_id", "region",
            "amount", "profit", F.coalesce(F.col("quantity"), F.lit(0)).alias("quantity"), *_by_load(raw),
        )
    )


def stored_order_ids(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """The distinct order ids of ``rows`` that ``stored`` holds too.

    The ids asked for are written first, so that the planner knows their size: a day's few ids are broadcast to
    the scan of the stored column, which is then not shuffled; very many are joined by a shuffle.
    """
    path = scratch_path(rows.sparkSession, "order_ids")
    rows.where(F.col("order_id").isNotNull()).select("order_id").distinct().write.parquet(path)
    asked = rows.sparkSession.read.schema("order_id string").parquet(path)
    return stored.select("order_id").join(asked, "order_id", "left_semi").distinct()


def new_fact_rows(
    raw: DataFrame,
    fact: DataFrame,
    date_dim: DataFrame,
    product_dim: DataFrame,
    strict: bool = False,
    start_after: int | None = None,
    formats: Sequence[str] = (YMD_FORMAT,),
) -> KeyedRows:
    """Fact rows for every raw line of an order id the fact does not hold yet.

    Orders that the fact holds go first, so the dimension lookups only see new lines.
    ``order_key`` follows the nine other columns in table order, NULLs first.
    """
    fresh = raw.where(F.col("order_id").isNotNull()).join(stored_order_ids(raw, fact), "order_id", "left_anti")
    if "load_no" in raw.columns:
        fresh = first_load_lines(fresh)
    lines = fact_lines(fresh, date_dim, product_dim, strict, formats)
    order = [*_by_load(lines), *[F.col(c).asc_nulls_first() for c in FACT_SCHEMA.names[1:]]]
    keyed, n = assign_keys_counted(lines, order, "order_key", _start(fact, "order_key", start_after))
    return KeyedRows(keyed.select(*FACT_SCHEMA.names), n)


# DuckDB statements of the loads over the stored tables, each giving the whole
# table after the load. The date rule: digit-led y-m-d text naming a real day.
_PARSED_DATE_SQL = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
    "THEN try_strptime({c}, '%Y-%m-%d')::DATE END"
)
_CALENDAR_SQL = (
    "CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, "
    "CAST(day(date) AS INTEGER) AS day, CAST(quarter(date) AS INTEGER) AS quarter, "
    "strftime(date, '%b') AS month_name, rpad(strftime(date, '%A'), 9, ' ') AS day_name"
)
_NEW_DATES_SQL = f"""
new_dates AS (
  SELECT DISTINCT {_PARSED_DATE_SQL.format(c='order_date')} AS date FROM raw_orders
),
dim_date AS (
  SELECT * FROM date_dim
  UNION ALL
  SELECT (SELECT COALESCE(MAX(date_key), 0) FROM date_dim) + row_number() OVER (ORDER BY date) AS date_key,
         date, {_CALENDAR_SQL}
  FROM new_dates n
  WHERE date IS NOT NULL AND NOT EXISTS (SELECT 1 FROM date_dim d WHERE d.date = n.date)
)"""
_NEW_PRODUCTS_SQL = """
candidates AS (
  SELECT product_id, category, sub_category FROM (
    SELECT product_id, category, sub_category,
           row_number() OVER (PARTITION BY product_id ORDER BY category NULLS FIRST, sub_category NULLS FIRST) AS rn
    FROM raw_orders WHERE product_id IS NOT NULL
  ) WHERE rn = 1
),
dim_product AS (
  SELECT * FROM product_dim
  UNION ALL
  SELECT (SELECT COALESCE(MAX(product_key), 0) FROM product_dim) + row_number() OVER (ORDER BY product_id),
         product_id, category, sub_category
  FROM candidates c WHERE NOT EXISTS (SELECT 1 FROM product_dim p WHERE p.product_id = c.product_id)
)"""
_FACT_ORDER_SQL = ", ".join(
    f"{c} NULLS FIRST"
    for c in ("order_id", "order_date", "date_key", "product_key", "customer_id", "region", "amount", "profit", "quantity")
)

LOAD_DIM_DATE_SQL = f"WITH {_NEW_DATES_SQL} SELECT * FROM dim_date"
LOAD_DIM_PRODUCT_SQL = f"WITH {_NEW_PRODUCTS_SQL} SELECT * FROM dim_product"
LOAD_FACT_ORDERS_SQL = f"""
WITH {_NEW_DATES_SQL}, {_NEW_PRODUCTS_SQL},
new_facts AS (
  SELECT r.order_id, {_PARSED_DATE_SQL.format(c='r.order_date')} AS order_date, d.date_key, p.product_key,
         r.customer_id, r.region, r.amount, r.profit, COALESCE(r.quantity, 0) AS quantity
  FROM raw_orders r
  LEFT JOIN dim_date d ON d.date = {_PARSED_DATE_SQL.format(c='r.order_date')}
  LEFT JOIN dim_product p ON p.product_id = r.product_id
  WHERE r.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_fact f WHERE f.order_id = r.order_id)
)
SELECT * FROM order_fact
UNION ALL
SELECT (SELECT COALESCE(MAX(order_key), 0) FROM order_fact) + row_number() OVER (ORDER BY {_FACT_ORDER_SQL}), *
FROM new_facts
"""
_REBUILD_SQL = f"""
WITH parsed AS (
  SELECT *, <order date> AS od FROM raw_orders
),
dates AS (SELECT od, dense_rank() OVER (ORDER BY od) AS date_key FROM (SELECT DISTINCT od FROM parsed WHERE od IS NOT NULL)),
products AS (
  SELECT product_id, dense_rank() OVER (ORDER BY product_id) AS product_key
  FROM (SELECT DISTINCT product_id FROM raw_orders WHERE product_id IS NOT NULL)
),
facts AS (
  SELECT r.order_id, r.od AS order_date, d.date_key, p.product_key, r.customer_id, r.region, r.amount, r.profit,
         COALESCE(r.quantity, 0) AS quantity
  FROM parsed r LEFT JOIN dates d ON d.od = r.od LEFT JOIN products p ON p.product_id = r.product_id
  WHERE r.order_id IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY {_FACT_ORDER_SQL}) AS BIGINT) AS order_key, * FROM facts
"""
REBUILD_STAR_SQL = _REBUILD_SQL.replace("<order date>", _PARSED_DATE_SQL.format(c="order_date"))
REBUILD_STAR_DATE_FORMATS_SQL = _REBUILD_SQL.replace("<order date>", """CASE
    WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(order_date, '%Y-%m-%d')::DATE
    WHEN regexp_full_match(order_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(order_date, '%d-%m-%Y')::DATE
    WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(order_date, '%m/%d/%Y')::DATE
  END""")
_ORDER_VALUES = "order_id, order_date, date_key, product_key, customer_id, region, amount, profit, quantity"
_SAME_LINE_SQL = " AND ".join(f"s.{c} IS NOT DISTINCT FROM w.{c}" for c in [*_ORDER_VALUES.split(", "), "copy"])
REFRESH_STAR_SQL = f"""
WITH {_NEW_DATES_SQL}, {_NEW_PRODUCTS_SQL},
lines AS (
  SELECT r.order_id, d.date AS order_date, d.date_key, p.product_key, r.customer_id, r.region, r.amount, r.profit,
         COALESCE(r.quantity, 0) AS quantity
  FROM raw_orders r
  LEFT JOIN dim_date d ON d.date = {_PARSED_DATE_SQL.format(c='r.order_date')}
  LEFT JOIN dim_product p ON p.product_id = r.product_id
  WHERE r.order_id IS NOT NULL
),
w AS (SELECT *, row_number() OVER (PARTITION BY {_ORDER_VALUES}) AS copy FROM lines),
s AS (SELECT *, row_number() OVER (PARTITION BY {_ORDER_VALUES} ORDER BY order_key) AS copy FROM order_fact),
missing AS (SELECT * EXCLUDE (copy) FROM w WHERE NOT EXISTS (SELECT 1 FROM s WHERE {_SAME_LINE_SQL}))
SELECT * EXCLUDE (copy) FROM s
WHERE order_id NOT IN (SELECT order_id FROM raw_orders WHERE order_id IS NOT NULL) OR EXISTS (SELECT 1 FROM w WHERE {_SAME_LINE_SQL})
UNION ALL
SELECT (SELECT COALESCE(MAX(order_key), 0) FROM order_fact) + row_number() OVER (ORDER BY {_FACT_ORDER_SQL}), * FROM missing
"""
STREAM_LOAD_STAR_SQL = f"""
SELECT order_id, {_PARSED_DATE_SQL.format(c='order_date')} AS order_date, product_id, customer_id, region, amount, profit,
       COALESCE(quantity, 0) AS quantity
FROM raw_orders WHERE order_id IS NOT NULL
"""
