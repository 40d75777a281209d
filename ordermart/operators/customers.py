"""The customer dimension: one row per customer, however the name is typed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.text import strip_white
from ordermart.operators.keys import assign_keys_counted
from ordermart.operators.star import KeyedRows, max_key
from ordermart.schemas import CUSTOMER_DIM_SCHEMA
from ordermart.sources.tables import dedupe_lines


def customer_name_key(name: Column) -> Column:
    """What spellings of one customer share: white space and case don't count, accents do. NULL for NULL and blank names."""
    return F.nullif(F.lower(F.regexp_replace(strip_white(name), r"\s+", " ")), F.lit(""))


def customers(raw: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers of the raw table and of delivered orders: name_key, customer_name, spellings, state and city.

    The name is the spelling on most rows, ties to the smallest. State and city come together from the customer's latest
    delivered order that has both. Spellings are counted before they meet, so a customer with very many orders is a few rows.
    """
    delivered = dedupe_lines(orders, "received_at", "customer_name", "state", "city")
    names = raw.select(F.col("customer_id").alias("name")).unionAll(delivered.select("customer_name"))
    counted = names.groupBy("name").agg(F.count("*").alias("n")).withColumn("name_key", customer_name_key(F.col("name")))
    spelled = counted.where("name_key is not null").groupBy("name_key").agg(
        F.min(F.struct(-F.col("n"), "name")).alias("most"), F.array_sort(F.collect_list("name")).alias("spellings"))
    state, city = (F.nullif(strip_white(F.col(c)), F.lit("")).alias(c) for c in ("state", "city"))
    placed = delivered.select("received_at", "file_name", "line_no", customer_name_key(F.col("customer_name")).alias("name_key"), state, city)
    latest = placed.where("name_key is not null and state is not null and city is not null").groupBy("name_key").agg(
        F.max(F.struct("received_at", "file_name", "line_no", "state", "city")).alias("latest"))
    return spelled.join(latest, "name_key", "left").select(
        "name_key", F.col("most.name").alias("customer_name"), "spellings", "latest.state", "latest.city")


def customer_rows(raw: DataFrame, orders: DataFrame, stored: DataFrame) -> KeyedRows:
    """The whole dimension as of now: known customers keep the keys they have in ``stored``, new ones take keys above them."""
    now = customers(raw, orders)
    known = stored.select(customer_name_key(F.col("customer_name")).alias("name_key"), "customer_key")
    both = now.join(known, "name_key", "left").checkpoint()
    new, added = assign_keys_counted(both.where("customer_key is null").drop("customer_key"), [F.col("name_key")], "customer_key",
                                     max_key(stored, "customer_key"))
    columns = CUSTOMER_DIM_SCHEMA.names
    return KeyedRows(both.where("customer_key is not null").select(columns).unionByName(new.select(columns)), added)


_NAME_KEY_SQL = r"nullif(lower(regexp_replace(regexp_replace({c}, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '')"
CUSTOMERS_SQL = rf"""
WITH d AS (SELECT DISTINCT file_name, line_no, received_at, customer_name, state, city FROM order_extract),
n AS (SELECT name, {_NAME_KEY_SQL.format(c='name')} AS k, COUNT(*) AS n
      FROM (SELECT customer_id AS name FROM raw_orders UNION ALL SELECT customer_name FROM d) GROUP BY name),
p AS (SELECT {_NAME_KEY_SQL.format(c='customer_name')} AS k, nullif(regexp_replace(state, '^\s+|\s+$', '', 'g'), '') AS state,
             nullif(regexp_replace(city, '^\s+|\s+$', '', 'g'), '') AS city, received_at, file_name, line_no FROM d),
l AS (SELECT k, state, city FROM p WHERE state IS NOT NULL AND city IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY k ORDER BY received_at DESC, file_name DESC, line_no DESC) = 1)
SELECT first(name ORDER BY n DESC, name) AS customer_name, list(name ORDER BY name) AS spellings, any_value(l.state) AS state, any_value(l.city) AS city
FROM n LEFT JOIN l USING (k) WHERE k IS NOT NULL GROUP BY k
"""
