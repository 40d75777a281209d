"""Profiles of the raw table and the delivered extracts, for tuning and triage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.dates import parse_order_date
from ordermart.functions.numbers import number_text, to_money, to_quantity
from ordermart.schemas import MONEY_TOTAL, RAW_COLUMNS, RAW_SCHEMA, TEXT_TARGETS
from ordermart.sources.tables import dedupe_lines, file_day

# Date-text shapes, tried in order; the first that matches names the shape.
DATE_SHAPES = (
    ("y-m-d", r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"),
    ("d-m-y", r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}\z"),
    ("m/d/y", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"),
)


def date_shape(c) -> F.Column:
    """Shape class of untrimmed date text."""
    expr = F.lit("other")
    for name, pattern in reversed(DATE_SHAPES):
        expr = F.when(c.rlike(pattern), F.lit(name)).otherwise(expr)
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(c == "", F.lit("empty"))
        .when(c.rlike(r"^ +\z"), F.lit("blank"))
        .when(~c.rlike("^[0-9]"), F.lit("not_digit_led"))
        .otherwise(expr)
    )


def date_text_profile(raw: DataFrame) -> DataFrame:
    """Rows and distinct non-NULL texts per date-text shape."""
    per_text = raw.groupBy("order_date").agg(F.count("*").alias("_rows"))
    return per_text.groupBy(date_shape(F.col("order_date")).alias("shape")).agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.count("order_date").alias("distinct_texts"),
    )


DATE_TEXT_PROFILE_SQL = """
SELECT CASE
    WHEN order_date IS NULL THEN 'null'
    WHEN order_date = '' THEN 'empty'
    WHEN regexp_full_match(order_date, ' +') THEN 'blank'
    WHEN NOT regexp_matches(order_date, '^[0-9]') THEN 'not_digit_led'
    WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN 'y-m-d'
    WHEN regexp_full_match(order_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN 'd-m-y'
    WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN 'm/d/y'
    ELSE 'other' END AS shape,
  COUNT(*) AS rows, COUNT(DISTINCT order_date) AS distinct_texts
FROM raw_orders GROUP BY 1
"""


def parse_order_dates(raw: DataFrame) -> DataFrame:
    """Each distinct non-NULL date text, its parsed date (lenient) and why none was given."""
    texts = raw.where(F.col("order_date").isNotNull()).select("order_date").distinct()
    parsed = parse_order_date(F.col("order_date"))
    status = (
        F.when(~F.col("order_date").rlike("^[0-9]"), F.lit("not_digit_led"))
        .when(parsed.isNull(), F.lit("invalid"))
        .otherwise(F.lit("parsed"))
    )
    return texts.select("order_date", parsed.alias("parsed"), status.alias("status"))


PARSE_ORDER_DATES_SQL = """
WITH t AS (SELECT DISTINCT order_date FROM raw_orders WHERE order_date IS NOT NULL),
p AS (
  SELECT order_date,
    CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
         THEN try_strptime(order_date, '%Y-%m-%d')::DATE END AS parsed
  FROM t
)
SELECT order_date, parsed,
  CASE WHEN NOT regexp_matches(order_date, '^[0-9]') THEN 'not_digit_led'
       WHEN parsed IS NULL THEN 'invalid' ELSE 'parsed' END AS status
FROM p
"""


def raw_null_profile(raw: DataFrame) -> DataFrame:
    """Per raw column: rows, NULLs, empty texts, blank texts and distinct non-NULL values.

    The table is unpivoted to (column, value) and counted per value first, so a
    value shared by many rows is combined on the map side.
    """
    cells = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
            for c in RAW_COLUMNS
        ]
    )
    per_value = (
        raw.select(F.inline(cells))
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("_n"))
    )
    is_text = F.col("column_name").isin(*TEXT_TARGETS)
    v = F.col("value")
    profile = per_value.groupBy("column_name").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(v.isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("nulls"),
        F.coalesce(F.sum(F.when(is_text & (v == ""), F.col("_n"))), F.lit(0)).cast("bigint").alias("empties"),
        F.coalesce(F.sum(F.when(is_text & v.rlike(r"^ +\z"), F.col("_n"))), F.lit(0)).cast("bigint").alias("blanks"),
        F.count("value").alias("distinct_values"),
    )
    columns = raw.sparkSession.createDataFrame([(c,) for c in RAW_COLUMNS], "column_name string")
    zero = F.lit(0).cast("bigint")
    return columns.join(profile, "column_name", "left").select(
        "column_name",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("rows", "nulls", "empties", "blanks", "distinct_values")],
    )


def _null_profile_sql() -> str:
    parts = []
    for f in RAW_SCHEMA.fields:
        c = f.name
        text = c in TEXT_TARGETS
        empties = f"COUNT(*) FILTER (WHERE {c} = '')" if text else "0"
        blanks = f"COUNT(*) FILTER (WHERE regexp_full_match({c}, ' +'))" if text else "0"
        parts.append(
            f"SELECT '{c}' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE {c} IS NULL) AS nulls, "
            f"CAST({empties} AS BIGINT) AS empties, CAST({blanks} AS BIGINT) AS blanks, "
            f"COUNT(DISTINCT {c}) AS distinct_values FROM raw_orders"
        )
    return "\nUNION ALL\n".join(parts)


RAW_NULL_PROFILE_SQL = _null_profile_sql()


def raw_exact_duplicates(raw: DataFrame) -> DataFrame:
    """Groups of raw rows equal in all ten columns (NULL equal to NULL) with two or more copies."""
    return (
        raw.groupBy(*RAW_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )


RAW_EXACT_DUPLICATES_SQL = f"""
SELECT {', '.join(RAW_COLUMNS)}, COUNT(*) AS copies
FROM raw_orders GROUP BY ALL HAVING COUNT(*) > 1
"""


def duplicate_order_ids(raw: DataFrame) -> DataFrame:
    """Ids on two or more raw rows, with their rows, distinct full rows and surplus."""
    per_row = (
        raw.where(F.col("order_id").isNotNull())
        .groupBy(*RAW_COLUMNS)
        .agg(F.count("*").alias("_n"))
    )
    return (
        per_row.groupBy("order_id")
        .agg(F.sum("_n").cast("bigint").alias("rows"), F.count("*").alias("distinct_rows"))
        .where(F.col("rows") > 1)
        .select("order_id", "rows", "distinct_rows", (F.col("rows") - 1).alias("surplus"))
    )


DUPLICATE_ORDER_IDS_SQL = f"""
WITH r AS (
  SELECT {', '.join(RAW_COLUMNS)}, COUNT(*) AS n FROM raw_orders WHERE order_id IS NOT NULL GROUP BY ALL
)
SELECT order_id, CAST(SUM(n) AS BIGINT) AS rows, COUNT(*) AS distinct_rows, CAST(SUM(n) - 1 AS BIGINT) AS surplus
FROM r GROUP BY order_id HAVING SUM(n) > 1
"""


def product_variant_conflicts(raw: DataFrame) -> DataFrame:
    """Products whose (category, sub_category) differs between raw rows."""
    variants = (
        raw.where(F.col("product_id").isNotNull())
        .groupBy("product_id", "category", "sub_category")
        .agg(F.count("*").alias("_n"))
    )
    return (
        variants.groupBy("product_id")
        .agg(F.count("*").alias("variants"), F.sum("_n").cast("bigint").alias("rows"))
        .where(F.col("variants") >= 2)
    )


PRODUCT_VARIANT_CONFLICTS_SQL = """
WITH v AS (
  SELECT product_id, category, sub_category, COUNT(*) AS n
  FROM raw_orders WHERE product_id IS NOT NULL GROUP BY ALL
)
SELECT product_id, COUNT(*) AS variants, CAST(SUM(n) AS BIGINT) AS rows
FROM v GROUP BY product_id HAVING COUNT(*) >= 2
"""


def pending_fact_rows(raw: DataFrame, fact: DataFrame) -> DataFrame:
    """Raw rows (repeats included) of non-NULL order ids the stored fact does not hold; further columns of ``raw`` stay."""
    loaded = fact.select(F.col("order_id").alias("_loaded_id")).distinct()
    return (
        raw.where(F.col("order_id").isNotNull())
        .join(loaded, F.col("order_id") == F.col("_loaded_id"), "left_anti")
        .select(*RAW_COLUMNS, *[c for c in raw.columns if c not in RAW_COLUMNS])
    )


PENDING_FACT_ROWS_SQL = """
SELECT r.* FROM raw_orders r
WHERE r.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_fact f WHERE f.order_id = r.order_id)
"""


def late_line_report(raw: DataFrame, fact: DataFrame) -> DataFrame:
    """Loaded orders whose raw lines outnumber their fact lines, with both amounts."""
    r = raw.groupBy("order_id").agg(F.count("*").alias("raw_rows"), F.sum("amount").alias("_raw_amount"))
    f = fact.groupBy("order_id").agg(F.count("*").alias("fact_rows"), F.sum("amount").alias("_fact_amount"))
    return (
        f.join(r, "order_id")
        .where(F.col("raw_rows") > F.col("fact_rows"))
        .select(
            "order_id",
            "raw_rows",
            "fact_rows",
            F.col("_raw_amount").cast(MONEY_TOTAL).alias("raw_amount"),
            F.col("_fact_amount").cast(MONEY_TOTAL).alias("fact_amount"),
        )
    )


LATE_LINE_REPORT_SQL = """
WITH r AS (SELECT order_id, COUNT(*) AS raw_rows, SUM(amount) AS raw_amount FROM raw_orders GROUP BY order_id),
f AS (SELECT order_id, COUNT(*) AS fact_rows, SUM(amount) AS fact_amount FROM order_fact GROUP BY order_id)
SELECT f.order_id, r.raw_rows, f.fact_rows, CAST(r.raw_amount AS DECIMAL(28,4)) AS raw_amount,
       CAST(f.fact_amount AS DECIMAL(28,4)) AS fact_amount
FROM f JOIN r ON f.order_id = r.order_id WHERE r.raw_rows > f.fact_rows
"""


def fact_integrity_check(fact: DataFrame, date_dim: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Seven integrity counts over the stored star schema.

    The fact is reduced to one row per (date_key, order_date) and per product_key
    before meeting the dimensions, so the joins see dimension-sized inputs.
    """
    by_date = fact.groupBy("date_key", "order_date").agg(F.count("*").alias("_n"))
    dates = date_dim.select(F.col("date_key").alias("_dk"), F.col("date").alias("_dim_date"), F.lit(True).alias("_in_dim"))
    d = by_date.join(dates, F.col("date_key") == F.col("_dk"), "left")
    key_set = F.col("date_key").isNotNull()
    mismatch = key_set & (
        F.col("order_date").isNull() | (F.col("_in_dim") & (F.col("order_date") != F.col("_dim_date")))
    )
    date_counts = d.agg(
        F.coalesce(F.sum(F.when(F.col("date_key").isNull(), F.col("_n"))), F.lit(0)).alias("null_date_key"),
        F.coalesce(F.sum(F.when(key_set & F.col("_in_dim").isNull(), F.col("_n"))), F.lit(0)).alias("dangling_date_key"),
        F.coalesce(F.sum(F.when(mismatch, F.col("_n"))), F.lit(0)).alias("date_mismatch"),
    )
    by_product = fact.groupBy("product_key").agg(F.count("*").alias("_n"))
    products = product_dim.select(F.col("product_key").alias("_pk"), F.lit(True).alias("_in_dim")).distinct()
    p = by_product.join(products, F.col("product_key") == F.col("_pk"), "left")
    product_counts = p.agg(
        F.coalesce(F.sum(F.when(F.col("product_key").isNull(), F.col("_n"))), F.lit(0)).alias("null_product_key"),
        F.coalesce(
            F.sum(F.when(F.col("product_key").isNotNull() & F.col("_in_dim").isNull(), F.col("_n"))), F.lit(0)
        ).alias("dangling_product_key"),
    )
    key_counts = fact.agg((F.count("*") - F.count_distinct("order_key")).alias("duplicate_order_key"))
    dim_counts = product_dim.agg(
        (F.count("product_id") - F.count_distinct("product_id")).alias("duplicate_product_id")
    )
    names = (
        "null_date_key", "null_product_key", "dangling_date_key", "dangling_product_key",
        "duplicate_order_key", "duplicate_product_id", "date_mismatch",
    )
    parts = {
        "null_date_key": date_counts, "dangling_date_key": date_counts, "date_mismatch": date_counts,
        "null_product_key": product_counts, "dangling_product_key": product_counts,
        "duplicate_order_key": key_counts, "duplicate_product_id": dim_counts,
    }
    rows = None
    for name in names:
        one = parts[name].select(F.lit(name).alias("check_name"), F.col(name).cast("bigint").alias("failing_count"))
        rows = one if rows is None else rows.unionByName(one)
    return rows


FACT_INTEGRITY_CHECK_SQL = """
SELECT 'null_date_key' AS check_name, COUNT(*) FILTER (WHERE date_key IS NULL) AS failing_count FROM order_fact
UNION ALL SELECT 'null_product_key', COUNT(*) FILTER (WHERE product_key IS NULL) FROM order_fact
UNION ALL SELECT 'dangling_date_key', COUNT(*) FROM order_fact f
  WHERE f.date_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM date_dim d WHERE d.date_key = f.date_key)
UNION ALL SELECT 'dangling_product_key', COUNT(*) FROM order_fact f
  WHERE f.product_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_dim p WHERE p.product_key = f.product_key)
UNION ALL SELECT 'duplicate_order_key', COUNT(*) - COUNT(DISTINCT order_key) FROM order_fact
UNION ALL SELECT 'duplicate_product_id', COUNT(product_id) - COUNT(DISTINCT product_id) FROM product_dim
UNION ALL SELECT 'date_mismatch', COUNT(*) FROM order_fact f LEFT JOIN date_dim d ON f.date_key = d.date_key
  WHERE f.date_key IS NOT NULL AND (f.order_date IS NULL OR (d.date IS NOT NULL AND f.order_date <> d.date))
"""


# ---- delivered extracts -------------------------------------------------------------


def coerce_line_values(details: DataFrame) -> DataFrame:
    """Each delivered line's amount, profit and quantity text with the loader's numbers."""
    d = dedupe_lines(details, "amount", "profit", "qty")
    return d.select(
        "file_name", "line_no", "amount", "profit", "qty",
        to_money(F.col("amount")).alias("amount_value"),
        to_money(F.col("profit")).alias("profit_value"),
        to_quantity(F.col("qty")).alias("quantity_value"),
    )


# DuckDB form of the loader's number rule, for oracle SQL over text cells.
def number_sql(c: str) -> str:
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN {t} END"


COERCE_LINE_VALUES_SQL = f"""
SELECT DISTINCT file_name, line_no, amount, profit, qty,
  TRY_CAST({number_sql('amount')} AS DECIMAL(18,4)) AS amount_value,
  TRY_CAST({number_sql('profit')} AS DECIMAL(18,4)) AS profit_value,
  COALESCE(TRY_CAST(trunc(TRY_CAST({number_sql('qty')} AS DOUBLE)) AS INTEGER), 0) AS quantity_value
FROM detail_extract
"""


def extract_value_profile(details: DataFrame) -> DataFrame:
    """Per delivered order-lines file: lines and the cells the loader would null or zero."""
    d = dedupe_lines(details, "amount", "profit", "qty", "product_id", "order_id")

    def bad(c: str):
        return number_text(F.col(c)).isNull()

    def empty(c: str):
        return F.col(c).isNull() | (F.col(c) == "")

    return d.groupBy("file_name").agg(
        F.count("*").alias("lines"),
        F.count_if(bad("amount")).alias("bad_amount"),
        F.count_if(bad("profit")).alias("bad_profit"),
        F.count_if(bad("qty")).alias("bad_qty"),
        F.count_if(empty("product_id")).alias("empty_product"),
        F.count_if(empty("order_id")).alias("empty_order"),
    )


EXTRACT_VALUE_PROFILE_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM detail_extract)
SELECT file_name, COUNT(*) AS lines,
  COUNT(*) FILTER (WHERE ({number_sql('amount')}) IS NULL) AS bad_amount,
  COUNT(*) FILTER (WHERE ({number_sql('profit')}) IS NULL) AS bad_profit,
  COUNT(*) FILTER (WHERE ({number_sql('qty')}) IS NULL) AS bad_qty,
  COUNT(*) FILTER (WHERE product_id IS NULL OR product_id = '') AS empty_product,
  COUNT(*) FILTER (WHERE order_id IS NULL OR order_id = '') AS empty_order
FROM d GROUP BY file_name
"""


def late_orders_in_extracts(orders: DataFrame, max_days: int = 30) -> DataFrame:
    """Delivered orders dated more than ``max_days`` before the file that carried them.

    Only text that is exactly ``yyyy-MM-dd`` naming a real day is read as a date.
    """
    o = dedupe_lines(orders, "order_id", "order_date")
    text = F.col("order_date")
    od = F.try_to_date(F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), text), "yyyy-MM-dd")
    late = F.datediff(file_day(F.col("file_name")), F.col("parsed_date"))
    return (
        o.select("file_name", "line_no", "order_id", od.alias("parsed_date"))
        .withColumn("days_late", late)
        .where(F.col("days_late") > max_days)
        .select("file_name", "line_no", "order_id", F.col("parsed_date").alias("order_date"), "days_late")
    )


LATE_ORDERS_IN_EXTRACTS_SQL = """
WITH o AS (SELECT DISTINCT file_name, line_no, order_id, order_date FROM order_extract),
p AS (
  SELECT file_name, line_no, order_id,
    CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_strptime(order_date, '%Y-%m-%d')::DATE END AS od,
    strptime(regexp_extract(file_name, '_([0-9]{8})_', 1), '%Y%m%d')::DATE AS fd
  FROM o
)
SELECT file_name, line_no, order_id, od AS order_date, CAST(fd - od AS INTEGER) AS days_late
FROM p WHERE od IS NOT NULL AND fd - od > 30
"""


def orphan_detail_lines(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Delivered lines whose order id is NULL or appears in no delivered orders file."""
    ids = orders.where(F.col("order_id").isNotNull()).select(F.col("order_id").alias("_oid")).distinct()
    return (
        dedupe_lines(details, "order_id")
        .join(ids, F.col("order_id") == F.col("_oid"), "left_anti")
        .select("file_name", "line_no", "order_id")
    )


ORPHAN_DETAIL_LINES_SQL = """
SELECT DISTINCT file_name, line_no, order_id FROM detail_extract d
WHERE d.order_id IS NULL OR NOT EXISTS (SELECT 1 FROM order_extract o WHERE o.order_id = d.order_id)
"""


def orders_without_lines(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Delivered orders rows whose order id is NULL or matches no delivered line."""
    ids = details.where(F.col("order_id").isNotNull()).select(F.col("order_id").alias("_did")).distinct()
    return (
        dedupe_lines(orders, "order_id")
        .join(ids, F.col("order_id") == F.col("_did"), "left_anti")
        .select("file_name", "line_no", "order_id")
    )


ORDERS_WITHOUT_LINES_SQL = """
SELECT DISTINCT file_name, line_no, order_id FROM order_extract o
WHERE o.order_id IS NULL OR NOT EXISTS (SELECT 1 FROM detail_extract d WHERE d.order_id = o.order_id)
"""


def resent_orders(orders: DataFrame) -> DataFrame:
    """Order ids delivered in two or more files, with rows and distinct text variants."""
    variant_cols = ("order_date", "customer_name", "sales_region", "state", "city")
    o = dedupe_lines(orders, "order_id", *variant_cols).where(
        F.col("order_id").isNotNull() & (F.col("order_id") != "")
    )
    variant = F.struct(*variant_cols)
    return (
        o.groupBy("order_id")
        .agg(
            F.count_distinct("file_name").alias("files"),
            F.count("*").alias("rows"),
            F.count_distinct(variant).alias("variants"),
        )
        .where(F.col("files") >= 2)
    )


RESENT_ORDERS_SQL = """
WITH o AS (SELECT DISTINCT * FROM order_extract WHERE order_id IS NOT NULL AND order_id <> ''),
v AS (SELECT order_id, COUNT(*) AS variants FROM (
        SELECT DISTINCT order_id, order_date, customer_name, sales_region, state, city FROM o) GROUP BY order_id)
SELECT o.order_id, COUNT(DISTINCT file_name) AS files, COUNT(*) AS rows, ANY_VALUE(v.variants) AS variants
FROM o JOIN v ON o.order_id = v.order_id
GROUP BY o.order_id HAVING COUNT(DISTINCT file_name) >= 2
"""
