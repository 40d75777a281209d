"""Conforming delivered extracts into canonical typed raw rows.

Orders rows and order-line rows are paired on their order id text with a left
join: orders without lines keep one row with no line values, and lines without
an order are dropped. Cells are assigned to raw columns by each file's header.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.numbers import to_money, to_quantity
from ordermart.operators.headers import file_mappings, header_collisions
from ordermart.schemas import DETAIL_CELLS, ORDER_CELLS, ORDER_LEVEL_TARGETS, RAW_COLUMNS, RAW_SCHEMA
from ordermart.sources.tables import dedupe_lines, file_day

# The standard headers' assignment of extract columns to raw columns.
STANDARD_ORDER_COLUMNS = {
    "order_id": "order_id",
    "order_date": "order_date",
    "customer_id": "customer_name",
    "region": "sales_region",
}
STANDARD_DETAIL_COLUMNS = {
    "amount": "amount",
    "profit": "profit",
    "quantity": "qty",
    "product_id": "product_id",
    "category": "category",
    "sub_category": "sub_category",
}


def typed_raw_row(values: Mapping[str, Column]) -> list[Column]:
    """Canonical raw columns from text values; a missing target is NULL.

    Text columns are kept as delivered; amount and profit become money and
    quantity an integer truncated toward zero (0 when absent or unparsable).
    """
    out = []
    for field in RAW_SCHEMA.fields:
        v = values.get(field.name, F.lit(None).cast("string"))
        if field.name in ("amount", "profit"):
            v = to_money(v, field.dataType.simpleString())
        elif field.name == "quantity":
            v = to_quantity(v)
        out.append(v.alias(field.name))
    return out


def merge_order_details(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Pair each delivered orders row with the order-line rows of its order id.

    Both sides are first reduced to one row per (file_name, line_no). Order ids
    compare as exact text; NULL matches nothing. Returns the identities of the
    two source rows and the orders row's order id.
    """
    o = dedupe_lines(orders, "order_id").select(
        F.col("file_name").alias("order_file"), F.col("line_no").alias("order_line"), "order_id"
    )
    d = dedupe_lines(details, "order_id").select(
        F.col("file_name").alias("detail_file"),
        F.col("line_no").alias("detail_line"),
        F.col("order_id").alias("_detail_order_id"),
    )
    return o.join(d, o["order_id"] == d["_detail_order_id"], "left").select(
        "order_file", "order_line", "detail_file", "detail_line", "order_id"
    )


def paired_standard_rows(orders: DataFrame, details: DataFrame, columns: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """Orders left-joined to lines under the standard headers, with the detail file kept.

    Columns: the order id and the wanted ones of the ten text values, named by their raw target, plus ``detail_file``
    (NULL for an orders row without lines). Values not wanted don't take part in any shuffle.
    """
    order_cells = {dst: src for dst, src in STANDARD_ORDER_COLUMNS.items() if dst == "order_id" or dst in columns}
    detail_cells = {dst: src for dst, src in STANDARD_DETAIL_COLUMNS.items() if dst in columns}
    o = dedupe_lines(orders, *order_cells.values()).select(*[F.col(src).alias(dst) for dst, src in order_cells.items()])
    d = dedupe_lines(details, "order_id", *detail_cells.values()).select(
        F.col("order_id").alias("_d_order_id"),
        F.col("file_name").alias("detail_file"),
        *[F.col(src).alias(dst) for dst, src in detail_cells.items()],
    )
    return o.join(d, o["order_id"] == d["_d_order_id"], "left").drop("_d_order_id")


def conform_orders(orders: DataFrame, details: DataFrame, columns: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """Canonical typed raw rows, or only some ``columns`` of them, from extracts that carry the standard headers."""
    p = paired_standard_rows(orders, details, columns)
    return p.select(*typed_raw_row({c: F.col(c) for c in columns})).select(*columns)


@dataclass
class ConformedBatch:
    """Rows a delivery would append, and the files left out for colliding headers."""

    rows: DataFrame
    quarantined: DataFrame


def side_values(
    extract: DataFrame, mappings: DataFrame, cells: tuple[str, ...], prefix: str, dedupe: bool = True
) -> DataFrame:
    """Attach each file's mapping and pick, per target, the cell at its position.

    An extract holds its cells in named columns (``cells``) or in one array column
    named ``cells``. Without a ``line_no`` its lines can't be told from copies: each is there once, and all are kept. Rows of files whose headers collide are dropped. Output columns carry
    ``prefix``: the file, its day, its landing time, the line number, each target's value and
    whether the file supplies it, and the pairing key (NULL if the file has none).
    """
    if "cells" in extract.columns:
        cells, arr = ("cells",), F.col("cells")
    else:
        arr = F.array(*[F.col(c) for c in cells])
    numbered = "line_no" in extract.columns
    cols = [
        F.col("file_name").alias(f"{prefix}file"),
        file_day(F.col("file_name")).alias(f"{prefix}day"),
        F.col("received_at").alias(f"{prefix}ts"),
        (F.col("line_no") if numbered else F.lit(None).cast("int")).alias(f"{prefix}line"),
    ]
    for t in RAW_COLUMNS:
        cols.append(F.try_element_at(arr, F.col(f"pos_{t}")).alias(f"{prefix}{t}"))
        cols.append(F.col(f"pos_{t}").isNotNull().alias(f"{prefix}has_{t}"))
    cols.append(F.when(F.col("key_pos").isNotNull(), F.try_element_at(arr, F.col("key_pos"))).alias(f"{prefix}key"))
    rows = dedupe_lines(extract, "received_at", *cells) if dedupe and numbered else extract
    return (
        rows.join(mappings, "file_name", "left")
        .where(~F.coalesce(F.col("collides"), F.lit(False)))
        .select(*cols)
    )


def pair_values() -> list[Column]:
    """Typed raw columns of orders-side (``o_``) values left-joined to lines-side (``d_``) values.

    For a target both files supply, order-level targets come from the orders
    file and line-level targets from the lines file.
    """
    values = {}
    for t in RAW_COLUMNS:
        o_val, d_val = F.col(f"o_{t}"), F.col(f"d_{t}")
        o_has, d_has = F.col(f"o_has_{t}"), F.coalesce(F.col(f"d_has_{t}"), F.lit(False))
        if t in ORDER_LEVEL_TARGETS:
            values[t] = F.when(o_has, o_val).otherwise(d_val)
        else:
            values[t] = F.when(d_has, d_val).otherwise(o_val)
    return typed_raw_row(values)


def latest_orders(orders: DataFrame) -> DataFrame:
    """Orders-side rows (``o_`` values) with only the latest copy of each order id.

    The latest landed last; among files that landed together the one with the greatest name counts, and in it the
    last line. Rows whose order id is NULL or '' are nobody's copies and all stay.
    """
    order = ["o_ts", "o_file", "o_line"]
    values = [c for c in orders.columns if c not in order]
    named = F.coalesce(F.col("o_order_id"), F.lit("")) != ""
    latest = orders.where(named).groupBy(F.col("o_order_id").alias("id")).agg(F.max(F.struct(*order, *values)).alias("latest"))
    return latest.select("latest.*").unionByName(orders.where(~named))


def conform_extracts(
    orders: DataFrame,
    details: DataFrame,
    headers: DataFrame,
    overrides: Mapping[str, str | None] | None = None,
    pair_by_day: bool = False,
    landing_gap_days: int | None = None,
    latest_only: bool = False,
) -> ConformedBatch:
    """Rows a delivery of extracts gives, naming cells by each file's own header.

    A file recorded twice counts once. Files whose headers map two positions onto
    one target load nothing and are listed in ``quarantined``. Orders and lines
    pair only when both files have a pairing-key header and the key cells are
    equal text. For a target supplied by both files of a pair, order-level
    targets come from the orders file and line-level targets from the lines file.

    With ``pair_by_day`` orders and lines pair only when their files carry the
    same day in their names (as when each day's delivery is loaded on its own),
    and the rows get a ``load_day`` column: the day of the orders file. With
    ``landing_gap_days`` they pair only when their files landed at most that
    many days apart (the batch form of a streaming ingest's allowed lateness). With
    ``latest_only`` an order that was sent again counts once, as it was sent last, with the lines of all files.
    """
    mappings = file_mappings(headers, RAW_COLUMNS, overrides)
    o = side_values(orders, mappings, ORDER_CELLS, "o_")
    if latest_only:
        o = latest_orders(o)
    d = side_values(details, mappings, DETAIL_CELLS, "d_")
    cond = o["o_key"] == d["d_key"]
    if pair_by_day:
        cond = cond & (o["o_day"] == d["d_day"])
    if landing_gap_days is not None:
        gap = F.expr(f"INTERVAL {int(landing_gap_days)} DAYS")
        cond = cond & (d["d_ts"] >= o["o_ts"] - gap) & (d["d_ts"] <= o["o_ts"] + gap)
    paired = o.join(d, cond, "left")
    extra = [F.col("o_day").alias("load_day")] if pair_by_day else []
    rows = paired.select(*pair_values(), *extra)
    quarantined = header_collisions(headers, overrides)
    return ConformedBatch(rows=rows, quarantined=quarantined)


def _number_sql(c: str) -> str:
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN {t} END"


# DuckDB statements of the standard-header pairing and conforming.
MERGE_ORDER_DETAILS_SQL = """
WITH o AS (SELECT DISTINCT file_name, line_no, order_id FROM order_extract),
d AS (SELECT DISTINCT file_name, line_no, order_id FROM detail_extract)
SELECT o.file_name AS order_file, o.line_no AS order_line, d.file_name AS detail_file, d.line_no AS detail_line,
       o.order_id
FROM o LEFT JOIN d ON o.order_id = d.order_id
"""
CONFORM_ORDERS_SQL = f"""
WITH o AS (SELECT DISTINCT * FROM order_extract), d AS (SELECT DISTINCT * FROM detail_extract)
SELECT o.order_id, o.order_date, o.customer_name AS customer_id, o.sales_region AS region,
       TRY_CAST({_number_sql('d.amount')} AS DECIMAL(18,4)) AS amount,
       TRY_CAST({_number_sql('d.profit')} AS DECIMAL(18,4)) AS profit,
       COALESCE(TRY_CAST(trunc(TRY_CAST({_number_sql('d.qty')} AS DOUBLE)) AS INTEGER), 0) AS quantity,
       d.product_id, d.category, d.sub_category
FROM o LEFT JOIN d ON o.order_id = d.order_id
"""
DQ_REPORT_BY_FILE_SQL = f"""
WITH o AS (SELECT DISTINCT * FROM order_extract), d AS (SELECT DISTINCT * FROM detail_extract),
r AS (
  SELECT d.file_name, o.order_date,
         TRY_CAST({_number_sql('d.amount')} AS DECIMAL(18,4)) AS amount,
         TRY_CAST({_number_sql('d.profit')} AS DECIMAL(18,4)) AS profit
  FROM o JOIN d ON o.order_id = d.order_id
)
SELECT file_name, 'null_order_date' AS check_name, COUNT(*) FILTER (WHERE nullif(trim(order_date), '') IS NULL) AS failing_count FROM r GROUP BY 1
UNION ALL SELECT file_name, 'negative_amount', COUNT(*) FILTER (WHERE amount < 0) FROM r GROUP BY 1
UNION ALL SELECT file_name, 'negative_profit', COUNT(*) FILTER (WHERE profit < -10000) FROM r GROUP BY 1
UNION ALL SELECT file_name, 'profit_ratio_gt_5', COUNT(*) FILTER (WHERE amount > 0 AND profit > 5 * amount) FROM r GROUP BY 1
"""
