"""Incremental and full star-schema loads, and the published profit view.

Each load computes its new rows from the stored tables, cuts their lineage
(surrogate-key assignment checkpoints them), then appends them. Because the new
rows no longer refer to the target table, writing them cannot change what they
are, and a rerun after a failure simply finds fewer rows to add.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ordermart.functions.dates import YMD_FORMAT
from ordermart.operators.customers import customer_rows
from ordermart.operators.star import KeyedRows, new_date_rows, new_fact_rows, new_product_rows
from ordermart.plans.warehouse import DIM_CUSTOMER, DIM_DATE, DIM_PRODUCT, FACT, PROFIT_VIEW, Warehouse


def pending_raw(wh: Warehouse) -> DataFrame:
    """Raw rows the marts may not reflect yet: loads committed after the star mark."""
    return wh.raw(committed_after=wh.star_mark())


def _append_keyed(wh: Warehouse, name: str, start: int, new: KeyedRows) -> int:
    """Reserve the new rows' keys, then append them (their lineage is already cut)."""
    if new.count == 0:
        return 0
    wh.reserve_keys(name, start, new.count)
    return wh.append(name, new.rows)


def load_dim_date(
    wh: Warehouse, strict: bool = False, raw: DataFrame | None = None,
    formats: Sequence[str] = (YMD_FORMAT,),
) -> int:
    """Add a calendar row for each parsed raw order date the dimension lacks."""
    raw = pending_raw(wh) if raw is None else raw
    start = wh.key_high(DIM_DATE)
    return _append_keyed(wh, DIM_DATE, start, new_date_rows(raw, wh.table(DIM_DATE), strict, start, formats))


def load_dim_product(wh: Warehouse, raw: DataFrame | None = None) -> int:
    """Add each raw product id the dimension lacks; stored rows never change."""
    raw = pending_raw(wh) if raw is None else raw
    start = wh.key_high(DIM_PRODUCT)
    return _append_keyed(wh, DIM_PRODUCT, start, new_product_rows(raw, wh.table(DIM_PRODUCT), start))


def load_dim_customer(wh: Warehouse, orders: DataFrame) -> int:
    """Bring the customer dimension up to date with the raw table and delivered ``orders``; known customers keep their keys. Returns how many are new."""
    rows = customer_rows(wh.raw(), orders, wh.table(DIM_CUSTOMER))
    wh.replace(DIM_CUSTOMER, rows.rows)
    return rows.count


def load_fact_orders(
    wh: Warehouse, strict: bool = False, raw: DataFrame | None = None,
    formats: Sequence[str] = (YMD_FORMAT,),
) -> int:
    """Append every raw line of order ids not yet in the fact, with both dimension keys."""
    raw = pending_raw(wh) if raw is None else raw
    start = wh.key_high(FACT)
    rows = new_fact_rows(raw, wh.table(FACT), wh.table(DIM_DATE), wh.table(DIM_PRODUCT), strict, start, formats)
    return _append_keyed(wh, FACT, start, rows)


@dataclass
class TableLoad:
    table_name: str
    rows_before: int
    rows_added: int

    @property
    def rows_after(self) -> int:
        return self.rows_before + self.rows_added


def load_star(
    wh: Warehouse, strict: bool = False, formats: Sequence[str] = (YMD_FORMAT,), raw: DataFrame | None = None,
) -> list[TableLoad]:
    """Load the date dimension, the product dimension, then the fact, in that order.

    The fact load sees both extended dimensions. Only raw loads committed
    since the last complete star load are read (all of them the first time);
    the mark advances once all three tables are written. A second run on the
    same raw table adds nothing, and a run that failed after a dimension write
    is completed by running again. ``raw`` may give these loads' rows with a ``load_no``: then all three tables
    grow as if each load had been followed by a star load of its own.
    """
    through = wh.latest_commit()
    mark = wh.star_mark()
    if mark is not None and (through is None or through <= mark):
        return [TableLoad(name, wh.count(name), 0) for name in (DIM_DATE, DIM_PRODUCT, FACT)]
    raw = wh.raw(committed_after=mark) if raw is None else raw
    out = []
    for name, step in (
        (DIM_DATE, lambda: load_dim_date(wh, strict, raw, formats)),
        (DIM_PRODUCT, lambda: load_dim_product(wh, raw)),
        (FACT, lambda: load_fact_orders(wh, strict, raw, formats)),
    ):
        before = wh.count(name)
        out.append(TableLoad(name, before, step()))
    wh.set_star_mark(through)
    return out


def load_report(spark, loads: list[TableLoad]) -> DataFrame:
    """The rows-before/added/after report of a star load as a DataFrame."""
    return spark.createDataFrame(
        [(t.table_name, t.rows_before, t.rows_added, t.rows_after) for t in loads],
        "table_name string, rows_before bigint, rows_added bigint, rows_after bigint",
    )


def rebuild_star(wh: Warehouse, strict: bool = False, formats: Sequence[str] = (YMD_FORMAT,)) -> list[TableLoad]:
    """Full refresh: empty the three marts, then load them from the whole raw table.

    Keys start again at 1, and late lines of already loaded orders are picked up.
    """
    for name in (FACT, DIM_PRODUCT, DIM_DATE):
        wh.truncate(name)
    wh.set_star_mark(None)
    return load_star(wh, strict, formats)


def max_fact_key(wh: Warehouse) -> int:
    """The highest order key used or reserved so far (0 for an empty fact)."""
    return wh.key_high(FACT)


def profit_view_sql(wh: Warehouse) -> str:
    """Spark SQL of the profit-by-sub-category view over the stored marts.

    The fact is summed per product first, so the join meets one row per product.
    """
    return f"""
SELECT p.sub_category, CAST(SUM(f.profit) AS DECIMAL(28,4)) AS total_profit
FROM (SELECT product_key, SUM(profit) AS profit FROM {wh.qualified(FACT)} GROUP BY product_key) f
LEFT JOIN {wh.qualified(DIM_PRODUCT)} p ON f.product_key = p.product_key
GROUP BY p.sub_category
ORDER BY total_profit DESC NULLS FIRST
"""


def publish_profit_view(wh: Warehouse) -> str:
    """Create or replace the view in the mart database; returns its qualified name.

    The view stores the query, not rows, so reading it reflects later loads.
    """
    name = wh.qualified(PROFIT_VIEW)
    wh.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {profit_view_sql(wh)}")
    return name
