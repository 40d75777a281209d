"""Each report and profile against its DuckDB statement, on a scale folder and the odd rows."""

from __future__ import annotations

import pytest

from ordermart import jobs
from ordermart.operators import profiling as P
from ordermart.operators import reports as R
from tests.conftest import assert_same, duck, folder, rows_of, sql_rows

CASES = {
    "profit_by_subcategory": (jobs.profit_by_subcategory, R.PROFIT_BY_SUBCATEGORY_SQL),
    "profit_over_time": (jobs.profit_over_time, R.PROFIT_OVER_TIME_SQL),
    "share_by_category": (jobs.share_by_category, R.SHARE_BY_CATEGORY_SQL),
    "profit_by_region": (jobs.profit_by_region, R.PROFIT_BY_REGION_SQL),
    "monthly_category_sales": (jobs.monthly_category_sales, R.MONTHLY_CATEGORY_SALES_SQL),
    "quarterly_subcategory_profit": (jobs.quarterly_subcategory_profit, R.QUARTERLY_SUBCATEGORY_PROFIT_SQL),
    "top_products_by_profit": (jobs.top_products_by_profit, R.TOP_PRODUCTS_BY_PROFIT_SQL),
    "customer_order_summary": (jobs.customer_order_summary, R.CUSTOMER_ORDER_SUMMARY_SQL),
    "customer_retention": (jobs.customer_retention, R.CUSTOMER_RETENTION_SQL),
    "products_bought_together": (jobs.products_bought_together, R.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "order_totals": (jobs.order_totals, R.ORDER_TOTALS_SQL),
    "order_lines_wide": (jobs.order_lines_wide, R.ORDER_LINES_WIDE_SQL),
    "calendar_attributes": (jobs.calendar_attributes, R.CALENDAR_ATTRIBUTES_SQL),
    "date_text_profile": (jobs.date_text_profile, P.DATE_TEXT_PROFILE_SQL),
    "parse_order_dates": (jobs.parse_order_dates, P.PARSE_ORDER_DATES_SQL),
    "raw_null_profile": (jobs.raw_null_profile, P.RAW_NULL_PROFILE_SQL),
    "raw_exact_duplicates": (jobs.raw_exact_duplicates, P.RAW_EXACT_DUPLICATES_SQL),
    "duplicate_order_ids": (jobs.duplicate_order_ids, P.DUPLICATE_ORDER_IDS_SQL),
    "product_variant_conflicts": (jobs.product_variant_conflicts, P.PRODUCT_VARIANT_CONFLICTS_SQL),
    "pending_fact_rows": (jobs.pending_fact_rows, P.PENDING_FACT_ROWS_SQL),
    "late_line_report": (jobs.late_line_report, P.LATE_LINE_REPORT_SQL),
    "fact_integrity_check": (jobs.fact_integrity_check, P.FACT_INTEGRITY_CHECK_SQL),
    "coerce_line_values": (jobs.coerce_line_values, P.COERCE_LINE_VALUES_SQL),
    "extract_value_profile": (jobs.extract_value_profile, P.EXTRACT_VALUE_PROFILE_SQL),
    "late_orders_in_extracts": (jobs.late_orders_in_extracts, P.LATE_ORDERS_IN_EXTRACTS_SQL),
    "orphan_detail_lines": (jobs.orphan_detail_lines, P.ORPHAN_DETAIL_LINES_SQL),
    "orders_without_lines": (jobs.orders_without_lines, P.ORDERS_WITHOUT_LINES_SQL),
    "resent_orders": (jobs.resent_orders, P.RESENT_ORDERS_SQL),
}


@pytest.mark.parametrize("where", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_oracle(spark, name, where):
    job, sql = CASES[name]
    path = folder(where)
    assert_same(rows_of(job(spark, path)), sql_rows(duck(path), sql))


def test_profit_by_subcategory_puts_null_totals_first(spark):
    rows = jobs.profit_by_subcategory(spark, folder("odd")).collect()
    totals = [r["total_profit"] for r in rows]
    nulls = [t is None for t in totals]
    assert nulls == sorted(nulls, reverse=True)
    values = [t for t in totals if t is not None]
    assert values == sorted(values, reverse=True)


def test_profit_by_subcategory_adds_up_to_fact_total(spark):
    path = folder("sf0.001")
    total = sum((r["total_profit"] for r in jobs.profit_by_subcategory(spark, path).collect() if r["total_profit"] is not None))
    expected = duck(path).execute("SELECT SUM(profit) FROM order_fact").fetchone()[0]
    assert total == expected
