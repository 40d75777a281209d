"""The customer dimension, product histories and forecasts, and the trace of delivered lines."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ordermart import jobs
from ordermart.operators.customers import CUSTOMERS_SQL
from ordermart.operators.products import PRODUCT_HISTORY_SQL, forecast_errors, forecast_product_units
from ordermart.operators.tracing import trace_delivered_lines, traced_totals
from ordermart.plans import loads
from ordermart.plans.warehouse import DIM_CUSTOMER
from ordermart.sources.tables import read_table
from tests import brute
from tests.conftest import assert_same, duck, folder, rows_of, sql_rows


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_customers(spark, name):
    path = folder(name)
    wh = jobs.stored_warehouse(spark, path, "customers-test", marts=[])
    orders = read_table(spark, path, "order_extract")
    early = orders.where(F.col("received_at") < orders.selectExpr("percentile_approx(received_at, 0.3)").first()[0])
    added = loads.load_dim_customer(wh, early)
    keys = {s: r.customer_key for r in wh.table(DIM_CUSTOMER).collect() for s in r.spellings}
    added += loads.load_dim_customer(wh, orders)
    found = wh.table(DIM_CUSTOMER)
    assert_same(rows_of(found.drop("customer_key")), sql_rows(duck(path), CUSTOMERS_SQL))
    later = {s: r.customer_key for r in found.collect() for s in r.spellings}
    assert keys.items() <= later.items() and len(set(later.values())) == found.count() == added
    assert loads.load_dim_customer(wh, orders) == 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_product_history(spark, name):
    assert_same(rows_of(jobs.product_history(spark, folder(name))), sql_rows(duck(folder(name)), PRODUCT_HISTORY_SQL))


@pytest.mark.parametrize("name", ["sf0.01", "sf0.1"])
def test_forecast_beats_simple_ones(spark, name):
    fact = read_table(spark, folder(name), "order_fact")
    forecast = forecast_product_units(fact)
    errors = forecast_errors(forecast, fact).first()
    assert errors["forecast"] <= 0.9 * min(errors["nothing"], errors["month_before"])
    rows = forecast.collect()
    assert Counter(r.product_key for r in rows) == dict.fromkeys({r[0] for r in fact.where("order_date is not null and product_key is not null").select("product_key").distinct().collect()}, 6)
    assert all(r.forecast is not None and r.forecast == r.forecast for r in rows)
    start = min(r.month for r in rows)
    changed = fact.withColumn("quantity", F.when(F.col("order_date") >= F.lit(start), 99).otherwise(F.col("quantity")))
    test = lambda df: {(r.product_key, r.month): r.forecast for r in df.where("units is not null").collect()}
    assert test(forecast) == test(forecast_product_units(changed))


def plain_trace(orders, details, headers):
    """(file_name, line_no): (outcome, raw rows) of each delivered line."""
    maps = brute.mappings(headers)
    key_of = lambda r, cells: None if r.file_name not in maps or maps[r.file_name][2] or not maps[r.file_name][1] else getattr(r, cells[maps[r.file_name][1] - 1])
    readable = {f for f, (_, key, collides) in maps.items() if key and not collides}
    orders, details = (x.drop_duplicates(["file_name", "line_no"]) for x in (orders, details))
    pairs = Counter(k for r in orders.itertuples() if (k := key_of(r, brute.ORDER_CELLS)) is not None)
    ids = {i for i in orders.order_id if i is not None}
    plain = {i.strip().lower() for i in ids}
    found = {}
    for r in details.itertuples():
        n = pairs[key_of(r, brute.DETAIL_CELLS)]
        spelled = r.order_id is not None and r.order_id.strip().lower() in plain
        found[r.file_name, r.line_no] = ("loaded" if n else "file_unreadable" if r.file_name not in readable else
                                         "order_unreadable" if r.order_id in ids else "id_spelling" if spelled else "no_order", n)
    return found


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_trace_of_every_line(spark, name):
    tables = [read_table(spark, folder(name), t) for t in ("order_extract", "detail_extract", "extract_headers")]
    traced = trace_delivered_lines(*tables).collect()
    wanted = plain_trace(*[t.toPandas() for t in tables])
    assert len(traced) == len(wanted) and {(r.file_name, r.line_no): (r.outcome, r.raw_rows) for r in traced} == wanted
    totals = traced_totals(trace_delivered_lines(*tables)).collect()
    assert {r.outcome: (r.lines, r.raw_rows) for r in totals} == {
        o: (len(n), sum(n)) for o in {o for o, _ in wanted.values()} if (n := [k for x, k in wanted.values() if x == o])}
