"""Ingest plans against the plain-Python rules, plus reruns and restarts."""

from __future__ import annotations

import uuid
from collections import Counter

import pandas as pd
import pytest

from ordermart import jobs
from ordermart.operators.conform import conform_extracts, conform_orders
from ordermart.operators.headers import DEFAULT_OVERRIDES, header_collisions, mapped_headers, missing_columns
from ordermart.plans import ingest as I
from ordermart.plans.warehouse import Warehouse
from ordermart.session import scratch_path
from ordermart.sources.tables import read_table
from tests import brute
from tests.conftest import folder, norm


def _pandas(spark, path, name):
    return pd.read_parquet(f"{path}/{name}.parquet")


def _tables(spark, path):
    return [read_table(spark, path, n) for n in ("order_extract", "detail_extract", "extract_headers")]


def _bag(rows):
    return Counter(tuple(norm(v) for v in r) for r in rows)


@pytest.mark.parametrize("where", ["sf0.001", "odd"])
@pytest.mark.parametrize("overrides", [None, DEFAULT_OVERRIDES], ids=["rules", "overrides"])
def test_ingest_rows_match_plain_rules(spark, where, overrides):
    path = folder(where)
    o, d, h = (_pandas(spark, path, n) for n in ("order_extract", "detail_extract", "extract_headers"))
    expected = _bag(brute.ingest(o, d, h, overrides))
    got = _bag(conform_extracts(*_tables(spark, path), overrides).rows.collect())
    assert got == expected


@pytest.mark.parametrize("where", ["sf0.001", "odd"])
def test_map_columns_match_plain_rules(spark, where):
    h = read_table(spark, folder(where), "extract_headers")
    got = {(r["file_name"], r["position"]): r["target"] for r in mapped_headers(h).collect()}
    rows = _pandas(spark, folder(where), "extract_headers")
    expected = {(f, p): brute.rule(brute.normalize(x)) for f, p, x in zip(rows.file_name, rows.position, rows.header)}
    assert got == expected


def test_header_cases(spark):
    cases = {
        "sales_region": "region", "profit_amount": "amount", "product_width": "product_id",
        "subcategory": "sub_category", "orderid": None, "date": None, "state": None, "product_name": None,
        " Order ID ": "order_id", "CustomerName": "customer_id", "Sub-Category": "sub_category",
    }
    h = spark.createDataFrame([("f", i + 1, k) for i, k in enumerate(cases)], "file_name string, position int, header string")
    got = {r["header"]: r["target"] for r in mapped_headers(h).collect()}
    assert got == cases


def test_collisions_and_missing_columns(spark):
    # made-up file names and headers for the test
    h = spark.createDataFrame(
        [("details_x", 1, "Order ID"), ("details_x", 2, "Amount"), ("details_x", 3, "Sales"), ("details_x", 4, "Qty"),
         ("orders_y", 1, "ID"), ("orders_y", 2, "Date")],
        "file_name string, position int, header string",
    )
    coll = [tuple(r) for r in header_collisions(h).collect()]
    assert coll == [("details_x", "amount", [2, 3], ["Amount", "Sales"])]
    missing = sorted(tuple(r) for r in missing_columns(h).collect())
    assert missing == sorted(
        [("details_x", t) for t in ("profit", "product_id", "category", "sub_category")]
        + [("orders_y", t) for t in ("order_date", "customer_id", "region")]
    )


def test_conform_orders_keeps_unpaired_orders_and_drops_orphans(spark):
    path = folder("odd")
    o, d, _ = _tables(spark, path)
    rows = conform_orders(o, d)
    merged = jobs.merge_order_details(spark, path)
    assert rows.count() == merged.count()


def _warehouse(spark, seeded=True):
    wh = Warehouse(spark, scratch_path(spark, "ingest-test"), f"t_{uuid.uuid4().hex[:8]}").create()
    if seeded:
        wh.append_raw(read_table(spark, folder("sf0.001"), "raw_orders"), load_id="seed")
    return wh


def test_incremental_ingest_loads_each_file_once(spark):
    o, d, h = _tables(spark, folder("sf0.001"))
    wh = _warehouse(spark)
    seed = wh.raw().count()
    first = I.incremental_file_ingest(wh, o, d, h)
    assert wh.raw().count() == seed + first.rows == seed + conform_extracts(o, d, h).rows.count()
    second = I.incremental_file_ingest(wh, o, d, h)
    assert second.load is None and wh.raw().count() == seed + first.rows


def test_incremental_ingest_resumes_after_a_stop(spark):
    o, d, h = _tables(spark, folder("sf0.001"))
    wh = _warehouse(spark)
    seed = wh.raw().count()
    days = sorted({r[0] for r in o.select("file_name").collect()})
    early = o.where(o.file_name.isin(days[:3])), d.where(d.file_name.isin([x.replace("orders", "details") for x in days[:3]]))
    I.incremental_file_ingest(wh, early[0], early[1], h)
    # A run that wrote its raw rows but stopped before committing them.
    stopped = conform_extracts(o, d, h).rows
    colliding = header_collisions(h).select("file_name").distinct()
    loadable = I.pending_files(wh, o, d).join(colliding, "file_name", "left_anti")
    stopped.write.parquet(f"{wh.path('raw_orders')}/load_id={I.batch_load_id(loadable)}")
    assert wh.raw().count() == seed + conform_extracts(*early, h).rows.count()
    I.incremental_file_ingest(wh, o, d, h)
    assert I.pending_files(wh, o, d).join(colliding, "file_name", "left_anti").count() == 0
    expected = seed + conform_extracts(*early, h).rows.count()
    rest_o = o.where(~o.file_name.isin(days[:3]))
    rest_d = d.where(~d.file_name.isin([x.replace("orders", "details") for x in days[:3]]))
    expected += conform_extracts(rest_o, rest_d, h).rows.count()
    assert wh.raw().count() == expected


def test_colliding_file_waits_for_overrides(spark):
    # made-up files for the test: the second one names the amount twice
    details = spark.createDataFrame(
        [(f, 1, None, "B-1", "5", "1", "2", "P-1", "Toys", "Kites") for f in ("details_20250601_001_1.csv", "details_20250601_002_1.csv")],
        read_table(spark, folder("odd"), "detail_extract").schema)
    orders = spark.createDataFrame(
        [("orders_20250601_001_1.csv", 1, None, "B-1", "2025-06-01", "c", "East", "s", "t")],
        read_table(spark, folder("odd"), "order_extract").schema)
    names = {
        "orders_20250601_001_1.csv": ["Order ID", "Order Date"],
        "details_20250601_001_1.csv": ["Order ID", "Amount", "Profit"],
        "details_20250601_002_1.csv": ["Order ID", "Amount", "Sales"],
    }
    headers = spark.createDataFrame(
        [(f, i + 1, x) for f, found in names.items() for i, x in enumerate(found)], "file_name string, position int, header string")
    wh = _warehouse(spark, seeded=False)
    assert [r[0] for r in I.incremental_file_ingest(wh, orders, details, headers).quarantined.collect()] == ["details_20250601_002_1.csv"]
    assert wh.raw().count() == 1
    again = I.incremental_file_ingest(wh, orders, details, headers)
    assert again.load is None and again.quarantined.count() == 1
    resolved = I.incremental_file_ingest(wh, orders, details, headers, {"sales": "profit"})
    assert resolved.load is not None and resolved.quarantined.count() == 0
    assert I.pending_files(wh, orders, details).count() == 0
    assert sorted(r["entry"] for r in wh.committed_loads().collect()) == [1, 2]


def test_reingest_overwrite_replaces_the_table(spark):
    o, d, h = _tables(spark, folder("sf0.001"))
    wh = _warehouse(spark)
    n = conform_extracts(o, d, h).rows.count()
    I.reingest_overwrite(wh, o, d, h)
    assert wh.raw().count() == n
    I.reingest_overwrite(wh, o, d, h)
    assert wh.raw().count() == n
