"""A hand-worked delivery that sits on every check boundary, end to end.

The order and line values below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

import pytest

from ordermart.operators.conform import conform_extracts
from ordermart.operators.quality import CHECK_NAMES, DataQualityGateError, dq_gate, dq_report, evaluate_gate
from ordermart.operators.reports import profit_by_subcategory
from ordermart.plans import loads
from ordermart.plans.warehouse import DIM_DATE, DIM_PRODUCT, FACT, Warehouse
from ordermart.session import scratch_path

OFILE, DFILE = "orders_20180101_000_0.csv", "details_20180101_000_0.csv"
ORDERS = [
    ("A1", "2018-03-05", "c1", "s1"),
    ("A2", "2018-3-5", "c2", "s1"),
    ("A3", "2018-12-26", "NA", "s2"),
    ("A4", "", "c3", "s2"),
    ("A5", "n/a", "c4", "s3"),
    ("A6", " 2018-07-01", "c5", "s3"),
    ("", "2020-02-29", "c6", "s3"),
]
DETAILS = [
    ("A1", "100", "20", "2", "P1", "Furniture", "Chairs"),
    ("A1", "10", "51", "2.7", "P2", "Electronics", "Phones"),
    ("A2", "10", "50", "x", "P1", "Furniture", "Tables"),
    ("A3", "-5", "-10000", "1", "P2", "Electronics", "Phones"),
    ("A4", "0", "-10001", "", "P3", "Clothing", "Shirts"),
    ("A5", "abc", "", "1", "P4", "Clothing", "Hats"),
    ("Z9", "1", "1", "1", "P9", "Toys", "Kites"),
]
O_HEADERS = ["Order ID", "Order Date", "CustomerName", "State"]
D_HEADERS = ["Order ID", "Amount", "Profit", "Qty", "Product ID", "Category", "Sub-Category"]
TS = dt.datetime(2018, 1, 1, 8, 0)


def extracts(spark):
    orders = spark.createDataFrame(
        [(OFILE, i + 1, TS, *r, None, None) for i, r in enumerate(ORDERS)],
        "file_name string, line_no int, received_at timestamp, order_id string, order_date string, "
        "customer_name string, sales_region string, state string, city string",
    )
    details = spark.createDataFrame(
        [(DFILE, i + 1, TS, *r) for i, r in enumerate(DETAILS)],
        "file_name string, line_no int, received_at timestamp, order_id string, amount string, profit string, "
        "qty string, product_id string, category string, sub_category string",
    )
    headers = spark.createDataFrame(
        [(OFILE, i + 1, h) for i, h in enumerate(O_HEADERS)] + [(DFILE, i + 1, h) for i, h in enumerate(D_HEADERS)],
        "file_name string, position int, header string",
    )
    return orders, details, headers


def D(x):
    return None if x is None else Decimal(x)


def test_raw_rows(spark):
    rows = conform_extracts(*extracts(spark)).rows.collect()
    got = sorted((tuple(r) for r in rows), key=lambda t: (t[0], str(t[4]), str(t[5])))
    assert len(got) == 8
    assert all(r[3] is None for r in got)  # no header feeds region
    by_id = {}
    for r in got:
        by_id.setdefault(r[0], []).append(r)
    assert sorted((r[4], r[5], r[6]) for r in by_id["A1"]) == [(D("10"), D("51"), 2), (D("100"), D("20"), 2)]
    assert by_id["A2"][0][4:7] == (D("10"), D("50"), 0)
    assert by_id["A5"][0][4:7] == (None, None, 1)
    assert by_id[""][0][4:7] == (None, None, 0)
    assert "Z9" not in by_id


def test_report_and_gate(spark):
    raw = conform_extracts(*extracts(spark)).rows
    report = dict((r[0], r[1]) for r in dq_report(raw).collect())
    assert report == {n: (0 if n == "null_order_id" else 1) for n in CHECK_NAMES}
    with pytest.raises(DataQualityGateError) as err:
        dq_gate(raw)
    assert set(err.value.blocking) == set(CHECK_NAMES) - {"null_order_id"}
    assert evaluate_gate(dq_report(raw), warn_only=CHECK_NAMES).passed


def test_empty_raw_gives_six_zeros_and_passes(spark):
    raw = conform_extracts(*extracts(spark)).rows.limit(0)
    assert sorted(dq_report(raw).collect()) == sorted((n, 0) for n in CHECK_NAMES)
    assert dq_gate(raw).count() == 0


@pytest.fixture
def loaded(spark):
    wh = Warehouse(spark, scratch_path(spark, "golden"), f"golden_{uuid.uuid4().hex[:8]}").create()
    wh.append_raw(conform_extracts(*extracts(spark)).rows)
    first = loads.load_star(wh)
    return wh, first


def test_marts(spark, loaded):
    wh, first = loaded
    assert [(t.table_name, t.rows_before, t.rows_added) for t in first] == [
        (DIM_DATE, 0, 3), (DIM_PRODUCT, 0, 4), (FACT, 0, 8)
    ]
    dates = sorted(tuple(r) for r in wh.table(DIM_DATE).collect())
    assert dates == [
        (1, dt.date(2018, 3, 5), 2018, 3, 5, 1, "Mar", "Monday   "),
        (2, dt.date(2018, 12, 26), 2018, 12, 26, 4, "Dec", "Wednesday"),
        (3, dt.date(2020, 2, 29), 2020, 2, 29, 1, "Feb", "Saturday "),
    ]
    products = sorted(tuple(r) for r in wh.table(DIM_PRODUCT).collect())
    assert products == [
        (1, "P1", "Furniture", "Chairs"), (2, "P2", "Electronics", "Phones"),
        (3, "P3", "Clothing", "Shirts"), (4, "P4", "Clothing", "Hats"),
    ]
    fact = sorted(tuple(r) for r in wh.table(FACT).collect())
    d1, d2, d3 = dt.date(2018, 3, 5), dt.date(2018, 12, 26), dt.date(2020, 2, 29)
    assert fact == [
        (1, "", d3, 3, None, "c6", None, None, None, 0),
        (2, "A1", d1, 1, 1, "c1", None, D("100"), D("20"), 2),
        (3, "A1", d1, 1, 2, "c1", None, D("10"), D("51"), 2),
        (4, "A2", d1, 1, 1, "c2", None, D("10"), D("50"), 0),
        (5, "A3", d2, 2, 2, "NA", None, D("-5"), D("-10000"), 1),
        (6, "A4", None, None, 3, "c3", None, D("0"), D("-10001"), 0),
        (7, "A5", None, None, 4, "c4", None, None, None, 1),
        (8, "A6", None, None, None, "c5", None, None, None, 0),
    ]
    report = profit_by_subcategory(wh.table(FACT), wh.table(DIM_PRODUCT)).collect()
    assert {r[0] for r in report[:2]} == {None, "Hats"} and all(r[1] is None for r in report[:2])
    assert [tuple(r) for r in report[2:]] == [("Chairs", D("70")), ("Phones", D("-9949")), ("Shirts", D("-10001"))]


def test_rerun_adds_nothing_and_keeps_keys(spark, loaded):
    wh, _ = loaded
    before = {n: sorted(tuple(r) for r in wh.table(n).collect()) for n in (DIM_DATE, DIM_PRODUCT, FACT)}
    again = loads.load_star(wh)
    assert [t.rows_added for t in again] == [0, 0, 0]
    after = {n: sorted(tuple(r) for r in wh.table(n).collect()) for n in (DIM_DATE, DIM_PRODUCT, FACT)}
    assert before == after


def test_rebuild_restarts_keys_and_picks_up_late_lines(spark, loaded):
    wh, _ = loaded
    late = spark.createDataFrame(
        [("A1", "2018-03-05", "c1", None, D("1"), D("1"), 1, "P5", "Toys", "Kites")], wh.raw().schema
    )
    wh.append_raw(late)
    assert loads.load_star(wh)[-1].rows_added == 0  # a late line of a loaded order is dropped
    rebuilt = loads.rebuild_star(wh)
    assert [t.rows_after for t in rebuilt] == [3, 5, 9]
    keys = sorted(r[0] for r in wh.table(FACT).collect())
    assert keys == list(range(1, 10))


def test_published_view_follows_later_loads(spark, loaded):
    wh, _ = loaded
    name = loads.publish_profit_view(wh)
    first = spark.table(name).collect()
    assert len(first) == 5
    extra = spark.createDataFrame(
        [("B1", "2018-03-05", "c9", None, D("5"), D("7"), 1, "P9", "Toys", "Kites")], wh.raw().schema
    )
    wh.append_raw(extra)
    loads.load_star(wh)
    rows = dict((r[0], r[1]) for r in spark.table(name).collect())
    assert rows["Kites"] == D("7")


def test_star_load_reads_only_loads_after_its_mark(spark, loaded):
    wh, _ = loaded
    mark = wh.star_mark()
    assert mark is not None and loads.pending_raw(wh).count() == 0
    extra = spark.createDataFrame(
        [("C1", "2019-01-02", "c7", None, D("3"), D("1"), 1, "P1", "Furniture", "Chairs")], wh.raw().schema
    )
    wh.append_raw(extra)
    assert loads.pending_raw(wh).count() == 1
    added = loads.load_star(wh)
    assert [t.rows_added for t in added] == [1, 0, 1]
    assert loads.pending_raw(wh).count() == 0


def test_strict_date_load_stops_on_invalid_text(spark):
    from pyspark.errors import PySparkException

    wh = Warehouse(spark, scratch_path(spark, "strict"), f"strict_{uuid.uuid4().hex[:8]}").create()
    bad = spark.createDataFrame(
        [("X1", "2025-02-30", "c", None, None, None, 0, None, None, None),
         ("X2", "2025-02-03", "c", None, None, None, 0, None, None, None)],
        wh.raw().schema,
    )
    wh.append_raw(bad)
    with pytest.raises(PySparkException):
        loads.load_dim_date(wh, strict=True)
    assert wh.count(DIM_DATE) == 0
    assert loads.load_dim_date(wh) == 1


def test_reserved_keys_are_never_reused(spark, loaded):
    wh, _ = loaded
    assert wh.key_high(FACT) == 8
    # A load that reserved five keys and stopped before writing its rows.
    wh.reserve_keys(FACT, 8, 5)
    extra = spark.createDataFrame(
        [("D1", "2019-01-02", "c8", None, D("2"), D("1"), 1, "P1", "Furniture", "Chairs")], wh.raw().schema
    )
    wh.append_raw(extra)
    loads.load_star(wh)
    keys = sorted(r[0] for r in wh.table(FACT).collect())
    assert keys == list(range(1, 9)) + [14]
    assert wh.key_high(FACT) == 14
