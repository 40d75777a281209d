"""The gated daily job and the day-by-day replay."""

from __future__ import annotations

import datetime as dt
import uuid
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from ordermart import jobs
from ordermart.operators.quality import CHECK_NAMES, DataQualityGateError, dq_report, evaluate_gate, sql_checks
from ordermart.plans import daily as PL
from ordermart.plans.ingest import ingest_extracts
from ordermart.plans.loads import load_star
from ordermart.plans.warehouse import DIM_DATE, DIM_PRODUCT, FACT, PROFIT_VIEW, Warehouse
from ordermart.schemas import DETAIL_CELLS, ORDER_CELLS
from ordermart.session import scratch_path
from ordermart.sources.tables import file_day, read_table
from tests.conftest import assert_same, folder, rows_of


def _extracts(spark, path, days=None):
    tables = [read_table(spark, path, n) for n in ("order_extract", "detail_extract", "extract_headers")]
    if days is None:
        return tables
    return [t.where(file_day(F.col("file_name")).isin(days)) for t in tables]


def test_blocked_run_keeps_raw_rows_and_leaves_marts(spark):
    path = folder("sf0.001")
    wh = jobs.stored_warehouse(spark, path, "gated-test")
    before = {n: wh.count(n) for n in (DIM_DATE, DIM_PRODUCT, FACT)}
    raw_before = wh.raw().count()
    stages = PL.gated_load(wh, *_extracts(spark, path))
    assert [s.stage for s in stages] == list(PL.STAGES)
    assert stages[1].status == "failed" and all(s.status == "skipped" for s in stages[2:])
    assert [name for name, _ in stages[1].checks] == list(CHECK_NAMES)
    assert wh.raw().count() == raw_before + stages[0].rows
    assert {n: wh.count(n) for n in before} == before
    assert not spark.catalog.tableExists(f"{wh.database}.{PROFIT_VIEW}")


def test_open_gate_loads_and_publishes(spark):
    path = folder("sf0.001")
    wh = jobs.stored_warehouse(spark, path, "gated-open")
    stages = PL.gated_load(wh, *_extracts(spark, path), warn_only=CHECK_NAMES)
    assert all(s.status == "done" for s in stages)
    assert stages[-1].rows == 1
    assert spark.table(wh.qualified(PROFIT_VIEW)).count() > 0


def test_own_check_suite_decides_the_daily_load(spark):
    path = folder("odd")
    wh = jobs.stored_warehouse(spark, path, "gated-suite")
    suite = sql_checks("SELECT 'no_rows' AS check_name, if(count(*) = 0, 1, 0) AS failing_count FROM raw_orders")
    stages = PL.gated_load(wh, *_extracts(spark, path), checks=suite)
    assert stages[1].checks == [("no_rows", 0)] and stages[-1].status == "done"


def test_replay_in_one_pass_equals_day_by_day_run(spark):
    path = folder("sf0.01")
    days = sorted({r[0] for r in read_table(spark, path, "order_extract")
                   .select(file_day(F.col("file_name"))).distinct().collect()})[:4]
    o, d, h = _extracts(spark, path, days)
    fact = read_table(spark, path, "order_fact")
    wh = Warehouse(spark, scratch_path(spark, "replay"), f"replay_{uuid.uuid4().hex[:8]}").create()
    wh.append(FACT, fact)
    added = scratch_path(spark, "replay-added")
    result = PL.run_daily_loads(wh, o, d, h, added_path=added)
    assert [r.day for r in result] == days
    stepwise = spark.read.parquet(added).select(*PL.REPLAY_COLUMNS)
    one_pass = PL.replay_additions(o, d, h, fact)
    assert_same(rows_of(one_pass), rows_of(stepwise))
    assert sum(r.fact_rows_added for r in result) == one_pass.count()


def _deliveries(spark, days):
    """Made-up files of some days: each day brings a new order, a late line of the first one, and a product whose category changes."""
    orders, details, headers = [], [], []
    for n in range(1, days + 1):
        day, landed = f"202501{n:02d}", dt.datetime(2025, 1, n)
        o, d = f"orders_{day}_000_0.csv", f"details_{day}_000_0.csv"
        orders += [(o, 1, landed, f"B-{9 - n}", f"2025-01-{10 - n:02d}"), (o, 2, landed, "B-0", "2025-02-01"), (o, 3, landed, None, "x")]
        details += [(d, 1, landed, f"B-{9 - n}", "5", f"P-{9 - n}", "a"), (d, 2, landed, "B-0", str(2 - n), "P-0", f"c{9 - n}")]
        headers += [(o, 1, "Order ID"), (o, 2, "Order Date"), (d, 1, "Order ID"), (d, 2, "Amount"), (d, 3, "Product ID"), (d, 4, "Category")]
    text = lambda *names: "".join(f", {c} string" for c in names)
    line = "file_name string, line_no int, received_at timestamp"
    blank = lambda df, *names: df.withColumns({c: F.lit(None).cast("string") for c in names})
    return (
        blank(spark.createDataFrame(orders, line + text(*ORDER_CELLS[:2])), *ORDER_CELLS[2:]),
        blank(spark.createDataFrame(details, line + text(*DETAIL_CELLS[:4])), *DETAIL_CELLS[4:]),
        spark.createDataFrame(headers, "file_name string, position int, header string"),
    )


def _warehouse_with_waiting_rows(spark, name):
    """A warehouse with a raw load that no star load has seen, of an order that the first day's files bring too."""
    wh = jobs.new_warehouse(spark, name)
    o, d, h = _deliveries(spark, 1)
    ingest_extracts(wh, o.where("line_no = 1"), d, h)
    return wh


@contextmanager
def _counted_jobs(spark):
    """A list that holds the number of Spark jobs of the block once it has ended."""
    group, count = uuid.uuid4().hex, []
    spark.sparkContext.setJobGroup(group, "counted")
    try:
        yield count
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        count.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)))


def test_replay_leaves_the_warehouse_of_separate_daily_runs(spark):
    tables = _deliveries(spark, 4)
    one_by_one, replayed = (_warehouse_with_waiting_rows(spark, n) for n in ("one_by_one", "replayed"))
    wanted = []
    with _counted_jobs(spark) as separate:
        for day in PL.delivery_days(*tables[:2]):
            load = ingest_extracts(one_by_one, *[t.where(file_day(F.col("file_name")) == day) for t in tables])
            failing = evaluate_gate(dq_report(one_by_one.raw()), CHECK_NAMES).failing
            wanted.append((day, load.rows, dict(failing), load_star(one_by_one)[-1].rows_added))
    with _counted_jobs(spark) as together:
        result = PL.run_daily_loads(replayed, *tables)
    assert 0 < together[0] < separate[0]
    assert [(r.day, r.ingest_rows, dict(r.failing_checks), r.fact_rows_added) for r in result] == wanted
    for name in (DIM_DATE, DIM_PRODUCT, FACT):
        assert one_by_one.count(name) and rows_of(replayed.table(name)) == rows_of(one_by_one.table(name))
    assert_same(rows_of(replayed.raw()), rows_of(one_by_one.raw()))
    assert_same(rows_of(replayed.loaded_files()), rows_of(one_by_one.loaded_files()))
    assert [t.rows_added for t in load_star(replayed)] == [0, 0, 0]


def test_replay_stops_at_a_blocked_day(spark):
    tables = _deliveries(spark, 4)
    wh = jobs.new_warehouse(spark, "blocked")
    with pytest.raises(DataQualityGateError):  # the third day brings the first negative amount
        PL.run_daily_loads(wh, *tables, warn_only=[c for c in CHECK_NAMES if c != "negative_amount"])
    assert {r.order_id for r in wh.table(FACT).collect()} == {"B-0", "B-8", "B-7"}
    assert {r.order_id for r in wh.raw().collect()} == {None, "B-0", "B-8", "B-7", "B-6"}
    assert load_star(wh)[-1].rows_added == 1
