"""Streaming jobs against their batch counterparts, and a restart in the middle of a stream."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ordermart import jobs
from ordermart.operators.conform import conform_extracts
from ordermart.operators.quality import dq_report
from ordermart.operators.reports import profit_by_subcategory
from ordermart.schemas import DETAIL_CELLS, ORDER_CELLS
from ordermart.session import scratch_path
from ordermart.sources.tables import read_table
from ordermart.streaming.deliveries import DAILY_DELIVERY_COUNTS_SQL
from ordermart.streaming.ingest import LateRowsError, StreamingIngest
from ordermart.streaming.running import RunningChecks
from ordermart.streaming.sources import stream_table
from tests.conftest import assert_same, duck, folder, rows_of, sql_rows



def test_running_checks_equal_batch_report(spark):
    path = folder("odd")
    assert_same(rows_of(jobs.stream_dq_counts(spark, path)), rows_of(dq_report(read_table(spark, path, "raw_orders"))))

def test_running_profit_equals_batch_report(spark):
    path = folder("odd")
    batch = profit_by_subcategory(read_table(spark, path, "order_fact"), read_table(spark, path, "product_dim"))
    assert_same(rows_of(jobs.stream_profit_by_subcategory(spark, path)), rows_of(batch))

@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_delivery_counts(spark, where):
    path = folder(where)
    assert_same(rows_of(jobs.daily_delivery_counts(spark, path)), sql_rows(duck(path), DAILY_DELIVERY_COUNTS_SQL))

def test_streaming_ingest_equals_batch_with_the_same_lateness(spark):
    path = folder("odd")
    o, d, h = (read_table(spark, path, n) for n in ("order_extract", "detail_extract", "extract_headers"))
    expected = rows_of(conform_extracts(o, d, h, landing_gap_days=60).rows)
    assert_same(rows_of(jobs.stream_ingest_extracts(spark, path)), expected)

def test_running_checks_survive_a_restart(spark):
    # The stream's input is the raw table cut into files that land one after another.
    raw = read_table(spark, folder("sf0.001"), "raw_orders")
    landing = scratch_path(spark, "landing")
    parts = raw.randomSplit([1.0, 1.0, 1.0], seed=7)
    root = scratch_path(spark, "restart")

    def land(i):
        parts[i].write.mode("append").parquet(f"{landing}/raw_orders.parquet")

    def run():
        checks = RunningChecks(spark, root)
        for q in checks.start(stream_table(spark, landing, "raw_orders")):
            q.processAllAvailable()
            q.stop()
        return checks

    land(0)
    run()
    land(1)
    land(2)
    checks = run()
    assert_same(rows_of(checks.report()), rows_of(dq_report(raw)))


def test_delivery_days_do_not_depend_on_the_session_time_zone(spark):
    path = folder("sf0.001")
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = rows_of(jobs.daily_delivery_counts(spark, path))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert_same(got, sql_rows(duck(path), DAILY_DELIVERY_COUNTS_SQL))


def test_ingest_waits_for_late_headers_and_refuses_a_closed_stream(spark):
    # Files land in two steps; the headers of the second step land after its files.
    path = folder("sf0.001")
    orders, details, headers = (read_table(spark, path, t) for t in ("order_extract", "detail_extract", "extract_headers"))
    expected = rows_of(conform_extracts(orders, details, headers, landing_gap_days=60).rows)
    landing, root = scratch_path(spark, "landing"), scratch_path(spark, "late_headers")
    wh = jobs.new_warehouse(spark, "late_headers")
    cut = orders.selectExpr("percentile_approx(received_at, 0.5)").first()[0]
    first = orders.where(F.col("received_at") <= cut).select("file_name").union(
        details.where(F.col("received_at") <= cut).select("file_name")).distinct()

    def land(name, table, how):
        table.join(first, "file_name", how).write.mode("append").parquet(f"{landing}/{name}.parquet")

    def start():
        ingest = StreamingIngest(wh, root, partitions=2)
        streams = [stream_table(spark, landing, n) for n in ("order_extract", "detail_extract")]
        return ingest, streams, ingest.start(*streams, read_table(spark, landing, "extract_headers"))

    for name, table in (("order_extract", orders), ("detail_extract", details), ("extract_headers", headers)):
        land(name, table, "left_semi")
    _, _, query = start()
    query.processAllAvailable()
    land("order_extract", orders, "left_anti")
    land("detail_extract", details, "left_anti")
    with pytest.raises(StreamingQueryException, match="no header row for file"):
        query.processAllAvailable()
    land("extract_headers", headers, "left_anti")
    ingest, streams, query = start()
    query.processAllAvailable()
    ingest.end_streams(*streams)
    ingest.finish(query)
    assert_same(rows_of(wh.raw()), expected)
    with pytest.raises(ValueError, match="has ended"):
        start()


def test_ingest_fails_on_rows_that_land_too_late(spark):
    path = folder("sf0.001")
    orders, details, headers = (read_table(spark, path, t) for t in ("order_extract", "detail_extract", "extract_headers"))
    landing = scratch_path(spark, "landing")
    ingest = StreamingIngest(jobs.new_warehouse(spark, "late_rows"), scratch_path(spark, "late_rows"), partitions=2)
    details.write.parquet(f"{landing}/detail_extract.parquet")
    last = orders.agg(F.max("received_at")).first()[0]
    orders.where(F.col("received_at") == last).write.parquet(f"{landing}/order_extract.parquet")
    query = ingest.start(*[stream_table(spark, landing, n) for n in ("order_extract", "detail_extract")], headers)
    query.processAllAvailable()
    orders.where(F.col("received_at") < last).write.mode("append").parquet(f"{landing}/order_extract.parquet")
    with pytest.raises((LateRowsError, StreamingQueryException), match="further out of order"):
        ingest.finish(query)


def test_ingest_keeps_waiting_rows_on_disk_and_pairs_them_across_batches(spark):
    # Made-up deliveries that land one after another; each step is a batch of its own.
    root, landing = scratch_path(spark, "waiting"), scratch_path(spark, "landing")
    names = {"order_extract": ORDER_CELLS, "detail_extract": DETAIL_CELLS}
    headers = spark.createDataFrame(
        [(f"{kind}_{n}", 1, "order_id") for kind in ("o", "d") for n in range(6)], "file_name string, position int, header string")
    wh = jobs.new_warehouse(spark, "waiting")

    def land(name, file, day, ids):
        cells = names[name]
        rows = [(file, i, dt.datetime(2025, 1, 1) + dt.timedelta(days=day), key, *[None] * (len(cells) - 1)) for i, key in enumerate(ids)]
        schema = "file_name string, line_no int, received_at timestamp_ntz, " + ", ".join(f"{c} string" for c in cells)
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{landing}/{name}.parquet")

    def step(*files):
        for file in files:
            land(*file)
        ingest = StreamingIngest(wh, root, lateness_days=10, partitions=2)
        streams = [stream_table(spark, landing, n) for n in names]
        query = ingest.start(*streams, headers)
        query.processAllAvailable()
        assert not any(p.stateOperators for p in query.recentProgress)
        return ingest, streams, query

    def written():
        return sorted(r["order_id"] or "" for r in wh.raw().collect())

    orders, lines = "order_extract", "detail_extract"
    step((orders, "o_0", 0, ["a", "b", "c", None]), (lines, "d_0", 0, ["a", "a", "x"]))[2].stop()
    assert written() == ["a", "a"]
    # A copy of the first lines, a line for a waiting order, and an order for a waiting line.
    step((lines, "d_0", 0, ["a", "a", "x"]), (lines, "d_1", 1, ["b"]), (orders, "o_1", 1, ["x"]))[2].stop()
    assert written() == ["a", "a", "b", "x"]
    # The windows of the first orders close; c and the order without an id have found no line.
    step((orders, "o_2", 12, ["y"]), (lines, "d_2", 12, ["c", "a"]))[2].stop()
    assert written() == ["", "a", "a", "b", "c", "x"]
    ingest, streams, query = step((lines, "d_3", 22, ["y"]), (orders, "o_3", 22, ["z"]))
    assert written() == ["", "a", "a", "b", "c", "x", "y"]
    ingest.end_streams(*streams)
    ingest.finish(query)
    assert written() == ["", "a", "a", "b", "c", "x", "y", "z"]
