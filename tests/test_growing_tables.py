"""Loads that build on what earlier ones left: stream restarts, check history, quarantine, refresh, re-sent orders."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from ordermart import jobs
from ordermart.operators.conform import conform_extracts
from ordermart.operators.headers import DEFAULT_OVERRIDES
from ordermart.operators.quality import DataQualityGateError, dq_report, row_checks
from ordermart.operators.star import stored_order_ids
from ordermart.plans import daily, loads
from ordermart.plans.check_history import CheckHistory
from ordermart.plans.quarantine import quarantine_load, row_outcomes
from ordermart.plans.refresh import fact_changes, refresh_star
from ordermart.plans.warehouse import FACT
from ordermart.schemas import FACT_SCHEMA, RAW_SCHEMA
from ordermart.session import scratch_path
from ordermart.sources.tables import file_day, read_table
from ordermart.streaming.sources import stream_table
from ordermart.streaming.star import StreamingStar
from tests import brute
from tests.conftest import assert_same, folder, rows_of

EXTRACTS = ("order_extract", "detail_extract", "extract_headers")


def raw_row(order_id, date="2025-01-02", amount=10, profit=1, product="P-1", customer="A"):
    return (order_id, date, customer, "West", amount and Decimal(amount), profit and Decimal(profit), 1, product, "c", "s")


# ---- a star schema over a stream ----------------------------------------------------------


def test_streaming_star_goes_on_after_a_restart(spark):
    # Lines of one order land in different files, so later batches bring late lines.
    raw = read_table(spark, folder("odd"), "raw_orders")
    landing, root = scratch_path(spark, "landing"), scratch_path(spark, "star")
    parts = raw.randomSplit([1.0, 1.0, 1.0], seed=3)
    fact = None
    for landed in (parts[:1], parts[1:]):
        for part in landed:
            part.write.mode("append").parquet(f"{landing}/raw_orders.parquet")
        query = StreamingStar(spark, root).start(stream_table(spark, landing, "raw_orders", max_files_per_trigger=1))
        query.processAllAvailable()
        query.stop()
        before, fact = fact, rows_of(StreamingStar(spark, root).fact())
        assert before is None or not before - fact
    star = StreamingStar(spark, root)
    assert star.fact().select("order_key").distinct().count() == sum(fact.values())
    assert_same(rows_of(star.lines()), rows_of(jobs.stream_load_star(spark, folder("odd"))))
    for table, columns in ((star.dim_date(), ["date_key", "date"]), (star.dim_product(), ["product_key", "product_id"])):
        assert all(table.select(c).distinct().count() == table.count() for c in columns)


def test_repeated_batch_gives_the_same_keys(spark):
    star = StreamingStar(spark, scratch_path(spark, "star"))
    first = spark.createDataFrame([raw_row("a"), raw_row("b", "2025-01-03"), raw_row(None)], RAW_SCHEMA)
    second = spark.createDataFrame([raw_row("a", product="P-2"), raw_row("c", "no date", product=None), raw_row("a")], RAW_SCHEMA)
    star.load(first, 0)
    star.load(second, 1)
    tables = [rows_of(t()) for t in (star.dim_date, star.dim_product, star.fact)]
    star.load(second, 1)
    assert tables == [rows_of(t()) for t in (star.dim_date, star.dim_product, star.fact)]
    assert sorted(r.order_key for r in star.fact().collect()) == [1, 2, 3, 4, 5]


# ---- checks kept load by load ---------------------------------------------------------------


def test_history_equals_a_full_report_after_every_load(spark):
    path = folder("sf0.001")
    orders, details, headers = (read_table(spark, path, n) for n in EXTRACTS)
    raw, wanted = read_table(spark, path, "raw_orders"), set()
    for load_no, day in enumerate([None, *daily.delivery_days(orders, details)]):
        if day is not None:
            raw = raw.unionByName(conform_extracts(*[t.where(file_day(F.col("file_name")) == day) for t in (orders, details)], headers).rows)
        raw = raw.checkpoint()
        wanted |= {(load_no, day, *r) for r in dq_report(raw).collect()}
    found = jobs.incremental_dq_report(spark, path).collect()
    assert len(found) == len(wanted) and {tuple(r) for r in found} == wanted


def test_history_takes_loads_again_and_empty_ones(spark):
    history = CheckHistory(spark, scratch_path(spark, "checks"))
    days = [(k, dt.date(2025, 1, k)) for k in (1, 2, 3)]
    loads_of = lambda *k: spark.createDataFrame([days[i - 1] for i in k], "load_no int, load_day date")
    rows = lambda *r: spark.createDataFrame([(*x, n) for x, n in r], StructType([*RAW_SCHEMA.fields, StructField("load_no", IntegerType())]))
    history.add(loads_of(1), rows((raw_row("a"), 1), (raw_row("a"), 1), (raw_row(None), 1)))
    for _ in range(2):
        history.add(loads_of(2, 3), rows((raw_row("a"), 3), (raw_row("b", amount=-1), 3)))
    counts = {(r.load_no, r.check_name): r.failing_count for r in history.report().collect()}
    assert len(counts) == 18
    assert [counts[k, "duplicate_order_id"] for k in (1, 2, 3)] == [1, 1, 2]
    assert [counts[k, "negative_amount"] for k in (1, 2, 3)] == [0, 0, 1]
    assert [counts[k, "null_order_id"] for k in (1, 2, 3)] == [1, 1, 1]


def test_history_computes_the_rows_of_a_load_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def counted(order_id):
        computed.add(1)
        return order_id

    ids = ["a", "a", "b", "", None]
    rows = spark.createDataFrame([(*raw_row(i), 1) for i in ids], StructType([*RAW_SCHEMA.fields, StructField("load_no", IntegerType())]))
    history = CheckHistory(spark, scratch_path(spark, "checks"))
    history.add(spark.createDataFrame([(1, None)], "load_no int, load_day date"), rows.withColumn("order_id", F.udf(counted)("order_id")))
    assert computed.value == len(ids)
    assert {r.check_name: r.failing_count for r in history.report().collect() if r.failing_count} == {"null_order_id": 1, "duplicate_order_id": 1}


# ---- quarantine -----------------------------------------------------------------------------


def test_outcome_of_each_row(spark):
    rows = [raw_row("bad", amount=-1), raw_row("bad"), raw_row("old"), raw_row("old", amount=-5), raw_row("new"), raw_row("new"), raw_row("new"),
            raw_row("new", product="P-2"), raw_row(None), raw_row("")]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    fact = spark.createDataFrame([("old",)], "order_id string")
    outcomes = lambda **how: sorted((r.order_id or "-", r.outcome) for r in row_outcomes(raw, fact, **({"checks": row_checks()} | how)).collect())
    assert outcomes() == sorted([("bad", "failed"), ("bad", "held"), ("old", "known"), ("old", "failed"), ("new", "loaded"), ("new", "repeated"),
                                 ("new", "repeated"), ("new", "loaded"), ("-", "failed"), ("-", "loaded")])
    one_each = outcomes(repeats=["order_id"], checks={"never": F.lit(False)})
    assert one_each == sorted([("bad", "loaded"), ("bad", "repeated"), ("old", "known"), ("old", "known"), ("new", "loaded"), ("new", "repeated"),
                               ("new", "repeated"), ("new", "repeated"), ("-", "held"), ("-", "loaded")])


def test_second_quarantine_load_adds_nothing(spark):
    wh = jobs.stored_warehouse(spark, folder("odd"), "quarantine-test")
    before = wh.count(FACT)
    first = quarantine_load(wh)
    assert first.added == first.rows.where("outcome = 'loaded'").count() == wh.count(FACT) - before > 0
    assert_same(rows_of(wh.quarantine()), rows_of(first.rows.where("outcome in ('failed', 'held', 'repeated')")))
    assert quarantine_load(wh).added == 0


def test_unsteady_check_stops_the_load(spark):
    wh = jobs.new_warehouse(spark, "quarantine-stop")
    wh.append_raw(spark.createDataFrame([raw_row(str(i)) for i in range(200)], RAW_SCHEMA))
    with pytest.raises(DataQualityGateError):
        quarantine_load(wh, {"by_chance": F.rand() < 0.5})
    assert wh.count(FACT) == 0


# ---- refresh --------------------------------------------------------------------------------


def test_refresh_adds_late_lines_and_removes_withdrawn_ones(spark):
    wh = jobs.new_warehouse(spark, "refresh-test")
    wh.append_raw(spark.createDataFrame([raw_row("a"), raw_row("a"), raw_row("b")], RAW_SCHEMA))
    loads.load_star(wh)
    before = rows_of(wh.table(FACT))
    wh.append_raw(spark.createDataFrame([raw_row("a", product="P-9")], RAW_SCHEMA))
    result = refresh_star(wh)
    assert (result.kept, result.added, result.removed) == (3, 1, 0) and not before - rows_of(wh.table(FACT))
    wh.append_raw(spark.createDataFrame([raw_row("a"), raw_row("c")], RAW_SCHEMA), replace=True)
    result = refresh_star(wh)
    assert (result.kept, result.added, result.removed) == (1, 1, 2)
    assert sorted((r.order_key, r.order_id) for r in wh.table(FACT).collect()) == [(1, "a"), (3, "b"), (5, "c")]
    result = refresh_star(wh)
    assert (result.added, result.removed) == (0, 0)
    assert [t.rows_added for t in loads.load_star(wh)] == [0, 0, 0]


def test_changes_of_repeated_rows_and_rows_with_nulls(spark):
    fact = [(1, "a"), (2, "a"), (3, "a"), (4, "a"), (5, "b"), (6, "b"), (7, "c"), (8, "gone"), (9, "gone"), (10, None), (11, "d")]
    wanted = ["a", "b", "c", "c", "c", "e"]
    nulls = [F.lit(None).cast(f.dataType).alias(f.name) for f in FACT_SCHEMA.fields[2:]]
    stored = spark.createDataFrame(fact, "order_key bigint, order_id string").select("*", *nulls)
    lines = spark.createDataFrame([(i,) for i in wanted], "order_id string").select("*", *nulls)
    raw = spark.createDataFrame([(i,) for i in [*wanted, "d"]], "order_id string")
    surplus, missing, matched = fact_changes(stored, lines, raw, scratch_path(spark, "changes"))
    assert sorted(r.order_key for r in surplus.collect()) == [2, 3, 4, 6, 11]
    assert sorted(r.order_id for r in missing.collect()) == ["c", "c", "e"]
    assert matched == 3
    for changes in (surplus, missing):
        assert "Exchange" not in changes._jdf.queryExecution().executedPlan().toString()


def test_refresh_of_an_empty_warehouse(spark):
    result = refresh_star(jobs.new_warehouse(spark, "refresh-empty"))
    assert (result.kept, result.added, result.removed) == (0, 0, 0)


# ---- re-sent orders -------------------------------------------------------------------------


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_latest_orders_equal_plain_python(spark, name):
    path = folder(name)
    orders, details, headers = (read_table(spark, path, n).toPandas() for n in EXTRACTS)
    maps, latest = brute.mappings(headers, DEFAULT_OVERRIDES), {}
    for i, r in orders.drop_duplicates(["file_name", "line_no"]).iterrows():
        targets, _, collides = maps.get(r.file_name, ({}, None, False))
        order_id = r[brute.ORDER_CELLS[targets["order_id"] - 1]] if "order_id" in targets else None
        if not collides:
            latest.setdefault(order_id or i, []).append(((r.received_at, r.file_name, r.line_no), i))
    stay = orders.loc[sorted(max(copies)[1] for copies in latest.values())]
    wanted = spark.createDataFrame(brute.ingest(stay, details, headers, DEFAULT_OVERRIDES), RAW_SCHEMA)
    assert_same(rows_of(jobs.ingest_latest_orders(spark, path)), rows_of(wanted))


def test_latest_of_files_that_landed_together(spark):
    at = dt.datetime(2025, 6, 1)
    rows = [("orders_b", 1, at, "x", "2"), ("orders_b", 2, at, "x", "3"), ("orders_a", 9, at, "x", "1"), ("orders_a", 1, at, "", "4"), ("orders_a", 2, at, "", "5")]
    orders = spark.createDataFrame([(*r, None, None, None, None) for r in rows], read_table(spark, folder("odd"), "order_extract").schema)
    headers = spark.createDataFrame([(f, k, h) for f in ("orders_a", "orders_b") for k, h in enumerate(("Order ID", "Order Date"), 1)], "file_name string, position int, header string")
    details = read_table(spark, folder("odd"), "detail_extract").limit(0)
    found = conform_extracts(orders, details, headers, latest_only=True).rows
    assert sorted((r.order_id, r.order_date) for r in found.collect()) == [("", "4"), ("", "5"), ("x", "3")]


# ---- daily loads ----------------------------------------------------------------------------


def test_stored_fact_is_not_shuffled_for_a_few_new_orders(spark):
    fact = read_table(spark, folder("sf0.01"), "order_fact")
    new = spark.createDataFrame([("B-1",), (fact.first().order_id,), (None,)], "order_id string")
    held = stored_order_ids(new, fact)
    assert held.count() == 1
    plan = held._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_replay_of_the_stored_warehouse(spark):
    path = folder("sf0.01")
    wanted = daily.replay_additions(*(read_table(spark, path, n) for n in (*EXTRACTS, "order_fact")))
    assert_same(rows_of(jobs.replay_daily_loads(spark, path)), rows_of(wanted))
