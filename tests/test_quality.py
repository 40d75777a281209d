"""Checks, gate and per-file and per-batch reports against DuckDB and the plain-Python ingest."""

from __future__ import annotations

import pandas as pd
import pytest

from ordermart import jobs
from ordermart.operators import conform as C
from ordermart.operators import quality as Q
from ordermart.operators import reports as R
from ordermart.sources.tables import read_table
from tests import brute
from tests.conftest import assert_same, duck, folder, rows_of, sql_rows

CASES = {
    "dq_report": (jobs.dq_report, Q.DQ_REPORT_SQL),
    "dq_gate": (jobs.dq_gate, Q.DQ_GATE_SQL),
    "dq_failing_rows": (jobs.dq_failing_rows, Q.DQ_FAILING_ROWS_SQL),
    "dq_threshold_sweep": (jobs.dq_threshold_sweep, Q.DQ_THRESHOLD_SWEEP_SQL),
    "merge_order_details": (jobs.merge_order_details, C.MERGE_ORDER_DETAILS_SQL),
    "conform_orders": (jobs.conform_orders, C.CONFORM_ORDERS_SQL),
    "dq_report_by_file": (jobs.dq_report_by_file, C.DQ_REPORT_BY_FILE_SQL),
    "profit_by_subcategory_from_extracts": (
        jobs.profit_by_subcategory_from_extracts, R.PROFIT_BY_SUBCATEGORY_FROM_EXTRACTS_SQL
    ),
}


@pytest.mark.parametrize("where", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_oracle(spark, name, where):
    job, sql = CASES[name]
    path = folder(where)
    assert_same(rows_of(job(spark, path)), sql_rows(duck(path), sql))


@pytest.mark.parametrize("where", ["sf0.001", "odd"])
def test_report_on_extracts_counts_the_batch(spark, where):
    path = folder(where)
    frames = [pd.read_parquet(f"{path}/{t}.parquet") for t in ("order_extract", "detail_extract", "extract_headers")]
    batch = pd.DataFrame(brute.ingest(*frames), columns=brute.RAW)
    for c in ("amount", "profit"):
        batch[c] = batch[c].map(lambda v: None if v is None else str(v))
    con = duck(path, {"batch_text": batch})
    con.execute(
        "CREATE VIEW batch_rows AS SELECT * REPLACE (CAST(amount AS DECIMAL(18,4)) AS amount, "
        "CAST(profit AS DECIMAL(18,4)) AS profit) FROM batch_text"
    )
    expected = sql_rows(con, Q._checks_sql("batch_rows"))
    assert_same(rows_of(jobs.dq_report_on_extracts(spark, path)), expected)


def test_gate_stops_on_blocking_checks_only(spark):
    raw = read_table(spark, folder("sf0.001"), "raw_orders")
    failing = [r["check_name"] for r in Q.dq_gate(raw, stop=False).collect()]
    assert failing
    with pytest.raises(Q.DataQualityGateError) as err:
        Q.dq_gate(raw)
    assert sorted(err.value.blocking) == sorted(failing)
    assert Q.dq_gate(raw, warn_only=failing).count() == len(failing)


def test_gate_takes_other_suites_and_settings(spark):
    raw = read_table(spark, folder("odd"), "raw_orders")
    one = Q.sql_checks("SELECT count_if(region = 'Nowhere') AS failing_count FROM raw_orders")
    assert Q.dq_gate(raw, checks=one).count() == 0
    bad = Q.sql_checks("SELECT 'any_row' AS check_name, count(*) AS failing_count FROM raw_orders")
    with pytest.raises(Q.DataQualityGateError, match="any_row"):
        Q.dq_gate(raw, checks=bad)
    report = dict(map(tuple, Q.dq_report(raw, loss_limit=-10**9, key=("order_id", "product_id")).collect()))
    expected = duck(folder("odd")).execute(
        "SELECT count(*) - count(DISTINCT (order_id, product_id)) FROM raw_orders "
        "WHERE order_id IS NOT NULL AND product_id IS NOT NULL").fetchone()[0]
    assert report["negative_profit"] == 0 and report["duplicate_order_id"] == expected


def test_threshold_sweep_never_rises_away_from_zero(spark):
    rows = jobs.dq_threshold_sweep(spark, folder("sf0.01")).collect()
    loss = [r["failing_count"] for r in sorted((r for r in rows if r[0] == "negative_profit"), key=lambda r: -r[1])]
    ratio = [r["failing_count"] for r in sorted((r for r in rows if r[0] == "profit_ratio_gt"), key=lambda r: r[1])]
    assert loss == sorted(loss, reverse=True) and ratio == sorted(ratio, reverse=True)


def test_custom_check_suite(spark):
    read_table(spark, folder("sf0.001"), "raw_orders").createOrReplaceTempView("raw_orders")
    custom = Q.run_custom_checks(spark, Q.DEFAULT_CHECK_SQL)
    assert_same(rows_of(custom), rows_of(jobs.dq_report(spark, folder("sf0.001"))))
    with pytest.raises(ValueError):
        Q.run_custom_checks(spark, "SELECT 1 AS n")


def test_duplicate_surplus_adds_up_to_the_check(spark):
    path = folder("odd")
    surplus = sum(r["surplus"] for r in jobs.duplicate_order_ids(spark, path).collect())
    report = dict(tuple(r) for r in jobs.dq_report(spark, path).collect())
    assert surplus == report["duplicate_order_id"]
