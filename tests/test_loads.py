"""Star loads against their DuckDB statements, with exact surrogate keys, and load invariants."""

from __future__ import annotations

import pytest

from ordermart import jobs
from ordermart.operators import quality as Q
from ordermart.operators import star as ST
from ordermart.plans import loads
from ordermart.plans.warehouse import FACT
from tests.conftest import assert_same, duck, folder, rows_of, sql_rows

CASES = {
    "load_dim_date": (jobs.load_dim_date, ST.LOAD_DIM_DATE_SQL),
    "load_dim_product": (jobs.load_dim_product, ST.LOAD_DIM_PRODUCT_SQL),
    "load_fact_orders": (jobs.load_fact_orders, ST.LOAD_FACT_ORDERS_SQL),
    "refresh_star": (jobs.refresh_star, ST.REFRESH_STAR_SQL),
    "quarantine_load": (jobs.quarantine_load, Q.QUARANTINE_LOAD_SQL),
    "stream_load_star": (jobs.stream_load_star, ST.STREAM_LOAD_STAR_SQL),
    "rebuild_star": (jobs.rebuild_star, ST.REBUILD_STAR_SQL),
    "rebuild_star_date_formats": (jobs.rebuild_star_date_formats, ST.REBUILD_STAR_DATE_FORMATS_SQL),
}


@pytest.mark.parametrize("where", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_load_matches_oracle(spark, name, where):
    job, sql = CASES[name]
    path = folder(where)
    assert_same(rows_of(job(spark, path)), sql_rows(duck(path), sql))


def test_load_star_report_and_rerun(spark):
    path = folder("odd")
    wh = jobs.stored_warehouse(spark, path, "load-star-test")
    first = loads.load_star(wh)
    con = duck(path)
    expected_after = [
        con.execute(f"SELECT COUNT(*) FROM ({sql})").fetchone()[0]
        for sql in (ST.LOAD_DIM_DATE_SQL, ST.LOAD_DIM_PRODUCT_SQL, ST.LOAD_FACT_ORDERS_SQL)
    ]
    assert [t.rows_after for t in first] == expected_after
    assert [t.rows_added for t in loads.load_star(wh)] == [0, 0, 0]


def test_publish_view_reads_current_tables(spark):
    path = folder("sf0.001")
    view = rows_of(jobs.publish_profit_view(spark, path))
    assert_same(view, rows_of(jobs.profit_by_subcategory(spark, path)))


def test_rebuild_empties_filled_marts(spark):
    path = folder("odd")
    wh = jobs.stored_warehouse(spark, path, "rebuild-test")
    loads.rebuild_star(wh)
    assert_same(rows_of(wh.table(FACT)), sql_rows(duck(path), ST.REBUILD_STAR_SQL))


def test_rerun_completes_a_load_that_stopped_after_a_dimension(spark):
    path = folder("odd")
    wh = jobs.stored_warehouse(spark, path, "stopped-load-test")
    loads.load_dim_date(wh)
    loads.load_star(wh)
    assert_same(rows_of(wh.table(FACT)), sql_rows(duck(path), ST.LOAD_FACT_ORDERS_SQL))
