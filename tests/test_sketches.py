"""Approximate answers checked against exact ones computed in DuckDB."""

from __future__ import annotations

import pytest

from ordermart import jobs
from ordermart.operators.sketches import DISTINCT_ORDERS_BY_MONTH_EXACT_SQL, heavy_products
from tests.conftest import duck, folder

EXACT_SHARES_SQL = """
WITH d AS (SELECT DISTINCT file_name, line_no, product_id FROM detail_extract)
SELECT product_id, COUNT(*) * 1.0 / (SELECT COUNT(*) FROM d) AS share
FROM d WHERE product_id IS NOT NULL GROUP BY product_id
"""


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_heavy_products_bounds(spark, where):
    path = folder(where)
    exact = dict(duck(path).execute(EXACT_SHARES_SQL).fetchall())
    got = {r["product_id"]: r["share_estimate"] for r in jobs.approx_heavy_products(spark, path).collect()}
    assert {p for p, s in exact.items() if s >= 0.01} <= set(got)
    assert all(exact[p] >= 0.009 for p in got)
    assert all(abs(got[p] - exact[p]) <= 0.001 for p in got)


def test_heavy_products_with_tiny_summaries_still_bounded(spark):
    # Few counters per partition force the summary to evict; the error bound must still hold.
    path = folder("sf0.01")
    exact = dict(duck(path).execute(EXACT_SHARES_SQL).fetchall())
    d = spark.read.parquet(f"{path}/detail_extract.parquet").repartition(16)
    got = {r[0]: r[1] for r in heavy_products(d, min_share=0.05, tracked=512).collect()}
    assert {p for p, s in exact.items() if s >= 0.05} <= set(got)
    assert all(exact[p] >= 0.05 - 0.02 for p in got)
    assert all(abs(got[p] - exact[p]) <= 0.01 for p in got)


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_distinct_orders_within_five_percent(spark, where):
    path = folder(where)
    exact = {(r[0], r[1]): (r[2], r[3]) for r in duck(path).execute(DISTINCT_ORDERS_BY_MONTH_EXACT_SQL).fetchall()}
    got = {(r[0], r[1]): (r[2], r[3]) for r in jobs.approx_distinct_orders_by_month(spark, path).collect()}
    assert set(got) == set(exact)
    for k, (est, lines) in got.items():
        assert lines == exact[k][1]
        assert abs(est - exact[k][0]) <= 0.05 * exact[k][0]


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_quantiles_are_members_within_rank_error(spark, where):
    path = folder(where)
    con = duck(path)
    values = {
        "profit": sorted(v for (v,) in con.execute(
            "SELECT CAST(profit AS DOUBLE) FROM raw_orders WHERE profit IS NOT NULL").fetchall()),
        "ratio": sorted(v for (v,) in con.execute(
            "SELECT CAST(profit AS DOUBLE) / CAST(amount AS DOUBLE) FROM raw_orders "
            "WHERE amount > 0 AND profit IS NOT NULL").fetchall()),
    }
    rows = jobs.approx_profit_quantiles(spark, path).collect()
    assert len(rows) == 14
    for r in rows:
        vals = values[r["measure"]]
        n = len(vals)
        assert r["n"] == n
        if n == 0:
            assert r["value"] is None
            continue
        lo = sum(1 for v in vals if v < r["value"] - 1e-12)
        hi = sum(1 for v in vals if v <= r["value"] + 1e-12)
        target = r["p"] * n
        assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
        assert any(abs(v - r["value"]) <= 1e-9 * max(1.0, abs(v)) for v in vals[max(0, lo - 1):hi + 1])
