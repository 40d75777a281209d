"""Plan shapes: the check suite scans once, reports stay in the JVM, scans are pruned."""

from __future__ import annotations

import pytest

from ordermart import jobs
from tests.conftest import folder


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_check_report_scans_the_raw_table_once(spark):
    plan = physical(jobs.dq_report(spark, folder("sf0.001")))
    assert plan.count("FileScan parquet") == 1


@pytest.mark.parametrize(
    "name",
    ["dq_report", "profit_by_subcategory", "profit_over_time", "conform_orders", "dq_failing_rows", "order_totals"],
)
def test_no_python_in_plan(spark, name):
    plan = physical(getattr(jobs, name)(spark, folder("sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_flagship_reads_only_two_fact_columns_and_aggregates_before_joining(spark):
    df = jobs.profit_by_subcategory(spark, folder("sf0.001"))
    plan = physical(df)
    assert "ReadSchema: struct<product_key:bigint,profit:decimal(18,4)>" in plan
    text = df._jdf.queryExecution().optimizedPlan().toString()
    assert text.index("Join") < text.rindex("Aggregate [product_key")


def test_profit_from_extracts_sorts_no_joined_rows_and_carries_no_other_columns(spark):
    plan = physical(jobs.profit_by_subcategory_from_extracts(spark, folder("sf0.001")))
    above_join = plan[:plan.index("Join ")]
    assert above_join.rindex("HashAggregate(") > above_join.rfind("SortAggregate(")
    assert "customer_name" not in plan and "amount" not in plan
