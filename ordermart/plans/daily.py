"""The daily job as one Spark application: ingest, check, load, publish.

A failed gate keeps the appended raw rows and leaves the marts and the view as
they were. Each stage is a set of Spark jobs over the stored tables; stages
share nothing but those tables, so a rerun picks up where a failure left off.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators.conform import conform_extracts
from ordermart.operators.profiling import pending_fact_rows
from ordermart.operators.quality import CHECK_NAMES, CheckSuite, dq_report, evaluate_gate, evaluate_gates
from ordermart.operators.star import first_load_lines
from ordermart.plans.check_history import CheckHistory
from ordermart.plans.ingest import ingest_days, ingest_extracts
from ordermart.plans.loads import load_star, pending_raw, publish_profit_view
from ordermart.plans.warehouse import FACT, Warehouse
from ordermart.session import scratch_path
from ordermart.sources.tables import file_day

STAGES = ("ingest", "dq", "dim_date", "dim_product", "fct_orders", "publish")


@dataclass
class StageResult:
    """What a stage did; the 'dq' stage also carries the failing count of every check."""

    stage: str
    status: str
    rows: int
    checks: list[tuple[str, int]] = field(default_factory=list)


def stage_report(spark: SparkSession, stages: list[StageResult]) -> DataFrame:
    return spark.createDataFrame(
        [(s.stage, s.status, s.rows) for s in stages], "stage string, status string, rows bigint"
    )


def gated_load(
    wh: Warehouse,
    orders: DataFrame,
    details: DataFrame,
    headers: DataFrame,
    warn_only: Iterable[str] = (),
    overrides: Mapping[str, str | None] | None = None,
    checks: CheckSuite = dq_report,
) -> list[StageResult]:
    """Ingest the delivery, check the whole raw table, and load only if the gate passes.

    Returns one result per stage in order. A blocking failure marks 'dq' as
    failed and every later stage as skipped. ``checks`` may be another suite
    (``quality.sql_checks``), or ``dq_report`` with other thresholds.
    """
    out = []
    ingest = ingest_extracts(wh, orders, details, headers, overrides)
    out.append(StageResult("ingest", "done", ingest.rows))
    gate = evaluate_gate(checks(wh.raw()), warn_only)
    if not gate.passed:
        out.append(StageResult("dq", "failed", len(gate.failing), gate.report))
        out.extend(StageResult(s, "skipped", 0) for s in STAGES[2:])
        return out
    out.append(StageResult("dq", "done", len(gate.failing), gate.report))
    for load in load_star(wh):
        out.append(StageResult(load.table_name, "done", load.rows_added))
    publish_profit_view(wh)
    out.append(StageResult("publish", "done", 1))
    return out


def delivery_days(orders: DataFrame, details: DataFrame) -> list:
    """The distinct file days of a delivery, ascending (one value per day)."""
    days = (
        orders.select(file_day(F.col("file_name")).alias("day"))
        .union(details.select(file_day(F.col("file_name")).alias("day")))
        .where(F.col("day").isNotNull())
        .distinct()
    )
    return sorted(r["day"] for r in days.collect())


@dataclass
class DayLoad:
    day: object
    ingest_rows: int
    failing_checks: list[tuple[str, int]]
    fact_rows_added: int


def run_daily_loads(
    wh: Warehouse,
    orders: DataFrame,
    details: DataFrame,
    headers: DataFrame,
    warn_only: Iterable[str] | None = None,
    added_path: str | None = None,
) -> list[DayLoad]:
    """Replay deliveries day by day as the daily schedule would.

    Each day ingests only that day's files (so orders and lines of different
    days never pair), appends them to the raw table as a load of its own, runs the checks (every
    check warn-only unless ``warn_only`` says otherwise) and the star load.

    Each step runs for all days at once and tells them apart by number, so the number of Spark jobs doesn't grow
    with the days. Raw loads, check counts, marts and keys are those of separate runs. At a day that the checks block, its raw rows
    are kept, the marts hold the days before, and DataQualityGateError is raised.

    When ``added_path`` is given, each day's raw rows that the fact load is
    about to add are written there first, partitioned by ``load_day``.
    """
    warn = CHECK_NAMES if warn_only is None else tuple(warn_only)
    days = delivery_days(orders, details)
    if not days:
        return []
    checked, waiting = wh.raw(), pending_raw(wh)
    loads, rows = ingest_days(wh, days, orders, details, headers)

    history = CheckHistory(wh.spark, scratch_path(wh.spark, "daily_checks"))
    numbers = wh.spark.createDataFrame([(0, None), *enumerate(days, 1)], "load_no int, load_day date")
    history.add(numbers, checked.withColumn("load_no", F.lit(0)).unionByName(rows.drop("load_day")))
    gates = evaluate_gates(history.report(), warn)
    blocked = next((n for n in range(1, len(days) + 1) if not gates[n].passed), None)

    passed = len(days) if blocked is None else blocked - 1
    added = {}
    if passed:
        wh.commit_raw_loads(loads[:passed])
        # Raw rows that no star load has seen yet go in with the first day.
        waiting = waiting.withColumns({"load_no": F.lit(1), "load_day": F.lit(None).cast("date")})
        raw = rows.where(F.col("load_no") <= passed).unionByName(waiting)
        path = scratch_path(wh.spark, "added_rows")
        pending_fact_rows(first_load_lines(raw), wh.table(FACT)).write.parquet(path)
        new = wh.spark.read.schema(raw.schema).parquet(path)
        added = {r["load_no"]: r["count"] for r in new.groupBy("load_no").count().collect()}
        if added_path is not None:
            new = new.where("load_day is not null").drop("load_no").hint("rebalance", "load_day")
            new.write.mode("append").partitionBy("load_day").parquet(added_path)
        load_star(wh, raw=raw)
    if blocked is not None:
        wh.commit_raw_loads([loads[blocked - 1]])
        gates[blocked].raise_if_blocked()
    return [DayLoad(day, loads[n - 1].rows, gates[n].failing, added.get(n, 0)) for n, day in enumerate(days, 1)]


REPLAY_COLUMNS = (
    "load_day", "order_id", "order_date", "customer_id", "region", "amount", "profit", "quantity", "product_id",
)


def replay_additions(
    orders: DataFrame,
    details: DataFrame,
    headers: DataFrame,
    fact: DataFrame,
    overrides: Mapping[str, str | None] | None = None,
) -> DataFrame:
    """The fact rows a day-by-day replay of the deliveries adds, with their load day.

    A day's rows are its files' ingest (pairs only within the day). The fact
    load is incremental by order id, so a row of day d is added exactly when its
    order id is non-NULL, not in the stored fact, and d is the first day that
    id appears. That is one aggregation (first day per id) and two joins
    instead of one run of the daily job per day.
    """
    rows = conform_extracts(orders, details, headers, overrides, pair_by_day=True).rows
    rows = rows.where(F.col("order_id").isNotNull() & F.col("load_day").isNotNull())
    first_day = rows.groupBy(F.col("order_id").alias("_fid")).agg(F.min("load_day").alias("_first_day"))
    loaded = fact.select(F.col("order_id").alias("_loaded_id")).distinct()
    return (
        rows.join(loaded, F.col("order_id") == F.col("_loaded_id"), "left_anti")
        .join(first_day, (F.col("order_id") == F.col("_fid")) & (F.col("load_day") == F.col("_first_day")))
        .select(*REPLAY_COLUMNS)
    )
