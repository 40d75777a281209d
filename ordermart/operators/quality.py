"""Data-quality checks over raw rows, their fused report and the load gate.

The six checks are computed in one aggregation, so the raw table is scanned
once however many checks there are. Rows are counted, never removed.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from decimal import Decimal
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ordermart.schemas import RAW_COLUMNS

_LOG = logging.getLogger(__name__)

CHECK_NAMES = (
    "null_order_id",
    "null_order_date",
    "negative_amount",
    "negative_profit",
    "profit_ratio_gt_5",
    "duplicate_order_id",
)

# Default thresholds: a loss below this fails 'negative_profit'; a profit above
# this multiple of a positive amount fails 'profit_ratio_gt_5'.
LOSS_LIMIT = -10000
RATIO_LIMIT = 5


def row_checks(loss_limit: int | Decimal = LOSS_LIMIT, ratio_limit: int | Decimal = RATIO_LIMIT) -> dict[str, Column]:
    """Predicates of the five row-level checks. NULL measures never fail; bounds are strict."""
    amount, profit = F.col("amount"), F.col("profit")
    return {
        "null_order_id": F.col("order_id").isNull(),
        "null_order_date": F.nullif(F.trim(F.col("order_date")), F.lit("")).isNull(),
        "negative_amount": amount < F.lit(0),
        "negative_profit": profit < F.lit(loss_limit),
        "profit_ratio_gt_5": (amount > F.lit(0)) & (profit > F.lit(ratio_limit) * amount),
    }


def check_counts(
    raw: DataFrame, loss_limit=LOSS_LIMIT, ratio_limit=RATIO_LIMIT, key: Sequence[str] = ("order_id",)
) -> DataFrame:
    """One row with a failing count per check, from a single aggregation.

    The duplicate check counts surplus rows: those without a NULL in ``key`` minus their distinct keys. With
    the product in the key, orders of several lines pass.
    """
    aggs = [F.count_if(p).alias(n) for n, p in row_checks(loss_limit, ratio_limit).items()]
    complete = F.count_if(reduce(and_, [F.col(c).isNotNull() for c in key]))
    aggs.append((complete - F.count_distinct(*key)).alias("duplicate_order_id"))
    return raw.agg(*aggs)


def dq_report(
    raw: DataFrame, loss_limit=LOSS_LIMIT, ratio_limit=RATIO_LIMIT, key: Sequence[str] = ("order_id",)
) -> DataFrame:
    """Six rows ``(check_name, failing_count)``, zeros included; six zeros on empty input."""
    return check_counts(raw, loss_limit, ratio_limit, key).unpivot(
        [], list(CHECK_NAMES), "check_name", "failing_count"
    )


#: Turns the raw table into a report with the columns check_name and failing_count.
CheckSuite = Callable[[DataFrame], DataFrame]


class DataQualityGateError(RuntimeError):
    """Raised when a blocking check fails; carries the failing report rows."""

    def __init__(self, failing: list[tuple[str, int]], blocking: list[str]):
        self.failing = failing
        self.blocking = blocking
        detail = ", ".join(f"{n}={c}" for n, c in failing)
        super().__init__(f"data-quality gate failed on {', '.join(blocking)} ({detail})")


@dataclass
class GateResult:
    """Outcome of the gate: the full report, the failing checks and those that block."""

    report: list[tuple[str, int]]
    warn_only: frozenset[str] = field(default_factory=frozenset)

    @property
    def failing(self) -> list[tuple[str, int]]:
        return [(n, c) for n, c in self.report if c > 0]

    @property
    def blocking(self) -> list[str]:
        return [n for n, _ in self.failing if n not in self.warn_only]

    @property
    def passed(self) -> bool:
        return not self.blocking

    def raise_if_blocked(self) -> None:
        if self.blocking:
            raise DataQualityGateError(self.failing, self.blocking)


def evaluate_gate(report: DataFrame, warn_only: Iterable[str] = ()) -> GateResult:
    """Collect the report (a row per check), log it, and decide whether the load may go on."""
    return _gate(report.collect(), warn_only)


def evaluate_gates(report: DataFrame, warn_only: Iterable[str] = ()) -> dict[int, GateResult]:
    """The gate after each load, by ``load_no``, from a report with a row per load and check."""
    loads: dict[int, list[Row]] = {}
    for row in report.orderBy("load_no").collect():
        loads.setdefault(row["load_no"], []).append(row)
    return {load_no: _gate(rows, warn_only) for load_no, rows in loads.items()}


def _gate(report: Iterable[Row], warn_only: Iterable[str]) -> GateResult:
    rows = [(r["check_name"], int(r["failing_count"] or 0)) for r in report]
    for name, count in rows:
        _LOG.info("check %s: %d failing", name, count)
    return GateResult(report=rows, warn_only=frozenset(warn_only))


def failing_checks(report: DataFrame) -> DataFrame:
    """The report rows with a failing count above zero."""
    return report.where(F.col("failing_count") > 0)


def dq_gate(
    raw: DataFrame, warn_only: Iterable[str] = (), stop: bool = True, checks: CheckSuite = dq_report
) -> DataFrame:
    """Run the checks and gate on them. ``checks`` may be another suite, or ``dq_report`` with other thresholds.

    Returns the failing checks (an empty frame means the gate passes). When
    ``stop`` is true and a check outside ``warn_only`` fails, raises
    :class:`DataQualityGateError` carrying the failing rows instead.
    """
    gate = evaluate_gate(checks(raw), warn_only)
    if stop:
        gate.raise_if_blocked()
    spark = raw.sparkSession
    return spark.createDataFrame(gate.failing, "check_name string, failing_count bigint")


def dq_failing_rows(raw: DataFrame) -> DataFrame:
    """Every raw row failing at least one check, with the checks it fails, in check order.

    Ids on more than one row are found by an aggregation that pre-combines on the
    map side; the join back lets adaptive execution split a hot id.
    """
    dup_ids = (
        raw.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count("*").alias("_rows"))
        .where(F.col("_rows") > 1)
        .select(F.col("order_id").alias("_dup_id"), F.lit(True).alias("_dup"))
    )
    flagged = raw.join(dup_ids, raw["order_id"] == dup_ids["_dup_id"], "left")
    checks = dict(row_checks())
    checks["duplicate_order_id"] = F.coalesce(F.col("_dup"), F.lit(False))
    names = F.array_compact(F.array(*[F.when(checks[n], F.lit(n)) for n in CHECK_NAMES]))
    return (
        flagged.select(*[F.col(c) for c in RAW_COLUMNS], names.alias("failed_checks"))
        .where(F.size("failed_checks") > 0)
    )


# Alternative thresholds for tuning the two threshold checks.
LOSS_THRESHOLDS = (-1000, -5000, -10000, -50000)
RATIO_THRESHOLDS = (2, 3, 5, 10)


def dq_threshold_sweep(
    raw: DataFrame,
    loss_thresholds: Sequence[int] = LOSS_THRESHOLDS,
    ratio_thresholds: Sequence[int] = RATIO_THRESHOLDS,
) -> DataFrame:
    """Failing counts of the two threshold checks under alternative thresholds, in one scan."""
    amount, profit = F.col("amount"), F.col("profit")
    entries = []
    for t in loss_thresholds:
        entries.append(("negative_profit", float(t), F.count_if(profit < F.lit(t))))
    for t in ratio_thresholds:
        entries.append(("profit_ratio_gt", float(t), F.count_if((amount > 0) & (profit > F.lit(t) * amount))))
    one = raw.agg(*[c.alias(f"c{i}") for i, (_, _, c) in enumerate(entries)])
    rows = F.array(
        *[
            F.struct(F.lit(name).alias("check_name"), F.lit(t).alias("threshold"), F.col(f"c{i}").alias("failing_count"))
            for i, (name, t, _) in enumerate(entries)
        ]
    )
    return one.select(F.inline(rows))


def dq_report_by_file(paired_rows: DataFrame) -> DataFrame:
    """Failing counts of the four value checks per detail file, zeros included.

    ``paired_rows`` are conformed rows tagged with ``detail_file``; rows without
    a detail file are left out.
    """
    checks = row_checks()
    names = ("null_order_date", "negative_amount", "negative_profit", "profit_ratio_gt_5")
    per_file = (
        paired_rows.where(F.col("detail_file").isNotNull())
        .groupBy(F.col("detail_file").alias("file_name"))
        .agg(*[F.count_if(checks[n]).alias(n) for n in names])
    )
    return per_file.unpivot(["file_name"], list(names), "check_name", "failing_count")


# The six checks as Spark SQL over a view named raw_orders: the default suite for
# run_custom_checks, and a model for writing one's own.
DEFAULT_CHECK_SQL = """
SELECT check_name, failing_count FROM (
  SELECT
    count_if(order_id IS NULL) AS null_order_id,
    count_if(nullif(trim(order_date), '') IS NULL) AS null_order_date,
    count_if(amount < 0) AS negative_amount,
    count_if(profit < -10000) AS negative_profit,
    count_if(amount > 0 AND profit > 5 * amount) AS profit_ratio_gt_5,
    count(order_id) - count(DISTINCT order_id) AS duplicate_order_id
  FROM raw_orders
) UNPIVOT (failing_count FOR check_name IN (
  null_order_id, null_order_date, negative_amount, negative_profit, profit_ratio_gt_5, duplicate_order_id
))
"""


def run_custom_checks(spark: SparkSession, sql_text: str) -> DataFrame:
    """Run a user's own check suite written in Spark SQL over registered views.

    The statement must return a ``failing_count`` column; without a
    ``check_name`` a check is called ``unnamed``.
    """
    df = spark.sql(sql_text)
    if "failing_count" not in df.columns:
        raise ValueError("a check suite must return a 'failing_count' column")
    name = F.coalesce(F.col("check_name").cast("string"), F.lit("unnamed")) if "check_name" in df.columns else F.lit("unnamed")
    return df.select(name.alias("check_name"), F.col("failing_count").cast("bigint").alias("failing_count"))


def sql_checks(sql_text: str) -> CheckSuite:
    """A suite for the gate from a Spark SQL statement over a view named raw_orders."""
    def run(raw: DataFrame) -> DataFrame:
        raw.createOrReplaceTempView("raw_orders")
        return run_custom_checks(raw.sparkSession, sql_text)

    return run


def _checks_sql(source: str) -> str:
    return f"""
SELECT 'null_order_id' AS check_name, COUNT(*) FILTER (WHERE order_id IS NULL) AS failing_count FROM {source}
UNION ALL SELECT 'null_order_date', COUNT(*) FILTER (WHERE nullif(trim(order_date), '') IS NULL) FROM {source}
UNION ALL SELECT 'negative_amount', COUNT(*) FILTER (WHERE amount < 0) FROM {source}
UNION ALL SELECT 'negative_profit', COUNT(*) FILTER (WHERE profit < -10000) FROM {source}
UNION ALL SELECT 'profit_ratio_gt_5', COUNT(*) FILTER (WHERE amount > 0 AND profit > 5 * amount) FROM {source}
UNION ALL SELECT 'duplicate_order_id', COUNT(order_id) - COUNT(DISTINCT order_id) FROM {source}
"""


# DuckDB statements of the checks over the raw table.
DQ_REPORT_SQL = _checks_sql("raw_orders")
DQ_GATE_SQL = f"SELECT * FROM ({DQ_REPORT_SQL}) WHERE failing_count > 0"
DQ_FAILING_ROWS_SQL = """
WITH dup AS (SELECT order_id FROM raw_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING COUNT(*) > 1),
flags AS (
  SELECT r.*, list_filter([
      CASE WHEN r.order_id IS NULL THEN 'null_order_id' END,
      CASE WHEN nullif(trim(r.order_date), '') IS NULL THEN 'null_order_date' END,
      CASE WHEN r.amount < 0 THEN 'negative_amount' END,
      CASE WHEN r.profit < -10000 THEN 'negative_profit' END,
      CASE WHEN r.amount > 0 AND r.profit > 5 * r.amount THEN 'profit_ratio_gt_5' END,
      CASE WHEN r.order_id IN (SELECT order_id FROM dup) THEN 'duplicate_order_id' END
    ], lambda x: x IS NOT NULL) AS failed_checks
  FROM raw_orders r
)
SELECT * FROM flags WHERE len(failed_checks) > 0
"""
DQ_THRESHOLD_SWEEP_SQL = """
SELECT 'negative_profit' AS check_name, CAST(t AS DOUBLE) AS threshold,
       (SELECT COUNT(*) FROM raw_orders WHERE profit < t) AS failing_count
FROM (VALUES (-1000), (-5000), (-10000), (-50000)) v(t)
UNION ALL
SELECT 'profit_ratio_gt', CAST(t AS DOUBLE),
       (SELECT COUNT(*) FROM raw_orders WHERE amount > 0 AND profit > t * amount)
FROM (VALUES (2), (3), (5), (10)) v(t)
"""
QUARANTINE_LOAD_SQL = """
WITH judged AS (
  SELECT r.*, list_filter([
      CASE WHEN r.order_id IS NULL THEN 'null_order_id' END,
      CASE WHEN nullif(trim(r.order_date), '') IS NULL THEN 'null_order_date' END,
      CASE WHEN r.amount < 0 THEN 'negative_amount' END,
      CASE WHEN r.profit < -10000 THEN 'negative_profit' END,
      CASE WHEN r.amount > 0 AND r.profit > 5 * r.amount THEN 'profit_ratio_gt_5' END
    ], lambda x: x IS NOT NULL) AS failed_checks,
    row_number() OVER (PARTITION BY order_id, order_date, customer_id, region, amount, profit, quantity, product_id,
                       category, sub_category) AS copy
  FROM raw_orders r
)
SELECT * EXCLUDE (copy), CASE
    WHEN len(failed_checks) > 0 THEN 'failed'
    WHEN order_id IN (SELECT order_id FROM order_fact) THEN 'known'
    WHEN order_id IN (SELECT order_id FROM judged WHERE len(failed_checks) > 0 AND order_id IS NOT NULL) THEN 'held'
    WHEN copy > 1 THEN 'repeated' ELSE 'loaded' END AS outcome
FROM judged
"""
