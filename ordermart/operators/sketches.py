"""Approximate answers in bounded memory: distinct counts, quantiles, heavy hitters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.sources.tables import dedupe_lines

QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def distinct_orders_by_month(fact: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct order ids and exact lines per order month (HyperLogLog++)."""
    d = F.col("order_date")
    return fact.groupBy(F.year(d).cast("int").alias("year"), F.month(d).cast("int").alias("month")).agg(
        F.approx_count_distinct("order_id", relative_sd).alias("orders_estimate"),
        F.count("*").alias("lines"),
    )


DISTINCT_ORDERS_BY_MONTH_EXACT_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       COUNT(DISTINCT order_id) AS orders_estimate, COUNT(*) AS lines
FROM order_fact GROUP BY 1, 2
"""


def profit_quantiles(raw: DataFrame, ps: Sequence[float] = QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of profit and of profit/amount, with exact value counts.

    One scan and a global aggregation whose state is two quantile sketches; the
    rank error is at most n / ``accuracy``.
    """
    amount, profit = F.col("amount"), F.col("profit")
    ratio = F.when((amount > 0) & profit.isNotNull(), profit.cast("double") / amount.cast("double"))
    probs = F.array(*[F.lit(float(p)) for p in ps])
    one = raw.select(profit.cast("double").alias("profit"), ratio.alias("ratio")).agg(
        F.percentile_approx("profit", probs, accuracy).alias("profit_q"),
        F.count("profit").alias("profit_n"),
        F.percentile_approx("ratio", probs, accuracy).alias("ratio_q"),
        F.count("ratio").alias("ratio_n"),
    )
    rows = []
    for measure in ("profit", "ratio"):
        for i, p in enumerate(ps):
            n = F.col(f"{measure}_n")
            value = F.when(n > 0, F.element_at(F.col(f"{measure}_q"), i + 1))
            rows.append(
                F.struct(F.lit(measure).alias("measure"), F.lit(float(p)).alias("p"), value.alias("value"), n.alias("n"))
            )
    return one.select(F.inline(F.array(*rows)))


def heavy_products(details: DataFrame, min_share: float = 0.01, tracked: int = 16_384) -> DataFrame:
    """Products on at least ``min_share`` of distinct delivered lines, with estimated shares.

    A frequent-items sketch with at most ``tracked`` counters per task keeps memory bounded whatever the
    number of products. An estimate is at most 3.5 / ``tracked`` away from the true share.
    """
    error = 3.5 / tracked
    lines = dedupe_lines(details, "product_id").select("product_id")
    most = int(1 / (min_share - error)) + 2
    one = lines.agg(F.expr(f"approx_top_k(product_id, {most}, {tracked})").alias("top"), F.count("*").alias("n"))
    share = F.col("count") / F.col("n")
    return (
        one.select("n", F.inline("top"))
        .where(F.col("item").isNotNull() & (share >= F.lit(min_share - error)))
        .select(F.col("item").alias("product_id"), share.alias("share_estimate"))
    )
