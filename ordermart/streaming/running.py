"""Running aggregates over appended rows: data-quality counts and profit by sub-category."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ordermart.operators.quality import CHECK_NAMES, row_checks
from ordermart.schemas import MONEY_TOTAL
from ordermart.streaming.sinks import BatchFolderSink, state_partitions

ROW_CHECKS = CHECK_NAMES[:5]
TOTALS_SCHEMA = T.StructType(
    [T.StructField(n, T.LongType()) for n in ROW_CHECKS] + [T.StructField("ids", T.LongType())]
)
DISTINCT_SCHEMA = T.StructType([T.StructField("distinct_ids", T.LongType())])
PROFIT_SCHEMA = T.StructType(
    [T.StructField("sub_category", T.StringType()), T.StructField("total_profit", MONEY_TOTAL)]
)


def _start(
    df: DataFrame, sink: BatchFolderSink, checkpoint: str, partitions: int | None = None, mode: str = "update"
) -> StreamingQuery:
    with state_partitions(df.sparkSession, partitions):
        return (
            df.writeStream.outputMode(mode)
            .option("checkpointLocation", checkpoint)
            .foreachBatch(sink)
            .start()
        )


@dataclass
class RunningChecks:
    """The six check counts kept current while raw rows are appended.

    Two queries share the raw stream: one global aggregation of the five row
    checks and the non-NULL id count (state: one row), and one de-duplication
    of ids feeding a distinct count (state: every id seen, which the exact
    duplicate check needs). Both keep their state in checkpoints under ``root``.
    """

    spark: SparkSession
    root: str
    partitions: int | None = None

    @property
    def totals(self) -> BatchFolderSink:
        return BatchFolderSink(f"{self.root}/totals")

    @property
    def distinct(self) -> BatchFolderSink:
        return BatchFolderSink(f"{self.root}/distinct_ids")

    def start(self, raw: DataFrame) -> list[StreamingQuery]:
        checks = row_checks()
        counts = raw.agg(*[F.count_if(checks[n]).alias(n) for n in ROW_CHECKS], F.count("order_id").alias("ids"))
        ids = (
            raw.where(F.col("order_id").isNotNull())
            .select("order_id")
            .dropDuplicates(["order_id"])
            .agg(F.count("*").alias("distinct_ids"))
        )
        return [
            _start(counts, self.totals, f"{self.root}/_checkpoints/totals", self.partitions),
            _start(ids, self.distinct, f"{self.root}/_checkpoints/distinct_ids", self.partitions),
        ]

    def report(self) -> DataFrame:
        """Six rows (check_name, failing_count) as of the latest processed batch."""
        t = self.totals.latest(self.spark, TOTALS_SCHEMA, []).first()
        d = self.distinct.latest(self.spark, DISTINCT_SCHEMA, []).first()
        counts = {n: int(t[n]) if t is not None and t[n] is not None else 0 for n in ROW_CHECKS}
        ids = int(t["ids"]) if t is not None and t["ids"] is not None else 0
        distinct = int(d["distinct_ids"]) if d is not None and d["distinct_ids"] is not None else 0
        counts["duplicate_order_id"] = ids - distinct
        return self.spark.createDataFrame(
            [(n, counts[n]) for n in CHECK_NAMES], "check_name string, failing_count bigint"
        )


@dataclass
class RunningProfit:
    """Profit by sub-category kept current while fact rows are appended.

    Each micro-batch of facts is joined to the product dimension (a table, not a
    stream) keeping facts without a product, and folded into per-sub-category
    running sums held in the query's state.
    """

    spark: SparkSession
    root: str
    partitions: int | None = None

    @property
    def sink(self) -> BatchFolderSink:
        return BatchFolderSink(f"{self.root}/totals")

    def start(self, fact: DataFrame, product_dim: DataFrame) -> StreamingQuery:
        dim = product_dim.select("product_key", "sub_category")
        totals = (
            fact.join(dim, "product_key", "left")
            .groupBy("sub_category")
            .agg(F.sum("profit").cast(MONEY_TOTAL).alias("total_profit"))
        )
        return _start(totals, self.sink, f"{self.root}/_checkpoints/profit", self.partitions)

    def report(self) -> DataFrame:
        return self.sink.latest(self.spark, PROFIT_SCHEMA, ["sub_category"])
