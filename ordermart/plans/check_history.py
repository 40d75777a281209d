"""Data-quality counts of a growing raw table, kept load by load.

A new load is counted alone. Row checks add up; for repeated order ids an index keeps every id with the load that
brought it first, so earlier raw rows are never read again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.operators.quality import CHECK_NAMES, row_checks
from ordermart.operators.star import stored_order_ids
from ordermart.session import remove_folder, scratch_path
from ordermart.streaming.sinks import BatchFolderSink

COUNTS = T.StructType([T.StructField("load_no", T.IntegerType()), T.StructField("load_day", T.DateType()),
                       *[T.StructField(c, T.LongType()) for c in CHECK_NAMES]])
SEEN = T.StructType([T.StructField("order_id", T.StringType()), T.StructField("load_no", T.IntegerType())])


@dataclass
class CheckHistory:
    """Counts of each load and the order ids seen, stored under ``root``."""

    spark: SparkSession
    root: str

    @property
    def counts(self) -> BatchFolderSink:
        return BatchFolderSink(f"{self.root}/counts")

    @property
    def seen(self) -> BatchFolderSink:
        return BatchFolderSink(f"{self.root}/order_ids")

    def add(self, loads: DataFrame, rows: DataFrame) -> None:
        """Count new loads: ``loads`` has load_no and load_day, ``rows`` their raw rows with load_no.

        Numbers must lie above those of all loads added before. Several loads may be added at once, to catch up, and a load may have no
        rows. Adding the same loads again replaces them, so a run that stopped can be repeated.
        """
        loads = loads.select("load_no", "load_day")
        first = loads.agg(F.min("load_no")).first()[0]
        if first is None:
            return
        # The rows may take joins to compute. What the counts need of them is written once and read for each count.
        path = scratch_path(self.spark, "checked_rows")
        rows.select("load_no", "order_id", *[failing.alias(name) for name, failing in row_checks().items()]).write.parquet(path)
        rows = self.spark.read.parquet(path)
        known = self.seen.rows(self.spark, SEEN).where(F.col("batch_id") < first)
        ids = rows.where("order_id is not null").groupBy("order_id").agg(F.min("load_no").alias("load_no"))
        self.seen(ids.join(stored_order_ids(ids, known), "order_id", "left_anti"), first)
        added = self.seen.rows(self.spark, SEEN).where(F.col("batch_id") == first)
        new_ids = added.groupBy("load_no").agg(F.count("*").alias("new_ids"))
        found = rows.groupBy("load_no").agg(*[F.count_if(F.col(name)).alias(name) for name in row_checks()], F.count("order_id").alias("ids"))
        found = found.join(new_ids, "load_no", "left").withColumn("duplicate_order_id", F.col("ids") - F.coalesce("new_ids", F.lit(0)))
        counts = loads.join(found, "load_no", "left").fillna(0, list(CHECK_NAMES))
        self.counts(counts.select(*COUNTS.names), first)
        remove_folder(self.spark, path)

    def report(self) -> DataFrame:
        """load_no, load_day, check_name and failing_count over all raw rows up to that load; six rows a load."""
        so_far = Window.orderBy("load_no").rowsBetween(Window.unboundedPreceding, 0)
        counts = self.counts.rows(self.spark, COUNTS).withColumns({c: F.sum(c).over(so_far) for c in CHECK_NAMES})
        return counts.unpivot(["load_no", "load_day"], list(CHECK_NAMES), "check_name", "failing_count")
