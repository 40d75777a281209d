"""Delivered files and lines per landing day, counted as files arrive."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ordermart.sources.tables import file_day
from ordermart.streaming.sinks import BatchFolderSink, state_partitions
from ordermart.streaming.sources import event_time

PER_FILE_SCHEMA = T.StructType(
    [
        T.StructField("received_date", T.DateType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("lines", T.LongType()),
        T.StructField("late", T.BooleanType()),
    ]
)


@dataclass
class DeliveryCounts:
    """Per landing day: files, distinct lines and files that landed late.

    The stream carries a watermark of ``lateness`` on the landing time. Copies
    of a line are dropped within the watermark, lines are counted per (day
    window, file) in state that is released once the watermark passes the day,
    and each batch's updated per-file counts go to an idempotent sink. The
    per-day figures are a small roll-up of those per-file rows.
    """

    spark: SparkSession
    root: str
    lateness: str = "3 days"
    partitions: int | None = None

    @property
    def sink(self) -> BatchFolderSink:
        return BatchFolderSink(f"{self.root}/per_file")

    def start(self, details: DataFrame) -> StreamingQuery:
        # The landing date is taken from the wall-clock value; the instant only
        # drives the watermark and the day windows that bound state.
        lines = (
            event_time(
                details.select(
                    "file_name", "line_no", "received_at", F.to_date("received_at").alias("received_date")
                )
            )
            .withWatermark("received_at", self.lateness)
            .dropDuplicatesWithinWatermark(["file_name", "line_no"])
        )
        day = F.window("received_at", "1 day")
        late = F.datediff(F.col("received_date"), file_day(F.col("file_name"))) > 1
        per_file = lines.groupBy(day.alias("day"), "file_name").agg(
            F.min("received_date").alias("received_date"), F.count("*").alias("lines"), F.max(late).alias("late")
        )
        out = per_file.select("received_date", "file_name", "lines", "late")
        with state_partitions(self.spark, self.partitions):
            return (
                out.writeStream.outputMode("update")
                .option("checkpointLocation", f"{self.root}/_checkpoints/per_file")
                .foreachBatch(self.sink)
                .start()
            )

    def report(self) -> DataFrame:
        per_file = self.sink.latest(self.spark, PER_FILE_SCHEMA, ["received_date", "file_name"])
        return per_file.groupBy("received_date").agg(
            F.count("*").alias("files"),
            F.sum("lines").cast("bigint").alias("lines"),
            F.count_if(F.col("late")).alias("late_files"),
        )


# DuckDB statement of the final per-day result over the whole order-lines table.
DAILY_DELIVERY_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT file_name, line_no, received_at FROM detail_extract)
SELECT CAST(received_at AS DATE) AS received_date, COUNT(DISTINCT file_name) AS files, COUNT(*) AS lines,
       COUNT(DISTINCT file_name) FILTER (WHERE CAST(received_at AS DATE)
            - strptime(regexp_extract(file_name, '_([0-9]{8})_', 1), '%Y%m%d')::DATE > 1) AS late_files
FROM d GROUP BY 1
"""
