"""Idempotent sinks for streaming results.

Every micro-batch is written to its own ``batch_id=<n>`` folder in overwrite
mode. A batch replayed after a failure rewrites the same folder, so the sink is
exactly-once together with the query's checkpoint. Readers take, per key, the
row of the latest batch (update-mode output) or every row (append-mode output).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.session import path_exists


class BatchFolderSink:
    """``foreachBatch`` target writing each micro-batch under ``path``."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def rows(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """All rows written, with their ``batch_id``."""
        full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
        if not path_exists(spark, self.path):
            return spark.createDataFrame([], full)
        return spark.read.schema(full).parquet(self.path)

    def latest(self, spark: SparkSession, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
        """For each key, the values of the latest batch that updated it."""
        values = [c for c in schema.names if c not in keys]
        rows = self.rows(spark, schema)
        last = F.max_by(F.struct(*values), F.col("batch_id")).alias("_last")
        return rows.groupBy(*keys).agg(last).select(*keys, *[F.col(f"_last.{v}").alias(v) for v in values])


@contextmanager
def state_partitions(spark: SparkSession, n: int | None) -> Iterator[None]:
    """Start streaming queries inside this block with ``n`` state partitions.

    A streaming query fixes its shuffle (and state) partition count when it
    starts and keeps it across restarts through its checkpoint; the session
    setting is changed only while the query starts, then restored.
    """
    if n is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    spark.conf.set(key, str(int(n)))
    try:
        yield
    finally:
        spark.conf.set(key, old)
