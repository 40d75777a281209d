"""Copying a table to an external SQL database and reading it back in parallel.

Rows are appended over JDBC in multi-row batches. Each copied row carries a
dense integer key, so the copy can be read back as equal, parallel key ranges
(one query per range) instead of one sequential scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators.keys import assign_keys

DEFAULT_BATCH_SIZE = 5000


def export_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
    key_column: str = "row_key",
    start_after: int = 0,
) -> None:
    """Append ``df`` to ``table`` in batches of ``batch_size`` rows.

    Rows get ``key_column`` numbered ``start_after + 1 ...`` (pass the target's
    current maximum when appending to a non-empty copy). Each task writes its
    rows in its own transaction.
    """
    keyed = assign_keys(df, [], key_column, start_after)
    props = dict(properties or {})
    props["batchsize"] = str(batch_size)
    keyed.write.jdbc(url, table, mode="append", properties=props)


def key_range(spark: SparkSession, url: str, table: str, key_column: str, properties=None) -> tuple[int, int]:
    """Smallest and largest key of the copy (one row read back)."""
    bounds = spark.read.jdbc(
        url,
        f"(SELECT MIN({key_column}) AS lo, MAX({key_column}) AS hi FROM {table}) bounds",
        properties=dict(properties or {}),
    ).first()
    return int(bounds["lo"] or 0), int(bounds["hi"] or 0)


def read_table_parallel(
    spark: SparkSession,
    url: str,
    table: str,
    num_partitions: int,
    properties: Mapping[str, str] | None = None,
    key_column: str = "row_key",
    keep_key: bool = False,
) -> DataFrame:
    """Read ``table`` back as ``num_partitions`` equal key ranges queried in parallel."""
    lo, hi = key_range(spark, url, table, key_column, properties)
    df = spark.read.jdbc(
        url,
        table,
        column=key_column,
        lowerBound=lo,
        upperBound=hi + 1,
        numPartitions=max(1, num_partitions),
        properties=dict(properties or {}),
    )
    return df if keep_key else df.drop(key_column)


def copy_roundtrip(df: DataFrame, url: str, table: str, num_partitions: int, properties=None) -> DataFrame:
    """Append ``df`` to the external table and return the whole table read back in ranges."""
    export_table(df, url, table, properties)
    back = read_table_parallel(df.sparkSession, url, table, num_partitions, properties)
    return back.select(*[F.col(c).cast(t) for c, t in df.dtypes])
