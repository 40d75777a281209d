"""Dense, deterministic surrogate keys for rows appended to a table.

A global ``row_number()`` would push every row through one task. Instead the new rows are
range-partitioned and sorted by the key order, each row's position in its partition is recorded, and
the sorted result is checkpointed once (range bounds are sampled and must not move between the two
passes below). Rows are then counted per partition, and each row's key is the start plus the running
count of earlier partitions plus its position. Only one row per partition reaches the offset window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row's index in its low 33 bits


def assign_keys_counted(
    df: DataFrame, order_by: Sequence[Column], key: str, start_after: int = 0
) -> tuple[DataFrame, int]:
    """Add column ``key`` numbering rows ``start_after + 1 ...`` in ``order_by`` order.

    Returns the keyed rows and how many there are. Rows equal in ``order_by``
    take consecutive keys in an unspecified order; a tie-break on the input row
    position lets the range partitioner split a run of equal rows across tasks.
    Requires a checkpoint folder on the session.
    """
    ordered = (
        df.withColumn("_tie", F.monotonically_increasing_id())
        .orderBy(*order_by, F.col("_tie"))
        .withColumn("_rid", F.monotonically_increasing_id())
        .drop("_tie")
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_rid"), _LOCAL_BITS)
    local = F.col("_rid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = ordered.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    keyed = ordered.join(F.broadcast(offsets), part == F.col("_part"))
    value = F.lit(start_after).cast("bigint") + F.col("_start") + local + F.lit(1)
    return keyed.withColumn(key, value.cast("bigint")).drop("_rid", "_part", "_start"), ordered.count()


def assign_keys(df: DataFrame, order_by: Sequence[Column], key: str, start_after: int = 0) -> DataFrame:
    """The keyed rows of :func:`assign_keys_counted`."""
    return assign_keys_counted(df, order_by, key, start_after)[0]
