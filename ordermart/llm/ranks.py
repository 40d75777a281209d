"""Exact ranks and positions of very many rows, without one task that sees them all."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_rows(rows: DataFrame, groups: Sequence[str], order: Sequence[str], bucket: Column,
              rank: str, total: str | None = None) -> DataFrame:
    """Add ``rank``, each row's position from 0 within its ``groups``, ordered by ``bucket`` and then ``order``.

    ``bucket`` must rise with the wished order and split each group into parts
    that one task can sort. Only the counts per part are summed up in order, so a
    group may hold any share of the rows. ``total`` names a column for the
    group's row count. Without ``groups`` all rows form one group; the number of
    buckets then bounds what the one summing task reads. NULL is a group of its own.
    """
    keyed = rows.withColumn("_bucket", bucket)
    counts = keyed.groupBy(*groups, "_bucket").agg(F.count("*").alias("_count"))
    whole = Window.partitionBy(*groups)
    counts = counts.select(
        *[F.col(g).alias(f"_group{i}") for i, g in enumerate(groups)],
        F.col("_bucket").alias("_part"),
        (F.sum("_count").over(whole.orderBy("_bucket")) - F.col("_count")).alias("_before"),
        F.sum("_count").over(whole).alias("_total"),
    )
    same = F.col("_bucket") == F.col("_part")
    for i, g in enumerate(groups):
        same &= F.col(g).eqNullSafe(F.col(f"_group{i}"))
    place = F.row_number().over(Window.partitionBy(*groups, "_bucket").orderBy(*order)) - 1
    added = [(F.col("_before") + F.col("_place")).alias(rank)]
    if total:
        added.append(F.col("_total").alias(total))
    return keyed.withColumn("_place", place).join(counts, same).select(*rows.columns, *added)
