"""Dealing documents into shards that all hold the same mixture of sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.ranks import rank_rows
from ordermart.sources.tables import read_table

#: Parts into which each source, and the whole order, is cut for ranking. A task sorts one part of one source.
PARTS = 4096


def _part(unit: Column) -> Column:
    """The part, 0 to PARTS - 1, of a number from 0 up to 1."""
    return F.least(F.floor(unit * PARTS), F.lit(PARTS - 1)).cast("int")


def interleave(rows: DataFrame, id_column: str, stratum: str, shards: int, seed: int = 0) -> DataFrame:
    """Deal ``rows`` into ``shards`` so that each one has every stratum in proportion.

    The rows of a stratum are shuffled by a seeded hash and ranked; a row's rank
    over the size of its stratum says how far along it stands. Sorted by that
    fraction, the strata interleave in proportion, and equal cuts of the order
    are the shards: their row counts differ by one at most, and so does a
    stratum's share of each shard, up to rounding.

    Adds ``shard`` (from 0) and ``slot`` (from 0 without gaps in each shard). NULL
    is a stratum like any other. Repeated rows, and rows with a NULL id, each get a slot
    of their own. An empty table gives an empty result. Columns of ``rows`` named ``shard``
    or ``slot`` are replaced; names that begin with ``_`` are reserved.
    """
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    shuffled = rows.select(*kept, F.xxhash64(F.lit(seed), F.col(id_column).cast("string")).alias("_hash"))
    unit = F.shiftrightunsigned(F.col("_hash"), 11) / F.lit(float(1 << 53))
    ranked = rank_rows(shuffled, [stratum], ["_hash", id_column], _part(unit), "_rank", "_size")
    placed = ranked.withColumn("_along", (F.col("_rank") + 0.5) / F.col("_size"))
    order = ["_along", "_hash", id_column]
    ordered = rank_rows(placed, [], order, _part(F.col("_along")), "_position", "_rows")
    shard = F.floor(F.col("_position") * shards / F.col("_rows"))
    first = F.ceil(F.col("_shard") * F.col("_rows") / shards)
    return ordered.withColumn("_shard", shard).select(
        *kept, F.col("_shard").cast("int").alias("shard"), (F.col("_position") - first).cast("long").alias("slot")
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document in one of 24 shards with equal row counts and the same mix of sources.

    Returns doc_id, size (bytes of the text in UTF-8, plus 8), text_crc32 (0 for a
    NULL text), law (``rows``: row counts differ by one at most), shard, slot and grown_shard (NULL:
    this law deals all rows anew when the number of shards changes).
    """
    content = F.coalesce(F.col("text"), F.lit(""))
    rows = read_table(spark, folder, "documents").select(
        "doc_id", "source",
        (F.octet_length(content) + 8).cast("long").alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"),
    )
    return interleave(rows, "doc_id", "source", 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source",
    )
