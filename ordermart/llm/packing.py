"""Packing tokenized documents into as few training sequences as possible."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.ranks import rank_rows
from ordermart.llm.tokens import token_ids
from ordermart.session import scratch_path
from ordermart.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
#: Parts into which the pieces of one length are cut for ranking.
PARTS = 1024
_PLAN = "length int, low long, high long, sequence long, times int, at int"


def tokenize(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Token ids of every document of ``docs`` (doc_id, text), in pieces of at most ``capacity``.

    ``tokenizer`` is the path of a byte-level BPE ``tokenizer.json`` that every executor can
    open. Each document ends with id 0. Longer ones are cut into full pieces behind a first one that may be shorter.
    A NULL text is empty. Returns doc_id, piece (from 0), start (ids before it in
    the document), length and ids (unsigned 32-bit, little-endian).
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                row, piece, start, length, ids = [], [], [], [], []
                for i, text in enumerate(batch.column(1)):
                    found = token_ids(tokenizer, text.as_py() or "")
                    found = np.append(found, END_OF_DOCUMENT).astype("<u4")
                    first = len(found) % capacity or capacity
                    edges = [0, *range(first, len(found) + 1, capacity)]
                    for k, (a, b) in enumerate(zip(edges, edges[1:], strict=False)):
                        row.append(i)
                        piece.append(k)
                        start.append(a)
                        length.append(b - a)
                        ids.append(found[a:b].tobytes())
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(row, pa.int32())), pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary()),
                ], ["doc_id", "piece", "start", "length", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids binary")


def fullest(free: int, left: dict[int, int]) -> dict[int, int]:
    """Lengths, with how often each is used, whose sum comes closest to ``free`` without going beyond.

    Bit n of ``sums`` says whether some combination of the lengths so far, none used more
    often than ``left`` has it, adds up to n.
    """
    sums, mask, steps = 1, (1 << (free + 1)) - 1, []
    for length in sorted((x for x in left if x <= free), reverse=True):
        for _ in range(min(left[length], free // length)):
            more = (sums | sums << length) & mask
            if more == sums or sums >> free & 1:
                break
            steps.append((length, sums))
            sums = more
    total, used = sums.bit_length() - 1, {}
    for length, before in reversed(steps):
        if not before >> total & 1:
            used[length] = used.get(length, 0) + 1
            total -= length
    return used


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Which pieces go where, by minimum bin slack over the number of pieces of each length.

    Each bin takes the longest piece left and the combination that fills it best. The same bin
    is repeated while its pieces last, so the plan's size depends on ``capacity``, not on the number
    of pieces. Rows are (length, low, high, sequence, times, at): pieces of that length ranked low to
    high - 1 go, ``times`` to each, into the sequences from ``sequence`` on, the first at offset ``at``.
    """
    left = dict(counts)
    used = dict.fromkeys(counts, 0)
    plan, sequence = [], 0
    while left:
        longest = max(left)
        left[longest] -= 1
        fill = fullest(capacity - longest, {k: n for k, n in left.items() if n})
        left[longest] += 1
        fill[longest] = fill.get(longest, 0) + 1
        bins = min(left[k] // n for k, n in fill.items())
        at = 0
        for length, times in sorted(fill.items(), reverse=True):
            plan.append((length, used[length], used[length] + bins * times, sequence, times, at))
            used[length] += bins * times
            at += length * times
            left[length] -= bins * times
            if not left[length]:
                del left[length]
        sequence += bins
    return plan


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (doc_id, piece, length from 1 to ``capacity``, and others).

    Only the number of pieces of each length, ``capacity`` rows at most, is brought together to
    plan the sequences; the pieces then find their places by their rank among those of their length.
    ``pieces`` is read several times and should be a written table. Repeated rows each
    get a place; an empty table gives an empty result.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = F.broadcast(spark.createDataFrame(plan_sequences(counts, capacity), _PLAN).withColumnRenamed("length", "_length"))
    mixed = F.xxhash64("doc_id", "piece")
    ranked = rank_rows(pieces, ["length"], ["doc_id", "piece"], F.pmod(mixed, F.lit(PARTS)).cast("int"), "_rank")
    here = (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("low")) & (F.col("_rank") < F.col("high"))
    nth = F.col("_rank") - F.col("low")
    return ranked.join(plan, here).select(
        *pieces.columns,
        (F.col("sequence") + F.floor(nth / F.col("times"))).alias("sequence_id"),
        (F.col("at") + nth % F.col("times") * F.col("length")).cast("long").alias("offset"),
    )


def pack_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and pack them; returns the pieces with their ids and places.

    The ids stay out of the ranking and are joined to their places at the end.
    """
    path = scratch_path(docs.sparkSession, "pieces")
    pieces = tokenize(docs, tokenizer).withColumn("row", F.monotonically_increasing_id())
    pieces.write.option("compression", "zstd").parquet(path)
    pieces = docs.sparkSession.read.parquet(path)
    return pieces.select("row", "ids").join(pack(pieces.drop("ids")).hint("shuffle_hash"), "row").drop("row")


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens.

    Returns doc_id, piece, start, length, ids_crc32 (of the piece's ids), sequence_id and offset.
    """
    path = scratch_path(spark, "pieces")
    pieces = tokenize(read_table(spark, folder, "documents"), tokenizer_file())
    pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids").write.parquet(path)
    return pack(spark.read.parquet(path))
