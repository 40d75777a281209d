"""Exact nearest neighbours by inner product, with 8-bit tiles that leave few pairs to compute."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.sources.tables import read_table

#: Candidates and queries that meet in one task, candidates and queries of one matrix product, pairs computed at once.
GROUP, ASKED, TILE, QUERIES, PAIRS = 16_384, 65_536, 4096, 256, 1 << 16


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not NULL or all zero, every component a finite number."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd & F.exists(vector, lambda x: x != 0), F.lit(False))


class _Quantised:
    """Vectors as 8-bit whole numbers times a scale, with the length of what rounding left over."""

    def __init__(self, vectors: np.ndarray):
        self.exact = vectors
        self.scale = np.abs(vectors).max(axis=1) / 127
        whole = np.rint(vectors / self.scale[:, None])
        # Sums of products of 8-bit numbers are exact in 32-bit floats up to 1040 dimensions, and near enough beyond.
        self.whole = whole.astype(np.int8)
        self.norm = np.sqrt((vectors**2).sum(axis=1))
        self.error = np.sqrt(((vectors - whole * self.scale[:, None]) ** 2).sum(axis=1)) + 1e-6 * self.norm


def _best(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, groups: list[_Quantised], tiles: list[np.ndarray],
          k: int) -> list[list[tuple[float, int]]]:
    """For each query the k best (minus score, id) among all tiles."""
    q = _Quantised(vectors)
    best: list[list[tuple[float, int]]] = [[] for _ in ids]
    floor = np.full(len(ids), -np.inf)
    for tile, tile_ids in zip(groups, tiles, strict=True):
        about = q.whole.astype(np.float32) @ tile.whole.astype(np.float32).T * q.scale[:, None] * tile.scale
        slack = q.norm[:, None] * tile.error + q.error[:, None] * (tile.norm + tile.error)
        own = ids[:, None] == tile_ids
        low = np.where(own, -np.inf, about - slack)
        if low.shape[1] >= k:
            floor = np.maximum(floor, np.partition(low, -k, axis=1)[:, -k])
        row, column = np.nonzero((about + slack >= floor[:, None]) & ~own)
        scores = np.concatenate([np.empty(0)] + [
            (vectors[row[i:i + PAIRS]] * tile.exact[column[i:i + PAIRS]]).sum(axis=1) for i in range(0, len(row), PAIRS)
        ])
        edges = np.searchsorted(row, np.arange(len(ids) + 1))
        for i in range(len(ids)):
            a, b = edges[i], edges[i + 1]
            if a < b:
                found = zip((-scores[a:b]).tolist(), tile_ids[column[a:b]].tolist(), strict=True)
                best[i] = heapq.nsmallest(k, [*best[i], *found])
                if len(best[i]) == k:
                    floor[i] = max(floor[i], -best[i][-1][0])
    return best


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``.

    Both have vec_id and embedding. Each group of candidates meets each block of queries in a task of its own: tiles of
    8-bit products give every inner product up to a known error, and only pairs that may still be among the
    best are computed in double precision. So the result is exact.

    Returns query_id, rank (from 1), vec_id and score, nearest first, ties to the smaller vec_id. A row isn't
    its own neighbour. Vectors that are NULL, zero or hold NULL or non-finite components take
    no part, nor do rows without an id; only vectors of equal length are compared. With fewer than ``k``
    candidates all are returned. Repeated rows count once, as a query and as a neighbour. Other columns are ignored.
    """
    columns = ["vec_id", F.col("embedding").cast("array<double>").alias("embedding")]
    parts, blocks = max(1, -(-vectors.count() // GROUP)), max(1, -(-queries.count() // ASKED))
    good = usable(F.col("embedding")) & F.col("vec_id").isNotNull()
    group = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int") * blocks
    block = F.pmod(F.xxhash64("vec_id", F.lit("query")), F.lit(blocks)).cast("int")
    candidates = vectors.where(good).select(*columns).withColumn("meets", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    candidates = candidates.withColumn("part", group + F.col("meets"))
    asked = queries.where(good).select(*columns).distinct().withColumn("meets", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    asked = asked.withColumn("part", block + F.col("meets") * blocks)
    both = candidates.withColumn("asks", F.lit(False)).union(asked.withColumn("asks", F.lit(True)))
    both = both.withColumn("size", F.size("embedding"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held, groups, tiles = None, [], [], []
        for whole in batches:
            whole = whole.append_column("key", pa.array(zip(
                whole.column("part").to_pylist(), whole.column("size").to_pylist(), strict=True), pa.list_(pa.int32())))
            keys = np.array(whole.column("key").to_pylist() or np.empty((0, 2)), int)
            asks = whole.column("asks").to_numpy(zero_copy_only=False)
            turns = np.flatnonzero((np.diff(keys, axis=0) != 0).any(axis=1) | (np.diff(asks.astype(int)) != 0)) + 1
            for a, b in zip([0, *turns], [*turns, whole.num_rows], strict=True):
                for at in range(a, b, QUERIES if asks[a] else TILE):
                    part = whole.slice(at, min(b - at, QUERIES if asks[a] else TILE))
                    ids = part.column("vec_id").to_numpy()
                    rows = part.column("embedding").flatten().to_numpy().reshape(len(ids), -1)
                    if group != tuple(keys[a]):
                        group, held, groups, tiles = tuple(keys[a]), [], [], []
                    if not asks[a]:
                        held.append((ids, rows))
                        continue
                    if held:
                        every, stacked = (np.concatenate(x) for x in zip(*held, strict=True))
                        if len(np.unique(every)) < len(every):
                            first = {(i, row.tobytes()): at for at, (i, row) in enumerate(zip(every.tolist(), stacked, strict=True))}
                            every, stacked = every[list(first.values())], stacked[list(first.values())]
                        held = []
                        groups = [_Quantised(stacked[i:i + TILE]) for i in range(0, len(every), TILE)]
                        tiles = [every[i:i + TILE] for i in range(0, len(every), TILE)]
                    best = _best(rows, rows, ids, groups, tiles, k)
                    found = [(i, v, -s) for i, of in zip(ids.tolist(), best, strict=True) for s, v in of]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([f[j] for f in found], t) for j, t in enumerate((pa.int64(), pa.int64(), pa.float64()))],
                        ["query_id", "vec_id", "score"])

    found = both.repartition("part", "size").sortWithinPartitions("part", "size", "asks").mapInArrow(
        search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest embeddings for every twentieth one, among all of them."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"), 20)
