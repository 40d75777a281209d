"""Short codes for vectors: each part of a vector is replaced by the nearest entry of a codebook fitted to all of them.

Fitting assigns every part to its nearest entry again and again while the entries move. Each part keeps its few
closest entries with lower bounds of their distances, and one bound for all other entries. After entries have
moved by a known distance, most parts are still sure of their entry; only the others compute distances again.
All numbers are whole, so the result is exact and doesn't depend on how rows are dealt out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.session import scratch_path
from ordermart.sources.tables import read_table

#: Whole numbers per unit of a component.
SCALE = 256
#: Distances closer than this are told apart by whole numbers, not by bounds.
SLACK = 1e-3


class CodedVectors(NamedTuple):
    """vec_id, codes (one byte a part), error and the columns kept; and the codebooks as whole numbers [part, entry, component]."""

    rows: DataFrame
    codebooks: np.ndarray


def _whole(components: np.ndarray, parts: int) -> np.ndarray:
    """Vectors as whole numbers [vector, part, component]; raises where their squares wouldn't be exact."""
    whole = np.floor(components.astype(np.float64) * SCALE).reshape(len(components), parts, components.shape[1] // parts)
    if whole.size and np.abs(whole).max() > np.sqrt(2**51 / whole.shape[2]):
        raise ValueError("A vector has a component too large for exact distances.")
    return whole


def _below(bounds: np.ndarray) -> np.ndarray:
    """Bounds in 16 bits, rounded down."""
    with np.errstate(over="ignore"):
        return np.nextafter(bounds.astype(np.float16), np.float16(-np.inf))


def _ranked(squares: np.ndarray, entries: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` nearest entries in order, ties to the lower index, and their squared distances."""
    keys = squares.astype(np.int64) * 256 + entries
    if most < keys.shape[1]:
        keys = np.partition(keys, most - 1, axis=1)[:, :most]
    keys = np.sort(keys, axis=1)
    return keys % 256, keys // 256


def scan_all(part: np.ndarray, book: np.ndarray, b: int) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``part`` its ``b`` closest entries of ``book``, and lower bounds: of the second to the last of them, then of all others."""
    squares = (part**2).sum(axis=1)[:, None] - 2 * part @ book.T + (book**2).sum(axis=1)
    near, found = _ranked(squares, np.arange(len(book)), min(b + 1, len(book)))
    bounds = np.full((len(part), b), np.inf)
    bounds[:, :found.shape[1] - 1] = np.sqrt(found[:, 1:])
    return near[:, :b], bounds


def scan_doubtful(part: np.ndarray, book: np.ndarray, moved: np.ndarray, near: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``near`` and ``bounds`` of scan_all after each entry moved by ``moved``, and how many entries each row had to look at.

    A row whose own entry is nearer than every bound keeps it. Where only bounds of listed entries are in doubt, those are compared
    by whole numbers; where the bound of all others is, the whole codebook is.
    """
    near, bounds = near.astype(np.int64), bounds.astype(np.float64)
    reach = np.sqrt(((part - book[near[:, 0]]) ** 2).sum(axis=1)) + SLACK
    bounds[:, :-1] -= moved[near[:, 1:]]
    bounds[:, -1] -= moved.max()
    doubtful = bounds <= reach[:, None]
    b = near.shape[1]
    looked = np.where(doubtful.any(axis=1), b + 1 - doubtful[:, ::-1].argmax(axis=1), 1)
    some, every = np.flatnonzero((looked > 1) & (looked <= b)), np.flatnonzero(looked > b)
    if len(some):
        listed = near[some]
        near[some], found = _ranked(((part[some, None] - book[listed]) ** 2).sum(axis=2), listed, b)
        bounds[some, :-1] = np.sqrt(found[:, 1:])
    if len(every):
        near[every], bounds[every] = scan_all(part[every], book, b)
    return near, bounds, looked


def _shorter(near: np.ndarray, bounds: np.ndarray, b: int) -> tuple[np.ndarray, np.ndarray]:
    """Lists of [vector, part, entry] cut to the ``b`` entries with the lowest bounds; the bound of all others takes in the rest."""
    order = np.argsort(bounds[..., :-1], axis=-1, kind="stable")
    listed = np.take_along_axis(near[..., 1:], order, axis=-1)
    lower = np.take_along_axis(bounds[..., :-1], order, axis=-1)
    rest = np.minimum(bounds[..., -1], lower[..., b - 1:].min(axis=-1, initial=np.inf))
    return (np.concatenate([near[..., :1], listed[..., :b - 1]], axis=-1),
            np.concatenate([lower[..., :b - 1], rest[..., None]], axis=-1))


def _binaries(rows: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in rows], pa.binary())


def _numbers(column: pa.Array, kind: type, *shape: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), *shape)


def _assign(books: np.ndarray, moved: np.ndarray | None, b: int, keep: Sequence[str], last: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that assigns every part to its nearest entry, from scratch or from the lists that the one before kept; the last one keeps none."""
    parts = len(books)

    def first(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        vectors = _whole(batch.column("embedding").flatten().to_numpy().reshape(batch.num_rows, -1), parts)
        found = [scan_all(vectors[:, p], books[p], b) for p in range(parts)]
        return vectors, np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)

    def again(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        vectors = _numbers(batch.column("vector"), np.int32, parts, books.shape[2]).astype(np.float64)
        near, bounds = _numbers(batch.column("near"), np.uint8, parts, -1), _numbers(batch.column("bounds"), np.float16, parts, -1)
        found = [scan_doubtful(vectors[:, p], books[p], moved[p], near[:, p], bounds[:, p]) for p in range(parts)]
        near, bounds, looked = (np.stack(x, axis=1) for x in zip(*found, strict=True))
        # As long as nearly all parts of these rows needed.
        enough = int(np.quantile(looked, 0.98, method="higher"))
        return vectors, *_shorter(near, bounds, min(max(2, enough), near.shape[2]))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            sizes = np.zeros(whole.num_rows) if moved is None else np.array([len(x) for x in whole.column("near").to_pylist()])
            for size in np.unique(sizes):
                batch = whole.filter(pa.array(sizes == size))
                vectors, near, bounds = first(batch) if moved is None else again(batch)
                own = np.stack([books[p][near[:, p, 0].astype(int)] for p in range(parts)], axis=1)
                error = ((vectors - own) ** 2).sum(axis=(1, 2)).astype(np.int64)
                columns = {c: batch.column(c) for c in ("vec_id", *keep)}
                columns |= {"codes": _binaries(near[:, :, 0].astype(np.uint8)), "error": pa.array(error)}
                if not last:
                    columns |= {"vector": _binaries(vectors.astype(np.int32)), "near": _binaries(near.astype(np.uint8)), "bounds": _binaries(_below(bounds))}
                yield pa.RecordBatch.from_pydict(columns)

    return task


def _moved_books(assigned: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry moved to the mean of its parts, rounded down; tasks send one sum for each number in the codebooks."""
    parts, entries, width = books.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            vectors = _numbers(batch.column("vector"), np.int32, parts, width).astype(np.int64)
            codes = _numbers(batch.column("codes"), np.uint8, parts)
            for p in range(parts):
                np.add.at(total[p], codes[:, p], np.insert(vectors[:, p], width, 1, axis=1))
        used = np.flatnonzero(total[..., -1].repeat(width + 1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total.reshape(-1)[used])], ["place", "total"])

    summed = assigned.select("vector", "codes").mapInArrow(sums, "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
    total = np.zeros(parts * entries * (width + 1), np.int64)
    for row in summed.collect():
        total[row.place] = row.total
    total = total.reshape(parts, entries, width + 1)
    counts = total[..., -1:]
    return np.where(counts > 0, total[..., :-1] // np.maximum(counts, 1), books.astype(np.int64)).astype(np.float64)


def _finite(vector: Column) -> Column:
    return ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))


def compress(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, keep: Sequence[str] = ()) -> CodedVectors:
    """Fit a codebook of ``entries`` (256 at most) to each of ``parts`` equal parts of all ``vectors`` (vec_id, embedding), and code them.

    Components are taken as whole numbers, floor(256 * x). Codebooks start with the vectors of the smallest ids; each of ``rounds``
    assigns parts to the nearest entry, ties to the lower index, and moves entries to the mean of their parts, rounded down.
    Entries without parts stay. Parts are assigned once more at the end; error is the sum of their squared distances.

    Each assignment is written to the checkpoint folder, and the next one starts from the lists it kept. Only codebooks pass through the driver.

    Left out are vectors that are NULL, hold NULL or non-finite components, can't be cut into ``parts`` or differ in length from the
    one with the smallest id. Rows with a NULL id are coded but come last in choosing the start; rows with equal ids go by their vectors.
    With fewer vectors than ``entries`` the codebooks are smaller. Components beyond some ten thousand raise an error, as their
    squares aren't exact. ``keep`` names further columns to carry along; all others are ignored.
    """
    spark, vector = vectors.sparkSession, F.col("embedding")
    fit = _finite(vector) & (F.size(vector) > 0) & (F.size(vector) % parts == 0)
    rows = vectors.where(fit).select("vec_id", *keep, vector.cast("array<double>").alias("embedding"))
    start = rows.select("vec_id", "embedding").orderBy(F.col("vec_id").asc_nulls_last(), "embedding")
    smallest = start.first()
    length = len(smallest.embedding) if smallest else parts
    rows, start = (x.where(F.size("embedding") == length) for x in (rows, start))
    begin = np.array([r.embedding for r in start.limit(entries).collect()]).reshape(-1, length)
    books, moved, b = _whole(begin, parts).transpose(1, 0, 2), None, max(2, entries // 8)
    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.select("vec_id", *keep).schema)
    result = f"{kept}codes binary, error long"
    if not len(begin):
        return CodedVectors(spark.createDataFrame([], result), books)
    for step in range(rounds + 1):
        path = scratch_path(spark, "vector_codes")
        schema = result + ", vector binary, near binary, bounds binary" * (step < rounds)
        rows.mapInArrow(_assign(books, moved, min(b, len(begin)), keep, step == rounds), schema).write.parquet(path)
        rows = spark.read.parquet(path)
        if step < rounds:
            before, books = books, _moved_books(rows, books)
            moved = np.sqrt(((books - before) ** 2).sum(axis=2))
    return CodedVectors(rows, books.astype(np.int64))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Code all embeddings: vec_id, code (two hexadecimal digits a part), error, the error of all with the same label, and the codebooks' digest."""
    coded = compress(read_table(spark, folder, "embeddings"), keep=["label"])
    digest = hashlib.sha256(",".join(map(str, coded.codebooks.reshape(-1).tolist())).encode()).hexdigest()
    of_label = coded.rows.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.rows.join(of_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
