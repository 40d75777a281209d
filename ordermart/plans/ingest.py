"""Ingest runs: delivered extracts into the raw table.

``ingest_extracts`` appends a delivery, ``reingest_overwrite`` replaces the raw
table with it, and ``incremental_file_ingest`` appends only files not loaded
before, recording them with the append so that reruns and restarts load each
file exactly once.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.conform import conform_extracts
from ordermart.operators.headers import DEFAULT_OVERRIDES, header_collisions
from ordermart.plans.warehouse import RawLoad, Warehouse
from ordermart.sources.csv_files import read_csv_extracts
from ordermart.sources.tables import file_day


@dataclass
class IngestResult:
    """What an ingest run did: the committed load (if any) and the files left out."""

    load: RawLoad | None
    quarantined: DataFrame

    @property
    def rows(self) -> int:
        return self.load.rows if self.load else 0


def _file_names(*extracts: DataFrame) -> DataFrame:
    names = None
    for e in extracts:
        n = e.select("file_name").distinct()
        names = n if names is None else names.union(n)
    return names.distinct()


def _colliding(files: DataFrame, headers: DataFrame, overrides: Mapping[str, str | None] | None) -> DataFrame:
    """Those of ``files`` that cannot load because their headers collide."""
    return files.join(header_collisions(headers, overrides).select("file_name"), "file_name", "left_semi")


def ingest_extracts(
    wh: Warehouse,
    orders: DataFrame,
    details: DataFrame,
    headers: DataFrame,
    overrides: Mapping[str, str | None] | None = None,
    replace: bool = False,
    latest_only: bool = False,
    files: DataFrame | None = None,
) -> IngestResult:
    """Append (or with ``replace``, overwrite) the raw rows a delivery gives.

    Files left out for colliding headers don't count as loaded. With ``latest_only`` an order that was sent again counts once.
    ``files`` are the names of the delivered files, if they are known without reading all lines.
    """
    files = _file_names(orders, details) if files is None else files
    colliding = _colliding(files, headers, overrides)
    rows = conform_extracts(orders, details, headers, overrides, latest_only=latest_only).rows
    load = wh.append_raw(rows, files=files.join(colliding, "file_name", "left_anti"), replace=replace)
    return IngestResult(load, colliding)


def ingest_days(
    wh: Warehouse, days: Sequence[date], orders: DataFrame, details: DataFrame, headers: DataFrame,
    overrides: Mapping[str, str | None] | None = None,
) -> tuple[list[RawLoad], DataFrame]:
    """Write the raw rows of each day's files as a load of its own, without committing the loads.

    Orders and lines of different days never pair. Returns a load for each of ``days``, and all their rows with load_no (from 1) and load_day.
    """
    run = uuid.uuid4().hex
    ids = [f"{run}-{day:%Y%m%d}" for day in days]
    numbers = F.broadcast(wh.spark.createDataFrame(
        [(i, n, day) for n, (i, day) in enumerate(zip(ids, days), 1)], "load_id string, load_no int, load_day date"))
    rows = conform_extracts(orders, details, headers, overrides, pair_by_day=True).rows.join(numbers, "load_day")
    files = _file_names(orders, details)
    files = files.join(_colliding(files, headers, overrides), "file_name", "left_anti")
    files = files.withColumn("load_day", file_day(F.col("file_name"))).join(numbers, "load_day")
    written = wh.write_raw_loads(rows, files).where(F.col("load_id").startswith(run))
    counts = {r["load_id"]: r["count"] for r in written.groupBy("load_id").count().collect()}
    return [RawLoad(i, counts.get(i, 0)) for i in ids], written.join(numbers, "load_id").drop("load_id")


def ingest_csv_folder(
    wh: Warehouse, root: str, overrides: Mapping[str, str | None] | None = None
) -> IngestResult:
    """Append the raw rows that the CSV files under ``root`` give.

    Files named ``orders_...`` hold orders, files named ``details_...`` order lines.
    """
    headers, lines, files = read_csv_extracts(wh.spark, root)
    is_orders, is_details = (F.col("file_name").startswith(kind) for kind in ("orders_", "details_"))
    return ingest_extracts(
        wh, lines.where(is_orders), lines.where(is_details), headers, overrides, files=files.where(is_orders | is_details))


def reingest_overwrite(wh: Warehouse, orders: DataFrame, details: DataFrame, headers: DataFrame) -> IngestResult:
    """Replace the raw table with exactly the rows of this delivery."""
    return ingest_extracts(wh, orders, details, headers, replace=True)


def ingest_latest_orders(
    wh: Warehouse, orders: DataFrame, details: DataFrame, headers: DataFrame,
    overrides: Mapping[str, str | None] | None = DEFAULT_OVERRIDES,
) -> IngestResult:
    """Replace the raw table with all deliveries, each order once as it was sent last; lists files left out for colliding headers."""
    result = ingest_extracts(wh, orders, details, headers, overrides, replace=True, latest_only=True)
    return IngestResult(result.load, wh.write_left_out(result.quarantined))


def batch_load_id(files: DataFrame) -> str | None:
    """A load id determined by the batch's file set (None for no files).

    The set is summarized in Spark by its size and the exact sum of its names'
    64-bit hashes, which does not depend on order; only that pair reaches the
    driver, so a restarted run over the same files gets the same id.
    """
    row = files.select("file_name").distinct().agg(
        F.count("*").alias("n"), F.sum(F.xxhash64("file_name").cast("decimal(38,0)")).alias("h")
    ).first()
    if not row["n"]:
        return None
    digest = hashlib.sha256(f"{row['n']}:{row['h']}".encode("utf-8")).hexdigest()
    return f"files-{digest[:24]}"


def pending_files(wh: Warehouse, orders: DataFrame, details: DataFrame) -> DataFrame:
    """Delivered file names not covered by a committed load."""
    return _file_names(orders, details).join(wh.loaded_files(), "file_name", "left_anti")


def incremental_file_ingest(
    wh: Warehouse,
    orders: DataFrame,
    details: DataFrame,
    headers: DataFrame,
    overrides: Mapping[str, str | None] | None = None,
) -> IngestResult:
    """Load every file not loaded before as one batch; pairs form only within the batch.

    Files whose headers collide wait, on a written list, until a run whose ``overrides`` resolve them.

    The batch's file list is written beside its raw rows, and one log entry
    makes both visible together. The load id depends only on the file set, so
    a run that stopped before committing is redone over the same partition;
    files already committed are skipped, so a second run appends nothing.
    """
    delivered = pending_files(wh, orders, details)
    left_out = wh.write_left_out(_colliding(delivered, headers, overrides))
    pending = delivered.join(left_out, "file_name", "left_anti")
    load_id = batch_load_id(pending)
    if load_id is None:
        return IngestResult(None, left_out)
    # The batch's file list is written once and the batch is read through it,
    # so the rows and the recorded files cannot disagree.
    keep = wh.write_load_files(load_id, pending)
    batch = conform_extracts(
        orders.join(keep, "file_name", "left_semi"),
        details.join(keep, "file_name", "left_semi"),
        headers.join(keep, "file_name", "left_semi"),
        overrides,
    )
    load = wh.append_raw(batch.rows, load_id=load_id)
    return IngestResult(load, left_out)

