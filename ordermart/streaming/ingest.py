"""Continuous ingest of extract files as they land.

Orders rows and order-line rows arrive as two streams ordered by landing time.
Each micro-batch first lands its rows in a Parquet folder of its own, where they
wait for rows of later files. Copies of a line are dropped, each row is assigned to
raw columns by its file's header, and orders are left-joined to lines of the same
order id that landed at most the allowed lateness before or after them. An orders
row with no line is written when its window closes: once the watermark, the landing
time up to which both streams are complete, has passed it by the lateness. Landed
rows are read again only while a row to come can need them, so what waits stays
bounded by the lateness, and it waits on disk, not in memory.

A file without a header row stops the query before anything of it is written; once
its header has landed, a restart reads the headers anew and goes on from there.

A finite replay ends by landing one end marker on each stream, a row stamped
far in the future: the watermark jumps past every open window, the remaining
unpaired orders rows are written, and the marker rows themselves are dropped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ordermart.operators.conform import pair_values, side_values
from ordermart.operators.headers import file_mappings
from ordermart.plans.warehouse import Warehouse
from ordermart.schemas import DETAIL_CELLS, LINE_KEY, ORDER_CELLS, RAW_COLUMNS
from ordermart.session import path_exists, remove_folder
from ordermart.streaming.sinks import BatchFolderSink, state_partitions
from ordermart.streaming.sources import event_time

END_OF_STREAM = dt.datetime(9999, 1, 1)
MARKER_FILE = "__end_of_stream__"
SIDES = {"orders": ORDER_CELLS, "details": DETAIL_CELLS}
#: Per micro-batch: the latest landing time of each stream, in microseconds.
LANDED = T.StructType([T.StructField(side, T.LongType()) for side in SIDES])
DAY = 24 * 60 * 60 * 1_000_000


class LateRowsError(RuntimeError):
    """Rows landed further out of order than the stream allows, and aren't in the raw table.

    They were left out before this is raised, which happens with the next batch or when the stream is finished. Ingest those files
    alone, as the stream doesn't record which files it has loaded, or start a new stream that allows more disorder.
    """


@dataclass
class StreamingIngest:
    """Stream extracts into the raw table of ``warehouse``.

    ``lateness_days`` bounds how far apart an orders row and its lines may land, and so
    how long rows wait. ``disorder_days`` is how far out of landing order files may be read; rows
    behind that can't be paired any more, so they are left out and the query fails with its next batch (see LateRowsError). Each micro-batch is committed as one raw
    load whose id is derived from the query and batch, so a replayed batch
    overwrites its own partition instead of appending twice. ``partitions`` is the number of shuffle partitions for landing
    a batch; its rows are paired with the session's own settings.
    """

    warehouse: Warehouse
    root: str
    lateness_days: int = 60
    disorder_days: int = 1
    name: str = "extracts"
    partitions: int | None = None
    _late: int = field(default=0, init=False, repr=False)
    _made: dict[int, int] = field(default_factory=dict, init=False, repr=False)

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    @property
    def control(self) -> str:
        return f"{self.root}/_control"

    @property
    def closed(self) -> str:
        return f"{self.control}/closed"

    @property
    def landed(self) -> BatchFolderSink:
        return BatchFolderSink(f"{self.root}/landed")

    @property
    def landing_times(self) -> BatchFolderSink:
        return BatchFolderSink(f"{self.root}/landing_times")

    def _with_markers(self, extract: DataFrame, kind: str) -> DataFrame:
        """The extract stream plus a stream of end markers landed in the control folder."""
        schema = extract.schema
        markers = (
            self.spark.readStream.schema(schema)
            .option("pathGlobFilter", "*.parquet")
            .parquet(f"{self.control}/{kind}")
        )
        return extract.unionByName(markers)

    def rows(self, orders: DataFrame, details: DataFrame, headers: DataFrame) -> DataFrame:
        """Both extracts as one stream of delivered rows, with the ``side`` each belongs to."""
        self._land_marker_folders(orders, details)
        sides = []
        for side, extract in (("orders", orders), ("details", details)):
            cells = [F.col(c).alias(f"{side}_{c}") for c in _cells(extract, side)]
            rows = event_time(self._with_markers(extract, side))
            sides.append(rows.select(F.lit(side).alias("side"), *LINE_KEY, "received_at", *cells))
        rows = sides[0].unionByName(sides[1], allowMissingColumns=True)
        known = headers.select("file_name").distinct().withColumn("_known", F.lit(True))
        no_header = F.raise_error(F.concat(F.lit("no header row for file "), F.col("file_name"))).cast("boolean")
        is_marker = F.when(F.col("file_name") == MARKER_FILE, True)
        return rows.join(known, "file_name", "left").where(F.coalesce("_known", is_marker, no_header)).drop("_known")

    def _watermark(self, times: DataFrame) -> int | None:
        """The landing time up to which both streams are complete after the given batches; None before both have rows."""
        last = tuple(times.agg(*[F.max(side) for side in SIDES]).first())
        return None if None in last else min(last) - self.disorder_days * DAY

    def _land(self, batch: DataFrame, batch_id: int, watermark: int | None) -> None:
        """Write the rows of a batch, telling which came behind the watermark, and then their latest landing times."""
        late = F.lit(False) if watermark is None else F.unix_micros("received_at") <= watermark
        self.landed(batch.withColumn("late", late), batch_id)
        at = F.unix_micros("received_at")
        latest = [F.max(F.when(F.col("side") == side, at)).alias(side) for side in SIDES]
        seen = self._read([batch_id], batch.schema).agg(*latest, F.count_if("late").alias("late")).first()
        times = [seen[side] for side in SIDES]
        self._late = seen["late"]
        self._made[batch_id] = max((t for t in times if t is not None), default=0)
        self.landing_times(self.spark.createDataFrame([times], LANDED).coalesce(1), batch_id)

    def _read(self, batch_ids: Iterable[int], schema: T.StructType) -> DataFrame:
        """All landed rows of some batches, with ``late``."""
        paths = [f"{self.landed.path}/batch_id={i}" for i in batch_ids]
        return self.spark.read.schema(T.StructType([*schema.fields, T.StructField("late", T.BooleanType())])).parquet(*paths)

    def _release(self, before: int | None = None) -> None:
        """Remove the landed rows of this run's batches that landed before a time and so wait for nothing; without one, of all."""
        for batch_id in [i for i, last in self._made.items() if before is None or last < before]:
            remove_folder(self.spark, f"{self.landed.path}/batch_id={batch_id}")
            del self._made[batch_id]

    def _side(self, rows: DataFrame, side: str, mappings: DataFrame) -> DataFrame:
        """Landed rows of one stream, each line once, with its cells assigned to raw columns."""
        cells = [c for c in rows.columns if c.startswith(f"{side}_")]
        # Copies of a line are equal in their cells too, and grouping by all of them needs no sorting.
        lines = rows.where(F.col("side") == side).groupBy(*LINE_KEY, *cells).agg(F.min("received_at").alias("received_at"))
        lines = lines.withColumnsRenamed({c: c.removeprefix(f"{side}_") for c in cells})
        return side_values(lines, mappings, _cells(lines, side), f"{side[0]}_", dedupe=False)

    def _final_rows(self, batch_id: int, schema: T.StructType, mappings: DataFrame, before: int | None, after: int | None) -> DataFrame:
        """The raw rows that became final with a batch, which moved the watermark from ``before`` to ``after``."""
        gap = F.expr(f"INTERVAL {self.lateness_days} DAYS")
        o_ts, d_ts = F.col("o_ts"), F.col("d_ts")
        pair = (F.col("o_key") == F.col("d_key")) & (d_ts >= o_ts - gap) & (d_ts <= o_ts + gap)

        def closed(watermark: int | None) -> Column:
            return F.lit(False) if watermark is None else o_ts + gap < F.timestamp_micros(F.lit(watermark))

        in_time = ~F.col("late") & (F.col("file_name") != MARKER_FILE)
        new = self._read([batch_id], schema).where(in_time)
        times = self.landing_times.rows(self.spark, LANDED).where(F.col("batch_id") < batch_id)
        if before is not None:
            times = times.where(F.greatest(*SIDES) >= self._waits_from(before))
        earlier = [r["batch_id"] for r in times.select("batch_id").collect()]
        if not earlier:
            paired = self._side(new, "orders", mappings).join(self._side(new, "details", mappings), pair, "left")
            return paired.where(d_ts.isNotNull() | closed(after)).select(*pair_values())

        old = recent = self._read(earlier, schema).where(in_time)
        if before is not None:
            old = old.where(F.col("received_at") >= F.timestamp_micros(F.lit(self._waits_from(before))))
            recent = old.where(F.col("received_at") >= F.timestamp_micros(F.lit(before - self.disorder_days * DAY)))
        new = new.join(recent.select("side", *LINE_KEY), ["side", *LINE_KEY], "left_anti")
        orders, details = (self._side(new, side, mappings) for side in SIDES)
        old_orders, old_details = (self._side(old, side, mappings) for side in SIDES)
        old_orders = old_orders.where(~closed(before))
        # Only the waiting lines of the new orders take part in their join.
        wanted = old_details.join(orders.select(F.col("o_key").alias("d_key")), "d_key", "left_semi").select(*details.columns)
        paired = orders.join(details.unionByName(wanted), pair, "left").where(d_ts.isNotNull() | closed(after))
        completed = old_orders.join(details, pair)
        lines = details.unionByName(old_details)
        unpaired = old_orders.where(closed(after)).join(lines.select("d_key", "d_ts"), pair, "left_anti")
        return paired.unionByName(completed).unionByName(unpaired, allowMissingColumns=True).select(*pair_values())

    def _waits_from(self, watermark: int) -> int:
        """The landing time from which on rows are still needed: an order waits for the lateness, and its lines may be older by as much."""
        return watermark - (2 * self.lateness_days + self.disorder_days + 1) * DAY

    def _land_marker_folders(self, orders: DataFrame, details: DataFrame) -> None:
        for kind, schema in (("orders", orders.schema), ("details", details.schema)):
            self.spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{self.control}/{kind}")

    def _check_for_late_rows(self) -> None:
        """Fail if the last batch had to leave out rows that came behind the watermark."""
        if self._late:
            raise LateRowsError(f"{self._late} rows landed further out of order than the stream allows")

    def start(self, orders: DataFrame, details: DataFrame, headers: DataFrame,
              overrides: Mapping[str, str | None] | None = None) -> StreamingQuery:
        if path_exists(self.spark, self.closed):
            raise ValueError(f"The stream in {self.root} has ended: start a new one for further files")
        self._late = 0
        mappings = file_mappings(headers, RAW_COLUMNS, overrides)

        def commit(batch: DataFrame, batch_id: int) -> None:
            self._check_for_late_rows()
            times = self.landing_times.rows(self.spark, LANDED)
            before = self._watermark(times.where(F.col("batch_id") < batch_id))
            if before is not None:
                self._release(self._waits_from(before))
            self._land(batch, batch_id, before)
            after = self._watermark(self.landing_times.rows(self.spark, LANDED).where(F.col("batch_id") <= batch_id))
            rows = self._final_rows(batch_id, batch.schema, mappings, before, after)
            self.warehouse.append_raw(rows, load_id=f"stream-{self.name}-{batch_id:09d}")

        with state_partitions(self.spark, self.partitions):
            return (
                self.rows(orders, details, headers).writeStream.outputMode("append")
                .option("checkpointLocation", f"{self.root}/_checkpoints/ingest")
                .foreachBatch(commit)
                .start()
            )

    def end_streams(self, orders: DataFrame, details: DataFrame) -> None:
        """Land the end markers: one far-future row on each input stream.

        May be called before the query starts when the input is known to be
        complete; the markers then close every window after the first batch.
        Run the query to its end with :meth:`finish`.
        """
        self._land_marker_folders(orders, details)
        for kind, df in (("orders", orders), ("details", details)):
            values = {f.name: None for f in df.schema.fields}
            values.update(file_name=MARKER_FILE, line_no=0, received_at=END_OF_STREAM)
            row = [tuple(values[f.name] for f in df.schema.fields)]
            self.spark.createDataFrame(row, df.schema).coalesce(1).write.mode("append").parquet(
                f"{self.control}/{kind}"
            )

    def finish(self, query: StreamingQuery) -> None:
        """Process everything up to the end markers, stop, and close the stream for good.

        Its watermark has passed every later landing time, so files that land afterwards would be dropped; ``start``
        refuses to run it again.
        """
        query.processAllAvailable()
        query.stop()
        self._check_for_late_rows()
        self.spark.range(1).write.mode("ignore").parquet(self.closed)
        self._release()


def _cells(extract: DataFrame, side: str) -> tuple[str, ...]:
    """The columns that hold the cells of an extract: one each, or a single array."""
    return ("cells",) if "cells" in extract.columns else SIDES[side]
