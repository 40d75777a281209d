"""The warehouse: an append-only raw table and the mart tables with a view.

Marts (``dim_date``, ``dim_product``, ``dim_customer``, ``fct_orders``) are Parquet tables in a
catalog database, so views can refer to them and Spark refreshes them after each
write. The raw table is a folder of load partitions (``load_id=...``) plus an
append-only load log: a load becomes visible only when its log entry is written,
so a run that stops half way leaves nothing half-loaded, and a rerun that writes
the same load id replaces its partition instead of adding to it.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.session import path_exists
from ordermart.schemas import CUSTOMER_DIM_SCHEMA, DATE_DIM_SCHEMA, FACT_SCHEMA, PRODUCT_DIM_SCHEMA, RAW_COLUMNS, RAW_SCHEMA

DIM_DATE = "dim_date"
DIM_PRODUCT = "dim_product"
FACT = "fct_orders"
DIM_CUSTOMER = "dim_customer"
PROFIT_VIEW = "v_profit_by_subcategory"
MART_SCHEMAS = {DIM_DATE: DATE_DIM_SCHEMA, DIM_PRODUCT: PRODUCT_DIM_SCHEMA, FACT: FACT_SCHEMA, DIM_CUSTOMER: CUSTOMER_DIM_SCHEMA}
MART_KEYS = {DIM_DATE: "date_key", DIM_PRODUCT: "product_key", FACT: "order_key", DIM_CUSTOMER: "customer_key"}

#: Small append-only logs and their columns; ``entry`` numbers the entries of each in the order they were written.
LOGS = {
    "_raw_loads": "load_id string, kind string, rows bigint, source string, entry bigint",
    "_key_marks": "table_name string, high bigint, entry bigint",
    "_star_marks": "through bigint, entry bigint",
}


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


@dataclass
class RawLoad:
    """A committed raw load: its id and the rows it appended."""

    load_id: str
    rows: int


class Warehouse:
    """Raw table and marts under one root folder, marts registered in ``database``.

    ``root`` should be a folder every executor can reach (for example under the
    session's checkpoint folder or a shared file system).
    """

    def __init__(self, spark: SparkSession, root: str, database: str = "marts"):
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", database):
            raise ValueError(f"not a plain database name: {database!r}")
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database

    # ---- layout -------------------------------------------------------------------

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def create(self) -> "Warehouse":
        """Create the database and any missing mart table; existing data is kept."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")
        for name, schema in MART_SCHEMAS.items():
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({_ddl(schema)}) "
                f"USING parquet LOCATION '{self.path(name)}'"
            )
        return self

    # ---- marts --------------------------------------------------------------------

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def append(self, name: str, rows: DataFrame) -> int:
        """Append rows to a mart table (columns matched by name); returns rows written."""
        obs = Observation(f"append_{name}_{uuid.uuid4().hex[:8]}")
        cols = MART_SCHEMAS[name].names
        rows.select(*cols).observe(obs, F.count(F.lit(1)).alias("rows")).write.insertInto(self.qualified(name))
        return int(obs.get["rows"])

    def truncate(self, name: str) -> None:
        """Empty a mart table through the catalog; its keys start again at 1."""
        empty = self.spark.createDataFrame([], MART_SCHEMAS[name])
        empty.write.insertInto(self.qualified(name), overwrite=True)
        self.reserve_keys(name, 0, 0)

    def key_high(self, name: str) -> int:
        """The highest surrogate key used or reserved in a mart.

        Read from the key marks the loads leave, so the key column need not be
        scanned; without a mark (a table filled another way) it is scanned once.
        """
        marks = self._log("_key_marks").where(F.col("table_name") == name)
        last = marks.orderBy(F.desc("entry")).select("high").first()
        if last is not None:
            return int(last["high"])
        value = self.table(name).agg(F.max(MART_KEYS[name])).first()[0]
        return int(value) if value is not None else 0

    def reserve_keys(self, name: str, start: int, count: int) -> None:
        """Record that keys up to ``start + count`` are taken, before rows using them are written.

        A write that fails after the mark leaves unused keys, never reused ones.
        """
        self._add_entry("_key_marks", name, start + count)

    def count(self, name: str) -> int:
        return self.table(name).count()

    # ---- logs -----------------------------------------------------------------------

    def _log(self, name: str) -> DataFrame:
        """All entries of a log; none if nothing was written yet."""
        if not path_exists(self.spark, self.path(name)):
            return self.spark.createDataFrame([], LOGS[name])
        return self.spark.read.schema(LOGS[name]).parquet(self.path(name))

    def _add_entry(self, name: str, *values: object) -> None:
        """Append an entry to a log under the next number, so that order never depends on a clock."""
        self._add_entries(name, [values])

    def _add_entries(self, name: str, entries: Iterable[Sequence[object]]) -> None:
        """Append several entries in one write, so that readers see all of them or none."""
        last = self._log(name).agg(F.max("entry")).first()[0] or 0
        rows = [(*values, last + n) for n, values in enumerate(entries, 1)]
        self.spark.createDataFrame(rows, LOGS[name]).coalesce(1).write.mode("append").parquet(self.path(name))

    # ---- raw table ----------------------------------------------------------------

    def committed_loads(self) -> DataFrame:
        """Visible loads: every entry since the latest overwrite (the log is small)."""
        log = self._log("_raw_loads")
        last = log.where(F.col("kind") == "overwrite").agg(F.max("entry")).first()[0]
        return log if last is None else log.where(F.col("entry") >= last)

    def loaded_files(self) -> DataFrame:
        """Delivered file names covered by a visible load (read from each load's file list)."""
        root = self.path("_load_files")
        if not path_exists(self.spark, root):
            return self.spark.createDataFrame([], "file_name string")
        listed = self.spark.read.schema("file_name string, load_id string").parquet(root)
        committed = self.committed_loads().select("load_id").distinct()
        return listed.join(committed, "load_id", "left_semi").select("file_name").distinct()

    def write_left_out(self, files: DataFrame) -> DataFrame:
        """Write which delivered files wait for header overrides, in place of the last such list; returns it read back."""
        path = self.path("_files_left_out")
        files.select("file_name").distinct().write.mode("overwrite").parquet(path)
        return self.spark.read.schema("file_name string").parquet(path)

    def write_quarantine(self, rows: DataFrame) -> None:
        """Write the raw rows that the last load set aside, in place of those of the load before."""
        rows.write.mode("overwrite").parquet(self.path("_quarantine"))

    def quarantine(self) -> DataFrame:
        """The raw rows that the last load set aside, with failed_checks and outcome."""
        return self.spark.read.parquet(self.path("_quarantine"))

    def replace(self, name: str, rows: DataFrame) -> None:
        """Put ``rows``, which may be read from the table itself, in place of a mart table: written whole, then switched to at once."""
        path = f"{self.path(name)}-{uuid.uuid4().hex[:12]}"
        rows.select(*MART_SCHEMAS[name].names).write.parquet(path)
        self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET LOCATION '{path}'")
        self.spark.catalog.refreshTable(self.qualified(name))

    def latest_commit(self) -> int | None:
        """Log entry of the newest visible load, or None."""
        return self.committed_loads().agg(F.max("entry")).first()[0]

    def raw(self, committed_after: int | None = None) -> DataFrame:
        """The raw table: rows of every visible load, repeats kept.

        With ``committed_after`` only loads behind that log entry.
        """
        loads = self.committed_loads().where("rows > 0")
        if committed_after is not None:
            loads = loads.where(F.col("entry") > committed_after)
        entries = {(r["load_id"], r["source"]) for r in loads.select("load_id", "source").distinct().collect()}
        own = sorted(f"{self.path('raw_orders')}/load_id={i}" for i, src in entries if src is None)
        attached = sorted(src for _, src in entries if src is not None)
        parts = []
        if own:
            parts.append(
                self.spark.read.schema(RAW_SCHEMA).option("basePath", self.path("raw_orders")).parquet(*own)
            )
        if attached:
            parts.append(self.spark.read.schema(RAW_SCHEMA).parquet(*attached))
        if not parts:
            return self.spark.createDataFrame([], RAW_SCHEMA)
        out = parts[0].select(*RAW_COLUMNS)
        for p in parts[1:]:
            out = out.unionByName(p.select(*RAW_COLUMNS))
        return out

    def raw_load(self, load_id: str) -> DataFrame:
        """The rows of one load, committed or not."""
        return self.spark.read.schema(RAW_SCHEMA).parquet(f"{self.path('raw_orders')}/load_id={load_id}")

    def append_raw(
        self,
        rows: DataFrame,
        files: DataFrame | None = None,
        load_id: str | None = None,
        replace: bool = False,
    ) -> RawLoad:
        """Write rows as one load and commit it to the log.

        ``files`` (a ``file_name`` column) lists the delivered files the load
        covers; it is written beside the load before the commit, so both become
        visible together. With a given ``load_id`` a rerun overwrites that
        load's partition and file list, so a run that stopped before its commit
        can be repeated without duplicates. With ``replace`` the load becomes
        the whole table once committed.
        """
        load_id = load_id or uuid.uuid4().hex
        target = f"{self.path('raw_orders')}/load_id={load_id}"
        obs = Observation(f"raw_{load_id[:12]}_{uuid.uuid4().hex[:6]}")
        rows.select(*RAW_COLUMNS).observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(target)
        n = int(obs.get["rows"])
        if files is not None:
            self.write_load_files(load_id, files)
        self._add_entry("_raw_loads", load_id, "overwrite" if replace else "append", n, None)
        return RawLoad(load_id, n)

    def write_raw_loads(self, rows: DataFrame, files: DataFrame) -> DataFrame:
        """Write the raw rows and file lists of several loads at once, each under its ``load_id``; returns the rows read back.

        Nothing is visible before :meth:`commit_raw_loads`. A load without rows has no folder.
        """
        path = self.path("raw_orders")
        rows = rows.select(*RAW_COLUMNS, "load_id").hint("rebalance", "load_id")
        rows.write.mode("append").partitionBy("load_id").parquet(path)
        files.select("file_name", "load_id").distinct().hint("rebalance", "load_id").write.mode("append").partitionBy("load_id").parquet(
            self.path("_load_files"))
        return self.spark.read.schema(T.StructType([*RAW_SCHEMA.fields, T.StructField("load_id", T.StringType())])).parquet(path)

    def commit_raw_loads(self, loads: Sequence[RawLoad]) -> None:
        """Make written loads visible, in the given order."""
        self._add_entries("_raw_loads", [(load.load_id, "append", load.rows, None) for load in loads])

    def write_load_files(self, load_id: str, files: DataFrame) -> DataFrame:
        """Write the delivered files a load covers (before its commit); returns them read back."""
        path = f"{self.path('_load_files')}/load_id={load_id}"
        files.select("file_name").distinct().write.mode("overwrite").parquet(path)
        return self.spark.read.schema("file_name string").parquet(path)

    def attach_raw(self, path: str, load_id: str = "attached") -> RawLoad:
        """Make existing raw Parquet data at ``path`` part of the raw table, without copying it.

        The data is only read, never rewritten, so ``path`` may be read-only.
        """
        n = self.spark.read.schema(RAW_SCHEMA).parquet(path).count()
        self._add_entry("_raw_loads", load_id, "attach", n, path)
        return RawLoad(load_id, n)

    # ---- star-load mark ----------------------------------------------------------------

    def star_mark(self) -> int | None:
        """Log entry of the newest raw load a complete star load has processed, or None.

        Every raw row of an earlier load is already reflected in the marts (both
        loads are idempotent), so the next star load may read only later loads.
        """
        last = self._log("_star_marks").orderBy(F.desc("entry")).select("through").first()
        return None if last is None else last["through"]

    def set_star_mark(self, through: int | None) -> None:
        """Record the star load's progress; None makes the next load read the whole raw table."""
        self._add_entry("_star_marks", through)

    # ---- seeding --------------------------------------------------------------------

    def seed(
        self,
        raw: DataFrame | None = None,
        marts: dict[str, DataFrame] | None = None,
        raw_path: str | None = None,
    ) -> "Warehouse":
        """Create the warehouse and fill it with existing tables.

        Marts are copied (they will be appended to). Raw rows are copied from
        ``raw``, or attached in place from ``raw_path``.
        """
        self.create()
        if raw_path is not None:
            self.attach_raw(raw_path, load_id="seed")
        elif raw is not None:
            self.append_raw(raw, load_id="seed")
        for name, df in (marts or {}).items():
            self.append(name, df)
        return self
