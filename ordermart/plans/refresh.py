"""Brings the fact in line with the raw table without a rebuild."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from ordermart.operators.keys import assign_keys_counted
from ordermart.operators.star import fact_lines, stored_order_ids
from ordermart.plans.loads import load_dim_date, load_dim_product
from ordermart.plans.warehouse import DIM_DATE, DIM_PRODUCT, FACT, Warehouse
from ordermart.schemas import FACT_SCHEMA
from ordermart.session import remove_folder, scratch_path

VALUES = FACT_SCHEMA.names[1:]


@dataclass
class FactRefresh:
    """Fact rows of the raw table's orders that stayed, came in and went."""

    kept: int
    added: int
    removed: int


def _same_values(left: str, right: str):
    same = F.lit(True)
    for c in VALUES:
        same &= F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return same


def _written(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` written to ``path`` and read back: they are computed once, and the planner knows their size."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def fact_changes(fact: DataFrame, wanted: DataFrame, raw: DataFrame, folder: str) -> tuple[DataFrame, DataFrame, int]:
    """Keys of stored rows that are too many, wanted lines that are missing, each as often as they are, and how many stored rows match a line.

    ``wanted`` holds the lines of all orders in ``raw``; stored rows of other orders are never too many. Rows are compared by all columns but
    the key, NULLs equal; of surplus equal rows those with the highest keys are too many. One grouping counts both sides, so repeats
    never multiply, and only groups whose counts differ are looked at further. The results are read from the new ``folder``.
    """
    stored_rows = fact.select("order_key", *VALUES, F.lit(1).alias("stored"), F.lit(0).alias("wanted"))
    lines = wanted.select(F.lit(None).cast("bigint").alias("order_key"), *VALUES, F.lit(0).alias("stored"), F.lit(1).alias("wanted"))
    groups = stored_rows.unionByName(lines).groupBy(*VALUES).agg(
        F.max("order_key").alias("order_key"), F.sum("stored").alias("stored"), F.sum("wanted").alias("wanted"))
    matched = Observation()
    groups = groups.observe(matched, F.sum(F.least("stored", "wanted")).alias("rows"))
    changes = _written(groups.where("stored != wanted"), f"{folder}/changes")

    copies = F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("wanted") - F.col("stored")))
    missing = changes.where("wanted > stored").select(*VALUES, copies.alias("copy")).drop("copy")

    # A single row too many is the one with the highest key; where there are more, their keys are looked up in the fact.
    surplus = changes.where("stored > wanted")
    single = surplus.where("stored = wanted + 1").select("order_id", "order_key")
    several = _written(surplus.where("stored > wanted + 1").select(*VALUES, "wanted"), f"{folder}/repeats")
    place = F.row_number().over(Window.partitionBy(*VALUES).orderBy("order_key"))
    repeats = fact.alias("f").join(several.alias("s"), _same_values("f", "s")).select("f.*", "s.wanted").withColumn("place", place)
    keys = single.unionByName(repeats.where("place > wanted").select("order_id", "order_key"))
    keys = keys.join(stored_order_ids(surplus, raw), "order_id", "left_semi").select("order_key")
    return _written(keys, f"{folder}/surplus_keys"), missing, int(matched.get["rows"] or 0)


def refresh_star(wh: Warehouse) -> FactRefresh:
    """Make the fact hold exactly the raw table's rows for each order that the raw table has; other orders stay as they are.

    Late lines of loaded orders come in, corrected and withdrawn ones go, and unchanged rows keep their keys. The dimensions grow first. New rows
    take keys above all stored ones, by their values. If rows only come in, they are appended; only if some have to go is the fact
    written anew. A second run changes nothing.
    """
    load_dim_date(wh, raw=wh.raw())
    load_dim_product(wh, raw=wh.raw())
    raw = wh.raw().where("order_id is not null")
    fact = wh.table(FACT)
    wanted = fact_lines(raw, wh.table(DIM_DATE), wh.table(DIM_PRODUCT)).select(*VALUES)
    changes = scratch_path(wh.spark, "fact_changes")
    surplus, missing, kept = fact_changes(fact, wanted, raw, changes)
    start = wh.key_high(FACT)
    new, added = assign_keys_counted(missing, [F.col(c).asc_nulls_first() for c in VALUES], "order_key", start)
    removed = surplus.count()
    wh.reserve_keys(FACT, start, added)
    if removed:
        rest = fact.join(surplus, "order_key", "left_anti").select(*FACT_SCHEMA.names)
        wh.replace(FACT, rest.unionByName(new.select(*FACT_SCHEMA.names)))
    elif added:
        wh.append(FACT, new)
    remove_folder(wh.spark, changes)
    return FactRefresh(kept, added, removed)
