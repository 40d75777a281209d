"""A star load that sets bad rows aside instead of stopping.

Every raw row gets an outcome. Sound orders reach the marts whole; an order with one failing row waits whole,
since a partly loaded order would never be completed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.operators.quality import DataQualityGateError, row_checks
from ordermart.operators.star import stored_order_ids
from ordermart.plans.loads import load_dim_date, load_dim_product, load_fact_orders
from ordermart.plans.warehouse import FACT, Warehouse
from ordermart.schemas import RAW_COLUMNS, RAW_SCHEMA
from ordermart.session import scratch_path

SET_ASIDE = ("failed", "held", "repeated")
OUTCOMES_SCHEMA = T.StructType([*RAW_SCHEMA.fields, T.StructField("failed_checks", T.ArrayType(T.StringType())),
                                T.StructField("outcome", T.StringType())])


def failed_conditions(checks: Mapping[str, Column]) -> Column:
    """The names of the conditions that a row meets, in their order."""
    return F.array_compact(F.array(*[F.when(met, F.lit(name)) for name, met in checks.items()])).cast("array<string>")


def row_outcomes(raw: DataFrame, fact: DataFrame, checks: Mapping[str, Column], repeats: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """Each raw row with failed_checks and the first outcome that applies.

    failed: it meets a condition. known: the fact holds its order. held: a failed row has the same order id, or it has none,
    so no order to complete. repeated: all but one of the remaining rows that are equal in ``repeats``, NULLs equal (the one with the
    smallest other columns stays). loaded: the rest.
    """
    judged = raw.select(*RAW_COLUMNS, failed_conditions(checks).alias("failed_checks"))
    failing = F.size("failed_checks") > 0
    known = stored_order_ids(raw, fact).select("order_id", F.lit(True).alias("known"))
    held = judged.where(failing & F.col("order_id").isNotNull()).select("order_id").distinct().withColumn("held", F.lit(True))
    # Equal rows travel as one with their number, so that a row sent very often is no burden to one task.
    rows = judged.groupBy(*RAW_COLUMNS, "failed_checks").agg(F.count("*").alias("copies"))
    rows = rows.join(known, "order_id", "left").join(held, "order_id", "left")
    outcome = (F.when(failing, "failed").when(F.col("known"), "known")
               .when(F.col("held") | F.col("order_id").isNull(), "held").otherwise("loaded"))
    rows = rows.withColumn("outcome", outcome).drop("known", "held")
    others = [c for c in RAW_COLUMNS if c not in repeats]
    if others:
        first = Window.partitionBy("outcome", *repeats).orderBy(*[F.col(c).asc_nulls_first() for c in others])
        rows = rows.withColumn("first", F.row_number().over(first) == 1)
    else:
        rows = rows.withColumn("first", F.lit(True))
    copies = F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("copies"))).alias("copy")
    again = (F.col("outcome") == "loaded") & ~(F.col("first") & (F.col("copy") == 1))
    return rows.select("*", copies).select(
        *RAW_COLUMNS, "failed_checks", F.when(again, "repeated").otherwise(F.col("outcome")).alias("outcome"))


@dataclass
class QuarantineLoad:
    """Every raw row with its outcome, and how many rows the fact gained."""

    rows: DataFrame
    added: int


def quarantine_load(wh: Warehouse, checks: Mapping[str, Column] | None = None, repeats: Sequence[str] = RAW_COLUMNS) -> QuarantineLoad:
    """Load sound orders of the whole raw table into the marts, and write failed, held and repeated rows to the quarantine table.

    ``checks`` names conditions that a bad row meets (by default the five row checks). The outcomes are written first, and
    both the quarantine and the loads read them back, so a run that stopped can be repeated. Rows to be loaded are checked once more; if one
    fails, DataQualityGateError stops the run before the marts change. A second run loads nothing, as all its orders are known.
    """
    checks = row_checks() if checks is None else checks
    path = scratch_path(wh.spark, "row_outcomes")
    row_outcomes(wh.raw(), wh.table(FACT), checks, repeats).write.partitionBy("outcome").parquet(path)
    rows = wh.spark.read.schema(OUTCOMES_SCHEMA).parquet(path)
    wh.write_quarantine(rows.where(F.col("outcome").isin(*SET_ASIDE)))
    sound = rows.where("outcome = 'loaded'").select(*RAW_COLUMNS)
    failing = sound.select(*[met.alias(name) for name, met in checks.items()]).agg(*[F.count_if(name).alias(name) for name in checks]).first().asDict() if checks else {}
    if blocking := [(name, n) for name, n in failing.items() if n]:
        raise DataQualityGateError(blocking, [name for name, _ in blocking])
    load_dim_date(wh, raw=sound)
    load_dim_product(wh, raw=sound)
    return QuarantineLoad(rows, load_fact_orders(wh, raw=sound))
