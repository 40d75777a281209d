"""What became of every delivered order line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.numbers import to_money
from ordermart.functions.text import strip_white
from ordermart.operators.conform import side_values
from ordermart.operators.headers import file_mappings
from ordermart.schemas import DETAIL_CELLS, ORDER_CELLS, RAW_COLUMNS
from ordermart.sources.tables import dedupe_lines


def trace_delivered_lines(orders: DataFrame, details: DataFrame, headers: DataFrame) -> DataFrame:
    """Each delivered line with the raw rows that an ingest makes from it and, if there are none, why.

    loaded: it pairs with an order. file_unreadable: its file's header has no order id, or two columns for one target.
    order_unreadable: its order was delivered, in a file with such a header. id_spelling: an order's id differs only in outer white space and
    case. no_order: nothing fits. Orders are counted by id before lines meet them, so no line is multiplied.
    """
    mappings = file_mappings(headers, RAW_COLUMNS)
    lines = dedupe_lines(details, *DETAIL_CELLS).join(mappings, "file_name", "left")
    readable = F.col("key_pos").isNotNull() & ~F.coalesce("collides", F.lit(False))
    lines = lines.select("file_name", "line_no", "order_id", to_money(F.col("amount")).alias("amount"), readable.alias("readable"),
                         F.when(readable, F.try_element_at(F.array(*DETAIL_CELLS), F.col("key_pos"))).alias("key"))
    paired = side_values(orders, mappings, ORDER_CELLS, "o_").where("o_key is not null").groupBy(F.col("o_key").alias("key")).agg(F.count("*").alias("pairs"))
    ids = orders.where("order_id is not null").select("order_id").distinct()
    plain = lambda c: F.lower(strip_white(F.col(c)))
    spelled = ids.select(plain("order_id").alias("plain_id")).distinct().withColumn("spelled", F.lit(True))
    traced = (lines.join(paired, "key", "left").join(ids.withColumn("delivered", F.lit(True)), "order_id", "left")
              .withColumn("plain_id", plain("order_id")).join(spelled, "plain_id", "left"))
    outcome = (F.when(F.col("pairs") > 0, "loaded").when(~F.col("readable"), "file_unreadable").when(F.col("delivered"), "order_unreadable")
               .when(F.col("spelled"), "id_spelling").otherwise("no_order"))
    return traced.select("file_name", "line_no", "order_id", "amount", outcome.alias("outcome"), F.coalesce("pairs", F.lit(0)).alias("raw_rows"))


def traced_totals(traced: DataFrame) -> DataFrame:
    """Lines, raw rows and total amount per outcome."""
    return traced.groupBy("outcome").agg(F.count("*").alias("lines"), F.sum("raw_rows").alias("raw_rows"), F.sum("amount").alias("amount"))
