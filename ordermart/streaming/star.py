"""A star schema kept current while rows are appended to the raw table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ordermart.operators.keys import assign_keys_counted
from ordermart.operators.star import fact_lines, new_date_rows, new_product_rows
from ordermart.schemas import DATE_DIM_SCHEMA, FACT_SCHEMA, PRODUCT_DIM_SCHEMA
from ordermart.streaming.sinks import BatchFolderSink

HIGH = T.StructType([T.StructField(c, T.LongType()) for c in ("date_key", "product_key", "order_key")])


@dataclass
class StreamingStar:
    """Two dimensions and the fact under ``root``, extended by every micro-batch of a raw stream.

    Each batch writes folders of its own and looks only at those of earlier batches. Its keys continue where the last batch ended and
    follow the rows' values, so a batch that is repeated after a failure gives the same keys and replaces what it had written.
    Late lines of an order are facts like any other.
    """

    spark: SparkSession
    root: str

    def _part(self, name: str) -> BatchFolderSink:
        return BatchFolderSink(f"{self.root}/{name}")

    def _read(self, name: str, schema, before: int | None = None) -> DataFrame:
        rows = self._part(name).rows(self.spark, schema)
        return rows if before is None else rows.where(F.col("batch_id") < before)

    def load(self, raw: DataFrame, batch_id: int) -> None:
        """Add the dates, products and facts of one batch of raw rows; its highest keys are written last."""
        raw = raw.where("order_id is not null")
        last = self._read("highest_keys", HIGH, batch_id).orderBy(F.desc("batch_id")).first()
        date_high, product_high, order_high = (last[c] for c in HIGH.names) if last else (0, 0, 0)
        dates = new_date_rows(raw, self._read("dim_date", DATE_DIM_SCHEMA, batch_id), start_after=date_high)
        self._part("dim_date")(dates.rows, batch_id)
        products = new_product_rows(raw, self._read("dim_product", PRODUCT_DIM_SCHEMA, batch_id), start_after=product_high)
        self._part("dim_product")(products.rows, batch_id)
        lines = fact_lines(raw, self._read("dim_date", DATE_DIM_SCHEMA, batch_id + 1), self._read("dim_product", PRODUCT_DIM_SCHEMA, batch_id + 1))
        order = [F.col(c).asc_nulls_first() for c in FACT_SCHEMA.names[1:]]
        facts, added = assign_keys_counted(lines, order, "order_key", order_high)
        self._part("fct_orders")(facts.select(*FACT_SCHEMA.names), batch_id)
        high = (date_high + dates.count, product_high + products.count, order_high + added)
        self._part("highest_keys")(self.spark.createDataFrame([high], HIGH).coalesce(1), batch_id)

    def start(self, raw: DataFrame) -> StreamingQuery:
        """Load batches of ``raw``, a stream of raw rows, as they come; a restart goes on where the last run stopped."""
        return raw.writeStream.option("checkpointLocation", f"{self.root}/_checkpoints/star").foreachBatch(self.load).start()

    def dim_date(self) -> DataFrame:
        return self._read("dim_date", DATE_DIM_SCHEMA).drop("batch_id")

    def dim_product(self) -> DataFrame:
        return self._read("dim_product", PRODUCT_DIM_SCHEMA).drop("batch_id")

    def fact(self) -> DataFrame:
        return self._read("fct_orders", FACT_SCHEMA).drop("batch_id")

    def lines(self) -> DataFrame:
        """The fact's lines with the date and the product id that their keys lead to."""
        dates = self.dim_date().select("date_key", F.col("date").alias("order_date"))
        products = self.dim_product().select("product_key", "product_id")
        return self.fact().drop("order_date").join(dates, "date_key", "left").join(products, "product_key", "left").select(
            "order_id", "order_date", "product_id", "customer_id", "region", "amount", "profit", "quantity")
