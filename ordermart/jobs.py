"""Runnable jobs: each takes a SparkSession and a folder of Parquet tables.

The folder holds the delivered extracts (``order_extract``, ``detail_extract``,
``extract_headers``) and the stored warehouse (``raw_orders``, ``date_dim``,
``product_dim``, ``order_fact``), one ``<name>.parquet`` per table. Read-only
jobs return a lazy DataFrame over those tables. Jobs that write (loads, ingest,
views) first copy the stored tables into a new warehouse under the session's
checkpoint folder, run there, and return the written table read back.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.dates import ORDER_DATE_FORMATS
from ordermart.operators import conform as C
from ordermart.operators import headers as H
from ordermart.operators import products as PR
from ordermart.operators import profiling as P
from ordermart.operators import quality as Q
from ordermart.operators import reports as R
from ordermart.operators import sketches as S
from ordermart.operators import tracing as TR
from ordermart.plans import ingest as I
from ordermart.plans import loads as L
from ordermart.plans import daily as PL
from ordermart.plans.check_history import CheckHistory
from ordermart.plans.quarantine import quarantine_load as load_with_quarantine
from ordermart.plans.refresh import refresh_star as refresh_marts
from ordermart.plans.warehouse import DIM_CUSTOMER, DIM_DATE, DIM_PRODUCT, FACT, Warehouse
from ordermart.schemas import RAW_COLUMNS
from ordermart.session import path_exists, scratch_path
from ordermart.sources.tables import read_table
from ordermart.streaming.deliveries import DeliveryCounts
from ordermart.streaming.ingest import StreamingIngest
from ordermart.streaming.running import RunningChecks, RunningProfit
from ordermart.streaming.sources import stream_table
from ordermart.streaming.star import StreamingStar


class Tables:
    """Named tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def __getattr__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)


def new_warehouse(spark: SparkSession, name: str) -> Warehouse:
    """An empty warehouse in a new folder and catalog database of its own."""
    return Warehouse(spark, scratch_path(spark, name), f"marts_{uuid.uuid4().hex[:12]}").create()


#: The stored table of each mart.
STORED = {DIM_DATE: "date_dim", DIM_PRODUCT: "product_dim", FACT: "order_fact"}


def stored_warehouse(
    spark: SparkSession, folder: str, name: str, raw: bool = True, marts: Iterable[str] = tuple(STORED)
) -> Warehouse:
    """A new warehouse with the folder's stored raw table attached in place and copies of the named marts."""
    t = Tables(spark, folder)
    wh = new_warehouse(spark, name)
    return wh.seed(
        raw_path=f"{folder.rstrip('/')}/raw_orders.parquet" if raw else None,
        marts={mart: getattr(t, STORED[mart]) for mart in marts},
    )


# ---- headers ----------------------------------------------------------------------------


def normalize_headers(spark, folder):
    """Every delivered header with its normal form (trimmed, lower-cased, spaces to '_')."""
    return H.normalized_headers(Tables(spark, folder).extract_headers)


def map_columns(spark, folder):
    """The raw column each delivered header maps to under the ordered name rules, or none."""
    return H.mapped_headers(Tables(spark, folder).extract_headers).select("file_name", "position", "header", "target")


def header_collisions(spark, folder):
    """Files whose headers map two positions onto one raw column; they cannot load unambiguously."""
    return H.header_collisions(Tables(spark, folder).extract_headers)


def missing_columns_by_file(spark, folder):
    """Per file, the raw columns its header fails to supply (the load fills them with NULL or 0)."""
    return H.missing_columns(Tables(spark, folder).extract_headers)


# ---- extracts ---------------------------------------------------------------------------


def merge_order_details(spark, folder):
    """Identities of orders rows and the order-line rows they pair with on order-id text."""
    t = Tables(spark, folder)
    return C.merge_order_details(t.order_extract, t.detail_extract)


def conform_orders(spark, folder):
    """Canonical typed raw rows from extracts with the standard headers, nothing written."""
    t = Tables(spark, folder)
    return C.conform_orders(t.order_extract, t.detail_extract)


def orphan_detail_lines(spark, folder):
    """Delivered lines whose order id no orders file carries; the load silently drops them."""
    t = Tables(spark, folder)
    return P.orphan_detail_lines(t.order_extract, t.detail_extract)


def orders_without_lines(spark, folder):
    """Delivered orders no line belongs to; they load as one row without measures."""
    t = Tables(spark, folder)
    return P.orders_without_lines(t.order_extract, t.detail_extract)


def coerce_line_values(spark, folder):
    """Each delivered line's amount, profit and quantity text with the numbers the loader makes of it."""
    return P.coerce_line_values(Tables(spark, folder).detail_extract)


def extract_value_profile(spark, folder):
    """Per order-lines file, the cells the loader would turn into NULL or zero, to find bad deliveries."""
    return P.extract_value_profile(Tables(spark, folder).detail_extract)


def late_orders_in_extracts(spark, folder):
    """Orders dated more than 30 days before the file that carried them (late for reported months)."""
    return P.late_orders_in_extracts(Tables(spark, folder).order_extract)


def resent_orders(spark, folder):
    """Order ids delivered in several orders files, and whether the copies disagree."""
    return P.resent_orders(Tables(spark, folder).order_extract)


def trace_delivered_lines(spark, folder):
    """Whether each delivered line reaches the raw table, how often, and if not, why."""
    t = Tables(spark, folder)
    return TR.trace_delivered_lines(t.order_extract, t.detail_extract, t.extract_headers)


def product_history(spark, folder):
    """Write every version of each product's category and sub-category with the days it held; returns the table."""
    path = scratch_path(spark, "product_history")
    PR.product_history(Tables(spark, folder).detail_extract).write.parquet(path)
    return spark.read.parquet(path)


def dq_report_by_file(spark, folder):
    """The value checks per order-lines file, to find the delivery that brought bad rows."""
    t = Tables(spark, folder)
    rows = C.paired_standard_rows(t.order_extract, t.detail_extract)
    typed = rows.select(*C.typed_raw_row({c: F.col(c) for c in RAW_COLUMNS}), "detail_file")
    return Q.dq_report_by_file(typed)


def dq_report_on_extracts(spark, folder):
    """The six checks over the rows a delivery would append, before it is appended."""
    t = Tables(spark, folder)
    return Q.dq_report(C.conform_extracts(t.order_extract, t.detail_extract, t.extract_headers).rows)


def profit_by_subcategory_from_extracts(spark, folder):
    """Profit by sub-category end to end from extracts, building the star in memory."""
    t = Tables(spark, folder)
    return R.profit_by_subcategory_from_rows(C.conform_orders(t.order_extract, t.detail_extract, R.PROFIT_COLUMNS))


def approx_heavy_products(spark, folder):
    """Products on at least 1% of delivered lines, from bounded-memory frequent-item summaries."""
    return S.heavy_products(Tables(spark, folder).detail_extract)


# ---- raw table --------------------------------------------------------------------------


def dq_report(spark, folder):
    """The six data-quality checks over the whole raw table, zeros included, in one scan."""
    return Q.dq_report(Tables(spark, folder).raw_orders)


def dq_custom_sql(spark, folder, sql_text: str = Q.DEFAULT_CHECK_SQL):
    """A check suite written in Spark SQL over a view named raw_orders (default: the six checks)."""
    return Q.sql_checks(sql_text)(Tables(spark, folder).raw_orders)


def dq_gate(spark, folder, warn_only=(), stop=False, checks=Q.dq_report):
    """The failing checks; with ``stop``, one that isn't in ``warn_only`` stops the run with an error."""
    return Q.dq_gate(Tables(spark, folder).raw_orders, warn_only, stop, checks)


def dq_failing_rows(spark, folder):
    """Every raw row failing a check, with the checks it fails, for review or quarantine."""
    return Q.dq_failing_rows(Tables(spark, folder).raw_orders)


def dq_threshold_sweep(spark, folder):
    """Rows the two threshold checks would fail under alternative thresholds, for tuning them."""
    return Q.dq_threshold_sweep(Tables(spark, folder).raw_orders)


def duplicate_order_ids(spark, folder):
    """Order ids on more than one raw row, with rows, distinct rows and surplus."""
    return P.duplicate_order_ids(Tables(spark, folder).raw_orders)


def date_text_profile(spark, folder):
    """How raw order dates are spelled, by shape, to choose the date format."""
    return P.date_text_profile(Tables(spark, folder).raw_orders)


def parse_order_dates(spark, folder):
    """Each distinct raw date text with its parsed date, or why it gave none."""
    return P.parse_order_dates(Tables(spark, folder).raw_orders)


def raw_null_profile(spark, folder):
    """Per raw column: NULL, empty and blank values and distinct values."""
    return P.raw_null_profile(Tables(spark, folder).raw_orders)


def raw_exact_duplicates(spark, folder):
    """Raw rows appended more than once, the trace of a load run twice."""
    return P.raw_exact_duplicates(Tables(spark, folder).raw_orders)


def product_variant_conflicts(spark, folder):
    """Products whose category or sub-category differs between raw rows."""
    return P.product_variant_conflicts(Tables(spark, folder).raw_orders)


def approx_profit_quantiles(spark, folder):
    """Approximate quantiles of profit and profit/amount, to tune the check thresholds."""
    return S.profit_quantiles(Tables(spark, folder).raw_orders)


def pending_fact_rows(spark, folder):
    """Raw lines the next fact load would add (orders the fact does not hold yet)."""
    t = Tables(spark, folder)
    return P.pending_fact_rows(t.raw_orders, t.order_fact)


def late_line_report(spark, folder):
    """Loaded orders with more raw lines than fact lines: late lines an incremental load drops."""
    t = Tables(spark, folder)
    return P.late_line_report(t.raw_orders, t.order_fact)


# ---- stored marts -----------------------------------------------------------------------


def profit_by_subcategory(spark, folder):
    """Total profit per product sub-category over the stored star, highest first."""
    t = Tables(spark, folder)
    return R.profit_by_subcategory(t.order_fact, t.product_dim)


def profit_over_time(spark, folder):
    """Lines, orders, sales, profit and units per calendar month, for a profit time series."""
    t = Tables(spark, folder)
    return R.profit_over_time(t.order_fact, t.date_dim)


def share_by_category(spark, folder):
    """Each product category's sales and its share of the total, for a pie chart."""
    t = Tables(spark, folder)
    return R.share_by_category(t.order_fact, t.product_dim)


def profit_by_region(spark, folder):
    """Lines, sales and profit per stored region, unknown regions included."""
    return R.profit_by_region(Tables(spark, folder).order_fact)


def monthly_category_sales(spark, folder):
    """Sales, profit and units per month and category, for a category trend chart."""
    t = Tables(spark, folder)
    return R.monthly_category_sales(t.order_fact, t.date_dim, t.product_dim)


def quarterly_subcategory_profit(spark, folder):
    """Profit per sub-category per calendar quarter."""
    t = Tables(spark, folder)
    return R.quarterly_subcategory_profit(t.order_fact, t.date_dim, t.product_dim)


def top_products_by_profit(spark, folder):
    """The ten products with the highest total profit."""
    t = Tables(spark, folder)
    return R.top_products_by_profit(t.order_fact, t.product_dim)


def customer_order_summary(spark, folder):
    """Per customer: orders, lines, sales, profit, first and last order date."""
    return R.customer_order_summary(Tables(spark, folder).order_fact)


def customer_retention(spark, folder):
    """How many customers of each starting month order again in later months, and the profit they bring."""
    return R.customer_retention(Tables(spark, folder).order_fact)


def products_bought_together(spark, folder):
    """Pairs of products that orders hold together, and how much more often than by chance."""
    t = Tables(spark, folder)
    return R.products_bought_together(t.order_fact, t.product_dim)


def forecast_product_units(spark, folder):
    """Units each product will sell in the next three months, and what would have been forecast for the last three."""
    return PR.forecast_product_units(Tables(spark, folder).order_fact)


def order_totals(spark, folder):
    """The line-grain fact rolled up to one row per order."""
    return R.order_totals(Tables(spark, folder).order_fact)


def calendar_attributes(spark, folder):
    """Calendar attributes of every distinct fact order date, as the date dimension defines them."""
    return R.calendar_attributes(Tables(spark, folder).order_fact)


def fact_integrity_check(spark, folder):
    """Missing and dangling keys and broken uniqueness in the stored star."""
    t = Tables(spark, folder)
    return P.fact_integrity_check(t.order_fact, t.date_dim, t.product_dim)


def approx_distinct_orders_by_month(spark, folder):
    """Estimated distinct orders (HyperLogLog) and exact lines per order month."""
    return S.distinct_orders_by_month(Tables(spark, folder).order_fact)


def order_lines_wide(spark, folder):
    """Writes the wide table into a new folder and returns it read back."""
    t = Tables(spark, folder)
    path = scratch_path(spark, "order_lines_wide")
    R.order_lines_wide(t.order_fact, t.date_dim, t.product_dim).write.parquet(path)
    return spark.read.parquet(path)


# ---- loads and views --------------------------------------------------------------------


def load_dim_date(spark, folder):
    """Add calendar rows for raw order dates the stored date dimension lacks; returns the dimension."""
    wh = stored_warehouse(spark, folder, "load_dim_date", marts=[DIM_DATE])
    L.load_dim_date(wh)
    return wh.table(DIM_DATE)


def load_dim_product(spark, folder):
    """Add raw product ids the stored product dimension lacks; returns the dimension."""
    wh = stored_warehouse(spark, folder, "load_dim_product", marts=[DIM_PRODUCT])
    L.load_dim_product(wh)
    return wh.table(DIM_PRODUCT)


def load_dim_customer(spark, folder):
    """Write the customer dimension: one row per customer however the name is typed, with state and city; returns it."""
    wh = stored_warehouse(spark, folder, "load_dim_customer", marts=[])
    L.load_dim_customer(wh, Tables(spark, folder).order_extract)
    return wh.table(DIM_CUSTOMER)


def load_fact_orders(spark, folder):
    """Extend both dimensions, then append raw lines of orders not yet loaded; returns the fact."""
    wh = stored_warehouse(spark, folder, "load_fact_orders")
    L.load_dim_date(wh)
    L.load_dim_product(wh)
    L.load_fact_orders(wh)
    return wh.table(FACT)


def load_star(spark, folder):
    """The incremental star load in order, reporting rows before, added and after per table."""
    wh = stored_warehouse(spark, folder, "load_star")
    return L.load_report(spark, L.load_star(wh))


def rebuild_star(spark, folder):
    """Full refresh: the marts, loaded into empty tables from the whole raw table; returns the fact."""
    wh = stored_warehouse(spark, folder, "rebuild_star", marts=[])
    L.rebuild_star(wh)
    return wh.table(FACT)


def rebuild_star_date_formats(spark, folder, formats=ORDER_DATE_FORMATS):
    """Full refresh that also reads day-first and slash dates, which a plain rebuild loads without a date; returns the fact."""
    wh = stored_warehouse(spark, folder, "rebuild_star_date_formats", marts=[])
    L.rebuild_star(wh, formats=formats)
    return wh.table(FACT)


def refresh_star(spark, folder):
    """Bring the fact in line with the raw table without a rebuild: late lines come in, unchanged rows keep their keys; returns the fact."""
    wh = stored_warehouse(spark, folder, "refresh_star")
    refresh_marts(wh)
    return wh.table(FACT)


def quarantine_load(spark, folder, checks=None, repeats=RAW_COLUMNS):
    """Load sound orders and set rows that fail a check aside, with their whole order; returns every raw row with its outcome."""
    wh = stored_warehouse(spark, folder, "quarantine_load")
    return load_with_quarantine(wh, checks, repeats).rows


def publish_profit_view(spark, folder):
    """Create or replace the profit-by-sub-category view over the stored marts and read it."""
    wh = stored_warehouse(spark, folder, "publish_profit_view", raw=False, marts=[DIM_PRODUCT, FACT])
    return spark.table(L.publish_profit_view(wh))


# ---- ingest and the daily job -----------------------------------------------------------


def ingest_extracts(spark, folder):
    """Append the delivered extracts to the raw table, naming cells by each file's header; returns the rows appended."""
    t = Tables(spark, folder)
    wh = new_warehouse(spark, "ingest_extracts")
    result = I.ingest_extracts(wh, t.order_extract, t.detail_extract, t.extract_headers)
    return wh.raw_load(result.load.load_id)


def ingest_with_overrides(spark, folder):
    """As ingest_extracts, with header overrides so misnamed and colliding headers load."""
    t = Tables(spark, folder)
    wh = new_warehouse(spark, "ingest_with_overrides")
    result = I.ingest_extracts(wh, t.order_extract, t.detail_extract, t.extract_headers, H.DEFAULT_OVERRIDES)
    return wh.raw_load(result.load.load_id)


def ingest_latest_orders(spark, folder):
    """Rebuild the raw table from all deliveries, an order that was sent again only as it was sent last; returns the table."""
    t = Tables(spark, folder)
    wh = stored_warehouse(spark, folder, "ingest_latest_orders", marts=[])
    I.ingest_latest_orders(wh, t.order_extract, t.detail_extract, t.extract_headers)
    return wh.raw()


def incremental_dq_report(spark, folder):
    """The six check counts after the stored raw table and after each day's delivery, every row read for one load only."""
    t = Tables(spark, folder)
    history = CheckHistory(spark, scratch_path(spark, "check_history"))
    stored = spark.range(1).selectExpr("0 as load_no", "cast(null as date) as load_day")
    history.add(stored, t.raw_orders.withColumn("load_no", F.lit(0)))
    days = PL.delivery_days(t.order_extract, t.detail_extract)
    loads = spark.createDataFrame(list(enumerate(days, 1)), "load_no int, load_day date")
    rows = C.conform_extracts(t.order_extract, t.detail_extract, t.extract_headers, pair_by_day=True).rows
    history.add(loads, rows.join(loads, "load_day"))
    return history.report()


def reingest_overwrite(spark, folder):
    """Replace the raw table with exactly the current delivery; returns the table."""
    t = Tables(spark, folder)
    wh = stored_warehouse(spark, folder, "reingest_overwrite", marts=[])
    I.reingest_overwrite(wh, t.order_extract, t.detail_extract, t.extract_headers)
    return wh.raw()


def incremental_file_ingest(spark, folder):
    """Append only files not loaded before, exactly once across reruns; returns the raw table."""
    t = Tables(spark, folder)
    wh = stored_warehouse(spark, folder, "incremental_file_ingest", marts=[])
    I.incremental_file_ingest(wh, t.order_extract, t.detail_extract, t.extract_headers)
    return wh.raw()


def gated_load(spark, folder, warn_only=(), checks=Q.dq_report):
    """The daily job: ingest, check the raw table, and load and publish only if the gate passes."""
    t = Tables(spark, folder)
    wh = stored_warehouse(spark, folder, "gated_load")
    stages = PL.gated_load(wh, t.order_extract, t.detail_extract, t.extract_headers, warn_only, checks=checks)
    return PL.stage_report(spark, stages)


def replay_daily_loads(spark, folder):
    """Load the deliveries day by day: append, check and load the star after each; returns the fact rows each day adds."""
    t = Tables(spark, folder)
    wh = stored_warehouse(spark, folder, "replay_daily_loads", raw=False)
    added = scratch_path(spark, "replayed_rows")
    PL.run_daily_loads(wh, t.order_extract, t.detail_extract, t.extract_headers, added_path=added)
    if not path_exists(spark, added):
        return PL.replay_additions(t.order_extract, t.detail_extract, t.extract_headers, t.order_fact)
    return spark.read.parquet(added).select(*PL.REPLAY_COLUMNS)


# ---- streaming --------------------------------------------------------------------------


def _drain(*queries) -> None:
    """Process everything available, then stop (a finite run of a streaming job)."""
    for q in queries:
        q.processAllAvailable()
    for q in queries:
        q.stop()


def _one_per_core(spark) -> int:
    """State partitions for a finite streaming run: one per core of the cluster."""
    return max(1, spark.sparkContext.defaultParallelism)


def stream_dq_counts(spark, folder):
    """The six check counts kept current over the raw table read as a stream."""
    checks = RunningChecks(spark, scratch_path(spark, "stream_dq_counts"), _one_per_core(spark))
    _drain(*checks.start(stream_table(spark, folder, "raw_orders")))
    return checks.report()


def stream_load_star(spark, folder):
    """Keep both dimensions and the fact current over the raw table read as a stream; returns the fact's lines."""
    star = StreamingStar(spark, scratch_path(spark, "stream_load_star"))
    _drain(star.start(stream_table(spark, folder, "raw_orders")))
    return star.lines()


def stream_profit_by_subcategory(spark, folder):
    """Profit by sub-category kept current over the fact read as a stream."""
    running = RunningProfit(spark, scratch_path(spark, "stream_profit_by_subcategory"), _one_per_core(spark))
    _drain(running.start(stream_table(spark, folder, "order_fact"), Tables(spark, folder).product_dim))
    return running.report()


def daily_delivery_counts(spark, folder):
    """Files, lines and late files per landing day, counted as order-line files arrive."""
    counts = DeliveryCounts(spark, scratch_path(spark, "daily_delivery_counts"), partitions=_one_per_core(spark))
    _drain(counts.start(stream_table(spark, folder, "detail_extract")))
    return counts.report()


def stream_ingest_extracts(spark, folder):
    """Continuous ingest of both extracts as streams, pairing within 60 days of landing."""
    wh = new_warehouse(spark, "stream_ingest_extracts")
    ingest = StreamingIngest(wh, scratch_path(spark, "stream_ingest_state"), partitions=_one_per_core(spark))
    orders = stream_table(spark, folder, "order_extract")
    details = stream_table(spark, folder, "detail_extract")
    # The whole delivery is already present, so its end is known before the
    # query starts: land the end markers first and drain the stream once.
    ingest.end_streams(orders, details)
    ingest.finish(ingest.start(orders, details, Tables(spark, folder).extract_headers))
    return wh.raw()
