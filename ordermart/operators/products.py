"""What products were and will be: the history of their categories, and the units they are likely to sell."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.text import strip_white
from ordermart.sources.tables import dedupe_lines
from ordermart.streaming.sources import event_time

#: Months that are forecast, and months before them whose sales count.
AHEAD, LEARNED_MONTHS = 3, 12


def product_history(details: DataFrame) -> DataFrame:
    """Versions of each product's category and sub-category, from the day of the delivery that first had them.

    The pair on most of a day's lines counts for that day, ties to the smallest; a change of case alone is no new version. Lines without a
    product or with a blank category or sub-category tell nothing. Lines are counted by day first, so a product on very many
    lines is one row a day.
    """
    lines = event_time(dedupe_lines(details, "received_at", "product_id", "category", "sub_category"))
    pair = [F.nullif(strip_white(F.col(c)), F.lit("")).alias(c) for c in ("category", "sub_category")]
    day = F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("received_at").cast("timestamp_ntz"))).alias("day")
    counted = lines.select("product_id", day, *pair).where("product_id is not null and category is not null and sub_category is not null")
    counted = counted.groupBy("product_id", "day", "category", "sub_category").agg(F.count("*").alias("n"))
    days = counted.groupBy("product_id", "day").agg(F.min(F.struct(-F.col("n"), "category", "sub_category")).alias("most"))
    days = days.select("product_id", "day", "most.category", "most.sub_category")
    by_day = Window.partitionBy("product_id").orderBy("day")
    same = F.struct(F.lower("category"), F.lower("sub_category"))
    starts = days.withColumn("before", F.lag(same).over(by_day)).where(F.col("before").isNull() | (F.col("before") != same))
    return starts.select("product_id", F.row_number().over(by_day).alias("version"), "category", "sub_category",
                         F.col("day").alias("valid_from"), F.lead("day").over(by_day).alias("valid_to"))


PRODUCT_HISTORY_SQL = r"""
WITH l AS (SELECT DISTINCT file_name, line_no, product_id, received_at::DATE AS day,
                  nullif(regexp_replace(category, '^\s+|\s+$', '', 'g'), '') AS c, nullif(regexp_replace(sub_category, '^\s+|\s+$', '', 'g'), '') AS s
           FROM detail_extract),
n AS (SELECT product_id, day, c, s, COUNT(*) AS n FROM l WHERE product_id IS NOT NULL AND c IS NOT NULL AND s IS NOT NULL GROUP BY ALL),
d AS (SELECT * FROM n QUALIFY row_number() OVER (PARTITION BY product_id, day ORDER BY n DESC, c, s) = 1),
v AS (SELECT *, lag(lower(c)) OVER w AS bc, lag(lower(s)) OVER w AS bs FROM d WINDOW w AS (PARTITION BY product_id ORDER BY day))
SELECT product_id, CAST(row_number() OVER w AS INTEGER) AS version, c, s, day, lead(day) OVER w FROM v
WHERE bc IS NULL OR bc <> lower(c) OR bs <> lower(s) WINDOW w AS (PARTITION BY product_id ORDER BY day)
"""


def forecast_product_units(fact: DataFrame) -> DataFrame:
    """Units of every product for the last AHEAD months, as they would have been forecast, and for the next AHEAD ones.

    A forecast is the product's mean over the LEARNED_MONTHS months before the forecast period (fewer if sales began later), drawn
    towards its rate in the month before by a fifth. Test months learn only from the months before them. Returns product_key, month, units (NULL for
    the future) and forecast. Lines without a product or a date are left out.
    """
    monthly = fact.where("product_key is not null and order_date is not null").groupBy(
        "product_key", F.trunc("order_date", "month").alias("month")).agg(F.sum("quantity").alias("units"))
    span = monthly.agg(F.min("month").alias("first"), F.max("month").alias("last")).first()
    if span["last"] is None:
        return monthly.select("product_key", "month", "units", F.lit(0.0).alias("forecast"))
    first, last = F.lit(span["first"]), F.lit(span["last"])

    def rate(end) -> F.Column:
        """The expected units a month from what was sold before the month ``end``."""
        ago = F.months_between(end, "month")
        months = F.greatest(F.lit(1), F.least(F.lit(LEARNED_MONTHS), F.months_between(end, first)))
        mean = F.coalesce(F.sum(F.when((ago >= 1) & (ago <= LEARNED_MONTHS), F.col("units"))), F.lit(0)) / months
        return 0.8 * mean + 0.2 * F.coalesce(F.sum(F.when(ago == 1, F.col("units"))), F.lit(0))

    test, future = F.add_months(last, 1 - AHEAD), F.add_months(last, 1)
    rates = monthly.groupBy("product_key").agg(rate(test).alias("then"), rate(future).alias("now"))
    months = F.explode(F.sequence(F.lit(1 - AHEAD), F.lit(AHEAD))).alias("k")
    rows = rates.select("product_key", "then", "now", months).withColumn("month", F.add_months(last, F.col("k")))
    known = F.when(F.col("k") <= 0, F.coalesce("units", F.lit(0)))
    return rows.join(monthly, ["product_key", "month"], "left").select(
        "product_key", "month", known.cast("bigint").alias("units"), F.when(F.col("k") <= 0, F.col("then")).otherwise(F.col("now")).cast("double").alias("forecast"))


def forecast_errors(forecast: DataFrame, fact: DataFrame) -> DataFrame:
    """The squared error of the test months, weighted down for products with many lines, beside those of forecasting nothing and of repeating the month before."""
    test = forecast.where("units is not null")
    start = test.agg(F.min("month")).first()[0]
    before = fact.where("product_key is not null").where(F.col("order_date") < F.lit(start)).groupBy("product_key").agg(
        F.count("*").alias("lines"), F.sum(F.when(F.col("order_date") >= F.add_months(F.lit(start), -1), F.col("quantity"))).alias("last_units"))
    weight = 1 / (1 + F.coalesce("lines", F.lit(0)))
    error = lambda guess: F.sum(weight * (guess - F.col("units")) ** 2)
    return test.join(before, "product_key", "left").agg(
        error(F.col("forecast")).alias("forecast"), error(F.lit(0)).alias("nothing"), error(F.coalesce("last_units", F.lit(0))).alias("month_before"))
