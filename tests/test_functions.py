"""Scalar rules: numbers, dates, calendar names, headers, and the duplicate count."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ordermart.functions import calendar_columns, normalize_header, to_money, to_quantity
from ordermart.functions.dates import ORDER_DATE_FORMATS, parse_order_date
from ordermart.operators.keys import assign_keys
from ordermart.operators.quality import dq_report


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_money(spark):
    got = one_column(spark, [" 12.5 ", "1e3", "", "x", "1,200", "NaN", "-", ".5", "5.", "0.00005", "\t-3\t", None], to_money)
    assert got == [Decimal("12.5"), Decimal("1000"), None, None, None, None, None, Decimal("0.5"), Decimal("5"),
                   Decimal("0.0001"), Decimal("-3"), None]


def test_money_overflow_is_null(spark):
    assert one_column(spark, ["1e20", "99999999999999.99995"], to_money) == [None, None]


def test_quantity(spark):
    got = one_column(spark, ["2.7", "-2.7", "x", None, "3", "2.99999", "1e3", "-3.5", "1e30"], to_quantity)
    assert got == [2, -2, 0, 0, 3, 2, 1000, -3, 0]


def test_lenient_dates(spark):
    got = one_column(
        spark,
        ["2018-03-05", "2018-3-5", "", "n/a", " 2018-07-01", "2018-02-30", "10-03-2018", "2025-01-01 10:00", None],
        parse_order_date,
    )
    d = dt.date(2018, 3, 5)
    assert got == [d, d, None, None, None, None, None, None, None]


@pytest.mark.parametrize("text", ["2018-02-30", "10-03-2018", "2025-01-01T00:00"])
def test_strict_dates_raise(spark, text):
    with pytest.raises(PySparkException):
        one_column(spark, [text], lambda c: parse_order_date(c, strict=True))


def test_strict_dates_accept_valid_and_non_digit(spark):
    assert one_column(spark, ["2018-3-5", "n/a"], lambda c: parse_order_date(c, strict=True)) == [
        dt.date(2018, 3, 5), None
    ]


def test_calendar_names(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 3),), (dt.date(2018, 12, 26),)], "d date")
    got = [tuple(r) for r in df.select(*[c.alias(n) for n, c in calendar_columns(F.col("d")).items()]).collect()]
    assert got == [(2025, 1, 3, 1, "Jan", "Friday   "), (2018, 12, 26, 4, "Dec", "Wednesday")]


def test_header_normal_form(spark):
    got = one_column(spark, ["  Order ID ", "CustomerName", "Sub-Category", "Sub\tCat", "a.b c"], normalize_header)
    assert got == ["order_id", "customername", "sub-category", "sub\tcat", "a.b_c"]


def test_duplicate_count_counts_surplus_rows(spark):
    raw = spark.createDataFrame(
        [(i,) for i in ["a", "a", "a", "b", None, None]], "order_id string"
    ).select(
        "order_id",
        *[F.lit(None).cast(t).alias(c) for c, t in [
            ("order_date", "string"), ("customer_id", "string"), ("region", "string"), ("amount", "decimal(18,4)"),
            ("profit", "decimal(18,4)"), ("quantity", "int"), ("product_id", "string"), ("category", "string"),
            ("sub_category", "string")]],
    )
    report = dict(tuple(r) for r in dq_report(raw).collect())
    assert report["duplicate_order_id"] == 2 and report["null_order_id"] == 2


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_keys_are_dense_ordered_and_independent_of_partitioning(spark, partitions):
    values = [(i % 7, f"v{i % 5}") for i in range(200)]
    df = spark.createDataFrame(values, "a int, b string").repartition(partitions)
    keyed = assign_keys(df, [F.col("a"), F.col("b")], "k", 10).collect()
    keys = sorted(r["k"] for r in keyed)
    assert keys == list(range(11, 211))
    ordered = [(r["a"], r["b"]) for r in sorted(keyed, key=lambda r: r["k"])]
    assert ordered == sorted(values)


def test_quantities_are_cut_not_rounded(spark):
    from ordermart.functions.numbers import to_quantity

    texts = ["2.9999999999999999999", "-2.9999999999999999999", "2.7", "1e2"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(to_quantity(F.col("t")).alias("n"))
    assert [r["n"] for r in df.collect()] == [2, -2, 2, 100]


def test_order_dates_in_several_formats(spark):
    texts = {
        "2025-3-07": "2025-03-07", "07-03-2025": "2025-03-07", "3/7/2025": "2025-03-07", "31/1/2025": None, "30-02-2025": None,
        "7-3-25": None, " 2025-03-07": None, "07-03-2025\n": None, "3/7/2025 10:00": None, "": None, "n/a": None,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    parsed = rows.select("t", parse_order_date(F.col("t"), formats=ORDER_DATE_FORMATS).cast("string"))
    assert dict(map(tuple, parsed.collect())) == texts


def test_quantity_with_exponents_and_long_fractions(spark):
    texts = {"0.0000000000000000000123e22": 123, "-12345e-2": -123, "1.99999999999999999999999999": 1, "0e999999999999": 0, "5e-999999999999": 0,
             ".5": 0, "-.5e1": -5, "00012.": 12, "2147483647": 2147483647, "2147483648": 0, "-2147483648.9": -2147483648, "+7e0": 7, "1e9": 10**9, "0.00e50": 0}
    assert one_column(spark, list(texts), to_quantity) == list(texts.values())
