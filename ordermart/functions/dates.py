"""Date rules: parsing order-date text and the calendar attributes of a date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The order-date shape the loader accepts by default: 4-digit year, 1-2 digit month and day.
YMD_FORMAT = "yyyy-M-d"
# All shapes in which deliveries spell dates; no text fits two of them.
ORDER_DATE_FORMATS = (YMD_FORMAT, "d-M-yyyy", "M/d/yyyy")


def _shape(date_format: str) -> str:
    """The pattern of a whole text in a format of yyyy, M, d and separators."""
    return "^" + date_format.replace("yyyy", "[0-9]{4}").replace("M", "[0-9]{1,2}").replace("d", "[0-9]{1,2}") + r"\z"


def parse_order_date(c: Column, strict: bool = False, formats: Sequence[str] = (YMD_FORMAT,)) -> Column:
    """Parse order-date text the way the loader does.

    Text that does not start with a digit (including '', a leading space and
    'n/a') gives NULL. Digit-led text must fit one of ``formats`` (by default
    ``year-month-day``) and name a real day. Otherwise it gives NULL in lenient mode, and in strict mode the
    statement fails with the offending text.
    """
    parsed = F.coalesce(*[F.try_to_date(F.when(c.rlike(_shape(f)), c), f) for f in formats])
    if not strict:
        return F.when(c.rlike("^[0-9]"), parsed)
    failure = F.raise_error(F.concat(F.lit("invalid order date text: "), c))
    return (
        F.when(~c.rlike("^[0-9]"), F.lit(None).cast("date"))
        .when(parsed.isNull(), failure.cast("date"))
        .otherwise(parsed)
    )


def month_name(d: Column) -> Column:
    """Three-letter English month name with a capital initial, e.g. 'Mar'."""
    return F.date_format(d, "MMM")


def day_name(d: Column) -> Column:
    """English weekday, right-padded with spaces to nine characters."""
    return F.rpad(F.date_format(d, "EEEE"), 9, " ")


def calendar_columns(d: Column) -> dict[str, Column]:
    """The date dimension's attributes of a date, by column name."""
    return {
        "year": F.year(d).cast("int"),
        "month": F.month(d).cast("int"),
        "day": F.dayofmonth(d).cast("int"),
        "quarter": F.quarter(d).cast("int"),
        "month_name": month_name(d),
        "day_name": day_name(d),
    }
