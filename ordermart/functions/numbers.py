"""Number rules: how delivered text becomes amounts, profits and quantities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermart.functions.text import strip_white

# A number as delivered: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent. Thousands separators, NaN and infinity are
# not numbers.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# The same between white space, to be taken out in one step.
_PADDED_NUMBER = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*\z"
# The whole part of a number without exponent.
_PADDED_WHOLE = r"^\s*\+?(-?[0-9]+)(?:\.[0-9]*)?\s*\z"


def number_text(c: Column) -> Column:
    """The trimmed text if it is a number, else NULL."""
    t = strip_white(c)
    return F.when(t.rlike(NUMBER_PATTERN), t)


def to_money(c: Column, data_type: str = "decimal(18,4)") -> Column:
    """Text to money: rounded half up to the type's scale; NULL if unparsable or too large."""
    return F.regexp_extract(c, _PADDED_NUMBER, 1).try_cast(data_type)


def to_quantity(c: Column) -> Column:
    """Text to an integer quantity truncated toward zero; 0 if unparsable, missing or too large."""
    plain = F.regexp_extract(c, _PADDED_WHOLE, 1).try_cast("int")
    text = number_text(c)
    before, after, exponent = (
        F.regexp_extract(text, r"^[+-]?([0-9]*)\.?([0-9]*)[eE]?([+-]?[0-9]*)$", i) for i in (1, 2, 3))
    # An exponent moves the point; zeros beyond eleven make any other digit too large, so no more are added.
    digits = F.concat(before, after)
    point = F.length(before) + exponent.try_cast("bigint")
    moved = F.when(point > 0, F.rpad(digits, F.least(point, F.length(digits) + 11).cast("int"), F.lit("0")))
    whole = F.when(exponent == "", before).otherwise(moved)
    sign = F.when(text.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    return F.coalesce(plain, F.concat(sign, whole).try_cast("int"), F.lit(0))
