"""Column builders for the loader's text, number and date rules.

Each function takes and returns ``pyspark.sql.Column`` objects built only from
built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from ordermart.functions.dates import calendar_columns, day_name, month_name, parse_order_date
from ordermart.functions.numbers import NUMBER_PATTERN, number_text, to_money, to_quantity
from ordermart.functions.text import blank_to_null, digit_led, normalize_header, strip_white

__all__ = [
    "NUMBER_PATTERN",
    "blank_to_null",
    "calendar_columns",
    "day_name",
    "digit_led",
    "month_name",
    "normalize_header",
    "number_text",
    "parse_order_date",
    "strip_white",
    "to_money",
    "to_quantity",
]
