"""Text rules: trimming, blank detection and header normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space (space, tab, line breaks, vertical tab, form feed).
_OUTER_WHITE = r"^\s+|\s+$"


def strip_white(c: Column) -> Column:
    """Remove leading and trailing white space, keeping inner characters."""
    return F.regexp_replace(c, _OUTER_WHITE, "")


def blank_to_null(c: Column) -> Column:
    """Trim spaces from both ends and turn the empty result into NULL."""
    return F.nullif(F.trim(c), F.lit(""))


def digit_led(c: Column) -> Column:
    """True when the text starts with an ASCII digit; NULL for NULL text."""
    return c.rlike("^[0-9]")


def normalize_header(c: Column) -> Column:
    """Header normal form: trimmed, lower-cased, each space replaced by '_'.

    Hyphens, dots, tabs inside the name and camel case are left as they are.
    """
    return F.replace(F.lower(strip_white(c)), F.lit(" "), F.lit("_"))
