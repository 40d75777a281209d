"""Reading the delivered and stored tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.schemas import LINE_KEY


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def dedupe_lines(extract: DataFrame, *columns: str) -> DataFrame:
    """One row per delivered line (file_name, line_no), with the line key and ``columns``.

    Rows equal in the line key are exact copies (a file recorded twice), so a
    plain ``distinct`` over the needed columns keeps one copy per line. It plans
    as a hash aggregation with no aggregate buffers and pre-combines on the map
    side, where de-duplicating on the key alone would carry every other column
    through sort-based ``first`` aggregates. Without ``columns`` all are kept.
    """
    if not columns:
        return extract.distinct()
    wanted = list(LINE_KEY) + [c for c in columns if c not in LINE_KEY]
    return extract.select(*wanted).distinct()


def file_day(file_name: Column) -> Column:
    """The YYYYMMDD date embedded in a delivered file's name, as a date."""
    return F.try_to_date(F.regexp_extract(file_name, r"_([0-9]{8})_", 1), "yyyyMMdd")
