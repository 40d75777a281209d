"""Streaming reads of tables stored as Parquet in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.session import is_folder


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``<folder>/<name>.parquet`` as a stream of its files.

    A table stored as a folder streams each new file in it; a table stored as
    one file streams that file (a file source watches folders, so the file is
    picked out of its folder by name). The schema is taken from the table.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def event_time(df: DataFrame, column: str = "received_at") -> DataFrame:
    """Turn a wall-clock (UTC) timestamp column into an instant so it can carry a watermark.

    The wall time is read as UTC whatever the session's time zone, so landing
    days and lateness windows do not shift with it (nor across daylight-saving
    changes).
    """
    c = F.col(column)
    if dict(df.dtypes).get(column) == "timestamp_ntz":
        session_zone = df.sparkSession.conf.get("spark.sql.session.timeZone")
        if session_zone != "UTC":
            c = F.convert_timezone(F.lit("UTC"), F.lit(session_zone), c)
    return df.withColumn(column, c.cast("timestamp"))
