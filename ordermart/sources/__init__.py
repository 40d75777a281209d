"""Readers and writers: Parquet table folders, CSV extract files and JDBC."""

from ordermart.sources.tables import dedupe_lines, file_day, read_table

__all__ = ["dedupe_lines", "file_day", "read_table"]
