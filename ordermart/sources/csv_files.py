"""Reading delivered CSV files as text cells with their line numbers.

Every cell is read as text (no type inference); quoted cells may hold commas
and doubled quotes. Spark's CSV reader numbers no lines, so line numbers are
rebuilt at scale: each row's file split and position inside its split are
recorded, rows are counted per split, and a split's first line number is the
running count of the earlier splits of the same delivered file. Only one row
per split takes part in that running count. A delivered file may be stored as
several part files in its ``file_name=`` folder; they are read in name order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.session import listing_tasks, scratch_path


def _most_commas(lines: DataFrame) -> int:
    commas = F.length("value") - F.length(F.replace("value", F.lit(","), F.lit("")))
    return lines.agg(F.max(commas)).first()[0] or 0


def _most_cells(spark: SparkSession, root: str, multi_line: bool) -> int:
    """At least as many cells as any line has; commas inside quotes may add some.

    Where quoted cells may hold line breaks, a line can go on in the next one. Then lines are counted without quoted cells as well,
    for which one task reads a file as a whole, as it does to parse such a file.
    """
    commas = _most_commas(spark.read.text(root))
    if multi_line:
        plain = F.regexp_replace("value", r"""(?<=[,\n\r"]|^)"[^"]*\"""", "")
        commas = max(commas, _most_commas(spark.read.text(root, wholetext=True).select(F.explode(F.split(plain, "\n")).alias("value"))))
    return commas + 1


def read_csv_lines(spark: SparkSession, root: str, multi_line: bool = False) -> DataFrame:
    """Every line of the CSV files under ``root`` with its 0-based line index.

    Columns: ``file_name`` (the ``file_name=`` folder a file sits in, else its
    own name), ``line_index`` (0 is the header line) and ``cells``, an array of
    texts as long as the widest line, NULL where a line has fewer fields. Files are split
    across tasks unless ``multi_line`` allows quoted line breaks.
    """
    schema = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(1, _most_cells(spark, root, multi_line) + 1)])
    raw = (
        spark.read.schema(schema)
        .option("header", False)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("mode", "PERMISSIVE")
        .csv(root)
    )
    name = F.col("file_name") if "file_name" in raw.columns else F.col("_metadata.file_name")
    rows = raw.select(
        name.alias("file_name"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_rid"),
        F.array(*schema.names).alias("cells"),
    )
    splits = rows.groupBy("file_name", "_path", "_block").agg(
        F.count("*").alias("_n"), F.min("_rid").alias("_first")
    )
    earlier = Window.partitionBy("file_name").orderBy("_path", "_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select(
        "_path", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start")
    )
    return (
        rows.join(starts, ["_path", "_block"])
        .select(
            "file_name",
            (F.col("_start") + F.col("_rid") - F.col("_first")).cast("int").alias("line_index"),
            "cells",
        )
    )


def read_csv_cells(spark: SparkSession, root: str, multi_line: bool = False) -> DataFrame:
    """One row per data line and header position of the CSV files under ``root``.

    Columns: ``file_name``, ``line_no`` (1 is the first data line), ``position``
    (1-based, up to the width of the file's header line) and ``cell``, the text
    as written with doubled quotes undone; empty and omitted cells are ''.
    """
    lines = read_csv_lines(spark, root, multi_line)
    last = F.aggregate(
        F.sequence(F.lit(1), F.size("cells")),
        F.lit(0),
        lambda acc, i: F.when(F.element_at(F.col("cells"), i).isNotNull(), i).otherwise(acc),
    )
    widths = lines.where(F.col("line_index") == 0).select("file_name", last.alias("_width"))
    data = lines.where(F.col("line_index") > 0).join(widths, "file_name")
    cells = F.slice(F.col("cells"), 1, F.col("_width"))
    return data.select(
        "file_name", F.col("line_index").alias("line_no"), F.posexplode(cells).alias("_pos", "_cell")
    ).select(
        "file_name",
        "line_no",
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.coalesce(F.col("_cell"), F.lit("")).alias("cell"),
    )


def _read_records(spark: SparkSession, root: str, schema: T.StructType, **options: object) -> DataFrame:
    """The records of the CSV files under ``root``, whose quoted cells may hold line breaks, with file_name and _path."""
    with listing_tasks(spark):
        raw = spark.read.schema(schema).options(escape='"', multiLine=True, mode="PERMISSIVE", **options).csv(root)
    name = F.col("file_name") if "file_name" in raw.columns else F.col("_metadata.file_name")
    return raw.select(name.alias("file_name"), F.col("_metadata.file_path").alias("_path"), *schema.names)


def _first_records(spark: SparkSession, root: str) -> DataFrame:
    """Per stored file its first record and its number of records, written once as they are few.

    Read with a single column, a record of several cells also comes as the text it was; of a record with one cell, that cell does.
    """
    schema = T.StructType([T.StructField("cell", T.StringType()), T.StructField("record", T.StringType())])
    records = _read_records(spark, root, schema, header=False, columnNameOfCorruptRecord="record")
    path = scratch_path(spark, "csv_first_records")
    (
        records.withColumn("_rid", F.monotonically_increasing_id())
        .groupBy("file_name", "_path")
        .agg(F.min_by(F.struct("cell", "record"), "_rid").alias("first"), F.count("*").alias("records"))
        .select("file_name", "_path", "first.*", "records", F.min("_path").over(Window.partitionBy("file_name")).alias("_header_path"))
        .write.parquet(path)
    )
    return spark.read.parquet(path)


def read_csv_extracts(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The headers (file_name, position, header), the data lines and the names of the files with data lines under ``root``.

    Data lines have file_name, received_at (NULL: a file doesn't tell) and ``cells``, an array of texts at least as
    long as the widest header, in which empty and omitted cells are ''. They aren't numbered. Quoted cells may hold line breaks.

    The files are parsed twice: for the first record of each, and for all the others. Where a delivered file is stored as several
    part files, the first record of the later ones is a data line.
    """
    firsts = _first_records(spark, root)
    width = _most_commas(firsts.select(F.col("record").alias("value"))) + 1
    schema = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(1, width + 1)])
    parsed = F.from_csv("record", ", ".join(f"{c} string" for c in schema.names), {"escape": '"'})
    firsts = firsts.withColumn("_parsed", parsed).withColumn(
        "cells", F.array(F.coalesce("_parsed.c1", "cell"), *[F.col(f"_parsed.{c}") for c in schema.names[1:]]))
    is_header = F.col("_path") == F.col("_header_path")
    headers = firsts.where(is_header).select("file_name", F.posexplode("cells").alias("_pos", "header"))
    headers = headers.where("header is not null").select("file_name", (F.col("_pos") + 1).alias("position"), "header")
    others = _read_records(spark, root, schema, header=True).select("file_name", F.array(*schema.names).alias("cells"))
    data = others.unionByName(firsts.where(~is_header).select("file_name", "cells")).select(
        "file_name", F.lit(None).cast("timestamp").alias("received_at"), F.transform("cells", lambda c: F.coalesce(c, F.lit(""))).alias("cells"))
    files = firsts.groupBy("file_name").agg(F.sum("records").alias("n")).where("n > 1").select("file_name")
    return headers, data, files


def csv_field(c) -> F.Column:
    """One CSV field: a non-NULL text quoted with inner quotes doubled; NULL as an empty field."""
    return F.when(c.isNull(), F.lit("")).otherwise(
        F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    )


def csv_line(cells: list) -> F.Column:
    """A CSV line from cells, leaving out trailing NULL cells with their commas.

    A line of only NULL cells is written as one empty quoted field, so that the
    line is not blank and keeps its place in the file.
    """
    # A field that isn't NULL ends in a quote, so commas at the end follow NULL cells only.
    line = F.rtrim(F.concat_ws(",", *[csv_field(c) for c in cells]), F.lit(","))
    return F.when(line == "", F.lit('""')).otherwise(line)
