"""The all-text CSV reader: cells, quoting and line numbers across file splits."""

from __future__ import annotations

import os

import pytest

from ordermart.session import scratch_path
from ordermart.sources.csv_files import csv_line, read_csv_cells, read_csv_extracts

# Made-up delivered files for the test: quoting, commas, Unicode, NA and null text,
# a ragged line, an all-empty line.
FILES = {
    "orders_20250101_000_0.csv": [
        '"Order ID","Order Date","Note"',
        '"B-1","2025-01-01","a ""q"" b"',
        '"B-2",,"p, q"',
        '"B-3"',
        '""',
        '"NA","null","  spaced  "',
        '"é","ß","✓"',
    ],
    "orders_20250102_000_0.csv": ['"ID"', '"x"', '"y"'],
}


@pytest.fixture(params=[1, 3], ids=["one-part", "three-parts"])
def csv_root(spark, request):
    """Each file written whole, or cut into ordered part files (header in the first)."""
    root = scratch_path(spark, "csv-test").removeprefix("file:")
    for name, lines in FILES.items():
        os.makedirs(f"{root}/file_name={name}")
        parts = request.param
        size = -(-len(lines) // parts)
        for i in range(parts):
            chunk = lines[i * size:(i + 1) * size]
            if chunk:
                with open(f"{root}/file_name={name}/part-{i:05d}.csv", "w", encoding="utf-8") as f:
                    f.write("\n".join(chunk) + "\n")
    return root


def expected_cells():
    import csv
    import io

    out = set()
    for name, lines in FILES.items():
        width = len(next(csv.reader(io.StringIO(lines[0]))))
        for i, line in enumerate(lines[1:], start=1):
            fields = next(csv.reader(io.StringIO(line)))
            for p in range(width):
                out.add((name, i, p + 1, fields[p] if p < len(fields) else ""))
    return out


@pytest.mark.parametrize("split_bytes", [None, 48])
def test_cells_and_line_numbers(spark, csv_root, split_bytes):
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    if split_bytes:
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    try:
        got = {tuple(r) for r in read_csv_cells(spark, csv_root).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == expected_cells()


def test_csv_line_quotes_and_drops_trailing_nulls(spark):
    df = spark.createDataFrame(
        [("a", None, 'x"y', None), (None, None, None, None), (None, "b", None, None)], "c1 string, c2 string, c3 string, c4 string"
    )
    got = [r[0] for r in df.select(csv_line([df.c1, df.c2, df.c3, df.c4])).collect()]
    assert got == ['"a",,"x""y"', '""', ',"b"']


def test_wide_files_keep_all_columns(spark, tmp_path):
    (tmp_path / "wide.csv").write_text(",".join(f"h{i}" for i in range(70)) + "\n" + ",".join(map(str, range(70))) + "\n")
    cells = {r["position"]: r["cell"] for r in read_csv_cells(spark, str(tmp_path)).collect()}
    assert cells == {i + 1: str(i) for i in range(70)}


def test_line_breaks_in_headers_and_cells(spark, tmp_path):
    (tmp_path / "a.csv").write_text('"Order\nID","Order, \nDate","a ""b""\n"\n"1\n2","3\n4","5\n,6"\n7,,8\n')
    cells = {(r["line_no"], r["position"]): r["cell"] for r in read_csv_cells(spark, str(tmp_path), multi_line=True).collect()}
    assert cells == {(1, 1): "1\n2", (1, 2): "3\n4", (1, 3): "5\n,6", (2, 1): "7", (2, 2): "", (2, 3): "8"}


def test_extracts_take_headers_from_the_first_part_and_keep_equal_lines(spark, tmp_path):
    # Made-up deliveries: a file in two parts, line breaks in a header and in a cell, equal lines, a file without lines.
    parts = {
        "orders_20250101_000_0.csv": ['"Order\nID","Order, Date"\n"1","a\nb"\n"1","a\nb"\n', '"2",""\n"3","c",d\n'],
        "details_20250101_000_0.csv": ['"Order ID"\n"1"\n', '"2"\n'],
        "details_20250102_000_0.csv": ['"Order ID"\n'],
    }
    for name, texts in parts.items():
        folder = tmp_path / f"file_name={name}"
        folder.mkdir()
        for i, text in enumerate(texts):
            (folder / f"part-{i:05d}.txt").write_text(text)
    headers, lines, files = read_csv_extracts(spark, str(tmp_path))
    orders, details, empty = parts
    assert {tuple(r) for r in headers.collect()} == {
        (orders, 1, "Order\nID"), (orders, 2, "Order, Date"), (details, 1, "Order ID"), (empty, 1, "Order ID")}
    got = sorted((r["file_name"], *r["cells"][:2]) for r in lines.collect())
    assert got == [(details, "1", ""), (details, "2", ""), (orders, "1", "a\nb"), (orders, "1", "a\nb"), (orders, "2", ""), (orders, "3", "c")]
    assert {r["file_name"] for r in files.collect()} == {orders, details}


def test_orders_are_read_in_one_pass_over_their_own_files(spark, csv_root):
    lines = read_csv_extracts(spark, csv_root)[1]
    plan = lines.where(lines["file_name"].startswith("orders_20250102"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan csv") == 1
    assert "StartsWith(file_name" in plan.split("PartitionFilters: ")[1].split("PushedFilters")[0]
