"""Round trips through the text and workbook writers and readers."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import functions as F

from tabsieve.session import local_path
from tabsieve.sinks.text import BOM, concat_parts, write_lines
from tabsieve.sinks.xlsx import column_letters, write_workbooks
from tabsieve.sources.lines import read_text_lines
from tabsieve.sources.xlsx import column_index, read_workbooks


def test_ordered_text_with_header_and_bom(spark):
    out = tempfile.mkdtemp(prefix="tabsieve-text-")
    rows = [(f"/f{i % 3}", i, f"line {i}|é") for i in range(200)]
    df = spark.createDataFrame(rows, "file_path string, line_no bigint, text string").repartition(7)
    write_lines(df, f"{out}/parts", ["file_path", "line_no"], header="h1|h2", bom=True, parts=5)
    concat_parts(spark, f"{out}/parts", f"{out}/all.txt")
    data = open(f"{out}/all.txt", "rb").read()
    assert data.startswith(b"\xef\xbb\xbfh1|h2\n")
    want = ["h1|h2"] + [t for _, _, t in sorted(rows)]
    assert data.decode("utf-8")[1:].split("\n")[:-1] == want
    back = read_text_lines(spark, f"{out}/all.txt", line_sep="\n").orderBy("line_no").collect()
    assert [r["line"] for r in back][1:] == want[1:]
    assert back[0]["line"] in ("h1|h2", BOM + "h1|h2")


def test_bom_without_header(spark):
    out = tempfile.mkdtemp(prefix="tabsieve-text-")
    df = spark.createDataFrame([(2, "b"), (1, "a")], "k bigint, text string")
    write_lines(df, f"{out}/p", ["k"], bom=True, parts=2)
    concat_parts(spark, f"{out}/p", f"{out}/one.txt")
    assert open(f"{out}/one.txt", "rb").read() == b"\xef\xbb\xbfa\nb\n"


def test_text_lines_keep_order_across_splits(spark):
    out = tempfile.mkdtemp(prefix="tabsieve-big-")
    lines = [f"row {i:06d}" for i in range(60000)]
    with open(f"{out}/big.txt", "w") as f:
        f.write("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        assert spark.read.text(f"{out}/big.txt").rdd.getNumPartitions() > 1
        back = read_text_lines(spark, f"{out}/big.txt")
        got = [r["line"] for r in back.orderBy("line_no").collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == lines


def test_workbook_round_trip(spark):
    out = tempfile.mkdtemp(prefix="tabsieve-xlsx-")
    rows = [
        ("one.xlsx", "people", 0, 1, ["id", "name", None, "note"]),
        ("one.xlsx", "people", 0, 2, ["1", "Ann & <Bob>", "", " padded "]),
        ("one.xlsx", "people", 0, 3, ["2", "ctrl\x01char", None, None]),
        ("one.xlsx", "汇总", 1, 1, ["x"]),
        ("two.xlsx", "s", 0, 1, ["only"]),
    ]
    df = spark.createDataFrame(rows, "target string, sheet_name string, sheet_idx int, row_idx bigint, "
                                     "cells array<string>")
    manifest = {r["target"]: (list(r["sheets"]), r["rows"]) for r in write_workbooks(df, out).collect()}
    assert manifest == {"one.xlsx": (["people", "汇总"], 4), "two.xlsx": (["s"], 1)}
    with zipfile.ZipFile(os.path.join(out, "one.xlsx")) as z:
        assert "xl/workbook.xml" in z.namelist()
    files, sheets, back = read_workbooks(spark, out)
    got = sorted((os.path.basename(r["file_path"]), r["sheet_idx"], r["row_idx"], tuple(r["cells"]))
                 for r in back.collect())
    assert got == [
        ("one.xlsx", 0, 1, ("id", "name", None, "note")),
        ("one.xlsx", 0, 2, ("1", "Ann & <Bob>", "", " padded ")),
        ("one.xlsx", 0, 3, ("2", "ctrlchar")),
        ("one.xlsx", 1, 1, ("x",)),
        ("two.xlsx", 0, 1, ("only",)),
    ]
    names = {(os.path.basename(r["file_path"]), r["sheet_idx"]): r["sheet_name"] for r in sheets.collect()}
    assert names[("one.xlsx", 1)] == "汇总"
    members = {os.path.basename(r["file_path"]): r["members"] for r in files.collect()}
    assert "xl/worksheets/sheet2.xml" in members["one.xlsx"]


def test_reader_skips_broken_files(spark):
    out = tempfile.mkdtemp(prefix="tabsieve-bad-")
    with open(f"{out}/page.xlsx", "w") as f:
        f.write("<html>not a workbook</html>")
    open(f"{out}/empty.xlsx", "wb").close()
    files, sheets, rows = read_workbooks(spark, out)
    assert rows.count() == 0 and sheets.count() == 0
    assert {r["members"] is None for r in files.collect()} == {True}


def test_column_letters():
    for i in (0, 25, 26, 701, 702, 16383):
        assert column_index(column_letters(i)) == i
    assert local_path("file:/tmp/x") == "/tmp/x"
