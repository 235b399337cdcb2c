"""Long tables spread over several workbooks, made up for the test."""

from __future__ import annotations

import os

from tabsieve.plans.exports import export_sheet, rewritten_workbooks
from tabsieve.session import fresh_dir
from tabsieve.sources.xlsx import read_workbooks


def test_a_long_list_continues_in_further_workbooks(spark):
    rows = spark.createDataFrame([("/a", n, f"v{n}") for n in range(1, 26)], "file_path string, line_no long, c0 string")
    out = fresh_dir(spark, "long-list")
    manifest = export_sheet(spark, rows, out, "list.xlsx", "a name of thirty-one characters", ["c0"], sheet_rows=10).collect()
    assert {r["target"]: (r["sheets"], r["rows"]) for r in manifest} == {
        "list.xlsx": (["a name of thirty-one characters"], 10), "list (2).xlsx": (["a name of thirty-one charac (2)"], 10),
        "list (3).xlsx": (["a name of thirty-one charac (3)"], 5)}
    back = {(os.path.basename(r["file_path"]), r["row_idx"]): r["cells"] for r in read_workbooks(spark, out)[2].collect()}
    assert len(back) == 25 and back["list.xlsx", 1] == ["v1"] and back["list (3).xlsx", 5] == ["v25"]


def test_a_long_workbook_keeps_its_sheets_and_row_numbers(spark):
    block = 1 << 16  # rows apart, so that few rows fill many blocks
    stored = [("/long.xlsx", sheet, n * block, [f"{sheet}-{n}"]) for sheet, size in ((0, 3), (2, 9), (3, 1), (5, 4)) for n in range(1, size + 1)]
    stored += [("/short.xlsx", 1, 7, ["x"]), ("/unlisted.xlsx", 0, 1, ["y"])]
    names = [("/long.xlsx", n, "same") for n in range(6)] + [("/short.xlsx", 1, "one")]
    out = fresh_dir(spark, "long-workbook")
    found = rewritten_workbooks(spark, spark.createDataFrame(names, "file_path string, sheet_idx int, sheet_name string"),
                                spark.createDataFrame(stored, "file_path string, sheet_idx int, row_idx long, cells array<string>"), out, book_rows=4)
    place = {0: (0, "same"), 2: (1, "same(3)"), 3: (2, "same(4)"), 5: (3, "same(6)")}  # sheets without rows are left out
    expected = [(path, *place[sheet], row, cells) for path, sheet, row, cells in stored if path == "/long.xlsx"] + [("/short.xlsx", 0, "one", 7, ["x"])]
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert max(r["count"] for r in read_workbooks(spark, out)[2].groupBy("file_path").count().collect()) == 4
