"""Written files: a path for every source, whatever the sources are called."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tabsieve.plans import jobs
from tabsieve.plans.workbooks import Collection
from tabsieve.sinks.targets import own_targets, safe_path
from tabsieve.sources.xlsx import read_workbooks

PATHS = ["/a/b.txt", "a/b.txt", "/a//b.txt", "//a/b.txt", "/a/./b.txt", "/a/../b.txt", "/a/%/b.txt", "/a:b.txt", "/a%3Ab.txt", "/a?b.txt", "/a/b.txt/", "/日 本.txt", "", "/", "%/a/b.txt"]


def test_safe_paths_differ_and_stay_inside(spark):
    found = [r[0] for r in spark.createDataFrame([(p,) for p in PATHS], "p string").select(safe_path("p")).collect()]
    assert len(set(found)) == len(PATHS) and found[0] == "a/b.txt" and "日 本.txt" in found
    assert all(part not in ("", ".", "..") for path in found for part in path.split("/"))


def test_equal_targets_stop_the_job(spark):
    with pytest.raises(ValueError, match="2 sources"):
        own_targets(spark.range(2), ["id"], F.lit("x"), F.lit("x"))


def books(spark, sheets):
    """A collection of made-up workbooks from ``(file_path, sheet_idx, sheet_name)``; cells tell their sheet."""
    files = spark.createDataFrame([(p, 9, ["xl/workbook.xml", "xl/worksheets/sheet1.xml"]) for p in {s[0] for s in sheets}],
                                  "file_path string, size_bytes long, members array<string>")
    rows = [(p, i, r, [["id", "age"], [f"{p}#{i}", "40"], ["x", "8"]][r - 1]) for p, i, _ in sheets for r in (1, 2, 3)]
    return Collection(files, spark.createDataFrame([(*s, []) for s in sheets], "file_path string, sheet_idx int, sheet_name string, merged array<string>"),
                      spark.createDataFrame(rows, "file_path string, sheet_idx int, row_idx long, cells array<string>"))


CLASHING = [("/s/a.xlsx", 0, "b-c"), ("/s/a-b.xlsx", 0, "c"), ("/s/q1.xlsm", 0, "c"), ("/s/q1.xlsx", 0, "c"), ("/s/q1.xlsx", 1, "C"),
            ("/s/q1_xlsm.xlsx", 0, "c"), ("/s/q1.xlsm.xlsx", 0, "c")]


@pytest.mark.parametrize("job", [jobs.run_split_sheets, lambda c, out: jobs.run_split_selected(c, out, ["c", "C", "b-c"])])
def test_each_sheet_gets_its_own_workbook(spark, job):
    out = tempfile.mkdtemp(prefix="split-")
    job(books(spark, CLASHING), out)
    _, sheets, rows = read_workbooks(spark, out)
    assert sheets.count() == len(CLASHING)
    sources = rows.where(F.get("cells", F.lit(0)).contains("#")).select("file_path", F.get("cells", F.lit(0)).alias("source")).collect()
    assert len({r["file_path"] for r in sources}) == len({r["source"] for r in sources}) == len(sources) == len(CLASHING)


@pytest.mark.parametrize("job", [jobs.run_sheet_filter_export, jobs.run_sheets_join, jobs.run_concat_all])
def test_each_workbook_gets_its_own_output(spark, job):
    sheets = [(p, i, name) for p in sorted({s[0] for s in CLASHING}) for i, name in enumerate(["one", "two"])]
    out = tempfile.mkdtemp(prefix="books-")
    written = job(books(spark, sheets), out)
    assert len(written) == len({r["target"] for r in written}) == len({s[0] for s in sheets})


def test_merge_by_name_writes_headers_and_reports(spark):
    out = tempfile.mkdtemp(prefix="merge-")
    result = jobs.run_merge_filtered(books(spark, CLASHING), out, "c", "eq")
    assert result["sheets"] == 5 and {r["status"] for r in result["manifest"].collect()} == {"merged", "filtered_out"}
    with pytest.raises(ValueError):
        jobs.run_merge_filtered(books(spark, CLASHING), out, "nowhere")


def test_clean_inbox_writes_each_file_once(spark):
    out = tempfile.mkdtemp(prefix="inbox-")
    files = spark.createDataFrame([("/in/a:b", b" x\nx"), ("/in/a%3Ab", b"y"), ("/in/gone", None)], "file_path string, content binary")
    result = jobs.run_clean_inbox(files, out)
    assert {r["file_path"]: (Path(out) / r["target"]).read_bytes() for r in result["written"].collect()} == {"/in/a:b": b"x\n", "/in/a%3Ab": b"y\n"}
    assert [tuple(r) for r in result["set_aside"].collect()] == [("/in/gone", "missing")]
