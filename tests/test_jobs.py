"""End-to-end jobs: written files read back and compared with the queries."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest

from tabsieve.plans import jobs
from tabsieve.plans import workbooks as wplans
from tabsieve.sources.lines import read_lines
from tabsieve.sources.tables import read_table, table_path
from tabsieve.sources.xlsx import read_workbooks

from .conftest import lines_df

A = ["k1&&Ann&&north", "k2 &&Bob&&south", "k1&&Ann&&north", "&&&&", "k3&&Cy", "&&Dee&&east",
     "k1&&Abe&&west", "xk2y&&Eve&&north"]
B = ["k1&&gold", "k1&&silver", "k2&&iron", "&&none", "k9&&tin"]


def read_parts(folder):
    out = []
    for f in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(f, encoding="utf-8", newline="") as fh:
            text = fh.read()
        out += text.split("\n")[:-1] if text else []
    return out


def test_match_job_writes_in_a_order(spark):
    out = tempfile.mkdtemp(prefix="job-") + "/find"
    n = jobs.run_match(lines_df(spark, A, "/a"), lines_df(spark, B, "/b"), out, "contains_find", 3, 2)
    assert n == 4
    assert read_parts(out) == ["k1&&Ann&&north", "k2&&Bob&&south", "k1&&Abe&&west", "xk2y&&Eve&&north"]


def test_left_job_writes_b_fields(spark):
    out = tempfile.mkdtemp(prefix="job-") + "/left"
    jobs.run_match(lines_df(spark, A, "/a"), lines_df(spark, B, "/b"), out, "left", 3, 2)
    assert read_parts(out)[:2] == ["k1&&Ann&&north&&k1&&gold", "k2&&Bob&&south&&k2&&iron"]


def test_clean_job_counts(spark):
    out = tempfile.mkdtemp(prefix="job-") + "/clean"
    assert jobs.run_clean(lines_df(spark, A), out, 3) == {"raw_rows": 8, "kept_rows": 6}
    assert read_parts(out)[-1] == "xk2y&&Eve&&north"


def test_compare_job_writes_three_outputs(spark):
    out = tempfile.mkdtemp(prefix="job-") + "/cmp"
    a = lines_df(spark, ["k1&&x", "k2&&y", "k3&&z"], "/a")
    b = lines_df(spark, ["k2&&y", "k4&&w"], "/b")
    sizes = jobs.run_compare(a, b, out, "single_key", width=2)
    assert sizes == {"a_only": 2, "both": 1, "b_only": 1}
    assert read_parts(f"{out}/status=a_only") == ["k1&&x", "k3&&z"]
    assert read_parts(f"{out}/status=b_only") == ["k4&&w"]


def test_union_job_checks_widths(spark):
    with pytest.raises(ValueError):
        jobs.run_union(lines_df(spark, A), lines_df(spark, B), tempfile.mkdtemp(), 3, 2)


def test_split_job(spark):
    out = tempfile.mkdtemp(prefix="job-") + "/split"
    sizes = jobs.run_split(lines_df(spark, [f"r{i}" for i in range(10)]), out, 1, parts=3)
    assert sizes == {1: 4, 2: 4, 3: 2}
    assert read_parts(f"{out}/part=1") == ["r0", "r1", "r2", "r3"]
    assert read_parts(f"{out}/part=3") == ["r8", "r9"]


def test_filter_lines_job_recleans_or_keeps_source(spark):
    lines = lines_df(spark, ["ab", " ab", "cd"])
    assert sorted(r["line"] for r in jobs.run_filter_lines(lines, "a").collect()) == ["ab"]
    assert sorted(r["line"] for r in jobs.run_filter_lines(lines, "zz").collect()) == ["ab", "cd"]


@pytest.fixture(scope="module")
def coll(spark, data_root):
    return wplans.Collection.read(spark, os.path.join(data_root, "sf0.001"))


def test_merge_job_writes_one_sheet_per_merged_sheet(spark, coll):
    out = tempfile.mkdtemp(prefix="merge-")
    result = jobs.run_merge_workbooks(coll, out)
    merged = [m for m in result["manifest"] if m["status"] == "merged"]
    assert result["sheets"] == len(merged)
    _files, sheets, rows = read_workbooks(spark, f"{out}/merged.xlsx")
    assert sorted(r["sheet_name"] for r in sheets.collect()) == sorted(m["target_name"] for m in merged)
    assert rows.count() == sum(m["rows"] for m in merged)


def test_split_job_writes_each_sheet(spark, coll):
    out = tempfile.mkdtemp(prefix="split-")
    result = jobs.run_split_sheets(coll, out)
    assert result["written"]
    files, sheets, rows = read_workbooks(spark, out)
    assert files.count() == len(result["written"])


def test_filter_export_keeps_headers(spark, coll):
    out = tempfile.mkdtemp(prefix="export-")
    written = jobs.run_sheet_filter_export(coll, out)
    _files, _sheets, rows = read_workbooks(spark, out)
    assert rows.count() == sum(r["rows"] for r in written)


def test_snapshot_store_replaces_the_day(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    store = tempfile.mkdtemp(prefix="snap-") + "/store"
    replies, areas = read_table(spark, folder, "snapshot_replies"), read_table(spark, folder, "area_codes")
    first = jobs.run_snapshot_load(replies, areas, "20261231", store)
    again = jobs.run_snapshot_load(replies, areas, "20261231", store)
    assert first == again and sum(first.values()) > 0


def test_catalog_job(spark, coll):
    out = tempfile.mkdtemp(prefix="cat-") + "/catalog"
    per = jobs.run_catalog(coll, out)
    assert sum(per.values()) == coll.files.count()


def test_line_edit_job(spark, data_root):
    from tabsieve.plans.lists import EXPORT_CHAIN

    out = tempfile.mkdtemp(prefix="edit-") + "/edited"
    lines = read_lines(spark, table_path(os.path.join(data_root, "sf0.001"), "member_lines"))
    n = jobs.run_line_edits(lines, out, EXPORT_CHAIN)
    got = read_parts(out)
    assert n == len(got) and got[0].startswith("1<")


def test_merge_with_sheet_name_filter(spark, coll):
    out = tempfile.mkdtemp(prefix="merge-f-")
    result = jobs.run_merge_workbooks(coll, out, sheet_filter=("eq", "data"))
    assert result["manifest"] and result["sheets"] == sum(1 for m in result["manifest"] if m["status"] == "merged")


def test_stack_across_job(spark, coll):
    out = tempfile.mkdtemp(prefix="stack-")
    written = jobs.run_stack_across(coll, out)
    _files, _sheets, rows = read_workbooks(spark, out)
    assert rows.count() == written[0]["rows"]
    first = rows.orderBy("row_idx").first()
    assert first["cells"][0] == "file_path"
