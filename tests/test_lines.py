"""Line lists: cleaning, counts, edits, positions and splits."""

from __future__ import annotations

import pytest

from tabsieve.operators import edit
from tabsieve.operators.order import first_rows, slice_rows, with_position
from tabsieve.plans.lists import rows_per_part
from tabsieve.sources.lines import ORDER, clean_lines, load_stats, peek_first_row

from .conftest import lines_df

LINES = [" aaa ", "b,a", "", "aaa", "B,A", "c"]


@pytest.fixture(scope="module")
def clean(spark):
    return clean_lines(lines_df(spark, LINES))


def texts(df):
    return [r["line"] for r in df.orderBy(*ORDER).collect()]


def test_clean_lines(clean):
    assert texts(clean) == ["aaa", "b,a", "B,A", "c"]


def test_load_stats(spark):
    r = load_stats(lines_df(spark, LINES)).collect()[0]
    assert (r["raw_lines"], r["kept_lines"], r["removed_lines"]) == (6, 4, 2)


def test_count_substring(clean):
    got = {r["needle"]: r["occurrences"] for r in edit.count_substrings(clean, ["aa", "a", "", "zz"]).collect()}
    assert got == {"aa": 1, "a": 4, "": 0, "zz": 0}


def test_edits(clean):
    assert texts(edit.to_upper()(clean)) == ["AAA", "B,A", "B,A", "C"]
    assert texts(edit.add_serial(1, ORDER)(clean)) == ["1aaa", "2b,a", "3B,A", "4c"]
    assert texts(edit.filter_contains("a")(clean)) == ["aaa", "b,a"]
    assert texts(edit.replace_text("a", "xy")(clean)) == ["xyxyxy", "b,xy", "B,A", "c"]
    assert texts(edit.add_affixes("<", ">")(clean)) == ["<aaa>", "<b,a>", "<B,A>", "<c>"]


def test_case_is_one_to_one(spark):
    df = lines_df(spark, ["straße", "İSTANBUL ΣΑΣ"])
    assert texts(edit.to_upper()(df)) == ["STRAẞE", "İSTANBUL ΣΑΣ"]
    assert texts(edit.to_lower()(df)) == ["straße", "istanbul σασ"]


def test_positions_are_gap_free_across_files_and_blocks(spark, monkeypatch):
    import tabsieve.operators.order as order

    monkeypatch.setattr(order, "BLOCK_BITS", 2)
    rows = [(f"/f{f}", n, "x") for f in (3, 1, 2) for n in (1, 5, 6, 7, 9, 20, 21)]
    df = spark.createDataFrame(rows, "file_path string, line_no bigint, line string").repartition(5)
    got = [(r["file_path"], r["line_no"], r["pos"]) for r in with_position(df, ORDER).orderBy("pos").collect()]
    want = [(p, n, i + 1) for i, (p, n, _) in enumerate(sorted(rows))]
    assert got == want


def test_first_rows_and_slices(spark):
    df = lines_df(spark, [f"l{i}" for i in range(50)])
    assert [r["pos"] for r in first_rows(df, ORDER, 3).collect()] == [1, 2, 3]
    got = slice_rows(df, ORDER, 45, 10).orderBy("pos").collect()
    assert [(r["pos"], r["line"]) for r in got] == [(i, f"l{i - 1}") for i in range(46, 51)]


def test_parts_may_be_fewer_than_asked():
    assert rows_per_part(4, 3) == 2
    assert rows_per_part(0, 7) == 1
    assert rows_per_part(3968, 7) == 567


def test_peek_first_row_skips_blank_lines(spark):
    df = lines_df(spark, ["  ", " a && b", "c"], "/p.txt").unionByName(lines_df(spark, ["　"], "/q.txt"))
    got = {r["file_path"]: (r["width"], list(r["first_values"])) for r in peek_first_row(df).collect()}
    assert got == {"/p.txt": (2, [" a ", " b"]), "/q.txt": (0, [])}


def test_distributed_offsets_match_window(spark, monkeypatch):
    import tabsieve.operators.order as order

    monkeypatch.setattr(order, "BLOCK_BITS", 1)
    rows = [(f"/f{f}", n, "x") for f in (2, 1, 3) for n in range(0, 40, 3)]
    df = spark.createDataFrame(rows, "file_path string, line_no bigint, line string").repartition(4)
    got = [(r["file_path"], r["line_no"], r["pos"]) for r in with_position(df, ORDER).orderBy("pos").collect()]
    assert got == [(p, n, i + 1) for i, (p, n, _) in enumerate(sorted(rows))]
