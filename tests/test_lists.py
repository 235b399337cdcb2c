"""Delimited lists: cleaning, matching, comparison and union on small lists with odd rows."""

from __future__ import annotations

import pytest

from tabsieve.operators import compare as cmp
from tabsieve.operators import match
from tabsieve.plans import lists
from tabsieve.plans.lists import compare_lists
from tabsieve.sources.lines import clean_list, split_fields

from .conftest import lines_df

A_LINES = [
    "k1&&Ann&&north",
    "k2 &&Bob&&south",     # padded key
    "k1&&Ann&&north",      # repeated row
    "&&&&",                # only separators
    "k3&&Cy",              # short row
    "&&Dee&&east",         # blank key
    "k1&&Abe&&west",       # repeated key
    "xk2y&&Eve&&north",    # holds another key inside
]
B_LINES = ["k1&&gold", "k1&&silver", "k2&&iron", "&&none", "k9&&tin"]


@pytest.fixture(scope="module")
def ab(spark):
    a = clean_list(lines_df(spark, A_LINES, "/a.txt"), 3)
    b = clean_list(lines_df(spark, B_LINES, "/b.txt"), 2)
    return a, b


def a_lines(df):
    return sorted(r["line_no"] for r in df.collect())


def pairs(df):
    return sorted((r["line_no"], r["b_c1"]) for r in df.collect())


def test_clean_keeps_first_of_identical_rows_and_drops_blank(ab):
    a, _ = ab
    assert a_lines(a) == [1, 2, 5, 6, 7, 8]
    rows = {r["line_no"]: (r["c0"], r["c1"], r["c2"]) for r in a.collect()}
    assert rows[2] == ("k2", "Bob", "south")
    assert rows[5] == ("k3", "Cy", "")


def test_split_pads_with_null(spark):
    df = split_fields(lines_df(spark, ["a&&b", "x"]), 3).orderBy("line_no").collect()
    assert [tuple(r)[2:] for r in df] == [("a", "b", None), ("x", None, None)]


def test_find_and_remove_split_a(ab):
    a, b = ab
    assert a_lines(match.find(a, b)) == [1, 2, 7]
    assert a_lines(match.remove(a, b)) == [5, 6, 8]


def test_inner_fans_out(ab):
    a, b = ab
    assert pairs(match.inner(a, b)) == [(1, "gold"), (1, "silver"), (2, "iron"), (7, "gold"), (7, "silver")]


def test_left_takes_first_b_row_and_fills_blank(ab):
    a, b = ab
    assert pairs(match.left(a, b)) == [(1, "gold"), (2, "iron"), (5, ""), (6, ""), (7, "gold"), (8, "")]


def test_contains_joins(ab):
    a, b = ab
    assert a_lines(match.contains_find(a, b)) == [1, 2, 7, 8]
    assert a_lines(match.contains_remove(a, b)) == [5, 6]
    assert pairs(match.contains_inner(a, b)) == [(1, "gold"), (1, "silver"), (2, "iron"), (7, "gold"),
                                                  (7, "silver"), (8, "iron")]
    left = match.contains_left(a, b)
    assert pairs(left) == [(1, "gold"), (1, "silver"), (2, "iron"), (5, ""), (6, ""), (7, "gold"),
                           (7, "silver"), (8, "iron")]
    misses = [r for r in left.collect() if r["line_no"] in (5, 6)]
    assert all(r["b_file_path"] is None and r["b_line_no"] is None and r["b_c0"] == "" for r in misses)


def test_compare_single_key(ab):
    a, b = ab
    out = sorted((r["status"], r["file_path"], r["line_no"])
                 for r in cmp.compare(a, b, ["c0"], drop_blank_key=True).collect())
    assert out == [("a_only", "/a.txt", 5), ("a_only", "/a.txt", 8), ("b_only", "/b.txt", 5),
                   ("both", "/a.txt", 1), ("both", "/a.txt", 2)]


def test_whole_row_needs_equal_widths(ab):
    a, b = ab
    with pytest.raises(ValueError):
        compare_lists(a, b, "whole_row")
    with pytest.raises(ValueError):
        cmp.check_same_width(["c0", "c1", "c2"], ["c0", "c1"])


def test_all_blank_composite_key_is_kept(spark):
    a = clean_list(lines_df(spark, ["&&x&&", "k&&y&&"], "/a.txt"), 3)
    b = clean_list(lines_df(spark, ["&&z&&"], "/b.txt"), 3)
    out = {(r["status"], r["line_no"]) for r in cmp.compare(a, b, ["c0", "c2"]).collect()}
    assert out == {("both", 1), ("a_only", 2)}


def test_union_keeps_first_side(spark):
    a = clean_list(lines_df(spark, ["x&&1", "y&&2"], "/a.txt"), 2)
    b = clean_list(lines_df(spark, ["y&&2", "z&&3"], "/b.txt"), 2)
    out = sorted((r["side"], r["line_no"]) for r in cmp.union_distinct(a, b, ["c0", "c1"]).collect())
    assert out == [("a", 1), ("a", 2), ("b", 2)]


def test_unicode_spaces_trimmed_but_not_tabs(spark):
    a = clean_list(lines_df(spark, ["　k &&\tv\t"]), 2).collect()[0]
    assert (a["c0"], a["c1"]) == ("k", "\tv\t")


def test_compare_laws_on_stored_lists(spark, data_root):
    import os

    from pyspark.sql import functions as F

    from tabsieve.operators.compare import status_counts
    from tabsieve.plans import lists

    folder = os.path.join(data_root, "sf0.001")
    a, b = lists.members_rows(spark, folder), lists.prior_rows(spark, folder)
    ab = {r["status"]: r["rows"] for r in status_counts(compare_lists(a, b, "single_key")).collect()}
    ba = {r["status"]: r["rows"] for r in status_counts(compare_lists(b, a, "single_key")).collect()}
    assert (ab["a_only"], ab["both"], ab["b_only"]) == (ba["b_only"], ba["both"], ba["a_only"])
    keys = lists.members(spark, folder).where(F.col("c0") != "").select("c0").distinct().count()
    assert ab["a_only"] + ab["both"] == keys
    find = lists.list_find(spark, folder).count()
    remove = lists.list_remove(spark, folder).count()
    assert find + remove == lists.clean_rows(spark, folder).count()


def test_substring_laws_on_stored_lists(spark, data_root):
    import os

    from tabsieve.plans import lists

    folder = os.path.join(data_root, "sf0.001")
    keys = ["file_path", "line_no"]
    exact = {tuple(r) for r in lists.list_find(spark, folder).select(*keys).collect()}
    found = {tuple(r) for r in lists.contains_find(spark, folder).select(*keys).collect()}
    left_out = {tuple(r) for r in lists.contains_remove(spark, folder).select(*keys).collect()}
    removed = {tuple(r) for r in lists.list_remove(spark, folder).select(*keys).collect()}
    cleaned = {tuple(r) for r in lists.clean_rows(spark, folder).select(*keys).collect()}
    assert exact <= found and left_out <= removed
    assert found | left_out == cleaned and not (found & left_out)
    inner = lists.list_inner(spark, folder).select(*keys, "b_file_path", "b_line_no").collect()
    contained = lists.contains_inner(spark, folder).select(*keys, "b_file_path", "b_line_no").collect()
    assert {tuple(r) for r in inner} <= {tuple(r) for r in contained}


def test_cleaning_and_key_dedup_are_idempotent(spark, data_root):
    import os

    from pyspark.sql import functions as F

    from tabsieve.operators.clean import first_per_key
    from tabsieve.plans import lists

    folder = os.path.join(data_root, "sf0.001")
    once = lists.clean_rows(spark, folder)
    relined = once.select("file_path", "line_no", F.concat_ws("&&", "c0", "c1", "c2", "c3", "c4").alias("line"))
    twice = clean_list(relined, 5)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    keyed = lists.dedup_by_key(spark, folder)
    rerun = first_per_key(keyed, ["c0"], ["file_path", "line_no"])
    assert sorted(map(tuple, keyed.collect())) == sorted(map(tuple, rerun.collect()))
    assert keyed.select("c0").distinct().count() == keyed.count()


def test_estimated_overlap_is_close_to_the_exact_one(spark, data_root):
    folder = f"{data_root}/sf0.01"
    keys = [{r["c0"] for r in rows(spark, folder).select("c0").distinct().collect()} - {""}
            for rows in (lists.members_rows, lists.prior_rows)]
    exact = (len(keys[0]), len(keys[1]), len(keys[0] & keys[1]))
    estimate = tuple(lists.approx_list_overlap(spark, folder).first())
    assert all(abs(e - x) <= 0.03 * x for e, x in zip(estimate, exact))
