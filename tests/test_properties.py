"""Properties checked against brute force on generated inputs."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tabsieve.operators.match import substring_key_pairs
from tabsieve.operators.order import with_position
from tabsieve.sources.lines import clean_list

from .conftest import lines_df

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
keys = st.lists(st.text(alphabet="ab", min_size=1, max_size=12), min_size=1, max_size=25)


@SETTINGS
@given(a=keys, b=keys, gram=st.sampled_from([2, 3, 8]))
def test_gram_join_equals_nested_loop(spark, a, b, gram):
    ak = spark.createDataFrame([(k,) for k in set(a)], "_ak string")
    bk = spark.createDataFrame([(k,) for k in set(b)], "_bk string")
    got = {(r["_ak"], r["_bk"]) for r in substring_key_pairs(ak, bk, gram).collect()}
    want = {(x, y) for x in set(a) for y in set(b) if y in x}
    assert got == want


@SETTINGS
@given(lines=st.lists(st.sampled_from(["k&&v", " k &&v", "&&", "", "x&&y&&z", "x", "　x"]), max_size=30))
def test_cleaning_is_idempotent(spark, lines):
    once = clean_list(lines_df(spark, lines), 3)
    again_lines = once.selectExpr("file_path", "line_no", "concat_ws('&&', c0, c1, c2) AS line")
    twice = clean_list(again_lines, 3)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


@SETTINGS
@given(rows=st.sets(st.tuples(st.sampled_from(["/a", "/b", "/c"]), st.integers(0, 300000)), max_size=60))
def test_positions_equal_sorted_enumeration(spark, rows):
    df = spark.createDataFrame([(p, n) for p, n in rows] or [], "file_path string, line_no bigint")
    got = sorted((r["pos"], r["file_path"], r["line_no"]) for r in with_position(df, ["file_path", "line_no"]).collect())
    assert got == [(i + 1, p, n) for i, (p, n) in enumerate(sorted(rows))]


@SETTINGS
@given(left=st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(0, 5)), max_size=30),
       right=st.lists(st.tuples(st.sampled_from(["a", "b", "d", None]), st.integers(0, 5)), max_size=40))
def test_salted_left_join_equals_left_join(spark, left, right):
    from tabsieve.operators.skew import left_join_hot_right

    lf = spark.createDataFrame(left, "k string, lv int")
    rf = spark.createDataFrame(right, "k string, rv int")
    got = sorted(map(repr, left_join_hot_right(lf, rf, ["k"], hot_rows=2, buckets=3).select("k", "lv", "rv").collect()))
    want = sorted(map(repr, lf.join(rf, ["k"], "left").select("k", "lv", "rv").collect()))
    assert got == want
