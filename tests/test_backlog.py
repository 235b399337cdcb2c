"""A backlog of many small files in an inbox is worked through by size, not file by file."""

from __future__ import annotations

from tabsieve.session import fresh_dir
from tabsieve.streaming.list_find import run_stream_list_find
from tabsieve.streaming.number_lookup import run_stream_number_lookup
from tabsieve.streaming.record_history import read_history, run_record_history, start_history

from .conftest import lines_df


def inbox_of(spark, files: list[list[str]]) -> str:
    """An inbox in which each list of lines arrived as a file of its own."""
    inbox = fresh_dir(spark, "backlog")
    for n, lines in enumerate(files):
        lines_df(spark, lines, f"/{n}").coalesce(1).write.mode("append").parquet(inbox)
    return inbox


def batches(query) -> int:
    return sum(progress["numInputRows"] > 0 for progress in query.recentProgress)


def test_history_takes_a_backlog_in_one_batch(spark):
    work = fresh_dir(spark, "history")
    start_history(lines_df(spark, ["k&&a"]), f"{work}/history")
    query = run_record_history(spark, inbox_of(spark, [["k&&a"], ["k&&b"], ["k&&a", "j&&x"]]), f"{work}/history", f"{work}/checkpoint")
    assert batches(query) == 1
    found = {(r["c0"], r["version"], r["c1"]) for r in read_history(spark, f"{work}/history").collect()}
    assert found == {("k", 1, "a"), ("k", 2, "b"), ("k", 3, "a"), ("j", 1, "x")}


def test_list_find_takes_a_backlog_in_one_batch(spark):
    work = fresh_dir(spark, "find")
    watch = spark.createDataFrame([("k",), ("",)], "c0 string")
    query = run_stream_list_find(spark, inbox_of(spark, [["k&&a", "j&&a"], [" k &&a"], ["k&&b", "&&b"]]), watch, f"{work}/out", f"{work}/checkpoint", width=2)
    assert batches(query) == 1
    assert {tuple(r) for r in spark.read.parquet(f"{work}/out").collect()} == {("/0", 1, "k", "a"), ("/2", 1, "k", "b")}


# The phone numbers are made up for the test.
def test_number_lookup_takes_a_backlog_in_one_batch(spark):
    work, number = fresh_dir(spark, "lookup"), "13800000001"
    records = spark.createDataFrame([], "day string, partition string, area string, token string, flag string")
    areas = spark.createDataFrame([("1", "north")], "code string, area_name string")
    inbox = inbox_of(spark, [[number, "word"], [f" {number} "], ["13800000002"]])
    query = run_stream_number_lookup(spark, inbox, records, areas, "salt", f"{work}/out", f"{work}/checkpoint")
    assert batches(query) == 1
    rows = [tuple(r) for r in spark.read.parquet(f"{work}/out").collect()]
    assert sorted(rows) == [(n, "unmatched", "N", False) for n in (number, "13800000002")]
