"""Totals over workbook sheets, changes between versions of a file, and copied sheets."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tabsieve.functions.numbers import exact_decimal
from tabsieve.plans import ledgers, versions
from tabsieve.plans.jobs import run_join_own_key
from tabsieve.plans.own_keys import joined_on_own_key
from tabsieve.plans.workbooks import Collection
from tabsieve.session import fresh_dir

PARTS = ["xl/workbook.xml", "xl/worksheets/sheet1.xml"]


def books(spark, found: dict[str, dict[str, list]], broken: tuple[str, ...] = ()) -> Collection:
    """A collection from ``{path: {sheet name: rows}}``; later files are newer."""
    files = [(path, 1, PARTS, datetime(2026, 7, 1 + n)) for n, path in enumerate(found)]
    files += [(path, 0, None, datetime(2026, 7, 30)) for path in broken]
    sheets = [(path, i, name, []) for path, parts in found.items() for i, name in enumerate(parts)]
    rows = [(path, i, n, cells) for path, parts in found.items() for i, part in enumerate(parts.values()) for n, cells in enumerate(part, 1)]
    return Collection(spark.createDataFrame(files, "file_path string, size_bytes long, members array<string>, modified_at timestamp"),
                      spark.createDataFrame(sheets, "file_path string, sheet_idx int, sheet_name string, merged array<string>"),
                      spark.createDataFrame(rows, "file_path string, sheet_idx int, row_idx long, cells array<string>"))


NUMBERS = ["1", "-1.5", "+.5", "1e3", "1E-4", "1e-5", "0.00010", "000123456789012", "1234567890123", "123456789012.1234", "0.12345",
           "0.00000000000000000000000001", "1.00000000000000000000000001", "0e99999999999999999999", "1e99999999999999999999", "1200e-6", "12e11",
           "0", "-0.0", "", "x", "1.", "1,5", " 1", "1\n", None]


@pytest.mark.parametrize("text", NUMBERS)
def test_exact_decimal_reads_what_needs_few_digits(spark, text):
    got = spark.createDataFrame([(text,)], "t string").select(exact_decimal("t")).first()[0]
    expected = None
    if text not in ("", "x", "1.", "1,5", " 1", "1\n", None) and "99999999" not in text:
        value = Decimal(text)
        expected = value if abs(value) < 10 ** 12 and value * 10 ** 4 % 1 == 0 else None
    elif text == "0e99999999999999999999":
        expected = Decimal(0)
    assert got == expected


def test_sales_are_totalled_and_unreadable_rows_set_aside(spark):
    head = ["date", "store", "qty", "amount"]
    good = ["2026-02-28", "A", "2", "1.5"]
    coll = books(spark, {"/a.xlsx": {"s": [head, good, good, ["2026-02-30", "A", "1", "1"], ["2026-02-01 ", "A", "1e1", ".25"]],
                                     "other": [["date"], ["x"]]},
                         "/b.xlsx": {"s": [[*head, "more"], [*good, "x"], ["2026-03-01", "", "1", "1"], ["2026-03-01", "a", "1", "1"], [None, "A", None]]}})
    out = fresh_dir(spark, "sales")
    assert ledgers.run_store_month_sales(coll, out) == {"totals": 2, "set_aside": 3}
    assert [r[0] for r in spark.read.text(f"{out}/totals").orderBy("value").collect()] == [
        "A&&2026-02&&3&&14.0000&&3.2500", "a&&2026-03&&1&&1.0000&&1.0000"]
    assert "/a.xlsx&&0&&4&&2026-02-30&&A&&1&&1" in {r[0] for r in spark.read.text(f"{out}/set_aside").collect()}


def test_ledger_totals_keep_unknown_members(spark):
    coll = books(spark, {"/a.xlsx": {"l": [["member_id", "amount"], ["m1", "2"], ["m1", "bad"], ["m2", "x"], ["", "5"]]}})
    members = spark.createDataFrame([("m1", "Ann"), ("m3", "Bo")], "c0 string, c1 string")
    out = fresh_dir(spark, "ledger")
    assert ledgers.run_ledger_totals(coll, members, out) == {"totals": 2, "to_mend": 3}
    assert {r[0] for r in spark.read.text(f"{out}/totals").collect()} == {"m1&&true&&Ann&&2&&1&&2.0000", "m2&&false&&&&1&&1&&0.0000"}


def test_versions_report_gained_and_lost_rows(spark):
    old = [["id"], ["1"], ["2"], ["2", None, " "]]
    new = [["3", ""], ["id", None], [" 1 "], ["1"], [None]]
    coll = books(spark, {"/x/a.xlsx": {"s": old, "gone": [["g"]]}, "/y/a.xlsx": {"s": new}, "/z/a.xlsx": {"s": new}, "/b.xlsx": {"s": old}}, ("/q/a.xlsx",))
    found = {(r["file_path"], r["previous_path"], r["sheet_name"], r["change"], *r["cells"]) for r in versions.version_changes(coll).collect()}
    pair = ("/y/a.xlsx", "/x/a.xlsx")
    assert found == {(*pair, "s", "added", "3"), (*pair, "s", "removed", "2"), (*pair, "gone", "removed", "g")}
    report = versions.run_version_diff(coll, fresh_dir(spark, "changes"))
    assert report["changes"] == 3 and [tuple(r) for r in report["unreadable"].collect()] == [("/q/a.xlsx", "empty")]


def test_copies_are_told_by_content_and_order(spark):
    a = [["id", "n"], ["1", "x"], ["2", "y"]]
    copy = [[], ["id", "n", ""], ["1 ", "x"], [None], ["2", "y"], ["1", "x"]]
    coll = books(spark, {"/b.xlsx": {"s": a, "blank": [[" "]]}, "/a.xlsx": {"t": copy, "u": [a[0], a[2], a[1]]}, "/c.xlsx": {"v": [["idn"], ["1x"], ["2y"]]}})
    found = {tuple(r) for r in versions.copied_sheets(coll).collect()}
    assert found == {("/b.xlsx", 0, 3, 2, "/b.xlsx", 0), ("/a.xlsx", 0, 3, 2, "/b.xlsx", 0), ("/a.xlsx", 1, 3, 1, "/a.xlsx", 1), ("/c.xlsx", 0, 3, 1, "/c.xlsx", 0)}


def test_each_workbook_is_joined_on_the_key_that_it_names(spark):
    a = {"s": [["id", "city"], ["1", "X"], [" 2", " "], ["2 ", "Y"], [None, "Z"]], "no key": [["n"], ["1"]],
         "t": [["n", "id"], ["a", "1"], ["b", "2"], ["c", "2"]], "u": [["city", "id"], ["Q", "2"], [None, "1"]]}
    coll = books(spark, {"/a.xlsx": a, "/b.xlsx": {"only": [["k", "v"], [None, "1"]]}, "/c.xlsx": {"s": [["k", ""], ["1", "2"]]}})
    report = run_join_own_key(coll, fresh_dir(spark, "joined"))
    assert len(report["written"]) == 2
    assert {tuple(r)[:2] for r in report["left_out"].collect()} == {("/a.xlsx", 1), ("/c.xlsx", 0)}
    found = {(r["file_path"], *r["row_idxs"]): (r["names"], r["cells"]) for r in joined_on_own_key(coll).collect()}
    names = ["id", "city", "u_city"]
    assert found == {("/a.xlsx", 4, 3, 2): (names, ["2 ", "Y", "Q"]), ("/a.xlsx", 4, 4, 2): (names, ["2 ", "Y", "Q"]),
                     ("/b.xlsx", 2): (["k", "v"], ["-", "1"])}
