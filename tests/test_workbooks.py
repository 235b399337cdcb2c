"""Workbook catalogue, sheet filters, joins, stacks and names on a small collection."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabsieve.functions.names import file_base_name, promoted_names, sanitize_sheet_name, sheet_letters
from tabsieve.operators import sheets as sh
from tabsieve.plans import workbooks as plans
from tabsieve.sources import workbooks as wb

BOOK = "/w/book.xlsx"
SHEETS = [
    (BOOK, 0, "users", []), (BOOK, 1, "bills", []), (BOOK, 2, "notes", []),
    (BOOK, 3, "report", ["A1:B1"]), (BOOK, 4, "empty", []),
]
ROWS = [
    (BOOK, 0, 1, ["id", "name", "age"]), (BOOK, 0, 2, ["1", "Ann", "30"]), (BOOK, 0, 3, [" 2 ", "Bob", "007"]),
    (BOOK, 0, 4, ["3", None, "n/a"]), (BOOK, 0, 5, ["4", "Dee", "45"]),
    (BOOK, 1, 1, ["id", "amount"]), (BOOK, 1, 2, ["1", "10"]), (BOOK, 1, 3, ["1", "20"]),
    (BOOK, 1, 4, ["2", "5"]), (BOOK, 1, 5, ["9", "1"]),
    (BOOK, 2, 1, ["name", "memo"]), (BOOK, 2, 2, ["Ann", "vip"]), (BOOK, 2, 3, ["Ann", "vip"]),
    (BOOK, 3, 1, ["x", "y"]),
]
MEMBERS = ["[Content_Types].xml", "xl/workbook.xml", "xl/worksheets/sheet1.xml"]
FILES = [
    (BOOK, 1000, MEMBERS), ("/w/gone.xlsx", None, None), ("/w/zero.xlsx", 0, None),
    ("/w/old.xls", 10, None), ("/w/page.xlsx", 10, None), ("/w/nobook.xlsx", 10, ["a.txt"]),
]


@pytest.fixture(scope="module")
def coll(spark):
    files = spark.createDataFrame(FILES, "file_path string, size_bytes bigint, members array<string>")
    sheets = spark.createDataFrame(SHEETS, "file_path string, sheet_idx int, sheet_name string, merged array<string>")
    rows = spark.createDataFrame(ROWS, "file_path string, sheet_idx int, row_idx bigint, cells array<string>")
    return plans.Collection(files, sheets, rows)


def test_catalog(coll):
    cat = {(r["file_path"], r["sheet_idx"]): (r["status"], r["usable"]) for r in coll.catalog().collect()}
    assert cat[("/w/gone.xlsx", None)] == ("missing", None)
    assert cat[("/w/zero.xlsx", None)] == ("empty", None)
    assert cat[("/w/old.xls", None)] == ("unsupported", None)
    assert cat[("/w/page.xlsx", None)] == ("corrupt", None)
    assert cat[("/w/nobook.xlsx", None)] == ("corrupt", None)
    assert [cat[(BOOK, i)] for i in range(5)] == [("ok", True)] * 3 + [("ok", False)] * 2


def ids(df):
    return sorted(r["row_idx"] for r in df.collect())


def test_stack_on_union_of_columns(coll):
    usable = coll.usable()
    rows = wb.rows_of(coll.rows, usable)
    names = sh.union_names(wb.headers(rows), ["file_path"]).collect()[0]["names"]
    assert list(names) == ["id", "name", "age", "amount", "memo"]
    kept = sh.dedup_within_sheet(wb.data_rows(rows))
    assert kept.count() == 9
    cells = kept.join(sh.union_names(wb.headers(rows), ["file_path"]), "file_path") \
        .select("row_idx", "sheet_idx", sh.aligned_cells(F.col("names")).alias("c")).collect()
    user3 = [r["c"] for r in cells if r["sheet_idx"] == 0 and r["row_idx"] == 4][0]
    assert list(user3) == ["3", None, "n/a", "-", "-"]


def test_common_columns_stack(coll):
    usable = coll.usable().where(F.col("sheet_idx") < 2)
    rows = wb.rows_of(coll.rows, usable)
    names = plans.common_names(wb.headers(rows)).collect()
    assert [list(r["names"]) for r in names] == [["id"]]


def test_names(spark):
    df = spark.createDataFrame([("a/b:c",), ("History",), ("  ",), ("x" * 40,), ("'q'",), (None,)], "n string")
    got = [r[0] for r in df.select(sanitize_sheet_name("n")).collect()]
    assert got == ["a_b_c", "_History", "Sheet", "x" * 31, "q", "Sheet"]
    idx = spark.createDataFrame([(0,), (25,), (26,), (27,), (701,), (702,)], "i int")
    assert [r[0] for r in idx.select(sheet_letters("i")).collect()] == ["a", "z", "aa", "ab", "zz", "aaa"]
    hdr = spark.createDataFrame([(["id", "", "id", "id"],)], "h array<string>")
    assert list(hdr.select(promoted_names("h")).first()[0]) == ["id", "col_2", "id_1", "id_2"]
    paths = spark.createDataFrame([("/a/b/jan.xlsx",), ("/a/q.1.xlsm",), ("/a/noext",)], "p string")
    assert [r[0] for r in paths.select(file_base_name("p")).collect()] == ["jan", "q.1", "noext"]


def brute_unique(safes):
    taken, out = set(), []
    for s in safes:
        name, n = s, 2
        while name in taken:
            suffix = f"({n})"
            name = s[:31 - len(suffix)] + suffix
            n += 1
        taken.add(name)
        out.append(name)
    return out


def test_unique_names_match_sequential_rule(spark):
    safes = ["jan", "jan", "jan(2)", "a", "a(2)", "a", "x" * 31, "x" * 30 + "y", "x" * 31, "jan"]
    rows = [(f"/f{i:02d}.xlsx", 0, s) for i, s in enumerate(safes)]
    df = spark.createDataFrame(rows, "file_path string, sheet_idx int, safe string")
    got = [r["target_name"] for r in sh.unique_names(df).orderBy("file_path").collect()]
    assert got == brute_unique(safes)
    assert len(set(got)) == len(got) and all(len(n) <= 31 for n in got)


def test_clean_and_promote(spark):
    rows = spark.createDataFrame([
        (BOOK, 0, 1, [None, None]), (BOOK, 0, 2, ["id", "", "id", " id "]), (BOOK, 0, 3, ["1", "x"]),
        (BOOK, 0, 4, ["1", "x", None, ""]), (BOOK, 0, 5, ["2"]),
    ], "file_path string, sheet_idx int, row_idx bigint, cells array<string>")
    cleaned = sh.clean_sheets(rows).orderBy("row_idx").collect()
    assert [(r["row_idx"], list(r["cells"])) for r in cleaned] == [
        (2, ["id", "", "id", "id"]), (3, ["1", "x", "", ""]), (5, ["2", "", "", ""])]
    head = sh.promote_header(sh.clean_sheets(rows)).collect()[0]
    assert (list(head["names"]), head["data_rows"]) == (["id", "col_2", "id_1", "id_2"], 2)


def test_shape_check(spark):
    rows = [("/s.xlsx", 0, i, ["a", "b", "c", "d"] if i != 3 else ["a"]) for i in (1, 2, 3, 7)]
    sheets = spark.createDataFrame([("/s.xlsx", 0, "s", ["A1:B1"])], "file_path string, sheet_idx int, "
                                   "sheet_name string, merged array<string>")
    df = spark.createDataFrame(rows, "file_path string, sheet_idx int, row_idx bigint, cells array<string>")
    r = sh.shape_check(df, sheets).collect()[0]
    assert (r["reject_merged"], r["reject_irregular"], r["reject_stacked"], r["warn_gap"], r["standard"]) == \
        (True, True, False, True, False)


def _brute_joins(folder, how):
    """Per-workbook joins computed row by row in Python from the stored tables."""
    import re

    import duckdb

    con = duckdb.connect()
    for t in ("workbook_files", "workbook_sheets", "sheet_rows"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    from tabsieve.plans.workbooks_sql import BASE

    usable = con.execute(f"WITH {BASE} SELECT file_path, sheet_idx, sheet_name FROM usable").fetchall()
    rows = con.execute(f"WITH {BASE} SELECT file_path, sheet_idx, row_idx, cells FROM ur").fetchall()
    spaces = "   " + "".join(chr(c) for c in range(0x2000, 0x200B)) + "  　"
    number = re.compile(r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    by_sheet = {}
    for fp, si, ri, cells in rows:
        by_sheet.setdefault((fp, si), []).append((ri, list(cells)))
    out = []
    books = {}
    for fp, si, name in usable:
        books.setdefault(fp, []).append((si, name))
    for fp, sheets in books.items():
        keyed = []
        for si, name in sorted(sheets):
            srows = sorted(by_sheet[(fp, si)])
            header, data = srows[0][1], srows[1:]
            if "age" in header:
                a = header.index("age")
                def ok(c, a=a):
                    v = c[a] if a < len(c) else None
                    t = None if v is None else v.strip(spaces)
                    return t is not None and bool(number.match(t)) and float(t) >= 7
                data = [(r, c) for r, c in data if ok(c)]
            if "id" not in header:
                continue
            k = header.index("id")
            keyed.append((name, header, k, data))
        if not keyed:
            continue

        def cell(c, i):
            return c[i] if i < len(c) and c[i] is not None else "-"

        def key(c, k):
            v = c[k] if k < len(c) else None
            return None if v is None else v.strip(spaces)

        name0, h0, k0, d0 = keyed[0]
        names = list(h0) + [f"{n}_{h}" for n, h, k, _ in keyed[1:] for i, h in enumerate(h) if i != k]
        combos = [([r], [cell(c, i) for i in range(len(h0))], key(c, k0)) for r, c in d0]
        for n, h, k, d in keyed[1:]:
            nxt = []
            for rs, cs, kv in combos:
                hits = [(r, c) for r, c in d if kv is not None and key(c, k) == kv]
                for r, c in hits:
                    nxt.append((rs + [r], cs + [cell(c, i) for i in range(len(h)) if i != k], kv))
                if not hits and how == "left":
                    nxt.append((rs + [None], cs + ["-"] * (len(h) - 1), kv))
            combos = nxt
        out += [(fp, tuple(rs), tuple(names), tuple(cs)) for rs, cs, _ in combos]
    return sorted(out, key=repr)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_sheet_joins_match_brute_force(spark, data_root, how, scale):
    import os

    folder = os.path.join(data_root, scale)
    fn = plans.sheets_inner_join if how == "inner" else plans.sheets_left_join
    got = sorted(((r["file_path"], tuple(r["row_idxs"]), tuple(r["names"]), tuple(r["cells"]))
                  for r in fn(spark, folder).collect()), key=repr)
    assert got == _brute_joins(folder, how)


def test_salted_sheet_join_matches_plain(spark, data_root):
    import os

    c = plans.Collection.read(spark, os.path.join(data_root, "sf0.001"))
    data = sh.filter_rows(c.data(), plans.EXPORT_FILTER)
    heads = wb.headers(c.usable_rows())
    plain = sh.join_sheets(data, heads, c.sheets, "id", "left")
    salted = sh.join_sheets(data, heads, c.sheets, "id", "left", hot_rows=2)
    assert sorted(map(repr, plain.collect())) == sorted(map(repr, salted.collect()))


def test_unique_names_closed_form_without_clashes(spark):
    safes = ["jan", "feb", "jan", "x" * 31, "jan", "feb"]
    rows = [(f"/f{i:02d}.xlsx", 0, s) for i, s in enumerate(safes)]
    df = spark.createDataFrame(rows, "file_path string, sheet_idx int, safe string")
    got = [r["target_name"] for r in sh.unique_names(df).orderBy("file_path").collect()]
    assert got == brute_unique(safes) == ["jan", "feb", "jan(2)", "x" * 31, "jan(3)", "feb(2)"]


def test_unique_names_per_file(spark):
    rows = [("/a.xlsx", 0, "s"), ("/a.xlsx", 1, "s"), ("/b.xlsx", 0, "s")]
    df = spark.createDataFrame(rows, "file_path string, sheet_idx int, safe string")
    got = sorted(tuple(r) for r in sh.unique_names(df, per_file=True).collect())
    assert got == [("/a.xlsx", 0, "s"), ("/a.xlsx", 1, "s(2)"), ("/b.xlsx", 0, "s")]


def test_sheets_sharing_no_column_are_found(coll):
    usable = coll.usable().where(F.col("sheet_idx").isin(1, 2))
    heads = wb.headers(wb.rows_of(coll.rows, usable))
    assert plans.common_names(heads).count() == 0
    both = coll.usable().where(F.col("sheet_idx").isin(0, 2))
    names = plans.common_names(wb.headers(wb.rows_of(coll.rows, both))).collect()
    assert [list(r["names"]) for r in names] == [["name"]]


def test_split_and_naming_laws(spark, data_root):
    import os

    from tabsieve.plans import lists

    folder = os.path.join(data_root, "sf0.001")
    parts = lists.list_split_into_parts(spark, folder).collect()
    sizes = {}
    for r in parts:
        sizes[r["part"]] = sizes.get(r["part"], 0) + 1
    ordered = sorted(sizes)
    assert ordered == list(range(1, len(ordered) + 1))
    assert len({sizes[p] for p in ordered[:-1]}) <= 1 and sizes[ordered[-1]] <= sizes[ordered[0]]
    rebuilt = [r["text"] for r in sorted(parts, key=lambda r: (r["part"], r["part_row"]))]
    cleaned = [r for r in lists.clean_rows(spark, folder).orderBy("file_path", "line_no").collect()]
    assert rebuilt == ["&&".join(r[c] for c in ("c0", "c1", "c2", "c3", "c4")) for r in cleaned]
    names = [r["target_name"] for r in plans.unique_sheet_names(spark, folder).collect()]
    assert len(names) == len(set(names)) and all(1 <= len(n) <= 31 for n in names)
    safe = plans.sanitize_sheet_names(spark, folder)
    again = safe.select("file_path", "sheet_idx", "safe_name", sanitize_sheet_name("safe_name").alias("twice"))
    changed = [r for r in again.collect() if r["safe_name"] != r["twice"]]
    assert all(len(r["safe_name"]) == 31 and r["safe_name"].endswith("'") for r in changed)


def test_unique_names_with_one_very_common_name(spark):
    safes = ["jan"] * 20_000 + ["feb", "feb(2)", "feb", "feb(3)", "feb"] + ["y" * 28 + "(2)"] * 3
    rows = [(f"/f{i:06d}.xlsx", 0, s) for i, s in enumerate(safes)]
    df = spark.createDataFrame(rows, "file_path string, sheet_idx int, safe string")
    got = [r["target_name"] for r in sh.unique_names(df).orderBy("file_path").collect()]
    assert got[:20_000] == ["jan"] + [f"jan({k})" for k in range(2, 20_001)]
    assert got[20_000:] == ["feb", "feb(2)", "feb(3)", "feb(3)(2)", "feb(4)",
                            "y" * 28 + "(2)", "y" * 28 + "(3)", "y" * 28 + "(4)"]


def test_sheet_letters_of_large_indexes(spark):
    from tabsieve.functions.names import sheet_letters

    wanted = {0: "a", 25: "z", 26: "aa", 701: "zz", 702: "aaa", 475_253: "zzzz", 475_254: "aaaaa", 2**31 - 1: "fxshrxx"}
    df = spark.createDataFrame([(i,) for i in wanted], "i int").select("i", sheet_letters("i").alias("letters"))
    assert {r["i"]: r["letters"] for r in df.collect()} == wanted
