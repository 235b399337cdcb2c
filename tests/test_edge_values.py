"""Values at the edge of the rules, with hand-written results."""

from __future__ import annotations

import io
import zipfile

from pyspark.sql import functions as F

from tabsieve.functions.text import is_number, unicode_upper
from tabsieve.plans.jobs import _stem
from tabsieve.sinks.xlsx import row_xml
from tabsieve.sources.lines import read_text_lines
from tabsieve.sources.xlsx import iter_sheet


def column(spark, values, expression):
    rows = spark.createDataFrame(list(enumerate(values)), "n int, v string")
    return [r["x"] for r in rows.select("n", expression(F.col("v")).alias("x")).orderBy("n").collect()]


def test_a_number_ends_where_the_text_ends(spark):
    assert column(spark, ["45", "45\r", "45\n", "-.5e3", "4 5"], is_number) == [True, False, False, True, False]


def test_upper_case_keeps_the_number_of_characters(spark):
    assert column(spark, ["ﬁx", "ŉ", "ǰa", "straße", "ᾳ", "éà"], unicode_upper) == ["ﬁX", "ŉ", "ǰA", "STRAẞE", "ᾼ", "ÉÀ"]


def test_workbooks_that_differ_in_suffix_get_their_own_targets(spark):
    found = column(spark, ["/in/q.xlsx", "/in/q.xlsm", "/in/q.XLSX"], lambda _: _stem("v"))
    assert found == ["in/q", "in/q_xlsm", "in/q_XLSX"]


def test_cells_keep_carriage_returns_and_lose_phonetic_hints():
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    hinted = '<row r="2"><c r="A2" t="inlineStr"><is><r><t>A</t></r><r><t>B</t></r><rPh sb="0" eb="1"><t>zz</t></rPh></is></c></row>'
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as book:
        book.writestr("s.xml", f'<worksheet xmlns="{main}"><sheetData>{row_xml(1, ["a\rb"])}{hinted}</sheetData></worksheet>')
    with zipfile.ZipFile(file) as book:
        assert list(iter_sheet(book, "s.xml", [])) == [(1, ["a\rb"]), (2, ["AB"])]


def test_text_lines_survive_another_split_size(spark, tmp_path):
    (tmp_path / "list.txt").write_text("".join(f"line {i}\n" for i in range(50_000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
        lines = read_text_lines(spark, str(tmp_path))
        spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
        assert lines.filter("line = concat('line ', line_no - 1)").count() == 50_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
