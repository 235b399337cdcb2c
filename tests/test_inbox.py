"""Cleaning inbox files in their own charset, and text files read however they are split."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tabsieve.session import fresh_dir
from tabsieve.sinks.text import write_line_files
from tabsieve.sources.lines import read_line_files
from tabsieve.sources.raw_files import clean_content, clean_files

TEXT = "　甲&&乙 \r\n\r\n\tb\r\n甲&&乙\r\n \r\nb"


@pytest.mark.parametrize("charset, mark", [("utf-8", b""), ("utf-8", b"\xef\xbb\xbf"), ("gb18030", b""), ("utf-16-le", b"\xff\xfe"), ("utf-16-be", b"\xfe\xff")])
def test_files_keep_their_charset_and_mark(charset, mark):
    status, _, lines, content = clean_content(mark + TEXT.encode(charset))
    assert (status, lines, content) == ("valid", 3, mark + "甲&&乙\n\tb\nb\n".encode(charset))
    assert clean_content(mark + TEXT.replace("\r\n", "\n").encode(charset))[3] == content
    assert clean_content(content)[3] == content


def test_only_the_first_mark_goes():
    assert clean_content(b"\xef\xbb\xbf" * 2 + b"a")[3] == b"\xef\xbb\xbf" * 2 + b"a\n"


def test_unusable_files_keep_their_row(spark):
    rows = spark.createDataFrame([("a", None), ("b", b""), ("c", b" \n\t"), ("d", b"x\xff\x00"), ("e", b"\xff\xfe\x00")], "file_path string, content binary")
    found = {r["file_path"]: tuple(r)[1:] for r in clean_files(rows).collect()}
    assert found["a"] == ("missing", None, None, None) and found["b"] == ("empty", "utf-8", None, None)
    assert found["c"] == ("blank", "utf-8", None, None) and found["d"] == ("valid", "latin-1", 1, b"x\xff\x00\n")
    assert found["e"][0] == "valid"


@pytest.mark.parametrize("split", ["100b", "128m"])
def test_lines_are_numbered_alike_however_files_are_split(spark, split):
    lines = ["﻿a", "", "b\r", "b", "日本" * 20, " c ", *map(str, range(30)), ""]
    # Paths that differ only in characters that a folder name can't hold.
    paths = ["/in/a b.txt", "/in/a:b.txt", "/in/a%3Ab.txt", "/in/a/b.txt"]
    table = spark.createDataFrame([(p, n, p + line if n > 1 else line) for p in paths for n, line in enumerate(lines, 1)],
                                  "file_path string, line_no bigint, line string")
    folder = fresh_dir(spark, "lines")
    write_line_files(table, folder)
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        found = {tuple(r) for r in read_line_files(spark, folder).select("file_path", "line_no", "line").collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found == {(p, n, re.sub("^﻿|\r$", "", p + line if n > 1 else line)) for p in paths for n, line in enumerate(lines, 1)}
