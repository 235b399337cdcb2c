"""Raw text files: charset guesses, decoding to lines and validation."""

from __future__ import annotations

import codecs

import pytest

from tabsieve.sources import raw_files as rf

TEXT = "甲&&乙\n丙&&丁"

# Made-up files for the test, including deliberately broken bytes.
FILES = [
    ("/in/utf8.txt", TEXT.encode("utf-8")),
    ("/in/bom.txt", codecs.BOM_UTF8 + TEXT.encode("utf-8")),
    ("/in/gb.txt", TEXT.encode("gb18030")),
    ("/in/u16.txt", TEXT.encode("utf-16")),
    ("/in/crlf.txt", "a\r\nb\r\n".encode("utf-8")),
    ("/in/cr.txt", b"a\rb\r\rc"),
    ("/in/latin.txt", bytes([0xFF, 0xFE ^ 0x01, 0x41, 0x81, 0x30])),
    ("/in/bad.txt", b"ok\xffbad\n"),
    ("/in/empty.txt", b""),
    ("/in/space.txt", " \t\r\n　".encode("utf-8")),
    ("/in/gone.txt", None),
]


@pytest.fixture(scope="module")
def files(spark):
    return spark.createDataFrame(FILES, "file_path string, content binary")


def test_guess_encoding(files):
    got = {r["file_path"]: r["encoding"] for r in rf.detect_encoding(files).collect()}
    assert got["/in/utf8.txt"] == "utf-8"
    assert got["/in/bom.txt"] == "utf-8-sig"
    assert got["/in/gb.txt"] == "gb18030"
    assert got["/in/u16.txt"] == "utf-16"
    assert got["/in/latin.txt"] == "latin-1"
    assert got["/in/empty.txt"] == "utf-8"
    assert got["/in/gone.txt"] is None


def test_cut_sequence_allowed_only_at_the_head_end():
    head = ("x" * (rf.HEAD_BYTES - 1)).encode() + "甲".encode()[:1]
    assert rf.guess_encoding(head, rf.HEAD_BYTES + 2) == "utf-8"
    assert rf.guess_encoding(b"x" + "甲".encode()[:1], 2) != "utf-8"


def test_lines(files):
    got = {}
    for r in rf.transcode_lines(files).collect():
        got.setdefault(r["file_path"], []).append((r["line_no"], r["line"]))
    assert [t for _, t in sorted(got["/in/utf8.txt"])] == ["甲&&乙", "丙&&丁"]
    assert [t for _, t in sorted(got["/in/bom.txt"])] == ["甲&&乙", "丙&&丁"]
    assert [t for _, t in sorted(got["/in/gb.txt"])] == ["甲&&乙", "丙&&丁"]
    assert [t for _, t in sorted(got["/in/u16.txt"])] == ["甲&&乙", "丙&&丁"]
    assert [t for _, t in sorted(got["/in/crlf.txt"])] == ["a", "b"]
    assert [t for _, t in sorted(got["/in/cr.txt"])] == ["a", "b", "", "c"]
    assert "/in/empty.txt" not in got and "/in/gone.txt" not in got


def test_undecodable_bytes_are_replaced(files):
    enc = {r["file_path"]: r["encoding"] for r in rf.detect_encoding(files).collect()}
    assert enc["/in/bad.txt"] in ("gb18030", "latin-1")
    assert rf.decode_text(b"ok\xffbad", "utf-8") == "ok�bad"


def test_validate(files):
    got = {r["file_path"]: (r["status"], r["size_bytes"]) for r in rf.validate_files(files).collect()}
    assert got["/in/gone.txt"] == ("missing", None)
    assert got["/in/empty.txt"] == ("empty", 0)
    assert got["/in/space.txt"][0] == "blank"
    assert got["/in/utf8.txt"] == ("valid", len(TEXT.encode("utf-8")))


def test_split_text_lines():
    assert rf.split_text_lines("") == []
    assert rf.split_text_lines("a\n") == ["a"]
    assert rf.split_text_lines("a\n\n") == ["a", ""]
    assert rf.split_text_lines("a\r\nb") == ["a", "b"]


def test_decoding_reads_contents_in_one_pass(spark):
    files = spark.createDataFrame([("/a.txt", bytearray(b"x"))], "file_path string, content binary")
    for result in (rf.transcode_lines(files), rf.validate_files(files)):
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert "Join" not in plan and "Exchange" not in plan
