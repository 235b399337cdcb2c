"""Reading XLSX workbooks into the three collection tables, on the executors.

Spark's ``binaryFile`` source lists the files (empty and broken ones too);
each file's ZIP is opened in a task and its parts are parsed as a stream, so
parallelism is across files. Sheets are found through the workbook's
relationships. Cell values are the stored texts: shared and inline strings,
numbers and cached formula results; dates stay serial numbers.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL_ID = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
HEAD_BYTES = 8

_CELL_REF = re.compile(r"([A-Z]+)(\d+)")

ROW_BATCH = 4096


def column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    out = []
    with zf.open("xl/sharedStrings.xml") as f:
        for _ev, el in ET.iterparse(f):
            if el.tag == MAIN + "si":
                out.append(rich_text(el))
                el.clear()
    return out


def rich_text(item: ET.Element) -> str:
    """Text of a string item and its formatted runs, without phonetic hints."""
    return "".join(t.text or "" for path in ("t", f"r/{MAIN}t") for t in item.findall(MAIN + path))


def sheet_parts(zf: zipfile.ZipFile) -> list[tuple[str, str]]:
    """``(sheet name, part path)`` in workbook order, via the relationships."""
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    rels = {}
    if "xl/_rels/workbook.xml.rels" in zf.namelist():
        for rel in ET.fromstring(zf.read("xl/_rels/workbook.xml.rels")).iter(PKG_REL + "Relationship"):
            target = rel.get("Target", "")
            target = target.lstrip("/") if target.startswith("/") else "xl/" + target
            rels[rel.get("Id")] = target
    out = []
    for i, sh in enumerate(book.iter(MAIN + "sheet")):
        part = rels.get(sh.get(REL_ID), f"xl/worksheets/sheet{i + 1}.xml")
        out.append((sh.get("name"), part))
    return out


def iter_sheet(zf: zipfile.ZipFile, part: str, shared: list[str]) -> Iterator[tuple[int, list]] | None:
    """``(row_idx, cells)`` per stored row; cells NULL where empty."""
    with zf.open(part) as f:
        row_no = 0
        for _ev, el in ET.iterparse(f):
            if el.tag != MAIN + "row":
                continue
            row_no = int(el.get("r") or row_no + 1)
            cells: list[str | None] = []
            for c in el.iter(MAIN + "c"):
                ref = _CELL_REF.match(c.get("r") or "")
                j = column_index(ref.group(1)) if ref else len(cells)
                kind = c.get("t")
                if kind == "inlineStr":
                    value = "".join(rich_text(part) for part in c.iter(MAIN + "is"))
                else:
                    v = c.find(MAIN + "v")
                    value = None if v is None else (v.text or "")
                    if kind == "s" and value is not None:
                        value = shared[int(value)]
                while len(cells) < j:
                    cells.append(None)
                cells.append(value)
            yield row_no, cells
            el.clear()


def merged_ranges(zf: zipfile.ZipFile, part: str) -> list[str]:
    out = []
    with zf.open(part) as f:
        for _ev, el in ET.iterparse(f):
            if el.tag == MAIN + "mergeCell":
                out.append(el.get("ref"))
            elif el.tag == MAIN + "row":
                el.clear()
    return out


ROWS_SCHEMA = "file_path string, sheet_idx int, sheet_name string, row_idx bigint, cells array<string>"
SHEETS_SCHEMA = "file_path string, sheet_idx int, sheet_name string, merged array<string>"


def _open(content: bytes | None) -> zipfile.ZipFile | None:
    if not content:
        return None
    try:
        return zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buf: dict[str, list] = {"file_path": [], "sheet_idx": [], "sheet_name": [], "row_idx": [], "cells": []}

    def flush():
        batch = pa.RecordBatch.from_pydict(buf, schema=pa.schema([
            ("file_path", pa.string()), ("sheet_idx", pa.int32()), ("sheet_name", pa.string()), ("row_idx", pa.int64()),
            ("cells", pa.list_(pa.string()))]))
        for v in buf.values():
            v.clear()
        return batch

    for batch in batches:
        for path, content in zip(batch.column("file_path").to_pylist(), batch.column("content").to_pylist()):
            zf = _open(content)
            if zf is None or "xl/workbook.xml" not in zf.namelist():
                continue
            try:
                shared = _shared_strings(zf)
                for idx, (name, part) in enumerate(sheet_parts(zf)):
                    if part not in zf.namelist():
                        continue
                    for row_idx, cells in iter_sheet(zf, part, shared):
                        buf["file_path"].append(path)
                        buf["sheet_idx"].append(idx)
                        buf["sheet_name"].append(name)
                        buf["row_idx"].append(row_idx)
                        buf["cells"].append(cells)
                        if len(buf["file_path"]) >= ROW_BATCH:
                            yield flush()
            except (ET.ParseError, KeyError, ValueError, zipfile.BadZipFile):
                continue
    if buf["file_path"]:
        yield flush()


def _sheets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out: dict[str, list] = {"file_path": [], "sheet_idx": [], "sheet_name": [], "merged": []}
        for path, content in zip(batch.column("file_path").to_pylist(), batch.column("content").to_pylist()):
            zf = _open(content)
            if zf is None or "xl/workbook.xml" not in zf.namelist():
                continue
            try:
                for idx, (name, part) in enumerate(sheet_parts(zf)):
                    out["file_path"].append(path)
                    out["sheet_idx"].append(idx)
                    out["sheet_name"].append(name)
                    out["merged"].append(merged_ranges(zf, part) if part in zf.namelist() else [])
            except (ET.ParseError, KeyError, ValueError, zipfile.BadZipFile):
                continue
        yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
            ("file_path", pa.string()), ("sheet_idx", pa.int32()), ("sheet_name", pa.string()),
            ("merged", pa.list_(pa.string()))]))


def _members(content: bytes | None) -> list[str] | None:
    zf = _open(content)
    return None if zf is None else zf.namelist()


def read_workbooks(spark: SparkSession, path: str, named_rows: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(files, sheets, rows)`` tables for the workbooks under ``path``.

    With ``named_rows`` each row also has the ``sheet_name``, so that it needn't be joined to its sheet.
    """
    raw = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select(
        F.col("path").alias("file_path"), "content", F.col("modificationTime").alias("modified_at"),
        F.col("length").alias("size_bytes"))

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents = batch.column("content").to_pylist()
            yield pa.RecordBatch.from_pydict({
                "file_path": batch.column("file_path"),
                "members": [_members(c) for c in contents],
            }, schema=pa.schema([("file_path", pa.string()), ("members", pa.list_(pa.string()))]))

    files = raw.select("file_path", "size_bytes", F.substring("content", 1, HEAD_BYTES).alias("head"), "modified_at") \
        .join(raw.select("file_path", "content").mapInArrow(members, "file_path string, members array<string>"),
              "file_path")
    sheets = raw.select("file_path", "content").mapInArrow(_sheets, SHEETS_SCHEMA)
    rows = raw.select("file_path", "content").mapInArrow(_rows, ROWS_SCHEMA)
    return files, sheets, rows if named_rows else rows.drop("sheet_name")
