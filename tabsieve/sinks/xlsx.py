"""Values-only XLSX output, one workbook per target, written by the executors.

Rows arrive sorted by ``(target, sheet, row)``; each task streams the rows of
its targets straight into ZIP entries, so no workbook is held in memory and
nothing passes through the driver. A sheet holds at most 1,048,576 rows;
longer ones continue on sheets named ``name (2)``, ``name (3)``...
"""

from __future__ import annotations

import itertools
import re
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from xml.sax.saxutils import escape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .targets import complete_file, file_system

MAX_ROWS = 1_048_576

_ILLEGAL_XML = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]")

CONTENT_TYPES_HEAD = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
)
SHEET_TYPE = "application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"
ROOT_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" '
    'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" '
    'Target="xl/workbook.xml"/></Relationships>'
)
MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
SHEET_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet"


def column_letters(i: int) -> str:
    """0 -> A, 25 -> Z, 26 -> AA."""
    out = ""
    i += 1
    while i > 0:
        i, r = divmod(i - 1, 26)
        out = chr(65 + r) + out
    return out


def _text(value: str) -> str:
    return escape(_ILLEGAL_XML.sub("", value), {"\r": "&#13;"})  # a bare one is read back as a line feed


def row_xml(row_no: int, cells: Sequence[str | None]) -> str:
    parts = [f'<row r="{row_no}">']
    for j, v in enumerate(cells):
        if v is None:
            continue
        space = ' xml:space="preserve"' if v != v.strip() else ""
        parts.append(f'<c r="{column_letters(j)}{row_no}" t="inlineStr"><is><t{space}>{_text(v)}</t></is></c>')
    parts.append("</row>")
    return "".join(parts)


class WorkbookStream:
    """A workbook written sheet by sheet and row by row into an output stream."""

    def __init__(self, out) -> None:
        self._zip = zipfile.ZipFile(out, "w", compression=zipfile.ZIP_DEFLATED, allowZip64=True)
        self._names: list[str] = []
        self._entry = None
        self._rows = 0
        self._base = ""
        self._part = 1
        self.total_rows = 0

    def start_sheet(self, name: str) -> None:
        self._close_sheet()
        self._base, self._part = name, 1
        self._open(name)

    def _open(self, name: str) -> None:
        self._names.append(name)
        self._entry = self._zip.open(f"xl/worksheets/sheet{len(self._names)}.xml", "w", force_zip64=True)
        self._entry.write(f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
                          f'<worksheet xmlns="{MAIN_NS}"><sheetData>'.encode())
        self._rows = 0

    def add_row(self, cells: Sequence[str | None], row_no: int | None = None) -> None:
        """Append a row; ``row_no`` keeps a stored row number (rows must then ascend)."""
        if row_no is not None:
            self._rows = row_no
            self.total_rows += 1
            self._entry.write(row_xml(row_no, cells).encode())
            return
        if self._rows == MAX_ROWS:
            self._close_sheet()
            self._part += 1
            suffix = f" ({self._part})"
            self._open(self._base[: 31 - len(suffix)] + suffix)
        self._rows += 1
        self.total_rows += 1
        self._entry.write(row_xml(self._rows, cells).encode())

    def _close_sheet(self) -> None:
        if self._entry is not None:
            self._entry.write(b"</sheetData></worksheet>")
            self._entry.close()
            self._entry = None

    @property
    def sheet_names(self) -> list[str]:
        return list(self._names)

    def close(self) -> None:
        self._close_sheet()
        if not self._names:
            self.start_sheet("Sheet1")
            self._close_sheet()
        sheets = "".join(f'<sheet name="{escape(n, {chr(34): "&quot;"})}" sheetId="{i}" r:id="rId{i}"/>'
                         for i, n in enumerate(self._names, 1))
        self._zip.writestr("xl/workbook.xml",
                           f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
                           f'<workbook xmlns="{MAIN_NS}" xmlns:r="{REL_NS}"><sheets>{sheets}</sheets></workbook>')
        rels = "".join(f'<Relationship Id="rId{i}" Type="{SHEET_REL}" Target="worksheets/sheet{i}.xml"/>'
                       for i in range(1, len(self._names) + 1))
        self._zip.writestr("xl/_rels/workbook.xml.rels",
                           '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
                           '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                           f'{rels}</Relationships>')
        overrides = "".join(f'<Override PartName="/xl/worksheets/sheet{i}.xml" ContentType="{SHEET_TYPE}"/>'
                            for i in range(1, len(self._names) + 1))
        self._zip.writestr("[Content_Types].xml", CONTENT_TYPES_HEAD + overrides + "</Types>")
        self._zip.writestr("_rels/.rels", ROOT_RELS)
        self._zip.close()


MANIFEST = "target string, path string, sheets array<string>, rows bigint"


def write_workbooks(
    df: DataFrame,
    out_dir: str,
    target: str = "target",
    sheet: str = "sheet_name",
    sheet_order: str = "sheet_idx",
    row_order: str = "row_idx",
    cells: str = "cells",
    keep_row_numbers: bool = False,
) -> DataFrame:
    """Write one workbook per distinct ``target`` under ``out_dir``; returns a manifest.

    ``target`` is the file name, ``sheet`` the sheet name (already valid),
    ``cells`` an array of texts (NULL cells stay empty). Each target's rows go
    to one task, sorted by sheet and row order.
    """
    base = out_dir.rstrip("/")
    _, opened = file_system(df.sparkSession, base)

    def run(batches: Iterator[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        fs, root = opened()
        rows = itertools.chain.from_iterable(
            zip(batch[target], batch[sheet_order], batch[sheet], batch[row_order], batch[cells]) for batch in batches)
        done = []
        for name, book in itertools.groupby(rows, key=lambda row: row[0]):
            with complete_file(fs, f"{root}/{name}") as out:
                stream = WorkbookStream(out)
                for (_, title), sheet_rows in itertools.groupby(book, key=lambda row: row[1:3]):
                    stream.start_sheet(title)
                    for *_, number, values in sheet_rows:
                        texts = [None if v is None else str(v) for v in (values if values is not None else [])]
                        stream.add_row(texts, int(number) if keep_row_numbers else None)
                stream.close()
            done.append((name, f"{base}/{name}", stream.sheet_names, stream.total_rows))
        yield pd.DataFrame(done, columns=["target", "path", "sheets", "rows"])

    ordered = (df.select(target, sheet, sheet_order, row_order, cells)
               .repartition(F.col(target)).sortWithinPartitions(target, sheet_order, row_order))
    return ordered.mapInPandas(run, MANIFEST)
