"""Workbook collections as tables.

A collection is three tables: files ``(file_path, size_bytes, members, ...)``,
sheets ``(file_path, sheet_idx, sheet_name, merged)`` and the stored cells
``(file_path, sheet_idx, row_idx, cells)``, one row per stored sheet row with
its cell texts left to right (NULL for an empty cell). The XLSX reader in
``sources.xlsx`` produces the same tables from files.

A sheet's header is its stored row with the least ``row_idx``; the others are
data rows. A column is found by the first header cell equal to its name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import col_of

SHEET = ["file_path", "sheet_idx"]
BOOK_SUFFIXES = (".xlsx", ".xlsm")
WORKBOOK_PART = "xl/workbook.xml"
SHEET_PART_PREFIX = "xl/worksheets/sheet"


def file_status(files: DataFrame) -> DataFrame:
    """``(file_path, status)``: missing, empty, unsupported, corrupt or ok, first that holds."""
    path = F.lower("file_path")
    members = F.col("members")
    has_book = F.array_contains(members, WORKBOOK_PART)
    has_sheet = F.exists(members, lambda m: m.startswith(SHEET_PART_PREFIX))
    supported = path.endswith(BOOK_SUFFIXES[0]) | path.endswith(BOOK_SUFFIXES[1])
    status = (
        F.when(F.col("size_bytes").isNull(), "missing")
        .when(F.col("size_bytes") == 0, "empty")
        .when(~supported, "unsupported")
        .when(members.isNull() | ~F.coalesce(has_book & has_sheet, F.lit(False)), "corrupt")
        .otherwise("ok")
    )
    return files.select("file_path", status.alias("status"))


def stored_sheets(rows: DataFrame) -> DataFrame:
    """Sheets with at least one stored row (a map-side distinct)."""
    return rows.select(*SHEET).distinct()


def catalog(files: DataFrame, sheets: DataFrame, rows: DataFrame) -> DataFrame:
    """Per sheet of an 'ok' file: non_empty, has_merged, usable; one NULL row per other file."""
    status = file_status(files)
    ok = status.where(F.col("status") == "ok")
    stored = stored_sheets(rows).withColumn("_stored", F.lit(True))
    per_sheet = (
        sheets.select("file_path", "sheet_idx", "sheet_name", "merged")
        .join(ok, "file_path")
        .join(stored, SHEET, "left")
        .select(
            "file_path", "status", "sheet_idx", "sheet_name",
            F.coalesce("_stored", F.lit(False)).alias("non_empty"),
            (F.coalesce(F.size("merged"), F.lit(0)) > 0).alias("has_merged"),
        )
        .withColumn("usable", F.col("non_empty") & ~F.col("has_merged"))
    )
    with_sheets = per_sheet.select("file_path").distinct()
    others = status.join(with_sheets, "file_path", "left_anti").select(
        "file_path", "status",
        F.lit(None).cast("int").alias("sheet_idx"),
        F.lit(None).cast("string").alias("sheet_name"),
        F.lit(None).cast("boolean").alias("non_empty"),
        F.lit(None).cast("boolean").alias("has_merged"),
        F.lit(None).cast("boolean").alias("usable"),
    )
    return per_sheet.unionByName(others)


def usable_sheets(files: DataFrame, sheets: DataFrame, rows: DataFrame) -> DataFrame:
    """``(file_path, sheet_idx, sheet_name)`` of usable sheets: stored rows and no merged cells."""
    return catalog(files, sheets, rows).where(F.col("usable")).select("file_path", "sheet_idx", "sheet_name")


def rows_of(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """The stored rows of the chosen sheets."""
    return rows.join(chosen.select(*SHEET), SHEET, "left_semi")


def headers(rows: DataFrame) -> DataFrame:
    """Per sheet: ``header_row`` (least row_idx) and its cells as ``header``."""
    first = rows.groupBy(*SHEET).agg(F.min(F.struct("row_idx", "cells")).alias("_h"))
    return first.select(*SHEET, F.col("_h.row_idx").alias("header_row"), F.col("_h.cells").alias("header"))


def data_rows(rows: DataFrame) -> DataFrame:
    """Data rows with their sheet's ``header``: every stored row after the header row."""
    return rows.join(headers(rows), SHEET).where(F.col("row_idx") > F.col("header_row"))


def position(name: str, header: str | Column = "header") -> Column:
    """1-based position of the first header cell equal to ``name``; 0 when absent."""
    return F.coalesce(F.array_position(col_of(header), F.lit(name)), F.lit(0))


def has_column(name: str, header: str | Column = "header") -> Column:
    return position(name, header) > 0


def cell(name: str, cells: str | Column = "cells", header: str | Column = "header") -> Column:
    """The row's cell under column ``name``; NULL when absent or past the stored cells."""
    return F.get(col_of(cells), position(name, header) - 1)


def pad_cells(cells: str | Column, width: Column, fill: str | None = None) -> Column:
    """Cells padded to ``width``; missing and NULL cells become ``fill`` (NULL if None)."""
    c = col_of(cells)
    pad = F.array_repeat(F.lit(0), width.cast("int"))
    if fill is None:
        return F.transform(pad, lambda _x, i: F.get(c, i))
    return F.transform(pad, lambda _x, i: F.coalesce(F.get(c, i), F.lit(fill)))
