"""Export jobs: a list as delimited text, a table as a workbook sheet, sheets as workbooks.

Each writes its files under a fresh folder of the shared checkpoint folder
and returns what it wrote, read back from the files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.names import MAX_SHEET_NAME, sanitize_sheet_name
from ..operators.order import BLOCK_BITS, with_position
from ..operators.sheets import unique_names
from ..session import fresh_dir, stored_table
from ..sinks.text import BOM, concat_parts, delimited_text, write_lines
from ..sinks.xlsx import MAX_ROWS, write_workbooks
from ..sources.lines import ORDER, read_text_lines
from ..sources.tables import read_table
from ..sources.xlsx import read_workbooks
from .lists import FIELDS, members

EXPORT_HEADER = "key|name|town|phone|tier"


def export_delimited(spark: SparkSession, rows: DataFrame, out_dir: str, sep: str = "|",
                     header: str | None = EXPORT_HEADER, single_file: bool = True) -> str:
    """Write a cleaned list as UTF-8 text with a BOM; returns the file (or parts folder) path."""
    parts = f"{out_dir}/parts"
    write_lines(rows.select(*ORDER, delimited_text(FIELDS, sep).alias("text")), parts, ORDER,
                header=header, bom=True)
    if not single_file:
        return parts
    target = f"{out_dir}/list.txt"
    concat_parts(spark, parts, target)
    return target


def read_back_lines(spark: SparkSession, path: str) -> DataFrame:
    """Written lines ``(line_idx, text)``, the byte-order mark removed from line 1."""
    lines = read_text_lines(spark, path, line_sep="\n")
    text = F.when(F.col("line_no") == 1, F.regexp_replace("line", f"^{BOM}", "")).otherwise(F.col("line"))
    return lines.select(F.col("line_no").alias("line_idx"), text.alias("text"))


def list_export_delimited(spark: SparkSession, folder: str) -> DataFrame:
    path = export_delimited(spark, members(spark, folder), fresh_dir(spark, "list-export"))
    return read_back_lines(spark, path)


def export_sheet(spark: SparkSession, rows: DataFrame, out_dir: str, file_name: str, sheet_name: str,
                 fields: list[str], sheet_rows: int = MAX_ROWS) -> DataFrame:
    """Write rows in input order as one named sheet of one workbook; returns the manifest.

    What a sheet can't hold continues as sheet ``name (2)`` of workbook ``file (2)``, and so on,
    so that the workbooks of a long list are written and read by separate tasks.
    """
    numbered = with_position(rows, ORDER, "_at")
    part = F.floor((F.col("_at") - 1) / sheet_rows)
    suffix = F.when(part == 0, "").otherwise(F.concat(F.lit(" ("), part + 1, F.lit(")")))
    stem, ending = os.path.splitext(file_name)
    name = F.substring(F.lit(sheet_name), F.lit(1), MAX_SHEET_NAME - F.length(suffix))
    table = numbered.select(F.concat(F.lit(stem), suffix, F.lit(ending)).alias("target"), F.concat(name, suffix).alias("sheet_name"),
                            F.lit(0).alias("sheet_idx"), (F.col("_at") - part * sheet_rows).alias("row_idx"), F.array(*fields).alias("cells"))
    return write_workbooks(table, out_dir)


def export_sheet_xlsx(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned member list as sheet 'members' of members.xlsx, read back as stored rows."""
    out = fresh_dir(spark, "sheet-export")
    export_sheet(spark, members(spark, folder), out, "members.xlsx", "members", FIELDS).collect()
    _files, _sheets, rows = read_workbooks(spark, out, named_rows=True)
    return rows.select("sheet_name", "row_idx", "cells")


def with_block(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_block", F.shiftright("row_idx", BLOCK_BITS))


def workbook_parts(rows: DataFrame, names: DataFrame, book_rows: int = MAX_ROWS) -> DataFrame:
    """The output workbook of each block of rows, as ``target``, with the sheet's name.

    A workbook with more than about ``book_rows`` rows continues in further ones. ``_first``
    is the place in the source workbook of the first sheet that an output workbook holds.
    """
    sizes = with_block(rows).groupBy("file_path", "sheet_idx", "_block").agg(F.count("*").alias("_rows"))
    # One row for each block, so even a long workbook has few.
    sheets = Window.partitionBy("file_path").orderBy("sheet_idx")
    earlier = Window.partitionBy("file_path").orderBy("sheet_idx", "_block").rowsBetween(Window.unboundedPreceding, -1)
    placed = (sizes.withColumn("_part", F.floor(F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) / book_rows))
              .join(names, ["file_path", "sheet_idx"]).withColumn("_sheet", F.dense_rank().over(sheets) - 1))
    target = F.concat(F.sha2("file_path", 256).substr(1, 16), F.lit("-"), F.col("_part") + 1, F.lit(".xlsx"))
    return placed.select("file_path", "sheet_idx", "_block", F.col("target_name").alias("sheet_name"), target.alias("target"),
                         F.min("_sheet").over(Window.partitionBy("file_path", "_part")).alias("_first"))


def rewritten_workbooks(spark: SparkSession, sheets: DataFrame, rows: DataFrame, out_dir: str, book_rows: int = MAX_ROWS) -> DataFrame:
    """Write each workbook anew, values only, and read its rows back under the source file's path."""
    names = unique_names(sheets.select("file_path", "sheet_idx", sanitize_sheet_name("sheet_name").alias("safe")),
                         per_file=True)
    parts = stored_table(workbook_parts(rows, names, book_rows), "workbook-parts")
    table = with_block(rows).join(parts, ["file_path", "sheet_idx", "_block"]).select(
        "target", "sheet_name", "sheet_idx", "row_idx", "cells")
    if stored_table(write_workbooks(table, out_dir, keep_row_numbers=True), "written-workbooks").isEmpty():
        return spark.createDataFrame([], "file_path string, sheet_idx int, sheet_name string, row_idx bigint, "
                                         "cells array<string>")
    _files, _sheets, back = read_workbooks(spark, out_dir, named_rows=True)
    # Joined by block, so that the rows of a long workbook are spread over tasks.
    origin = parts.select("target", "_block", F.col("file_path").alias("_source"), "_first").distinct()
    back = with_block(back).withColumn("target", F.regexp_extract("file_path", r"([^/]+)$", 1)).drop("file_path")
    return back.join(origin, ["target", "_block"]).select(
        F.col("_source").alias("file_path"), (F.col("sheet_idx") + F.col("_first")).alias("sheet_idx"), "sheet_name", "row_idx", "cells")


def export_workbook(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored workbook rewritten values-only, one output workbook per input, read back.

    Sheet names are made valid and unique within each workbook; stored row
    numbers are kept. Output: ``(file_path, sheet_idx, sheet_name, row_idx, cells)``
    with the source file's path. Only a workbook with more rows than a sheet can hold
    is continued in further ones.
    """
    return rewritten_workbooks(spark, read_table(spark, folder, "workbook_sheets"), read_table(spark, folder, "sheet_rows"),
                               fresh_dir(spark, "workbook-export"))
