"""Jobs that compare workbooks with each other: changes between versions of a file, and copied sheets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import clean_cell
from ..operators import sheets as sh
from ..operators.order import with_position
from ..session import stored_table
from ..sinks.text import write_lines
from ..sources import workbooks as wb
from .workbooks import ROW, SHEET, Collection


def without_blank_end(cells: str) -> Column:
    """Cleaned cells up to the last one that isn't ''."""
    last = F.array_max(F.transform(cells, lambda x, i: F.when(x != "", i + 1)))
    return F.slice(cells, F.lit(1), F.coalesce(last, F.lit(0)))


def file_versions(files: DataFrame) -> DataFrame:
    """``(file_path, previous_path)``: each readable file that has an earlier version of the same name.

    Versions are found by distributed positions in the order of names and times, so
    a name that very many folders use is not gathered anywhere.
    """
    ok = wb.file_status(files).where("status = 'ok'")
    named = files.join(ok, "file_path", "left_semi").select(
        F.substring_index("file_path", "/", -1).alias("_name"), "modified_at", "file_path", F.lit(0).alias("_last"))
    placed = stored_table(with_position(named, ["_name", "modified_at", "file_path", "_last"], "_at"), "file-versions")
    earlier = placed.select("_name", (F.col("_at") + 1).alias("_at"), F.col("file_path").alias("previous_path"))
    return placed.join(earlier, ["_name", "_at"]).select("file_path", "previous_path")


def version_changes(c: Collection) -> DataFrame:
    """``(file_path, previous_path, sheet_name, change, cells)``: rows that only one of two neighbouring versions has.

    Each row takes part once as the newer and once as the older state of its sheet; one
    aggregate then tells which state has it. Repeated rows are merged before the shuffle.
    """
    versions = file_versions(c.files)
    states = versions.select("*", F.inline(F.array(
        F.struct(F.col("file_path").alias("_source"), F.lit(1).alias("_state")),
        F.struct(F.col("previous_path").alias("_source"), F.lit(2).alias("_state")))))
    sheets = c.sheets.groupBy(F.col("file_path").alias("_source"), "sheet_name").agg(F.min("sheet_idx").alias("sheet_idx"))
    rows = c.rows.select(F.col("file_path").alias("_source"), "sheet_idx",
                         F.transform("cells", lambda x: clean_cell(x)).alias("_cells")).select(
        "_source", "sheet_idx", without_blank_end("_cells").alias("cells")).where(F.size("cells") > 0)
    both = rows.join(sheets, ["_source", "sheet_idx"]).join(states, "_source")
    change = F.when(F.bit_or("_state") == 1, "added").when(F.bit_or("_state") == 2, "removed")
    return both.groupBy("file_path", "previous_path", "sheet_name", "cells").agg(change.alias("change")).where(
        "change IS NOT NULL").select("file_path", "previous_path", "sheet_name", "change", "cells")


def workbook_version_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that every workbook gained and lost against the version before it."""
    return version_changes(Collection.read(spark, folder))


def run_version_diff(c: Collection, out_dir: str) -> dict:
    """Write the changes as JSON lines, ordered by file; returns their number and the files that can't be read."""
    keys = ["file_path", "sheet_name", "change", "cells"]
    changes = version_changes(c)
    report = changes.select(*keys, F.to_json(F.struct(*changes.columns)).alias("text"))
    return {"changes": write_lines(report, out_dir, keys, bom=False),
            "unreadable": wb.file_status(c.files).where("status <> 'ok'")}


def sheet_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable sheet with the number of its copies anywhere and the oldest of them."""
    return copied_sheets(Collection.read(spark, folder))


def copied_sheets(c: Collection) -> DataFrame:
    """``(file_path, sheet_idx, rows, copies, original_path, original_idx)`` for each sheet that isn't blank.

    A sheet's content is the sum of 128-bit digests of its numbered rows, in two halves,
    so that a sheet of any length is summed up where its rows are.
    """
    placed = with_position(stored_table(sh.clean_sheets(c.usable_rows()), "cleaned-rows"), ROW, "_at")
    firsts = placed.groupBy(*SHEET).agg(F.min("_at").alias("_first"))
    spelled = F.array_join(F.transform(without_blank_end("cells"), lambda x: F.concat(F.length(x), F.lit(":"), x)), "")
    digest = F.md5(F.concat(F.col("_at") - F.col("_first"), F.lit("|"), spelled))
    half = lambda start: F.conv(F.substr("_digest", F.lit(start), F.lit(16)), 16, 10).cast("decimal(20,0)")
    contents = placed.join(firsts, SHEET).select(*SHEET, digest.alias("_digest")).groupBy(*SHEET).agg(
        F.count("*").alias("rows"), F.sum(half(1)).alias("_h1"), F.sum(half(17)).alias("_h2"))
    contents = stored_table(contents.join(c.files.select("file_path", "modified_at"), "file_path"), "sheet-contents")
    same = ["rows", "_h1", "_h2"]
    originals = contents.groupBy(*same).agg(
        F.count("*").alias("copies"), F.min(F.struct("modified_at", "file_path", "sheet_idx")).alias("_o"))
    return contents.join(originals, same).select(
        *SHEET, "rows", "copies", F.col("_o.file_path").alias("original_path"), F.col("_o.sheet_idx").alias("original_idx"))
