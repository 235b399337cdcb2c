"""Joining the sheets of each workbook on a key column that the workbook itself names.

The first two header cells of a workbook's first usable sheet name its key and
the one column that is filtered and exported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import ztrim
from ..operators import sheets as sh
from ..session import stored_table
from ..sources import workbooks as wb
from .workbooks import SHEET, Collection


def keyed_heads(c: Collection) -> DataFrame:
    """Every usable sheet with its workbook's ``key`` and ``field``, and the ``reason`` if it can't take part.

    ``_kpos`` and ``_fpos`` are the 1-based places of both columns in the sheet, 0 where it lacks them.
    """
    heads = wb.headers(c.usable_rows())
    first = heads.groupBy("file_path").agg(F.min(F.struct("sheet_idx", "header")).alias("_first")).select(
        "file_path", F.get("_first.header", F.lit(0)).alias("key"), F.get("_first.header", F.lit(1)).alias("field"))
    place = lambda name: F.coalesce(F.array_position("header", F.col(name)), F.lit(0))
    named = heads.join(first, "file_path").select("*", place("key").alias("_kpos"), place("field").alias("_fpos"))
    blank = lambda name: F.coalesce(F.col(name) == "", F.lit(True))
    reason = (F.when(blank("key") | blank("field"), "first sheet names no two columns")
              .when(F.col("key") == F.col("field"), "key and field have one name")
              .when(F.col("_kpos") == 0, "no key column"))
    return named.withColumn("reason", reason)


def sheets_join_own_key(spark: SparkSession, folder: str) -> DataFrame:
    """The sheets of every workbook joined on the workbook's own key column."""
    return joined_on_own_key(Collection.read(spark, folder))


def _cell(place: str) -> Column:
    return F.get("cells", F.col(place) - 1)


def joined_on_own_key(c: Collection) -> DataFrame:
    """``(file_path, row_idxs, names, cells)``: one row per combination of rows with equal keys from all keyed sheets.

    Rows with a blank field are dropped first. The first sheet adds key and field,
    every other sheet only its field, if it has one.
    """
    rank = F.row_number().over(Window.partitionBy("file_path").orderBy("sheet_idx"))
    keyed = keyed_heads(c).where("reason IS NULL").join(c.sheets.select(*SHEET, "sheet_name"), SHEET).withColumn("_rank", rank)
    none = F.array().cast("array<string>")
    names = (F.when(F.col("_rank") == 1, F.array("key", "field"))
             .when(F.col("_fpos") > 0, F.array(F.concat("sheet_name", F.lit("_"), "field"))).otherwise(none))
    meta = stored_table(keyed.select(*SHEET, "header_row", "_rank", "_kpos", "_fpos", names.alias("_names")), "own-key-sheets")
    shown = lambda place: F.coalesce(_cell(place), F.lit(sh.PLACEHOLDER))
    cells = (F.when(F.col("_rank") == 1, F.array(shown("_kpos"), shown("_fpos")))
             .when(F.col("_fpos") > 0, F.array(shown("_fpos"))).otherwise(none))
    data = c.rows.join(meta, SHEET).where(F.col("row_idx") > F.col("header_row"))
    filled = data.where((F.col("_fpos") == 0) | (ztrim(_cell("_fpos")) != ""))
    side = stored_table(filled.select("file_path", "_rank", "row_idx", ztrim(_cell("_kpos")).alias("_key"), cells.alias("_cells")),
                        "own-key-rows")
    return sh.join_sides(side, meta)
