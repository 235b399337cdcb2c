"""Sheet operators on the long cell table: clean, promote headers, filter, join and stack.

All of them work on many workbooks at once: keys always include the file and
sheet, so a collection of workbooks is one distributed job, not a loop.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.names import MAX_SHEET_NAME, promoted_names
from ..functions.predicates import Cond, bound_groups_filter
from ..functions.text import clean_cell, ztrim
from ..sources.workbooks import SHEET, cell, data_rows, has_column, pad_cells, position
from ..session import stored_table
from .order import with_position
from .skew import HOT_ROWS, left_join_hot_right

PLACEHOLDER = "-"


# ---- cleaning ---------------------------------------------------------------

def clean_sheets(rows: DataFrame) -> DataFrame:
    """Cleaned rows per sheet ``(file_path, sheet_idx, row_idx, cells)``.

    Rows are padded to the sheet's widest stored row, cells trimmed with NULL
    as '', all-'' rows dropped and, of identical rows, the least row_idx kept.
    The per-sheet width table is small (one row per sheet), so adaptive
    execution broadcasts it; padding and the blank test use built-in array
    functions, leaving the trim as the only per-cell lambda.
    """
    width = rows.groupBy(*SHEET).agg(F.max(F.size("cells")).alias("_w"))
    trimmed = F.transform("cells", lambda x: clean_cell(x))
    cleaned = rows.select(*SHEET, "row_idx", trimmed.alias("_t")).where(F.array_join("_t", "") != "")
    padded = cleaned.join(width, SHEET).select(
        *SHEET, "row_idx",
        F.concat("_t", F.array_repeat(F.lit(""), F.col("_w") - F.size("_t"))).alias("cells"))
    return padded.groupBy(*SHEET, "cells").agg(F.min("row_idx").alias("row_idx")).select(
        *SHEET, "row_idx", "cells")


def first_row_per_sheet(rows: DataFrame) -> DataFrame:
    """Per sheet, its least row_idx and cells (``header_row``, ``header``)."""
    first = rows.groupBy(*SHEET).agg(F.min(F.struct("row_idx", "cells")).alias("_h"))
    return first.select(*SHEET, F.col("_h.row_idx").alias("header_row"), F.col("_h.cells").alias("header"))


def promote_header(cleaned: DataFrame) -> DataFrame:
    """Per cleaned sheet: ``names`` from its first row and its remaining data row count."""
    first = first_row_per_sheet(cleaned)
    counts = cleaned.groupBy(*SHEET).agg((F.count(F.lit(1)) - 1).cast("bigint").alias("data_rows"))
    return first.join(counts, SHEET).select(*SHEET, "header_row", promoted_names("header").alias("names"), "data_rows")


# ---- filters ----------------------------------------------------------------

def filter_rows(data: DataFrame, groups: Sequence[Sequence[Cond]]) -> DataFrame:
    """Data rows passing the filter as bound to each sheet (unknown columns dropped)."""
    pred = bound_groups_filter(groups, lambda n: cell(n), lambda n: has_column(n))
    return data.where(pred)


def with_placeholders(data: DataFrame) -> Column:
    """Cells padded to the header's width (or the row's, if longer); NULL shown as '-'."""
    width = F.greatest(F.size("header"), F.size("cells"))
    return pad_cells("cells", width, PLACEHOLDER)


def used_columns(headers: DataFrame, key: str, filter_columns: Sequence[str]) -> DataFrame:
    """Header cells equal to the key or a filter column, in sheet order; all cells if none."""
    wanted = [key, *filter_columns]
    picked = F.filter("header", lambda h: h.isin(*wanted))
    return headers.select(*SHEET, F.when(F.size(picked) > 0, picked).otherwise(F.col("header")).alias("columns"))


def used_places(headers: DataFrame, key: str, filter_columns: Sequence[str]) -> DataFrame:
    """Headers with ``places``: 0-based positions of the cells that ``used_columns`` keeps."""
    wanted = F.transform("header", lambda h: F.coalesce(h.isin(key, *filter_columns), F.lit(False)))
    every = F.transform("header", lambda _h, i: i)
    picked = F.filter(every, lambda i: F.get(wanted, i))
    return headers.withColumn("places", F.when(F.size(picked) > 0, picked).otherwise(every))


def cells_at(cells: str, places: str, fill: str | None = PLACEHOLDER) -> Column:
    """The cells at the given positions; missing and NULL ones become ``fill``."""
    return F.transform(places, lambda i: F.coalesce(F.get(F.col(cells), i), F.lit(fill)))


# ---- joins across the sheets of each workbook --------------------------------

def keyed_sheets(heads: DataFrame, sheets: DataFrame, key: str) -> DataFrame:
    """Per sheet whose header has the key column: its rank in the workbook, key position and name."""
    keyed = heads.select(*SHEET, "header").where(has_column(key)).join(sheets.select(*SHEET, "sheet_name"), SHEET)
    rank = F.row_number().over(Window.partitionBy("file_path").orderBy("sheet_idx"))
    return keyed.select(*SHEET, "sheet_name", "header", position(key).alias("_kpos"), rank.alias("_rank"))


def _side_names(meta: DataFrame) -> Column:
    """Output names a sheet adds: the first sheet's header; ``sheet_col`` for the others' non-key columns."""
    others = F.transform(
        F.filter(F.transform("header", lambda h, i: F.struct(h.alias("h"), i.alias("i"))),
                 lambda s: s["i"] != F.col("_kpos") - 1),
        lambda s: F.concat(F.col("sheet_name"), F.lit("_"), s["h"]),
    )
    return F.when(F.col("_rank") == 1, F.col("header")).otherwise(others)


def _side_cells(cells: Column) -> Column:
    """A row's cells aligned to its sheet's output names, NULL as '-'."""
    padded = F.transform(F.array_repeat(F.lit(0), F.size("header")),
                         lambda _x, i: F.coalesce(F.get(cells, i), F.lit(PLACEHOLDER)))
    non_key = F.transform(
        F.filter(F.transform(padded, lambda v, i: F.struct(v.alias("v"), i.alias("i"))),
                 lambda s: s["i"] != F.col("_kpos") - 1),
        lambda s: s["v"],
    )
    return F.when(F.col("_rank") == 1, padded).otherwise(non_key)


def join_sheets(data: DataFrame, heads: DataFrame, sheets: DataFrame, key: str, how: str = "inner",
                hot_rows: int = HOT_ROWS) -> DataFrame:
    """Per workbook, its keyed sheets joined on the trimmed key, in sheet order.

    ``how`` is 'inner' (rows matched in every keyed sheet) or 'left' (every row
    of the first keyed sheet; a sheet without a match adds NULL row_idx and
    '-' cells). The fold left-joins rank 2, 3, ... onto the running result on
    ``(file_path, key)``; rows of workbooks with fewer keyed sheets pass
    through unchanged. Each step is one left join on the same keys; a key
    with more than ``hot_rows`` rows in the joined sheet is salted over
    several tasks, since AQE splits only the left side of a left join.
    ``heads`` holds every sheet's header, so a keyed sheet without data rows
    still takes part. Output: ``(file_path, row_idxs, names, cells)``.
    """
    if how not in ("inner", "left"):
        raise ValueError("how is 'inner' or 'left'")
    meta = keyed_sheets(heads, sheets, key)
    meta = stored_table(meta.select(*SHEET, "_rank", "_kpos", "header", "sheet_name",
                                    _side_names(meta).alias("_names")), "keyed-sheets")
    side = stored_table(data.select(*SHEET, "row_idx", "cells").join(meta, SHEET).select(
        "file_path", "_rank", "row_idx",
        ztrim(F.get(F.col("cells"), F.col("_kpos") - 1)).alias("_key"),
        _side_cells(F.col("cells")).alias("_cells"),
    ), "keyed-rows")
    return join_sides(side, meta, how, hot_rows)


def join_sides(side: DataFrame, meta: DataFrame, how: str = "inner", hot_rows: int = HOT_ROWS) -> DataFrame:
    """The fold of ``join_sheets`` over stored rows ``(file_path, _rank, row_idx, _key, _cells)``.

    ``meta`` has a row for each sheet that takes part, with its ``_rank`` in the workbook
    and the ``_names`` of the cells that it adds.
    """
    books = meta.groupBy("file_path").agg(
        F.max("_rank").alias("_depth"),
        F.array_sort(F.collect_list(F.struct("_rank", "_names"))).alias("_parts"),
    ).select(
        "file_path", "_depth",
        F.flatten(F.transform("_parts", lambda s: s["_names"])).alias("names"),
        F.transform("_parts", lambda s: F.size(s["_names"])).alias("_widths"),
    )
    depth = books.agg(F.max("_depth")).first()[0] or 0
    hot_by_rank: dict[int, list[tuple]] = {}
    if depth > 1:
        counts = side.where(F.col("_rank") > 1).groupBy("_rank", "file_path", "_key") \
            .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > hot_rows)
        for r in counts.collect():
            hot_by_rank.setdefault(r["_rank"], []).append((r["file_path"], r["_key"]))
    acc = side.where(F.col("_rank") == 1).join(books, "file_path").select(
        "file_path", "_key", "_depth", "_widths", "names",
        F.array(F.col("row_idx")).alias("row_idxs"), F.col("_cells").alias("cells"),
    )
    for k in range(2, depth + 1):
        step = side.where(F.col("_rank") == k).select(
            "file_path", "_key", F.col("row_idx").alias("_r"), F.col("_cells").alias("_c"))
        joined = left_join_hot_right(acc, step, ["file_path", "_key"], hot=hot_by_rank.get(k, []))
        active = F.col("_depth") >= k
        if how == "inner":
            joined = joined.where(~active | F.col("_r").isNotNull())
        miss = F.array_repeat(F.lit(PLACEHOLDER), F.get(F.col("_widths"), F.lit(k - 1)))
        acc = joined.select(
            "file_path", "_key", "_depth", "_widths", "names",
            F.when(active, F.concat("row_idxs", F.array(F.col("_r").cast("bigint")))).otherwise(F.col("row_idxs"))
            .alias("row_idxs"),
            F.when(active, F.concat("cells", F.coalesce(F.col("_c"), miss))).otherwise(F.col("cells")).alias("cells"),
        )
    return acc.select("file_path", "row_idxs", "names", "cells")


# ---- stacking ---------------------------------------------------------------

def union_names(headers: DataFrame, group: Sequence[str]) -> DataFrame:
    """Per group: the union of header names in first-seen order (sheet order, then position)."""
    exploded = headers.select(*group, "file_path", "sheet_idx", F.posexplode("header").alias("_p", "_n")) \
        .where(F.col("_n").isNotNull())
    first = exploded.groupBy(*group, "_n").agg(F.min(F.struct("file_path", "sheet_idx", "_p")).alias("_at"))
    return first.groupBy(*group).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_at", "_n"))), lambda s: s["_n"]).alias("names")
    )


def aligned_cells(names: Column, fill: str = PLACEHOLDER) -> Column:
    """Cells under each name: the sheet's first column of that name, ``fill`` when it has none."""
    return F.transform(
        names,
        lambda n: F.when(F.coalesce(F.array_position("header", n), F.lit(0)) > 0,
                         F.get(F.col("cells"), F.array_position("header", n) - 1)).otherwise(F.lit(fill)),
    )


def dedup_within_sheet(data: DataFrame) -> DataFrame:
    """Of identical data rows of one sheet (compared padded to the header), keep the least row_idx."""
    width = F.greatest(F.size("header"), F.size("cells"))
    keyed = data.withColumn("_p", pad_cells("cells", width))
    return keyed.groupBy(*SHEET, "_p").agg(F.min(F.struct("row_idx", "cells", "header")).alias("_r")).select(
        *SHEET, F.col("_r.row_idx").alias("row_idx"), F.col("_r.cells").alias("cells"), F.col("_r.header").alias("header")
    )


# ---- shape checks -----------------------------------------------------------

SCAN_ROWS = 200


def shape_check(rows: DataFrame, sheets: DataFrame) -> DataFrame:
    """Plain-table test per stored sheet on its first 200 rows, rolled up per file."""
    m = rows.groupBy(*SHEET).agg(F.max("row_idx").alias("m"))
    scanned = rows.where(F.col("row_idx") <= SCAN_ROWS).select(
        *SHEET, "row_idx", F.size(F.filter("cells", lambda c: c.isNotNull())).alias("filled"))
    nonempty = scanned.where(F.col("filled") > 0)
    prev = F.lag("row_idx").over(Window.partitionBy(*SHEET).orderBy("row_idx"))
    gaps = nonempty.withColumn("_gap", (F.col("row_idx") - prev) > 2)
    stats = gaps.groupBy(*SHEET).agg(
        F.max("filled").alias("max_f"), F.min("filled").alias("min_f"),
        F.coalesce(F.bool_or("_gap"), F.lit(False)).alias("warn_gap"),
    )
    row1 = scanned.where(F.col("row_idx") == 1).select(*SHEET, F.col("filled").alias("row1"))
    merged = F.coalesce(F.size("merged"), F.lit(0)) > 0
    per = (
        m.join(sheets.select(*SHEET, merged.alias("reject_merged")), SHEET)
        .join(stats, SHEET, "left").join(row1, SHEET, "left")
        .select(
            *SHEET, "reject_merged",
            F.coalesce((F.col("max_f") - F.col("min_f")) >= 3, F.lit(False)).alias("reject_irregular"),
            (F.col("reject_merged") & (F.least("m", F.lit(SCAN_ROWS)) >= 5)
             & (F.coalesce("row1", F.lit(0)) < F.floor(F.coalesce("max_f", F.lit(0)) / 2))).alias("reject_stacked"),
            F.coalesce("warn_gap", F.lit(False)).alias("warn_gap"),
            (F.col("m") > SCAN_ROWS).alias("warn_truncated"),
        )
        .withColumn("standard", ~(F.col("reject_merged") | F.col("reject_irregular") | F.col("reject_stacked")))
    )
    roll = per.groupBy("file_path").agg(
        F.bool_or(~F.col("standard")).alias("any_nonstandard"),
        F.bool_and(~F.col("standard")).alias("all_nonstandard"),
    )
    return per.join(roll, "file_path").select(
        *SHEET, "standard", "reject_merged", "reject_irregular", "reject_stacked",
        "warn_gap", "warn_truncated", "any_nonstandard", "all_nonstandard",
    )


# ---- target names for one merged workbook -----------------------------------

def _candidate(safe: str, n: int) -> str:
    suffix = f"({n})"
    return safe[: MAX_SHEET_NAME - len(suffix)] + suffix


def assign_unique(pdf: pd.DataFrame) -> pd.DataFrame:
    """Names in (file_path, sheet_idx) order: the safe name, or its first free number from 2 on.

    Names are never given back, so the search for a safe name's next number goes on where it last ended.
    """
    pdf = pdf.sort_values(["file_path", "sheet_idx"])
    taken: set[str] = set()
    following: dict[str, int] = {}
    names = []
    for safe in pdf["safe"]:
        name = safe
        if safe in taken:
            n = following.get(safe, 2)
            while (name := _candidate(safe, n)) in taken:
                n += 1
            following[safe] = n + 1
        taken.add(name)
        names.append(name)
    return pd.DataFrame({"file_path": pdf["file_path"].values, "sheet_idx": pdf["sheet_idx"].values,
                         "target_name": names})


def clash_group(safe: Column) -> Column:
    """Names that can clash share this key: the start of a name before its first number in brackets.

    A numbered name keeps at least 16 characters of its safe name for numbers of up to 12 digits.
    """
    return F.substr(F.regexp_replace(safe, r"(?s)\([0-9].*", ""), F.lit(1), F.lit(16))


def _suffixed(safe: Column, n: Column) -> Column:
    suffix = F.concat(F.lit("("), n.cast("string"), F.lit(")"))
    return F.concat(F.substr(safe, F.lit(1), F.lit(MAX_SHEET_NAME) - F.length(suffix)), suffix)


def unique_names(named: DataFrame, per_file: bool = False) -> DataFrame:
    """``(file_path, sheet_idx, target_name)`` from ``safe``: clashes get (2), (3)... within 31 chars.

    A sheet takes its safe name unless an earlier sheet took it, else the first
    free ``safe(n)``. Where no other safe name can clash with a name, its k-th sheet
    gets ``safe(k)``, by distributed positions, however many sheets share it. The
    others are named in order, one group of names that can clash at a time. With
    ``per_file`` names are unique within each file instead of across all of them.
    """
    scope = F.col("file_path") if per_file else F.lit("")
    base = stored_table(named.select(scope.alias("_scope"), clash_group(F.col("safe")).alias("_group"),
                                     "file_path", "sheet_idx", "safe"), "sheet-safe-names")
    # A full-length name that ends in a number can be its own numbered form.
    own_form = (F.length("safe") == MAX_SHEET_NAME) & F.col("safe").endswith(")")
    groups = base.groupBy("_scope", "_group").agg(
        ((F.min("safe") == F.max("safe")) & ~F.bool_or(own_form)).alias("_lone"))
    grouped = base.join(groups, ["_scope", "_group"])

    ranked = with_position(grouped.where("_lone").drop("_lone"), ["_scope", "safe", "file_path", "sheet_idx"], "_at")
    firsts = ranked.groupBy("_scope", "safe").agg(F.min("_at").alias("_first"))
    k = F.col("_at") - F.col("_first") + 1
    lone = ranked.join(firsts, ["_scope", "safe"]).select(
        "file_path", "sheet_idx", F.when(k == 1, F.col("safe")).otherwise(_suffixed(F.col("safe"), k)).alias("target_name"))
    rest = grouped.where("NOT _lone").groupBy("_scope", "_group").applyInPandas(
        assign_unique, "file_path string, sheet_idx int, target_name string")
    return lone.unionByName(rest)
