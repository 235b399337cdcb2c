"""End-to-end jobs: read inputs, run one operation, write its outputs, report its counts.

Inputs are line tables ``(file_path, line_no, line)`` (read from text files
with ``sources.lines.read_text_lines`` or stored as tables) and workbook
collections. Text outputs are folders of ordered part files; workbook outputs
are one file per target, written by the executors.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.names import file_base_name, sanitize_sheet_name
from ..functions.predicates import Cond
from ..operators import compare as cmp
from ..operators import edit, match
from ..operators import sheets as sh
from ..operators.order import with_position
from ..sinks.text import delimited_text, write_line_files, write_lines
from ..sinks.targets import own_targets, safe_name, safe_path, write_files
from ..sinks.xlsx import MAX_ROWS, write_workbooks
from ..sources import raw_files as rf
from ..sources import snapshot as snap
from ..sources import workbooks as wb
from ..session import stored_table
from ..sources.lines import ORDER, clean_lines, clean_list, field_names, max_width, trimmed_fields
from . import own_keys
from . import workbooks as wplans
from .lists import COMPARE_MODES, rows_per_part

MATCHES = {
    "find": match.find, "remove": match.remove, "inner": match.inner, "left": match.left,
    "contains_find": match.contains_find, "contains_remove": match.contains_remove,
    "contains_inner": match.contains_inner, "contains_left": match.contains_left,
}


def _fields(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in ("file_path", "line_no", "b_file_path", "b_line_no", "status", "side")]


def run_clean(lines: DataFrame, out_dir: str, width: int, sep: str = "&&") -> dict[str, int]:
    """Clean a list and write it as ``sep``-joined lines in input order."""
    raw = lines.count()
    cleaned = clean_list(lines, width, sep)
    kept = write_lines(cleaned.select(*ORDER, delimited_text(field_names(width), sep).alias("text")),
                       out_dir, ORDER, bom=False)
    return {"raw_rows": raw, "kept_rows": kept}


def run_match(a_lines: DataFrame, b_lines: DataFrame, out_dir: str, how: str,
              a_width: int, b_width: int, sep: str = "&&") -> int:
    """Clean both lists, match them and write the result in A's order; returns its row count."""
    a = clean_list(a_lines, a_width, sep)
    b = clean_list(b_lines, b_width, sep)
    result = MATCHES[how](a, b)
    order = [*ORDER, *[c for c in ("b_file_path", "b_line_no") if c in result.columns]]
    text = delimited_text(_fields(result), sep)
    return write_lines(result.select(*order, text.alias("text")), out_dir, order, bom=False)


def run_compare(a_lines: DataFrame, b_lines: DataFrame, out_dir: str, mode: str, width: int = 5,
                sep: str = "&&", b_width: int | None = None) -> dict[str, int]:
    """Three-way comparison written as ``status=a_only|both|b_only`` folders; returns their sizes.

    Whole rows, and rows without ignored columns, are compared only if both lists have the same width.
    """
    width, b_width = width or max_width(a_lines, sep), (b_width or width) or max_width(b_lines, sep)
    if mode in ("whole_row", "ignore_columns"):
        cmp.check_same_width(field_names(width), field_names(b_width))
    a = trimmed_fields(a_lines, width, sep)
    b = trimmed_fields(b_lines, width, sep)
    labelled = cmp.compare(a, b, **COMPARE_MODES[mode])
    text = delimited_text(field_names(width), sep)
    write_lines(labelled.select("status", *ORDER, text.alias("text")), out_dir, ORDER, bom=False,
                partition_by="status")
    counts = {r["status"]: r["rows"] for r in cmp.status_counts(labelled).collect()}
    return {s: int(counts.get(s, 0)) for s in cmp.STATUSES}


def run_field_changes(old_lines: DataFrame, new_lines: DataFrame, out_dir: str, fields: Mapping[str, str], key: str = "c0",
                      sep: str = "&&") -> dict[str, int]:
    """Write each changed field as ``key, field, old, new``; returns the number of changes per field."""
    width = 1 + max(int(c[1:]) for c in [key, *fields])
    old, new = (trimmed_fields(lines, width, sep) for lines in (old_lines, new_lines))
    changes = stored_table(cmp.field_changes(old, new, key, fields), "field-changes")
    text = delimited_text([key, "field", "old_value", "new_value"], sep)
    write_lines(changes.select(key, "field", text.alias("text")), out_dir, [key, "field"], bom=False)
    counts = {r["field"]: r["count"] for r in changes.groupBy("field").count().collect()}  # one row for each field
    return {name: counts.get(name, 0) for name in fields.values()}


def run_union(a_lines: DataFrame, b_lines: DataFrame, out_dir: str, a_width: int, b_width: int,
              sep: str = "&&") -> int:
    """Stack two lists of equal width, first occurrences only, A's rows first."""
    cmp.check_same_width(field_names(a_width), field_names(b_width))
    a = trimmed_fields(a_lines, a_width, sep)
    b = trimmed_fields(b_lines, b_width, sep)
    fields = field_names(a_width)
    out = cmp.union_distinct(a, b, fields)
    return write_lines(out.select("side", *ORDER, delimited_text(fields, sep).alias("text")), out_dir,
                       ["side", *ORDER], bom=False)


def run_line_edits(lines: DataFrame, out_dir: str, edits: Sequence[edit.Edit]) -> int:
    """Clean lines, apply the edits in order and write them as UTF-8 text; returns lines written."""
    edited = edit.apply_chain(clean_lines(lines), edits)
    return write_lines(edited.select(*ORDER, F.col("line").alias("text")), out_dir, ORDER, bom=False)


def run_filter_lines(lines: DataFrame, needle: str) -> DataFrame:
    """Lines holding ``needle``; when there are hits they become the new, re-cleaned source."""
    hits = edit.filter_contains(needle)(clean_lines(lines))
    return clean_lines(hits) if not hits.isEmpty() else clean_lines(lines)


def run_split(lines: DataFrame, out_dir: str, width: int, rows_per_file: int | None = None,
              parts: int | None = None, sep: str = "&&") -> dict[int, int]:
    """Write consecutive parts of a cleaned list, one file per ``part=N`` folder; returns rows per part."""
    rows = clean_list(lines, width, sep)
    if rows_per_file is None:
        if parts is None:
            raise ValueError("give rows_per_file or parts")
        rows_per_file = rows_per_part(rows.count(), parts)
    numbered = with_position(rows, ORDER, "_k")
    part = (F.floor((F.col("_k") - 1) / rows_per_file) + 1).cast("int")
    out = numbered.select(part.alias("part"), "_k", delimited_text(field_names(width), sep).alias("value"))
    (out.repartition("part").sortWithinPartitions("part", "_k").select("part", "value")
     .write.mode("overwrite").partitionBy("part").text(out_dir))
    return {r["part"]: r["count"] for r in out.groupBy("part").count().collect()}


def run_transcode(files: DataFrame, out_dir: str) -> int:
    """Decode raw files to UTF-8 text, one file per source file; returns lines written."""
    lines = rf.transcode_lines(files)
    write_line_files(lines, out_dir)
    return lines.count()


def run_snapshot_load(replies: DataFrame, area_codes: DataFrame, day: str, store: str) -> dict[str, int]:
    """Load and store one complete day, replacing any earlier copy; returns records per partition."""
    records = snap.load_day(replies, area_codes, day)
    snap.store_day(records, store)
    stored = records.sparkSession.read.parquet(store).where(F.col("day") == day)
    return {r["partition"]: r["count"] for r in stored.groupBy("partition").count().collect()}


def run_clean_inbox(files: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Clean every file and write it back in its own charset, each to a path of its own.

    Returns the written files ``(file_path, target, lines)`` and those set aside ``(file_path, status)``.
    """
    cleaned = stored_table(rf.clean_files(files).withColumn("target", safe_path("file_path")), "cleaned-files")
    valid = cleaned.where("status = 'valid'")
    write_files(valid, out_dir)
    return {"written": valid.select("file_path", "target", "lines"),
            "set_aside": cleaned.where("status <> 'valid'").select("file_path", "status")}


# ---- workbooks --------------------------------------------------------------

def run_catalog(coll: wplans.Collection, out_path: str) -> dict[str, int]:
    """Write the catalogue for later sheet jobs; returns files per status."""
    cat = coll.catalog()
    cat.write.mode("overwrite").parquet(out_path)
    stored = cat.sparkSession.read.parquet(out_path)
    per = stored.groupBy("status").agg(F.count_distinct("file_path").alias("n")).collect()
    return {r["status"]: r["n"] for r in per}


def _stem(path_col: str) -> Column:
    """A safe path without ``.xlsx``; another workbook suffix stays as ``_xlsm``, so that such books don't want one target."""
    marked = F.regexp_replace(path_col, r"\.(?!xlsx$)((?i)xls[xm])$", "_$1")
    return safe_path(F.regexp_replace(marked, r"\.xlsx$", ""))


def _book_targets(books: DataFrame, label: str) -> DataFrame:
    """``(file_path, target)``: ``folder/book-label.xlsx`` for each input workbook, no two alike."""
    wanted = F.concat(_stem("file_path"), F.lit(f"-{label}.xlsx"))
    return own_targets(books.select("file_path").distinct(), ["file_path"], wanted,
                       F.concat(safe_path("file_path"), F.lit(f"/{label}.xlsx")))


def _sheet_targets(sheets: DataFrame) -> DataFrame:
    """``(file_path, sheet_idx, target)``: ``folder/book-sheet.xlsx`` for each sheet, no two alike."""
    folder = safe_path(F.regexp_replace("file_path", r"[^/]*$", "x"))
    folder = F.substr(folder, F.lit(1), F.length(folder) - 1)
    sheet = F.concat(safe_name("sheet_name"), F.lit(".xlsx"))
    wanted = F.concat(folder, safe_name(file_base_name("file_path")), F.lit("-"), sheet)
    own = F.concat(safe_path("file_path"), F.lit("/"), (F.col("sheet_idx") + 1).cast("string"), F.lit("-"), sheet)
    return own_targets(sheets, ["file_path", "sheet_idx"], wanted, own)


def _sheet_names(sheets: DataFrame) -> DataFrame:
    named = sheets.select("file_path", "sheet_idx", sanitize_sheet_name("sheet_name").alias("safe"))
    return sh.unique_names(named, per_file=True)


def run_sheet_filter_export(coll: wplans.Collection, out_dir: str,
                            groups: Sequence[Sequence[Cond]] = wplans.EXPORT_FILTER, key: str | None = None) -> list:
    """Each input workbook's usable sheets, filtered, as one output workbook with header rows kept.

    With ``key`` only that column and those of the filter are exported, all of a sheet that has none.
    """
    heads = wb.headers(coll.usable_rows())
    if key is None:
        data = sh.filter_rows(coll.data(), groups)
        body = data.select("file_path", "sheet_idx", "row_idx", sh.with_placeholders(data).alias("cells"))
        heads = heads.withColumn("names", F.col("header"))
    else:
        body = wplans.used_cells(coll, groups, key).drop("names")
        heads = sh.used_places(heads, key, [cond.column for group in groups for cond in group])
        heads = heads.withColumn("names", sh.cells_at("header", "places", None))
    heads = heads.select("file_path", "sheet_idx", F.col("header_row").alias("row_idx"), F.col("names").alias("cells"))
    table = (heads.unionByName(body).join(_sheet_names(coll.sheets), ["file_path", "sheet_idx"])
             .join(_book_targets(heads, "filtered"), "file_path")
             .select("target", F.col("target_name").alias("sheet_name"), "sheet_idx", "row_idx", "cells"))
    return write_workbooks(table, out_dir, keep_row_numbers=True).collect()


def run_sheets_join(coll: wplans.Collection, out_dir: str, how: str = "inner") -> list:
    """The joined sheets of each workbook as one sheet per output workbook, names as the header row."""
    data = sh.filter_rows(coll.data(), wplans.EXPORT_FILTER)
    return _write_joined(sh.join_sheets(data, wb.headers(coll.usable_rows()), coll.sheets, "id", how), out_dir, how)


def run_join_own_key(coll: wplans.Collection, out_dir: str) -> dict:
    """The sheets of each workbook joined on its own key; also returns the workbooks and sheets left out, with the reason."""
    heads = own_keys.keyed_heads(coll)
    return {"written": _write_joined(own_keys.joined_on_own_key(coll), out_dir, "joined"),
            "left_out": heads.where("reason IS NOT NULL").select("file_path", "sheet_idx", "reason")}


def _write_joined(joined: DataFrame, out_dir: str, how: str) -> list:
    body = joined.select("file_path", F.struct(F.lit(1).alias("h"), F.col("row_idxs").alias("r")).alias("_o"), "cells")
    head = joined.select("file_path", "names").dropDuplicates(["file_path"]).select(
        "file_path", F.struct(F.lit(0).alias("h"), F.lit(None).cast("array<bigint>").alias("r")).alias("_o"),
        F.col("names").alias("cells"))
    table = head.unionByName(body).join(_book_targets(head, how), "file_path").select(
        "target", F.lit("joined").alias("sheet_name"),
        F.lit(0).alias("sheet_idx"), F.col("_o").alias("row_idx"), "cells")
    return write_workbooks(table, out_dir).collect()


def run_concat_all(coll: wplans.Collection, out_dir: str) -> list:
    """Per workbook, the stacked usable sheets as one sheet ordered by source sheet."""
    stacked = _stack_all(coll)
    order = F.struct("source_sheet", "sheet_idx", "row_idx")
    body = stacked.select("file_path", order.alias("_o"),
                          F.concat(F.array(F.col("source_sheet")), F.col("cells")).alias("cells"))
    head = stacked.select("file_path", "names").dropDuplicates(["file_path"]).select(
        "file_path", F.struct(F.lit(None).cast("string").alias("source_sheet"), F.lit(None).cast("int").alias("sheet_idx"),
                              F.lit(None).cast("bigint").alias("row_idx")).alias("_o"),
        F.concat(F.array(F.lit("source_sheet")), F.col("names")).alias("cells"))
    table = head.unionByName(body).join(_book_targets(head, "stacked"), "file_path").select(
        "target", F.lit("stacked").alias("sheet_name"),
        F.lit(0).alias("sheet_idx"), F.col("_o").alias("row_idx"), "cells")
    return write_workbooks(table, out_dir).collect()


def _stack_all(coll: wplans.Collection) -> DataFrame:
    data, heads = wplans._multi_sheet(coll)
    names = sh.union_names(heads, ["file_path"]).withColumnRenamed("file_path", "_fp")
    kept = sh.dedup_within_sheet(data).join(names, F.col("file_path") == F.col("_fp"))
    kept = kept.join(coll.sheets.select("file_path", "sheet_idx", F.col("sheet_name").alias("source_sheet")),
                     ["file_path", "sheet_idx"])
    return kept.select("file_path", "source_sheet", "sheet_idx", "row_idx", "names",
                       sh.aligned_cells(F.col("names")).alias("cells"))


def run_merge_workbooks(coll: wplans.Collection, out_dir: str, file_name: str = "merged.xlsx",
                        sheet_filter: tuple[str, str] | None = None) -> dict:
    """Merge usable sheets, cleaned, into one workbook; returns manifest, skips and a sheet check.

    ``sheet_filter`` is ``(test, keyword)`` with a test of ``eq``, ``ne``,
    ``contains``, ``not_contains``, ``startswith`` or ``endswith`` on the
    stored sheet name; an empty keyword or unknown test keeps every sheet.
    """
    if sheet_filter is not None:
        op, keyword = sheet_filter
        coll = wplans.Collection(coll.files, coll.sheets.where(wplans.name_test(F.col("sheet_name"), op, keyword)),
                                 coll.rows)
    usable = coll.usable()
    cleaned = sh.clean_sheets(wb.rows_of(coll.rows, usable))
    names = wplans.merge_names(usable)
    table = cleaned.join(names, ["file_path", "sheet_idx"]).select(
        F.lit(file_name).alias("target"), F.col("target_name").alias("sheet_name"),
        F.struct("file_path", "sheet_idx").alias("_s"), "row_idx", "cells")
    written = write_workbooks(table, out_dir, sheet_order="_s").collect()
    manifest = [r.asDict() for r in wplans.merge_workbooks_from(coll).collect()]
    merged = [m for m in manifest if m["status"] == "merged"]
    sheets_written = len(written[0]["sheets"]) if written else 0
    skipped_files = [r.asDict() for r in wb.file_status(coll.files).where(F.col("status") != "ok").collect()]
    if sheets_written != len(merged):
        raise RuntimeError(f"merged workbook has {sheets_written} sheets, expected {len(merged)}")
    return {"manifest": manifest, "skipped_files": skipped_files, "sheets": sheets_written}


def run_split_sheets(coll: wplans.Collection, out_dir: str) -> dict:
    """Each usable sheet, cleaned and with a promoted header, as its own workbook under its file's folder."""
    usable = coll.usable()
    cleaned = sh.clean_sheets(wb.rows_of(coll.rows, usable))
    heads = sh.promote_header(cleaned)
    meta = usable.join(heads, ["file_path", "sheet_idx"]).join(_sheet_targets(usable), ["file_path", "sheet_idx"]).select(
        "file_path", "sheet_idx", "header_row", "names", "target",
        sanitize_sheet_name("sheet_name").alias("safe"))
    head_rows = meta.select("target", F.col("safe").alias("sheet_name"), F.lit(0).alias("sheet_idx"),
                            F.lit(0).cast("bigint").alias("row_idx"), F.col("names").alias("cells"))
    body = cleaned.join(meta, ["file_path", "sheet_idx"]).where(F.col("row_idx") > F.col("header_row")).select(
        "target", F.col("safe").alias("sheet_name"), F.lit(0).alias("sheet_idx"), "row_idx", "cells")
    written = write_workbooks(head_rows.unionByName(body), out_dir).collect()
    skipped = [r.asDict() for r in usable.join(heads, ["file_path", "sheet_idx"], "left_anti").collect()]
    return {"written": [r.asDict() for r in written], "skipped_empty": skipped}


def run_split_selected(coll: wplans.Collection, out_dir: str, names: Sequence[str] = wplans.SELECTED_SHEETS) -> dict:
    """The sheets with one of the given names, cleaned, each as its own workbook under positional column names.

    Returns what was written, and the chosen sheets that were not, with the reason. Fails if none can be.
    """
    chosen = stored_table(wplans.selected_sheets(coll, names), "chosen-sheets")
    body = stored_table(wplans.auto_named_rows(coll, chosen.where("usable")), "chosen-rows")
    head = body.where("row_no = 1").select("file_path", "sheet_idx", F.lit(0).cast("long").alias("row_no"), F.col("names").alias("cells"))
    table = (head.unionByName(body.select("file_path", "sheet_idx", "row_no", "cells"))
             .join(_sheet_targets(chosen.where("usable")), ["file_path", "sheet_idx"])
             .join(chosen.select("file_path", "sheet_idx", sanitize_sheet_name("sheet_name").alias("sheet_name")), ["file_path", "sheet_idx"]))
    written = write_workbooks(table, out_dir, row_order="row_no").collect()
    reason = F.when(~F.col("non_empty"), "no rows").when(F.col("has_merged"), "merged cells").otherwise("blank")
    skipped = chosen.join(head, ["file_path", "sheet_idx"], "left_anti").select("file_path", "sheet_idx", "sheet_name", reason.alias("reason"))
    return {"written": [r.asDict() for r in written], "skipped": [r.asDict() for r in skipped.collect()]}


def run_merge_filtered(coll: wplans.Collection, out_dir: str, keyword: str = wplans.MERGE_KEYWORD, test: str = "contains",
                       file_name: str = "merged.xlsx") -> dict:
    """Merge the sheets whose names pass a test into one workbook, each under its first row as header.

    Returns the stored manifest, the files that could not be read with the reason, and the number
    of sheets, which is checked against the written workbook.
    """
    manifest = wplans.filtered_merge(coll, wplans.name_test(F.col("sheet_name"), test, keyword))
    merged = manifest.where("status = 'merged'")
    cleaned = sh.clean_sheets(wb.rows_of(coll.rows, merged))
    heads = sh.promote_header(cleaned).select("file_path", "sheet_idx", "header_row", "names")
    rows = cleaned.join(heads, ["file_path", "sheet_idx"]).join(merged, ["file_path", "sheet_idx"])
    table = rows.select(F.lit(file_name).alias("target"), F.col("target_name").alias("sheet_name"),
                        F.struct("file_path", "sheet_idx").alias("_sheet"), "row_idx",
                        F.when(F.col("row_idx") == F.col("header_row"), F.col("names")).otherwise(F.col("cells")).alias("cells"))
    written = write_workbooks(table, out_dir, sheet_order="_sheet").select(F.size("sheets").alias("sheets")).first()
    # A sheet with more rows than fit on one goes on on further sheets.
    expected = merged.agg(F.sum(F.ceil((F.col("rows") + 1) / MAX_ROWS))).first()[0]
    if written["sheets"] != expected:
        raise RuntimeError(f"merged workbook has {written['sheets']} sheets, expected {expected}")
    return {"manifest": manifest, "skipped_files": wb.file_status(coll.files).where(F.col("status") != "ok"), "sheets": expected}


def run_stack_across(coll: wplans.Collection, out_dir: str, sheet_name: str = wplans.STACK_SHEET,
                     file_name: str = "stacked.xlsx") -> list:
    """The same-named sheet of every workbook consolidated into one sheet, with its source file."""
    stacked = wplans.stack_from(coll, sheet_name)
    names = stacked.select("names").first()
    header = ["file_path", *(names["names"] if names else [])]
    body = stacked.select(F.struct(F.lit(1).alias("h"), "file_path", "sheet_idx", "row_idx").alias("_o"),
                          F.concat(F.array(F.col("file_path")), F.col("cells")).alias("cells"))
    head = coll.rows.sparkSession.createDataFrame([(header,)], "cells array<string>").select(
        F.struct(F.lit(0).alias("h"), F.lit(None).cast("string").alias("file_path"),
                 F.lit(None).cast("int").alias("sheet_idx"), F.lit(None).cast("bigint").alias("row_idx")).alias("_o"),
        "cells")
    table = head.unionByName(body).select(F.lit(file_name).alias("target"), F.lit(sheet_name).alias("sheet_name"),
                                          F.lit(0).alias("sheet_idx"), F.col("_o").alias("row_idx"), "cells")
    return write_workbooks(table, out_dir).collect()
