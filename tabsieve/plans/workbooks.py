"""Jobs on a collection of workbooks: catalogue, filters, joins, stacks, names and merges.

Each function takes the folder holding ``workbook_files``, ``workbook_sheets``
and ``sheet_rows`` and returns a DataFrame over every workbook at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.names import auto_names, file_base_name, sanitize_sheet_name
from ..functions.predicates import Cond, condition, groups_filter
from ..functions.text import clean_cell, ztrim
from ..operators import sheets as sh
from ..operators.order import first_rows_of_groups, with_position
from ..session import stored_table
from ..sources import workbooks as wb
from ..sources.tables import read_table

SHEET = wb.SHEET
ROW = [*SHEET, "row_idx"]


@dataclass
class Collection:
    files: DataFrame
    sheets: DataFrame
    rows: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Collection":
        return cls(read_table(spark, folder, "workbook_files"),
                   read_table(spark, folder, "workbook_sheets"),
                   read_table(spark, folder, "sheet_rows"))

    def catalog(self) -> DataFrame:
        return wb.catalog(self.files, self.sheets, self.rows)

    def usable(self) -> DataFrame:
        return wb.usable_sheets(self.files, self.sheets, self.rows)

    def usable_rows(self) -> DataFrame:
        """Rows of usable sheets: a sheet with stored rows is non-empty by definition, so only
        the file status and merged cells need checking, with no extra pass over the rows."""
        ok = wb.file_status(self.files).where(F.col("status") == "ok").select("file_path")
        plain = self.sheets.where(F.coalesce(F.size("merged"), F.lit(0)) == 0).join(ok, "file_path", "left_semi")
        return wb.rows_of(self.rows, plain)

    def data(self) -> DataFrame:
        """Data rows of usable sheets, each with its sheet's header."""
        return wb.data_rows(self.usable_rows())


def workbook_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return Collection.read(spark, folder).catalog()


def catalog_summary(spark: SparkSession, folder: str) -> DataFrame:
    cat = Collection.read(spark, folder).catalog()
    totals = cat.agg(
        F.count_distinct("file_path").alias("total_files"),
        F.count_distinct(F.when(F.col("status") == "ok", F.col("file_path"))).alias("valid_files"),
        F.count(F.when(F.col("usable"), 1)).alias("usable_sheets"),
    )
    return totals.select(
        F.col("total_files").cast("bigint"), F.col("valid_files").cast("bigint"),
        (F.col("total_files") - F.col("valid_files")).cast("bigint").alias("invalid_files"),
        F.col("usable_sheets").cast("bigint"),
    )


def sheet_shape_check(spark: SparkSession, folder: str) -> DataFrame:
    c = Collection.read(spark, folder)
    ok = wb.file_status(c.files).where(F.col("status") == "ok").select("file_path")
    sheets = c.sheets.join(ok, "file_path", "left_semi")
    return sh.shape_check(wb.rows_of(c.rows, sheets), sheets)


SHEET_NAME_TESTS = {
    "is_data": ("eq", "data"), "not_data": ("ne", "data"), "has_data": ("contains", "data"),
    "lacks_data": ("not_contains", "data"), "starts_sheet": ("startswith", "Sheet"), "ends_2": ("endswith", "2"),
}


def name_test(name: F.Column, op: str, keyword: str) -> F.Column:
    """A literal, case-sensitive test of an untrimmed name; an empty keyword keeps every name."""
    if keyword == "":
        return F.lit(True)
    k = F.lit(keyword)
    tests = {"eq": name == k, "ne": name != k, "contains": name.contains(k), "not_contains": ~name.contains(k),
             "startswith": name.startswith(k), "endswith": name.endswith(k)}
    return F.coalesce(tests.get(op, F.lit(True)), F.lit(False))


def filter_sheet_names(spark: SparkSession, folder: str) -> DataFrame:
    sheets = read_table(spark, folder, "workbook_sheets")
    name = F.col("sheet_name")
    return sheets.select(*SHEET, *[name_test(name, op, kw).alias(n) for n, (op, kw) in SHEET_NAME_TESTS.items()])


def sanitize_sheet_names(spark: SparkSession, folder: str) -> DataFrame:
    sheets = read_table(spark, folder, "workbook_sheets")
    return sheets.select(*SHEET, sanitize_sheet_name("sheet_name").alias("safe_name"))


MERGE_SEPARATOR = "》"


def merge_names(usable: DataFrame) -> DataFrame:
    """Target sheet names for merging every usable sheet into one workbook."""
    per_file = usable.groupBy("file_path").agg(F.count(F.lit(1)).alias("_n"))
    base = file_base_name("file_path")
    raw = F.when(F.col("_n") == 1, base).otherwise(F.concat(base, F.lit(MERGE_SEPARATOR), F.col("sheet_name")))
    named = usable.join(per_file, "file_path").select(*SHEET, sanitize_sheet_name(raw).alias("safe"))
    return sh.unique_names(named)


def unique_sheet_names(spark: SparkSession, folder: str) -> DataFrame:
    return merge_names(Collection.read(spark, folder).usable())


def auto_column_names(spark: SparkSession, folder: str) -> DataFrame:
    rows = read_table(spark, folder, "sheet_rows")
    widths = rows.groupBy(*SHEET).agg(F.max(F.size("cells")).alias("width")).where(F.col("width") > 0)
    named = widths.select(*SHEET, auto_names("sheet_idx", F.col("width")).alias("names"))
    return named.select(*SHEET, F.posexplode("names").alias("position", "name")).select(
        *SHEET, (F.col("position") + 1).cast("int").alias("position"), "name")


def _cleaned(c: Collection) -> DataFrame:
    return sh.clean_sheets(c.usable_rows())


def promote_header(spark: SparkSession, folder: str) -> DataFrame:
    heads = sh.promote_header(_cleaned(Collection.read(spark, folder)))
    return heads.select(*SHEET, F.posexplode("names").alias("position", "name")).select(
        *SHEET, (F.col("position") + 1).cast("int").alias("position"), "name")


def scan_sheet(spark: SparkSession, folder: str) -> DataFrame:
    c = Collection.read(spark, folder)
    first = c.usable().groupBy("file_path").agg(F.min("sheet_idx").alias("sheet_idx"))
    cleaned = sh.clean_sheets(wb.rows_of(c.rows, first))
    head = sh.first_row_per_sheet(cleaned).select(*SHEET, "header_row")
    return cleaned.join(head, SHEET).where(F.col("row_idx") > F.col("header_row")).select(*ROW, "cells")


def scan_column_distinct(spark: SparkSession, folder: str) -> DataFrame:
    data = Collection.read(spark, folder).data().where(wb.has_column("city"))
    v = ztrim(wb.cell("city"))
    vals = data.select(*SHEET, "row_idx", v.alias("value")).where(F.col("value").isNotNull() & (F.col("value") != ""))
    return vals.groupBy(*SHEET, "value").agg(F.min("row_idx").alias("first_row_idx"))


def scan_filtered_rows(spark: SparkSession, folder: str) -> DataFrame:
    data = Collection.read(spark, folder).data().where(wb.has_column("name") & wb.has_column("age"))
    numbered = with_position(data, ROW, "_g")
    firsts = numbered.groupBy(*SHEET).agg(F.min("_g").alias("_f"))
    keep = condition(wb.cell("age"), "gte", "30")
    return numbered.join(firsts, SHEET).where(keep).select(
        *SHEET, (F.col("_g") - F.col("_f") + 1).cast("bigint").alias("row_no"),
        wb.cell("name").alias("name"), wb.cell("age").alias("age"))


def project_used_columns(spark: SparkSession, folder: str) -> DataFrame:
    c = Collection.read(spark, folder)
    return sh.used_columns(wb.headers(c.usable_rows()), "id", ["age"])


def fill_placeholder(spark: SparkSession, folder: str) -> DataFrame:
    data = Collection.read(spark, folder).data()
    return data.select(*ROW, sh.with_placeholders(data).alias("cells"))


def _tests(spark: SparkSession, folder: str, needed: list[str], column: str, tests: dict) -> DataFrame:
    data = Collection.read(spark, folder).data()
    for n in needed:
        data = data.where(wb.has_column(n))
    c = wb.cell(column)
    return data.select(*ROW, *[condition(c, *args).alias(name) for name, args in tests.items()])


def filter_compare(spark: SparkSession, folder: str) -> DataFrame:
    return _tests(spark, folder, ["age"], "age", {
        "eq_7": ("eq", "7"), "ne_30": ("ne", "30"), "gt_m": ("gt", "m"),
        "gte_45": ("gte", "45"), "lt_18": ("lt", "18"), "lte_30": ("lte", "30")})


def filter_substring(spark: SparkSession, folder: str) -> DataFrame:
    return _tests(spark, folder, ["name"], "name", {
        "has_a": ("contains", "a"), "lacks_A": ("not_contains", "A"),
        "starts_Ka": ("startswith", "Ka"), "ends_ren": ("endswith", "ren")})


def filter_empty(spark: SparkSession, folder: str) -> DataFrame:
    return _tests(spark, folder, ["age"], "age", {"is_empty": ("is_empty",), "not_empty": ("not_empty",)})


def filter_length(spark: SparkSession, folder: str) -> DataFrame:
    return _tests(spark, folder, ["name"], "name", {
        "len_eq_5": ("len_eq", "5"), "len_gt_10": ("len_gt", "10"), "len_lt_3": ("len_lt", "3")})


def filter_in_list(spark: SparkSession, folder: str) -> DataFrame:
    return _tests(spark, folder, ["age"], "age", {"in_list": ("in", "7, 30,45"), "not_in_list": ("not_in", "7, 30,45")})


def filter_between(spark: SparkSession, folder: str) -> DataFrame:
    data = Collection.read(spark, folder).data().where(wb.has_column("age") & wb.has_column("name"))
    return data.select(*ROW, condition(wb.cell("age"), "between", "18~30").alias("age_18_30"),
                       condition(wb.cell("name"), "between", "A~M").alias("name_A_M"))


GROUPS = [
    [Cond("age", "gte", "30"), Cond("city", "contains", "moor")],
    [Cond("name", "startswith", "Ka")],
]


def filter_groups(spark: SparkSession, folder: str) -> DataFrame:
    data = Collection.read(spark, folder).data()
    for n in ("age", "city", "name"):
        data = data.where(wb.has_column(n))
    return data.where(groups_filter(GROUPS, lambda n: wb.cell(n))).select(*ROW)


EXPORT_FILTER = [[Cond("age", "gte", "7")]]


def sheet_filter_export(spark: SparkSession, folder: str) -> DataFrame:
    data = sh.filter_rows(Collection.read(spark, folder).data(), EXPORT_FILTER)
    return data.select(*ROW, sh.with_placeholders(data).alias("cells"))


def _joined(spark: SparkSession, folder: str, how: str) -> DataFrame:
    c = Collection.read(spark, folder)
    data = sh.filter_rows(c.data(), EXPORT_FILTER)
    return sh.join_sheets(data, wb.headers(c.usable_rows()), c.sheets, "id", how)


def sheets_inner_join(spark: SparkSession, folder: str) -> DataFrame:
    return _joined(spark, folder, "inner")


def sheets_left_join(spark: SparkSession, folder: str) -> DataFrame:
    return _joined(spark, folder, "left")


def _multi_sheet(c: Collection) -> tuple[DataFrame, DataFrame]:
    """Data rows and headers of usable sheets in workbooks with at least two of them."""
    usable = c.usable()
    multi = usable.groupBy("file_path").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    chosen = usable.join(multi.select("file_path"), "file_path", "left_semi")
    rows = wb.rows_of(c.rows, chosen)
    return wb.data_rows(rows), wb.headers(rows)


def sheets_concat_all(spark: SparkSession, folder: str) -> DataFrame:
    c = Collection.read(spark, folder)
    data, heads = _multi_sheet(c)
    names = sh.union_names(heads, ["file_path"]).withColumnRenamed("file_path", "_fp")
    kept = sh.dedup_within_sheet(data).join(names, F.col("file_path") == F.col("_fp"))
    kept = kept.join(c.sheets.select(*SHEET, F.col("sheet_name").alias("source_sheet")), SHEET)
    return kept.select("file_path", "source_sheet", "sheet_idx", "row_idx", "names",
                       sh.aligned_cells(F.col("names")).alias("cells"))


def common_names(heads: DataFrame) -> DataFrame:
    """Per workbook: names in every sheet's header, in the first sheet's order."""
    n_sheets = heads.groupBy("file_path").agg(F.count(F.lit(1)).alias("_n"))
    exploded = heads.select("file_path", "sheet_idx", F.posexplode("header").alias("_p", "_name")) \
        .where(F.col("_name").isNotNull())
    per_name = exploded.groupBy("file_path", "_name").agg(
        F.count_distinct("sheet_idx").alias("_in"), F.min(F.struct("sheet_idx", "_p")).alias("_at"))
    first = heads.groupBy("file_path").agg(F.min("sheet_idx").alias("_first"))
    common = per_name.join(n_sheets, "file_path").join(first, "file_path") \
        .where((F.col("_in") == F.col("_n")) & (F.col("_at.sheet_idx") == F.col("_first")))
    return common.groupBy("file_path").agg(
        F.transform(F.array_sort(F.collect_list(F.struct(F.col("_at._p").alias("p"), F.col("_name").alias("n")))),
                    lambda s: s["n"]).alias("names"))


def sheets_concat_common(spark: SparkSession, folder: str) -> DataFrame:
    c = Collection.read(spark, folder)
    data, heads = _multi_sheet(c)
    names = common_names(heads)
    rows = data.join(names, "file_path").select(
        *ROW, "names", F.transform(sh.aligned_cells(F.col("names"), fill=None), lambda x: clean_cell(x)).alias("cells"))
    rows = rows.where(F.exists("cells", lambda x: x != ""))
    kept = rows.groupBy("file_path", "names", "cells").agg(F.min(F.struct("sheet_idx", "row_idx")).alias("_at"))
    return kept.select("file_path", F.col("_at.sheet_idx").alias("sheet_idx"), F.col("_at.row_idx").alias("row_idx"),
                       "names", "cells")


STACK_SHEET = "data"


def sheets_sharing_no_column(spark: SparkSession, folder: str) -> DataFrame:
    """Workbooks with two or more usable sheets whose headers share no name."""
    c = Collection.read(spark, folder)
    _data, heads = _multi_sheet(c)
    return heads.select("file_path").distinct().join(common_names(heads), "file_path", "left_anti")


def stack_sheets_across_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    return stack_from(Collection.read(spark, folder), STACK_SHEET)


def stack_from(c: Collection, sheet_name: str) -> DataFrame:
    """Usable sheets named exactly ``sheet_name``, stacked on the union of their columns.

    The union of names is small (distinct header names), so it is gathered
    once and attached to every row as a literal.
    """
    chosen = c.usable().where(F.col("sheet_name") == sheet_name)
    rows = wb.rows_of(c.rows, chosen)
    heads = wb.headers(rows)
    union = sh.union_names(heads.withColumn("_all", F.lit(1)), ["_all"]).first()
    names = list(union["names"]) if union else []
    kept = sh.dedup_within_sheet(wb.data_rows(rows))
    names_col = F.array(*[F.lit(n) for n in names]).cast("array<string>")
    return kept.select(*ROW, names_col.alias("names"), sh.aligned_cells(names_col).alias("cells"))


def merge_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of merging every usable sheet into one workbook: target name, cleaned rows, status."""
    return merge_workbooks_from(Collection.read(spark, folder))


def merge_workbooks_from(c: Collection) -> DataFrame:
    usable = c.usable()
    counts = sh.clean_sheets(c.usable_rows()).groupBy(*SHEET).agg(F.count(F.lit(1)).alias("rows"))
    out = merge_names(usable).join(counts, SHEET, "left")
    rows = F.coalesce("rows", F.lit(0)).cast("bigint")
    return out.select(*SHEET, "target_name", rows.alias("rows"),
                      F.when(rows > 0, "merged").otherwise("skipped_empty").alias("status"))


PREVIEW_ROWS = 100


def sheet_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first raw rows of every sheet under positional column names."""
    c = Collection.read(spark, folder)
    ok = wb.file_status(c.files).where(F.col("status") == "ok")
    rows = c.rows.join(ok, "file_path", "left_semi")
    widths = rows.groupBy(*SHEET).agg(F.max(F.size("cells")).alias("_w"))
    return first_rows_of_groups(rows, SHEET, ["row_idx"], PREVIEW_ROWS).join(widths, SHEET).select(
        *ROW, "pos", auto_names("sheet_idx", "_w").alias("names"), wb.pad_cells("cells", F.col("_w"), "").alias("cells"))


EXPORT_GROUPS = [
    [Cond("age", "gte", "30"), Cond("city", "contains", "moor")],
    [Cond("name", "startswith", "Ka"), Cond("age", "lt", "30")],
]


def sheet_filter_export_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every sheet filtered by two groups of conditions, with the key and the filter's columns only."""
    return used_cells(Collection.read(spark, folder), EXPORT_GROUPS, "id")


def used_cells(c: Collection, groups: Sequence[Sequence[Cond]], key: str) -> DataFrame:
    """Filtered data rows with the names and cells of the key and the filter's columns.

    Their positions are found once for each sheet. A sheet with none of them keeps all its columns.
    """
    rows = c.usable_rows()
    heads = sh.used_places(wb.headers(rows), key, [cond.column for group in groups for cond in group])
    data = rows.join(heads, SHEET).where(F.col("row_idx") > F.col("header_row"))
    return sh.filter_rows(data, groups).select(
        *ROW, sh.cells_at("header", "places", None).alias("names"), sh.cells_at("cells", "places").alias("cells"))


SELECTED_SHEETS = ("members", "bills")


def selected_sheets(c: Collection, names: Sequence[str]) -> DataFrame:
    """Catalogue rows of the sheets with one of the given names, usable or not."""
    return c.catalog().where(F.col("sheet_name").isin(*names))


def split_selected_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the chosen sheets as they are written to workbooks of their own."""
    c = Collection.read(spark, folder)
    return auto_named_rows(c, selected_sheets(c, SELECTED_SHEETS).where("usable"))


def auto_named_rows(c: Collection, chosen: DataFrame) -> DataFrame:
    """Cleaned rows of the chosen sheets with positional names and gap-free row numbers."""
    if chosen.isEmpty():
        raise ValueError("no chosen sheet is usable")
    numbered = with_position(sh.clean_sheets(wb.rows_of(c.rows, chosen)), ROW, "_at")
    firsts = numbered.groupBy(*SHEET).agg(F.min("_at").alias("_first"))
    return numbered.join(firsts, SHEET).select(
        *ROW, (F.col("_at") - F.col("_first") + 1).alias("row_no"), auto_names("sheet_idx", F.size("cells")).alias("names"), "cells")


MERGE_KEYWORD = "data"


def merge_workbooks_filtered(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of merging the sheets whose names hold a keyword, first rows as headers."""
    return filtered_merge(Collection.read(spark, folder), F.col("sheet_name").contains(MERGE_KEYWORD))


def filtered_merge(c: Collection, picked: Column) -> DataFrame:
    """Every usable sheet with its target name, data rows and status in a merge of the ``picked`` ones.

    Fails if nothing would be merged.
    """
    usable = stored_table(c.usable().withColumn("_picked", F.coalesce(picked, F.lit(False))), "usable-sheets")
    chosen = usable.where("_picked").drop("_picked")
    counts = sh.clean_sheets(wb.rows_of(c.rows, chosen)).groupBy(*SHEET).agg(F.count("*").alias("_n"))
    n = F.coalesce("_n", F.lit(0))
    status = (F.when(~F.col("_picked"), "filtered_out").when(n == 0, "skipped_empty").when(n == 1, "skipped_header_only")
              .otherwise("merged"))
    manifest = usable.join(merge_names(chosen), SHEET, "left").join(counts, SHEET, "left").select(
        *SHEET, "target_name", F.when(F.col("_picked"), F.greatest(n - 1, F.lit(0))).alias("rows"), status.alias("status"))
    manifest = stored_table(manifest, "merge-manifest")
    if manifest.where("status = 'merged'").isEmpty():
        raise ValueError("no sheet to merge")
    return manifest


def split_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Per usable sheet: its own workbook's name, promoted header and data row count."""
    c = Collection.read(spark, folder)
    usable = c.usable()
    heads = sh.promote_header(sh.clean_sheets(c.usable_rows()))
    out = usable.join(heads, SHEET, "left")
    out_name = F.concat(file_base_name("file_path"), F.lit("-"), F.col("sheet_name"), F.lit(".xlsx"))
    return out.select(
        *SHEET, out_name.alias("out_name"),
        F.coalesce("names", F.array().cast("array<string>")).alias("header"),
        F.coalesce("data_rows", F.lit(0)).cast("bigint").alias("data_rows"),
    )
