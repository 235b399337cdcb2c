"""Jobs on delimited lists and line lists.

The member list is matched against the watch list and compared with an
earlier export of itself. Each function takes a folder of tables and returns
the result as a DataFrame; the ``run_*`` functions also write it out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import compare as cmp
from ..operators import edit, match
from ..operators.order import first_rows, positions_and_total, slice_rows as window_rows, with_position
from ..sources.lines import (
    ORDER,
    clean_lines,
    clean_list,
    field_names,
    load_stats as file_load_stats,
    max_width,
    peek_first_row as file_peek,
    read_lines,
    split_fields,
    trimmed_fields,
)
from ..sources.tables import table_path

MEMBER_FIELDS = 5   # key, name, town, phone, tier
WATCH_FIELDS = 2    # key, tag
LIST_COLUMNS = ["file_path", "line_no", *field_names(MEMBER_FIELDS)]


def _lines(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_lines(spark, table_path(folder, name))


def members(spark: SparkSession, folder: str) -> DataFrame:
    return clean_list(_lines(spark, folder, "member_lines"), MEMBER_FIELDS)


def prior(spark: SparkSession, folder: str) -> DataFrame:
    return clean_list(_lines(spark, folder, "prior_lines"), MEMBER_FIELDS)


def watch(spark: SparkSession, folder: str) -> DataFrame:
    return clean_list(_lines(spark, folder, "watch_lines"), WATCH_FIELDS)


# Trimmed rows with repeats kept. The first row of a key, or of the union of two
# lists, is always the first of its identical copies, so jobs that keep first
# rows read these and skip one shuffle per list.
def members_rows(spark: SparkSession, folder: str) -> DataFrame:
    return trimmed_fields(_lines(spark, folder, "member_lines"), MEMBER_FIELDS)


def prior_rows(spark: SparkSession, folder: str) -> DataFrame:
    return trimmed_fields(_lines(spark, folder, "prior_lines"), MEMBER_FIELDS)


def watch_rows(spark: SparkSession, folder: str) -> DataFrame:
    return trimmed_fields(_lines(spark, folder, "watch_lines"), WATCH_FIELDS)


def member_lines_clean(spark: SparkSession, folder: str) -> DataFrame:
    return clean_lines(_lines(spark, folder, "member_lines"))


# ---- line lists -------------------------------------------------------------

def scan_lines(spark: SparkSession, folder: str) -> DataFrame:
    return member_lines_clean(spark, folder).select(*ORDER, "line")


def load_stats(spark: SparkSession, folder: str) -> DataFrame:
    return file_load_stats(_lines(spark, folder, "member_lines"))


COUNT_NEEDLES = ["ka", "Ka", "&&", "aa", "云"]


def count_substring(spark: SparkSession, folder: str) -> DataFrame:
    return edit.count_substrings(member_lines_clean(spark, folder), COUNT_NEEDLES)


LINE_NEEDLE = "Larkmoor&&"


def filter_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Clean lines holding the needle; the hits are cleaned again as a new source list."""
    hits = edit.filter_contains(LINE_NEEDLE)(member_lines_clean(spark, folder))
    return clean_lines(hits).select(*ORDER, "line")


def replace_text(spark: SparkSession, folder: str) -> DataFrame:
    return edit.replace_text("&&", ", ")(member_lines_clean(spark, folder)).select(*ORDER, "line")


def add_affixes(spark: SparkSession, folder: str) -> DataFrame:
    return edit.add_affixes("[", "]")(member_lines_clean(spark, folder)).select(*ORDER, "line")


def to_upper(spark: SparkSession, folder: str) -> DataFrame:
    return edit.to_upper()(member_lines_clean(spark, folder)).select(*ORDER, "line")


def to_lower(spark: SparkSession, folder: str) -> DataFrame:
    return edit.to_lower()(member_lines_clean(spark, folder)).select(*ORDER, "line")


def add_serial(spark: SparkSession, folder: str) -> DataFrame:
    return edit.add_serial(1000, ORDER)(member_lines_clean(spark, folder)).select(*ORDER, "line")


EXPORT_CHAIN = [
    edit.replace_text("&&", "|"),
    edit.to_upper(),
    edit.add_affixes("<", ">"),
    edit.add_serial(1, ORDER),
]


def line_edit_export(spark: SparkSession, folder: str) -> DataFrame:
    return edit.apply_chain(member_lines_clean(spark, folder), EXPORT_CHAIN).select(*ORDER, "line")


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    return first_rows(member_lines_clean(spark, folder), ORDER, 100).select("pos", *ORDER, "line")


def slice_rows(spark: SparkSession, folder: str) -> DataFrame:
    return window_rows(member_lines_clean(spark, folder), ORDER, 200, 300).select("pos", *ORDER, "line")


def peek_first_row(spark: SparkSession, folder: str) -> DataFrame:
    return file_peek(_lines(spark, folder, "member_lines"))


# ---- delimited lists --------------------------------------------------------

def clean_rows(spark: SparkSession, folder: str) -> DataFrame:
    return members(spark, folder).select(*LIST_COLUMNS)


def scan_delimited(spark: SparkSession, folder: str) -> DataFrame:
    lines = _lines(spark, folder, "member_lines")
    return split_fields(lines, max_width(lines))


def row_ordinal(spark: SparkSession, folder: str) -> DataFrame:
    rows = trimmed_fields(_lines(spark, folder, "member_lines"), MEMBER_FIELDS)
    return with_position(rows, ORDER, "row_no").select(*ORDER, "row_no")


def dedup_by_key(spark: SparkSession, folder: str) -> DataFrame:
    from ..operators.clean import first_per_key

    m = members_rows(spark, folder).where(F.col("c0") != "")
    return first_per_key(m, ["c0"], ORDER, LIST_COLUMNS)


def _parts(rows: DataFrame, size: int | None = None, parts: int | None = None) -> DataFrame:
    """Consecutive parts of ``size`` rows, or of ``ceil(total / parts)`` rows."""
    numbered, total = positions_and_total(rows, ORDER, "_k")
    if size is None:
        size = rows_per_part(total, parts or 1)
    if size < 1:
        raise ValueError("rows per part must be at least 1")
    part = F.floor((F.col("_k") - 1) / size) + 1
    text = F.concat_ws("&&", *[F.col(c) for c in field_names(MEMBER_FIELDS)])
    return numbered.select(
        part.cast("int").alias("part"),
        (F.col("_k") - (part - 1) * size).cast("bigint").alias("part_row"),
        *ORDER,
        text.alias("text"),
    )


def list_split_by_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _parts(members(spark, folder), size=1000)


def rows_per_part(total: int, parts: int) -> int:
    if parts < 1:
        raise ValueError("parts must be at least 1")
    return max(1, -(-total // parts))


def list_split_into_parts(spark: SparkSession, folder: str) -> DataFrame:
    return _parts(members(spark, folder), parts=7)


# ---- matching ---------------------------------------------------------------

def list_find(spark: SparkSession, folder: str) -> DataFrame:
    return match.find(members(spark, folder), watch(spark, folder)).select(*LIST_COLUMNS)


def list_remove(spark: SparkSession, folder: str) -> DataFrame:
    return match.remove(members(spark, folder), watch(spark, folder)).select(*LIST_COLUMNS)


B_COLUMNS = ["b_file_path", "b_line_no", "b_c0", "b_c1"]


def list_inner(spark: SparkSession, folder: str) -> DataFrame:
    return match.inner(members(spark, folder), watch(spark, folder)).select(*LIST_COLUMNS, *B_COLUMNS)


def list_left(spark: SparkSession, folder: str) -> DataFrame:
    return match.left(members(spark, folder), watch_rows(spark, folder)).select(*LIST_COLUMNS, "b_c0", "b_c1")


def contains_find(spark: SparkSession, folder: str) -> DataFrame:
    return match.contains_find(members(spark, folder), watch(spark, folder)).select(*LIST_COLUMNS)


def contains_remove(spark: SparkSession, folder: str) -> DataFrame:
    return match.contains_remove(members(spark, folder), watch(spark, folder)).select(*LIST_COLUMNS)


def contains_inner(spark: SparkSession, folder: str) -> DataFrame:
    return match.contains_inner(members(spark, folder), watch(spark, folder)).select(*LIST_COLUMNS, *B_COLUMNS)


def contains_left(spark: SparkSession, folder: str) -> DataFrame:
    return match.contains_left(members(spark, folder), watch(spark, folder)).select(*LIST_COLUMNS, *B_COLUMNS)


# ---- comparison -------------------------------------------------------------

COMPARE_COLUMNS = ["status", *LIST_COLUMNS]
FIELDS = field_names(MEMBER_FIELDS)

COMPARE_MODES = {
    "single_key": dict(a_keys=["c0"], drop_blank_key=True),
    "multi_key": dict(a_keys=["c0", "c3"]),
    "whole_row": dict(a_keys=FIELDS),
    "ignore_columns": dict(a_keys=[c for c in FIELDS if c != "c4"]),
}


def compare_lists(a: DataFrame, b: DataFrame, mode: str) -> DataFrame:
    if mode in ("whole_row", "ignore_columns"):
        cmp.check_same_width([c for c in a.columns if c.startswith("c")],
                             [c for c in b.columns if c.startswith("c")])
    return cmp.compare(a, b, **COMPARE_MODES[mode]).select(*COMPARE_COLUMNS)


def list_compare_single_key(spark: SparkSession, folder: str) -> DataFrame:
    return compare_lists(members_rows(spark, folder), prior_rows(spark, folder), "single_key")


def list_compare_multi_key(spark: SparkSession, folder: str) -> DataFrame:
    return compare_lists(members_rows(spark, folder), prior_rows(spark, folder), "multi_key")


def list_compare_whole_row(spark: SparkSession, folder: str) -> DataFrame:
    return compare_lists(members_rows(spark, folder), prior_rows(spark, folder), "whole_row")


def list_compare_ignore_columns(spark: SparkSession, folder: str) -> DataFrame:
    return compare_lists(members_rows(spark, folder), prior_rows(spark, folder), "ignore_columns")


def compare_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes of the three parts of every comparison."""
    def key(a_keys: list[str], drop_blank_key: bool = False) -> Column:
        found = F.array(*a_keys)
        return F.when(F.col(a_keys[0]) != "", found) if drop_blank_key else found

    keys = {mode: key(**options) for mode, options in COMPARE_MODES.items()}
    return cmp.key_status_counts(members_rows(spark, folder), prior_rows(spark, folder), keys)


def list_union(spark: SparkSession, folder: str) -> DataFrame:
    a, b = members_rows(spark, folder), prior_rows(spark, folder)
    return cmp.union_distinct(a, b, FIELDS).select("side", *LIST_COLUMNS)


# Sketch precision: 2^16 registers give about 0.4% relative error.
SKETCH_LG_K = 16


def approx_list_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct keys of each list and of both, from mergeable HLL sketches (no shuffle of keys)."""
    a = members_rows(spark, folder).where(F.col("c0") != "").select("c0")
    b = prior_rows(spark, folder).where(F.col("c0") != "").select("c0")
    sa = a.agg(F.hll_sketch_agg("c0", SKETCH_LG_K).alias("s"))
    sb = b.agg(F.hll_sketch_agg("c0", SKETCH_LG_K).alias("s"))
    both = sa.select(F.lit(1).alias("_j"), F.col("s").alias("sa")).join(
        sb.select(F.lit(1).alias("_j"), F.col("s").alias("sb")), "_j"
    )
    est_a = F.hll_sketch_estimate("sa").cast("double")
    est_b = F.hll_sketch_estimate("sb").cast("double")
    est_u = F.hll_sketch_estimate(F.hll_union("sa", "sb")).cast("double")
    overlap = F.greatest(F.lit(0.0), F.least(est_a + est_b - est_u, F.least(est_a, est_b)))
    return both.select(est_a.alias("a_keys"), est_b.alias("b_keys"), overlap.alias("both_keys"))


MEMBER_FIELD_NAMES = {"c1": "name", "c2": "town", "c3": "phone", "c4": "tier"}


def list_field_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each field of a member that changed since the earlier export, with its old and new value."""
    return cmp.field_changes(prior_rows(spark, folder), members_rows(spark, folder), "c0", MEMBER_FIELD_NAMES)
