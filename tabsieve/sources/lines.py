"""Line lists: one row per line with its file and line number.

A list is a DataFrame ``(file_path, line_no, line)``; its input order is
``(file_path, line_no)``. Readers for text files produce the same shape, so
every list operator works on tables and files alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import any_nonblank, clean_cell, field, split_literal, ztrim
from ..operators.clean import first_of_identical
from ..operators.order import with_position
from ..session import stored_table

ORDER = ("file_path", "line_no")
DEFAULT_SEP = "&&"


def field_names(width: int, prefix: str = "c") -> list[str]:
    return [f"{prefix}{i}" for i in range(width)]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A stored line table ``(file_path, line_no, line)``."""
    return spark.read.parquet(path).select("file_path", "line_no", "line")


def read_text_lines(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """Text files as a line list, numbering lines within each file.

    A line ends at LF, CRLF or CR, or only at ``line_sep`` if given; a terminator at the end
    of a file starts no new line, and a byte-order mark at its start is dropped.
    """
    return _numbered_lines(spark, path, F.col("_metadata.file_path"), line_sep)


def read_line_files(spark: SparkSession, path: str) -> DataFrame:
    """The files of ``sinks.text.write_line_files`` as a line list under the paths of their source files."""
    return _numbered_lines(spark, path, F.col("file_path").cast("string"), None)


def _numbered_lines(spark: SparkSession, path: str, file_path: Column, line_sep: str | None) -> DataFrame:
    """Lines numbered from 1 within each file.

    Spark splits large files; each split's start plus the scan's increasing id restores
    the order of lines inside a file. The ids depend on how files are split, so the scan
    is stored once before it is numbered.
    """
    reader = spark.read if line_sep is None else spark.read.option("lineSep", line_sep)
    raw = reader.text(path).select(
        file_path.alias("file_path"),
        F.col("_metadata.file_block_start").alias("_split_start"),
        F.monotonically_increasing_id().alias("_scan_id"),
        F.col("value").alias("line"),
    )
    ranked = with_position(stored_table(raw, "text-lines"), ["file_path", "_split_start", "_scan_id"], "_pos")
    firsts = ranked.groupBy("file_path").agg(F.min("_pos").alias("_first"))
    return ranked.join(firsts, "file_path").select(
        "file_path", (F.col("_pos") - F.col("_first") + 1).alias("line_no"), "line"
    )


def clean_lines(lines: DataFrame, order: Sequence[str] = ORDER) -> DataFrame:
    """Each whole line trimmed; blank lines dropped; the first of equal lines kept."""
    trimmed = lines.select(*order, ztrim("line").alias("line")).where(F.col("line") != "")
    return first_of_identical(trimmed, ["line"], order)


def split_fields(lines: DataFrame, width: int, sep: str = DEFAULT_SEP, order: Sequence[str] = ORDER) -> DataFrame:
    """Raw positional fields ``c0..``; fields past a line's end are NULL, nothing trimmed."""
    parts = split_literal("line", sep)
    return lines.select(*order, *[field(parts, i).alias(n) for i, n in enumerate(field_names(width))])


def max_width(lines: DataFrame, sep: str = DEFAULT_SEP) -> int:
    """The largest number of fields on any line (one aggregate)."""
    value = lines.agg(F.max(F.size(split_literal("line", sep)))).first()[0]
    return int(value or 0)


def trimmed_fields(lines: DataFrame, width: int, sep: str = DEFAULT_SEP, order: Sequence[str] = ORDER) -> DataFrame:
    """Fields trimmed, missing ones '', rows of only '' dropped; repeats kept."""
    parts = split_literal("line", sep)
    names = field_names(width)
    cells = [clean_cell(field(parts, i)).alias(n) for i, n in enumerate(names)]
    return lines.select(*order, *cells).where(any_nonblank(names))


def clean_list(lines: DataFrame, width: int, sep: str = DEFAULT_SEP, order: Sequence[str] = ORDER) -> DataFrame:
    """A cleaned delimited list: trimmed fields, no blank rows, first of identical rows."""
    return first_of_identical(trimmed_fields(lines, width, sep, order), field_names(width), order)


def load_stats(lines: DataFrame) -> DataFrame:
    """Per file: raw lines, distinct non-blank trimmed lines, and the difference."""
    t = ztrim("line")
    per_file = lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("raw_lines"),
        F.count_distinct(F.when(t != "", t)).alias("kept_lines"),
    )
    return per_file.select(
        "file_path",
        F.col("raw_lines").cast("bigint"),
        F.col("kept_lines").cast("bigint"),
        (F.col("raw_lines") - F.col("kept_lines")).cast("bigint").alias("removed_lines"),
    )


def peek_first_row(lines: DataFrame, sep: str = DEFAULT_SEP) -> DataFrame:
    """Per file, the width and untrimmed fields of its first non-blank line."""
    nonblank = ztrim("line") != ""
    first = lines.groupBy("file_path").agg(
        F.min(F.when(nonblank, F.struct("line_no", "line"))).alias("_first")
    )
    values = F.when(F.col("_first").isNull(), F.array().cast("array<string>")).otherwise(
        split_literal(F.col("_first.line"), sep)
    )
    return first.select("file_path", values.alias("first_values")).select(
        "file_path", F.size("first_values").cast("int").alias("width"), "first_values"
    )
