"""Line edits: replace, affixes, case, serial numbers, filters and counts.

Each edit maps a line column to a new one; a chain applies them in order with
no cleaning in between, as the text tool does.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import count_occurrences, unicode_lower, unicode_upper
from .order import with_position

Edit = Callable[[DataFrame], DataFrame]


def _map_line(df: DataFrame, expr: Column, col: str = "line") -> DataFrame:
    return df.withColumn(col, expr)


def replace_text(old: str, new: str, col: str = "line") -> Edit:
    """Every literal occurrence of ``old`` becomes ``new`` (left to right, no overlaps)."""
    if old == "":
        return lambda df: df
    return lambda df: _map_line(df, F.replace(F.col(col), F.lit(old), F.lit(new)), col)


def add_affixes(prefix: str, suffix: str, col: str = "line") -> Edit:
    return lambda df: _map_line(df, F.concat(F.lit(prefix), F.col(col), F.lit(suffix)), col)


def to_upper(col: str = "line") -> Edit:
    return lambda df: _map_line(df, unicode_upper(col), col)


def to_lower(col: str = "line") -> Edit:
    return lambda df: _map_line(df, unicode_lower(col), col)


def add_serial(start: int, order: Sequence[str], col: str = "line") -> Edit:
    """Prefix each line with ``start + k - 1``, k its 1-based position in ``order``."""

    def run(df: DataFrame) -> DataFrame:
        numbered = with_position(df, order, "_k")
        serial = (F.col("_k") + F.lit(start - 1)).cast("string")
        return numbered.withColumn(col, F.concat(serial, F.col(col))).drop("_k")

    return run


def filter_contains(needle: str, col: str = "line") -> Edit:
    """Lines containing ``needle`` literally; an empty needle keeps every line."""
    if needle == "":
        return lambda df: df
    return lambda df: df.where(F.col(col).contains(F.lit(needle)))


def apply_chain(df: DataFrame, edits: Sequence[Edit]) -> DataFrame:
    for edit in edits:
        df = edit(df)
    return df


def count_substrings(df: DataFrame, needles: Sequence[str], col: str = "line") -> DataFrame:
    """Total non-overlapping occurrences of each needle over all rows: one row per needle."""
    sums = [
        F.coalesce(F.sum(count_occurrences(col, n)), F.lit(0)).cast("bigint").alias(f"_n{i}")
        for i, n in enumerate(needles)
    ]
    totals = df.agg(*sums)
    pairs = F.array(*[F.struct(F.lit(n).alias("needle"), F.col(f"_n{i}").alias("occurrences"))
                      for i, n in enumerate(needles)])
    return totals.select(F.inline(pairs))
