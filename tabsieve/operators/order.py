"""Row order: gap-free positions, first rows and slices, without a one-partition sort.

Input order is an explicit, sortable key such as ``(file_path, line_no)``.
Spark keeps no order between stages, so every ordered result is derived from
that key rather than from the physical row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored_table

# Rows per numbering block; a block is numbered inside one task, so this
# bounds the work any single task does however large one file is.
BLOCK_BITS = 16


def with_position(df: DataFrame, order: Sequence[str], name: str = "pos") -> DataFrame:
    """Add a 1-based, gap-free position in ``order``; the last order column is integral.

    Rows are grouped into blocks by the leading order columns and the last one
    shifted right, which keeps order. Block sizes are counted with a map-side
    aggregate, a running sum over them gives each block's offset, and rows are
    numbered inside their block. No task ever sorts more than one block of data rows.
    """
    return _numbered(df, order, name)[0]


def positions_and_total(df: DataFrame, order: Sequence[str], name: str = "pos") -> tuple[DataFrame, int]:
    """Rows with their position as in ``with_position``, and their number."""
    out, sizes = _numbered(df, order, name)
    return out, int(sizes.agg(F.sum("_n")).first()[0] or 0)


def _numbered(df: DataFrame, order: Sequence[str], name: str) -> tuple[DataFrame, DataFrame]:
    *lead, last = order
    keys = [*lead, "_blk"]
    blocked = df.withColumn("_blk", F.shiftright(F.col(last).cast("bigint"), BLOCK_BITS))
    sizes = _ranged(blocked.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")), keys)
    inside = Window.partitionBy(*keys).orderBy(F.col(last))
    out = (
        blocked.withColumn("_r", F.row_number().over(inside))
        .join(_offsets(sizes, keys), keys)
        .withColumn(name, (F.col("_off") + F.col("_r")).cast("bigint"))
        .drop("_blk", "_off", "_r")
    )
    return out, sizes


def _ranged(sizes: DataFrame, keys: list[str]) -> DataFrame:
    """Block sizes with the number ``_range`` of their key range, stored so that the ranges stay as they are."""
    parts = max(1, sizes.sparkSession.sparkContext.defaultParallelism)
    return stored_table(sizes.repartitionByRange(parts, *keys).withColumn("_range", F.spark_partition_id()), "block-sizes")


def _offsets(sizes: DataFrame, keys: list[str]) -> DataFrame:
    """Rows before each block: those of earlier ranges, and of earlier blocks in its range."""
    before = Window.partitionBy("_range").orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    # One row for each range, and no more ranges than the cluster has cores.
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.groupBy("_range").agg(F.sum("_n").alias("_rows")).select(
        "_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    return (sizes.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
            .join(F.broadcast(starts), "_range").select(*keys, (F.col("_start") + F.col("_before")).alias("_off")))


def first_rows(df: DataFrame, order: Sequence[str], n: int, name: str = "pos") -> DataFrame:
    """The ``n`` first rows in ``order`` with their 1-based position, for previews: a distributed top-n."""
    return df.orderBy(*order).limit(n).withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def first_rows_of_groups(df: DataFrame, groups: Sequence[str], order: Sequence[str], n: int, name: str = "pos") -> DataFrame:
    """The ``n`` first rows of every group in ``order`` with their 1-based position in it.

    Each task drops the rows beyond the first ``n`` of a group before the shuffle, so a
    group's size doesn't matter.
    """
    place = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return df.withColumn(name, place).where(F.col(name) <= n).withColumn(name, F.col(name).cast("bigint"))


def slice_rows(df: DataFrame, order: Sequence[str], offset: int, count: int, name: str = "pos") -> DataFrame:
    """Rows at positions ``offset + 1 .. offset + count`` in ``order``."""
    if offset < 0 or count < 0:
        raise ValueError("offset and count must not be negative")
    return with_position(df, order, name).where(F.col(name).between(offset + 1, offset + count))
