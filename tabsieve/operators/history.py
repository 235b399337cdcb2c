"""Numbered versions of records: a new version starts wherever a key's values change."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .order import BLOCK_BITS, with_position


def new_versions(rows: DataFrame, latest: DataFrame, key: str, values: Sequence[str], order: Sequence[str]) -> DataFrame:
    """``(key, version, *values)``: the versions that ``rows``, taken in ``order``, add to each key.

    ``latest`` has the last known version of every key, in the same columns. A row
    starts a version if its values differ from the key's row before it. Rows are
    compared inside blocks; only the last row of each block is carried on to the next
    one, so a key with a large share of all rows is spread over many tasks. The last
    order column is integral.
    """
    *lead, last = order
    block = [key, *lead, "_blk"]
    rows = rows.select(key, *order, F.struct(*values).alias("_state"), F.shiftright(F.col(last).cast("bigint"), BLOCK_BITS).alias("_blk"))
    known = latest.select(key, F.col("version").alias("_known"), F.struct(*values).alias("_known_state"))
    ends = rows.groupBy(*block).agg(F.max_by("_state", last).alias("_end")).join(known, key, "left")
    end_before = F.lag("_end").over(Window.partitionBy(key).orderBy(*lead, "_blk"))
    entries = ends.select(*block, F.coalesce("_known", F.lit(0)).alias("_known"), F.coalesce(end_before, "_known_state").alias("_entry"))
    row_before = F.lag("_state").over(Window.partitionBy(*block).orderBy(last))
    compared = rows.withColumn("_before", row_before).join(entries, block)
    changed = compared.where(~F.coalesce("_before", "_entry").eqNullSafe(F.col("_state"))).drop("_blk", "_before", "_entry")
    placed = with_position(changed, [key, *order], "_at")
    firsts = placed.groupBy(key).agg(F.min("_at").alias("_first"))
    return placed.join(firsts, key).select(key, (F.col("_known") + F.col("_at") - F.col("_first") + 1).alias("version"), "_state.*")
