"""Joins that stay balanced when one key holds a large share of the rows.

Adaptive execution splits a skewed partition on the side it may replicate
the other for: both sides of an inner join, but only the left side of a left
outer join. ``left_join_hot_right`` covers the remaining case, a left outer
join whose right side has hot keys: those keys' right rows are spread over
``buckets`` salts and their left rows copied once per salt. A hot key always
has right rows, so its left rows need an inner join only and no miss rows
can appear twice; every other key takes the plain left join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key with more right rows than this is treated as hot.
HOT_ROWS = 1_000_000
BUCKETS = 64


def hot_keys(right: DataFrame, keys: Sequence[str], hot_rows: int = HOT_ROWS) -> list[tuple]:
    """Keys with more than ``hot_rows`` right rows; a map-side count, so only hot keys reach the driver."""
    counts = right.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > hot_rows)
    return [tuple(r[k] for k in keys) for r in counts.select(*keys).collect()]


def _is_hot(keys: Sequence[str], hot: list[tuple]) -> F.Column:
    if len(keys) == 1:
        return F.col(keys[0]).isin([h[0] for h in hot])
    return F.struct(*keys).isin([F.struct(*[F.lit(v) for v in h]) for h in hot])


def left_join_hot_right(left: DataFrame, right: DataFrame, keys: Sequence[str],
                        hot_rows: int = HOT_ROWS, buckets: int = BUCKETS,
                        hot: list[tuple] | None = None) -> DataFrame:
    """``left.join(right, keys, "left")`` with hot right keys salted over ``buckets`` tasks.

    ``hot`` may give the hot keys when the caller counted them already.
    """
    keys = list(keys)
    if hot is None:
        hot = hot_keys(right, keys, hot_rows)
    if not hot:
        return left.join(right, keys, "left")
    is_hot = F.coalesce(_is_hot(keys, hot), F.lit(False))
    cold = left.where(~is_hot).join(right.where(~is_hot), keys, "left")
    salted_right = right.where(is_hot).withColumn("_salt", (F.abs(F.xxhash64(*right.columns)) % buckets).cast("int"))
    copied_left = left.where(is_hot).withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    hot_part = copied_left.join(salted_right, [*keys, "_salt"], "inner").drop("_salt")
    return cold.unionByName(hot_part)
