"""Deduplication that keeps the first row in input order.

Both forms are aggregates, not windows: the map side collapses repeats before
the shuffle, so a value repeated on a third of all rows costs one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_of_identical(df: DataFrame, values: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per distinct ``values``, carrying the least ``order`` among its copies."""
    first = F.min(F.struct(*order)).alias("_first")
    return df.groupBy(*values).agg(first).select(
        *[F.col(f"_first.{c}").alias(c) for c in order], *values
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """One row per key: the row with the least ``order``, with its other columns."""
    columns = list(columns if columns is not None else df.columns)
    rest = [c for c in columns if c not in keys and c not in order]
    first = F.min(F.struct(*order, *rest)).alias("_first")
    out = df.groupBy(*keys).agg(first)
    picked = {c: F.col(f"_first.{c}").alias(c) for c in [*order, *rest]}
    picked.update({k: F.col(k) for k in keys})
    return out.select(*[picked[c] for c in columns])
