"""Comparing all rows that share a bucket, whatever the size of the bucket.

A hash bucket can hold a large part of a table. Its rows are therefore dealt into
blocks of bounded size, and each pair of blocks is compared in a group of its
own, so every pair of rows meets exactly once and no task holds a whole bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 4096


def block_pairs(entries: DataFrame, bucket: str, row: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Deal bucket entries into groups to compare; buckets of one row are left out.

    Adds ``group`` (rows to compare share it) and ``side``: 0 and 1 for the two blocks
    of a group that compares block with block, null in a group that compares one block
    with itself.
    """
    shared = entries.groupBy(bucket).agg(F.count("*").alias("_rows")).filter("_rows > 1")
    blocks = F.ceil(F.col("_rows") / block_rows)
    own, other = F.col("_own"), F.col("_other")
    return (entries.join(shared, bucket)
            .withColumn("_own", F.pmod(F.xxhash64(row), blocks))
            .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
            .withColumn("group", F.xxhash64(bucket, F.least(own, other), F.greatest(own, other)))
            .withColumn("side", F.when(own != other, (own > other).cast("int")))
            .drop("_rows", "_own", "_other"))


def by_group(entries: DataFrame) -> DataFrame:
    """Bring the rows of each ``group`` together, next to each other."""
    return entries.repartition("group").sortWithinPartitions("group")


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete groups and the first row of each group, from rows sorted by ``group``."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column("group").to_numpy()
        first = int(np.searchsorted(keys, keys[-1]))
        if first or (waiting and waiting[-1].column("group")[-1].as_py() != keys[0]):
            yield started(pa.Table.from_batches([*waiting, batch.slice(0, first)]))
            waiting = []
        waiting.append(batch.slice(first))
    if waiting:
        yield started(pa.Table.from_batches(waiting))


def started(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
    keys = table.column("group").to_numpy()
    return table, np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))


def matrix(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    """Rows of equally long binary values as the rows of a number matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)
