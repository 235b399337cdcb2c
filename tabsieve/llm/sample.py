"""Bounded samples of labelled rows, on which the classifiers are fitted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEPS = 1 << 40


def bounded_sample(rows: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label at most, chosen by a hash of ``key``.

    The choice depends on the keys alone, so it is the same in every run. Rows
    with a null label or key are left out.
    """
    rows = rows.filter(F.col(label).isNotNull() & F.col(key).isNotNull())
    rate: Column = F.lit(0)
    for value, count in rows.groupBy(label).count().collect():
        rate = F.when(F.col(label) == F.lit(value), F.lit(int(STEPS * min(1.0, per_label / count)))).otherwise(rate)
    return rows.filter(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(STEPS)) < rate)
