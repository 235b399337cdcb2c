"""Three-way comparison and union of two cleaned lists.

Each side keeps its first row per key; one full outer join on the key then
labels A's rows 'a_only' or 'both' and B's unmatched rows 'b_only'. Because
both sides hold one row per key, the join cannot fan out or skew.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .clean import first_of_identical, first_per_key

ORDER = ("file_path", "line_no")
STATUSES = ("a_only", "both", "b_only")


def check_same_width(a_fields: Sequence[str], b_fields: Sequence[str]) -> None:
    if len(a_fields) != len(b_fields):
        raise ValueError(f"widths differ: {len(a_fields)} and {len(b_fields)} columns")


def compare(
    a: DataFrame,
    b: DataFrame,
    a_keys: Sequence[str],
    b_keys: Sequence[str] | None = None,
    drop_blank_key: bool = False,
    order: Sequence[str] = ORDER,
) -> DataFrame:
    """Rows labelled by ``status``: A's surviving rows 'a_only'/'both', B's others 'b_only'.

    The inputs need not be deduplicated: the first row of a key is the first
    of its identical copies anyway.

    ``b_keys`` pair with ``a_keys`` in order. With ``drop_blank_key`` (single
    column keys), rows whose key is '' are left out on both sides.
    """
    b_keys = list(b_keys or a_keys)
    a_keys = list(a_keys)
    if len(a_keys) != len(b_keys):
        raise ValueError("both sides need the same number of key columns")
    if not a_keys:
        raise ValueError("the key must have at least one column")
    if drop_blank_key:
        if len(a_keys) != 1:
            raise ValueError("blank keys are dropped for one-column keys only")
        a = a.where(F.col(a_keys[0]) != "")
        b = b.where(F.col(b_keys[0]) != "")
    a1 = first_per_key(a, a_keys, order)
    b1 = first_per_key(b, b_keys, order)
    ja = a1.select(*[F.col(c).alias("_a_" + c) for c in a1.columns])
    jb = b1.select(*[F.col(c).alias("_b_" + c) for c in b1.columns])
    cond = [F.col("_a_" + x) == F.col("_b_" + y) for x, y in zip(a_keys, b_keys)]
    joined = ja.join(jb, cond, "full")
    in_a = F.col("_a_" + order[-1]).isNotNull()
    in_b = F.col("_b_" + order[-1]).isNotNull()
    status = F.when(in_a & in_b, "both").when(in_a, "a_only").otherwise("b_only")
    fields = [F.when(in_a, F.col("_a_" + ca)).otherwise(F.col("_b_" + cb)).alias(ca)
              for ca, cb in zip(a1.columns, b1.columns)]
    return joined.select(status.alias("status"), *fields)


def status_counts(labelled: DataFrame) -> DataFrame:
    """Rows per status, all three present even when 0."""
    sums = [F.count(F.when(F.col("status") == s, 1)).cast("bigint").alias(s) for s in STATUSES]
    totals = labelled.agg(*sums)
    pairs = F.array(*[F.struct(F.lit(s).alias("status"), F.col(s).alias("rows")) for s in STATUSES])
    return totals.select(F.inline(pairs))


def key_status_counts(a: DataFrame, b: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """``(mode, status, rows)``: how many keys are in A, in B or in both, for several keys at once.

    ``keys`` names each mode and its key, all of one type; rows with a null key are left out.
    Each key carries one flag for each side through a single aggregate, so nothing is joined.
    """
    keyed = F.array(*[F.struct(F.lit(mode).alias("mode"), key.alias("key")) for mode, key in keys.items()])
    sides = a.select(F.inline(keyed)).withColumn("side", F.lit(1)).unionByName(
        b.select(F.inline(keyed)).withColumn("side", F.lit(2)))
    seen = sides.where("key IS NOT NULL").groupBy("mode", "key").agg(F.bit_or("side").alias("sides"))
    flags = {"a_only": 1, "both": 3, "b_only": 2}
    counts = [F.struct(F.lit(mode).alias("mode"), F.lit(status).alias("status"),
                       F.count_if((F.col("mode") == mode) & (F.col("sides") == flags[status])).alias("rows"))
              for mode in keys for status in STATUSES]
    return seen.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def field_changes(old: DataFrame, new: DataFrame, key: str, fields: Mapping[str, str], order: Sequence[str] = ORDER) -> DataFrame:
    """``(key, field, old_value, new_value)`` for each field that differs between two states of a list.

    ``fields`` gives the reported name of each compared column. Of a key's rows the first
    counts on either side; blank keys and keys of one side only give no row. Both states go
    through one aggregate, so nothing is joined. Fields are texts and not null.
    """
    sides = [side.where(F.col(key) != "").select(F.lit(n).alias("_side"), key, F.struct(*order, *fields).alias("_row"))
             for n, side in enumerate((old, new))]
    before, after = (F.min(F.when(F.col("_side") == n, F.col("_row"))).alias(f"_{n}") for n in (0, 1))
    kept = sides[0].unionByName(sides[1]).groupBy(key).agg(before, after).where("_0 IS NOT NULL AND _1 IS NOT NULL")
    cells = F.array(*[F.struct(F.lit(name).alias("field"), F.col("_0")[c].alias("old_value"), F.col("_1")[c].alias("new_value"))
                      for c, name in fields.items()])
    return kept.select(key, F.inline(F.filter(cells, lambda x: x["old_value"] != x["new_value"])))


def union_distinct(a: DataFrame, b: DataFrame, fields: Sequence[str], order: Sequence[str] = ORDER) -> DataFrame:
    """A then B, keeping the first of identical rows; ``side`` tells which list it came from.

    The inputs need not be deduplicated first.
    """
    fields = list(fields)
    sa = a.select(F.lit("a").alias("side"), *order, *fields)
    sb = b.select(F.lit("b").alias("side"), *order, *fields)
    return first_of_identical(sa.unionByName(sb), fields, ["side", *order])
