"""Matching two cleaned lists by key: exact and substring, as semi, anti, inner and left joins.

A is the list being matched, B the list matched against. Blank B keys are dropped
first, so a blank A key never matches. Results keep A's ``(file_path, line_no)``
so a sink can restore A's order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored_table
from .clean import first_per_key

ORDER = ("file_path", "line_no")

# Substring keys are indexed by their first GRAM characters.
GRAM = 8


def _b_keys(b: DataFrame, key: str) -> DataFrame:
    return b.where(F.col(key) != "").select(F.col(key).alias("_bk")).distinct()


def find(a: DataFrame, b: DataFrame, a_key: str = "c0", b_key: str = "c0") -> DataFrame:
    """A rows whose key is among B's non-blank keys."""
    keys = _b_keys(b, b_key)
    return a.join(keys, F.col(a_key) == F.col("_bk"), "left_semi")


def remove(a: DataFrame, b: DataFrame, a_key: str = "c0", b_key: str = "c0") -> DataFrame:
    """A rows whose key is not among B's non-blank keys (blank A keys stay)."""
    keys = _b_keys(b, b_key)
    return a.join(keys, F.col(a_key) == F.col("_bk"), "left_anti")


def prefixed(b: DataFrame, prefix: str = "b_") -> DataFrame:
    return b.select(*[F.col(c).alias(prefix + c) for c in b.columns])


def inner(a: DataFrame, b: DataFrame, a_key: str = "c0", b_key: str = "c0") -> DataFrame:
    """Every (A row, B row) pair with equal non-blank keys; fans out on repeats."""
    bp = prefixed(b.where(F.col(b_key) != ""))
    return a.join(bp, F.col(a_key) == F.col("b_" + b_key), "inner")


def left(
    a: DataFrame, b: DataFrame, a_key: str = "c0", b_key: str = "c0", order: Sequence[str] = ORDER
) -> DataFrame:
    """Each A row with the first B row of its key (by B's order); B's fields '' on a miss."""
    b_first = first_per_key(b.where(F.col(b_key) != ""), [b_key], order)
    fields = [c for c in b.columns if c not in order]
    bp = b_first.select(*[F.col(c).alias("b_" + c) for c in fields])
    joined = a.join(bp, F.col(a_key) == F.col("b_" + b_key), "left")
    return joined.select(*a.columns, *[F.coalesce(F.col("b_" + c), F.lit("")).alias("b_" + c) for c in fields])


def _grams(col: str, n: int) -> F.Column:
    """All substrings of length ``n`` of ``col`` (none when it is shorter)."""
    c = F.col(col)

    def gram_at(i):
        return F.substr(c, i, F.lit(n))

    return F.filter(F.transform(F.sequence(F.lit(1), F.greatest(F.length(c) - F.lit(n) + 1, F.lit(1))), gram_at),
                    lambda g: F.length(g) == n)


def substring_key_pairs(a_keys: DataFrame, b_keys: DataFrame, gram: int = GRAM) -> DataFrame:
    """Pairs ``(_ak, _bk)`` of distinct keys where ``_bk`` is a substring of ``_ak``.

    A B key shorter than ``gram`` is indexed by itself; a longer one by its
    rarest ``gram``-character substring among all B keys, so keys sharing a
    common prefix do not pile onto one index entry. Each A key is cut into all
    its substrings of the indexed lengths, equi-joined with the index and
    confirmed with ``contains``. Every substring of a contained key is a
    substring of the container, so this is exact; its cost follows the number
    of grams rather than rows(A) x rows(B).
    """
    long_keys = b_keys.where(F.length("_bk") >= gram)
    b_grams = long_keys.select("_bk", F.explode(F.array_distinct(_grams("_bk", gram))).alias("_g"))
    freq = b_grams.groupBy("_g").agg(F.count(F.lit(1)).alias("_f"))
    rarest = b_grams.join(freq, "_g").groupBy("_bk").agg(F.min_by("_g", F.struct("_f", "_g")).alias("_g"))
    short = b_keys.where(F.length("_bk") < gram).select("_bk", F.col("_bk").alias("_g"))
    index = stored_table(rarest.select("_bk", "_g").unionByName(short).withColumn("_gl", F.length("_g")),
                         "substring-index")
    lengths = sorted(r[0] for r in index.select("_gl").distinct().collect())
    if not lengths:
        return a_keys.select("_ak", F.lit(None).cast("string").alias("_bk")).limit(0)
    per_length = [_grams("_ak", n) for n in lengths]
    grams = a_keys.select("_ak", F.explode(F.array_distinct(F.flatten(F.array(*per_length)))).alias("_g"))
    hits = grams.join(index, "_g").where(F.col("_ak").contains(F.col("_bk")))
    return hits.select("_ak", "_bk").distinct()


def _contains_pairs(a: DataFrame, b: DataFrame, a_key: str, b_key: str) -> DataFrame:
    a_keys = a.where(F.col(a_key) != "").select(F.col(a_key).alias("_ak")).distinct()
    return substring_key_pairs(a_keys, _b_keys(b, b_key))


def contains_find(a: DataFrame, b: DataFrame, a_key: str = "c0", b_key: str = "c0") -> DataFrame:
    """A rows whose key contains some non-blank B key, once each."""
    hit = _contains_pairs(a, b, a_key, b_key).select("_ak").distinct()
    return a.join(hit, F.col(a_key) == F.col("_ak"), "left_semi")


def contains_remove(a: DataFrame, b: DataFrame, a_key: str = "c0", b_key: str = "c0") -> DataFrame:
    """A rows whose key contains no non-blank B key."""
    hit = _contains_pairs(a, b, a_key, b_key).select("_ak").distinct()
    return a.join(hit, F.col(a_key) == F.col("_ak"), "left_anti")


def _contains_partners(a: DataFrame, b: DataFrame, a_key: str, b_key: str) -> DataFrame:
    pairs = _contains_pairs(a, b, a_key, b_key)
    bp = prefixed(b.where(F.col(b_key) != ""))
    return pairs.join(bp, F.col("_bk") == F.col("b_" + b_key)).drop("_bk")


def contains_inner(a: DataFrame, b: DataFrame, a_key: str = "c0", b_key: str = "c0") -> DataFrame:
    """Every (A row, B row) pair where B's key is a substring of A's."""
    partners = _contains_partners(a, b, a_key, b_key)
    return a.join(partners, F.col(a_key) == F.col("_ak")).drop("_ak")


def contains_left(a: DataFrame, b: DataFrame, a_key: str = "c0", b_key: str = "c0",
                  order: Sequence[str] = ORDER) -> DataFrame:
    """``contains_inner`` plus each unmatched A row once, B's order columns NULL and fields ''."""
    partners = _contains_partners(a, b, a_key, b_key)
    joined = a.join(partners, F.col(a_key) == F.col("_ak"), "left").drop("_ak")
    out = []
    for c in b.columns:
        name = "b_" + c
        out.append(F.col(name) if c in order else F.coalesce(F.col(name), F.lit("")).alias(name))
    return joined.select(*a.columns, *out)
