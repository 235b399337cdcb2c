"""Tagging phone numbers with the area and flag of their salted token."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip_whitespace
from ..functions.tokens import normalize_mobile, salted_token

UNMATCHED = "unmatched"


def number_candidates(lines: DataFrame, col: str = "line") -> DataFrame:
    """Trimmed, non-blank lines with their normalised number (NULL when invalid)."""
    t = strip_whitespace(col)
    return lines.select("*", t.alias("_t")).where(F.col("_t") != "").withColumn("number", normalize_mobile("_t"))


def distinct_numbers(lines: DataFrame, col: str = "line") -> DataFrame:
    """Each distinct valid number once."""
    return number_candidates(lines, col).where(F.col("number").isNotNull()).select("number").distinct()


def tokens(numbers: DataFrame, salt: str) -> DataFrame:
    return numbers.select("number", salted_token("number", salt).alias("token"))


def tag_numbers(numbers: DataFrame, records: DataFrame, area_codes: DataFrame, salt: str,
                unmatched: str = UNMATCHED) -> DataFrame:
    """``(mobile, region, flag, matched)``: one row per matching record, or one miss row.

    Records are joined on the token (repeated tokens fan out); area codes are
    a small lookup table that Spark broadcasts on its own size estimate.
    """
    names = area_codes.select(F.col("code").alias("area"), F.col("area_name"))
    recs = records.select("token", "area", "flag").join(names, "area", "left")
    tagged = tokens(numbers, salt).join(recs, "token", "left")
    hit = F.col("flag").isNotNull()
    return tagged.select(
        F.col("number").alias("mobile"),
        F.when(hit, F.coalesce("area_name", F.lit(unmatched))).otherwise(F.lit(unmatched)).alias("region"),
        F.when(hit, F.col("flag")).otherwise(F.lit("N")).alias("flag"),
        hit.alias("matched"),
    )


def lookup_counts(lines: DataFrame, records: DataFrame, salt: str, col: str = "line") -> DataFrame:
    """Input lines, valid numbers, duplicates, distinct numbers and matched numbers.

    Equal trimmed lines count once. Lines are grouped by their number (NULL
    for invalid ones), each number's token is checked against the distinct
    record tokens, and one aggregate gives all five counts.
    """
    cand = number_candidates(lines, col).select("_t", "number").distinct()
    per_number = cand.groupBy("number").agg(F.count(F.lit(1)).alias("_lines"))
    known = records.select("token").distinct().withColumn("_hit", F.lit(True))
    marked = per_number.withColumn("token", F.when(F.col("number").isNotNull(), salted_token("number", salt))) \
        .join(known, "token", "left")
    valid = F.col("number").isNotNull()
    counts = marked.agg(
        F.sum("_lines").alias("input_lines"),
        F.sum(F.when(valid, F.col("_lines"))).alias("valid_numbers"),
        F.count("number").alias("distinct_numbers"),
        F.count(F.when(valid & F.col("_hit"), 1)).alias("matched"),
    )
    return counts.select(
        F.coalesce("input_lines", F.lit(0)).cast("bigint").alias("input_lines"),
        F.coalesce("valid_numbers", F.lit(0)).cast("bigint").alias("valid_numbers"),
        (F.coalesce("valid_numbers", F.lit(0)) - F.col("distinct_numbers")).cast("bigint").alias("duplicates"),
        F.col("distinct_numbers").cast("bigint"),
        F.col("matched").cast("bigint"),
    )


def token_flags(records: DataFrame, *groups: str) -> DataFrame:
    """One row per token: ``flag`` is Y if any of its records has Y, else N. ``groups`` keep e.g. days apart."""
    return records.groupBy("token", *groups).agg(F.max("flag").alias("flag"))


def flag_rows(rows: DataFrame, number: str, records: DataFrame, salt: str) -> DataFrame:
    """Every row of a list with ``flag`` and ``matched`` from the records of its ``number``.

    Tokens are reduced to one flag each first, so no row is doubled. Rows without a
    number, which can be most of a list, don't take part in the join; they are unmatched
    like numbers without a record, and unmatched rows have the flag N.
    """
    with_number = rows.where(F.col(number).isNotNull()).withColumn("_token", salted_token(number, salt))
    flags = token_flags(records).select(F.col("token").alias("_token"), F.col("flag").alias("_flag"))
    found = with_number.join(flags, "_token", "left").drop("_token")
    return found.unionByName(rows.where(F.col(number).isNull()).withColumn("_flag", F.lit(None).cast("string"))).select(
        *rows.columns, F.coalesce("_flag", F.lit("N")).alias("flag"), F.col("_flag").isNotNull().alias("matched"))


ABSENT = "absent"


def flag_changes(numbers: DataFrame, old: DataFrame, new: DataFrame, salt: str) -> DataFrame:
    """``(mobile, old_flag, new_flag)`` of the numbers whose flag differs between two sets of records.

    A number without records is ``absent``. Both sets are reduced to one row per token
    together, and only tokens that changed are looked up.
    """
    days = token_flags(old.withColumn("_day", F.lit(0)).unionByName(new.withColumn("_day", F.lit(1))), "_day")
    flag = lambda day: F.coalesce(F.max(F.when(F.col("_day") == day, F.col("flag"))), F.lit(ABSENT))
    changed = days.groupBy("token").agg(flag(0).alias("old_flag"), flag(1).alias("new_flag")).where("old_flag <> new_flag")
    return tokens(numbers, salt).join(changed, "token").select(F.col("number").alias("mobile"), "old_flag", "new_flag")
