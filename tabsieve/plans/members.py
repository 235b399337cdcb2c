"""Jobs that reconcile the member list with other lists of the same people.

They compare its phone numbers with a number list, suggest corrections for
watched keys that match no member, and group members that share phones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.tokens import normalize_mobile
from ..operators.components import connected_components
from ..operators.typing_errors import one_edit_apart
from ..session import stored_table
from ..sinks.text import delimited_text, write_lines
from ..sources.lines import read_lines
from ..sources.tables import table_path
from .lists import members_rows, prior_rows, watch_rows

RECONCILED = ("both", "members_only", "numbers_only")


def phone_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Every phone number of the members or of the number list, and where it occurs."""
    return reconciled_phones(members_rows(spark, folder), read_lines(spark, table_path(folder, "number_lines")))


def reconciled_phones(rows: DataFrame, number_lines: DataFrame) -> DataFrame:
    """``(mobile, status, members, lines)``: distinct member keys and list lines of each number.

    ``rows`` are trimmed member rows. Both sides are counted per number before they
    meet, so a number on many lines costs one row for each task.
    """
    held = rows.select(normalize_mobile("c3").alias("mobile"), "c0").where("mobile IS NOT NULL").distinct()
    people = held.groupBy("mobile").agg(F.count_if(F.col("c0") != "").alias("members"), F.lit(0).cast("long").alias("lines"),
                                        F.lit(1).alias("side"))
    listed = number_lines.select(normalize_mobile("line").alias("mobile")).where("mobile IS NOT NULL").groupBy("mobile").agg(
        F.lit(0).cast("long").alias("members"), F.count("*").alias("lines"), F.lit(2).alias("side"))
    sides = F.sum("side")
    status = F.when(sides == 3, "both").when(sides == 1, "members_only").otherwise("numbers_only")
    return people.unionByName(listed).groupBy("mobile").agg(
        status.alias("status"), F.sum("members").alias("members"), F.sum("lines").alias("lines"))


def run_phone_reconciliation(rows: DataFrame, number_lines: DataFrame, out_dir: str) -> dict[str, int]:
    """Write the numbers of each status to a folder ``status=...`` of their own; returns the size of each."""
    found = stored_table(reconciled_phones(rows, number_lines), "reconciled-phones")
    text = delimited_text(["mobile", "members", "lines"], "|")
    write_lines(found.select("status", "mobile", text.alias("text")), out_dir, ["mobile"], bom=False, partition_by="status")
    counts = {r["status"]: r["count"] for r in found.groupBy("status").count().collect()}  # three rows at most
    return {status: counts.get(status, 0) for status in RECONCILED}


def unmatched_key_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Member keys that are one typing error away from a watched key that matches none."""
    known = members_rows(spark, folder).where("c0 <> ''").select("c0").distinct()
    watched = watch_rows(spark, folder).where("c0 <> ''").select("c0").distinct()
    return one_edit_apart(watched.join(known, "c0", "left_anti"), known).select(
        F.col("wrong").alias("watch_key"), F.col("right").alias("member_key"), "edit")


def linked_members(spark: SparkSession, folder: str) -> DataFrame:
    """Every member key of both exports with the group it belongs to through shared phone numbers."""
    return phone_groups(prior_rows(spark, folder).unionByName(members_rows(spark, folder)))


def phone_groups(rows: DataFrame) -> DataFrame:
    """``(c0, group_key, members)``: keys linked by equal numbers, directly or through others.

    ``rows`` are trimmed member rows. Each number links its keys to the least of them
    only, so a number that many members share adds one link for each, not all pairs.
    """
    held = stored_table(rows.where("c0 <> ''").select("c0", normalize_mobile("c3").alias("mobile")).distinct(), "member-phones")
    numbered = held.where("mobile IS NOT NULL")
    least = numbered.groupBy("mobile").agg(F.min("c0").alias("b"))
    groups = connected_components(numbered.join(least, "mobile").select(F.col("c0").alias("a"), "b"))
    keys = held.select("c0").distinct().join(groups, F.col("c0") == F.col("node"), "left").select(
        "c0", F.coalesce("component", "c0").alias("group_key"))
    keys = stored_table(keys, "member-groups")
    return keys.join(keys.groupBy("group_key").agg(F.count("*").alias("members")), "group_key").select("c0", "group_key", "members")
