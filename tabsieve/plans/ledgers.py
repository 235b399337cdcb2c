"""Jobs that total amounts over the sheets of many workbooks: sales per store and month, entries per member.

Rows that can't be read are never dropped silently: the totals say how many there
are, or the ``run_*`` jobs write them out with their file, sheet and row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.names import promoted_names
from ..functions.numbers import exact_decimal
from ..operators import sheets as sh
from ..session import stored_table
from ..sinks.text import delimited_text, write_lines
from ..sources.workbooks import SHEET, cell
from .lists import dedup_by_key
from .workbooks import ROW, Collection

# A calendar day; the match ends at the end of the text, not before a last line end.
DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(?![\s\S])"
TOTAL = "decimal(38,4)"


def named_rows(c: Collection, *columns: str) -> DataFrame:
    """Cleaned data rows of the usable sheets that have all the columns, with these as text columns."""
    cleaned = sh.clean_sheets(c.usable_rows())
    heads = sh.first_row_per_sheet(cleaned).select(*SHEET, "header_row", promoted_names("header").alias("names"))
    for name in columns:
        heads = heads.where(F.array_contains("names", name))
    data = cleaned.join(heads, SHEET).where(F.col("row_idx") > F.col("header_row"))
    return data.select(*ROW, *[cell(name, "cells", "names").alias(name) for name in columns])


def sales_rows(c: Collection) -> DataFrame:
    """Rows of the sales sheets with their month and exact quantity and amount; ``good`` tells readable ones."""
    day = F.when(F.col("date").rlike(DAY_PATTERN), F.col("date").try_cast("date"))
    read = named_rows(c, "date", "store", "qty", "amount").select(
        *ROW, "date", "store", F.col("qty").alias("qty_text"), F.col("amount").alias("amount_text"),
        F.when(day.isNotNull(), F.substr("date", F.lit(1), F.lit(7))).alias("month"),
        exact_decimal("qty").alias("qty"), exact_decimal("amount").alias("amount"))
    return read.withColumn("good", F.expr("month IS NOT NULL AND store <> '' AND qty IS NOT NULL AND amount IS NOT NULL"))


def month_totals(rows: DataFrame) -> DataFrame:
    return rows.where("good").groupBy("store", "month").agg(
        F.count("*").alias("sales"), F.sum("qty").cast(TOTAL).alias("qty"), F.sum("amount").cast(TOTAL).alias("amount"))


def store_month_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, quantity and amount of every store and month over all workbooks."""
    return month_totals(sales_rows(Collection.read(spark, folder)))


def run_store_month_sales(c: Collection, out_dir: str) -> dict[str, int]:
    """Write the totals to ``totals`` and the unreadable rows with their place to ``set_aside``; returns both sizes."""
    rows = stored_table(sales_rows(c), "sales-rows")
    totals = month_totals(rows).select("store", "month", delimited_text(["store", "month", "sales", "qty", "amount"], "&&").alias("text"))
    bad = rows.where("NOT good").select(*ROW, delimited_text([*ROW, "date", "store", "qty_text", "amount_text"], "&&").alias("text"))
    return {"totals": write_lines(totals, f"{out_dir}/totals", ["store", "month"], bom=False),
            "set_aside": write_lines(bad, f"{out_dir}/set_aside", ROW, bom=False)}


def ledger_rows(c: Collection) -> DataFrame:
    """Ledger entries of all workbooks with their exact amount, NULL where it can't be read."""
    return named_rows(c, "member_id", "amount").select(
        *ROW, "member_id", F.col("amount").alias("amount_text"), exact_decimal("amount").alias("amount"))


def member_totals(entries: DataFrame, members: DataFrame) -> DataFrame:
    """Entries, unreadable amounts and exact total of each member id; unknown ids are kept.

    ``members`` has one row per ``c0``. Entries are totalled before the join, so a member
    with a large share of them costs one row for each task.
    """
    totals = entries.where("member_id <> ''").groupBy("member_id").agg(
        F.count("*").alias("entries"), F.count_if(F.col("amount").isNull()).alias("bad_amounts"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(TOTAL).alias("total"))
    known = members.select("c0", F.col("c1").alias("name"))
    return totals.join(known, F.col("member_id") == F.col("c0"), "left").select(
        "member_id", F.col("c0").isNotNull().alias("listed"), "name", "entries", "bad_amounts", "total")


def ledger_member_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger totals per member over all workbooks, unknown members included."""
    return member_totals(ledger_rows(Collection.read(spark, folder)), dedup_by_key(spark, folder))


def run_ledger_totals(c: Collection, members: DataFrame, out_dir: str) -> dict[str, int]:
    """Write the totals to ``totals`` and entries without member or readable amount to ``to_mend``; returns both sizes."""
    entries = stored_table(ledger_rows(c), "ledger-rows")
    columns = ["member_id", "listed", "name", "entries", "bad_amounts", "total"]
    shown = [F.coalesce(F.col(x).cast("string"), F.lit("")).alias(x) for x in columns]
    totals = member_totals(entries, members).select(*shown).select("member_id", delimited_text(columns, "&&").alias("text"))
    bad = entries.where("member_id = '' OR amount IS NULL").select(*ROW, delimited_text([*ROW, "member_id", "amount_text"], "&&").alias("text"))
    return {"totals": write_lines(totals, f"{out_dir}/totals", ["member_id"], bom=False),
            "to_mend": write_lines(bad, f"{out_dir}/to_mend", ROW, bom=False)}
