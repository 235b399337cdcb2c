"""Fetching snapshot pages from a failing service, and storing the complete days."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from tabsieve.sources.paged_service import Partition, fetch_pages

GOOD = '{"result":{"items":[{"packed":"1,abcdefghij,Y"}]}}'
EMPTY = '{"result":{"items":[]}}'


def service(replies):
    """A made-up service that refuses the first credential and then gives ``replies`` in turn."""
    asked = []

    def fetch(credential, page, call):
        if credential is None:
            return 401, None
        asked.append(call)
        reply = replies[min(call, len(replies)) - 1]
        if isinstance(reply, Exception):
            raise reply
        return reply

    return Partition(fetch, lambda day, partition: "new", "d", "P1"), asked


@pytest.mark.parametrize("replies, calls, outcome", [
    ([(200, GOOD)], 1, "ok"),
    ([(200, GOOD.replace('"', "&#034;"))], 1, "ok"),
    ([(200, EMPTY), (200, GOOD)], 2, "ok"),
    ([(200, EMPTY)], 2, "failed"),
    ([(503, None), (200, "{}")], 2, "failed"),
    ([(503, "<html>"), (None, None), (200, "<html>"), (429, None), (200, GOOD)], 5, "ok"),
    ([(503, None)], 5, "failed"),
    ([(404, None), (200, GOOD)], 1, "failed"),
    ([(200, "[1]")], 5, "failed"),
    ([TimeoutError(), (200, GOOD)], 2, "ok"),
    ([(403, None), (200, GOOD)], 1, "failed"),
])
def test_outcome_of_a_page(replies, calls, outcome):
    partition, asked = service(replies)
    assert partition.page({}, 5, lambda call: 0)[:2] == (calls, outcome)
    assert asked == list(range(1, calls + 1))


def test_each_partition_renews_its_credential_once(spark):
    def fetch(credential, page, call):
        return (200, GOOD) if credential == page["partition"] else (401, None)

    renewals = spark.sparkContext.accumulator(0)

    def renew(day, partition):
        renewals.add(1)
        return partition

    pages = spark.range(40).select(F.lit("d").alias("day"), F.concat(F.lit("P"), F.col("id") % 4).alias("partition"), F.col("id").cast("int").alias("page"))
    assert {(r["calls"], r["outcome"]) for r in fetch_pages(pages, fetch, renew).collect()} == {(1, "ok")}
    assert renewals.value == 4
