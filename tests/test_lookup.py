"""Phone numbers, salted tokens, snapshot pages and the lookup join."""

from __future__ import annotations

import hashlib
import json

import pytest

from tabsieve.functions.tokens import TOKEN_ALPHABET
from tabsieve.operators import lookup as lk

from .conftest import lines_df

SALT = "demo-salt"


def brute_token(number: str) -> str:
    h = hashlib.md5((number + SALT).encode()).hexdigest()
    return "".join(TOKEN_ALPHABET[int(h[3 * i:3 * i + 3], 16) % 62] for i in range(10))


def test_numbers_are_cleaned_and_deduplicated(spark):
    # Made-up phone numbers for the test.
    df = lines_df(spark, ["100-0000-0001", "10000000001", "10000000002", "+8610000000001", "20000000001",
                          "１0000000003", " ", "1000000000"])
    got = sorted(r["number"] for r in lk.distinct_numbers(df).collect())
    assert got == ["10000000001", "10000000002"]


def test_tokens_match_python_md5(spark):
    numbers = spark.createDataFrame([(n,) for n in ["10000000001", "10000000002", "19999999999"]], "number string")
    got = {r["number"]: r["token"] for r in lk.tokens(numbers, SALT).collect()}
    assert got == {n: brute_token(n) for n in got}
    assert got["10000000001"] == "lsrsSHGIsH"
    assert got["10000000002"] == "3w1widCW8y"


def reply(rid, part, page, body, status=200, fetched="2027-01-01 00:00:00", day="20261231"):
    return (rid, day, part, page, 1, status, fetched, body)


def body(packed, quoted=False):
    text = json.dumps({"result": {"code": "0000", "items": [{"packed": packed, "seq": 1}]}})
    return text.replace('"', "&quot;") if quoted else text


def replies_df(spark, rows):
    return spark.createDataFrame(rows, "reply_id long, day string, partition string, page int, attempt int, "
                                       "status int, fetched_at string, body string") \
        .withColumn("fetched_at", __import__("pyspark.sql.functions", fromlist=["x"]).to_timestamp("fetched_at"))


@pytest.fixture(scope="module")
def areas(spark):
    return spark.createDataFrame([(str(i), f"region_{i}") for i in range(1, 6)], "code string, area_name string")


def full_day(spark, first_packed, quoted=False):
    rows = [reply(1, "P1", 1, body(first_packed, quoted))]
    rows += [reply(10 + i, f"P{i}", 1, body("")) for i in range(2, 9)]
    return rows
