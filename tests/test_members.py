"""Reconciling the member list: typing errors, shared phones and phone numbers of two lists."""

from __future__ import annotations

import itertools

from pyspark.sql import functions as F

from tabsieve.operators.typing_errors import one_edit_apart
from tabsieve.plans.members import phone_groups, run_phone_reconciliation
from tabsieve.session import fresh_dir
from tabsieve.sources.lines import trimmed_fields

from .conftest import lines_df


def edits(word: str, alphabet: str) -> dict[str, str]:
    """Every text one edit away from a word, with the edit."""
    places = range(len(word) + 1)
    found = {word[:i] + c + word[i:]: "insert" for i in places for c in alphabet}
    found |= {word[:i] + word[i + 1:]: "remove" for i in places[:-1]}
    return found | {word[:i] + c + word[i + 1:]: "replace" for i in places[:-1] for c in alphabet if c != word[i]}


def test_one_edit_apart_finds_what_trying_every_edit_finds(spark):
    alphabet = "aä𝒳"
    words = ["".join(w) for n in range(1, 5) for w in itertools.product(alphabet, repeat=n)]
    wrong, right = words[::2], words[1::2]
    found = one_edit_apart(spark.createDataFrame([(w,) for w in wrong], "w string"), spark.createDataFrame([(w,) for w in right], "r string"))
    expected = {(w, r, e) for w in wrong for r, e in edits(w, alphabet).items() if r in set(right)}
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected


def test_forms_of_texts_are_never_broadcast(spark):
    words = spark.createDataFrame([("ab",)], "w string")
    plan = one_edit_apart(words, words)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [form" in plan and "BroadcastHashJoin [form" not in plan


def members(spark, lines):
    return trimmed_fields(lines_df(spark, lines), 5)


# The phone numbers are made up for the tests.
def test_members_are_grouped_through_chains_of_shared_phones(spark):
    phone = lambda n: f"1380000{n:04d}"
    chain = [f"k{i:02d}&&n&&t&&{phone(i + d)}" for i in range(20) for d in (0, 1)]
    rows = members(spark, [*chain, *chain[:3], "solo&&n&&t&&none", "&&n&&t&&" + phone(5), "other&&n&&t&&+86 139-0000-0000", "pair&&n&&t&&13900000000"])
    found = {r["c0"]: (r["group_key"], r["members"]) for r in phone_groups(rows).collect()}
    expected = {f"k{i:02d}": ("k00", 20) for i in range(20)}
    # The number with a country code has 13 digits, so it is none.
    assert found == expected | {"solo": ("solo", 1), "other": ("other", 1), "pair": ("pair", 1)}


def test_no_members_give_no_groups(spark):
    assert phone_groups(members(spark, ["", " && "])).count() == 0


def test_phone_reconciliation_writes_each_status_apart(spark):
    a, b, c = "13800000001", "13800000002", "13800000003"
    rows = members(spark, [f"k1&&n&&t&&{a}", f"k2&&n&&t&&{a[:3]}-{a[3:]}", f"&&n&&t&&{b}", f"k1&&n&&t&&{a}"])
    out = fresh_dir(spark, "phones")
    assert run_phone_reconciliation(rows, lines_df(spark, [a, f" {a} ", c, "word"]), out) == {"both": 1, "members_only": 1, "numbers_only": 1}
    found = {(r["status"], r["value"]) for r in spark.read.text(out).select(F.col("status"), "value").collect()}
    assert found == {("both", f"{a}|2|2"), ("members_only", f"{b}|0|0"), ("numbers_only", f"{c}|0|1")}
