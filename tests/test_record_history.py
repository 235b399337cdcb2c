"""Versions of records from files that arrive one after another."""

from __future__ import annotations

import itertools

import pytest

from tabsieve.operators import history as versions
from tabsieve.operators import order
from tabsieve.session import fresh_dir
from tabsieve.streaming.record_history import read_history, run_record_history, start_history

from .conftest import lines_df

PAST = ["k&&a", "k&&a&&", "j&&x", " && ", "&&blank key"]
FILES = {"/1": ["k&&a", "k&&b", "new&&1", "k&&a"], "/2": ["k&&a", " k &&a", "j&&x&&y", "j"], "/3": ["k&&c", "j&&"], "/4": [""]}


def expected(lines: list[str]) -> set[tuple]:
    rows = [([p.strip(" ") for p in line.split("&&")] + [""] * 4)[:5] for line in lines]
    found = set()
    for key in {r[0] for r in rows} - {""}:
        states = [state for state, _ in itertools.groupby(tuple(r[1:]) for r in rows if r[0] == key)]
        found |= {(key, n, *state, n == len(states)) for n, state in enumerate(states, 1)}
    return found


@pytest.mark.parametrize("past, per_batch, bits", [(PAST, 1, 16), (PAST, 3, 1), ([], 2, 0)])
def test_versions_survive_a_stop_and_any_grouping_of_files(spark, monkeypatch, past, per_batch, bits):
    # Small blocks make a key's rows cross their borders.
    monkeypatch.setattr(versions, "BLOCK_BITS", bits)
    monkeypatch.setattr(order, "BLOCK_BITS", bits)
    work = fresh_dir(spark, "history")
    start_history(lines_df(spark, past), f"{work}/history")
    for arrived in (["/1", "/2"], ["/3", "/4"]):
        for path in arrived:
            lines_df(spark, FILES[path], path).coalesce(1).write.mode("append").parquet(f"{work}/inbox")
        run_record_history(spark, f"{work}/inbox", f"{work}/history", f"{work}/checkpoint", files_per_batch=per_batch)
    # A batch that runs again after it was noted adds nothing.
    run_record_history(spark, f"{work}/inbox", f"{work}/history", f"{work}/lost", files_per_batch=4)
    rows = [tuple(r) for r in read_history(spark, f"{work}/history").collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected([*past, *itertools.chain(*FILES.values())])
