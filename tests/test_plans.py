"""Plan shape: no cartesian products, no nested-loop joins and no Python in the list jobs."""

from __future__ import annotations

import os

import pytest

from tabsieve.plans import lists, workbooks

LIST_JOBS = ["clean_rows", "list_find", "list_remove", "list_inner", "list_left", "contains_find",
             "contains_inner", "contains_left", "list_compare_single_key", "list_union", "row_ordinal",
             "scan_lines", "add_serial"]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", LIST_JOBS)
def test_list_jobs_stay_in_the_jvm(spark, folder, name):
    text = plan(getattr(lists, name)(spark, folder))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text
    assert "Python" not in text


@pytest.mark.parametrize("module,name", [(workbooks, "sheets_left_join"),
                                         (workbooks, "sheet_filter_export"), (workbooks, "sheets_concat_all")])
def test_joins_are_equi_joins(spark, folder, module, name):
    text = plan(getattr(module, name)(spark, folder))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "Python" not in text
