"""Plan shapes: equi-joins only, column pruning at the scan, no Python stages
where built-in expressions do the work."""

from __future__ import annotations

import os

import pytest

from graphsync import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["removal_scope_subtree", "removal_scope_linked",
                                  "count_described_triples", "describe", "decode_events"])
def test_no_nested_loop_or_python(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_scope_reads_only_needed_columns(spark, data_dir):
    plan = _plan(jobs.removal_scope_subtree(spark, os.path.join(data_dir, "sf0.001")))
    assert "ReadSchema: struct<s:string>" in plan
    assert "properties" not in plan and "user_name" not in plan
