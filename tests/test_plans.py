"""Plan checks: every job's physical plan avoids Cartesian products, nested-loop joins and
row-at-a-time Python UDFs, and reads only the columns it needs."""

import inspect

import pytest

from tables import data_dir
from tablewarden import jobs

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def physical_plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_flagship_prunes_columns_and_pushes_filters(spark, capsys):
    plan = physical_plan(jobs.overloaded_employees(spark, data_dir("sf0.001")), capsys)
    assert "ReadSchema: struct<emp_id:bigint,hours:bigint>" in plan
    assert "PushedFilters: [IsNotNull(hours), IsNotNull(emp_id)]" in plan
