"""Every batch job plans with built-in operators only: no Python UDF and no Cartesian product."""

from __future__ import annotations

import inspect
import os

import pytest

from nightsky.plans import jobs

WRITES = {"rebuild_mart", "full_refresh_run"}
JOBS = [
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if not name.startswith("_") and fn.__module__ == jobs.__name__ and name not in WRITES
]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


@pytest.mark.parametrize("name", JOBS)
def test_plan_is_native(spark, data_root, capsys, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    df.explain("formatted")
    plan = capsys.readouterr().out
    assert plan
    for node in FORBIDDEN:
        assert node not in plan, (name, node)


def test_scans_prune_columns(spark, data_root, capsys):
    jobs.weather_outlook(spark, os.path.join(data_root, "sf0.001")).explain("formatted")
    plan = capsys.readouterr().out
    forecast_scans = [line for line in plan.splitlines() if "ReadSchema" in line and "dt_txt" in line]
    assert forecast_scans and all("pop" not in line and "weather" not in line for line in forecast_scans)
