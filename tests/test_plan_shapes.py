"""Every job's physical plan stays in the JVM and never funnels raw rows into
one task: no Python evaluation, and a single-partition exchange only above an
aggregate (group results, per-partition counts or a global total) or over a
table of fixed size."""

from __future__ import annotations

import inspect
import os
import re

import pytest

from planalytics.plans import jobs

# jobs whose one-task step reads a table of fixed size (the published file list)
FIXED_SIZE_INPUT = {"snapshot_history"}
PYTHON_NODES = re.compile(r"EvalPython|InPandas|PythonUDF|MapInArrow|PythonMapIn|FlatMapCoGroups")
AGGREGATES = ("HashAggregate", "SortAggregate", "ObjectHashAggregate")


def _jobs():
    out = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "folder"]:
            out.append(name)
    return sorted(out)


@pytest.fixture(scope="module")
def tiny():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.mark.parametrize("name", _jobs())
def test_plan_shape(spark, tiny, name):
    df = getattr(jobs, name)(spark, tiny)
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    assert not any(PYTHON_NODES.search(line) for line in lines), f"{name} evaluates Python"
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line and name not in FIXED_SIZE_INPUT:
            below = next((lines[j] for j in range(i + 1, len(lines)) if lines[j].strip(" :+-*()0123456789")), "")
            assert any(a in below for a in AGGREGATES), f"{name}: one-task exchange above {below.strip()[:80]}"


@pytest.mark.parametrize("name", ["payload_quarantine", "payload_child_rows", "late_payload_deliveries", "payload_field_report"])
def test_each_delivery_is_parsed_once(spark, tiny, name):
    df = getattr(jobs, name)(spark, tiny)
    optimized = df._jdf.queryExecution().optimizedPlan()
    parses = re.findall("from_json", optimized.toString())
    scans = df._jdf.queryExecution().executedPlan().toString().count("FileScan")
    assert len(parses) == scans == 1


def test_headline_figures_scan_few_tables(spark, tiny):
    plan = jobs.headline_figures(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") <= 6
