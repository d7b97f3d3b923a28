"""Plan properties of the batch jobs: built-in operators only (no Python
evaluation except the per-task mapper), and no whole-input window in a
single partition - the only single-partition exchanges sit above an
aggregate (the per-bucket totals of an ordered scan or a final count)."""

import os
import re

import pytest

from tests.test_against_sql import CASES
from tidewater.plans import clicks, sensor_windows, sensors

EXTRA = {
    "approx_hourly_unique_visitors": clicks.approx_hourly_unique_visitors,
    "sustained_rise_alert": sensors.sustained_rise_alert,
    "sensor_window_counts_with_late": sensor_windows.sensor_window_counts_with_late,
}
JOBS = {**{k: v[0] for k, v in CASES.items()}, **EXTRA}
PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas")
AGGREGATE = re.compile(r"(HashAggregate|SortAggregate|ObjectHashAggregate)")


def plan_of(df) -> list[str]:
    return df._jdf.queryExecution().executedPlan().treeString().splitlines()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_shape(spark, sf01, name):
    lines = plan_of(JOBS[name](spark, sf01))
    text = "\n".join(lines)
    if name != "line_suffix_map":
        assert not PYTHON_NODES.search(text), f"python evaluation in {name}"
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = next((x for x in lines[i + 1:] if x.strip(" :+-")), "")
            assert AGGREGATE.search(below), f"single-partition exchange over {below.strip()}"


def test_scans_push_filters_and_prune(spark, sf01):
    text = "\n".join(plan_of(sensors.running_sum(spark, sf01)))
    assert "PushedFilters: [IsNotNull(vc)]" in text
    assert "ReadSchema: struct<seq:bigint,sensor_id:string,vc:int>" in text
