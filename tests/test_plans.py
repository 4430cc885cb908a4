"""Physical plans: what the optimizer must keep doing as the code changes."""

from __future__ import annotations

import inspect
import os
import re

import pytest

from topupflow.operators import facts
from topupflow.plans import jobs
from topupflow.plans.inputs import RechargeInputs

BATCH_JOBS = sorted(
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_")
)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_log_read_once_without_python(spark, sf01, name):
    text = plan(getattr(jobs, name)(spark, sf01))
    assert len(re.findall(r"FileScan parquet \[topic", text)) <= 1
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scan_prunes_and_pushes_topic(spark, sf01):
    text = plan(jobs.daily_overview(spark, sf01))
    scan = next(line for line in text.splitlines() if "FileScan parquet [topic" in line)
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,topup-events)]" in scan
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint,value:string>" in scan


def test_dimension_is_broadcast_and_dedupe_is_hashed(spark, sf01):
    text = plan(jobs.daily_overview(spark, sf01))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
    # The only sort-based aggregate left is the dimension's last-line-wins pick.
    assert text.count("SortAggregate") <= 2


def test_top_k_is_limited_before_the_shuffle(spark, sf01):
    for df in (jobs.slowest_recharges_per_day(spark, sf01), jobs.top_provinces_per_hour(spark, sf01)):
        text = plan(df)
        partial = text.find("WindowGroupLimit")
        assert partial >= 0 and "Partial" in text[partial:]


def test_json_parsed_in_one_operator(spark, sf01):
    text = plan(jobs.recharge_facts(spark, sf01))
    operators_with_parse = [line for line in text.splitlines() if "from_json(" in line]
    assert len(operators_with_parse) == 1


def test_times_of_a_message_are_read_once(spark, sf01):
    inp = RechargeInputs(spark, sf01)
    text = plan(facts.fact_details(inp.classified, dedupe=False).select("minute_key", "duration_ms"))
    operators_with_times = [line for line in text.splitlines() if "make_timestamp(" in line]
    assert len(operators_with_times) == 1
