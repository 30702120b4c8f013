"""Plan shape: the warehouse models run without Python UDFs or cartesian products."""

from __future__ import annotations

import pytest

from railyard import jobs
from tests.conftest import data_dir

MODELS = ["stg_stop_hierarchy", "stg_trip_indic", "dim_stop", "dim_cluster", "dim_line",
          "dim_time", "fact_relation_stop_line", "fact_services", "fact_services_running",
          "fact_stop_flow", "trip_rollup", "survey_od", "survey_line_transfers",
          "survey_mode_transfers", "scheduled_headways", "transfer_candidates",
          "ingest_realtime", "realtime_current_state"]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


@pytest.mark.parametrize("name", MODELS)
def test_no_python_or_cartesian(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [f for f in FORBIDDEN if f in plan]


def test_visits_scanned_once_for_services_fact(spark):
    df = jobs.fact_services(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("stop_times.parquet") == 1


def test_filters_reach_the_scan(spark):
    df = jobs.stop_times_clock_check(spark, data_dir("sf0.001"))
    df = df.filter("stop_id = '1'")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(stop_id), EqualTo(stop_id,1)]" in plan
