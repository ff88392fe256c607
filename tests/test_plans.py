"""Physical-plan properties that keep the model cheap at large scale."""

import re

import pytest

from rinkframe.plans import reports


def executed_plan(df) -> str:
    df.collect()  # the final adaptive plan is known after execution
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "silver_events_load", "fact_shot_attempt", "kpi_goalie_location_grid", "kpi_player_shot_miss_map",
    "kpi_hits_60_by_state", "penalty_cross_filter", "dq_run",
])
def test_no_python_and_no_cartesian_work(spark, data_root, name):
    plan = executed_plan(getattr(reports, name)(spark, data_root))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name} plans {node}"


def test_payloads_are_parsed_without_a_shuffle(spark, data_root):
    from rinkframe.operators.events import event_batch
    from rinkframe.sources.landed import LandedTables

    bronze = LandedTables.from_dir(spark, data_root).pbp_raw
    plan = event_batch(bronze)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Window" not in plan


def test_top_k_is_a_bounded_sort(spark, data_root):
    plan = reports.latest_events(spark, data_root)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_scans_read_only_needed_columns(spark, data_root):
    plan = reports.pending_games(spark, data_root)._jdf.queryExecution().executedPlan().toString()
    raw_scans = [line for line in plan.splitlines() if "pbp_raw.parquet" in line]
    assert raw_scans and all("raw_json" not in line for line in raw_scans)


def test_rink_fold_limits_are_a_scalar_subquery(spark, data_root):
    plan = reports.kpi_goalie_location_grid(spark, data_root)._jdf.queryExecution().executedPlan().toString()
    assert "Subquery" in plan
