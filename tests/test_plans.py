"""Plan shapes: no Python in any job, bounded exchanges, pruned scans."""

from __future__ import annotations

import datetime as dt

from formcast.operators import series
from formcast.plans import readiness, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan(spark, small):
    plan = _plan(readiness.readiness_with_load(spark, small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # One shuffle of the check-ins by athlete, three for the load series; the
    # same-day lookup adds none.
    assert plan.count("Exchange hashpartitioning") == 4
    assert "SortMergeJoin" not in plan and "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_scores_and_loads_spread_over_tasks_meet_without_a_shuffle(spark, small, monkeypatch):
    monkeypatch.setattr(series, "ROWS_PER_TASK", 10)
    # One shuffle of the check-ins by athlete, one of the activities by id and one by athlete.
    assert _plan(readiness.readiness_with_load(spark, small)).count("Exchange hashpartitioning") == 3


def test_prefill_pushes_the_day_into_the_scan(spark, small):
    plan = _plan(reports.checkin_prefill(spark, small, day=dt.date(2026, 3, 31)))
    assert "PushedFilters: [IsNotNull(date), EqualTo(date,2026-03-31)" in plan


def test_reports_have_no_cross_products(spark, small):
    for fn in (reports.athlete_dashboard, reports.analysis_report, reports.fatigue_episodes, reports.daily_card):
        plan = _plan(fn(spark, small))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_reports_compute_the_load_series_once(spark, small):
    for job in (reports.readiness_vs_tsb, reports.readiness_load_correlation, reports.analysis_report):
        scans = [x for x in job(spark, small)._jdf.queryExecution().sparkPlan().toString().splitlines() if "FileScan" in x]
        assert sum("/activities.parquet" in x for x in scans) == 1
