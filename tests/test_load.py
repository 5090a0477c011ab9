"""Training-load series: hand-derived cases, laws and plan shape."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from formcast.operators import series
from formcast.plans.load import daily_load_series, load_series
from formcast.sources.tables import read_activities
from helpers import activities, day


def test_ewma_seeded_with_first_day(spark):
    acts = activities(spark, [(1, 1, 1, 60.0), (1, 2, 1, 40.0), (1, 3, 3, 50.0)])
    rows = load_series(acts).orderBy("date").collect()
    assert [r.load for r in rows] == [100.0, 0.0, 50.0]
    assert [r.atl for r in rows] == pytest.approx([100.0, 86.687790, 81.803834], abs=1e-6)
    assert [r.ctl for r in rows] == pytest.approx([100.0, 97.647169, 96.526111], abs=1e-6)
    assert [r.tsb for r in rows] == pytest.approx([0.0, 10.959379, 14.722277], abs=1e-6)


def _recurrence(loads, tau):
    a = 1 - math.exp(-1 / tau)
    out, y = [], None
    for x in loads:
        y = x if y is None else (1 - a) * y + a * x
        out.append(y)
    return out


def test_ewma_over_a_long_history_matches_the_recurrence(spark):
    # Twelve years of daily load crosses several EWMA blocks and would overflow
    # a single unblocked closed form.
    n = 4400
    loads = [float((i * 37) % 101) for i in range(n)]
    acts = activities(spark, [(7, i, i + 1, v) for i, v in enumerate(loads)])
    rows = load_series(acts).orderBy("date").select("atl", "ctl").collect()
    atl = _recurrence(loads, 7)
    ctl = _recurrence(loads, 42)
    assert max(abs(r.atl - e) for r, e in zip(rows, atl)) < 1e-9
    assert max(abs(r.ctl - e) for r, e in zip(rows, ctl)) < 1e-9


def test_calendar_is_gap_free_and_keeps_the_total(spark, small):
    acts = read_activities(spark, small)
    s = daily_load_series(acts)
    spans = s.groupBy("athlete_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("date").alias("d0"), F.max("date").alias("d1")
    )
    assert spans.where(F.datediff("d1", "d0") + 1 != F.col("n")).count() == 0
    assert s.groupBy("athlete_id", "date").count().where("count > 1").count() == 0


def test_null_dates_nan_efforts_and_reuploads(spark):
    import datetime as dt

    from formcast import schemas

    t0 = dt.datetime(2024, 1, 1, 9)
    rows = [
        (1, 9, day(1), None, "Run", 60, 1, 10.0, None, None, t0),
        (1, 9, day(1), None, "Run", 60, 1, 10.0, None, None, t0),
        (2, 9, day(2), None, "Run", 60, 1, 30.0, None, None, t0 + dt.timedelta(days=3)),
        (2, 9, day(1), None, "Run", 60, 1, 20.0, None, None, t0),
        (3, 9, None, None, "Run", 60, 1, 99.0, None, None, t0),
        (4, 9, day(3), None, "Run", 60, 1, float("nan"), None, None, t0),
    ]
    acts = spark.createDataFrame(rows, schemas.ACTIVITIES)
    got = {r.date.day: r.load for r in daily_load_series(acts).collect()}
    assert got == {1: 10.0, 2: 30.0, 3: 0.0}


def test_acwr_boundaries_come_out_exact(spark):
    loads = [16.0] * 21 + [12.0] * 7
    acts = activities(spark, [(1, i, i + 1, v) for i, v in enumerate(loads)])
    rows = load_series(acts).orderBy("date").collect()
    assert all(r.acwr is None for r in rows[:27])
    assert rows[27].acwr == 0.8


def test_athletes_do_not_affect_each_other(spark, small):
    acts = read_activities(spark, small)
    ids = [r.athlete_id for r in acts.select("athlete_id").distinct().orderBy("athlete_id").limit(2).collect()]
    full = load_series(acts).where(F.col("athlete_id") == ids[0]).toPandas().sort_values("date").reset_index(drop=True)
    alone = load_series(acts.where(F.col("athlete_id") == ids[0])).toPandas().sort_values("date").reset_index(drop=True)
    pd.testing.assert_frame_equal(full, alone)


def test_plan_has_no_python_and_three_exchanges(spark, small):
    plan = load_series(read_activities(spark, small))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("Exchange hashpartitioning") == 3
    assert "ReadSchema: struct<activity_id:bigint,athlete_id:bigint,date:date,relative_effort:double,uploaded_at:timestamp>" in plan


def test_large_histories_are_spread_over_more_tasks(spark, small, monkeypatch):
    acts = read_activities(spark, small)
    expected = load_series(acts).toPandas().sort_values(["athlete_id", "date"]).reset_index(drop=True)
    monkeypatch.setattr(series, "ROWS_PER_TASK", acts.count() // 100)
    spread = load_series(acts)
    assert spread.rdd.getNumPartitions() > 100
    pd.testing.assert_frame_equal(spread.toPandas().sort_values(["athlete_id", "date"]).reset_index(drop=True), expected)
