"""Estimated efforts of sessions recorded without heart rate."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from formcast.plans.completion import daily_by_sport, run_completed_load, with_rates
from formcast.plans.load import training_load
from formcast.sources.tables import read_activities

VALUES = ["load", "atl", "ctl", "tsb", "acwr"]


def test_rates_lean_on_what_is_known(spark, small):
    # Made up: runs take 0.02 a second, rides 0.01; athlete 2 is known by one run at twice that rate, athlete 3 not at all.
    schema = read_activities(spark, small).schema
    day = dt.date(2025, 1, 1)
    sessions = [(1, "Run", 360_000, 7200.0), (1, "Ride", 360_000, 3600.0), (2, "Run", 360_000, 14400.0), (2, "ride", 3600, None), (3, "RUN", 3600, float("nan")), (3, None, 0, None)]
    rows = [
        dict.fromkeys(schema.names) | {"activity_id": i, "athlete_id": a, "date": day, "sport_type": s, "moving_time_s": t, "relative_effort": e, "uploaded_at": dt.datetime(2025, 1, 2)}
        for i, (a, s, t, e) in enumerate(sessions)
    ]
    days = daily_by_sport(spark.createDataFrame(rows, schema))
    rate = {(r.athlete_id, r.sport): r.rate for r in with_rates(days, dt.date(2025, 7, 1)).collect()}
    assert rate[1, "run"] == pytest.approx(0.02, rel=0.05) and rate[1, "ride"] == pytest.approx(0.01, rel=0.05)
    assert rate[2, "run"] == pytest.approx(0.04, rel=0.05) and rate[1, "ride"] < rate[2, "ride"] < rate[2, "run"]
    assert rate[3, "run"] == pytest.approx(0.03, rel=0.05)
    assert {r.rate for r in with_rates(days, day).collect()} == {0.0}


@pytest.mark.parametrize("tables", ["odd", "sf0.1"])
def test_estimates_beat_the_athletes_means(spark, tables, scratch_dir):
    from conftest import data_dir

    activities = read_activities(spark, data_dir(tables))
    run_completed_load(activities, f"{scratch_dir}/out")
    report = spark.read.parquet(f"{scratch_dir}/out/report").first()
    assert report.n_days < 1000 or (report.error <= 0.85 * report.error_of_means and 0.9 <= report.total_ratio <= 1.1), report
    found, plain = spark.read.parquet(f"{scratch_dir}/out/series"), training_load(spark, data_dir(tables))
    assert found.count() == plain.count()
    complete = found.groupBy("athlete_id").agg(F.sum("missing_load").alias("m")).where("m = 0")
    both = found.join(complete, "athlete_id", "left_semi").join(plain.withColumnsRenamed({c: f"plain_{c}" for c in VALUES}), ["athlete_id", "date"])
    same = [F.col(c).eqNullSafe(F.col(f"plain_{c}")) | (F.abs(F.col(c) - F.col(f"plain_{c}")) < 1e-9) for c in VALUES]
    assert both.where(~(same[0] & same[1] & same[2] & same[3] & same[4])).count() == 0
