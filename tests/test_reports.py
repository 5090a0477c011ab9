"""Reports: runs, trends, approximate counts and percentiles."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from formcast.operators.activities import load_activities
from formcast.operators.runs import number_runs, runs_to_next_row
from formcast.plans import load, reports
from formcast.plans.readiness import scored_with_load
from formcast.sources.tables import read_activities, read_checkin_store
from helpers import day


def test_runs_end_on_the_next_row(spark):
    tsb = [1.0, -1.0, -2.0, 3.0, -1.0]
    df = spark.createDataFrame([(1, day(i + 1), v) for i, v in enumerate(tsb)], "athlete_id long, date date, tsb double")
    runs = runs_to_next_row(df.withColumn("neg", F.col("tsb") < 0), "neg").orderBy("start_date").collect()
    assert [(r.start_date, r.end_date, r.n_rows) for r in runs] == [(day(2), day(4), 2), (day(5), day(5), 1)]


def test_null_flag_ends_a_run(spark):
    vals = [-1.0, None, -1.0]
    df = spark.createDataFrame([(1, day(i + 1), v) for i, v in enumerate(vals)], "athlete_id long, date date, tsb double")
    out = number_runs(df.withColumn("neg", F.col("tsb") < 0), "neg").where("neg").select("run_id").collect()
    assert len({r.run_id for r in out}) == 2


def _trend_input(spark, scores):
    return spark.createDataFrame(
        [(1, day(i + 1), float(s)) for i, s in enumerate(scores)], "athlete_id long, date date, readiness double"
    )


def test_trend_of_eight_rows(spark):
    t = reports._trend(_trend_input(spark, [10, 20, 30, 40, 50, 60, 70, 80])).first()
    assert (t.readiness, t.change, t.mean_7, t.n_rows) == (80.0, 10.0, 50.0, 8)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_active_athletes_approx_is_close(spark, tables):
    from conftest import data_dir

    root = data_dir(tables)
    approx = load.active_athletes_approx(spark, root)
    exact = (
        load_activities(read_activities(spark, root))
        .groupBy("date")
        .agg(F.countDistinct("athlete_id").alias("exact"))
    )
    rows = approx.join(exact, "date", "full_outer").collect()
    assert all(r.approx_athletes is not None and r.exact is not None for r in rows)
    for r in rows:
        if r.exact < 20:
            assert r.approx_athletes == r.exact
        else:
            assert abs(r.approx_athletes - r.exact) <= 0.03 * r.exact


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_percentiles_are_within_the_rank_bound(spark, tables):
    from conftest import data_dir

    root = data_dir(tables)
    got = {r.date: r for r in reports.readiness_percentiles_daily(spark, root).collect()}
    scored = scored_with_load(read_checkin_store(spark, root), read_activities(spark, root))
    by_day = {}
    for r in scored.where(F.col("readiness").isNotNull()).select("date", "readiness").collect():
        by_day.setdefault(r.date, []).append(r.readiness)
    assert set(got) == set(by_day)
    for d, values in by_day.items():
        n = len(values)
        assert got[d].n_scored == n
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            v = getattr(got[d], col)
            assert v in values
            assert sum(x <= v for x in values) >= (q - 0.01) * n
            assert sum(x < v for x in values) <= (q + 0.01) * n


def test_daily_card_filters_after_scoring(spark, medium):
    card = reports.daily_card(spark, medium, day=dt.date(2026, 3, 31))
    assert card.where(F.col("readiness").isNull()).count() == 0
    assert card.select("label").where(F.col("label").isNull()).count() == 0


def test_prefill_clamps_defaults_and_snaps(spark, scratch_dir):
    from formcast import schemas

    day_ = dt.date(2026, 3, 31)
    t0 = dt.datetime(2026, 3, 31, 7)
    # Made-up athletes and check-ins for the test.
    spark.createDataFrame(
        [(1, "a", None, None, None, t0), (2, "b", None, None, None, t0), (3, "c", None, None, None, t0)],
        schemas.ATHLETES,
    ).write.parquet(f"{scratch_dir}/athletes.parquet")
    spark.createDataFrame(
        [
            (1, day_, 0, 7, None, 3, 5, float("nan"), None, t0),
            (2, day_, 2, 2, 2, 2, 2, 7.125, " padded ", t0),
            (2, dt.date(2026, 3, 30), 5, 5, 5, 5, 5, 9.0, "x", t0),
        ],
        schemas.CHECKIN_STORE,
    ).write.parquet(f"{scratch_dir}/checkin_store.parquet")
    got = {r.athlete_id: r for r in reports.checkin_prefill(spark, scratch_dir, day=day_).collect()}
    a, b, c = got[1], got[2], got[3]
    assert (a.has_checkin, a.sleep_quality, a.energy, a.freshness, a.sleep_hours, a.sleep_text, a.note) == (
        True, 1, 5, 3, 7.5, "7h30", ""
    )
    assert (b.sleep_hours, b.sleep_text, b.note) == (7.0, "7h00", " padded ")
    assert (c.has_checkin, c.mood, c.sleep_hours, c.note) == (False, 3, 7.5, "")
