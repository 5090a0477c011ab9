"""Hand-derived cases of the readiness model."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from formcast.config import ModelConfig
from formcast.functions.numeric import round_tenth
from formcast.operators.baseline import add_baseline_zscores
from formcast.plans.readiness import adjust_by_load, score_checkins
from formcast.plans.load import load_series
from helpers import checkins, efforts_by_day

NULL6 = (None,) * 6
# History V: items 2, 2, 2, 3, 4, 4, 4 and sleep 6, 6, 6, 7, 8, 8, 8 (sample sd 1).
V = [(v, v, v, v, v, s) for v, s in zip([2, 2, 2, 3, 4, 4, 4], [6.0, 6.0, 6.0, 7.0, 8.0, 8.0, 8.0])]
# History F: a flat baseline.
FLAT = [(3, 3, 3, 3, 3, 7.5)] * 7
# History N: only the first three items answered.
N = [(v, v, v, None, None, None) for v in [3, 3, 3, 3, 3, 3, 4]]


def last_row(spark, history, nxt, spacing=1):
    df = score_checkins(checkins(spark, history + [nxt], spacing=spacing))
    return df.orderBy(F.col("date").desc()).first()


@pytest.mark.parametrize(
    "history, nxt, score, status, building",
    [
        ([], (4, 3, 2, 5, 1, 7.5), 53.7, "normal", True),
        ([], (2, None, None, None, None, 9.0), 62.5, "fresh", True),
        ([], NULL6, None, "unknown", True),
        (V, (5, 4, 3, 2, 1, 8.0), 54.7, "normal", False),
        (V, (5, 4, 3, None, None, None), 65.0, "fresh", False),
        (V, (5, 4, None, None, None, None), 86.4, "fresh", True),
        (FLAT, (5, 5, 5, 5, 5, 9.0), 50.0, "normal", False),
        (FLAT, NULL6, 50.0, "normal", False),
        (N, (5, 5, 5, None, None, None), 100.0, "fresh", False),
        (N, (1, 1, 1, None, None, None), 0.0, "fatigue", False),
    ],
)
def test_score_cases(spark, history, nxt, score, status, building):
    r = last_row(spark, history, nxt)
    assert r.readiness == score
    assert r.status == status
    assert r.baseline_building is building


def test_z_scores_of_history_v(spark):
    r = last_row(spark, V, (5, 4, 3, 2, 1, 8.0))
    got = [r.z_sleep_quality, r.z_energy, r.z_freshness, r.z_mood, r.z_motivation, r.z_sleep_hours]
    assert got == pytest.approx([2.0, 1.0, 0.0, -1.0, -2.0, 1.0])


def test_absent_answer_columns_count_as_unanswered(spark):
    rows = checkins(spark, V + [(5, 4, 3, 2, 1, 8.0)])
    for gone in (["mood"], ["sleep_hours", "energy"]):
        nulls = rows.withColumns({c: F.lit(None).cast(rows.schema[c].dataType) for c in gone})
        expected, got = (
            [(r.readiness, r.status, r.baseline_building) for r in score_checkins(x).orderBy("date").collect()]
            for x in (nulls, rows.drop(*gone))
        )
        assert got == expected and got[-1][0] is not None


def test_skipped_days_do_not_count(spark):
    dense = last_row(spark, V, (5, 4, 3, 2, 1, 8.0), spacing=1)
    sparse = last_row(spark, V, (5, 4, 3, 2, 1, 8.0), spacing=10)
    assert dense.readiness == sparse.readiness


def test_baseline_frame_slides_after_28_rows(spark):
    # Values 5, then 28 threes, then 4: the 29th row still sees the 5, the 30th does not.
    rows = [(5, None, None, None, None, None)] + [(3, None, None, None, None, None)] * 28 + [(4, None, None, None, None, None)]
    df = score_checkins(checkins(spark, rows)).orderBy("date").collect()
    assert df[28].z_sleep_quality == pytest.approx(-0.188982, abs=1e-6)
    assert df[29].z_sleep_quality == 0.0


def test_first_relative_score_needs_seven_values(spark):
    rows = [(3, 3, 3, 3, 3, 7.0), (4, 4, 4, 4, 4, 8.0)] * 4
    df = score_checkins(checkins(spark, rows)).orderBy("date").collect()
    assert [r.baseline_building for r in df] == [True] * 7 + [False]


@pytest.mark.parametrize(
    "value, expected",
    [(50.15, 50.1), (50.45, 50.5), (56.25, 56.2), (59.96, 60.0), (0.05, 0.1), (99.95, 100.0)],
)
def test_round_tenth_matches_exact_binary_rounding(spark, value, expected):
    got = spark.range(1).select(round_tenth(F.lit(value)).alias("r")).first().r
    assert got == expected == round(value, 1)


def test_round_tenth_on_a_grid(spark):
    values = [i / 20 for i in range(0, 2001)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r.r for r in df.select(round_tenth(F.col("v")).alias("r")).collect()]
    assert got == [round(v, 1) for v in values]


@pytest.mark.parametrize(
    "steady, recent, acwr, adjusted",
    [
        (10, 0, 0.0, 50.0),
        (16, 12, 0.8, 53.0),
        (10, 10, 1.0, 53.0),
        (9, 13, 1.3, 53.0),
        (10, 18, 1.5, 50.0),
        (10, 30, 2.0, 35.0),
    ],
)
def test_load_adjustment_on_day_28(spark, steady, recent, acwr, adjusted):
    loads = [steady] * 21 + [recent] * 7
    series = load_series(efforts_by_day(spark, loads))
    last = series.orderBy(F.col("date").desc()).first()
    assert last.acwr == acwr
    scored = score_checkins(checkins(spark, [(3, 3, 3, 3, 3, None)] * 28)).where(
        F.col("date") == F.lit(last.date)
    )
    out = adjust_by_load(scored, series).first()
    assert out.readiness_base == 50.0
    assert out.readiness == adjusted


def test_undefined_ratio_and_later_days_are_not_adjusted(spark):
    series = load_series(efforts_by_day(spark, [None] + [0] * 26 + [None]))
    assert series.orderBy(F.col("date").desc()).first().acwr is None
    rows = [(3, 3, 3, 3, 3, None)] * 29
    out = adjust_by_load(score_checkins(checkins(spark, rows)), series).orderBy("date").collect()
    assert out[27].acwr is None and out[27].readiness == out[27].readiness_base
    assert out[28].acwr is None and out[28].readiness == out[28].readiness_base


def test_adjustment_uses_the_rounded_score(spark):
    scored = spark.createDataFrame(
        [(1, dt.date(2024, 1, 28), 60.0, "normal")], "athlete_id long, date date, readiness double, status string"
    )
    series = spark.createDataFrame(
        [(1, dt.date(2024, 1, 28), None)], "athlete_id long, date date, acwr double"
    )
    r = adjust_by_load(scored, series).first()
    assert r.readiness == 60.0 and r.status == "fresh" and r.base_status == "normal"


def test_clipping_at_the_ends(spark):
    scored = spark.createDataFrame(
        [(1, dt.date(2024, 1, 1), 10.0, "fatigue"), (1, dt.date(2024, 1, 2), 99.0, "fresh")],
        "athlete_id long, date date, readiness double, status string",
    )
    series = spark.createDataFrame(
        [(1, dt.date(2024, 1, 1), 2.0), (1, dt.date(2024, 1, 2), 1.0)],
        "athlete_id long, date date, acwr double",
    )
    got = {r.date.day: r.readiness for r in adjust_by_load(scored, series).collect()}
    assert got == {1: 0.0, 2: 100.0}


def test_custom_load_adjustment(spark):
    scored = spark.createDataFrame(
        [(1, dt.date(2024, 1, 1), 50.0, "normal")], "athlete_id long, date date, readiness double, status string"
    )
    series = spark.createDataFrame([(1, dt.date(2024, 1, 1), 2.0)], "athlete_id long, date date, acwr double")
    r = adjust_by_load(scored, series, adjustment=lambda score, acwr: score - acwr * 10).first()
    assert (r.readiness_base, r.readiness, r.status) == (50.0, 30.0, "caution")


def test_round_tenth_on_random_doubles(spark):
    import random

    rng = random.Random(20240101)
    values = [rng.uniform(0, 100) for _ in range(3000)] + [rng.randrange(0, 2001) / 20 + d for d in (0.0, 1e-13, -1e-13) for _ in range(300)]
    values = [min(max(v, 0.0), 100.0) for v in values]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r.r for r in df.select(round_tenth(F.col("v")).alias("r")).collect()]
    assert got == [round(v, 1) for v in values]


def test_baselines_of_any_length_without_frames_of_many_rows(spark):
    rng = np.random.default_rng(5)
    hours = [None if rng.random() < 0.2 else float(x) for x in rng.normal(7, 1, 90)]
    rows = [(i // 45, dt.date(2026, 1, 1) + dt.timedelta(i), x) for i, x in enumerate(hours)]
    for width in (9, 28):
        found = add_baseline_zscores(spark.createDataFrame(rows, "athlete_id int, date date, sleep_hours double"), ModelConfig(baseline_rows=width))
        # Each row looks at single earlier rows only, so a long baseline costs little more than a short one.
        assert f"-{width}, -1" not in found._jdf.queryExecution().optimizedPlan().toString()
        for i, r in enumerate(found.orderBy("date").collect()):
            past = [x for x in hours[max(i - width, i // 45 * 45) : i] if x is not None]
            if len(past) < 7 or hours[i] is None:
                assert r.z_sleep_hours is None
            else:
                assert abs(r.z_sleep_hours - (hours[i] - np.mean(past)) / np.std(past, ddof=1)) < 1e-9
