"""Retention, words in notes and drifting effort, on cases worked out by hand. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from formcast.plans.habits import effort_drift, note_signals, retention, word_signals


def test_retention_counts_only_weeks_that_are_over(spark):
    # By 21 January, athlete 1 has three full weeks, athlete 2 two (from the 5th), athlete 3 none.
    days = [(1, 1), (1, 2), (1, 15), (2, 5), (2, 12), (2, 18), (3, 20), (1, 25)]
    rows = spark.createDataFrame([(a, dt.date(2026, 1, d)) for a, d in days], "athlete_id long, date date")
    found = {r.week: (r.n_athletes, r.n_active, r.share) for r in retention(rows, dt.date(2026, 1, 21)).collect()}
    assert found == {0: (2, 2, 1.0), 1: (2, 1, 0.5), 2: (1, 1, 1.0)}
    assert retention(rows, dt.date(2025, 1, 1)).collect() == []


def test_a_week_without_anybody_has_a_row(spark):
    rows = spark.createDataFrame([(1, dt.date(2026, 1, 1)), (1, dt.date(2026, 1, 16))], "athlete_id long, date date")
    assert [(r.week, r.n_active) for r in retention(rows, dt.date(2026, 1, 21)).orderBy("week").collect()] == [(0, 1), (1, 0), (2, 1)]


def test_words_ignore_case_and_composition_but_not_accents(spark):
    notes = [(1, "Fatigu\u00e9, fatigue\u0301 FATIGU\u00c9!", 40.0), (1, "fatigue2x", 60.0), (1, None, 80.0), (2, "x \U0001f600", 10.0), (2, "", None)]
    found = {r.word: r[1:] for r in word_signals(spark.createDataFrame(notes, "athlete_id long, note string, readiness double")).collect()}
    assert found == {"fatigu\u00e9": (1, 1, -20.0), "fatigue": (1, 1, 0.0), "x": (2, 2, 0.0)}


def test_drift_is_the_mean_distance_from_the_own_line(spark):
    # Athlete 1: exertion is 5 + intensity, one less in the first quarter and one more in the second.
    rows = [(1, dt.date(2026, 1 + 3 * q, 5), 4 + 2 * q + x, float(x)) for q in (0, 1) for x in (0, 1, 2)]
    rows += [(2, dt.date(2026, 1, 1), 3, -4.0), (2, dt.date(2026, 5, 1), 5, -4.0)]
    found = effort_drift(spark.createDataFrame(rows, "athlete_id long, date date, rpe int, intensity double")).orderBy("athlete_id", "quarter").collect()
    assert [(r.n_sessions, r.mean_rpe) for r in found] == [(3, 5.0), (3, 7.0), (1, 3.0), (1, 5.0)]
    assert [r.drift for r in found] == [pytest.approx(-1), pytest.approx(1), None, None]


def test_scores_are_worked_out_once_for_note_signals(spark, small):
    # Rounding a score to a tenth takes one call of this function, which a filter by the score would repeat.
    assert note_signals(spark, small)._jdf.queryExecution().optimizedPlan().toString().count("format_number") == 1
