"""Scores over calendar days with imputed answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from formcast.config import COMPONENTS
from formcast.operators.imputation import fill_skipped_days
from formcast.plans import readiness
from formcast.sources.tables import read_table
from helpers import checkins, day


def test_values_of_skipped_days(spark):
    rows = checkins(spark, [(None, 1, 1, 1, 1, 7.1), (2, 2, 1, 1, 1, 7.1), (4, 3, 1, None, 1, 7.1), (None, 5, 1, 1, 1, float("nan"))], spacing=3)
    found = {r.date: r for r in fill_skipped_days(rows, recent=2).collect()}
    assert sorted(found) == [day(i) for i in range(1, 11)]
    assert [found[day(i)].imputed for i in range(1, 6)] == [False, True, True, False, True]
    assert [found[day(i)].sleep_quality for i in (1, 2, 4, 5, 7, 8, 10)] == [None, None, 2.0, 2.0, 4.0, 3.0, None]
    assert [found[day(i)].energy for i in (2, 5, 8)] == [1.0, 1.5, 2.5] and found[day(8)].mood == 1.0
    assert {found[day(i)].sleep_hours for i in range(1, 10)} == {7.1} and found[day(10)].sleep_hours is None


def test_an_athlete_without_gaps_scores_as_before(spark):
    daily = checkins(spark, [(1 + i % 5, 1 + i % 4, 3, 1 + i % 3, 2, 6 + i % 3 / 4) for i in range(60)])
    columns = ["date", "readiness", "status", "baseline_building"]
    expected = readiness.score_checkins(daily).select(*columns).collect()
    assert sorted(readiness.scored_days(daily).select(*columns).collect()) == sorted(expected)


def test_baseline_needs_given_values(spark):
    # Every fifth day: the 28 days before hold 5 or 6 given values, never 7.
    sparse = checkins(spark, [(1 + i % 5, 1 + i % 4, 3, 2, 2, 7.0) for i in range(30)], spacing=5)
    rows = readiness.scored_days(sparse)
    assert rows.where("NOT imputed AND NOT baseline_building").count() == 0
    assert rows.where("imputed AND (readiness IS NOT NULL OR status != 'unknown' OR baseline_building)").count() == 0


def test_imputed_values_depend_on_earlier_days_and_stay_in_range(spark, small):
    store = read_table(spark, small, "checkin_store")
    whole = readiness.readiness_imputed(spark, small)
    assert whole.where("NOT imputed").count() == store.count()
    cut = store.groupBy("athlete_id").agg(F.expr("percentile_approx(unix_date(date), 0.5)").alias("cut"))
    first = fill_skipped_days(store.join(cut, "athlete_id").where("unix_date(date) <= cut"))
    same = first.alias("a").join(whole.alias("b"), ["athlete_id", "date"])
    assert same.count() == first.count() and same.where(" OR ".join(f"NOT (a.{c} <=> b.{c})" for c in COMPONENTS)).count() == 0
