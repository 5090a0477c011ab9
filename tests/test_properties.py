"""Laws of the model: prefixes, independence, order and totals."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from formcast.operators.activities import load_activities
from formcast.plans.load import daily_load_series
from formcast.plans.readiness import score_checkins, scored_with_load
from formcast.sources.tables import read_activities, read_checkin_store

SCORE_COLS = ["athlete_id", "date", "readiness", "status", "baseline_building"]


def _frame(df, cols):
    return df.select(*cols).toPandas().sort_values(["athlete_id", "date"]).reset_index(drop=True)


def test_later_checkins_never_change_earlier_scores(spark, odd):
    store = read_checkin_store(spark, odd)
    cut = store.select(F.percentile_approx("date", 0.5).alias("d")).first().d
    full = _frame(score_checkins(store).where(F.col("date") <= F.lit(cut)), SCORE_COLS)
    prefix = _frame(score_checkins(store.where(F.col("date") <= F.lit(cut))), SCORE_COLS)
    pd.testing.assert_frame_equal(full, prefix)


def test_athletes_do_not_affect_each_other_scores(spark, odd):
    store = read_checkin_store(spark, odd)
    acts = read_activities(spark, odd)
    ids = [r.athlete_id for r in store.select("athlete_id").distinct().orderBy("athlete_id").limit(3).collect()]
    one = F.col("athlete_id").isin(ids)
    together = _frame(scored_with_load(store, acts).where(one), SCORE_COLS + ["acwr"])
    alone = _frame(scored_with_load(store.where(one), acts.where(one)), SCORE_COLS + ["acwr"])
    pd.testing.assert_frame_equal(together, alone)


def test_row_order_and_partitioning_do_not_matter(spark, odd):
    store = read_checkin_store(spark, odd)
    acts = read_activities(spark, odd)
    base = _frame(scored_with_load(store, acts), SCORE_COLS + ["acwr"])
    shuffled = _frame(
        scored_with_load(store.repartition(7, F.rand(3)), acts.repartition(5, F.rand(11)).orderBy(F.rand(5))),
        SCORE_COLS + ["acwr"],
    )
    pd.testing.assert_frame_equal(base, shuffled)


def test_gap_filling_keeps_each_athletes_total(spark, odd):
    acts = read_activities(spark, odd)
    totals = daily_load_series(acts).groupBy("athlete_id").agg(F.sum("load").alias("t"))
    efforts = load_activities(acts).groupBy("athlete_id").agg(F.coalesce(F.sum("relative_effort"), F.lit(0.0)).alias("e"))
    bad = totals.join(efforts, "athlete_id", "full_outer").where(
        F.col("t").isNull() | F.col("e").isNull() | (F.abs(F.col("t") - F.col("e")) > 1e-6 * F.greatest(F.lit(1.0), F.abs("e")))
    )
    assert bad.count() == 0


def test_scores_stay_in_range(spark, odd):
    s = scored_with_load(read_checkin_store(spark, odd), read_activities(spark, odd))
    assert s.where((F.col("readiness") < 0) | (F.col("readiness") > 100)).count() == 0
    assert s.where(F.col("readiness").isNull() & (F.col("status") != "unknown")).count() == 0
