"""Jobs over rated sessions, against pandas over the same rows and on cases worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from formcast.config import COMPONENTS, DEFAULT_CONFIG
from formcast.operators.weights import learn_weights, weight_quality
from formcast.plans import load, readiness
from formcast.sources.tables import read_activities, read_table
from helpers import day

SAME = lambda a, b: (pd.isna(a) and pd.isna(b)) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def plain_sessions(spark, root):
    """Current activities with a date and their rating if it counts, in pandas."""
    acts = read_activities(spark, root).toPandas().sort_values("uploaded_at").drop_duplicates("activity_id", keep="last")
    acts = acts[acts.date.notna()]
    rated = read_table(spark, root, "session_ratings").toPandas()
    return acts, acts.merge(rated[rated.rpe.between(1, 10)], on="activity_id")


def made_up_pairs(spark, n=6000, athletes=30):
    """Exertion falls with energy for everyone, and with mood for the first athlete, who has most sessions."""
    rng, rows = np.random.default_rng(1), []
    for i in range(n):
        athlete = 0 if i % 2 else int(rng.integers(1, athletes))
        z = rng.normal(size=6)
        rpe = 5 - 1.2 * z[1] - (1.5 * z[3] if athlete == 0 else 0) + 0.5 * z[5] + rng.normal()
        rows.append((athlete, day(1 + i % 300), int(min(10, max(1, round(rpe)))), *[None if rng.random() < 0.1 else float(x) for x in z]))
    return spark.createDataFrame(rows, "athlete_id long, date date, rpe int, " + ", ".join(f"z_{c} double" for c in COMPONENTS))


def test_weights_follow_what_matters(spark):
    pairs = made_up_pairs(spark)
    athletes = spark.createDataFrame([(i,) for i in [*range(30), 99, 99]], "athlete_id long")
    taught, later = pairs.where(F.col("date") < day(200)), pairs.where(F.col("date") >= day(200))
    weights = learn_weights(athletes, taught)
    found = weights.toPandas().pivot(index="athlete_id", columns="component", values="weight")
    assert len(found) == 31 and (found > 0).all().all() and np.allclose(found.sum(axis=1), 5.8, atol=1e-9)
    assert found.loc[0, "mood"] > found.loc[0, "energy"] * 0.9 and (found.drop(0).energy > found.drop(0).mood).all()
    assert {r.n_pairs for r in weights.where("athlete_id = 99").collect()} == {0}
    report = weight_quality(weights, later).first()
    assert report.n_pairs == later.count() and report.r_learned < report.r_configured - 0.05


def test_configured_weights_without_any_pair(spark):
    pairs = made_up_pairs(spark, n=10).where("false")
    found = learn_weights(spark.createDataFrame([(1,)], "athlete_id long"), pairs).collect()
    assert all(math.isclose(r.weight, DEFAULT_CONFIG.weights[r.component]) and r.n_pairs == 0 for r in found) and len(found) == 6
