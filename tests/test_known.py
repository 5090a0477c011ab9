"""Scores as they were seen, against the load series recomputed for every single check-in."""

from __future__ import annotations

import datetime as dt
import math
import random

from formcast import schemas
from formcast.operators.known import acwr_seen
from formcast.plans import readiness
from helpers import T0, day


def plain_acwr(versions, athlete, date, at):
    """The ratio on one day from the versions uploaded by then, as a plain loop over days."""
    latest = {}
    for v in sorted((v for v in versions if v.uploaded_at <= at), key=lambda v: v.uploaded_at):
        latest[v.activity_id] = v
    known = [v for v in latest.values() if v.date and v.athlete_id == athlete]
    if not known or not min(v.date for v in known) <= date <= max(v.date for v in known) or (date - min(v.date for v in known)).days < 27:
        return None
    effort = lambda v: 0.0 if v.relative_effort is None or math.isnan(v.relative_effort) else v.relative_effort
    load = lambda days: sum(effort(v) for v in known if 0 <= (date - v.date).days < days)
    return load(7) / (load(28) / 4) if load(28) else None


def test_matches_a_series_recomputed_per_checkin(spark):
    rng, activities, checkins = random.Random(4), [], []
    for i in range(260):
        d, athlete = rng.randint(1, 70), rng.randint(1, 2)
        at = T0 + dt.timedelta(days=d - 1, hours=rng.choice([-3, 0, 2, 30, 800]))
        for _ in range(rng.choice([1, 1, 1, 2, 3])):
            date = None if rng.random() < 0.05 else day(max(1, d + rng.choice([0, 0, 0, -40, 3])))
            effort = rng.choice([None, math.nan, 0.0, 10.0, 20.0, 35.0])
            row = (i, athlete, date, None, "Run", 60, 1, effort, None, None, at)
            activities += [row] * rng.choice([1, 1, 2])
            at += dt.timedelta(hours=rng.choice([1, 24, 400]))
    for athlete in (1, 2, 3):
        for d in range(1, 75):
            checkins.append((athlete, day(d), 3, 3, 3, 3, 3, 7.0, None, T0 + dt.timedelta(days=d - 1 + rng.choice([0, 0, 0, 10]), hours=rng.choice([0, 9]))))
    versions, rows = spark.createDataFrame(activities, schemas.ACTIVITIES), spark.createDataFrame(checkins, schemas.CHECKIN_STORE)
    kept, stored = versions.collect(), rows.collect()
    expected = {(r.athlete_id, r.date): plain_acwr(kept, r.athlete_id, r.date, r.created_at) for r in stored}
    found = {(r.athlete_id, r.date): r.acwr_seen for r in acwr_seen(rows, versions).collect()}
    assert sum(x is not None for x in expected.values()) > 40
    for key, x in expected.items():
        assert (found.get(key) is None) == (x is None) and (x is None or math.isclose(found[key], x))


def test_restated_scores(spark, odd):
    rows = readiness.readiness_as_seen(spark, odd).collect()
    now = {(r.athlete_id, r.date): r for r in readiness.readiness_with_load(spark, odd).collect()}
    assert len(rows) == len(now) and any(r.restated for r in rows) and not all(r.restated for r in rows)
    for r in rows:
        base = now[r.athlete_id, r.date].readiness_base
        assert (r.readiness, r.status) == (now[r.athlete_id, r.date].readiness, now[r.athlete_id, r.date].status)
        assert r.restated == ((r.readiness, r.status) != (r.readiness_seen, r.status_seen))
        if r.acwr_seen is None or 1.3 < r.acwr_seen <= 1.5 or r.acwr_seen < 0.8:
            assert r.readiness_seen == base
        elif base is not None:
            change = -15 if r.acwr_seen > 1.5 else 3
            assert r.readiness_seen == round(min(100.0, max(0.0, base + change)), 1)
