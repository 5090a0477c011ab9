"""The model recomputed row by row in pandas, per athlete, against the Spark jobs."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from formcast.plans.load import load_series
from formcast.plans.readiness import score_checkins
from formcast.sources.tables import read_activities, read_checkin_store

WEIGHTS = {"sleep_quality": 1.0, "energy": 1.2, "freshness": 1.0, "mood": 0.8, "motivation": 0.8, "sleep_hours": 1.0}
ITEMS = ["sleep_quality", "energy", "freshness", "mood", "motivation"]


def _weighted(pairs):
    pairs = [(v, w) for v, w in pairs if v is not None and not math.isnan(v)]
    if not pairs:
        return None, 0
    num = 0.0
    den = 0.0
    for v, w in pairs:
        num += v * w
        den += w
    return num / den, len(pairs)


def _status(s):
    if s is None:
        return "unknown"
    return "fresh" if s >= 60 else "normal" if s >= 40 else "caution" if s >= 28 else "fatigue"


def score_athlete(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("date").reset_index(drop=True)
    out = []
    for i in range(len(rows)):
        zs = []
        for c in ITEMS + ["sleep_hours"]:
            hist = [float(v) for v in rows[c].iloc[max(0, i - 28):i] if pd.notna(v)]
            x = rows[c].iloc[i]
            x = None if pd.isna(x) else float(x)
            if len(hist) < 7:
                z = None
            elif max(hist) == min(hist):
                z = 0.0
            else:
                z = None if x is None else (x - np.mean(hist)) / np.std(hist, ddof=1)
            zs.append((z, WEIGHTS[c]))
        mean_z, n_z = _weighted(zs)
        if n_z >= 3:
            raw = 50 + 15 * mean_z
        else:
            parts = [(None if pd.isna(rows[c].iloc[i]) else (float(rows[c].iloc[i]) - 1) / 4, WEIGHTS[c]) for c in ITEMS]
            h = rows["sleep_hours"].iloc[i]
            parts.append((None if pd.isna(h) else min(max((float(h) - 5) / 3.5, 0.0), 1.0), WEIGHTS["sleep_hours"]))
            m, _ = _weighted(parts)
            raw = None if m is None else m * 100
        clipped = None if raw is None else min(max(raw, 0.0), 100.0)
        out.append((rows["athlete_id"].iloc[i], rows["date"].iloc[i], None if clipped is None else round(clipped, 1), _status(clipped), n_z < 3))
    return pd.DataFrame(out, columns=["athlete_id", "date", "readiness", "status", "baseline_building"])


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_scores_match_a_row_by_row_computation(spark, tables):
    from conftest import data_dir

    store = read_checkin_store(spark, data_dir(tables))
    got = score_checkins(store).select("athlete_id", "date", "readiness", "status", "baseline_building").toPandas()
    raw = store.toPandas()
    ids = sorted(raw.athlete_id.unique())
    expected = pd.concat([score_athlete(raw[raw.athlete_id == a]) for a in ids])
    got = got[got.athlete_id.isin(ids)]
    merged = got.merge(expected, on=["athlete_id", "date"], suffixes=("", "_exp"))
    assert len(merged) == len(expected) == len(got)
    same = (merged.readiness.isna() & merged.readiness_exp.isna()) | (merged.readiness == merged.readiness_exp)
    assert same.all(), merged[~same].head()
    assert (merged.status == merged.status_exp).all()
    assert (merged.baseline_building == merged.baseline_building_exp).all()


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_load_series_matches_a_day_by_day_loop(spark, tables):
    from conftest import data_dir

    acts = read_activities(spark, data_dir(tables))
    got = load_series(acts).toPandas()
    raw = acts.toPandas()
    cur = raw.sort_values("uploaded_at").groupby("activity_id").tail(1)
    cur = cur[cur.date.notna()]
    a7, a42 = 1 - math.exp(-1 / 7), 1 - math.exp(-1 / 42)
    for athlete, g in cur.groupby("athlete_id"):
        daily = g.groupby("date")["relative_effort"].apply(lambda s: float(np.nansum(s.to_numpy(dtype=float))))
        days = pd.date_range(min(daily.index), max(daily.index), freq="D").date
        loads = [daily.get(d, 0.0) for d in days]
        atl = ctl = None
        mine = got[got.athlete_id == athlete].sort_values("date")
        assert list(mine.date) == list(days)
        for i, (row, x) in enumerate(zip(mine.itertuples(), loads)):
            atl = x if atl is None else (1 - a7) * atl + a7 * x
            ctl = x if ctl is None else (1 - a42) * ctl + a42 * x
            assert abs(row.load - x) < 1e-9 and abs(row.atl - atl) < 1e-9 and abs(row.ctl - ctl) < 1e-9
            if i >= 27:
                chronic = sum(loads[i - 27:i + 1]) / 4
                acwr = None if chronic == 0 else sum(loads[i - 6:i + 1]) / chronic
            else:
                acwr = None
            assert (acwr is None and pd.isna(row.acwr)) or abs(row.acwr - acwr) < 1e-12
