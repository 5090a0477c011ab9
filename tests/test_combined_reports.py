"""The combined reports agree with the separate jobs they gather."""

from __future__ import annotations

import math

import pytest

from formcast.plans import load, reports


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_load_report_gathers_summary_recent_days_and_peaks(spark, tables):
    from conftest import data_dir

    root = data_dir(tables)
    rep = {r.athlete_id: r for r in load.load_report(spark, root).collect()}
    summary = {r.athlete_id: r for r in load.load_summary(spark, root).collect()}
    assert set(rep) == set(summary)
    for a, s in summary.items():
        r = rep[a]
        assert (r.first_date, r.last_date, r.n_days) == (s.first_date, s.last_date, s.n_days)
        assert _close(r.total_load, s.total_load) and _close(r.peak_load, s.peak_load)
    recent = {}
    for r in load.recent_load(spark, root).collect():
        recent.setdefault(r.athlete_id, []).append(r)
    peaks = {}
    for r in load.peak_load_days(spark, root).collect():
        peaks.setdefault(r.athlete_id, []).append(r)
    for a, r in rep.items():
        got = sorted((d.date, d.load, d.atl, d.ctl, d.tsb, d.acwr) for d in r.last_7_days)
        exp = sorted((d.date, d.load, d.atl, d.ctl, d.tsb, d.acwr) for d in recent[a])
        assert got == exp
        assert sorted((p.rank, p.date, p.load) for p in r.peak_days) == sorted(
            (p.rank, p.date, p.load) for p in peaks[a]
        )


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_analysis_report_gathers_the_batch_statistics(spark, tables):
    from conftest import data_dir

    root = data_dir(tables)
    rep = {r.athlete_id: r for r in reports.analysis_report(spark, root).collect()}
    summary = {r.athlete_id: r for r in reports.readiness_summary(spark, root).collect()}
    assert set(rep) == set(summary)
    for a, s in summary.items():
        r = rep[a]
        assert (r.first_date, r.last_date, r.n_rows) == (s.first_date, s.last_date, s.n_rows)
        assert _close(r.min_readiness, s.min_readiness) and _close(r.max_readiness, s.max_readiness)
        assert _close(r.mean_readiness, s.mean_readiness)
    statuses = {}
    for r in reports.status_distribution(spark, root).collect():
        statuses.setdefault(r.athlete_id, {})[r.status] = r.n_rows
    corr = {}
    for r in reports.component_correlation(spark, root).collect():
        corr.setdefault(r.athlete_id, {})[r.component] = r.r
    episodes = {}
    for r in reports.fatigue_episodes(spark, root).collect():
        episodes.setdefault(r.athlete_id, []).append((r.start_date, r.end_date, r.n_rows))
    for a, r in rep.items():
        assert dict(r.status_counts) == statuses[a]
        assert set(r.correlations) == set(corr[a])
        assert all(_close(r.correlations[c], corr[a][c]) for c in corr[a])
        assert sorted((p.start_date, p.end_date, p.n_rows) for p in r.fatigue_periods) == sorted(episodes.get(a, []))
