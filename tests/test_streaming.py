"""Streaming jobs end equal to their batch forms, in any batching, across restarts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from formcast.plans.load import daily_load_series, load_series
from formcast.operators.activities import daily_effort, load_activities
from formcast.sources.tables import read_activities
from formcast.streaming.athletes import AthleteTable
from formcast.streaming.load import ActivityStream, LoadSeriesStream
from formcast.streaming.readiness import SCORED_SCHEMA


def _split_files(df, folder, n, order):
    """Write ``df`` as ``n`` flat Parquet files in ``folder``, mixing up the arrival order."""
    import glob
    import os

    os.makedirs(folder, exist_ok=True)
    parts = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(n)))
    for i in range(n):
        tmp = f"{folder}_tmp{i}"
        parts.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(tmp)
        (only,) = glob.glob(f"{tmp}/*.parquet")
        os.rename(only, f"{folder}/part{i}.parquet")


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_activity_stream_daily_load(spark, small, scratch_dir):
    acts = read_activities(spark, small)
    src = f"{scratch_dir}/acts"
    _split_files(acts, src, 3, ["activity_id", "uploaded_at"])
    run = ActivityStream(spark, f"{scratch_dir}/work")
    run.process(src, max_files_per_trigger=1)
    expected = daily_effort(load_activities(acts))
    cols = ["athlete_id", "date", "load", "n_activities"]
    assert _rows(run.daily(), cols) == _rows(expected, cols)
    assert run.compact() == run.versions.batch_ids()[-1]
    assert _rows(run.daily(), cols) == _rows(expected, cols)


def test_training_load_stream_rewrites_touched_athletes(spark, small, scratch_dir):
    acts = read_activities(spark, small)
    src = f"{scratch_dir}/acts"
    _split_files(acts, src, 3, ["activity_id", "uploaded_at"])
    run = LoadSeriesStream(spark, f"{scratch_dir}/work")
    run.process(src, max_files_per_trigger=1)
    got = run.current().toPandas().sort_values(["athlete_id", "date"]).reset_index(drop=True)
    exp = load_series(acts).select(*got.columns).toPandas().sort_values(["athlete_id", "date"]).reset_index(drop=True)
    assert len(got) == len(exp)
    assert (got[["athlete_id", "date"]].values == exp[["athlete_id", "date"]].values).all()
    for c in ["load", "atl", "ctl", "tsb"]:
        assert (abs(got[c] - exp[c]) < 1e-9).all()
    assert ((got.acwr - exp.acwr).abs().fillna(0) < 1e-12).all() and (got.acwr.isna() == exp.acwr.isna()).all()
    assert len(daily_load_series(acts).select("athlete_id").distinct().collect()) == got.athlete_id.nunique()


def _move(source, target, names):
    """Let files arrive: hand them over from one folder to another."""
    import os

    os.makedirs(target, exist_ok=True)
    for name in names:
        os.rename(f"{source}/{name}", f"{target}/{name}")


def test_load_series_resumes_after_a_stop_and_writes_touched_athletes_only(spark, small, scratch_dir):
    acts = read_activities(spark, small)
    one = acts.where("athlete_id IS NOT NULL").agg(F.min("athlete_id")).first()[0]
    _split_files(acts.where(F.col("athlete_id") != one), f"{scratch_dir}/others", 2, ["activity_id"])
    _split_files(acts.where(F.col("athlete_id") == one), f"{scratch_dir}/own", 1, ["activity_id"])
    source = f"{scratch_dir}/arrived"
    _move(f"{scratch_dir}/others", source, ["part0.parquet"])
    LoadSeriesStream(spark, f"{scratch_dir}/work").process(source)
    _move(f"{scratch_dir}/others", source, ["part1.parquet"])
    resumed = LoadSeriesStream(spark, f"{scratch_dir}/work")
    resumed.process(source)
    resumed.compact()
    spark.read.parquet(f"{scratch_dir}/own/part0.parquet").coalesce(1).write.mode("append").parquet(source)
    resumed.process(source)
    last = resumed.series.last_batch()
    assert [r.athlete_id for r in resumed.series.batches.read(last, after=last - 1).select("athlete_id").distinct().collect()] == [one]
    cols = ["athlete_id", "date", "load"]
    expected = _rows(load_series(acts), cols)
    assert _rows(resumed.current(), cols) == expected
    # Before its upload, the athlete had no rows; compaction changes none.
    assert _rows(resumed.series.read(last - 1), cols) == [r for r in expected if r[0] != one]
    resumed.compact()
    assert _rows(resumed.current(), cols) == expected
    assert len(resumed.series.expired()) == 1 + last + 1


def test_athlete_whose_rows_are_gone_disappears(spark, scratch_dir):
    table = AthleteTable(spark, scratch_dir, SCORED_SCHEMA)
    rows = spark.createDataFrame([(a, dt.date(2026, 1, d)) for a in (1, 2) for d in (1, 2)], "athlete_id long, date date")
    full = spark.createDataFrame([], SCORED_SCHEMA).unionByName(rows, allowMissingColumns=True)
    table.start(full)
    found = lambda: sorted((r.athlete_id, r.date.day) for r in table.read().collect())
    assert table.write(spark.createDataFrame([(1,), (3,)], "athlete_id long"), full.where("athlete_id = 3"), 0)
    assert found() == [(2, 1), (2, 2)]
    assert not table.write(rows.select("athlete_id").distinct(), full, 0)
    with pytest.raises(RuntimeError, match="missing"):
        table.write(rows.select("athlete_id").distinct(), full, 2)
    assert table.compact() == 1 == table.compact() and found() == [(2, 1), (2, 2)]
    assert table.write(rows.select("athlete_id").distinct(), full, 1) and len(found()) == 4
