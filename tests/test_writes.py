"""Jobs that write tables: exact round trips through fresh folders."""

from __future__ import annotations

from pyspark.sql import functions as F

from formcast.plans import load, readiness


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_training_load_written_by_athlete_bucket(spark, small, scratch_dir):
    series = load.training_load(spark, small)
    load.write_training_load(series, f"{scratch_dir}/tl", buckets=4)
    back = spark.read.parquet(f"{scratch_dir}/tl")
    assert back.select("athlete_bucket").distinct().count() <= 4
    assert back.count() == series.count()
    one = back.select("athlete_id").first().athlete_id
    picked = load.read_athlete_series(spark, f"{scratch_dir}/tl", [one], buckets=4)
    assert picked.count() == series.where(F.col("athlete_id") == one).count()
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(athlete_bucket" in plan


def test_scored_table_round_trip(spark, small, scratch_dir):
    scored = readiness.readiness_with_load(spark, small)
    readiness.write_scored(scored, f"{scratch_dir}/scored")
    cols = ["athlete_id", "date", "readiness", "status"]
    assert _rows(spark.read.parquet(f"{scratch_dir}/scored"), cols) == _rows(scored, cols)
