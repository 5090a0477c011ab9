"""Training load with estimates for sessions recorded without heart rate, which have no effort.

Effort is taken to grow with moving time, at a rate of the athlete and the sport
that earlier sessions teach. As estimates are sums over time, activities are
summed per athlete, day and sport before anything is joined to them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.config import DEFAULT_CONFIG, ModelConfig
from formcast.functions.text import sport_key
from formcast.operators.activities import load_activities
from formcast.operators.series import fill_calendar, spread_athletes
from formcast.plans.load import series_from_daily
from formcast.sources import fs
from formcast.sources.tables import read_activities

#: Only efforts before this day teach; the days from it on test the estimates.
TEST_DAY = dt.date(2025, 7, 1)
#: So much moving time counts for the wider group's rate: few sessions of one's own say little.
PRIOR_SECONDS = 4 * 3600.0
COMPLETED_COLUMNS = ["athlete_id", "date", "load", "expected_load", "missing_load", "atl", "ctl", "tsb", "acwr"]


def daily_by_sport(activities: DataFrame) -> DataFrame:
    """Per athlete, day and sport: effort, and the moving time of sessions with and without a known effort."""
    known = F.col("relative_effort").isNotNull()
    seconds = F.col("moving_time_s").cast("double")
    total = lambda condition: F.coalesce(F.sum(F.when(condition, seconds)), F.lit(0.0))
    return load_activities(activities, ["sport_type", "moving_time_s"]).groupBy("athlete_id", "date", F.coalesce(sport_key(F.col("sport_type")), F.lit("")).alias("sport")).agg(
        F.coalesce(F.sum("relative_effort"), F.lit(0.0)).alias("load"),
        F.count("relative_effort").alias("n_known"),
        total(known).alias("known_s"),
        total(~known).alias("missing_s"),
    )


def with_rates(days: DataFrame, day: dt.date) -> DataFrame:
    """Add ``rate``, effort per second, learned from the days before ``day``.

    An athlete's rate in a sport leans towards the sport's rate times how the
    athlete compares with others, and that towards all sessions' rate, the more
    so the less moving time there is. Without any known effort it is 0.
    """
    pairs = days.where((F.col("date") < F.lit(day)) & (F.col("n_known") > 0)).groupBy("athlete_id", "sport").agg(F.sum("load").alias("e"), F.sum("known_s").alias("t"))
    overall = F.lit(pairs.agg(F.try_divide(F.sum("e"), F.sum("t"))).first()[0] or 0.0)
    prior = F.lit(PRIOR_SECONDS)
    sports = pairs.groupBy("sport").agg(((F.sum("e") + prior * overall) / (F.sum("t") + prior)).alias("sport_rate"))
    compared = pairs.join(sports, "sport")
    athletes = compared.groupBy("athlete_id").agg(
        F.try_divide(F.sum("e") + prior * overall, F.sum(F.col("t") * F.col("sport_rate")) + prior * overall).alias("factor")
    )
    usual = F.coalesce("sport_rate", overall) * F.coalesce("factor", F.lit(1.0))
    known = days.join(sports, "sport", "left").join(athletes, "athlete_id", "left").join(pairs, ["athlete_id", "sport"], "left")
    rate = (F.coalesce("e", F.lit(0.0)) + prior * usual) / (F.coalesce("t", F.lit(0.0)) + prior)
    return known.withColumn("rate", rate).select(*days.columns, "rate")


def estimate_quality(daily: DataFrame, day: dt.date) -> DataFrame:
    """One row on the days from ``day`` on: mean error of the estimates, and of each athlete's mean effort in their place."""
    before, later = daily.where(F.col("date") < F.lit(day)), daily.where((F.col("date") >= F.lit(day)) & (F.col("n_known") > 0))
    mean = F.try_divide(F.sum("load"), F.sum("n_known"))
    overall = F.lit(before.agg(mean).first()[0] or 0.0)
    own = before.groupBy("athlete_id").agg(mean.alias("mean_effort"))
    plain = F.coalesce("mean_effort", overall) * F.col("n_known")
    return later.join(own, "athlete_id", "left").agg(
        F.count("*").alias("n_days"),
        F.avg(F.abs(F.col("expected_load") - F.col("load"))).alias("error"),
        F.avg(F.abs(plain - F.col("load"))).alias("error_of_means"),
        F.try_divide(F.sum("expected_load"), F.sum("load")).alias("total_ratio"),
    )


def run_completed_load(activities: DataFrame, out_dir: str, day: dt.date = TEST_DAY, cfg: ModelConfig = DEFAULT_CONFIG) -> None:
    """Write daily loads with estimates, a report of how good these are, and the completed load series."""
    spark = activities.sparkSession
    daily_by_sport(activities).write.parquet(f"{out_dir}/by_sport")
    rated = with_rates(spark.read.parquet(f"{out_dir}/by_sport"), day)
    rated.groupBy("athlete_id", "date").agg(
        F.sum("load").alias("load"), F.sum("n_known").alias("n_known"),
        F.sum(F.col("known_s") * F.col("rate")).alias("expected_load"), F.sum(F.col("missing_s") * F.col("rate")).alias("missing_load"),
    ).write.parquet(f"{out_dir}/daily")
    daily = spark.read.parquet(f"{out_dir}/daily")
    estimate_quality(daily, day).write.parquet(f"{out_dir}/report")
    parts = daily.withColumn("known_load", F.col("load")).withColumn("load", F.col("load") + F.col("missing_load"))
    filled = fill_calendar(spread_athletes(parts, daily), dict.fromkeys(("load", "known_load", "expected_load", "missing_load"), 0.0))
    series = series_from_daily(filled, cfg, keep=("known_load", "expected_load", "missing_load"))
    series.withColumn("load", F.col("known_load")).select(*COMPLETED_COLUMNS).write.parquet(f"{out_dir}/series")


def training_load_completed(spark: SparkSession, root: str, day: dt.date = TEST_DAY, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The load series with estimated efforts for sessions recorded without heart rate, as written."""
    out = fs.new_work_dir(spark, "training_load_completed")
    run_completed_load(read_activities(spark, root), out, day, cfg)
    return spark.read.parquet(f"{out}/series")
