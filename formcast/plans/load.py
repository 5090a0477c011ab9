"""Training-load jobs: the daily load series and the reports built on it.

The series is the performance-manager model: daily load (summed effort, rest
days 0), ATL and CTL (exponentially weighted acute and chronic load), TSB
(CTL - ATL, freshness) and ACWR (7-day load over the weekly mean of 28 days).

Plan shape: activities are reduced to their current versions (shuffle on
``activity_id``), summed per athlete-day with map-side partial aggregation
(shuffle on ``(athlete_id, date)``), then every window runs after one shuffle on
``athlete_id`` over at most one row per calendar day. Reports that group by
athlete reuse that partitioning and add no exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formcast.config import DEFAULT_CONFIG, ModelConfig
from formcast.functions.numeric import round_tenth_scaled, snap_to_zero
from formcast.functions.scoring import load_zone
from formcast.functions.text import duration_text
from formcast.operators.activities import current_versions, daily_effort, load_activities
from formcast.operators.runs import number_runs, top_k
from formcast.operators.series import add_day_index, add_ewma, fill_calendar, rolling_sum_sql, spread_athletes
from formcast.sources.tables import read_activities

SERIES_COLUMNS = ["athlete_id", "date", "load", "atl", "ctl", "tsb", "acwr"]


# --------------------------------------------------------------------------- builders


def daily_load_series(activities: DataFrame) -> DataFrame:
    """Gap-free daily load per athlete: ``(athlete_id, date, load)``."""
    daily = daily_effort(spread_athletes(load_activities(activities), activities))
    return fill_calendar(daily.select("athlete_id", "date", "load"), {"load": 0.0})


def series_from_daily(daily: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG, keep: Sequence[str] = ()) -> DataFrame:
    """The full load series from a gap-free daily load.

    Columns: ``athlete_id, date, load, atl, ctl, tsb, acute_load, chronic_load,
    acwr``. ``acute_load`` is NULL on the first 6 days, ``chronic_load`` (28-day
    sum / 4) on the first 27; ``acwr`` is their ratio, NULL when either is NULL
    or the divisor is 0. The ratio is taken on unrounded sums, so boundary
    values such as 0.8 come out exactly. ``keep`` names further columns of
    ``daily`` to pass on.
    """
    s = add_day_index(daily)
    weeks = float(cfg.chronic_days / cfg.acute_days)
    s = s.selectExpr(
        "*",
        f"{rolling_sum_sql('load', cfg.acute_days)} AS acute_load",
        f"({rolling_sum_sql('load', cfg.chronic_days)}) / {weeks!r}D AS chronic_load",
    ).selectExpr("*", "try_divide(acute_load, chronic_load) AS acwr")
    s = add_ewma(s, "load", {"atl": cfg.atl_tau, "ctl": cfg.ctl_tau})
    return s.selectExpr(
        "athlete_id", "date", "load", "atl", "ctl", "ctl - atl AS tsb", "acute_load", "chronic_load", "acwr", *keep
    )


def load_series(activities: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Activities to the full daily load series (see :func:`series_from_daily`)."""
    return series_from_daily(daily_load_series(activities), cfg)


def _series(spark: SparkSession, root: str, cfg: ModelConfig) -> DataFrame:
    return load_series(read_activities(spark, root), cfg)


def _snapped_tsb(cfg: ModelConfig):
    return snap_to_zero(F.col("tsb"), cfg.tsb_zero_tolerance)


# --------------------------------------------------------------------------- jobs


def training_load(spark: SparkSession, root: str, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each athlete's gap-free daily series of load, atl, ctl, tsb and acwr."""
    return _series(spark, root, cfg).select(*SERIES_COLUMNS)


def write_training_load(series: DataFrame, path: str, buckets: int = 64) -> None:
    """Write the daily load table partitioned by athlete.

    Rows are placed in ``buckets`` folders by a hash of ``athlete_id`` (never one
    folder per athlete) and sorted by athlete and date inside each file, so
    :func:`read_athlete_series` prunes a lookup of a few athletes to their
    folders and reads contiguous ranges. Large folders are split over several
    tasks, so the number of writers grows with the table.
    """
    (
        series.withColumn("athlete_bucket", athlete_bucket(F.col("athlete_id"), buckets))
        .hint("rebalance", "athlete_bucket")
        .sortWithinPartitions("athlete_id", "date")
        .write.mode("errorifexists")
        .partitionBy("athlete_bucket")
        .parquet(path)
    )


def athlete_bucket(athlete_id, buckets: int = 64):
    """The folder number of an athlete in a table written by :func:`write_training_load`."""
    return F.pmod(F.xxhash64(athlete_id), F.lit(buckets)).cast("int")


def read_athlete_series(spark: SparkSession, path: str, athlete_ids: list[int], buckets: int = 64) -> DataFrame:
    """Rows of the given athletes from a table written by :func:`write_training_load`.

    The bucket of each id is computed on the driver from the ids alone, so
    Spark prunes the scan to those folders.
    """
    ids = [int(a) for a in athlete_ids]
    if not ids:
        return spark.read.parquet(path).where(F.lit(False)).drop("athlete_bucket")
    buckets_of = [athlete_bucket(F.lit(a).cast("long"), buckets).alias(f"b{i}") for i, a in enumerate(ids)]
    folders = sorted(set(spark.range(1).select(*buckets_of).first()))
    return (
        spark.read.parquet(path)
        .where(F.col("athlete_bucket").isin(folders))
        .where(F.col("athlete_id").isin(ids))
        .drop("athlete_bucket")
    )


def daily_load(spark: SparkSession, root: str) -> DataFrame:
    """Summed effort per athlete-day with rest days filled with zero load."""
    return daily_load_series(read_activities(spark, root))


def atl_ctl(spark: SparkSession, root: str, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Acute and chronic exponentially weighted load and freshness per calendar day."""
    return _series(spark, root, cfg).select("athlete_id", "date", "load", "atl", "ctl", "tsb")


def acwr(spark: SparkSession, root: str, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Acute:chronic workload ratio per athlete-day."""
    s = add_day_index(daily_load_series(read_activities(spark, root)))
    weeks = float(cfg.chronic_days / cfg.acute_days)
    s = s.selectExpr(
        "athlete_id",
        "date",
        f"{rolling_sum_sql('load', cfg.acute_days)} AS acute_load",
        f"({rolling_sum_sql('load', cfg.chronic_days)}) / {weeks!r}D AS chronic_load",
    )
    return s.selectExpr("*", "try_divide(acute_load, chronic_load) AS acwr")


def tsb_zones(spark: SparkSession, root: str, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Freshness split into positive and negative parts, zero counting as fresh."""
    s = _series(spark, root, cfg).withColumn("tsb", _snapped_tsb(cfg))
    return s.select(
        "athlete_id",
        "date",
        "tsb",
        F.when(F.col("tsb") > 0, F.col("tsb")).otherwise(F.lit(0.0)).alias("tsb_pos"),
        F.when(F.col("tsb") < 0, F.col("tsb")).otherwise(F.lit(0.0)).alias("tsb_neg"),
        (F.col("tsb") >= 0).alias("fresh"),
    )


def load_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per athlete: calendar span, number of days, total and peak daily load."""
    s = daily_load_series(read_activities(spark, root))
    return s.groupBy("athlete_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_days"),
        F.sum("load").alias("total_load"),
        F.max("load").alias("peak_load"),
    )


def load_kpis(spark: SparkSession, root: str, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Current fitness, fatigue, freshness and workload ratio on each athlete's last day."""
    s = _series(spark, root, cfg)
    last = s.groupBy("athlete_id").agg(
        F.max_by(F.struct("date", "ctl", "atl", "tsb", "acwr"), "date").alias("k")
    )
    return last.select(
        "athlete_id",
        F.col("k.date").alias("last_date"),
        F.col("k.ctl").alias("ctl"),
        F.col("k.atl").alias("atl"),
        F.col("k.tsb").alias("tsb"),
        F.col("k.acwr").alias("acwr"),
    )


def peak_load_days(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Each athlete's ``k`` highest daily loads, rest days eligible, ties to the earlier day."""
    s = daily_load_series(read_activities(spark, root))
    top = top_k(s, k, [F.col("load").desc(), F.col("date").asc()])
    return top.select("athlete_id", F.col("rank").cast("int"), "date", "load")


def recent_load(spark: SparkSession, root: str, days: int = 7, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The last ``days`` days of each athlete's series, rounded to one decimal."""
    s = _series(spark, root, cfg)
    last = top_k(s, days, [F.col("date").desc()])
    return last.select(
        "athlete_id",
        "date",
        *[round_tenth_scaled(F.col(c)).alias(c) for c in ("load", "atl", "ctl", "tsb", "acwr")],
    )


def negative_tsb_periods(spark: SparkSession, root: str, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Maximal runs of consecutive calendar days with negative freshness."""
    s = _series(spark, root, cfg).withColumn("tsb", _snapped_tsb(cfg))
    s = number_runs(s.withColumn("neg", F.col("tsb") < 0), "neg")
    return (
        s.where("neg")
        .groupBy("athlete_id", "run_id")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count(F.lit(1)).alias("n_days"),
            F.min("tsb").alias("min_tsb"),
        )
        .drop("run_id")
    )


def load_stress(spark: SparkSession, root: str, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per athlete-day stress features: load above norm, freshness deficit, weekend."""
    s = _series(spark, root, cfg).withColumn("tsb", _snapped_tsb(cfg))
    p = Window.partitionBy("athlete_id")

    def sd(c: str):
        v = F.stddev_samp(c).over(p)
        return F.when(v.isNull() | F.isnan(v) | (v < F.lit(1e-9)), F.lit(1.0)).otherwise(v)

    s = s.withColumns({"load_mean": F.avg("load").over(p), "load_sd": sd("load"), "tsb_sd": sd("tsb")})
    acute = (F.col("load") - F.col("load_mean")) / F.col("load_sd")
    chronic = -F.col("tsb") / F.col("tsb_sd")
    return s.select(
        "athlete_id",
        "date",
        "load_mean",
        "load_sd",
        "tsb_sd",
        F.when(acute > 0, acute).otherwise(F.lit(0.0)).alias("acute_stress"),
        F.when(chronic > 0, chronic).otherwise(F.lit(0.0)).alias("chronic_stress"),
        (F.call_function("weekday", F.col("date")) >= 5).alias("weekend"),
    )


def acwr_zone_days(spark: SparkSession, root: str, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per athlete, calendar days in each workload-ratio zone."""
    s = _series(spark, root, cfg).withColumn("zone", load_zone(F.col("acwr"), cfg))

    def n(z: str):
        return F.count(F.when(F.col("zone") == z, F.lit(1))).alias(f"n_{z}")

    return s.groupBy("athlete_id").agg(
        F.count(F.lit(1)).alias("n_days"), n("null"), n("low"), n("sweet"), n("high"), n("spike")
    )


def active_athletes_approx(spark: SparkSession, root: str, lg_config_k: int = 16) -> DataFrame:
    """Approximate distinct athletes with an activity, per day.

    Each task folds its rows into one HyperLogLog sketch per day, so only
    sketches cross the network, never athlete ids. The sketch counts small sets
    exactly (below a few hundred values it keeps the distinct hashes) and has a
    relative standard error of about 0.4% beyond.
    """
    acts = load_activities(read_activities(spark, root)).select("athlete_id", "date")
    return acts.groupBy("date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("athlete_id", lg_config_k)).alias("approx_athletes")
    )


def recent_activities(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    """Each athlete's ``k`` latest activities as display rows."""
    cur = current_versions(
        read_activities(spark, root), ["athlete_id", "date", "sport_type", "moving_time_s", "relative_effort"]
    ).where(F.col("date").isNotNull())
    top = top_k(cur, k, [F.col("date").desc(), F.col("activity_id").desc()])
    effort = F.when(~F.isnan("relative_effort"), F.col("relative_effort"))
    return top.select(
        "athlete_id",
        F.col("rank").cast("int"),
        "activity_id",
        F.date_format("date", "yyyy-MM-dd").alias("date_text"),
        "sport_type",
        duration_text(F.col("moving_time_s")).alias("duration_text"),
        effort.try_cast("int").alias("effort"),
    )


def load_report(spark: SparkSession, root: str, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The load report, one row per athlete.

    Period, number of days, total and peak load, the last seven days rounded to
    one decimal and the five peak days, as bounded arrays of structs.
    """
    s = _series(spark, root, cfg)
    w_desc = Window.partitionBy("athlete_id").orderBy(F.col("date").desc())
    w_peak = Window.partitionBy("athlete_id").orderBy(F.col("load").desc(), F.col("date").asc())
    s = s.withColumn("_recent", F.row_number().over(w_desc)).withColumn("_peak", F.row_number().over(w_peak))
    recent = F.struct(
        F.col("date"),
        *[round_tenth_scaled(F.col(c)).alias(c) for c in ("load", "atl", "ctl", "tsb", "acwr")],
    )
    return s.groupBy("athlete_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_days"),
        F.sum("load").alias("total_load"),
        F.max("load").alias("peak_load"),
        F.array_sort(F.collect_list(F.when(F.col("_recent") <= 7, recent))).alias("last_7_days"),
        F.array_sort(
            F.collect_list(F.when(F.col("_peak") <= 5, F.struct(F.col("_peak").alias("rank"), "date", "load")))
        ).alias("peak_days"),
    )


def weekly_load_summary(spark: SparkSession, root: str, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per athlete and ISO week (Monday first): load total, training days and the week's closing state.

    ``n_days`` counts the week's calendar days inside the athlete's load
    calendar, ``training_days`` those with a positive load; ``atl``, ``ctl``,
    ``tsb`` and ``acwr`` are the values on the week's last calendar day. The
    grouping keeps the series' partitioning by athlete, so it adds no shuffle.
    """
    s = _series(spark, root, cfg).withColumn("week_start", F.date_trunc("week", F.col("date")).cast("date"))
    agg = s.groupBy("athlete_id", "week_start").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.count(F.when(F.col("load") > 0, F.lit(1))).alias("training_days"),
        F.sum("load").alias("total_load"),
        F.max_by(F.struct("atl", "ctl", "tsb", "acwr"), "date").alias("_last"),
    )
    return agg.select(
        "athlete_id",
        "week_start",
        "n_days",
        "training_days",
        "total_load",
        F.col("_last.atl").alias("atl"),
        F.col("_last.ctl").alias("ctl"),
        F.col("_last.tsb").alias("tsb"),
        F.col("_last.acwr").alias("acwr"),
    )


def monotony_strain(spark: SparkSession, root: str, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per athlete-day training monotony and strain over the 7 days ending that day.

    ``weekly_load`` is the 7-day load sum; ``monotony`` the mean daily load over
    its sample standard deviation; ``strain`` weekly load times monotony. All
    three are NULL on the athlete's first 6 calendar days, and monotony and
    strain also when the week's loads are all equal (no variation).
    """
    s = add_day_index(daily_load_series(read_activities(spark, root)))
    days = cfg.acute_days
    frame = f"OVER (PARTITION BY athlete_id ORDER BY date ROWS BETWEEN {days - 1} PRECEDING AND CURRENT ROW)"
    full = f"t >= {days - 1}"
    w = s.selectExpr(
        "athlete_id",
        "date",
        f"CASE WHEN {full} THEN sum(load) {frame} END AS weekly_load",
        f"CASE WHEN {full} THEN avg(load) {frame} END AS _mean",
        f"CASE WHEN {full} THEN stddev_samp(load) {frame} END AS _sd",
        f"CASE WHEN {full} THEN max(load) {frame} = min(load) {frame} END AS _flat",
    )
    return w.selectExpr(
        "athlete_id",
        "date",
        "weekly_load",
        "CASE WHEN NOT _flat THEN _mean / _sd END AS monotony",
        "CASE WHEN NOT _flat THEN weekly_load * (_mean / _sd) END AS strain",
    )
