"""Reports over scored check-ins and the load series.

All reports start from the load-adjusted scores (see ``plans.readiness``).
Per-athlete reports group or window on ``athlete_id``, which the scoring
already shuffled on, so they add no exchange. Per-day population reports
group on ``date`` with partial aggregation before the shuffle, so a day on
which every athlete checks in is still pre-aggregated per task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formcast.config import COMPONENTS, DEFAULT_CONFIG, STATUSES, WELLNESS_ITEMS, ModelConfig
from formcast.functions.numeric import nan_to_null, pearson_from_regr, snap_to_zero
from formcast.functions.text import clamp_item, hours_text, snap_sleep, sport_key
from formcast.operators.activities import current_versions
from formcast.operators.lookup import same_day_lookup
from formcast.operators.runs import number_runs, runs_to_next_row
from formcast.plans.load import load_series
from formcast.plans.readiness import adjust_by_load, score_checkins, scored_with_load
from formcast.sources.tables import (
    read_activities,
    read_athletes,
    read_checkin_store,
    read_status_meta,
)

DEFAULT_DAY = _dt.date(2026, 3, 31)


def _scored(spark: SparkSession, root: str, cfg: ModelConfig) -> DataFrame:
    return scored_with_load(read_checkin_store(spark, root), read_activities(spark, root), cfg)


def _snapped_series(spark: SparkSession, root: str, cfg: ModelConfig) -> DataFrame:
    """The load series with freshness snapped near zero, so that constant load has a tsb of exactly 0."""
    series = load_series(read_activities(spark, root), cfg)
    return series.withColumn("tsb", snap_to_zero(F.col("tsb"), cfg.tsb_zero_tolerance))


def _scored_with_tsb(spark: SparkSession, root: str, cfg: ModelConfig) -> DataFrame:
    """Scores with the same day's acwr and tsb (NULL outside the load calendar), both from one lookup."""
    scored = score_checkins(read_checkin_store(spark, root), cfg)
    return adjust_by_load(scored, _snapped_series(spark, root, cfg), cfg, carry=("tsb",))


# --------------------------------------------------------------------------- per athlete


def readiness_summary(spark: SparkSession, root: str, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per athlete: scored period, number of check-ins, lowest, mean and highest readiness."""
    return _scored(spark, root, cfg).groupBy("athlete_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min("readiness").alias("min_readiness"),
        F.avg("readiness").alias("mean_readiness"),
        F.max("readiness").alias("max_readiness"),
    )


def status_distribution(spark: SparkSession, root: str, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Check-ins of each athlete per readiness status that occurs."""
    return _scored(spark, root, cfg).groupBy("athlete_id", "status").agg(F.count(F.lit(1)).alias("n_rows"))


def _long_components(scored: DataFrame, extra: dict | None = None) -> DataFrame:
    """Unpivot the raw components (NaN as NULL) to ``(component, value)`` rows."""
    cols = {c: nan_to_null(F.col(c).cast("double")) for c in COMPONENTS}
    cols.update(extra or {})
    stacked = F.explode(
        F.array(*[F.struct(F.lit(name).alias("component"), expr.alias("value")) for name, expr in cols.items()])
    )
    return scored.select("*", stacked.alias("_kv")).select(
        "*", F.col("_kv.component").alias("component"), F.col("_kv.value").alias("value")
    ).drop("_kv")


def component_correlation(spark: SparkSession, root: str, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Pearson correlation of each raw answer with the final readiness, per athlete."""
    long = _long_components(_scored(spark, root, cfg).select("athlete_id", "date", "readiness", *COMPONENTS))
    return long.groupBy("athlete_id", "component").agg(
        F.call_function("regr_count", F.col("readiness"), F.col("value")).alias("n_pairs"),
        pearson_from_regr(F.col("value"), F.col("readiness")).alias("r"),
    )


def readiness_load_correlation(spark: SparkSession, root: str, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per athlete, correlation of the unadjusted readiness with same-day tsb and acwr."""
    rows = _scored_with_tsb(spark, root, cfg).select(
        "athlete_id",
        "readiness_base",
        F.explode(
            F.array(
                F.struct(F.lit("tsb").alias("measure"), F.col("tsb").alias("value")),
                F.struct(F.lit("acwr").alias("measure"), F.col("acwr").alias("value")),
            )
        ).alias("m"),
    )
    return rows.groupBy("athlete_id", F.col("m.measure").alias("measure")).agg(
        F.call_function("regr_count", F.col("readiness_base"), F.col("m.value")).alias("n_pairs"),
        pearson_from_regr(F.col("m.value"), F.col("readiness_base")).alias("r"),
    )


def readiness_delta(spark: SparkSession, root: str, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each check-in's readiness change against the athlete's previous check-in."""
    w = Window.partitionBy("athlete_id").orderBy("date")
    return _scored(spark, root, cfg).select(
        "athlete_id",
        "date",
        "readiness",
        F.lag("date").over(w).alias("prev_date"),
        (F.col("readiness") - F.lag("readiness").over(w)).alias("change"),
    )


def _trend(scored: DataFrame) -> DataFrame:
    """Per athlete: last row's date and readiness, change, mean of last 7 rows, row count."""
    w = Window.partitionBy("athlete_id").orderBy("date")
    last7 = w.rowsBetween(-6, 0)
    desc = Window.partitionBy("athlete_id").orderBy(F.col("date").desc())
    rows = scored.select(
        "athlete_id",
        "date",
        "readiness",
        (F.col("readiness") - F.lag("readiness").over(w)).alias("change"),
        F.avg("readiness").over(last7).alias("mean_7"),
        F.count(F.lit(1)).over(Window.partitionBy("athlete_id")).alias("n_rows"),
        F.row_number().over(desc).alias("_rn"),
    )
    return rows.where(F.col("_rn") == 1).drop("_rn")


def trend_kpis(spark: SparkSession, root: str, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Trend headline per athlete with at least two check-ins."""
    t = _trend(_scored(spark, root, cfg)).where(F.col("n_rows") >= 2)
    return t.select(
        "athlete_id",
        F.col("date").alias("latest_date"),
        F.col("readiness").alias("latest_readiness"),
        "change",
        "mean_7",
        "n_rows",
    )


def readiness_latest(spark: SparkSession, root: str, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each athlete's most recent check-in with scores before and after load adjustment."""
    last = _scored(spark, root, cfg).groupBy("athlete_id").agg(
        F.max_by(
            F.struct("date", "readiness_base", "readiness", "status", "baseline_building"), "date"
        ).alias("r")
    )
    return last.select("athlete_id", "r.*")


def athlete_dashboard(spark: SparkSession, root: str, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """One headline row per athlete: readiness trend and the load state on the last activity day."""
    store = read_checkin_store(spark, root)
    series = load_series(read_activities(spark, root), cfg)
    trend = _trend(adjust_by_load(score_checkins(store, cfg), series, cfg))
    enough = F.col("n_rows") >= 2
    trend = trend.select(
        "athlete_id",
        F.col("date").alias("latest_date"),
        F.when(enough, F.col("readiness")).alias("latest_readiness"),
        F.when(enough, F.col("change")).alias("change"),
        F.when(enough, F.col("mean_7")).alias("mean_7"),
        F.col("n_rows").alias("n_checkins"),
    )
    kpis = series.groupBy("athlete_id").agg(
        F.max_by(F.struct("ctl", "atl", "tsb", "acwr"), "date").alias("k")
    ).select("athlete_id", "k.*")
    out = trend.join(kpis, "athlete_id", "full_outer")
    return out.select(
        "athlete_id",
        "latest_date",
        "latest_readiness",
        "change",
        "mean_7",
        F.coalesce(F.col("n_checkins"), F.lit(0)).cast("long").alias("n_checkins"),
        "ctl",
        "atl",
        "tsb",
        "acwr",
    )


def baseline_established(spark: SparkSession, root: str, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """When each athlete's readiness first scored relative to their own baseline.

    ``n_before`` counts the athlete's check-ins before that date, or all of them
    when the baseline never established.
    """
    scored = score_checkins(read_checkin_store(spark, root), cfg)
    first = F.min(F.when(~F.col("baseline_building"), F.col("date"))).over(Window.partitionBy("athlete_id"))
    rows = scored.select("athlete_id", "date", first.alias("first_relative_date"))
    before = F.col("first_relative_date").isNull() | (F.col("date") < F.col("first_relative_date"))
    return rows.groupBy("athlete_id").agg(
        F.first("first_relative_date").alias("first_relative_date"),
        F.count(F.when(before, F.lit(1))).alias("n_before"),
    )


def load_adjustment_effect(spark: SparkSession, root: str, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """How often the workload ratio moved readiness up, down or not at all, and changed the status."""
    s = _scored(spark, root, cfg)
    has_base = F.col("readiness_base").isNotNull()
    spike = has_base & F.coalesce(F.col("acwr") > F.lit(cfg.acwr_spike), F.lit(False))
    sweet = has_base & F.coalesce(
        (F.col("acwr") >= F.lit(cfg.sweet_low)) & (F.col("acwr") <= F.lit(cfg.sweet_high)), F.lit(False)
    )
    return s.groupBy("athlete_id").agg(
        F.count(F.when(spike, F.lit(1))).alias("n_spike"),
        F.count(F.when(sweet, F.lit(1))).alias("n_sweet"),
        F.count(F.when(has_base & ~spike & ~sweet, F.lit(1))).alias("n_unchanged"),
        F.count(F.when(F.col("status") != F.col("base_status"), F.lit(1))).alias("n_status_changed"),
    )


def fatigue_attribution(spark: SparkSession, root: str, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Low-readiness check-ins, split into load-explained and unexplained ones."""
    # A caution or fatigue status is exactly a raw score below the normal floor;
    # filtering on the raw score keeps the pushed-down predicate small.
    s = _scored(spark, root, cfg).where(F.col("raw_score") < F.lit(cfg.normal_floor))
    kind = F.when(F.coalesce(F.col("acwr") > F.lit(cfg.acwr_spike), F.lit(False)), F.lit("load")).otherwise(
        F.lit("unexplained")
    )
    return s.select("athlete_id", "date", "readiness_base", "acwr", "base_status", kind.alias("kind"))


def fatigue_episodes(spark: SparkSession, root: str, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Runs of consecutive check-ins made with negative freshness, as date intervals.

    A run ends on the first check-in after it (or on its own last check-in when
    the athlete's rows end inside it); a NULL freshness ends a run.
    """
    rows = read_checkin_store(spark, root).select("athlete_id", "date")
    rows = same_day_lookup(rows, _snapped_series(spark, root, cfg), ["tsb"]).withColumn("neg", F.col("tsb") < 0)
    return runs_to_next_row(rows, "neg")


def readiness_vs_tsb(spark: SparkSession, root: str, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Readiness next to same-day freshness for every check-in."""
    return _scored_with_tsb(spark, root, cfg).select(
        "athlete_id",
        "date",
        "readiness",
        "tsb",
        F.coalesce(F.col("tsb") < 0, F.lit(False)).alias("tsb_negative"),
    )


def component_series(spark: SparkSession, root: str, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Long-form series of each answer and the readiness score, for trend charts."""
    scored = _scored(spark, root, cfg).select("athlete_id", "date", "readiness", *COMPONENTS)
    long = _long_components(scored, {"readiness": F.col("readiness")})
    return long.select("athlete_id", "date", F.col("component").alias("series"), "value")


# --------------------------------------------------------------------------- check-in habits


def checkin_fill_rate(spark: SparkSession, root: str) -> DataFrame:
    """How regularly each athlete checks in and how many check-ins are complete."""
    rows = read_checkin_store(spark, root)
    complete = None
    for c in WELLNESS_ITEMS:
        complete = F.col(c).isNotNull() if complete is None else complete & F.col(c).isNotNull()
    complete = complete & nan_to_null("sleep_hours").isNotNull()
    agg = rows.groupBy("athlete_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_checkins"),
        F.count(F.when(complete, F.lit(1))).alias("n_complete"),
    )
    span = (F.datediff("last_date", "first_date") + 1).cast("long")
    return agg.select(
        "athlete_id",
        "first_date",
        "last_date",
        span.alias("span_days"),
        "n_checkins",
        (F.col("n_checkins") / span).alias("fill_rate"),
        "n_complete",
    )


def checkin_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of skipped days between consecutive check-ins."""
    rows = read_checkin_store(spark, root).select("athlete_id", "date")
    w = Window.partitionBy("athlete_id").orderBy("date")
    rows = rows.withColumn("_next", F.lead("date").over(w))
    gap = F.datediff("_next", "date") - 1
    return rows.where(gap > 0).select(
        "athlete_id",
        F.date_add("date", 1).alias("gap_start"),
        F.date_sub("_next", 1).alias("gap_end"),
        gap.cast("long").alias("n_days"),
    )


def checkin_prefill(
    spark: SparkSession, root: str, day: _dt.date = DEFAULT_DAY, cfg: ModelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """The check-in form for ``day``, prefilled per athlete.

    Stored answers for that day, else the form defaults; answers clamped to
    the slider's 1-5, sleep snapped to the form's grid and written as text.
    """
    athletes = read_athletes(spark, root).select("athlete_id")
    that_day = (
        read_checkin_store(spark, root)
        .where(F.col("date") == F.lit(day))
        .select("athlete_id", *WELLNESS_ITEMS, "sleep_hours", "note", F.lit(True).alias("_has"))
    )
    j = athletes.join(that_day, "athlete_id", "left")
    sleep = snap_sleep(F.coalesce(nan_to_null("sleep_hours"), F.lit(cfg.form_sleep_default)), cfg)
    return j.select(
        "athlete_id",
        F.coalesce(F.col("_has"), F.lit(False)).alias("has_checkin"),
        *[clamp_item(F.col(c), cfg.form_item_default).alias(c) for c in WELLNESS_ITEMS],
        sleep.alias("sleep_hours"),
        hours_text(sleep).alias("sleep_text"),
        F.coalesce(F.col("note"), F.lit("")).alias("note"),
    )


def readiness_by_sport(spark: SparkSession, root: str, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per athlete and sport, the readiness on the day after an activity of that sport.

    Sports are grouped by :func:`~formcast.functions.text.sport_key` (case and
    white space ignored). Each athlete, sport and activity day counts once
    however many activities of that sport the day had; ``n_days`` counts them,
    ``n_scored`` those whose next day has a check-in with a score, and
    ``mean_next_readiness`` is the mean of those next-day scores (NULL when
    there is none). Days are looked up per athlete without a shuffle join.
    """
    acts = current_versions(read_activities(spark, root), ["athlete_id", "date", "sport_type"])
    days = (
        acts.where(F.col("date").isNotNull())
        .select("athlete_id", F.date_add("date", 1).alias("date"), sport_key(F.col("sport_type")).alias("sport"))
        .where(F.col("sport").isNotNull())
        .distinct()
    )
    scored = _scored(spark, root, cfg).select("athlete_id", "date", "readiness")
    looked = same_day_lookup(days, scored, ["readiness"])
    return looked.groupBy("athlete_id", "sport").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.count("readiness").alias("n_scored"),
        F.avg("readiness").alias("mean_next_readiness"),
    )


def checkin_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Per athlete: the longest run of consecutive check-in days and the current one.

    Consecutive days share ``date - row_number``, so each run is one group
    (gaps and islands). The current streak is the run that ends on the
    athlete's last check-in; ties for the longest go to the earlier run.
    """
    rows = read_checkin_store(spark, root).select("athlete_id", "date")
    w = Window.partitionBy("athlete_id").orderBy("date")
    runs = (
        rows.withColumn("_grp", F.date_sub("date", F.row_number().over(w).cast("int")))
        .groupBy("athlete_id", "_grp")
        .agg(F.min("date").alias("start"), F.max("date").alias("end"), F.count(F.lit(1)).alias("days"))
    )
    return runs.groupBy("athlete_id").agg(
        F.max("days").alias("longest_streak"),
        F.min_by("start", F.struct(-F.col("days"), F.col("start"))).alias("longest_start"),
        F.max_by("days", "end").alias("current_streak"),
        F.max_by("start", "end").alias("current_start"),
        F.max("end").alias("last_date"),
    )


# --------------------------------------------------------------------------- per day


def population_readiness_daily(spark: SparkSession, root: str, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per day: check-ins, scored check-ins, mean readiness and the count in each status."""
    s = _scored(spark, root, cfg)
    return s.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_checkins"),
        F.count("readiness").alias("n_scored"),
        F.avg("readiness").alias("mean_readiness"),
        *[F.count(F.when(F.col("status") == st, F.lit(1))).alias(f"n_{st}") for st in STATUSES],
    )


def readiness_percentiles_daily(
    spark: SparkSession, root: str, accuracy: int = 10000, cfg: ModelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of readiness across athletes per day.

    ``percentile_approx`` keeps a bounded quantile summary per day and task;
    with ``accuracy`` 10,000 the rank error is at most 0.01% of the day's count,
    and each answer is one of the day's values.
    """
    s = _scored(spark, root, cfg).where(F.col("readiness").isNotNull())
    agg = s.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.percentile_approx("readiness", [0.1, 0.5, 0.9], accuracy).alias("_p"),
    )
    return agg.select(
        "date",
        "n_scored",
        F.col("_p")[0].alias("p10"),
        F.col("_p")[1].alias("p50"),
        F.col("_p")[2].alias("p90"),
    )


def daily_card(
    spark: SparkSession, root: str, day: _dt.date = DEFAULT_DAY, cfg: ModelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """For one day, each athlete's score card with status label, advice and load flag.

    The whole history is scored first and filtered to the day afterwards:
    scores depend on the preceding check-ins and the load series on all
    earlier days. The status dimension is five fixed rows and is broadcast.
    """
    s = _scored(spark, root, cfg).where((F.col("date") == F.lit(day)) & F.col("readiness").isNotNull())
    meta = read_status_meta(spark, root).select("status", "label", "color", "advice")
    j = s.join(F.broadcast(meta), "status", "left")
    return j.select(
        "athlete_id",
        "readiness",
        "status",
        "label",
        "color",
        "advice",
        "baseline_building",
        F.coalesce(F.col("acwr") > F.lit(cfg.acwr_spike), F.lit(False)).alias("fatigue_expected"),
    )


def analysis_report(spark: SparkSession, root: str, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Batch analysis per athlete: score range, status counts, correlations and fatigue periods.

    One row per athlete with stored check-ins: the range of the scores, the
    status counts (a map), the Pearson correlation of every raw answer with the
    final score (a map), and the fatigue periods, runs of check-ins with
    negative freshness, as an array of ``(start_date, end_date, n_rows)``
    bounded by the athlete's own history. The runs are found with windows over
    the same scored rows, so the whole report is one aggregation per athlete
    over one plan: the history is scored, and the load series computed, once.
    """
    rows = _scored_with_tsb(spark, root, cfg).withColumn("neg", F.coalesce(F.col("tsb") < 0, F.lit(False)))
    w = Window.partitionBy("athlete_id").orderBy("date")
    rows = number_runs(rows, "neg").withColumn("_next", F.lead("date").over(w))
    run = Window.partitionBy("athlete_id", "run_id")
    rows = rows.withColumns(
        {
            "_run_start": F.min(F.when(F.col("neg"), F.col("date"))).over(run),
            "_run_end": F.max(F.when(F.col("neg"), F.coalesce(F.col("_next"), F.col("date")))).over(run),
            "_run_rows": F.count(F.when(F.col("neg"), F.lit(1))).over(run),
        }
    )
    first_of_run = F.col("neg") & (F.col("date") == F.col("_run_start"))
    period = F.struct(
        F.col("_run_start").alias("start_date"), F.col("_run_end").alias("end_date"), F.col("_run_rows").alias("n_rows")
    )
    status_counts = F.map_from_arrays(
        F.array(*[F.lit(st) for st in STATUSES]),
        F.array(*[F.count(F.when(F.col("status") == st, F.lit(1))) for st in STATUSES]),
    )
    correlations = F.map_from_arrays(
        F.array(*[F.lit(c) for c in COMPONENTS]),
        F.array(*[pearson_from_regr(nan_to_null(F.col(c).cast("double")), F.col("readiness")) for c in COMPONENTS]),
    )
    report = rows.groupBy("athlete_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min("readiness").alias("min_readiness"),
        F.avg("readiness").alias("mean_readiness"),
        F.max("readiness").alias("max_readiness"),
        status_counts.alias("status_counts"),
        correlations.alias("correlations"),
        F.array_sort(F.collect_list(F.when(first_of_run, period))).alias("fatigue_periods"),
    )
    return report.withColumn("status_counts", F.map_filter("status_counts", lambda k, v: v > 0))
