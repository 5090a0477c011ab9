"""Readiness scoring: each check-in against the athlete's own baseline.

Every answer is z-scored against the athlete's previous 28 check-ins; with at
least three z-scores the score is 50 + 15 * their weighted mean, otherwise a
cold-start absolute mapping is used. Scores are clipped to 0-100 and rounded to
a tenth. With training load, each score is then adjusted by that day's
acute:chronic workload ratio and its status restated.

Plan shape: one shuffle of the check-ins on ``athlete_id``, one sorted window
pass per athlete, and a same-day lookup into the load series that reuses the
athlete partitioning of both sides instead of shuffling them again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.config import COMPONENTS, DEFAULT_CONFIG, ModelConfig
from formcast.functions.numeric import clip_sql, lit_sql, nan_to_null, round_tenth, round_tenth_sql
from formcast.functions.scoring import cold_start_score, cold_start_score_sql, load_adjustment_sql, status_sql
from formcast.operators.baseline import add_baseline_zscores, composite_z, composite_z_sql
from formcast.operators.imputation import fill_skipped_days
from formcast.operators.known import acwr_seen
from formcast.operators.lookup import same_day_lookup
from formcast.operators.series import spread_athletes
from formcast.plans.load import load_series
from formcast.schemas import CHECKIN_STORE, STORE_COLUMNS
from formcast.sources.tables import read_activities, read_checkin_store

Z_COLUMNS = [f"z_{c}" for c in COMPONENTS]
READINESS_COLUMNS = STORE_COLUMNS + Z_COLUMNS + ["readiness", "status", "baseline_building"]
WITH_LOAD_COLUMNS = STORE_COLUMNS + Z_COLUMNS + [
    "readiness_base",
    "acwr",
    "readiness",
    "status",
    "baseline_building",
]


def score_checkins(checkins: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG, observed: str = "true") -> DataFrame:
    """Score every check-in row.

    Adds the ``z_*`` columns, ``readiness`` (0-100, one decimal), ``status``
    (from the clipped score before rounding), ``baseline_building`` (cold-start
    mode), and the helper columns ``n_z``, ``composite_z``,
    ``cold_start_score`` and ``raw_score`` (before clipping and rounding).
    An answer whose column is absent counts as never given, so the others
    alone decide the score; the column is added with nulls. ``observed`` tells
    which rows count towards a baseline's minimum (see
    :func:`~formcast.operators.baseline.add_baseline_zscores`).
    """
    absent = {c: F.lit(None).cast(CHECKIN_STORE[c].dataType) for c in COMPONENTS if c not in checkins.columns}
    rows = checkins.withColumns(absent).withColumn("sleep_hours", nan_to_null("sleep_hours"))
    z = add_baseline_zscores(rows, cfg, observed=observed)
    mean_z, n_z = composite_z_sql(cfg)
    parts = z.selectExpr(
        "*",
        f"{mean_z} AS composite_z",
        f"CAST({n_z} AS INT) AS n_z",
        f"{cold_start_score_sql(cfg)} AS cold_start_score",
    )
    relative = f"n_z >= {cfg.min_z_scores}"
    raw = f"CASE WHEN {relative} THEN {lit_sql(cfg.index_centre)} + {lit_sql(cfg.index_scale)} * composite_z ELSE cold_start_score END"
    with_raw = parts.selectExpr("*", f"{raw} AS raw_score", f"NOT ({relative}) AS baseline_building")
    clipped = with_raw.selectExpr("*", f"{clip_sql('raw_score', 0.0, 100.0)} AS _clipped")
    return clipped.selectExpr(
        *[f"`{c}`" for c in clipped.columns if c != "_clipped"],
        f"{round_tenth_sql('_clipped')} AS readiness",
        f"{status_sql('_clipped', cfg)} AS status",
    )


def adjust_by_load(
    scored: DataFrame,
    series: DataFrame,
    cfg: ModelConfig = DEFAULT_CONFIG,
    adjustment: Callable[[Column, Column], Column] | None = None,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Attach the same-day ACWR, and the series columns in ``carry``, and adjust each score by the ACWR.

    ``readiness_base`` keeps the unadjusted (rounded) score and ``base_status``
    its status; ``readiness`` becomes the adjusted score rounded to a tenth and
    ``status`` is restated from it. Days outside an athlete's load calendar get
    no ratio and no adjustment: this is an exact-day lookup, not an as-of join.

    ``adjustment(score, acwr)`` may replace the built-in rule (see
    :func:`~formcast.functions.scoring.load_adjustment_sql`); it receives the
    rounded score and the day's ratio as Columns and returns the adjusted score,
    which is then rounded to a tenth.
    """
    joined = same_day_lookup(scored, series, ["acwr", *carry])
    others = [c for c in joined.columns if c not in ("readiness", "status")]
    adjusted = joined.select(
        *others,
        F.col("readiness").alias("readiness_base"),
        F.col("status").alias("base_status"),
        (
            round_tenth(adjustment(F.col("readiness"), F.col("acwr")))
            if adjustment is not None
            else F.expr(round_tenth_sql(load_adjustment_sql("readiness", "acwr", cfg)))
        ).alias("readiness"),
    )
    return adjusted.selectExpr("*", f"{status_sql('readiness', cfg)} AS status")


def scored_with_load(
    store: DataFrame,
    activities: DataFrame,
    cfg: ModelConfig = DEFAULT_CONFIG,
    adjustment: Callable[[Column, Column], Column] | None = None,
) -> DataFrame:
    """Stored check-ins scored and adjusted by load (all helper columns kept).

    Both are spread over tasks alike, so that they meet without another shuffle.
    """
    return adjust_by_load(score_checkins(spread_athletes(store, activities), cfg), load_series(activities, cfg), cfg, adjustment)


def _scored_with_load(spark: SparkSession, root: str, cfg: ModelConfig) -> DataFrame:
    return scored_with_load(read_checkin_store(spark, root), read_activities(spark, root), cfg)


# --------------------------------------------------------------------------- jobs


def readiness(spark: SparkSession, root: str, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every stored check-in scored 0-100 against the athlete's previous 28 check-ins."""
    return score_checkins(read_checkin_store(spark, root), cfg).select(*READINESS_COLUMNS)


def readiness_with_load(spark: SparkSession, root: str, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Stored check-ins scored, then adjusted by the same day's workload ratio."""
    return _scored_with_load(spark, root, cfg).select(*WITH_LOAD_COLUMNS)


def write_scored(scored: DataFrame, path: str) -> None:
    """Write a scored table as its rows come; scoring has already brought each athlete's together."""
    scored.write.mode("errorifexists").parquet(path)


def baseline_zscores(spark: SparkSession, root: str, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each answer z-scored against the athlete's previous 28 check-ins."""
    rows = read_checkin_store(spark, root).withColumn("sleep_hours", nan_to_null("sleep_hours"))
    return add_baseline_zscores(rows, cfg).select("athlete_id", "date", *Z_COLUMNS)


def cold_start(spark: SparkSession, root: str, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The absolute 0-100 cold-start mapping of every stored check-in (not clipped or rounded)."""
    rows = read_checkin_store(spark, root).withColumn("sleep_hours", nan_to_null("sleep_hours"))
    return rows.select("athlete_id", "date", cold_start_score(cfg).alias("cold_start_score"))


def composite(spark: SparkSession, root: str, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Weighted mean of each check-in's available z-scores and whether it scores relatively."""
    rows = read_checkin_store(spark, root).withColumn("sleep_hours", nan_to_null("sleep_hours"))
    mean_z, n_z = composite_z(cfg)
    return add_baseline_zscores(rows, cfg).select(
        "athlete_id",
        "date",
        n_z.cast("int").alias("n_z"),
        mean_z.alias("composite_z"),
        (n_z >= F.lit(cfg.min_z_scores)).alias("relative_mode"),
    )


def acwr_lookup(spark: SparkSession, root: str, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every stored check-in with its athlete's workload ratio on that exact day."""
    store = read_checkin_store(spark, root).select("athlete_id", "date")
    series = load_series(read_activities(spark, root), cfg)
    return same_day_lookup(store, series, ["acwr"])


def compared_with_seen(scored: DataFrame, seen: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add to load-adjusted scores what the athlete saw: score and status by the ratio known at check-in.

    ``seen`` has ``acwr_seen`` per athlete and day. ``restated`` tells whether
    score or status have changed since.
    """
    rows = same_day_lookup(scored, seen, ["acwr_seen"])
    rows = rows.selectExpr("*", f"{round_tenth_sql(load_adjustment_sql('readiness_base', 'acwr_seen', cfg))} AS readiness_seen")
    rows = rows.selectExpr("*", f"{status_sql('readiness_seen', cfg)} AS status_seen")
    return rows.selectExpr("*", "NOT (readiness <=> readiness_seen AND status <=> status_seen) AS restated")


def readiness_as_seen(spark: SparkSession, root: str, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each check-in's score when it was made and today, as late uploads of activities change past ratios."""
    store, activities = read_checkin_store(spark, root), read_activities(spark, root)
    compared = compared_with_seen(scored_with_load(store, activities, cfg), acwr_seen(store, activities, cfg), cfg)
    return compared.select("athlete_id", "date", "acwr_seen", "readiness_seen", "status_seen", "readiness", "status", "restated")


def scored_days(checkins: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Scores over every calendar day, skipped ones filled with imputed answers (see ``fill_skipped_days``).

    A baseline is then the previous 28 days. At least 7 of its values must be
    given, not imputed. Imputed days have no score themselves.
    """
    scored = score_checkins(fill_skipped_days(checkins), cfg, observed="NOT imputed")
    return scored.withColumns(
        {
            "readiness": F.when(~F.col("imputed"), F.col("readiness")),
            "status": F.when(F.col("imputed"), "unknown").otherwise(F.col("status")),
            "baseline_building": ~F.col("imputed") & F.col("baseline_building"),
        }
    )


def readiness_imputed(spark: SparkSession, root: str, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each athlete's calendar with scores against the previous 28 days, skipped days imputed."""
    columns = ["athlete_id", "date", "imputed", *COMPONENTS, "readiness", "status", "baseline_building"]
    return scored_days(read_checkin_store(spark, root), cfg).select(*columns)
