"""Scalar formulas of the readiness model, as SQL text and as Columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from formcast.config import DEFAULT_CONFIG, SLEEP_HOURS, WELLNESS_ITEMS, ModelConfig
from formcast.functions.numeric import clip_sql, lit_sql, weighted_mean_sql


def cold_start_score_sql(cfg: ModelConfig = DEFAULT_CONFIG, prefix: str = "") -> str:
    """Absolute 0-100 mapping of one check-in, used until a baseline exists.

    Each present answer maps to (item - 1) / 4 (not clipped, so an out-of-range
    answer passes through), sleep hours to (hours - low) / (high - low) clipped
    to 0..1. The result is 100 times their weighted mean, the weights
    renormalised over the parts present; NULL when nothing is answered.
    """
    terms = [(f"(CAST(`{prefix}{item}` AS DOUBLE) - 1.0D) / 4.0D", cfg.weights[item]) for item in WELLNESS_ITEMS]
    span = lit_sql(cfg.sleep_hours_high - cfg.sleep_hours_low)
    sleep = clip_sql(f"(`{prefix}{SLEEP_HOURS}` - {lit_sql(cfg.sleep_hours_low)}) / {span}", 0.0, 1.0)
    terms.append((sleep, cfg.weights[SLEEP_HOURS]))
    mean, _ = weighted_mean_sql(terms)
    return f"({mean}) * 100.0D"


def status_sql(score: str, cfg: ModelConfig = DEFAULT_CONFIG) -> str:
    """Readiness status of a 0-100 score: NULL is unknown, then floors."""
    return (
        f"CASE WHEN ({score}) IS NULL THEN 'unknown' "
        f"WHEN {score} >= {lit_sql(cfg.fresh_floor)} THEN 'fresh' "
        f"WHEN {score} >= {lit_sql(cfg.normal_floor)} THEN 'normal' "
        f"WHEN {score} >= {lit_sql(cfg.caution_floor)} THEN 'caution' "
        "ELSE 'fatigue' END"
    )


def load_adjustment_sql(score: str, acwr: str, cfg: ModelConfig = DEFAULT_CONFIG) -> str:
    """Adjust a readiness score by the day's acute:chronic workload ratio.

    A ratio above the spike threshold costs ``spike_penalty`` points; one in the
    sweet spot (bounds included) earns ``sweet_bonus``; otherwise, NULL ratio
    included, the score is unchanged. The result is clipped to 0..100 and a NULL
    score stays NULL.
    """
    adjusted = (
        f"CASE WHEN {acwr} > {lit_sql(cfg.acwr_spike)} THEN {score} + {lit_sql(cfg.spike_penalty)} "
        f"WHEN {acwr} >= {lit_sql(cfg.sweet_low)} AND {acwr} <= {lit_sql(cfg.sweet_high)} "
        f"THEN {score} + {lit_sql(cfg.sweet_bonus)} ELSE {score} END"
    )
    return clip_sql(adjusted, 0.0, 100.0)


def cold_start_score(cfg: ModelConfig = DEFAULT_CONFIG, prefix: str = "") -> Column:
    return F.expr(cold_start_score_sql(cfg, prefix))


def status_of(score: Column | str, cfg: ModelConfig = DEFAULT_CONFIG) -> Column:
    """Status of a score given as a column name or a Column."""
    if isinstance(score, str):
        return F.expr(status_sql(f"`{score}`", cfg))
    return (
        F.when(score.isNull(), F.lit("unknown"))
        .when(score >= F.lit(cfg.fresh_floor), F.lit("fresh"))
        .when(score >= F.lit(cfg.normal_floor), F.lit("normal"))
        .when(score >= F.lit(cfg.caution_floor), F.lit("caution"))
        .otherwise(F.lit("fatigue"))
    )


def load_adjustment(score: str, acwr: str, cfg: ModelConfig = DEFAULT_CONFIG) -> Column:
    """Column form of :func:`load_adjustment_sql` over two column names."""
    return F.expr(load_adjustment_sql(f"`{score}`", f"`{acwr}`", cfg))


def load_zone(acwr: Column, cfg: ModelConfig = DEFAULT_CONFIG) -> Column:
    """Workload-ratio zone: null, low, sweet, high or spike."""
    return (
        F.when(acwr.isNull(), F.lit("null"))
        .when(acwr < F.lit(cfg.sweet_low), F.lit("low"))
        .when(acwr <= F.lit(cfg.sweet_high), F.lit("sweet"))
        .when(acwr <= F.lit(cfg.acwr_spike), F.lit("high"))
        .otherwise(F.lit("spike"))
    )
