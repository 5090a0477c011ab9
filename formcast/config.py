"""Model parameters.

Jobs take a ``ModelConfig``: weights, window lengths and score thresholds. Pass
another instance to try other values on the same tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Questionnaire items, each answered 1 (worst) to 5 (best), in scoring order.
WELLNESS_ITEMS: tuple[str, ...] = ("sleep_quality", "energy", "freshness", "mood", "motivation")
SLEEP_HOURS = "sleep_hours"
# The six score components, in the order their terms are added.
COMPONENTS: tuple[str, ...] = WELLNESS_ITEMS + (SLEEP_HOURS,)
# Values a stored check-in carries besides its key (athlete_id, date).
CHECKIN_VALUES: tuple[str, ...] = COMPONENTS + ("note",)

# Readiness statuses, best first.
STATUSES: tuple[str, ...] = ("fresh", "normal", "caution", "fatigue", "unknown")


@dataclass(frozen=True)
class ModelConfig:
    # Component weights of the composite score (sum 5.8).
    weights: dict = field(
        default_factory=lambda: {
            "sleep_quality": 1.0,
            "energy": 1.2,
            "freshness": 1.0,
            "mood": 0.8,
            "motivation": 0.8,
            "sleep_hours": 1.0,
        }
    )
    # Personal baseline: the previous 28 check-ins, at least 7 values per component.
    baseline_rows: int = 28
    baseline_min_values: int = 7
    # Relative scoring needs at least this many z-scores.
    min_z_scores: int = 3
    # Relative index: centre + scale * composite z.
    index_centre: float = 50.0
    index_scale: float = 15.0
    # Status floors on the 0-100 index.
    fresh_floor: float = 60.0
    normal_floor: float = 40.0
    caution_floor: float = 28.0
    # Cold-start mapping of sleep hours to 0..1.
    sleep_hours_low: float = 5.0
    sleep_hours_high: float = 8.5
    # Training load: EWMA time constants (days) and rolling windows (days).
    atl_tau: float = 7.0
    ctl_tau: float = 42.0
    acute_days: int = 7
    chronic_days: int = 28
    # Load adjustment of readiness by the acute:chronic workload ratio.
    acwr_spike: float = 1.5
    spike_penalty: float = -15.0
    sweet_low: float = 0.8
    sweet_high: float = 1.3
    sweet_bonus: float = 3.0
    # Check-in form: default answers, sleep grid.
    form_item_default: int = 3
    form_sleep_default: float = 7.5
    form_sleep_min: float = 3.0
    form_sleep_max: float = 12.0
    form_sleep_step: float = 0.25
    # Freshness values this close to zero count as zero (EWMA noise).
    tsb_zero_tolerance: float = 1e-9


DEFAULT_CONFIG = ModelConfig()
