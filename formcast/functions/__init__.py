"""Column expressions: rounding, clipping, scoring formulas and display text."""

from formcast.functions.numeric import (
    clip,
    nan_to_null,
    pearson_from_regr,
    round_tenth,
    round_tenth_scaled,
    snap_to_zero,
    weighted_mean,
)
from formcast.functions.scoring import cold_start_score, load_adjustment, load_zone, status_of

__all__ = [
    "clip",
    "cold_start_score",
    "load_adjustment",
    "load_zone",
    "nan_to_null",
    "pearson_from_regr",
    "round_tenth",
    "round_tenth_scaled",
    "snap_to_zero",
    "status_of",
    "weighted_mean",
]
