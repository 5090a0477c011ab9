"""Activity feed clean-up: current versions and daily effort sums."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.functions.numeric import nan_to_null

ACTIVITY_COLUMNS = (
    "athlete_id",
    "date",
    "start_time",
    "sport_type",
    "moving_time_s",
    "distance_m",
    "relative_effort",
    "title",
    "device",
)


def current_versions(activities: DataFrame, columns: Sequence[str] = ACTIVITY_COLUMNS) -> DataFrame:
    """One row per ``activity_id``: the values of its latest upload.

    Re-syncs (exact copies) and superseded uploads collapse into the row with
    the greatest ``uploaded_at``. The grouping key is ``activity_id``, which
    spreads even a team feed's activities evenly over tasks, and ``max_by`` is
    aggregated partially before the shuffle. Only ``columns`` are carried, so
    the scan reads nothing else.
    """
    aggs = [F.max_by(c, "uploaded_at").alias(c) for c in columns]
    return activities.groupBy("activity_id").agg(*aggs, F.max("uploaded_at").alias("uploaded_at"))


def load_activities(activities: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Current activities that count towards training load.

    An activity counts once, as its latest upload, and is dropped when that
    version has no date; a NaN effort becomes NULL.
    """
    cols = ["athlete_id", "date", "relative_effort", *[c for c in extra if c not in ("athlete_id", "date", "relative_effort")]]
    cur = current_versions(activities, cols)
    return cur.where(F.col("date").isNotNull()).withColumn(
        "relative_effort", nan_to_null("relative_effort")
    )


def daily_effort(acts: DataFrame) -> DataFrame:
    """Per athlete and day: summed effort (NULLs skipped, 0 when all are NULL) and count.

    The aggregation is partial before the shuffle, so an athlete with dozens of
    activities a day ships one row per day and task, not one per activity.
    """
    return acts.groupBy("athlete_id", "date").agg(
        F.coalesce(F.sum("relative_effort"), F.lit(0.0)).alias("load"),
        F.count(F.lit(1)).alias("n_activities"),
    )
