"""Gaps and islands over ordered rows, and top-k per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_runs(df: DataFrame, flag: str, key: str = "athlete_id", order: str = "date") -> DataFrame:
    """Add ``run_id``: a running number that is constant over each maximal run of true ``flag``.

    A run starts on a true row whose previous row (by ``order``, within
    ``key``) is not true; a NULL flag counts as false and ends a run. Rows with
    a false flag get the number of the last run before them; filter on the flag
    before grouping by ``run_id``.
    """
    w = Window.partitionBy(key).orderBy(order)
    is_true = F.coalesce(F.col(flag), F.lit(False))
    starts = is_true & ~F.coalesce(F.lag(is_true).over(w), F.lit(False))
    running = Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn("_start", starts.cast("int")).withColumn(
        "run_id", F.sum("_start").over(running)
    ).drop("_start")


def runs_to_next_row(df: DataFrame, flag: str, key: str = "athlete_id", order: str = "date") -> DataFrame:
    """Maximal runs of consecutive rows with a true ``flag``, as intervals.

    One row per run: ``start_date`` is its first row's date; ``end_date`` is
    the date of the first row after the run, or of the run's last row when the
    key's rows end inside it; ``n_rows`` counts the run's rows. A NULL flag is
    not true and ends a run.
    """
    w = Window.partitionBy(key).orderBy(order)
    numbered = number_runs(df, flag, key, order).withColumn("_next", F.lead(order).over(w))
    return (
        numbered.where(F.coalesce(F.col(flag), F.lit(False)))
        .groupBy(key, "run_id")
        .agg(
            F.min(order).alias("start_date"),
            F.max(F.coalesce(F.col("_next"), F.col(order))).alias("end_date"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .drop("run_id")
    )


def top_k(df: DataFrame, k: int, order: Sequence[Column], key: str = "athlete_id", rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each ``key`` by ``order``, numbered 1..k in ``rank``.

    ``row_number`` with a ``<= k`` filter plans as a group limit, so each task
    keeps at most k rows per key before any later step sees them.
    """
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)
