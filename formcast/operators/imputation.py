"""Answers for the days on which an athlete did not check in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formcast.config import COMPONENTS
from formcast.functions.numeric import nan_to_null

RECENT_ROWS = 7


def fill_skipped_days(checkins: DataFrame, recent: int = RECENT_ROWS) -> DataFrame:
    """One row per athlete and calendar day from the first to the last check-in, with ``imputed``.

    A skipped day gets, for each component, the mean of the athlete's last
    ``recent`` check-ins, or the latest earlier answer if none of them has one;
    null if there is no earlier answer at all. Only earlier days decide, so later
    check-ins never change an imputed value. Stored days keep theirs, nulls
    included; NaN becomes null. Answers are doubles.
    """
    past = Window.partitionBy("athlete_id").orderBy("date")
    near, ever = past.rowsBetween(1 - recent, Window.currentRow), past.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = checkins.select("athlete_id", "date", *[nan_to_null(F.col(c).cast("double")).alias(c) for c in COMPONENTS])
    # A mean of equal fractions can differ from them in the last digit.
    mean = {c: F.when(F.count(c).over(near) > 0, F.least(F.greatest(F.avg(c).over(near), F.min(c).over(near)), F.max(c).over(near))) for c in COMPONENTS}
    filled = rows.select(
        "*",
        *[F.coalesce(mean[c], F.last(c, ignorenulls=True).over(ever)).alias(f"_next_{c}") for c in COMPONENTS],
        F.coalesce(F.date_sub(F.lead("date").over(past), 1), "date").alias("_until"),
    )
    days = filled.withColumnRenamed("date", "_given").withColumn("date", F.explode(F.sequence("_given", "_until")))
    imputed = F.col("date") != F.col("_given")
    return days.select("athlete_id", "date", imputed.alias("imputed"), *[F.when(imputed, F.col(f"_next_{c}")).otherwise(F.col(c)).alias(c) for c in COMPONENTS])
