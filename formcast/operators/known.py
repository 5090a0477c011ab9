"""What was known at a given time: activity versions with the span in which each was the latest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formcast.config import DEFAULT_CONFIG, ModelConfig
from formcast.functions.numeric import nan_to_null

#: The end of a span that still lasts.
OPEN_END = "9999-12-31"


def version_spans(activities: DataFrame) -> DataFrame:
    """Every dated version of each activity, with ``known_from`` and ``known_until`` (exclusive).

    ``dated_until`` is when the activity's day changes or goes, which a new
    version often doesn't do.
    """
    columns = ["activity_id", "athlete_id", "date", "relative_effort", "uploaded_at"]
    once = activities.select(*columns).dropDuplicates(["activity_id", "uploaded_at"])
    own = Window.partitionBy("activity_id").orderBy("uploaded_at")
    place = F.struct("athlete_id", "date")
    end = F.lit(OPEN_END).cast("timestamp")
    spans = once.withColumns(
        {
            "known_until": F.coalesce(F.lead("uploaded_at").over(own), end),
            "moves": F.coalesce(F.lead(place).over(own) != place, F.lit(False)),
        }
    )
    later = own.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    until = F.coalesce(F.min(F.when(F.col("moves"), F.col("known_until"))).over(later), end)
    return spans.withColumn("dated_until", until).where("date IS NOT NULL").select(
        "athlete_id", "date", nan_to_null("relative_effort").alias("effort"), F.col("uploaded_at").alias("known_from"), "known_until", "dated_until"
    )


def acwr_seen(checkins: DataFrame, activities: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The workload ratio that each check-in's day had when it was created: ``athlete_id``, ``date``, ``acwr_seen``.

    ``checkins`` has one row per athlete and day, with ``created_at``. Only
    versions uploaded by then count, each activity in its latest one.

    No series is recomputed. Two sums over the last days are taken from the
    versions themselves: check-ins and versions meet by blocks of days as long as
    the chronic window, so a version meets at most two windows' worth of
    check-ins, and its share is summed before any shuffle. The known calendar's
    ends come from the first upload that dated a day.
    """
    days = cfg.chronic_days
    block = lambda day: F.floor(F.unix_date(day) / days)
    rows, spans = checkins.select("athlete_id", "date", "created_at"), version_spans(activities)

    first_day = F.date_sub("date", days - 1)
    asked = rows.withColumn("block", F.explode(F.array_distinct(F.array(block(first_day), block(F.col("date"))))))
    held = spans.where("effort IS NOT NULL").select(
        "athlete_id", F.col("date").alias("day"), "effort", "known_from", "known_until", block(F.col("date")).alias("block")
    )
    known = (F.col("known_from") <= F.col("created_at")) & (F.col("created_at") < F.col("known_until"))
    met = asked.join(held, ["athlete_id", "block"]).where(known & F.col("day").between(first_day, F.col("date")))
    acute = F.when(F.col("day") > F.date_sub("date", cfg.acute_days), F.col("effort"))
    sums = met.select("athlete_id", "date", acute.alias("acute"), F.col("effort").alias("chronic"))

    # Days dated for good: one row per athlete and day, so a window over an athlete's past is bounded by the calendar.
    lasting = spans.where(F.col("dated_until") == F.lit(OPEN_END).cast("timestamp"))
    lasting = lasting.groupBy("athlete_id", F.col("date").alias("day")).agg(F.min("known_from").alias("at"))
    past = Window.partitionBy("athlete_id").orderBy("at", F.col("date").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    timeline = lasting.unionByName(rows.withColumnRenamed("created_at", "at"), allowMissingColumns=True)
    ends = timeline.select("athlete_id", "date", F.min("day").over(past).alias("first"), F.max("day").over(past).alias("last")).where("date IS NOT NULL")
    moved = spans.where(F.col("dated_until") < F.lit(OPEN_END).cast("timestamp")).select("athlete_id", F.col("date").alias("day"), "known_from", "dated_until")
    moved = rows.join(moved, "athlete_id").where((F.col("known_from") <= F.col("created_at")) & (F.col("created_at") < F.col("dated_until")))
    ends = ends.unionByName(moved.select("athlete_id", "date", F.col("day").alias("first"), F.col("day").alias("last")))

    total = sums.unionByName(ends, allowMissingColumns=True).groupBy("athlete_id", "date").agg(
        F.coalesce(F.sum("acute"), F.lit(0.0)).alias("acute"), F.sum("chronic").alias("chronic"), F.min("first").alias("first"), F.max("last").alias("last")
    )
    weeks = float(cfg.chronic_days / cfg.acute_days)
    covered = (F.col("first") <= first_day) & (F.col("last") >= F.col("date"))
    return total.select("athlete_id", "date", F.when(covered, F.try_divide("acute", F.col("chronic") / F.lit(weeks))).alias("acwr_seen"))
