"""How athletes use the questionnaire: how long they keep it up, what their notes tell, how their sense of effort drifts."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from formcast.config import DEFAULT_CONFIG, ModelConfig
from formcast.functions.numeric import nan_to_null
from formcast.operators.sessions import rated_sessions
from formcast.plans.readiness import score_checkins
from formcast.sources.tables import read_activities, read_checkin_store, read_table

#: Check-ins after this day are left out unless another one is given.
LAST_DAY = dt.date(2026, 3, 31)
#: A letter with the letters and combining marks that follow it.
WORD = r"\p{L}[\p{L}\p{M}]*"
#: Intensities closer together than this don't tell easy sessions from hard ones.
SAME_INTENSITY = 1e-6


def retention(checkins: DataFrame, last_day: dt.date = LAST_DAY) -> DataFrame:
    """Share of athletes who still check in, by the month of their first check-in and the weeks since.

    A week counts for an athlete once its last day is over, so nobody is lost in
    a running week. Athletes shrink to a count per starting day and week before
    weeks without any check-in are filled in.
    """
    last = F.lit(last_day)
    start = F.min("date").over(Window.partitionBy("athlete_id"))
    days = checkins.where(F.col("date") <= last).select("athlete_id", "date", start.alias("start"))
    active = days.select("athlete_id", "start", F.floor(F.datediff("date", "start") / 7).cast("int").alias("week")).distinct()
    counts = active.groupBy("start", "week").agg(F.count("*").alias("n"))
    # Everybody is active in week 0, so its count is also that of the starters, for every week that is over.
    over = F.floor((F.datediff(last, "start") + 1) / 7).cast("int")
    entry = lambda week, athletes, active: F.struct(week.alias("week"), athletes.alias("n_athletes"), active.alias("n_active"))
    none = F.lit(0).cast("long")
    started = F.when(F.col("week") == 0, F.transform(F.sequence(F.lit(0), over - 1), lambda k: entry(k, F.col("n"), none)))
    entries = F.concat(F.array(entry(F.col("week"), none, F.col("n"))), F.coalesce(started, F.array().cast("array<struct<week:int,n_athletes:bigint,n_active:bigint>>")))
    rows = counts.where(F.col("week") < over).select(F.trunc("start", "month").alias("cohort"), F.inline(entries))
    sums = rows.groupBy("cohort", "week").agg(F.sum("n_athletes").alias("n_athletes"), F.sum("n_active").alias("n_active"))
    return sums.withColumn("share", F.col("n_active") / F.col("n_athletes"))


def checkin_retention(spark: SparkSession, root: str, last_day: dt.date = LAST_DAY) -> DataFrame:
    """How long athletes keep answering the questionnaire."""
    return retention(read_checkin_store(spark, root), last_day)


@F.pandas_udf(StringType())
def _composed(texts: pd.Series) -> pd.Series:
    """Lower case, with accents composed; Spark has no function for the latter."""
    return texts.str.lower().str.normalize("NFC")


def word_signals(scored: DataFrame) -> DataFrame:
    """How far readiness lies from the athlete's mean in the check-ins whose note has a word.

    ``scored`` has ``athlete_id``, ``note`` and ``readiness``. Words are summed
    per athlete first, so a word that nearly every note has stays spread out.
    """
    mean = F.avg("readiness").over(Window.partitionBy("athlete_id"))
    # Filtered by the gap, not by readiness: Spark would work out every score a second time to filter by it first.
    gaps = scored.select("athlete_id", "note", (F.col("readiness") - mean).alias("gap")).where("gap IS NOT NULL")
    words = F.array_distinct(F.regexp_extract_all(_composed("note"), F.lit(WORD), F.lit(0)))
    each = gaps.where("note IS NOT NULL").select("athlete_id", "gap", F.explode(words).alias("word"))
    own = each.groupBy("word", "athlete_id").agg(F.count("*").alias("n"), F.sum("gap").alias("gap"))
    return own.groupBy("word").agg(
        F.sum("n").alias("n_checkins"), F.count("*").alias("n_athletes"), (F.sum("gap") / F.sum("n")).alias("mean_gap")
    )


def note_signals(spark: SparkSession, root: str, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Which words in check-in notes go with low or high readiness."""
    return word_signals(score_checkins(read_checkin_store(spark, root), cfg))


def effort_drift(sessions: DataFrame) -> DataFrame:
    """Per athlete and quarter, how much harder sessions felt than their intensity suggests.

    ``sessions`` has ``athlete_id``, ``date``, ``rpe`` and ``intensity``. The
    athlete's line of exertion on intensity comes from the moments of each
    quarter, so an athlete's sessions never meet in one task.
    """
    x, y = F.col("intensity"), F.col("rpe").cast("double")
    quarters = sessions.groupBy("athlete_id", F.trunc("date", "quarter").alias("quarter")).agg(
        F.count("*").alias("n_sessions"), F.avg(y).alias("mean_rpe"), F.avg(x).alias("x"),
        F.regr_sxx(y, x).alias("xx"), F.regr_sxy(y, x).alias("xy"), F.min(x).alias("low"), F.max(x).alias("high"),
    )
    own = Window.partitionBy("athlete_id")
    whole = lambda c: F.sum(F.col("n_sessions") * F.col(c)).over(own) / F.sum("n_sessions").over(own)
    apart = quarters.withColumns({"dx": F.col("x") - whole("x"), "dy": F.col("mean_rpe") - whole("mean_rpe")})
    total = lambda inner, a, b: F.sum(F.col(inner) + F.col("n_sessions") * F.col(a) * F.col(b)).over(own)
    slope = F.try_divide(total("xy", "dx", "dy"), total("xx", "dx", "dx"))
    varies = F.max("high").over(own) - F.min("low").over(own) > SAME_INTENSITY
    return apart.select("athlete_id", "quarter", "n_sessions", "mean_rpe", F.when(varies, F.col("dy") - slope * F.col("dx")).alias("drift"))


def perception_drift(spark: SparkSession, root: str) -> DataFrame:
    """How each athlete's sense of effort shifts over the quarters against measured effort."""
    rated = rated_sessions(read_activities(spark, root), read_table(spark, root, "session_ratings"), ("relative_effort", "moving_time_s"))
    measured = rated.withColumn("relative_effort", nan_to_null("relative_effort")).where("relative_effort > 0 AND moving_time_s > 0")
    return effort_drift(measured.withColumn("intensity", F.log(F.col("relative_effort") / F.col("moving_time_s"))))
