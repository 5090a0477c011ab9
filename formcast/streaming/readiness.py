"""Incremental rescoring of readiness as check-ins and activities change.

A score depends on the athlete's earlier check-ins (the baseline) and on the
same day's workload ratio, which depends on all earlier activities. So a late
or corrected check-in, or a late activity, changes its own athlete's scores and
no one else's. Both jobs here therefore rescore and write *touched athletes
only*, into an :class:`~formcast.streaming.athletes.AthleteTable`.

* :func:`readiness_stream` unions the submission and activity streams; each
  micro-batch appends its rows to exactly-once logs and rescores the athletes
  it touched.
* :func:`rescore_touched_athletes` is the nightly batch form: merge the new
  submissions into the store, then rescore the athletes that had one.

Both are restartable: a batch that already completed is never written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formcast import schemas
from formcast.config import DEFAULT_CONFIG, ModelConfig
from formcast.operators.activities import current_versions
from formcast.operators.checkins import merge_submissions, split_null_dates
from formcast.plans.readiness import scored_with_load
from formcast.sources import fs
from formcast.sources.snapshots import SnapshotTable
from formcast.sources.tables import read_activities, read_checkin_store, read_submissions, table_path
from formcast.streaming.athletes import AthleteTable
from formcast.streaming.log import BatchLog, read_stream, run_available

SCORED_COLUMNS = ["athlete_id", "date", "readiness_base", "acwr", "readiness", "status", "baseline_building"]
SCORED_SCHEMA = T.StructType(
    [
        T.StructField("athlete_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("readiness_base", T.DoubleType()),
        T.StructField("acwr", T.DoubleType()),
        T.StructField("readiness", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("baseline_building", T.BooleanType()),
    ]
)


def score_athletes(store: DataFrame, activities: DataFrame, athletes: DataFrame | None, cfg: ModelConfig) -> DataFrame:
    """Scores with load for ``athletes`` only (all athletes when None).

    The athlete filter is a semi join on ``athlete_id`` applied to the store and
    to the current activities before any window, so only the touched athletes' rows are shuffled and
    scored.
    """
    if athletes is not None:
        store = store.join(athletes, "athlete_id", "left_semi")
        # Current versions first: an activity that moved to another athlete must not come back.
        values = [c for c in activities.columns if c not in ("activity_id", "uploaded_at")]
        activities = current_versions(activities, values).join(athletes, "athlete_id", "left_semi")
    return scored_with_load(store, activities, cfg).select(*SCORED_COLUMNS)


# --------------------------------------------------------------------------- batch


def run_rescore(
    spark: SparkSession,
    work_root: str,
    store: DataFrame,
    submissions: DataFrame,
    activities: DataFrame,
    changed_athletes: DataFrame | None = None,
    cfg: ModelConfig = DEFAULT_CONFIG,
) -> AthleteTable:
    """Nightly incremental rescoring below ``work_root``.

    The scored table starts from the full scoring of the current store (the
    table as it stood before tonight). The merged store is written, then one
    batch rescores only the athletes with a submission (and those in
    ``changed_athletes``, whose activities changed).
    """
    store_tbl = SnapshotTable(spark, f"{work_root}/checkin_store", schemas.CHECKIN_STORE)
    scored = AthleteTable(spark, f"{work_root}/scored", SCORED_SCHEMA)
    scored.start(score_athletes(store, activities, None, cfg))
    accepted, _ = split_null_dates(submissions)
    if 1 not in store_tbl.versions():
        store_tbl.write(merge_submissions(store, accepted), version=1)
    touched = accepted.select("athlete_id")
    if changed_athletes is not None:
        touched = touched.unionByName(changed_athletes.select("athlete_id"))
    touched = touched.distinct()
    scored.write(touched, score_athletes(store_tbl.read(1), activities, touched, cfg), batch_id=0)
    return scored


def rescore_touched_athletes(spark: SparkSession, root: str, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Scores after merging the new submissions and rescoring only the athletes they touch."""
    work = fs.new_work_dir(spark, "rescore_touched_athletes")
    scored = run_rescore(
        spark,
        work,
        read_checkin_store(spark, root),
        read_submissions(spark, root),
        read_activities(spark, root),
        cfg=cfg,
    )
    return scored.read()


# --------------------------------------------------------------------------- stream

_SUB_TYPE = schemas.CHECKIN_SUBMISSIONS
_ACT_TYPE = schemas.ACTIVITIES


class ReadinessStream:
    """Scores kept current from submission and activity streams below ``work_root``."""

    def __init__(self, spark: SparkSession, work_root: str, store: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG):
        self.spark = spark
        self.root = work_root.rstrip("/")
        self.store = store
        self.cfg = cfg
        self.submissions = BatchLog(spark, f"{self.root}/submissions", _SUB_TYPE)
        self.activities = BatchLog(spark, f"{self.root}/activities", _ACT_TYPE)
        # What of each log still matters; version n covers the batches before n.
        self.kept_submissions = SnapshotTable(spark, f"{self.root}/kept_submissions", _SUB_TYPE)
        self.kept_activities = SnapshotTable(spark, f"{self.root}/kept_activities", _ACT_TYPE)
        self.scored = AthleteTable(spark, f"{self.root}/scored", SCORED_SCHEMA)

    def _arrived(self, log: BatchLog, kept: SnapshotTable, upto: int) -> DataFrame:
        """All rows of a log that matter as of batch ``upto``: the newest usable snapshot and the batches after it."""
        usable = [v for v in kept.versions() if v <= upto + 1]
        if not usable:
            return log.read(upto).drop("batch_id")
        return kept.read(usable[-1]).unionByName(log.read(upto, after=usable[-1] - 1).drop("batch_id"))

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            self.submissions.write(batch.where(F.col("kind") == "checkin").select("checkin.*"), batch_id)
            self.activities.write(batch.where(F.col("kind") == "activity").select("activity.*"), batch_id)
        finally:
            batch.unpersist()
        if batch_id > self.scored.last_batch():
            self._rescore(batch_id)

    def _rescore(self, batch_id: int) -> None:
        new = self.submissions.read(batch_id, after=batch_id - 1).where(F.col("date").isNotNull())
        ids = self.activities.read(batch_id, after=batch_id - 1).select("activity_id").distinct()
        activities = self._arrived(self.activities, self.kept_activities, batch_id)
        # An activity's earlier owners are touched, too.
        owners = activities.join(ids, "activity_id", "left_semi")
        touched = new.select("athlete_id").unionByName(owners.select("athlete_id")).distinct()
        if batch_id == 0:
            # Athletes that the first batch doesn't touch start with the scores of their stored check-ins alone.
            self.scored.start(self._initial(self.store.join(touched, "athlete_id", "left_anti")))
        accepted, _ = split_null_dates(self._arrived(self.submissions, self.kept_submissions, batch_id))
        self.scored.write(touched, score_athletes(merge_submissions(self.store, accepted), activities, touched, self.cfg), batch_id)

    def compact(self) -> None:
        """Fold the logs and the scores into snapshots, from which later batches and reads start.

        Of a day's submissions only the first and the last matter for the store,
        of an activity's uploads only the latest.
        """
        last = self.scored.last_batch()
        if last < 0:
            return
        subs = self._arrived(self.submissions, self.kept_submissions, last).where(F.col("date").isNotNull())
        row = F.struct(*_SUB_TYPE.names)
        ends = subs.groupBy("athlete_id", "date").agg(F.array_distinct(F.array(F.min_by(row, "seq"), F.max_by(row, "seq"))).alias("ends"))
        self.kept_submissions.write(ends.select(F.explode("ends").alias("s")).select("s.*"), last + 1)
        acts = self._arrived(self.activities, self.kept_activities, last)
        latest = current_versions(acts, [c for c in _ACT_TYPE.names if c not in ("activity_id", "uploaded_at")])
        self.kept_activities.write(latest, last + 1)
        self.scored.compact()

    def _initial(self, store: DataFrame) -> DataFrame:
        return score_athletes(store, self.spark.createDataFrame([], _ACT_TYPE), None, self.cfg)

    def process(self, submissions_source: str, activities_source: str, max_files_per_trigger: int | None = None) -> None:
        subs = read_stream(self.spark, submissions_source, _SUB_TYPE, max_files_per_trigger)
        acts = read_stream(self.spark, activities_source, _ACT_TYPE, max_files_per_trigger)
        null_act = F.lit(None).cast(_ACT_TYPE).alias("activity")
        null_sub = F.lit(None).cast(_SUB_TYPE).alias("checkin")
        events = subs.select(
            F.lit("checkin").alias("kind"), F.struct(*subs.columns).alias("checkin"), null_act
        ).unionByName(acts.select(F.lit("activity").alias("kind"), null_sub, F.struct(*acts.columns).alias("activity")))
        run_available(events.writeStream.foreachBatch(self._apply), f"{self.root}/_checkpoints/events")

    def current(self) -> DataFrame:
        """Scores as of the last completed batch (from the stored check-ins alone before any)."""
        return self._initial(self.store) if self.scored.last_batch() < 0 else self.scored.read()


def readiness_stream(spark: SparkSession, root: str, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Scores after streaming every submission and activity upload."""
    run = ReadinessStream(spark, fs.new_work_dir(spark, "readiness_stream"), read_checkin_store(spark, root), cfg)
    run.process(table_path(root, "checkin_submissions"), table_path(root, "activities"))
    return run.current()


__all__ = [
    "ReadinessStream",
    "readiness_stream",
    "rescore_touched_athletes",
    "run_rescore",
    "score_athletes",
]
