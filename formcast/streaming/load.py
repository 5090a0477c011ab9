"""Training load maintained from a stream of activity uploads.

A stateful streaming aggregation keyed by ``activity_id`` keeps the latest
upload of every activity in the state store (``max_by`` on ``uploaded_at``),
so re-syncs and superseded uploads collapse there, in any arrival order. In
update mode each micro-batch emits only the activities it changed, into an
exactly-once delta log (:class:`~formcast.streaming.log.BatchLog`).

* :func:`activity_stream_daily_load` reads the daily effort sums off the log:
  a re-upload replaces its earlier version's contribution, and an upload
  months late updates its own day.
* :func:`training_load_stream` keeps a load-series table
  (:class:`~formcast.streaming.athletes.AthleteTable`): every micro-batch
  recomputes and writes the series of the athletes it touched only (a late
  upload changes its day and every later day, and can extend the calendar at
  either end).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formcast import schemas
from formcast.config import DEFAULT_CONFIG, ModelConfig
from formcast.functions.numeric import nan_to_null
from formcast.operators.activities import daily_effort
from formcast.operators.series import fill_calendar, spread_athletes
from formcast.plans.load import SERIES_COLUMNS, series_from_daily
from formcast.sources import fs
from formcast.sources.snapshots import SnapshotTable
from formcast.sources.tables import table_path
from formcast.streaming.athletes import AthleteTable
from formcast.streaming.log import BatchLog, read_stream, run_available

VERSION_SCHEMA = T.StructType(
    [
        T.StructField("activity_id", T.LongType()),
        T.StructField("athlete_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("relative_effort", T.DoubleType()),
        T.StructField("uploaded_at", T.TimestampType()),
    ]
)

SERIES_SCHEMA = T.StructType(
    [
        T.StructField("athlete_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("load", T.DoubleType()),
        T.StructField("atl", T.DoubleType()),
        T.StructField("ctl", T.DoubleType()),
        T.StructField("tsb", T.DoubleType()),
        T.StructField("acwr", T.DoubleType()),
    ]
)


def latest_versions(activities: DataFrame) -> DataFrame:
    """Latest upload per activity (works on a stream and on a table)."""
    return activities.groupBy("activity_id").agg(
        F.max_by("athlete_id", "uploaded_at").alias("athlete_id"),
        F.max_by("date", "uploaded_at").alias("date"),
        F.max_by("relative_effort", "uploaded_at").alias("relative_effort"),
        F.max("uploaded_at").alias("uploaded_at"),
    )


def current_from_log(log: DataFrame) -> DataFrame:
    """Current version of every activity from a delta log: the latest upload wins."""
    newest = log.groupBy("activity_id").agg(
        F.max_by(
            F.struct("athlete_id", "date", "relative_effort", "uploaded_at"), F.struct("uploaded_at", "batch_id")
        ).alias("a")
    )
    return newest.select("activity_id", "a.*")


def counted(current: DataFrame) -> DataFrame:
    """Activities that count: a date present, NaN effort as NULL."""
    return current.where(F.col("date").isNotNull()).withColumn("relative_effort", nan_to_null("relative_effort"))


class ActivityStream:
    """Current activity versions maintained below ``work_root``."""

    def __init__(self, spark: SparkSession, work_root: str):
        self.spark = spark
        self.root = work_root.rstrip("/")
        self.versions = BatchLog(spark, f"{self.root}/versions", VERSION_SCHEMA)
        self.compacted = SnapshotTable(spark, f"{self.root}/compacted", VERSION_SCHEMA)

    def process(self, source: str, on_batch=None, max_files_per_trigger: int | None = None) -> None:
        """Fold every upload available under ``source`` into the version log, then stop.

        ``on_batch(changed, batch_id)`` runs after a batch's versions are
        written, for derived tables; it must itself be idempotent.
        """
        stream = read_stream(
            self.spark, source, schemas.ACTIVITIES, max_files_per_trigger
        ).select("activity_id", "athlete_id", "date", "relative_effort", "uploaded_at")

        def apply(changed: DataFrame, batch_id: int) -> None:
            self.versions.write(changed, batch_id)
            if on_batch is not None:
                # Read back, so that the stateful aggregation runs once per batch.
                on_batch(self.versions.read(batch_id, after=batch_id - 1), batch_id)

        run_available(
            latest_versions(stream).writeStream.outputMode("update").foreachBatch(apply),
            f"{self.root}/_checkpoints/versions",
        )

    def log(self, upto: int | None = None) -> DataFrame:
        """The compacted versions (as batch -1) plus the log batches after them."""
        covered = self.compacted.current_version()
        if covered is None or (upto is not None and covered > upto):
            return self.versions.read(upto)
        base = self.compacted.read(covered).withColumn("batch_id", F.lit(-1).cast("long"))
        return base.unionByName(self.versions.read(upto, after=covered))

    def current(self, upto: int | None = None) -> DataFrame:
        """Current version of every activity as of batch ``upto`` (default: the last)."""
        return current_from_log(self.log(upto))

    def owners(self, changed: DataFrame, upto: int) -> DataFrame:
        """Every athlete who has or had one of the changed activities, as of batch ``upto``."""
        ids = changed.select("activity_id").distinct()
        before = self.log(upto).join(ids, "activity_id", "left_semi").select("athlete_id")
        return before.unionByName(changed.select("athlete_id")).distinct()

    def compact(self) -> int | None:
        """Fold the version log into a snapshot of current versions; returns the batch it covers."""
        batches = self.versions.batch_ids()
        if not batches:
            return None
        last = batches[-1]
        covered = self.compacted.current_version()
        if covered is not None and covered >= last:
            return covered
        return self.compacted.write(self.current(last), version=last)

    def daily(self) -> DataFrame:
        return daily_effort(counted(self.current()))


def activity_stream_daily_load(spark: SparkSession, root: str) -> DataFrame:
    """Daily effort sums per athlete after streaming every activity upload."""
    run = ActivityStream(spark, fs.new_work_dir(spark, "activity_stream_daily_load"))
    run.process(table_path(root, "activities"))
    return run.daily()


class LoadSeriesStream:
    """A load-series table kept current by an activity stream."""

    def __init__(self, spark: SparkSession, work_root: str, cfg: ModelConfig = DEFAULT_CONFIG):
        self.activities = ActivityStream(spark, f"{work_root.rstrip('/')}/activities")
        self.series = AthleteTable(spark, f"{work_root.rstrip('/')}/series", SERIES_SCHEMA)
        self.cfg = cfg

    def _rewrite(self, changed: DataFrame, batch_id: int) -> None:
        touched = self.activities.owners(changed, batch_id)
        acts = counted(self.activities.current(batch_id)).join(touched, "athlete_id", "left_semi")
        daily = daily_effort(spread_athletes(acts, self.activities.log(batch_id))).select("athlete_id", "date", "load")
        fresh = series_from_daily(fill_calendar(daily, {"load": 0.0}), self.cfg).select(*SERIES_COLUMNS)
        self.series.write(touched, fresh, batch_id)

    def process(self, source: str, max_files_per_trigger: int | None = None) -> None:
        self.activities.process(source, on_batch=self._rewrite, max_files_per_trigger=max_files_per_trigger)

    def current(self) -> DataFrame:
        return self.series.read()

    def compact(self) -> None:
        """Fold the activity versions and the series into snapshots, from which later reads start."""
        self.activities.compact()
        self.series.compact()


def training_load_stream(spark: SparkSession, root: str, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The load series after streaming every activity upload."""
    run = LoadSeriesStream(spark, fs.new_work_dir(spark, "training_load_stream"), cfg)
    run.process(table_path(root, "activities"))
    return run.current()
