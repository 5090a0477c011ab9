"""Jobs that write their result table, then return the table as written.

Each function here runs one of the table-producing jobs end to end in a fresh
folder below the session's checkpoint root: rejected input goes to its own
quarantine table and the result is written as a table of its own (the load
series partitioned by athlete hash, the others clustered by athlete and
date). The returned DataFrame reads the written table back, so what a caller
sees is exactly what downstream readers will see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formcast.config import DEFAULT_CONFIG, ModelConfig
from formcast.plans import load, readiness, store
from formcast.sources import fs
from formcast.sources.tables import read_activities, read_activity_exports, read_submissions


def training_load_table(spark: SparkSession, root: str, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Write the daily load series partitioned by athlete hash; return it as written."""
    out = f"{fs.new_work_dir(spark, 'training_load')}/training_load"
    load.write_training_load(load.training_load(spark, root, cfg), out)
    return spark.read.parquet(out).select(*load.SERIES_COLUMNS)


def readiness_with_load_table(spark: SparkSession, root: str, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Write the load-adjusted scores; return them as written."""
    out = f"{fs.new_work_dir(spark, 'readiness_with_load')}/scored"
    readiness.write_scored(readiness.readiness_with_load(spark, root, cfg), out)
    return spark.read.parquet(out).select(*readiness.WITH_LOAD_COLUMNS)


def activity_dedup_table(spark: SparkSession, root: str) -> DataFrame:
    """Write the deduplicated activity table; return it as written."""
    out = f"{fs.new_work_dir(spark, 'activity_dedup')}/activities"
    store.run_activity_dedup(read_activities(spark, root), out)
    return spark.read.parquet(out).select(*store.ACTIVITY_OUTPUT)


def checkin_quarantine_table(spark: SparkSession, root: str) -> DataFrame:
    """Write the quarantined submissions to their own table; return it as written."""
    out = f"{fs.new_work_dir(spark, 'checkin_quarantine')}/quarantine"
    store.run_quarantine(read_submissions(spark, root), out)
    return spark.read.parquet(out).select("seq", "athlete_id", "date", "reason")


def activities_csv_import_table(spark: SparkSession, root: str) -> DataFrame:
    """Parse the CSV exports, write activities and quarantine; return the activities as written."""
    out = fs.new_work_dir(spark, "activities_csv_import")
    store.run_csv_import(read_activity_exports(spark, root), out)
    return spark.read.parquet(f"{out}/activities")


def export_training_load_table(spark: SparkSession, root: str, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Parse the CSV exports, quarantine bad lines, write the daily load table; return it as written."""
    out = fs.new_work_dir(spark, "export_training_load")
    store.run_export_training_load(read_activity_exports(spark, root), out, cfg)
    return spark.read.parquet(f"{out}/training_load").select(*load.SERIES_COLUMNS)
