"""Fixed-schema readers for the input tables.

A table named ``t`` lives at ``{root}/t.parquet`` (a file or a folder of
files). Passing the schema binds columns by name and skips inference, and
Parquet's column pruning and filter pushdown still apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formcast import schemas
from formcast.sources import fs


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` below ``root`` with its fixed schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def read_activities(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "activities")


def read_checkin_store(spark: SparkSession, root: str, create_if_absent: bool = False) -> DataFrame:
    """Read the stored check-ins with the store's fixed schema.

    With ``create_if_absent``, a missing store is first created as an empty
    typed table, so the result is empty instead of an error.
    """
    path = table_path(root, "checkin_store")
    if create_if_absent and not fs.exists(spark, path):
        empty = spark.createDataFrame([], schemas.CHECKIN_STORE)
        empty.write.mode("ignore").parquet(path)
    return spark.read.schema(schemas.CHECKIN_STORE).parquet(path)


def read_submissions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "checkin_submissions")


def read_reset_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "reset_requests")


def read_status_meta(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "status_meta")


def read_athletes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "athletes")


def read_activity_exports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "activity_exports")
