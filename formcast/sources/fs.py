"""Small file-system helpers over the cluster's Hadoop FileSystem.

They go through the JVM's FileSystem API, so they work on HDFS, object stores
and local disks alike, and never on a machine-local path by accident.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it is absent."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for job state, as named by the session.

    Jobs that cut lineage or keep streaming state put their files below it:
    the session's ``spark.checkpoint.dir`` (or the context's checkpoint
    folder). When neither is named, a folder inside the session's table
    warehouse (``spark.sql.warehouse.dir``), where Spark writes its own
    tables, is used instead.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return sc_dir.rstrip("/")
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_formcast_state"


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/formcast/{name}-{uuid.uuid4().hex[:12]}"
