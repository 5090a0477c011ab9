"""Exactly-once micro-batch outputs and streaming sources.

A ``foreachBatch`` sink may see the same batch id again after a failure. A
:class:`BatchLog` writes each batch into a folder of its own and skips a
batch whose earlier attempt completed (its ``_SUCCESS`` marker exists), so a
replay never duplicates or loses rows. Nothing is overwritten or deleted:
an attempt that crashed half way is ignored by readers.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formcast.sources import fs

_PREFIX = "batch="


class BatchLog:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        """``schema`` is the row schema; a ``batch_id`` column is added to every row."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])

    def _complete(self) -> dict[int, str]:
        done: dict[int, str] = {}
        for name in sorted(fs.list_children(self.spark, self.root)):
            if not name.startswith(_PREFIX):
                continue
            digits = name[len(_PREFIX):].split("-", 1)[0]
            if not digits.isdigit() or int(digits) in done:
                continue
            path = f"{self.root}/{name}"
            if fs.exists(self.spark, f"{path}/_SUCCESS"):
                done[int(digits)] = path
        return done

    def batch_ids(self) -> list[int]:
        return sorted(self._complete())

    def write(self, df: DataFrame, batch_id: int) -> bool:
        """Write one batch's rows once; returns False when the batch was already written."""
        if batch_id in self._complete():
            return False
        cols = [df[f.name].cast(f.dataType).alias(f.name) for f in self.schema.fields if f.name != "batch_id"]
        out = df.select(*cols, F.lit(batch_id).cast("long").alias("batch_id"))
        out.write.mode("errorifexists").parquet(f"{self.root}/{_PREFIX}{batch_id:010d}-{uuid.uuid4().hex[:8]}")
        return True

    def paths(self, upto: int | None = None, after: int | None = None) -> list[str]:
        """Folders of the completed batches up to ``upto`` and after ``after``, when given."""
        return [
            p
            for b, p in sorted(self._complete().items())
            if (upto is None or b <= upto) and (after is None or b > after)
        ]

    def read(self, upto: int | None = None, after: int | None = None) -> DataFrame:
        """Completed batches' rows, up to batch ``upto`` and after batch ``after`` when given.

        Before the first batch the result is an empty typed frame.
        """
        paths = self.paths(upto, after)
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)


def read_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A Parquet file stream over ``path``, a folder of files or a single file.

    New files dropped into a folder arrive as new micro-batches; progress is
    kept in the query's checkpoint, so a restarted query resumes where it
    stopped.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    fs_, p = fs._fs_and_path(spark, path)
    if fs_.exists(p) and fs_.getFileStatus(p).isFile():
        parent = path.rstrip("/").rsplit("/", 1)[0]
        return reader.option("basePath", parent).parquet(path[:-1] + "[" + path[-1] + "]")
    return reader.parquet(path)


def run_available(writer, checkpoint: str) -> None:
    """Process everything available now, then stop; progress goes to ``checkpoint``."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
