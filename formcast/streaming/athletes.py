"""A table of per-athlete results of which each batch rewrites only the athletes it touched.

A batch holds all current rows of its touched athletes, and for each of them one
marker row without a date. Readers take every athlete's rows from the newest
batch with their marker, so an athlete whose rows are all gone has none. What a
batch writes thus depends on what it touched, not on the size of the table.

:meth:`AthleteTable.compact` folds the batches into one snapshot, after which
reads start there. Files that no read needs any longer are never deleted here;
:meth:`AthleteTable.expired` names their folders for whoever cleans the storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formcast.sources.snapshots import SnapshotTable
from formcast.streaming.log import BatchLog


class AthleteTable:
    """Rows with an ``athlete_id`` and a ``date``, never null, below ``root``.

    Snapshot ``n`` holds the table as it stood before batch ``n``; snapshot 0 is
    what the table started from.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.batches = BatchLog(spark, f"{root.rstrip('/')}/batches", schema)
        self.snapshots = SnapshotTable(spark, f"{root.rstrip('/')}/snapshots", schema)

    def start(self, rows: DataFrame) -> None:
        """Write the rows that stand until a batch touches their athletes; once only."""
        if self.snapshots.current_version() is None:
            self.snapshots.write(rows, version=0)

    def last_batch(self) -> int:
        """The newest batch that the table holds, -1 before the first."""
        return max(self.batches.batch_ids()[-1:] + [(self.snapshots.current_version() or 0) - 1])

    def write(self, touched: DataFrame, rows: DataFrame, batch_id: int) -> bool:
        """Write all rows of the ``touched`` athletes (distinct ``athlete_id``) as batch ``batch_id``.

        Returns False when the table holds that batch already. A batch whose
        predecessor is missing is refused, as readers would miss its rows.
        """
        last = self.last_batch()
        if batch_id <= last:
            return False
        if batch_id > last + 1:
            raise RuntimeError(f"batch {batch_id - 1} of {self.batches.root} is missing; restore it before going on")
        return self.batches.write(rows.unionByName(touched.select("athlete_id"), allowMissingColumns=True), batch_id)

    def read(self, upto: int | None = None) -> DataFrame:
        """The table as of batch ``upto`` (default: the last)."""
        usable = [v for v in self.snapshots.versions() if upto is None or v <= upto + 1]
        log = self.batches.read(upto, after=usable[-1] - 1 if usable else None)
        newest = log.where("date IS NULL").groupBy("athlete_id").agg(F.max("batch_id").alias("_newest"))
        current = log.where("date IS NOT NULL").join(newest, "athlete_id").where("batch_id = _newest")
        current = current.select(*self.snapshots.schema.names)
        if not usable:
            return current
        return self.snapshots.read(usable[-1]).join(newest, "athlete_id", "left_anti").unionByName(current)

    def compact(self) -> int | None:
        """Fold all batches into a snapshot; returns its version. Without new batches nothing is written."""
        last, covered = self.last_batch(), self.snapshots.current_version()
        if last < 0 or covered == last + 1:
            return covered
        return self.snapshots.write(self.read(last), version=last + 1)

    def expired(self) -> list[str]:
        """Folders that reads of the newest state don't need: older snapshots, and batches before the newest one."""
        versions = self.snapshots.versions()
        if not versions:
            return []
        return [self.snapshots.path_of(v) for v in versions[:-1]] + self.batches.paths(upto=versions[-1] - 1)
