"""Keep the check-in store current from a stream of questionnaire submissions.

Two streaming queries read the submission files:

* a stateless one writes submissions without a date to a quarantine log
  (a client retry may appear there twice; readers count a ``seq`` once);
* a stateful one folds the accepted submissions into one row per
  ``(athlete_id, date)`` in the state store (highest ``seq`` wins, the lowest
  ``seq`` gives the first submission time) and, in update mode, emits only the
  keys a micro-batch changed into a delta log.

The current store is the stored snapshot with the delta log merged on read
(:meth:`CheckinStream.compact` folds the log into a new snapshot, after which
reads merge only later batches):
a key's newest delta replaces the whole stored row, ``created_at`` is kept
from the store or else taken from the submissions. Both logs write each batch
exactly once, and the stream checkpoints hold source progress and state, so a
restarted query neither loses nor reapplies a submission, and a client retry
(same ``seq``) never creates a second row. Arrival order does not matter: a
submission arriving after a higher ``seq`` of its key changes nothing.

State grows with the number of keys ever submitted; on a cluster run it with
the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formcast import schemas
from formcast.config import CHECKIN_VALUES
from formcast.functions.numeric import nan_to_null
from formcast.schemas import STORE_COLUMNS
from formcast.sources import fs
from formcast.sources.snapshots import SnapshotTable
from formcast.sources.tables import read_checkin_store, table_path
from formcast.streaming.log import BatchLog, read_stream, run_available

KEYS = ["athlete_id", "date"]

_VALUE_FIELDS = [f for f in schemas.CHECKIN_STORE.fields if f.name in CHECKIN_VALUES]
DELTA_SCHEMA = T.StructType(
    [
        T.StructField("athlete_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("v", T.StructType(_VALUE_FIELDS)),
        T.StructField("first_at", T.TimestampType()),
        T.StructField("max_seq", T.LongType()),
    ]
)


def fold_submissions(submissions: DataFrame) -> DataFrame:
    """Accepted submissions folded to one row per key (works on streams and tables)."""
    accepted = submissions.where(F.col("date").isNotNull()).withColumn("sleep_hours", nan_to_null("sleep_hours"))
    return accepted.groupBy(*KEYS).agg(
        F.max_by(F.struct(*[F.col(c) for c in CHECKIN_VALUES]), "seq").alias("v"),
        F.min_by("submitted_at", "seq").alias("first_at"),
        F.max("seq").alias("max_seq"),
    )


COMPACTED_SCHEMA = T.StructType(
    list(schemas.CHECKIN_STORE.fields) + [T.StructField("from_store", T.BooleanType())]
)


def merge_deltas(base: DataFrame, deltas: DataFrame) -> DataFrame:
    """The base with the newest delta of each key applied (see module doc).

    ``base`` is the initial store or a compacted snapshot; a compacted snapshot
    carries ``from_store``, which tells whether a row's ``created_at`` came
    from the initial store (and is kept) or from submissions (and may still
    move to an earlier, lower-``seq`` submission). The result has the store's
    columns and ``from_store``.
    """
    from_store = F.col("from_store") if "from_store" in base.columns else F.lit(True)
    stored = base.select(
        *KEYS,
        F.struct(*[F.col(c) for c in CHECKIN_VALUES]).alias("v"),
        F.col("created_at"),
        from_store.alias("from_store"),
        F.struct(F.lit(0).alias("d"), F.lit(None).cast("long").alias("s"), F.lit(None).cast("long").alias("b")).alias(
            "o"
        ),
    )
    changed = deltas.select(
        *KEYS,
        "v",
        F.col("first_at").alias("created_at"),
        F.lit(False).alias("from_store"),
        F.struct(F.lit(1).alias("d"), F.col("max_seq").alias("s"), F.col("batch_id").alias("b")).alias("o"),
    )
    in_base = F.col("o.d") == 0
    merged = stored.unionByName(changed).groupBy(*KEYS).agg(
        F.max_by("v", "o").alias("v"),
        F.first(F.when(in_base & F.col("from_store"), F.col("created_at")), ignorenulls=True).alias("_stored_at"),
        F.first(F.when(in_base, F.col("created_at")), ignorenulls=True).alias("_base_at"),
        F.max_by(F.when(~in_base, F.col("created_at")), "o").alias("_first_at"),
    )
    return merged.select(
        *KEYS,
        *[F.col(f"v.{c}").alias(c) for c in CHECKIN_VALUES],
        F.coalesce("_stored_at", "_first_at", "_base_at").alias("created_at"),
        F.col("_stored_at").isNotNull().alias("from_store"),
    ).select(*STORE_COLUMNS, "from_store")


class CheckinStream:
    """The streaming check-in store kept below ``work_root``."""

    def __init__(self, spark: SparkSession, work_root: str, store: DataFrame):
        self.spark = spark
        self.root = work_root.rstrip("/")
        self.store = store
        self.deltas = BatchLog(spark, f"{self.root}/deltas", DELTA_SCHEMA)
        self.quarantine = BatchLog(spark, f"{self.root}/quarantine", schemas.CHECKIN_SUBMISSIONS)
        self.compacted = SnapshotTable(spark, f"{self.root}/compacted", COMPACTED_SCHEMA)

    def process(self, source: str, max_files_per_trigger: int | None = None) -> None:
        """Apply every submission file available under ``source``, then stop."""
        stream = read_stream(self.spark, source, schemas.CHECKIN_SUBMISSIONS, max_files_per_trigger)
        rejected = stream.where(F.col("date").isNull())
        run_available(
            rejected.writeStream.foreachBatch(lambda df, b: self.quarantine.write(df, b)),
            f"{self.root}/_checkpoints/quarantine",
        )
        run_available(
            fold_submissions(stream).writeStream.outputMode("update").foreachBatch(lambda df, b: self.deltas.write(df, b)),
            f"{self.root}/_checkpoints/merge",
        )

    def current(self) -> DataFrame:
        """The store as of the last completed batch.

        Reads the newest compacted snapshot (or the initial store) and merges
        only the deltas written after it.
        """
        covered = self.compacted.current_version()
        if covered is None:
            merged = merge_deltas(self.store, self.deltas.read())
        else:
            merged = merge_deltas(self.compacted.read(covered), self.deltas.read(after=covered))
        return merged.select(*STORE_COLUMNS)

    def compact(self) -> int | None:
        """Fold the deltas into a snapshot; reads then merge only newer batches.

        The snapshot's version is the last batch it covers, so compacting again
        without new batches writes nothing.
        """
        batches = self.deltas.batch_ids()
        if not batches:
            return None
        last = batches[-1]
        covered = self.compacted.current_version()
        if covered is not None and covered >= last:
            return covered
        base = self.store if covered is None else self.compacted.read(covered)
        merged = merge_deltas(base, self.deltas.read(upto=last, after=covered))
        return self.compacted.write(merged, version=last)


def checkin_stream_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The check-in store after streaming every submission into it."""
    run = CheckinStream(spark, fs.new_work_dir(spark, "checkin_stream_upsert"), read_checkin_store(spark, root))
    run.process(table_path(root, "checkin_submissions"))
    return run.current()
