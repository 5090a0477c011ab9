"""Intermediate tables of a run, kept where every executor can read them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.sources.fs import new_work_dir


class WorkFolder:
    """A fresh folder below the session's shared checkpoint folder.

    ``save`` writes a DataFrame once and returns it as read back from there, so
    that later steps neither repeat its work nor depend on the executors that
    did it.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.path = new_work_dir(spark, name)
        self.saved = 0

    def save(self, frame: DataFrame) -> DataFrame:
        self.saved += 1
        path = f"{self.path}/{self.saved:03d}"
        frame.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(frame.schema).parquet(path)


def split_by_keys(rows: DataFrame, key: str, keys: DataFrame, most: int = 1 << 18) -> tuple[DataFrame, DataFrame]:
    """``(others, maybe)``: rows whose ``key`` isn't among ``keys`` for certain, and all the rest.

    Both are columns of 64-bit hashes without nulls; ``keys`` has only this one.
    A Bloom filter tells, so rows that a following join would leave alone aren't
    shuffled for it. The filter is a table of at most ``most`` blocks of 64 bits
    (some 10 MB), which is broadcast. With more keys than it suits, more rows are
    "maybe", never fewer.
    """
    size = min(most, 1 << max(6, (keys.count() // 4).bit_length()))

    def bits(name: str) -> Column:
        return F.expr(" | ".join(f"shiftleft(1L, cast(shiftrightunsigned(`{name}`, {20 + 6 * i}) & 63L AS int))" for i in range(6)))

    blocks = keys.toDF("_listed").groupBy(F.pmod("_listed", F.lit(size)).alias("_block")).agg(F.bit_or(bits("_listed")).alias("_mask"))
    hit = (F.pmod(F.col(key), F.lit(size)) == F.col("_block")) & (bits(key).bitwiseAND(F.col("_mask")) == bits(key))
    return rows.join(F.broadcast(blocks), hit, "left_anti"), rows.join(F.broadcast(blocks), hit, "left_semi")
