"""Same-day lookups between two athlete-day tables without a shuffle join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def same_day_lookup(rows: DataFrame, series: DataFrame, columns: Sequence[str], key: str = "athlete_id") -> DataFrame:
    """Attach ``columns`` of ``series`` on the same ``(key, date)`` to every row of ``rows``.

    The result is that of a left join on ``(key, date)``, with NULL where the
    series has no such day; ``series`` must hold at most one row per key and
    day. Both inputs usually come out of windows partitioned by ``key``, so
    instead of a join, which would shuffle both sides again on
    ``(key, date)``, they are unioned and each ``(key, date)`` group picks
    the series values with a window. The union keeps the common partitioning
    by ``key``, and the lookup adds no exchange.
    """
    names = list(rows.columns)
    right = series.select(
        key, "date", *[F.col(c).alias(f"_lookup_{c}") for c in columns], F.lit(False).alias("_is_row")
    )
    left = rows.withColumn("_is_row", F.lit(True))
    both = left.unionByName(right, allowMissingColumns=True)
    w = Window.partitionBy(key, "date")
    picked = both.select(
        *names, *[F.max(f"_lookup_{c}").over(w).alias(c) for c in columns], "_is_row"
    )
    return picked.where(F.col("_is_row")).drop("_is_row")
