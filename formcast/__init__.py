"""formcast: athlete training-load and readiness analytics on Spark.

Every job is a function from DataFrames (or a folder of Parquet tables) to a
DataFrame. The unit of scale is the athlete: all windows, aggregates and top-k
lists run per ``athlete_id``, so millions of athletes spread over a cluster.

Subpackages:

* ``functions``  column expressions (rounding, clipping, scoring formulas, text)
* ``sources``    fixed-schema readers, the CSV export parser, the versioned store
* ``operators``  reusable DataFrame operators (dedup, calendar, EWMA, baselines,
                 runs, top-k, merges, correlation)
* ``plans``      the jobs themselves, one function per report or table
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

from formcast.config import DEFAULT_CONFIG, ModelConfig

__all__ = ["DEFAULT_CONFIG", "ModelConfig"]
