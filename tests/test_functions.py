"""Display text, form helpers and the correlation aggregate."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from formcast.functions.numeric import pearson_from_regr


def test_pearson_skips_incomplete_pairs(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 3.0), (None, 50.0), (4.0, 4.0), (9.0, None)], "x double, y double")
    r = df.agg(pearson_from_regr(F.col("x"), F.col("y")).alias("r")).first().r
    assert r == pytest.approx(0.981981, abs=1e-6)


def test_pearson_of_a_constant_side_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, 4.0)], "x double, y double")
    assert df.agg(pearson_from_regr(F.col("x"), F.col("y")).alias("r")).first().r is None
