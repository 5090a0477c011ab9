"""Builders for small hand-made input tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from formcast import schemas

DAY0 = dt.date(2024, 1, 1)
T0 = dt.datetime(2024, 1, 1, 8, 0, 0)


def day(n: int) -> dt.date:
    """Day n of a test calendar, day 1 being 2024-01-01."""
    return DAY0 + dt.timedelta(days=n - 1)


def checkins(spark: SparkSession, rows: list[tuple], athlete_id: int = 1, spacing: int = 1) -> DataFrame:
    """Stored check-ins from answer tuples (sleep_quality, energy, freshness, mood, motivation, sleep_hours).

    Row i is dated ``spacing`` days after row i-1.
    """
    data = []
    for i, r in enumerate(rows):
        sq, en, fr, mo, mt, sh = r
        data.append((athlete_id, day(1 + i * spacing), sq, en, fr, mo, mt, sh, "", T0))
    return spark.createDataFrame(data, schemas.CHECKIN_STORE)


def activities(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Activities from (athlete_id, activity_id, day number or None, effort) tuples, uploaded once."""
    data = []
    for athlete_id, activity_id, d, effort in rows:
        date = None if d is None else day(d)
        data.append((activity_id, athlete_id, date, None, "Run", 3600, 10000, effort, None, None, T0))
    return spark.createDataFrame(data, schemas.ACTIVITIES)


def efforts_by_day(spark: SparkSession, loads: list[float], athlete_id: int = 1) -> DataFrame:
    """One activity per day with the given efforts; a None day gets a zero-effort activity."""
    rows = []
    for i, v in enumerate(loads):
        rows.append((athlete_id, athlete_id * 100000 + i, i + 1, 0.0 if v is None else float(v)))
    return activities(spark, rows)
