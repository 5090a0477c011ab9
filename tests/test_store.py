"""Check-in store merges, snapshots and the submission quarantine."""

from __future__ import annotations

import datetime as dt

from formcast import schemas
from formcast.sources.tables import read_checkin_store

D = dt.date(2024, 3, 1)
T8 = dt.datetime(2024, 3, 1, 8)
T9 = dt.datetime(2024, 3, 1, 9)


def sub(spark, rows):
    """Submissions from (seq, athlete_id, date, energy, mood, note, submitted_at)."""
    data = [
        (seq, a, d, None, en, None, mo, None, None, note, at, "app", "1.0") for seq, a, d, en, mo, note, at in rows
    ]
    return spark.createDataFrame(data, schemas.CHECKIN_SUBMISSIONS)


def test_store_read_creates_an_empty_typed_store(spark, scratch_dir):
    df = read_checkin_store(spark, scratch_dir, create_if_absent=True)
    assert df.count() == 0
    assert df.schema == schemas.CHECKIN_STORE
    assert read_checkin_store(spark, scratch_dir).schema == schemas.CHECKIN_STORE
