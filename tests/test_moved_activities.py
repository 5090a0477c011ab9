"""An activity re-uploaded under another athlete changes both athletes' results. All rows are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from formcast.plans.load import load_series
from formcast.sources.tables import read_activities
from formcast.streaming.load import LoadSeriesStream


def test_stream_recomputes_the_former_owner(spark, small, scratch_dir):
    schema = read_activities(spark, small).schema
    day = dt.date(2026, 1, 1)

    def upload(activity: int, athlete: int, effort: float, hour: int) -> dict:
        row = dict.fromkeys(schema.names)
        return row | {
            "activity_id": activity, "athlete_id": athlete, "date": day, "sport_type": "Run", "moving_time_s": 60,
            "relative_effort": effort, "uploaded_at": dt.datetime(2026, 1, 1, hour),
        }

    source = f"{scratch_dir}/activities"
    stream = LoadSeriesStream(spark, f"{scratch_dir}/work")
    for batch in ([upload(1, 10, 50.0, 1), upload(2, 10, 30.0, 1), upload(3, 30, 5.0, 1)], [upload(1, 20, 50.0, 2)]):
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(source)
        stream.process(source)
    found = {r.athlete_id: r.load for r in stream.current().collect()}
    whole = load_series(spark.read.parquet(source)).where(F.col("load").isNotNull())
    assert found == {10: 30.0, 20: 50.0, 30: 5.0} == {r.athlete_id: r.load for r in whole.collect()}
