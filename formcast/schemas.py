"""Fixed schemas of the input tables and the stored check-in table.

Readers always pass these schemas so that files bind columns by name and a
missing or extra column never shifts the meaning of another.
"""

from __future__ import annotations

from pyspark.sql import types as T

ATHLETES = T.StructType(
    [
        T.StructField("athlete_id", T.LongType()),
        T.StructField("handle", T.StringType()),
        T.StructField("primary_sport", T.StringType()),
        T.StructField("birth_year", T.IntegerType()),
        T.StructField("home_tz", T.StringType()),
        T.StructField("signed_up_at", T.TimestampType()),
    ]
)

ACTIVITIES = T.StructType(
    [
        T.StructField("activity_id", T.LongType()),
        T.StructField("athlete_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("sport_type", T.StringType()),
        T.StructField("moving_time_s", T.LongType()),
        T.StructField("distance_m", T.LongType()),
        T.StructField("relative_effort", T.DoubleType()),
        T.StructField("title", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("uploaded_at", T.TimestampType()),
    ]
)

ACTIVITY_EXPORTS = T.StructType(
    [
        T.StructField("export_id", T.LongType()),
        T.StructField("athlete_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

_ANSWERS = [
    T.StructField("sleep_quality", T.IntegerType()),
    T.StructField("energy", T.IntegerType()),
    T.StructField("freshness", T.IntegerType()),
    T.StructField("mood", T.IntegerType()),
    T.StructField("motivation", T.IntegerType()),
    T.StructField("sleep_hours", T.DoubleType()),
    T.StructField("note", T.StringType()),
]

CHECKIN_STORE = T.StructType(
    [T.StructField("athlete_id", T.LongType()), T.StructField("date", T.DateType())]
    + _ANSWERS
    + [T.StructField("created_at", T.TimestampType())]
)

CHECKIN_SUBMISSIONS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("athlete_id", T.LongType()),
        T.StructField("date", T.DateType()),
    ]
    + _ANSWERS
    + [
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("client_version", T.StringType()),
    ]
)

RESET_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("athlete_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

STATUS_META = T.StructType(
    [
        T.StructField("status", T.StringType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("label", T.StringType()),
        T.StructField("color", T.StringType()),
        T.StructField("advice", T.StringType()),
    ]
)

SESSION_RATINGS = T.StructType(
    [
        T.StructField("activity_id", T.LongType()),
        T.StructField("rpe", T.IntegerType()),
        T.StructField("rated_at", T.TimestampType()),
    ]
)

SPORT_LABELS = T.StructType([T.StructField("label", T.StringType()), T.StructField("discipline", T.StringType())])

ARCHIVE_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("athlete_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("uploaded_at", T.TimestampType()),
        T.StructField("content", T.StringType()),
    ]
)

TABLES = {
    "athletes": ATHLETES,
    "activities": ACTIVITIES,
    "activity_exports": ACTIVITY_EXPORTS,
    "checkin_store": CHECKIN_STORE,
    "checkin_submissions": CHECKIN_SUBMISSIONS,
    "reset_requests": RESET_REQUESTS,
    "status_meta": STATUS_META,
    "session_ratings": SESSION_RATINGS,
    "sport_labels": SPORT_LABELS,
    "archive_files": ARCHIVE_FILES,
}

STORE_COLUMNS = [f.name for f in CHECKIN_STORE.fields]
