"""Readers, the CSV export parser and the snapshot store."""
from formcast.sources.csv_files import read_activity_csv
from formcast.sources.tables import (
    read_activities,
    read_activity_exports,
    read_athletes,
    read_checkin_store,
    read_reset_requests,
    read_status_meta,
    read_submissions,
    read_table,
    table_path,
)

__all__ = [
    "read_activity_csv",
    "read_activities",
    "read_activity_exports",
    "read_athletes",
    "read_checkin_store",
    "read_reset_requests",
    "read_status_meta",
    "read_submissions",
    "read_table",
    "table_path",
]
