"""Parsing raw CSV exports by header name, with quarantine."""

from __future__ import annotations

import datetime as dt

from formcast import schemas


def exports(spark, files):
    """Export lines from {export_id: (athlete_id, [lines])}; line 1 is the header."""
    rows = []
    for export_id, (athlete_id, lines) in files.items():
        for i, line in enumerate(lines, start=1):
            rows.append((export_id, athlete_id, i, line))
    return spark.createDataFrame(rows, schemas.ACTIVITY_EXPORTS)


def test_csv_files_bind_columns_by_header_name(spark, scratch_dir):
    from formcast.sources.csv_files import read_activity_csv

    # Made-up activity files for the test: two column orders, one extra column.
    with open(f"{scratch_dir}/a.csv", "w") as f:
        f.write("date,sport_type,moving_time_s,distance_m,relative_effort\r\n")
        f.write("2024-05-01,Run,3600,10000,55\r\n")
        f.write("2024-05-02 07:00:00,Trail Run,1800,,NaN\r\n")
    with open(f"{scratch_dir}/b.csv", "w") as f:
        f.write("relative_effort,gear,distance_m,date,moving_time_s,sport_type\n")
        f.write("12.5,shoes,5000,2024-06-01,1800,Ride\n")
        f.write("n/a,shoes,5000,2024-06-02,1800,Ride\n")
        f.write("7,shoes,5000,2024-02-31,1800,Ride\n")
    acts, rejected = read_activity_csv(spark, f"{scratch_dir}/*.csv")
    got = sorted((r.date, r.sport_type, r.moving_time_s, r.distance_m, r.relative_effort) for r in acts.collect())
    assert got == [
        (dt.date(2024, 5, 1), "Run", 3600, 10000, 55.0),
        (dt.date(2024, 5, 2), "Trail Run", 1800, None, None),
        (dt.date(2024, 6, 1), "Ride", 1800, 5000, 12.5),
    ]
    assert sorted(r.reason for r in rejected.collect()) == ["bad_date", "bad_number"]


def test_csv_files_with_quotes_and_repeated_headers(spark, scratch_dir):
    from formcast.sources.csv_files import read_activity_csv

    # Made-up activity files for the test: two exports joined end to end, and one whose headers differ.
    header = "date,title,sport_type,moving_time_s,distance_m,relative_effort\n"
    with open(f"{scratch_dir}/joined.csv", "w") as f:
        f.write(header + '2024-05-01,"Hills, then ""flat""",Run,3600,10000,55\n')
        f.write(header + '2024-05-02,"Easy\nand ""slow""","Ride, indoor",1800,,NaN\n2024-05-03,,NaN,60,,1\n')
    with open(f"{scratch_dir}/mixed.csv", "w") as f:
        f.write(header + "2024-05-01,Easy,Run,1,2,3\n" + "sport_type,date,moving_time_s,distance_m,relative_effort\n")
    acts, rejected = read_activity_csv(spark, f"{scratch_dir}/*.csv")
    assert sorted((r.date.day, r.sport_type, r.relative_effort) for r in acts.collect()) == [
        (1, "Run", 55.0),
        (2, "Ride, indoor", None),
        (3, None, 1.0),
    ]
    assert [r.reason for r in rejected.collect()] == ["missing_column"]
