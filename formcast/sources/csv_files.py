"""Read activity CSV files by header name.

``spark.read.csv`` takes one header for all files and binds the other files by
position, which mixes up files whose columns come in another order. So each file
is read whole and its records are bound to its own header
(:mod:`~formcast.sources.csv_records`): files with any column order or extra
columns read alike, and quoted cells may hold anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formcast.sources.csv_exports import REQUIRED_COLUMNS
from formcast.sources.csv_records import cell, csv_records, day_of, names, number_of

NUMBERS = {"moving_time_s": "long", "distance_m": "long", "relative_effort": "double"}


def read_activity_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """``(activities, rejected)`` from CSV files with a header, each small enough for one row.

    ``activities`` has ``date`` (first ten characters, any time dropped),
    ``sport_type``, ``moving_time_s``, ``distance_m`` and ``relative_effort``,
    plus ``source_file``; an empty cell or ``NaN`` is NULL. Cells in double
    quotes may hold commas, line breaks and doubled quotes. A header may be
    repeated, as in files joined end to end. ``rejected`` holds the unreadable
    records (their cells as JSON) with a reason, whole files when the header lacks
    a required column or when headers differ, so that it is unclear which one a
    record follows.
    """
    files = spark.read.text(path, wholetext=True).select(F.input_file_name().alias("source_file"), "value")
    records = csv_records(files, "value").where("cells IS NOT NULL")
    complete, is_header, date = F.lit(True), F.lit(True), cell("date")
    for name in REQUIRED_COLUMNS:
        complete = complete & names(name)
        is_header = is_header & F.array_contains("cells", F.lit(name))
    differs = F.max(is_header & (F.col("cells") != F.col("header"))).over(Window.partitionBy("source_file"))
    records = records.withColumns({"differs": differs, "is_header": is_header}).where("NOT is_header")
    day, readable = day_of(F.substring(date, 1, 10)), F.lit(True)
    for name, to in NUMBERS.items():
        readable = readable & (cell(name).isNull() | number_of(cell(name), to).isNotNull())
    reason = (
        F.when(~complete | F.col("differs"), "missing_column")
        .when(F.size("cells") != F.size("header"), "field_count")
        .when(date.isNotNull() & day.isNull(), "bad_date")
        .when(~readable, "bad_number")
    )
    numbers = [number_of(cell(name), to).alias(name) for name, to in NUMBERS.items()]
    checked = records.select(
        day.alias("date"), cell("sport_type").alias("sport_type"), *numbers, "source_file", F.to_json("cells").alias("record"), reason.alias("reason")
    )
    return checked.where("reason IS NULL").drop("record", "reason"), checked.where("reason IS NOT NULL").select("source_file", "record", "reason")
