"""Column expressions for file labels, months and durations of trips."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Monthly trip files are named like 'taxi_2023-07.parquet': year and month of the file.
FILE_LABEL_PATTERN = r"([^/]*_(\d{4})-(\d{2})\.parquet)"


def file_name_of(path: Column) -> Column:
    """The monthly file name ('taxi_YYYY-MM.parquet') found in a path, or NULL."""
    name = F.regexp_extract(path, FILE_LABEL_PATTERN, 1)
    return F.when(name != "", name)


def file_year(source_file: Column) -> Column:
    """Year YYYY of a 'name_YYYY-MM.parquet' label as an INT, NULL if it does not parse."""
    return F.regexp_extract(source_file, FILE_LABEL_PATTERN, 2).try_cast("int")


def file_month(source_file: Column) -> Column:
    """Month MM (1-12) of a 'name_YYYY-MM.parquet' label as an INT, NULL if it does not parse."""
    return F.regexp_extract(source_file, FILE_LABEL_PATTERN, 3).try_cast("int")


def month_name(month: Column) -> Column:
    """Lower-case English month name of a month number, e.g. 2 -> 'february'."""
    return F.lower(F.date_format(F.make_date(F.lit(2000), month, F.lit(1)), "MMMM"))


def months_since_zero(ts: Column) -> Column:
    """Calendar position year*12 + month of a timestamp, for month comparisons."""
    return F.year(ts) * 12 + F.month(ts)


def duration_minutes(start: Column, end: Column) -> Column:
    """Elapsed minutes from ``start`` to ``end`` (wall-clock values, no time zone)."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(60_000_000.0)


def iso_weekday(ts: Column) -> Column:
    """ISO day of week, 1 = Monday .. 7 = Sunday."""
    return ((F.dayofweek(ts) + 5) % 7) + 1
