"""Date arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    date_from_unix_date,
    date_sub,
    floor,
    unix_seconds,
    weekday,
    when,
)

SECONDS_PER_DAY = 86_400


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def week_start(date: Column) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(date, weekday(date))


def packed_date(yyyymmdd: Column) -> Column:
    """Parse an eight-digit YYYYMMDD number as a date. Return null if it is invalid."""
    digits = yyyymmdd.cast("string")
    iso_date = concat_ws(
        "-", digits.substr(1, 4), digits.substr(5, 2), digits.substr(7, 2)
    )
    return when(yyyymmdd.between(10_000_000, 99_999_999), iso_date.try_cast("date"))


def is_date_in_year_range(date: Column, first_year: int, last_year: int) -> Column:
    """Check whether a 'YYYY-MM-DD' string sorts within a year range. Supports Parquet predicate pushdown."""
    first = f"{first_year:04d}"
    last = f"{last_year:04d}"
    return (date >= first) & ((date < last) | date.startswith(last))
