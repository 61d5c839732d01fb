"""Truncate timestamps to UTC calendar periods, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, trunc, unix_seconds

SECONDS_PER_DAY = 86_400


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_quarter(instant: Column | str) -> Column:
    """Return the first day of a timestamp's UTC calendar quarter."""
    return trunc(utc_day(instant), "quarter")
