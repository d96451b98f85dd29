"""Truncate timestamps to UTC calendar periods, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
SECONDS_PER_DAY = 86_400


def day(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def week_start(date: Column | str) -> Column:
    """Return the Monday of the week containing `date`."""
    return F.date_sub(date, F.weekday(date))


def utc_week_start(timestamp: Column | str) -> Column:
    return week_start(day(timestamp))


def month(timestamp: Column | str) -> Column:
    return F.trunc(day(timestamp), "month")
