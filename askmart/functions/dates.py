"""Date and time expressions in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofmonth,
    floor,
    month,
    quarter,
    trunc,
    unix_micros,
    unix_seconds,
    weekday,
    weekofyear,
    year,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

DAILY_RUN_HOUR_UTC = 1


def time_bucket(instant: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the timestamp's fixed-width bucket, counted from the Unix epoch."""
    return floor(unix_seconds(instant) / bucket_seconds)


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(instant, SECONDS_PER_DAY).cast("int"))


def utc_month(instant: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_date(instant), "month")


def month_number(date_col: Column | str) -> Column:
    """Return the number of months since year 0, so consecutive months differ by one."""
    return year(date_col) * 12 + month(date_col) - 1


def calendar_parts(date_col: Column | str) -> dict[str, Column]:
    """Return the date dimension attributes. Monday is weekday 0 and ``week`` is the ISO week."""
    return {
        "day": dayofmonth(date_col),
        "weekday": weekday(date_col),
        "week": weekofyear(date_col),
        "month": month(date_col),
        "quarter": quarter(date_col),
        "year": year(date_col),
    }


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed duration from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def missed_daily_run(changed_at: Column | str, arrived_at: Column | str) -> Column:
    """Return whether a change arrived after the daily run on the day after its event time."""
    next_midnight = (time_bucket(changed_at, SECONDS_PER_DAY) + 1) * SECONDS_PER_DAY
    cutoff_seconds = next_midnight + DAILY_RUN_HOUR_UTC * SECONDS_PER_HOUR
    return unix_micros(arrived_at) > cutoff_seconds * MICROS_PER_SECOND
