"""Date and timestamp helpers. All use UTC regardless of the session time zone."""

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def to_microseconds(duration: timedelta) -> int:
    """Convert `duration` to microseconds, the resolution of a Spark timestamp."""
    return duration // timedelta(microseconds=1)


def start_of_day(day: date) -> Column:
    """Return the start of `day` as a timestamp literal, which allows predicate pushdown."""
    return F.lit(datetime.combine(day, time.min, timezone.utc))


def shift_timestamp(instant: Column, duration: timedelta) -> Column:
    """Add exactly `duration` of elapsed time to `instant`, unaffected by daylight saving."""
    return F.timestamp_micros(F.unix_micros(instant) + to_microseconds(duration))


def time_bucket(instant: Column, width: timedelta) -> Column:
    """Return the index of the time bucket containing `instant`, using `width` in whole seconds."""
    return F.floor(F.unix_seconds(instant) / int(width.total_seconds()))


def utc_date(instant: Column) -> Column:
    """Return the UTC date of `instant`."""
    return F.date_from_unix_date(time_bucket(instant, timedelta(days=1)).cast("int"))


def calendar_day(text: Column) -> Column:
    """Parse a yyyy-MM-dd date; return null if invalid, such as `2024/03/05` or `2024-02-30`."""
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def format_year_month(day: Column) -> Column:
    """Format a date as yyyy-MM."""
    return F.date_format(day, "yyyy-MM")


def month_index(day: Column) -> Column:
    """Return a month index in which consecutive calendar months differ by one."""
    return F.year(day) * 12 + F.month(day)
