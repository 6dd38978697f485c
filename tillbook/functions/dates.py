"""Date and timestamp arithmetic, in UTC unless a time zone is specified.

Spark's built-in date functions depend on the session time zone. These helpers use epoch time
instead, so a job returns the same result on every cluster.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def instant(dt: datetime) -> Column:
    """Build a timestamp literal, treating a naive ``dt`` as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return F.lit(aware_dt.isoformat()).cast("timestamp_ltz")


def utc_day(time: Column | str) -> Column:
    """Return the UTC date of the timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(time) / SECONDS_PER_DAY).cast("int")
    )


def utc_week(time: Column | str) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return F.trunc(utc_day(time), "week")


def utc_month(time: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_day(time), "month")


def utc_hour(time: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return F.floor(
        F.pmod(F.unix_seconds(time), SECONDS_PER_DAY) / SECONDS_PER_HOUR
    ).cast("int")


def utc_midnight(day: Column) -> Column:
    """Return the timestamp of midnight UTC at the start of the date."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def zoned_month_start(time: Column | str, time_zone: str) -> Column:
    """Truncate ``time`` to the start of its month in ``time_zone``."""
    first_day = utc_month(F.from_utc_timestamp(time, time_zone))
    return F.to_utc_timestamp(utc_midnight(first_day), time_zone)


def month_label(month: Column) -> Column:
    """Format a date as ``YYYY-MM``."""
    return F.substring(month.cast("string"), 1, 7)


def iso_seconds(time: Column | str) -> Column:
    """Format a timestamp as ``YYYY-MM-DDThh:mm:ss`` (the feed format), dropping fractional seconds."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_ntz = F.timestamp_add("SECOND", F.unix_seconds(time), epoch)
    return F.replace(utc_ntz.cast("string"), F.lit(" "), F.lit("T"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def whole_seconds(micros: Column) -> Column:
    """Truncate a duration in microseconds to whole seconds."""
    return F.call_function("div", micros, F.lit(MICROS_PER_SECOND))
