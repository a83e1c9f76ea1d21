"""Date and timestamp arithmetic in UTC, independent of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
)

from doorknock.functions.text import ColumnOrName

MICROS_PER_SECOND = 1_000_000
HOUR_S = 3_600
DAY_S = 24 * HOUR_S


def timestamp_literal(moment: datetime) -> Column:
    """Create a timestamp literal, treating a naive datetime as UTC."""
    return lit(moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc))


def add_seconds(moment: ColumnOrName, seconds: Column | int) -> Column:
    """Add a whole number of seconds to a timestamp."""
    return timestamp_micros(
        unix_micros(moment) + lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def floor_to_period(moment: ColumnOrName, period_s: int) -> Column:
    """Round a timestamp down to the start of its ``period_s``-second period, aligned to the Unix epoch."""
    micros = unix_micros(moment)
    return timestamp_micros(micros - pmod(micros, lit(period_s * MICROS_PER_SECOND)))


def utc_day(moment: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        (unix_seconds(floor_to_period(moment, DAY_S)) / DAY_S).cast("int")
    )


def utc_week(moment: ColumnOrName) -> Column:
    """Return the start date (Monday) of a timestamp's UTC week."""
    return trunc(utc_day(moment), "week")
