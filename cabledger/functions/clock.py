"""Date and time helpers for wall-clock event timestamps.

Producers and the broker share the same wall clock, so time zone offsets in timestamps are ignored. Arithmetic
uses integer epoch seconds on that clock, which keeps all results independent of the session time zone.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    substring,
    trunc,
    unix_date,
    weekday,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r"[T ]\d\d:\d\d:\d\d"
_EPOCH = datetime(1970, 1, 1)


def event_day(timestamp_str: Column | str = "event_timestamp") -> Column:
    """Parse the first 10 characters of a timestamp string as a ``yyyy-MM-dd`` date; null if invalid."""
    prefix = substring(timestamp_str, 1, 10)
    return when(prefix.rlike(_DATE_PATTERN), prefix.try_cast("date"))


def parse_epoch_seconds(timestamp_str: Column | str = "event_timestamp") -> Column:
    """Parse the first 19 characters of a timestamp string into epoch seconds; null if invalid."""
    prefix = substring(timestamp_str, 1, 19)
    return when(
        prefix.rlike(_TIMESTAMP_PATTERN),
        prefix.try_cast("timestamp_ntz") - timestamp_literal(_EPOCH),
    ).cast("bigint")


def timestamp_literal(dt: datetime) -> Column:
    """Return ``dt`` as a ``timestamp_ntz`` literal."""
    return lit(dt.isoformat()).cast("timestamp_ntz")


def to_epoch_seconds(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to epoch seconds, rounding down."""
    return floor((timestamp - timestamp_literal(_EPOCH)).cast("decimal(18,6)")).cast(
        "bigint"
    )


def epoch_to_timestamp(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a ``timestamp_ntz``."""
    return timestamp_literal(_EPOCH) + epoch_seconds * expr("INTERVAL 1 SECOND")


def epoch_to_date(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a date."""
    return date_from_unix_date(floor(epoch_seconds / DAY).cast("int"))


def day_start_seconds(day: Column | date) -> Column:
    """Return the start of ``day`` in epoch seconds."""
    return unix_date(lit(day)).cast("bigint") * DAY


def period_start(epoch_seconds: Column, length: int) -> Column:
    """Round epoch seconds down to a multiple of ``length`` seconds."""
    return floor(epoch_seconds / length) * length


def hour_of_day(epoch_seconds: Column) -> Column:
    """Extract the hour of day (0-23) from epoch seconds."""
    return floor(pmod(epoch_seconds, lit(DAY)) / HOUR).cast("int")


def week_start(day: Column | str) -> Column:
    """Return the Monday of the week containing ``day``."""
    return trunc(day, "week")


def is_weekend(day: Column | str) -> Column:
    """Return whether ``day`` is a Saturday or a Sunday."""
    return weekday(day) >= 5


def days_between(start_date: date, end_date: date) -> list[date]:
    """Return all dates from ``start_date`` to ``end_date``, inclusive."""
    if end_date < start_date:
        raise ValueError(
            f"the last day {end_date} lies before the first day {start_date}"
        )
    return [
        start_date + timedelta(days=n) for n in range((end_date - start_date).days + 1)
    ]
