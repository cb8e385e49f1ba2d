"""Arithmetic on TIMESTAMP_NTZ values interpreted as UTC.

`date_trunc`, `timestamp_seconds` and `unix_micros` all convert through the session time zone.
These functions don't, so they return the same result in any session.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    hour,
    lit,
    timestamp_add,
    trunc,
    when,
)

from chaintill.functions.numeric import floor_div

MICROS = 1_000_000
EPOCH = datetime(1970, 1, 1)
# The last second of the year 9999.
MAX_EPOCH_SECONDS = 253_402_300_799


def timestamp_literal(value: datetime) -> Column:
    """Create a TIMESTAMP_NTZ literal from a naive datetime."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def now() -> Column:
    """Return the current UTC time as a literal, so that task retries write the same value."""
    return timestamp_literal(datetime.now(UTC).replace(tzinfo=None))


def micros_between(start: Column, end: Column) -> Column:
    return call_function("div", end - start, expr("INTERVAL '0.000001' SECOND"))


def epoch_micros(time: Column) -> Column:
    return micros_between(timestamp_literal(EPOCH), time)


def from_epoch_micros(micros: Column) -> Column:
    return timestamp_add("MICROSECOND", micros, timestamp_literal(EPOCH))


def epoch_seconds(time: Column) -> Column:
    """Convert a timestamp to Unix epoch seconds, rounding down."""
    return floor_div(epoch_micros(time), MICROS)


def from_epoch(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or null if outside the years 1970 to 9999."""
    in_range = seconds.between(0, MAX_EPOCH_SECONDS)
    return when(in_range, after(EPOCH, seconds))


def after(start: datetime, seconds: Column) -> Column:
    return timestamp_add("SECOND", seconds, timestamp_literal(start))


def to_date(time: Column) -> Column:
    return time.cast("date")


def hour_of(time: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp_add("HOUR", hour(time), to_date(time).cast("timestamp_ntz"))


def week_of(time: Column) -> Column:
    """Truncate a timestamp to the start date of its week (Monday)."""
    return trunc(to_date(time), "week")
