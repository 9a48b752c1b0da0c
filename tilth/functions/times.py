"""Epoch-based time arithmetic that is independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

MICROSECOND = timedelta(microseconds=1)
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_micros(instant: datetime) -> int:
    """Convert a timezone-aware datetime to epoch microseconds."""
    return (instant - _EPOCH) // MICROSECOND


def from_micros(micros: int) -> datetime:
    return _EPOCH + micros * MICROSECOND


def floor_to(value: Column | str, step: int) -> Column:
    """Round an integer down to a multiple of `step`, returning null on overflow."""
    return F.try_subtract(value, F.pmod(value, step))


def period_start(timestamp: Column | str, period_ms: int) -> Column:
    """Return the start of the epoch-aligned period containing `timestamp`, in epoch millis."""
    return floor_to(F.unix_millis(timestamp), period_ms)


def epoch_day(epoch_ms: Column | str) -> Column:
    """Return the number of UTC days since 1970-01-01."""
    return (floor_to(epoch_ms, DAY_MS) / DAY_MS).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(epoch_day(F.unix_millis(timestamp)))


def part_of_day(epoch_ms: Column | str, period_ms: int = HOUR_MS) -> Column:
    """Return the zero-based index of the period (an hour by default) within the UTC day."""
    return (F.pmod(epoch_ms, DAY_MS) / period_ms).cast("int")
