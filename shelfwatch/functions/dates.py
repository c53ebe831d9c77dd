"""Date and timestamp arithmetic in UTC, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 24 * 60 * 60 * MICROS_PER_SECOND


def _to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def shift_timestamp(instant: Column | str, duration: timedelta) -> Column:
    """Shift a timestamp by a fixed duration, unaffected by daylight saving time."""
    return F.timestamp_micros(F.unix_micros(instant) + _to_micros(duration))


def floor_timestamp(instant: Column | str, period: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``period`` since the Unix epoch."""
    micros = F.unix_micros(instant)
    return F.timestamp_micros(micros - F.pmod(micros, _to_micros(period)))


def periods_since_epoch(instant: Column | str, period: timedelta) -> Column:
    """Return the number of whole periods between the Unix epoch and a timestamp."""
    return F.call_function(
        "div",
        F.unix_micros(floor_timestamp(instant, period)),
        F.lit(_to_micros(period)),
    )


def to_utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        periods_since_epoch(instant, timedelta(days=1)).cast("int")
    )


def week_start(instant: Column | str) -> Column:
    """Return the Monday on or before a timestamp's UTC date."""
    return F.trunc(to_utc_date(instant), "week")


def time_label(instant: Column | str) -> Column:
    """Format a timestamp as ``yyyyMMdd_HHmmss``."""
    return F.translate(_format_utc_datetime(instant), " -:", "_")


def format_iso_timestamp(instant: Column | str) -> Column:
    """Format a timestamp as ISO 8601 with second precision, e.g. ``2025-04-01T09:05:00+00:00``."""
    return F.concat(
        F.translate(_format_utc_datetime(instant), " ", "T"), F.lit("+00:00")
    )


def _format_utc_datetime(instant: Column | str) -> Column:
    return (
        F.expr("TIMESTAMP_NTZ '1970-01-01'")
        + F.make_dt_interval(secs=F.unix_seconds(instant))
    ).cast("string")
