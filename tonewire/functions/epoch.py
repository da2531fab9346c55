"""Conversions between epoch milliseconds and UTC timestamps, periods and dates.

Integer arithmetic keeps results independent of the session time zone and correct before 1970.
Values that overflow return null instead of failing the job.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def epoch_ms(utc_time: str) -> int:
    """Convert an ISO-format UTC time, such as ``2025-03-10 14:50``, to epoch milliseconds."""
    return round(
        datetime.fromisoformat(utc_time).replace(tzinfo=UTC).timestamp() * SECOND_MS
    )


def floor_div(dividend: Column, divisor: int) -> Column:
    """Floor-divide ``dividend`` by ``divisor``. The result is exact for all 64-bit values."""
    return F.call_function("div", dividend, F.lit(divisor)) - (
        dividend % divisor < 0
    ).cast("bigint")


def epoch_to_timestamp(epoch_time: Column, unit_ms: int = 1) -> Column:
    """Convert ``epoch_time``, in units of ``unit_ms`` milliseconds, to a timestamp."""
    return F.timestamp_micros(F.try_multiply(epoch_time, F.lit(unit_ms * 1_000)))


def period_start(millis: Column, period_ms: int) -> Column:
    """Return the start timestamp of the epoch-aligned period containing ``millis``."""
    return epoch_to_timestamp(floor_div(millis, period_ms), period_ms)


def utc_day(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return F.date_from_unix_date(floor_div(millis, DAY_MS).try_cast("int"))
