"""UTC calendar values from epoch milliseconds.

Spark extracts timestamp fields in the session time zone. These expressions use arithmetic and dates
instead, so they give the same result in any time zone without changing the session configuration.
Values outside the years 1 to 9999 are invalid and produce null.
"""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lit,
    month,
    pmod,
    timestamp_millis,
    trunc,
    when,
    year,
)

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS

# The first millisecond of the year 1 and the last of the year 9999.
FIRST_MS = -62_135_596_800_000
LAST_MS = 253_402_300_799_999


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def epoch_ms(dt: datetime) -> int:
    """Convert a datetime to epoch milliseconds. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)
    return round(aware_dt.timestamp() * SECOND_MS)


def is_valid_epoch_ms(ms: Column | str) -> Column:
    """True where the value falls within the years 1 to 9999."""
    return _to_column(ms).between(FIRST_MS, LAST_MS)


def epoch_ms_or_null(ms: Column | str) -> Column:
    """Return the value if it is in the valid timestamp range, otherwise null."""
    return when(is_valid_epoch_ms(ms), _to_column(ms))


def floor_to(ms: Column | str, interval_ms: int) -> Column:
    """Round epoch milliseconds down to a multiple of `interval_ms`."""
    value = epoch_ms_or_null(ms)
    return value - pmod(value, lit(interval_ms))


def timestamp(ms: Column | str) -> Column:
    """Convert to a timestamp with millisecond precision."""
    return timestamp_millis(epoch_ms_or_null(ms))


def epoch_day(ms: Column | str) -> Column:
    """Return the number of UTC days since 1970-01-01."""
    return floor(epoch_ms_or_null(ms) / DAY_MS).cast("int")


def date(ms: Column | str) -> Column:
    """Return the UTC date."""
    return date_from_unix_date(epoch_day(ms))


def hour(ms: Column | str) -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return floor(pmod(epoch_ms_or_null(ms), lit(DAY_MS)) / HOUR_MS).cast("int")


def week_start(ms: Column | str) -> Column:
    """Return the Monday of the UTC week."""
    return trunc(date(ms), "week")


def month_start(ms: Column | str) -> Column:
    """Return the first day of the UTC month."""
    return trunc(date(ms), "month")


def month_and_year(ms: Column | str) -> dict[str, Column]:
    """Return the `month` and `year` partition columns for event tables."""
    utc_date = date(ms)
    return {"month": month(utc_date), "year": year(utc_date)}
