"""Timestamp parsing, formatting and bucketing, and exchange calendar helpers."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

EXCHANGE_TIMEZONE = "America/New_York"

# Durations in seconds.
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

# Regular trading hours, in minutes since midnight in the exchange time zone.
SESSION_OPEN_MINUTE = 9 * 60 + 30
SESSION_CLOSE_MINUTE = 16 * 60

_DATE_PATTERN = r"\A\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[ T]\d\d:\d\d:\d\d(?:\.\d+)?"
_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"


def parse_event_time(text: Column) -> Column:
    """Parse an ISO date or datetime, assuming UTC if it has no offset. Any other input returns null.

    The format is validated first because a plain cast also accepts strings such as ``2024`` or
    ``09:30``, and would interpret the latter as a time on the current date.
    """
    with_offset = (
        F.when(text.rlike(rf"{_DATE_PATTERN}{_TIME_PATTERN}{_OFFSET_PATTERN}\z"), text)
        .when(
            text.rlike(rf"{_DATE_PATTERN}{_TIME_PATTERN}\z"), F.concat(text, F.lit("Z"))
        )
        .when(text.rlike(rf"{_DATE_PATTERN}\z"), F.concat(text, F.lit("T00:00:00Z")))
    )
    return with_offset.try_cast("timestamp")


def format_bar_time(
    timestamp: Column | str, timezone: str = EXCHANGE_TIMEZONE
) -> Column:
    """Write an instant to the second in local time with its offset: 2024-03-11 09:30:00-04:00."""
    local_micros = F.unix_micros(F.from_utc_timestamp(timestamp, timezone))
    local_time = F.timestamp_add(
        "SECOND",
        floor_div(local_micros, MICROS_PER_SECOND),
        F.lit("1970-01-01").cast("timestamp_ntz"),
    )
    offset_minutes = floor_div(
        local_micros - F.unix_micros(timestamp), MINUTE * MICROS_PER_SECOND
    )
    sign = F.when(offset_minutes < 0, "-").otherwise("+")
    return F.concat(
        local_time.cast("string"), sign, format_hours_minutes(F.abs(offset_minutes))
    )


def format_hours_minutes(total_minutes: Column) -> Column:
    """Format a number of minutes as ``HH:mm``."""
    hours = floor_div(total_minutes, 60).cast("string")
    minutes = (total_minutes % 60).cast("string")
    return F.concat(F.lpad(hours, 2, "0"), F.lit(":"), F.lpad(minutes, 2, "0"))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    divisor = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)


def period_start(timestamp: Column | str, seconds: int) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned time bucket of length ``seconds``."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(seconds * MICROS_PER_SECOND))
    )


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add ``seconds``, which may be negative, to a timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        floor_div(F.unix_micros(timestamp), DAY * MICROS_PER_SECOND).cast("int")
    )


def session_date(timestamp: Column | str) -> Column:
    """Return the trading date of a timestamp. Evening bars keep their local date even after midnight UTC."""
    return utc_date(F.from_utc_timestamp(timestamp, EXCHANGE_TIMEZONE))


def session_minute(timestamp: Column | str) -> Column:
    """Return the whole minutes since midnight in the exchange time zone."""
    local_micros = F.unix_micros(F.from_utc_timestamp(timestamp, EXCHANGE_TIMEZONE))
    return F.pmod(
        floor_div(local_micros, MINUTE * MICROS_PER_SECOND), F.lit(DAY // MINUTE)
    )


def session_time(date: Column | str, minute: Column | int) -> Column:
    """Build a timestamp from a date and a minute of the day in the exchange time zone."""
    local_seconds = F.unix_date(date).cast("bigint") * DAY + F.lit(minute) * MINUTE
    return F.to_utc_timestamp(F.timestamp_seconds(local_seconds), EXCHANGE_TIMEZONE)


def current_time() -> datetime:
    """Return the current time as a timezone-aware UTC datetime."""
    return datetime.now(UTC)
