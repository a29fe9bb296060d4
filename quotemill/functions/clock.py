"""Timestamp parsing, formatting and bucketing, always in UTC."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, timestamp_micros, trunc, unix_date

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
CYCLE = timedelta(minutes=5)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_FIRST_MONDAY_OFFSET = 4 * DAY

# Components of a parseable timestamp: ISO date, time of day and UTC offset.
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:[.][0-9]+)?"
_UTC_OFFSET_PATTERN = "(?:Z|[+-][0-9]{2}:[0-9]{2})"


def to_micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // MICROSECOND


def to_interval_string(duration: timedelta) -> str:
    """Format `duration` as an interval string for Spark triggers, windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def as_utc(dt: datetime) -> datetime:
    """Convert `dt` to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def timestamp_literal(dt: datetime) -> Column:
    """Build a timestamp literal that is independent of the session and system time zones."""
    return expr(f"timestamp_micros({to_micros(as_utc(dt) - _EPOCH)})")


def parse_timestamp(text: str) -> Column:
    """Parse an ISO date or datetime string into a timestamp, returning null for other input.

    Surrounding spaces are ignored and values without an offset are treated as UTC. Nearly all rows
    use the poller's format, so a fast path detects it with three cheap checks and skips the regex.
    """
    is_poller_format = f"""octet_length({text}) = 19 AND substr(binary({text}), 5, 1) = binary('-')
        AND substr(binary({text}), 17, 1) = binary(':')"""
    is_iso_format = rf"{text} RLIKE r'^ *{_DATE_PATTERN}(?:{_TIME_PATTERN}{_UTC_OFFSET_PATTERN}?)? *\z'"
    with_zone = f"""CASE
        WHEN current_timezone() IN ('UTC', 'Etc/UTC') OR {text} RLIKE '{_UTC_OFFSET_PATTERN}' THEN {text}
        WHEN contains({text}, ':') THEN concat(trim({text}), 'Z')
        ELSE concat(trim({text}), 'T00:00:00Z') END"""
    return expr(
        f"try_cast(IF({is_poller_format} OR {is_iso_format}, {with_zone}, NULL) AS TIMESTAMP)"
    )


def format_timestamp(timestamp: str) -> Column:
    """Format `timestamp` in the poller's format: UTC, second precision, no zone suffix."""
    utc_ntz = (
        f"timestampadd(SECOND, unix_seconds({timestamp}), TIMESTAMP_NTZ '1970-01-01')"
    )
    return expr(f"date_format({utc_ntz}, 'yyyy-MM-dd HH:mm:ss')")


def format_precise_timestamp(timestamp: str) -> Column:
    """Like `format_timestamp`, but keep fractional seconds to round-trip via `parse_timestamp`."""
    micros = f"pmod(unix_micros({timestamp}), {to_micros(SECOND)})"
    suffix = f"IF({micros} = 0, '', format_string('.%06d', {micros}))"
    return concat(format_timestamp(timestamp), expr(suffix))


def utc_day(timestamp: str) -> Column:
    """Return the UTC date of `timestamp`."""
    return expr(
        f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {DAY // SECOND})))"
    )


def period_start(timestamp: str, period: timedelta) -> Column:
    """Truncate `timestamp` to the start of its clock-aligned `period`. Weeks start on Monday."""
    elapsed = f"pmod(unix_micros({timestamp}) - {to_micros(_FIRST_MONDAY_OFFSET)}, {to_micros(period)})"
    return expr(f"timestamp_micros(unix_micros({timestamp}) - {elapsed})")


def month_start(timestamp: str) -> Column:
    """Truncate `timestamp` to the start of its calendar month."""
    first_day = unix_date(trunc(utc_day(timestamp), "month"))
    return timestamp_micros(first_day * to_micros(DAY))


def seconds_between(start: str, end: str) -> Column:
    """Return the seconds elapsed from `start` to `end`, including the fractional part."""
    return expr(f"(unix_micros({end}) - unix_micros({start})) / {to_micros(SECOND)}")
