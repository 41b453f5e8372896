"""UTC date and timestamp helpers that are independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    timestamp_add,
    timestamp_micros,
    to_utc_timestamp,
    try_to_timestamp,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

YEAR_PATTERN = r"(?!0000)[0-9]{4}"
DATE_PATTERN = YEAR_PATTERN + r"-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def to_microseconds(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format `duration` as an interval string for windows, watermarks and triggers."""
    return f"{to_microseconds(duration)} microseconds"


def add_duration(ts: Column | str, duration: timedelta) -> Column:
    """Add exactly `duration` to `ts`, regardless of DST transitions."""
    return timestamp_micros(unix_micros(ts) + to_microseconds(duration))


def period_start(ts: Column | str, interval: timedelta) -> Column:
    """Truncate `ts` to the start of its tumbling window of length `interval`."""
    epoch_micros = unix_micros(ts)
    return timestamp_micros(
        epoch_micros - pmod(epoch_micros, lit(to_microseconds(interval)))
    )


def to_utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(ts) / DAY.total_seconds()).cast("int")
    )


def age_in_days(ts: Column | str, now: datetime) -> Column:
    """Return the number of full 24-hour days from `ts` to `now`, negative for future timestamps."""
    elapsed_micros = unix_micros(lit(now)) - unix_micros(ts)
    return unix_date(to_utc_date(timestamp_micros(elapsed_micros)))


def format_utc_timestamp(ts: Column | str) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss` in UTC, dropping fractional seconds."""
    return timestamp_add(
        "SECOND", unix_seconds(ts), expr("TIMESTAMP_NTZ '1970-01-01'")
    ).cast("string")


def parse_utc_timestamp(text: Column | str) -> Column:
    """Parse the output of `format_utc_timestamp`, returning null for invalid timestamps."""
    return concat(text, lit("Z")).try_cast("timestamp")


def parse_strict_date(text: Column) -> Column:
    """Parse a strict `yyyy-MM-dd` date, returning null if invalid. A plain cast would also accept `2014-7-3`."""
    return when(text.rlike(rf"\A{DATE_PATTERN}\z"), text.try_cast("date"))


def parse_day_first_timestamp(text: Column, timezone: str) -> Column:
    """Parse `dd.MM.yyyy H:mm:ss` as local time in `timezone`, returning null if invalid.

    Local times in a DST gap or overlap use the offset from before the transition.
    """
    pattern = rf"\A[0-9]{{2}}\.[0-9]{{2}}\.{YEAR_PATTERN} (?:[01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
    local_ts = try_to_timestamp(concat(text, lit("Z")), lit("dd.MM.yyyy H:mm:ssX"))
    return when(text.rlike(pattern), to_utc_timestamp(local_ts, timezone))
