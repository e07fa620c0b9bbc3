"""Parsing and arithmetic for ``timestamp_ntz`` values, which are in UTC across the network.

``date_trunc``, ``date_format`` and ``unix_timestamp`` convert through the session time zone and
shift timestamps that fall in its daylight-saving gaps, so these helpers use intervals instead.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    floor,
    hour,
    lit,
    replace,
    substring,
    substring_index,
    to_date,
    trunc,
    unix_date,
    when,
)

HOUR_MICROS = 3_600_000_000

_EPOCH = datetime(1970, 1, 1)
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_ISO_LENGTH = len("yyyy-MM-ddTHH:mm:ss")


def to_utc(dt: datetime) -> datetime:
    """Convert a timezone-aware datetime to naive UTC. Naive datetimes are returned unchanged."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def timestamp_literal(dt: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal, normalized with `to_utc`."""
    return lit(to_utc(dt).isoformat()).cast("timestamp_ntz")


def parse_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format; null if invalid."""
    return when(text.rlike(rf"^{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_timestamp(text: Column, separators: str = " T") -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with one of `separators` before the time; null if invalid."""
    return when(
        text.rlike(rf"^{_DATE_PATTERN}[{separators}]{_TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )


def parse_feed_time(text: Column) -> Column:
    """Parse the level feed's two timestamp formats to second precision; null for anything else.

    ISO strings have their fractional seconds and offset dropped, with no time zone conversion.
    Strings of 11 to 13 digits are parsed as epoch milliseconds.
    """
    from_epoch = from_epoch_micros(floor(text.try_cast("bigint") / 1000) * 1_000_000)
    from_iso = parse_timestamp(substring(text, 1, _ISO_LENGTH), "T")
    return when(text.rlike(r"^\d{11,13}\z"), from_epoch).otherwise(from_iso)


def day_of(time: Column | str) -> Column:
    """Return the calendar date of a timestamp."""
    return to_date(time)


def month_of(time: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(day_of(time), "month")


def hour_of(time: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return add_hours(day_of(time).cast("timestamp_ntz"), hour(time))


def epoch_hour(time: Column | str) -> Column:
    """Return whole hours since the Unix epoch."""
    return unix_date(day_of(time)) * 24 + hour(time)


def epoch_micros(time: Column) -> Column:
    """Return microseconds since the Unix epoch."""
    return (seconds_between(timestamp_literal(_EPOCH), time) * 1_000_000).cast("bigint")


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return timestamp_literal(_EPOCH) + expr("INTERVAL '0.000001' SECOND") * micros


def add_hours(time: Column, hours: Column | int) -> Column:
    """Add a whole number of hours to a timestamp."""
    return time + expr("INTERVAL 1 HOUR") * hours


def seconds_between(start: Column, end: Column) -> Column:
    """Return exact seconds from `start` to `end`, as a decimal with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def hours_between(start: Column, end: Column) -> Column:
    """Return fractional hours from `start` to `end`; negative if `end` is earlier."""
    return seconds_between(start, end).cast("double") / 3600


def iso_text(time: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ss``."""
    return replace(substring_index(time.cast("string"), ".", 1), lit(" "), lit("T"))
