"""Event time parsing and bucketing, always in UTC regardless of the session time zone."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    current_timezone,
    date_format,
    date_from_unix_date,
    floor,
    lit,
    octet_length,
    overlay,
    pmod,
    regexp_extract,
    timestamp_seconds,
    try_to_date,
    unix_micros,
    unix_seconds,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

ISO_DATE = "yyyy-MM-dd"

# ISO 8601 date or date-time. The capture groups are the date, time and UTC offset.
_ISO_TIMESTAMP_PATTERN = (
    r"\A\s*(?!0000)(\d{4}-\d\d-\d\d)"
    r"(?:[ T](\d\d(?::\d\d(?::\d\d(?:\.\d+)?)?)?)(Z|[+-]\d\d(?::?\d\d)?)?)?\s*\z"
)


def _has_layout(text: Column, length: int, separators: Mapping[int, bytes]) -> Column:
    """Check that ``text`` has a layout that a cast can only parse as zero-padded ISO fields.

    Spark's casts also accept unpadded fields, bare years and trailing text. Checking a few
    bytes rules those out at a fraction of the cost of a regular expression.
    """
    raw_bytes = text.cast("binary")
    matches_layout = (octet_length(text) == length) & (text >= "0001")
    for position, separator in separators.items():
        matches_layout &= raw_bytes.substr(position, 1) == separator
    return matches_layout & raw_bytes.substr(length, 1).between(b"0", b"9")


def strict_date(text: Column, fmt: str = ISO_DATE) -> Column:
    """Parse a date, returning null unless it exactly matches the Spark date pattern ``fmt``."""
    if fmt == ISO_DATE:
        return when(_has_layout(text, 10, {5: b"-", 8: b"-"}), text.try_cast("date"))
    parsed_date = try_to_date(text, fmt)
    return when(date_format(parsed_date, fmt) == text, parsed_date)


def iso_timestamp(text: Column) -> Column:
    """Parse an ISO date or date-time as a timestamp, returning null for any other input.

    Surrounding whitespace is ignored, the date and time may be separated by a space or ``T``,
    and values without an offset are treated as UTC.
    """
    # This check is constant-folded, so a UTC session casts the common format directly.
    session_is_utc = current_timezone().isin("UTC", "Etc/UTC")
    fast_path_text = when(session_is_utc, text).otherwise(concat(text, lit("Z")))

    date_part, time_part, offset = (
        regexp_extract(text, _ISO_TIMESTAMP_PATTERN, group) for group in (1, 2, 3)
    )
    normalized_text = concat(
        date_part, overlay(lit(" 00:00:00"), time_part, 2), overlay(lit("Z"), offset, 1)
    )
    return (
        when(
            _has_layout(text, 19, {5: b"-", 11: b" ", 14: b":", 17: b":"}),
            fast_path_text,
        )
        .when(text.rlike(_ISO_TIMESTAMP_PATTERN), normalized_text)
        .try_cast("timestamp")
    )


def bucket_index(time: Column, bucket_seconds: int) -> Column:
    """Return the index of the bucket containing ``time``, counted from the Unix epoch."""
    return floor(unix_seconds(time) / bucket_seconds)


def bucket_start(time: Column, bucket_seconds: int) -> Column:
    """Return the start of the epoch-aligned bucket containing ``time``."""
    return timestamp_seconds(bucket_index(time, bucket_seconds) * bucket_seconds)


def utc_date(time: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(bucket_index(time, DAY).cast("int"))


def utc_hour(time: Column) -> Column:
    """Return the UTC hour of day (0-23) of a timestamp."""
    return pmod(bucket_index(time, HOUR), lit(24)).cast("int")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1_000_000
