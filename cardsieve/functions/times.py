"""Date and timestamp parsing and conversion, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIME_PATTERN = rf"{_HOUR_MINUTE_PATTERN}:[0-5]\d"
_ISO_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}[T ]{_TIME_PATTERN}(?:\.\d{{1,9}})?(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?\z"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def calendar_day(text: Column) -> Column:
    """Parse a 'yyyy-MM-dd' date; null for any other format or an invalid date."""
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def card_time(text: Column) -> Column:
    """Parse a timestamp in the card export format, 'yyyy-MM-dd HH:mm:ss'; null if invalid."""
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )


def iso_time(text: Column) -> Column:
    """Parse ISO 8601 to UTC (seconds required, fraction and offset optional); null if invalid."""
    sign, hours, minutes = (
        F.substring(text, *span) for span in ((-6, 1), (-5, 2), (-2, 2))
    )
    offset_minutes = hours.try_cast("int") * 60 + minutes.try_cast("int")
    local_ts = F.left(text, F.length(text) - 6).try_cast("timestamp_ntz")
    utc_ts = F.timestamp_add(
        "MINUTE",
        F.when(sign == "+", -offset_minutes).otherwise(offset_minutes),
        local_ts,
    )
    parsed_ts = F.when(sign.isin("+", "-"), utc_ts).otherwise(
        text.try_cast("timestamp_ntz")
    )
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), parsed_ts)


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a TIMESTAMP to the UTC TIMESTAMP_NTZ that the tables store."""
    epoch_seconds = F.unix_micros(timestamp).cast("decimal(24,6)") / 1_000_000
    return F.expr(_EPOCH) + epoch_seconds.cast("decimal(18,6)").cast("interval second")


def micros_between(start: Column, end: Column) -> Column:
    """Return microseconds between TIMESTAMP_NTZ values. ``timestamp_diff`` would apply DST."""
    return ((end - start).cast("decimal(18,6)") * 1_000_000).cast("bigint")


def from_utc_ntz(timestamp_ntz: Column) -> Column:
    """Convert a UTC TIMESTAMP_NTZ to a TIMESTAMP, which watermarks require."""
    return F.timestamp_micros(micros_between(F.expr(_EPOCH), timestamp_ntz))


def utc_now() -> Column:
    """Return the current UTC timestamp, or the micro-batch timestamp in a streaming query."""
    return to_utc_ntz(F.current_timestamp())
