"""Parse and format order, event, inventory and file name timestamps. Assumes a UTC session."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upstream producers and downstream consumers depend on these formats.
WIRE_FORMAT = "yyyy-MM-dd'T'HH:mm:ssX"
FILE_TIMESTAMP_FORMAT = "yyyyMMdd_HHmmss"
FILE_TIMESTAMP_PATTERN = r"\d{8}_\d{6}"
DAY_FIRST_FORMAT = "dd-MM-yyyy HH:mm"
ISO_LOCAL_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_STRICT_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}T\d\d:\d\d:\d\d(Z|[+-]\d\d(\d\d)?)\z"
_LENIENT_TIMESTAMP_PATTERN = (
    rf"\A{_DATE_PATTERN}([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?\z"
)


def strict_time(text: Column) -> Column:
    """Parse a wire-format event timestamp: whole seconds, then ``Z``, ``+hh`` or ``+hhmm``."""
    # A regex check plus a cast is twice as fast as parsing with a datetime pattern.
    return F.when(text.rlike(_STRICT_TIMESTAMP_PATTERN), text).try_cast("timestamp")


def lenient_time(text: Column) -> Column:
    """Parse an ISO date with optional time, fractional seconds and offset (UTC by default)."""
    # Spark's cast only accepts a zone offset if seconds are present.
    lacks_seconds = F.substring(text, 17, 1).isin("Z", "+", "-")
    normalized = F.when(lacks_seconds, F.overlay(text, F.lit(":00"), 17, 0)).otherwise(
        text
    )
    return F.when(text.rlike(_LENIENT_TIMESTAMP_PATTERN), normalized).try_cast(
        "timestamp"
    )


def day_first_to_iso(text: Column | str) -> Column:
    """Reformat a day-first inventory timestamp as an ISO string, without time zone conversion."""
    parsed = F.try_to_timestamp(F.trim(text), F.lit(DAY_FIRST_FORMAT))
    return F.date_format(parsed, ISO_LOCAL_FORMAT)


def file_time(file_name: Column | str) -> Column:
    """Parse the first timestamp in a file name, returning null if it is missing or invalid."""
    return F.try_to_timestamp(
        F.regexp_substr(file_name, F.lit(FILE_TIMESTAMP_PATTERN)),
        F.lit(FILE_TIMESTAMP_FORMAT),
    )


def stamp(time: Column | str) -> Column:
    """Format a timestamp for use in file names."""
    return F.date_format(time, FILE_TIMESTAMP_FORMAT)


def wire_time(time: Column | str) -> Column:
    """Format a timestamp for use in messages."""
    return F.date_format(time, WIRE_FORMAT)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_seconds(end) - F.unix_seconds(start)
