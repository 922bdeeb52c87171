"""Safe casts that return null for strings that do not exactly match the expected format."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?"
_TIMEZONE_PATTERN = r"Z|UTC|[+-]\d\d(?::?\d\d)?"

_UTC_TIMESTAMP_PATTERN = rf"^{_DATE_PATTERN}T\d\d:\d\d:\d\dZ\z"
_TIMESTAMP_PATTERN = (
    rf"^({_DATE_PATTERN}(?:{_TIME_PATTERN}|\z))(?: ?(?:{_TIMEZONE_PATTERN}))?\z"
)
_FIRST_TIMEZONE_PATTERN = (
    rf"^{_DATE_PATTERN}(?:{_TIME_PATTERN})? ?({_TIMEZONE_PATTERN})"
)


def safe_int(text: Column) -> Column:
    """Parse an optionally signed 64-bit integer, returning null if invalid or out of range."""
    return F.regexp_extract(text, r"^[+-]?\d+\z", 0).try_cast("long")


def safe_date(text: Column) -> Column:
    """Parse a `yyyy-MM-dd` date, returning null if invalid."""
    return F.regexp_extract(text, rf"^{_DATE_PATTERN}\z", 0).try_cast("date")


def safe_timestamp(text: Column) -> Column:
    """Parse `yyyy-MM-dd` with an optional time and time zone (default UTC), returning null if invalid.

    A plain cast would read `2024` as January 1 and `12:30:00` as a time today, and would default to the session
    time zone. Anything not in the API's standard format is therefore validated and normalized first.
    """
    local_datetime = F.regexp_extract(text, _TIMESTAMP_PATTERN, 1)
    # Append the default zone to avoid a branch: the generated code for all fields must fit the JVM's method size limit.
    tz = F.regexp_extract(F.concat(text, F.lit("Z")), _FIRST_TIMEZONE_PATTERN, 1)
    normalized = F.concat(local_datetime.try_cast("timestamp_ntz").cast("string"), tz)
    return (
        F.when(text.rlike(_UTC_TIMESTAMP_PATTERN), text)
        .otherwise(normalized)
        .try_cast("timestamp")
    )
