"""Column expressions that turn message text into typed values.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation, and none of them depends on the session time zone: event
times are read as UTC instants and calendar dates are taken in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction, exponent and surrounding white space.
AMOUNT_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# Exactly yyyy-MM-ddTHH:mm:ssZ; whether the date is real is left to the parser.
# Patterns end in \z (the very end of the text), so a trailing newline does not pass.
STRICT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"

# ISO-8601 date or date-time: optional time (seconds and fraction optional) and zone.
LENIENT_TIME_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[T ]([0-9]{2}:[0-9]{2})(:[0-9]{2}(?:\.[0-9]{1,9})?)?)?"
    r"(Z|[+-][0-9]{2}(?::?[0-9]{2})?)?\z"
)

# The text form event times take when records are encoded again.
WIRE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def amount(text: Column | str) -> Column:
    """Amount text as a double; null for empty, comma decimals, NaN and other text."""
    text = _col(text)
    return F.when(text.rlike(AMOUNT_PATTERN), text.try_cast("double"))


def strict_utc_time(text: Column | str) -> Column:
    """Event time written exactly as ``yyyy-MM-ddTHH:mm:ssZ`` with a real date, as a UTC instant."""
    text = _col(text)
    parsed = F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssX"))
    return F.when(text.rlike(STRICT_TIME_PATTERN), parsed)


def lenient_utc_time(text: Column | str) -> Column:
    """ISO-8601 date or date-time as a UTC instant.

    Fractions are allowed, ``Z`` or an explicit offset is honoured, a missing
    offset means UTC and a bare date means midnight UTC.  Impossible dates and
    other text give null.
    """
    text = _col(text)
    day = F.regexp_extract(text, LENIENT_TIME_PATTERN, 1)
    hour_minute = F.regexp_extract(text, LENIENT_TIME_PATTERN, 2)
    seconds = F.regexp_extract(text, LENIENT_TIME_PATTERN, 3)
    zone = F.regexp_extract(text, LENIENT_TIME_PATTERN, 4)
    iso = F.concat(
        day,
        F.lit("T"),
        F.when(hour_minute == "", F.lit("00:00")).otherwise(hour_minute),
        F.when(seconds == "", F.lit(":00")).otherwise(seconds),
        F.when(zone == "", F.lit("Z")).otherwise(zone),
    )
    return F.when(text.rlike(LENIENT_TIME_PATTERN), iso.try_cast("timestamp"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    seconds = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def week_monday(day: Column | str) -> Column:
    """Monday of the Monday-to-Sunday week that contains ``day``."""
    day = _col(day)
    return F.date_sub(day, F.weekday(day))


def previous_week_monday(day: Column | str) -> Column:
    """Monday of the calendar week before the one that contains ``day``."""
    day = _col(day)
    return F.date_sub(day, F.weekday(day) + F.lit(7))
