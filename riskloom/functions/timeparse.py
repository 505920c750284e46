"""Strict ISO 8601 parsing of event-time text to UTC instants, and UTC calendar parts.

Accepted layout: ``YYYY-MM-DD`` then ``T`` or one space, ``HH:MM:SS``, an optional
fraction of seconds, and optionally ``Z`` or a ``+HH:MM`` / ``-HH:MM`` offset. Text
without an offset is UTC. Anything else, and impossible dates or times, parse to NULL.

The calendar parts are computed from the epoch value, so they are UTC whatever the
session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted text layouts, as one anchored pattern.
ISO_LAYOUT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
_HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})\z"

_SECONDS_PER_DAY = 86400
_MICROS_PER_DAY = 86_400_000_000


def parse_utc(text: Column) -> Column:
    """Parse ISO text to a timestamp instant; NULL when the layout or value is invalid."""
    with_zone = F.when(text.rlike(_HAS_ZONE), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_LAYOUT), F.try_to_timestamp(with_zone))


def utc_epoch_seconds(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(1_000_000))


def utc_date(ts: Column) -> Column:
    """Calendar date of the instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Hour of day 0-23 of the instant in UTC."""
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)), F.lit(24)).cast("int")


def utc_weekday(ts: Column) -> Column:
    """Day of week in UTC, Monday = 0 ... Sunday = 6 (1970-01-01 was a Thursday)."""
    days = F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY))
    return F.pmod(days + F.lit(3), F.lit(7)).cast("int")


def elapsed_days(start: Column, end: Column) -> Column:
    """Elapsed time between two instants in fractional days."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(float(_MICROS_PER_DAY))
