"""Conversions between epoch milliseconds, ISO-8601 strings and dates.

All functions use UTC, regardless of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from guestlist.functions.values import floor_div, parse_integer

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
BATCH_INTERVAL_MS = 10 * SECOND_MS

# The first millisecond of the year 0001 and the last of the year 9999.
MIN_EPOCH_MS = -62_135_596_800_000
MAX_EPOCH_MS = 253_402_300_799_999

_ISO_TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{3})?Z\z"


def parse_epoch_ms(text: Column) -> Column:
    """Parse epoch milliseconds, returning null if invalid or outside the years 0001 to 9999."""
    epoch_ms = parse_integer(text, "bigint")
    return F.when(epoch_ms.between(MIN_EPOCH_MS, MAX_EPOCH_MS), epoch_ms)


def format_iso_timestamp(epoch_ms: Column) -> Column:
    """Format epoch milliseconds as ``2024-05-05T23:30:00.120Z``, omitting fractional seconds if they are zero."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    timestamp_str = F.timestamp_add("MILLISECOND", epoch_ms, epoch).cast("string")
    # The cast drops trailing zeros from the fraction. The full width is 19 characters without a fraction, 23 with one.
    width = F.when(epoch_ms % SECOND_MS == 0, 19).otherwise(23)
    return F.concat(
        F.replace(F.rpad(timestamp_str, width, "0"), F.lit(" "), F.lit("T")), F.lit("Z")
    )


def parse_iso_timestamp(col_name: str) -> Column:
    """Parse an ISO-8601 column as a timestamp, returning null for invalid or incomplete values."""
    return F.when(
        F.col(col_name).rlike(_ISO_TIMESTAMP_PATTERN),
        F.col(col_name).try_cast("timestamp"),
    )


def parse_iso_timestamp_ms(col_name: str) -> Column:
    """Like `parse_iso_timestamp`, but return epoch milliseconds."""
    return F.unix_millis(parse_iso_timestamp(col_name))


def parse_utc_date(col_name: str) -> Column:
    """Extract the UTC date from an ISO-8601 column, returning null for invalid or incomplete timestamps."""
    return F.when(
        F.col(col_name).rlike(_ISO_TIMESTAMP_PATTERN),
        F.substring(col_name, 1, 10).try_cast("date"),
    )


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(day, "week")


def event_date() -> Column:
    """Return the first ten characters of ``event_time`` without validation. Null and '' remain distinct values."""
    return F.substring("event_time", 1, 10).alias("event_date")


def batch_id(interval_ms: int = BATCH_INTERVAL_MS) -> Column:
    """Return the number of whole batch intervals from the epoch to ``arrived_at``."""
    return floor_div(F.unix_millis("arrived_at"), interval_ms).alias("batch_id")


def arrival_minute() -> Column:
    """Truncate ``arrived_at`` to the minute."""
    minutes = floor_div(F.unix_millis("arrived_at"), MINUTE_MS)
    return F.timestamp_millis(minutes * MINUTE_MS).alias("minute_start")
