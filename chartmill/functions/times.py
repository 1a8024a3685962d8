"""Helpers for TIMESTAMP_NTZ values that are independent of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_WEEK = 7
EPOCH = datetime(1970, 1, 1)

# Spark's default patterns only have millisecond precision.
ISO_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"
CSV_PATTERN = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def to_naive_utc(dt: datetime) -> datetime:
    """Convert a timezone-aware datetime to naive UTC. Naive datetimes are returned unchanged."""
    return dt if dt.tzinfo is None else dt.astimezone(timezone.utc).replace(tzinfo=None)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return to_naive_utc(datetime.now(timezone.utc))


def timestamp_ntz_literal(dt: datetime) -> Column:
    """Convert a datetime to a TIMESTAMP_NTZ literal."""
    return F.lit(to_naive_utc(dt).isoformat()).cast("timestamp_ntz")


def epoch_micros(timestamp_col: str) -> Column:
    """Convert TIMESTAMP_NTZ to epoch microseconds. `unix_micros` would apply the session zone."""
    return F.timestamp_diff(
        "MICROSECOND", timestamp_ntz_literal(EPOCH), F.col(timestamp_col)
    )


def to_utc_ntz(timestamp_col: str) -> Column:
    """Convert a TIMESTAMP_LTZ column to TIMESTAMP_NTZ in UTC."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(timestamp_col), timestamp_ntz_literal(EPOCH)
    )


def format_iso_timestamp(timestamp_col: str) -> Column:
    """Format as YYYY-MM-DDTHH:MM:SS.ffffff. `date_format` would shift times in a DST gap."""
    text = F.col(timestamp_col).cast("string")
    date_part = text.substr(1, 10)
    time_part = text.substr(12, 8)
    fraction = text.substr(21, 6)
    return F.concat(
        date_part, F.lit("T"), time_part, F.lit("."), F.rpad(fraction, 6, "0")
    )


def strict_timestamp_sql(column: str) -> str:
    """Build SQL that casts to TIMESTAMP_NTZ and raises on bad input, regardless of ANSI mode."""
    error_sql = f"raise_error(concat('{column} is not a timestamp: ', {column}))"
    return f"coalesce(try_cast({column} AS TIMESTAMP_NTZ), if({column} IS NULL, NULL, {error_sql}))"


def weekly_date_sequence(start_date: Column, end_date: Column) -> Column:
    """Return the dates from `start_date` through `end_date` at seven-day intervals."""
    epoch_days = F.sequence(
        F.unix_date(start_date), F.unix_date(end_date), F.lit(DAYS_PER_WEEK)
    )
    return F.transform(epoch_days, lambda day: F.date_from_unix_date(day))


def days_after_snapshot(arrival_col: str) -> Column:
    """Return the number of calendar days from a row's `snapshot_date` to its arrival time."""
    return F.datediff(F.col(arrival_col).cast("date"), "snapshot_date")


def is_late(arrival_col: str) -> Column:
    """Check whether a row arrived after its snapshot week ended."""
    return days_after_snapshot(arrival_col) >= DAYS_PER_WEEK
