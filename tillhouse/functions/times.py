"""Arithmetic on timestamps without a time zone (TIMESTAMP_NTZ).

Several built-ins (`date_trunc`, `timestampdiff`, `unix_millis`) interpret these values in the session
time zone and give incorrect results around DST transitions. These helpers avoid that conversion.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLISECOND = timedelta(milliseconds=1)


def load_time(timestamp: datetime | None = None) -> datetime:
    """Return `timestamp` (default: now) as a naive UTC datetime truncated to milliseconds."""
    timestamp = timestamp or datetime.now(UTC)
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(UTC)
    return timestamp.replace(
        tzinfo=None, microsecond=timestamp.microsecond // 1000 * 1000
    )


def timestamp_literal(value: date | datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal. A date is treated as the start of that day."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def interval_literal(duration: timedelta) -> Column:
    return F.expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def millis_between(start: str, end: str) -> Column:
    return F.expr(f"({end} - {start}) div INTERVAL '0.001' SECOND")


def epoch_millis(column: str) -> Column:
    return millis_between("TIMESTAMP_NTZ '1970-01-01'", column)


def time_bucket(column: str, duration: timedelta) -> Column:
    """Return the index of the fixed-width bucket containing a timestamp, counted from the Unix epoch."""
    return F.floor(epoch_millis(column) / (duration // MILLISECOND))


def truncate_to_hour(column: str) -> Column:
    return F.expr(
        f"CAST(to_date({column}) AS timestamp_ntz) + make_dt_interval(0, hour({column}))"
    )


def date_key_sql(date_expr: str) -> str:
    """Build SQL for the integer yyyymmdd key of a date or timestamp."""
    return f"year({date_expr}) * 10000 + month({date_expr}) * 100 + day({date_expr})"


def week_key_sql(column: str) -> str:
    """Build SQL for the date key of the Monday that starts a timestamp's week."""
    return date_key_sql(f"trunc(to_date({column}), 'week')")


def month_from_key(column: str = "date_key") -> Column:
    return F.month(date_from_key(column))


def date_from_key(column: str = "date_key") -> Column:
    return F.expr(
        f"make_date({column} div 10000, {column} div 100 % 100, {column} % 100)"
    )
