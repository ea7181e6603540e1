"""Parse raw feed strings into typed columns. Malformed values become null instead of raising errors.

Spark's built-in casts are too permissive for the feeds, accepting '2e2' as an amount or '2025-01' as
a timestamp, so each value is validated against the expected format before casting. Only spaces count
as padding; a tab or carriage return makes a value invalid.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.schemas import MONEY, TIME

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_OF_DAY_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)?"
# Round on the fourth fractional digit, except in the last millisecond of year 9999, which would go out of range.
_ROUND_UP_PATTERN = r"\A(?!9999-12-31.23:59:59\.999).{19}\.\d{3}[5-9]"
_AMOUNT_PATTERN = r"\A *[+-]?(?:\d++\.?\d*|\.\d+) *\z"
_INTEGER_PATTERN = r"\A *[+-]?\d+ *\z"


def parse_time(column: str) -> Column:
    """Parse an ISO date or timestamp, rounding half up to milliseconds. Time zone suffixes are ignored."""
    text = _clean_timestamp_text(column)
    rounding_offset = text.rlike(_ROUND_UP_PATTERN).cast("int") * F.expr(
        "INTERVAL '0.001' SECOND"
    )
    return _parse_truncated_timestamp(text, digits=3) + rounding_offset


def parse_precise_time(column: str) -> Column:
    """Parse like `parse_time`, but truncate to microseconds instead of rounding."""
    return _parse_truncated_timestamp(_clean_timestamp_text(column), digits=6)


def parse_amount(column: str) -> Column:
    """Parse a plain signed decimal, rounding half away from zero to cents."""
    text = F.col(column)
    return F.when(text.rlike(_AMOUNT_PATTERN), text.try_cast(MONEY))


def parse_integer(column: str) -> Column:
    """Parse a signed 32-bit integer."""
    text = F.col(column)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def blank_to_null(column: str) -> Column:
    """Trim spaces and convert empty strings to null."""
    return F.nullif(F.trim(column), F.lit(""))


def collation_key(column: str) -> Column:
    """Return a comparison key that emulates a collation ignoring case and trailing spaces."""
    return F.lower(F.rtrim(column))


def add_pushdown_barrier(df: DataFrame, column: str) -> DataFrame:
    """Block predicate pushdown on `column` so that filters do not re-parse it. The data is unchanged.

    Spark pushes a filter below a projection by inlining the projected expression into each comparison,
    so a date range filter would parse every timestamp four times. Generator output is never inlined.
    """
    return df.withColumn(column, F.explode(F.array(column)))


def _clean_timestamp_text(column: str) -> Column:
    return F.replace(F.trim(column), F.lit(" UTC"))


def _parse_truncated_timestamp(text: Column, digits: int) -> Column:
    timestamp_pattern = (
        rf"{_DATE_PATTERN}(?:\z|[ T]{_TIME_OF_DAY_PATTERN}(?:\.\d{{1,{digits}}})?)"
    )
    extra_digits_pattern = rf"(?:(?<=\.\d{{{digits}}})\d{{1,{9 - digits}}})?"
    extracted = F.regexp_extract(
        text, rf"\A({timestamp_pattern}){extra_digits_pattern}{_TIMEZONE_PATTERN}\z", 1
    )
    return F.nullif(extracted, F.lit("")).try_cast(TIME)
