"""Strict validation and parsing of CSV records against a feed's declared all-string schema.

A field is either unquoted, with no quotes or newlines, or fully quoted with embedded quotes doubled.
Spark's CSV parser silently repairs violations, such as a stray quote or a record truncated inside
quotes, even in FAILFAST mode. A strict load must detect these errors, so records are first
validated with a regex and only valid ones are passed to the parser.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.schemas import Feed


def is_valid_record(feed: Feed) -> Column:
    """Check that `record_text` contains exactly the feed's fields, each within its length limit."""
    return _has_valid_fields([field.max_length for field in feed.fields])


def max_lines_per_record(feed: Feed) -> int:
    """Return the maximum number of lines a valid record can span, assuming every field character is a newline."""
    return 1 + sum(field.max_length for field in feed.fields)


def parse_fields(records_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse valid records into the feed's columns. Empty fields become null if unquoted, or empty strings if quoted."""
    # Both sentinels are longer than any valid value, so they cannot collide with real data. `from_csv` needs
    # one to distinguish null from an empty string, and one for U+FFFF, which it would treat as a line ending.
    padding = "-" * max(field.max_length for field in feed.fields)
    null_sentinel = f"<{padding}>"
    char_sentinel = f"[{padding}]"
    options = {
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "nullValue": null_sentinel,
        "emptyValue": "",
    }

    reserved_char = F.lit("\uffff")
    replacement = F.lit(char_sentinel)
    fields = F.from_csv(
        F.replace(_strip_trailing_cr(), reserved_char, replacement),
        feed.stage.ddl,
        options,
    )
    parsed_cols = {
        name: F.replace(f"_fields.{name}", replacement, reserved_char)
        for name in feed.columns
    }
    return (
        records_df.withColumn("_fields", fields)
        .withColumns(parsed_cols)
        .drop("_fields")
    )


def faulty_records(records_df: DataFrame, feed: Feed) -> DataFrame:
    """Return invalid records with a `reason` and, for length violations, the first offending `column_name`."""
    no_limits = [None] * len(feed.fields)
    is_well_formed = _has_valid_fields(no_limits)
    length_violations = [
        F.when(
            ~_has_valid_fields(
                [*no_limits[:index], field.max_length, *no_limits[index + 1 :]]
            ),
            field.name,
        )
        for index, field in enumerate(feed.fields)
    ]
    return records_df.filter(~is_valid_record(feed)).select(
        "*",
        F.when(is_well_formed, "too_long").otherwise("malformed").alias("reason"),
        F.when(is_well_formed, F.coalesce(*length_violations)).alias("column_name"),
    )


def _has_valid_fields(max_lengths: list[int | None]) -> Column:
    """Check that the record has one well-formed field per entry in `max_lengths`, each within its limit."""
    return _strip_trailing_cr().rlike(
        rf"\A{','.join(map(_field_pattern, max_lengths))}\z"
    )


def _field_pattern(limit: int | None) -> str:
    """Build the regex for one field. Possessive quantifiers avoid backtracking and recursion at any field length."""
    quantifier = "*+" if limit is None else f"{{0,{limit}}}+"
    return rf'(?:"(?:[^"]|""){quantifier}"|[^",\n]{quantifier})'


def _strip_trailing_cr() -> Column:
    """Strip the carriage return left by a CRLF line ending from `record_text`."""
    return F.expr(
        r"if(endswith(record_text, '\r'), left(record_text, length(record_text) - 1), record_text)"
    )
