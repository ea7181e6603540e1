"""Column expressions shared across operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace without normalising it. Null yields an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(r"\S+"), 0)


def extract_terms(text: Column) -> Column:
    """Extract lowercase Unicode alphanumeric tokens. Null yields an empty array."""
    return F.regexp_extract_all(
        F.lower(null_to_empty(text)), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )


def null_to_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def total(values: Column, data_type: str = "long") -> Column:
    """Sum the elements of an array."""
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row regardless of how often or where `func` uses it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def expand_struct(struct: Column) -> Column:
    """Expand `struct` into columns. Unlike with `struct.*`, filtering on them does not re-evaluate the struct."""
    return F.inline(F.array(struct))
