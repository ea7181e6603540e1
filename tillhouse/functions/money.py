"""Exact decimal arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL_TYPE = "decimal(38,2)"


def cast_or_fail(value: Column, data_type: str, name: str) -> Column:
    """Cast `value` to `data_type`, failing the job on overflow even when ANSI mode is disabled."""
    overflow_error = F.raise_error(f"{name} does not fit {data_type}")
    return F.coalesce(
        value.try_cast(data_type), F.when(value.isNotNull(), overflow_error)
    )


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return F.sum(amount).cast(TOTAL_TYPE)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL_TYPE)
