"""Helpers for unioning DataFrames and counting their rows."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union the DataFrames, prepending a `label_col` column with each row's source name."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def row_count(df: DataFrame) -> Column:
    """Return the row count of `df` as a scalar subquery."""
    return df.selectExpr("count(*)").scalar()


def count_rows_by_table(
    tables: Mapping[str, DataFrame],
    label_col: str = "table_name",
    count: str = "row_count",
) -> DataFrame:
    """Return one row per table with its name and row count."""
    return union_with_label(
        {name: df.selectExpr(f"count(*) AS {count}") for name, df in tables.items()},
        label_col,
    )
