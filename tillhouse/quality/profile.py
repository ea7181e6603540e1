"""Data profiling helpers that apply to any table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.latest import get_top_n_rows
from tillhouse.storage.table import Field, Table

_LISTING_ENTRY_SCHEMA = """
    struct<column_id int, column_name string, data_type string, max_length int, longest_value int, null_count bigint>
"""


class SchemaMismatch(Exception):
    """Raised when the stored schema differs from the declared schema."""


def count_by_value(df: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Return the row count, `cnt`, per distinct value, including null."""
    return df.groupBy(*group_cols).agg(F.count("*").alias("cnt"))


def get_most_frequent_values(df: DataFrame, column: str, count: int) -> DataFrame:
    """Return the `count` most frequent values, ranked in `position`; ties sort by ascending value, nulls first."""
    return get_top_n_rows(
        count_by_value(df, column), [F.desc("cnt"), F.asc(column)], count
    ).select("position", column, "cnt")


def find_duplicate_keys(df: DataFrame, *key_cols: str) -> DataFrame:
    """Return the keys that occur more than once, including null keys, with their `dup_count`."""
    return (
        count_by_value(df, *key_cols)
        .filter("cnt > 1")
        .withColumnRenamed("cnt", "dup_count")
    )


def compare_versions(before: DataFrame, after: DataFrame, table: Table) -> DataFrame:
    """Count the keys of `table` that were inserted, deleted, updated or unchanged between two versions.

    `column_name` is null on these four rows. An additional 'updated' row per column counts the keys
    whose value in that column changed, using null-safe equality.
    """

    def pack_values(df: DataFrame, name: str) -> DataFrame:
        return df.select(*table.key, F.struct(*table.values).alias(name))

    def count_changes(
        change_type: str, column_name: str | None, condition: str
    ) -> Column:
        return F.struct(
            F.lit(change_type),
            F.lit(column_name).cast("string"),
            F.count_if(F.expr(condition)),
        )

    in_both = "old IS NOT NULL AND new IS NOT NULL"
    change_counts = F.array(
        count_changes("inserted", None, "old IS NULL"),
        count_changes("deleted", None, "new IS NULL"),
        count_changes("updated", None, f"{in_both} AND NOT old <=> new"),
        count_changes("unchanged", None, "old <=> new"),
        *(
            count_changes(
                "updated", name, f"{in_both} AND NOT old.`{name}` <=> new.`{name}`"
            )
            for name in table.values
        ),
    )
    joined = pack_values(before, "old").join(
        pack_values(after, "new"), list(table.key), "full"
    )
    return (
        joined.agg(change_counts.alias("tallies"))
        .select(F.inline("tallies"))
        .toDF("change", "column_name", "key_count")
    )


def classify_changes_by_key(
    before: DataFrame, after: DataFrame, key_col: str, ignored: str
) -> DataFrame:
    """Return each key in `before` with its `after` values and an `outcome`: 'removed', 'restated' or 'unchanged'."""
    values = F.struct(*before.drop(key_col, ignored).columns)
    joined = before.select(key_col, values.alias("old")).join(
        after.withColumn("new", values), key_col, "left"
    )
    outcome = F.expr(
        "CASE WHEN new IS NULL THEN 'removed' WHEN old <=> new THEN 'unchanged' ELSE 'restated' END"
    )
    return joined.withColumn("outcome", outcome).drop("old", "new")


def profile_schema(df: DataFrame, table: Table) -> DataFrame:
    """List the declared columns with their maximum observed length and null count, in a single scan.

    Raises `SchemaMismatch` unless `df` has the declared column names and types in the declared order.
    """
    expected_dtypes = [(field.name, field.data_type) for field in table.fields]
    if df.dtypes != expected_dtypes:
        raise SchemaMismatch(
            f"{table.name} is stored as {df.dtypes} but declared as {expected_dtypes}"
        )
    entries = F.array(
        [
            _listing_entry(position, field)
            for position, field in enumerate(table.fields, start=1)
        ]
    )
    return df.agg(entries.alias("entries")).select(F.inline("entries"))


def _listing_entry(position: int, field: Field) -> Column:
    field_metadata = map(
        F.lit, (position, field.name, field.data_type, field.max_length)
    )
    max_observed_length = (
        F.max(F.length(field.name)) if field.data_type == "string" else F.lit(None)
    )
    return F.struct(
        *field_metadata, max_observed_length, F.count_if(F.isnull(field.name))
    ).cast(_LISTING_ENTRY_SCHEMA)
