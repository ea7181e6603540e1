"""Table definitions: schema, constraints and file layout."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

DAY_INDEX = "_day"
SLICE = "slice"


@dataclass(frozen=True)
class Field:
    """A column definition. `default` is the SQL expression used when the input lacks the column."""

    name: str
    data_type: str = "string"
    max_length: int | None = None
    required: bool = False
    default: str | None = None


def fields_to_ddl(fields: Iterable[Field]) -> str:
    """Format `fields` as a Spark DDL schema string."""
    return ", ".join(f"`{field.name}` {field.data_type}" for field in fields)


@dataclass(frozen=True)
class Table:
    """A table definition. Without `fields`, the schema comes from the DataFrame written to it.

    `slice_by` is a SQL expression for a non-null, calendar-based partition key. Each partition
    (slice) gets its own folder, which a merge can replace without touching the others.

    `indexed_by` names a timestamp column. Files also store its date as `DAY_INDEX` and are sorted by
    that date, because Spark can skip Parquet pages for date filters but not for TIMESTAMP_NTZ filters.
    """

    name: str
    fields: tuple[Field, ...] = ()
    key: tuple[str, ...] = ()
    slice_by: str | None = None
    indexed_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def values(self) -> list[str]:
        """The non-key columns."""
        return [name for name in self.columns if name not in self.key]

    @property
    def ddl(self) -> str:
        return fields_to_ddl(self.fields)

    @property
    def empty_sql(self) -> str:
        """A SQL query that returns an empty result with the declared schema."""
        null_exprs = (
            f"CAST(NULL AS {field.data_type}) AS `{field.name}`"
            for field in self.fields
        )
        return f"SELECT {', '.join(null_exprs)} WHERE false"

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns from `df` in schema order, casting each to its declared type."""
        if not self.fields:
            return df
        input_cols = set(df.columns)

        def get_source_expr(field: Field) -> str:
            return (
                field.default
                if field.default and field.name not in input_cols
                else f"`{field.name}`"
            )

        return df.selectExpr(
            *(
                f"CAST({get_source_expr(field)} AS {field.data_type}) AS `{field.name}`"
                for field in self.fields
            )
        )
