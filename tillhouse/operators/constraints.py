"""Unique key, not-null and length constraints, which Parquet does not enforce.

A `rules` argument maps each rule name to a SQL predicate that is true for invalid rows.
"""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tillhouse.storage.table import Field, Table


class ConstraintViolation(Exception):
    """Raised when rows violate constraints. `violations` maps (table name, rule) to a row count."""

    def __init__(self, violations: Mapping[tuple[str, str], int]):
        self.violations = dict(sorted(violations.items()))
        messages = (
            f"{table}: {rule} ({count} rows)"
            for (table, rule), count in self.violations.items()
        )
        super().__init__("; ".join(messages))


def null_rules(columns: Iterable[str]) -> dict[str, str]:
    return {f"{name}_null": f"`{name}` IS NULL" for name in columns}


def length_rules(fields: Iterable[Field]) -> dict[str, str]:
    bounded_fields = (field for field in fields if field.max_length)
    return {
        f"{field.name}_too_long": f"length(`{field.name}`) > {field.max_length}"
        for field in bounded_fields
    }


def violates_any_rule(rules: Mapping[str, str]) -> Column:
    """Return a non-null boolean column that is true when a row violates any of `rules`."""
    return F.expr(f"({_any_violation_sql(rules)}) IS TRUE")


def get_valid_rows(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Return the rows that violate none of `rules`."""
    return df.filter(
        " AND ".join(f"({condition}) IS NOT TRUE" for condition in rules.values())
        or "true"
    )


def get_invalid_rows(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Return the invalid rows, with the name of the first violated rule in `reason`."""
    reasons = (F.when(F.expr(condition), name) for name, condition in rules.items())
    return df.filter(_any_violation_sql(rules)).withColumn(
        "reason", F.coalesce(*reasons, F.expr("string(NULL)"))
    )


def count_violations(
    df: DataFrame, rules: Mapping[str, str], key: tuple[str, ...] = ()
) -> DataFrame:
    """Return `rule`, `rows_checked` and `violations` for every rule in a single scan.

    If `key` is given, an additional rule counts duplicates: rows beyond the first for each non-null key.
    """
    aggregates = {"rows_checked": F.count("*")} | _violation_aggregates(rules)
    if key:
        aggregates[_duplicate_key_rule_name(key)] = F.when(
            violates_any_rule(null_rules(key)), 0
        ).otherwise(F.count("*") - 1)
    counts_df = df.groupBy(*key).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    if key:
        counts_df = counts_df.agg(
            *(F.zeroifnull(F.sum(name)).alias(name) for name in aggregates)
        )
    return counts_df.unpivot("rows_checked", None, "rule", "violations").select(
        "rule", "rows_checked", "violations"
    )


@contextmanager
def verified(tables: Mapping[Table, DataFrame]) -> Iterator[dict[Table, DataFrame]]:
    """Validate each keyed table's unique key, not-null and length constraints as the block writes it.

    The block must run an action on every yielded DataFrame; violations raise `ConstraintViolation` on exit.
    This adds no scan or shuffle when the input comes from an aggregation or join on the key.
    """
    observations = {table: Observation() for table in tables if table.key}
    yield {
        **tables,
        **{
            table: _observe_violations(tables[table], table, obs)
            for table, obs in observations.items()
        },
    }
    violations = {
        (table.name, rule): count
        for table in observations
        for rule, count in observations[table].get.items()
        if count
    }
    if violations:
        raise ConstraintViolation(violations)


def _observe_violations(
    df: DataFrame, table: Table, observation: Observation
) -> DataFrame:
    rules = null_rules(
        field.name for field in table.fields if field.required
    ) | length_rules(table.fields)
    rules[_duplicate_key_rule_name(table.key)] = (
        f"_copy > 1 AND NOT ({_any_violation_sql(null_rules(table.key))})"
    )
    key_window = Window.partitionBy(*table.key).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    numbered_df = df.withColumn("_copy", F.count("*").over(key_window))
    return numbered_df.observe(
        observation,
        *(expr.alias(name) for name, expr in _violation_aggregates(rules).items()),
    ).drop("_copy")


def _violation_aggregates(rules: Mapping[str, str]) -> dict[str, Column]:
    return {name: F.count_if(F.expr(condition)) for name, condition in rules.items()}


def _duplicate_key_rule_name(key: tuple[str, ...]) -> str:
    return f"{'_'.join(key)}_repeated"


def _any_violation_sql(rules: Mapping[str, str]) -> str:
    return " OR ".join(rules.values()) or "false"
