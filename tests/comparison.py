"""Test helpers for comparing results with DuckDB, collecting DataFrames and inspecting query plans."""

import re
from collections import Counter
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect(config={"threads": 2})
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats with a tolerance."""
    assert [(field.name, _format_type(field.type)) for field in actual.schema] == [
        (field.name, _format_type(field.type)) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for (actual_row, actual_floats), (expected_row, expected_floats) in zip(
        _sort_rows(actual), _sort_rows(expected)
    ):
        assert actual_row == expected_row
        assert actual_floats == [
            _approx_or_none(value) for value in expected_floats
        ], actual_row


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (all by default) as a multiset of tuples."""
    return Counter(map(tuple, df.select(*(columns or ["*"])).collect()))


def collect_as_map(df: DataFrame, key_col: str, value_col: str) -> dict:
    pairs = df.select(key_col, value_col).collect()
    assert len(pairs) == len(dict(pairs)), f"{key_col} repeats"
    return dict(pairs)


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def _approx_or_none(value: float | None):
    return None if value is None else pytest.approx(value, rel=1e-9, abs=1e-9)


def _format_type(data_type: pa.DataType) -> str:
    return (
        f"list<{data_type.value_type}>"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _sort_rows(table: pa.Table) -> list[tuple[dict, list]]:
    float_cols = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    split_rows = [
        (row, [row.pop(name) for name in float_cols]) for row in table.to_pylist()
    ]
    return sorted(split_rows, key=lambda parts: repr(parts[0]))


def count_broadcast_rows(spark, job) -> int:
    """Run `job` and return the total number of rows it broadcast through the driver."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_last_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    first_execution_id = get_last_execution_id() + 1
    total_rows = 0
    job()
    for execution_id in range(first_execution_id, get_last_execution_id() + 1):
        metric_values = dict(
            re.findall(
                r"(\d+) -> ([\d,]+)",
                status_store.executionMetrics(execution_id).mkString("\n"),
            )
        )
        for node in as_java(status_store.planGraph(execution_id).allNodes()):
            if node.name() == "BroadcastExchange":
                (row_count_metric,) = (
                    metric
                    for metric in as_java(node.metrics())
                    if metric.name() == "number of output rows"
                )
                total_rows += int(
                    metric_values.get(
                        str(row_count_metric.accumulatorId()), "0"
                    ).replace(",", "")
                )
    return total_rows
