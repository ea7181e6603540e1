"""Validate CSV files, ingest the valid ones into bronze, and log why the others were rejected."""

from datetime import datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.times import timestamp_literal
from tillhouse.operators.rolling import with_exclusive_prefix_sum
from tillhouse.schemas import LOAD_TS_FIELD, Feed
from tillhouse.sources.csv_files import CsvRecords, assemble_records, hidden_paths
from tillhouse.sources.csv_records import (
    faulty_records,
    is_valid_record,
    max_lines_per_record,
    parse_fields,
)
from tillhouse.storage.store import Draft
from tillhouse.storage.table import Field, Table


def file_log(feed: Feed) -> Table:
    """Define the log with one row per file and load attempt. Rejection reasons are 'faulty_record' and 'hidden_name'."""
    stats_fields = (
        Field(name, "bigint", default="NULL")
        for name in ("data_records", "faulty_records", "first_faulty_line")
    )
    fields = (
        Field("file_path"),
        Field("file_name"),
        Field("refused", "boolean"),
        Field("reason"),
        *stats_fields,
        LOAD_TS_FIELD,
    )
    return Table(f"{feed.stem}_files", fields)


def fault_log(feed: Feed) -> Table:
    """Define the log of invalid records in rejected files. `record_no` and `line_no` count the header as 1."""
    location_fields = (
        Field("file_path"),
        Field("record_no", "bigint"),
        Field("line_no", "bigint"),
    )
    fields = (
        *location_fields,
        Field("reason"),
        Field("column_name"),
        Field("record_text"),
        LOAD_TS_FIELD,
    )
    return Table(f"{feed.stem}_faulty_records", fields)


def land_files(
    draft: Draft, lines_df: DataFrame, feed: Feed, path: str, load_ts: datetime
) -> int:
    """Append the valid files in `lines_df`, read from `path`, to bronze and return the number of rows written.

    Every file is logged in `file_log`, including those Spark skipped, and every invalid record in `fault_log`.
    """
    records, skipped_paths = run_concurrently(
        draft.spark,
        partial(
            assemble_records,
            lines_df,
            is_valid_record(feed),
            max_lines_per_record(feed),
            draft.scratch,
        ),
        partial(hidden_paths, draft.spark, path),
    )

    def append(table: Table, df: DataFrame) -> int:
        return draft.rewrite(
            table, [], df.withColumn("_load_ts", timestamp_literal(load_ts))
        )

    def ingest_valid_files(file_summary_df: DataFrame) -> int:
        records_df = records.plain.unionByName(records.assembled.drop("last_line"))
        records_df = records_df.join(
            file_summary_df.filter("refused"), "file_path", "left_anti"
        )
        return append(
            feed.raw,
            parse_fields(records_df, feed).withColumnRenamed("file_name", "_file_name"),
        )

    def validate_and_ingest() -> int:
        file_summary_df = draft.scratch.lookup(
            _summarize_file_validation(records, feed)
        ).rows
        return run_concurrently(
            draft.spark,
            partial(ingest_valid_files, file_summary_df),
            partial(append, file_log(feed), file_summary_df),
        )[0]

    row_count, _ = run_concurrently(
        draft.spark,
        validate_and_ingest,
        lambda: append(fault_log(feed), _get_record_errors(records, feed)),
    )
    log_hidden_files(draft, feed, skipped_paths, load_ts)
    return row_count


def log_hidden_files(
    draft: Draft, feed: Feed, paths: list[str], load_ts: datetime
) -> None:
    """Log hidden files as rejected, once per path. Spark will not read them until they are renamed."""
    if paths:
        hidden_files_df = draft.spark.createDataFrame(
            pa.table({"file_path": paths})
        ).select(
            "file_path",
            F.substring_index("file_path", "/", -1).alias("file_name"),
            F.lit(True).alias("refused"),
            F.lit("hidden_name").alias("reason"),
            timestamp_literal(load_ts).alias("_load_ts"),
        )
        draft.append(
            file_log(feed),
            hidden_files_df.join(draft.read(file_log(feed)), "file_path", "left_anti"),
        )


def _get_record_errors(records: CsvRecords, feed: Feed) -> DataFrame:
    """Return the invalid records. `record_no` is the line number minus the preceding continuation lines."""
    with_offsets_df = with_exclusive_prefix_sum(
        records.assembled,
        "file_path",
        "line_no",
        F.expr("last_line - line_no"),
        "continued_lines",
    )
    return faulty_records(with_offsets_df, feed).withColumn(
        "record_no", F.expr("line_no - continued_lines")
    )


def _summarize_file_validation(records: CsvRecords, feed: Feed) -> DataFrame:
    """Summarize validation per file. `data_records` is the line count minus the header and continuation lines."""
    validated_df = records.assembled.withColumns(
        {"faulty": ~is_valid_record(feed), "line_count": F.expr("line_no - last_line")}
    )
    counts_df = (
        records.blocks.unionByName(validated_df, allowMissingColumns=True)
        .groupBy("file_path", "file_name")
        .agg(
            F.expr("sum(line_count) - 1 AS data_records"),
            F.expr("count_if(faulty) AS faulty_records"),
            F.expr("min(line_no) FILTER (WHERE faulty) AS first_faulty_line"),
        )
    )
    return counts_df.selectExpr(
        "*",
        "faulty_records > 0 AS refused",
        "if(refused, 'faulty_record', NULL) AS reason",
    )
