"""Read CSV files of any size in parallel, even when quoted fields contain newlines.

Spark's `multiLine` option reads each file in a single task. This module instead reads files as text lines,
block by block. Nearly every line is a valid record on its own; only the remaining lines (*fragments*) are
shuffled and reassembled. A multiline record starts on a line with an odd number of quotes and ends on the
next such line, so a running count of these lines from the start of the file identifies record boundaries.

A file is either a regular file or a `file_name=<name>` folder of consecutive part files. Files are
identified by full path, so files with the same name in different folders are distinct.
"""

import re
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.concurrency import run_concurrently
from tillhouse.storage.files import Location
from tillhouse.storage.scratch import ScratchSpace

# By default a file stream ignores files that are a week older than the newest it has seen.
KEEP_OLD_FILES = {"maxFileAge": "100000d"}

_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
_LINE_COLUMNS = (
    "_metadata.file_path AS path",
    "_metadata.file_block_start AS block_start",
    "value AS record_text",
)
_BLOCK_KEYS = ["path", "block_start"]
_RECORD_COLUMNS = ["file_path", "file_name", "line_no", "record_text"]
# File names that Spark ignores, and the subset that marks a completed or in-progress write.
_HIDDEN_FILE_PATTERN = re.compile(r"\..*|_[^=]*", re.DOTALL)
_MARKER_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_(started|committed)_\d+|\..*\.crc"
)


class CsvRecords(NamedTuple):
    """CSV data records, each with `file_path`, `file_name`, `line_no` and `record_text`.

    `plain` holds the valid single-line records. `assembled` holds all other records, with their `last_line`.
    `blocks` holds the `line_count` of each file block. Only `plain` scans the bulk of the text.
    """

    plain: DataFrame
    assembled: DataFrame
    blocks: DataFrame


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read lines from the files, folders or globs in `paths`, with each line's file path and block offset."""
    return (
        spark.read.options(**_TEXT_OPTIONS).text(list(paths)).selectExpr(*_LINE_COLUMNS)
    )


def read_new_lines(
    spark: SparkSession, path: str, known_files_df: DataFrame
) -> DataFrame:
    """Read lines like `read_lines`, without opening files whose `file_path` is in `known_files_df`.

    The new paths are collected to the driver, where Spark already holds the full file listing.
    """
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    files_df = files_df.selectExpr(
        "path AS location", "_metadata.file_path AS path"
    ).withColumns(_file_metadata_columns())
    new_files = (
        files_df.join(known_files_df, "file_path", "left_anti")
        .select("location")
        .collect()
    )
    return read_lines(
        spark,
        *(re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location) for (location,) in new_files),
    )


def read_lines_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lines from files arriving in `folder`, regardless of file age, with the same columns as `read_lines`."""
    return (
        spark.readStream.options(**_TEXT_OPTIONS, **KEEP_OLD_FILES)
        .text(folder)
        .selectExpr(*_LINE_COLUMNS)
    )


def hidden_paths(spark: SparkSession, path: str) -> list[str]:
    """List the files and folders under `path` that Spark ignores by name, excluding write markers."""
    hidden, pending = [], []
    for match, is_folder in Location(spark, path).matches():
        pending += Location(spark, match).entries() if is_folder else [(match, False)]
    while pending:
        entry, is_folder = pending.pop()
        name = entry.rpartition("/")[2]
        if not _HIDDEN_FILE_PATTERN.fullmatch(name):
            pending += Location(spark, entry).entries() if is_folder else []
        elif not _MARKER_FILE_PATTERN.fullmatch(name):
            hidden.append(entry)
    return hidden


def assemble_records(
    lines: DataFrame, is_sound: Column, max_lines: int, scratch: ScratchSpace
) -> CsvRecords:
    """Assemble freshly read `lines` into records. `is_sound` is the validity predicate on `record_text`.

    Line 1 is always treated as the header. A quote left open for more than `max_lines` lines
    cannot be part of a valid record, so lines beyond that limit are treated as separate records.
    """
    # Materialize first, because block boundaries and IDs may differ between scans. Valid lines and
    # fragments go in separate columns so that column pruning can skip either one.
    staged_df = lines.select(
        "*", F.monotonically_increasing_id().alias("id"), is_sound.alias("is_sound")
    ).selectExpr(
        *_BLOCK_KEYS,
        "id",
        "if(is_sound, record_text, NULL) AS sound_text",
        "if(is_sound, NULL, record_text) AS loose_text",
        """NOT is_sound AND (octet_length(record_text) - octet_length(replace(record_text, '"'))) % 2 = 1 AS is_odd""",
    )
    staged_df = scratch.materialize(staged_df)
    offsets_df = _compute_block_offsets(staged_df)
    observation = Observation()
    fragments_df = _assign_lines_to_records(
        _add_line_numbers(staged_df, "loose_text", offsets_df), max_lines
    )
    assembled_df = _concatenate_record_lines(fragments_df).observe(
        observation, F.expr("count_if(size(missing) > 0) AS holed")
    )
    (blocks_df, _), assembled_df = run_concurrently(
        scratch.spark,
        partial(scratch.lookup, offsets_df),
        partial(scratch.materialize, assembled_df),
    )
    single_line_df = (
        _add_line_numbers(staged_df, "sound_text", blocks_df)
        .filter("line_no > 1")
        .select(_RECORD_COLUMNS)
    )
    if observation.get["holed"]:
        # Some lines inside quoted fields looked like complete records. Merge them into their enclosing records.
        embedded_df = assembled_df.selectExpr(
            "file_path", "line_no AS first_line", "explode(missing) AS line_no"
        )
        embedded_df = scratch.lookup(embedded_df).rows
        assembled_df = scratch.materialize(
            _concatenate_record_lines(
                fragments_df.unionByName(
                    single_line_df.join(embedded_df, ["file_path", "line_no"])
                )
            )
        )
        single_line_df = single_line_df.join(
            embedded_df, ["file_path", "line_no"], "left_anti"
        )
    return CsvRecords(
        single_line_df,
        assembled_df.drop("missing"),
        blocks_df.select("file_path", "file_name", "line_count"),
    )


def _compute_block_offsets(staged_df: DataFrame) -> DataFrame:
    """Compute each block's offset from row IDs to line numbers.

    Also adds the count of preceding lines with an odd number of quotes, and the line number of the last one.
    """
    blocks_df = staged_df.groupBy(*_BLOCK_KEYS).agg(
        F.count("*").alias("line_count"),
        F.count_if("is_odd").alias("odd_count"),
        F.min("id").alias("first_id"),
        F.min_by("is_odd", "id").cast("int").alias("first_is_odd"),
        F.expr("max(id) FILTER (WHERE is_odd)").alias("last_odd_id"),
    )
    file_window = "PARTITION BY file_path ORDER BY length(path), path, block_start"
    over_preceding = (
        f"OVER ({file_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    offsets_df = blocks_df.withColumns(_file_metadata_columns()).selectExpr(
        "*",
        f"coalesce(sum(line_count) {over_preceding}, 0) - first_id + 1 AS line_shift",
        # A quote in the header never opens a multiline record, so exclude the header from the count.
        f"coalesce(sum(odd_count) {over_preceding}, 0) - first(first_is_odd) OVER ({file_window}) AS odd_before",
    )
    return offsets_df.selectExpr(
        "*", f"max(last_odd_id + line_shift) {over_preceding} AS last_odd_before"
    )


def _add_line_numbers(
    staged_df: DataFrame, text_col: str, blocks_df: DataFrame
) -> DataFrame:
    """Select staged lines where `text_col` is not null, adding `line_no` and aliasing the text as `record_text`."""
    lines_df = staged_df.filter(F.isnotnull(text_col)).join(blocks_df, _BLOCK_KEYS)
    return lines_df.selectExpr(
        "*", "id + line_shift AS line_no", f"{text_col} AS record_text"
    )


def _assign_lines_to_records(fragments_df: DataFrame, max_lines: int) -> DataFrame:
    """Tag each non-header fragment with the `first_line` of its record."""
    over_preceding = "OVER (PARTITION BY path, block_start ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    quote_state_df = fragments_df.selectExpr(
        "*",
        f"(odd_before + coalesce(sum(int(is_odd)) {over_preceding}, 0)) % 2 = 1 AS is_quoted",
        f"coalesce(max(if(is_odd, line_no, NULL)) {over_preceding}, last_odd_before) AS opened_at",
    )
    first_line_sql = f"if(is_quoted AND line_no - opened_at < {max_lines}, opened_at, line_no) AS first_line"
    return quote_state_df.filter("line_no > 1").selectExpr(
        *_RECORD_COLUMNS, first_line_sql
    )


def _concatenate_record_lines(fragments_df: DataFrame) -> DataFrame:
    """Concatenate each record's fragments in line order. `missing` lists the line numbers of any gaps."""
    sorted_fragments = F.expr(
        "sort_array(collect_list(struct(line_no, record_text))) AS pieces"
    )
    return (
        fragments_df.groupBy("file_path", "file_name", "first_line")
        .agg(sorted_fragments, F.max("line_no").alias("last_line"))
        .selectExpr(
            "file_path",
            "file_name",
            "first_line AS line_no",
            r"array_join(pieces.record_text, '\n') AS record_text",
            "last_line",
            "array_except(sequence(first_line, last_line), pieces.line_no) AS missing",
        )
    )


def _file_metadata_columns() -> dict[str, Column]:
    """Derive `file_path` and `file_name` from the `path` URI. Spark escapes partition values a second time."""

    def url_decode_sql(expr: str) -> str:
        return f"url_decode(replace({expr}, '+', '%2B'))"

    part_file_pattern = "'(/file_name=([^/]+))/[^/]+$'"
    partition_value_sql = f"regexp_extract(path, {part_file_pattern}, 2)"
    file_name_sql = f"""CASE {partition_value_sql} WHEN '' THEN {url_decode_sql("substring_index(path, '/', -1)")}
        WHEN '__HIVE_DEFAULT_PARTITION__' THEN '' ELSE {url_decode_sql(url_decode_sql(partition_value_sql))} END"""
    return {
        "file_path": F.expr(
            url_decode_sql(f"regexp_replace(path, {part_file_pattern}, '$1')")
        ),
        "file_name": F.expr(file_name_sql),
    }
