"""Bronze layer: raw feed data stored as text, with source file and load lineage on each row."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.times import load_time
from tillhouse.operators.constraints import ConstraintViolation
from tillhouse.operators.stack import row_count, union_with_label
from tillhouse.plans.delivery import Delivery
from tillhouse.plans.screening import fault_log, file_log, land_files
from tillhouse.plans.steps import StepLog
from tillhouse.schemas import FEEDS, Feed
from tillhouse.sources.csv_files import read_lines, read_new_lines
from tillhouse.storage.store import Draft, Snapshot, TableStore
from tillhouse.storage.table import Field, Table


def stage_quarantine_table(feed: Feed) -> Table:
    """Define the quarantine table for staged rows that exceed bronze length limits, stored untruncated."""
    return Table(f"{feed.stem}_stage_quarantine", (*feed.raw.fields, Field("reason")))


def load_bronze(
    store: TableStore,
    paths: Mapping[Feed, str],
    load_ts: datetime | None = None,
    strict: bool = False,
    log: StepLog | None = None,
) -> Snapshot:
    """Overwrite each feed's bronze table with the CSV files at its path, atomically across feeds.

    A file with an invalid record or a name that Spark treats as hidden is rejected entirely and recorded
    in the feed's `file_log`; in `strict` mode it raises `ConstraintViolation`. Any error propagates to
    the caller and leaves the existing tables unchanged.
    """
    load_ts, log = load_time(load_ts), log or StepLog()

    def load_feed(draft: Draft, feed: Feed) -> None:
        with log.step(f"bronze.{feed.raw.name}") as step:
            for table in (feed.raw, file_log(feed), fault_log(feed)):
                draft.drop(table)
            step.row_count = land_files(
                draft, read_lines(store.spark, paths[feed]), feed, paths[feed], load_ts
            )
            if strict:
                _raise_on_rejected_files(draft.read(file_log(feed)), feed)

    with store.publishing() as draft:
        run_concurrently(
            store.spark, *(partial(load_feed, draft, feed) for feed in paths)
        )
        draft.notes["loaded"] = _build_load_metadata(paths, load_ts)
    return draft


def is_loaded(bronze: Snapshot, paths: Mapping[Feed, str], load_ts: datetime) -> bool:
    """Check whether the last committed `load_bronze` used these paths and this load timestamp."""
    return bronze.notes.get("loaded") == _build_load_metadata(paths, load_ts)


def ingest_new_files(
    store: TableStore, paths: Mapping[Feed, str], load_ts: datetime | None = None
) -> Snapshot:
    """Incrementally append new files from `paths`, with the same validation as `load_bronze`.

    Rejected files are revalidated and loaded once fixed; their rejection records are retained.
    Files that were already loaded are not read again.
    """
    load_ts = load_time(load_ts)

    def ingest_feed(draft: Draft, feed: Feed) -> None:
        lines = read_new_lines(
            store.spark, paths[feed], draft.read(file_log(feed)).filter("NOT refused")
        )
        land_files(draft, lines, feed, paths[feed], load_ts)

    with store.publishing() as draft:
        run_concurrently(
            store.spark, *(partial(ingest_feed, draft, feed) for feed in paths)
        )
        draft.notes.pop("loaded", None)
    return draft


def get_rejected_files(bronze: Snapshot) -> DataFrame:
    """Return both feeds' `file_log` rows for rejected files that have not since been loaded."""
    log_df = union_with_label(
        {feed.name: bronze.read(file_log(feed)) for feed in FEEDS}, "feed"
    )
    return (
        log_df.filter("refused")
        .join(log_df.filter("NOT refused"), ["feed", "file_path"], "left_anti")
        .drop("refused")
    )


def get_file_statuses(bronze: Snapshot, feed: Feed) -> DataFrame:
    """Return each file's status ('loaded', 'refused' or 'repaired'), earliest error and loaded row count."""
    files = bronze.read(file_log(feed)).groupBy("file_path")
    files = files.agg(
        F.expr(
            "CASE WHEN every(refused) THEN 'refused' WHEN any(refused) THEN 'repaired' ELSE 'loaded' END outcome"
        ),
        F.expr(
            "coalesce(sum(data_records) FILTER (WHERE NOT refused), 0) AS rows_landed"
        ),
    )
    first_error = F.expr(
        "min(struct(_load_ts, record_no, reason, column_name)) AS fault"
    )
    errors_df = bronze.read(fault_log(feed)).groupBy("file_path").agg(first_error)
    return files.join(errors_df, "file_path", "left").selectExpr(
        "file_path",
        "outcome",
        "fault.record_no AS fault_position",
        "fault.reason",
        "fault.column_name",
        "rows_landed",
    )


def summarize_load(bronze: Snapshot, feeds: tuple[Feed, ...]) -> DataFrame:
    """Return the row count and the numbers of loaded and rejected files for each bronze table."""

    def summarize_feed(feed: Feed) -> DataFrame:
        file_counts_df = bronze.read(file_log(feed)).selectExpr(
            "count_if(NOT refused) AS files_loaded",
            "count_if(refused) AS files_refused",
        )
        return file_counts_df.select(
            row_count(bronze.read(feed.raw)).alias("row_count"), "*"
        )

    return union_with_label(
        {feed.raw.name: summarize_feed(feed) for feed in feeds}, "table_name"
    )


def register_existing_bronze(store: TableStore, paths: Mapping[Feed, str]) -> Snapshot:
    """Register existing Parquet tables from earlier loads as bronze tables without copying them."""
    with store.publishing() as draft:
        for feed, path in paths.items():
            draft.adopt(feed.raw, path)
        draft.notes.pop("loaded", None)
    return draft


def ingest_delivery(store: TableStore, delivery: Delivery) -> Snapshot:
    """Append a delivery to bronze exactly once, atomically across its feeds.

    Rows that exceed bronze length limits go to the feed's `stage_quarantine_table`; nothing is truncated.
    """
    accepted = {feed.raw: delivery.accepted(feed) for feed in delivery.feeds}
    quarantined = {
        stage_quarantine_table(feed): delivery.over_long(feed)
        for feed in delivery.feeds
        if feed.unbounded_in_stage
    }
    return delivery.apply_once(
        store,
        delivery.feeds[0].raw,
        lambda draft: draft.append_all(accepted | quarantined),
    )


def summarize_ingestion(
    before: Snapshot, after: Snapshot, feeds: tuple[Feed, ...]
) -> DataFrame:
    """Count each bronze table's rows at two snapshots, and the rows loaded and quarantined between them."""

    def summarize_feed(feed: Feed) -> DataFrame:
        dfs_by_metric = {
            "rows_before": before.read(feed.raw),
            "rows_landed": after.read_added_since(before, feed.raw),
            "rows_quarantined": after.read_added_since(
                before, stage_quarantine_table(feed)
            ),
            "rows_after": after.read(feed.raw),
        }
        labelled_df = union_with_label(
            {name: df.select() for name, df in dfs_by_metric.items()}, "part"
        )
        return labelled_df.agg(
            *(F.count_if(F.col("part") == name).alias(name) for name in dfs_by_metric)
        )

    return union_with_label(
        {feed.raw.name: summarize_feed(feed) for feed in feeds}, "table_name"
    )


def _raise_on_rejected_files(file_log_df: DataFrame, feed: Feed) -> None:
    if rejected_file := file_log_df.filter("refused").orderBy("file_path").first():
        record_error = f"faulty records in {rejected_file.file_path} from line {rejected_file.first_faulty_line}"
        reason = (
            record_error
            if rejected_file.faulty_records
            else f"hidden name of {rejected_file.file_path}"
        )
        raise ConstraintViolation(
            {(feed.raw.name, reason): rejected_file.faulty_records or 0}
        )


def _build_load_metadata(paths: Mapping[Feed, str], load_ts: datetime) -> dict:
    return {
        "paths": {feed.name: path for feed, path in paths.items()},
        "load_ts": load_ts.isoformat(),
    }
