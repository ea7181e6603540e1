"""Recovery drills: simulate load failures and report the state visible to readers."""

import logging
from collections.abc import Mapping
from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.constraints import ConstraintViolation
from tillhouse.operators.stack import count_rows_by_table, union_with_label
from tillhouse.plans.full_run import run_warehouse
from tillhouse.plans.silver import Rules
from tillhouse.plans.silver_load import compute_control_totals, load_silver
from tillhouse.plans.steps import Step, StepLog
from tillhouse.plans.warehouse import Warehouse
from tillhouse.schemas import BRONZE_TABLES, SILVER_TABLES, Feed
from tillhouse.storage.files import Location
from tillhouse.storage.scratch import materialize
from tillhouse.storage.store import TableStore

logger = logging.getLogger("tillhouse")

_STORED_TABLES = (
    *(f"bronze.{table.name}" for table in BRONZE_TABLES),
    *(f"silver.{table.name}" for table in SILVER_TABLES),
)
_MONITORED_TABLES = (*_STORED_TABLES, "gold.dim_store", "gold.fact_orders")


class RunStopped(Exception):
    """Raised to abort a run deliberately."""


def stop_after(step_name: str) -> StepLog:
    """Return a step log that aborts the job as soon as `step_name` finishes."""

    def abort_on_step(step: Step) -> None:
        if step.step == step_name:
            raise RunStopped(f"stopped after {step_name}")

    return StepLog(abort_on_step)


def run_restart_drill(
    source_paths: Mapping[Feed, str],
    warehouse: Warehouse,
    load_ts: datetime,
    last_step: str = "silver.customer_sessions",
) -> DataFrame:
    """Abort a full run after `last_step`, resume it, and report table row counts after each attempt."""
    with suppress(RunStopped):
        run_warehouse(source_paths, warehouse, load_ts, log=stop_after(last_step))
    visible_tables = filter(warehouse.has, _MONITORED_TABLES)
    after_stop_df = materialize(
        count_rows_by_table(warehouse.tables(*visible_tables), count="rows_after_stop")
    )
    run_warehouse(source_paths, warehouse, load_ts, resume=True)
    counts_df = count_rows_by_table(warehouse.tables(*_MONITORED_TABLES)).join(
        after_stop_df, "table_name", "left"
    )
    return counts_df.selectExpr(
        "table_name", "coalesce(rows_after_stop, 0) AS rows_after_stop", "row_count"
    )


def run_vacuum_drill(
    warehouse: Warehouse,
    first_batch: Mapping[Feed, DataFrame],
    second_batch: Mapping[Feed, DataFrame],
) -> DataFrame:
    """Commit two full loads of raw data, abort a third, and vacuum the warehouse.

    For each table, report the row count after the first load, the current visible row count, the row
    count across all remaining files, and the bytes freed.
    """

    def reload_silver(log: StepLog | None = None) -> None:
        load_silver(
            warehouse.silver, *map(warehouse.bronze.read, BRONZE_TABLES), log=log
        )

    def run_full_load(raw_dfs: Mapping[Feed, DataFrame]) -> dict[str, DataFrame]:
        warehouse.bronze.replace_all({feed.raw: df for feed, df in raw_dfs.items()})
        reload_silver()
        return dict(
            zip(
                _STORED_TABLES,
                [
                    *map(warehouse.bronze.read, BRONZE_TABLES),
                    *map(warehouse.silver.read, SILVER_TABLES),
                ],
            )
        )

    def get_storage_stats(table_name: str) -> DataFrame:
        table_dir = Location(
            warehouse.spark, f"{warehouse.root}/{table_name.replace('.', '/')}"
        )
        stored_df = warehouse.spark.read.schema("unread int").parquet(
            table_dir.path, recursiveFileLookup=True
        )
        bytes_freed = sum(
            entry.bytes
            for entry in deleted_entries
            if entry.path.startswith(f"{table_dir.qualified()}/")
        )
        return stored_df.selectExpr(
            "count(*) AS rows_stored", f"{bytes_freed}L AS bytes_freed"
        )

    initial_counts_df = materialize(
        count_rows_by_table(run_full_load(first_batch), count="rows_replaced")
    )
    run_full_load(second_batch)
    with suppress(RunStopped):
        reload_silver(stop_after("silver.customer_sessions"))
    deleted_entries = warehouse.free_space()
    storage_stats_df = union_with_label(
        {name: get_storage_stats(name) for name in _STORED_TABLES}, "table_name"
    )
    return initial_counts_df.join(
        count_rows_by_table(warehouse.tables(*_STORED_TABLES)), "table_name"
    ).join(storage_stats_df, "table_name")


def attempt_strict_reload(
    store: TableStore, raw_sessions_df: DataFrame, raw_effects_df: DataFrame
) -> DataFrame:
    """Reload silver in strict mode (no quarantine); report the `outcome` and the visible control totals."""
    try:
        load_silver(store, raw_sessions_df, raw_effects_df, Rules(strict=True))
        outcome = "committed"
    except ConstraintViolation as violation:
        logger.warning("strict silver reload rolled back: %s", violation)
        outcome = "rolled_back"
    totals_df = compute_control_totals(store.snapshot())
    return totals_df.select(
        "table_name", F.lit(outcome).alias("outcome"), "row_count", "control_total"
    )
