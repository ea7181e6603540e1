"""Predefined maintenance jobs over a folder of tables. All writes go to scratch space."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.maintenance import (
    backfill,
    effects,
    export,
    fact,
    history,
    nightly,
    removal,
    sessions,
    stores,
)
from tillhouse.period import Period
from tillhouse.plans import silver
from tillhouse.plans.bronze import register_existing_bronze
from tillhouse.plans.layers import Layers, open_layers
from tillhouse.plans.warehouse import Warehouse
from tillhouse.quality.profile import classify_changes_by_key
from tillhouse.schemas import EFFECTS, SESSIONS, SESSIONS_WITH_DISCOUNTS
from tillhouse.storage.scratch import create_scratch_folder
from tillhouse.storage.store import TableStore

BACKFILL_QUARTERS = (
    Period.quarter(2024, 4),
    Period.quarter(2025, 1),
    Period.quarter(2025, 2),
)
BAD_LOAD_DATES = (date(2025, 1, 22), date(2025, 3, 1), date(2025, 3, 18))


def warehouse_nightly_run(spark: SparkSession, folder: str) -> DataFrame:
    """Build silver from existing loads, run the nightly job on the delivery, and return the reporting table."""
    layers = Layers(spark, folder)
    return nightly.run_nightly(
        _create_scratch_warehouse(layers), layers.delivery()
    ).read(SESSIONS_WITH_DISCOUNTS)


def warehouse_load_withdrawal(spark: SparkSession, folder: str) -> DataFrame:
    """Build a warehouse from existing loads, roll back the bad ones, and classify the change to each session."""
    warehouse = _create_scratch_warehouse(Layers(spark, folder))
    before_df = warehouse.silver.read(SESSIONS_WITH_DISCOUNTS)
    after_df = removal.roll_back_loads(warehouse, BAD_LOAD_DATES).read(
        SESSIONS_WITH_DISCOUNTS
    )
    return classify_changes_by_key(
        before_df, after_df, "session_id", ignored="_src_load_ts"
    )


def silver_sessions_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cleaned sessions, upsert the staged delivery, and return each session with its merge action."""
    layers = Layers(spark, folder)
    store = TableStore.temporary(spark)
    with store.publishing() as draft:
        sessions.start_sessions(draft, layers.sessions)
    return sessions.get_sessions_with_merge_actions(
        sessions.upsert_sessions(store, layers.delivery(SESSIONS))
    )


def silver_effects_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Write the discount summary, upsert the staged delivery, and return the discounts before and after."""
    layers = Layers(spark, folder)
    store = TableStore.temporary(spark)
    with store.publishing() as draft:
        effects.start_summary(draft, layers.effects)
    return effects.summary_with_previous(
        effects.upsert_effects(store, layers.delivery(EFFECTS))
    )


def gold_fact_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fact table partitioned by day, refresh it for the staged delivery, and return the changed days."""
    layers = Layers(spark, folder)
    store = TableStore.temporary(spark)
    warehouse = _create_scratch_warehouse(layers)
    fact.initialize_fact(store, warehouse.silver.read(SESSIONS_WITH_DISCOUNTS))
    silver_snapshot = nightly.run_nightly(
        warehouse, layers.delivery(), check_layers=False
    )
    return fact.refresh_fact(store, silver_snapshot.read(nightly.REPORTING_CHANGES))


def dim_store_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Build the store dimension from existing sessions and upsert the stores from the staged delivery."""
    layers = Layers(spark, folder)
    store = TableStore.temporary(spark)
    stores.merge_stores(store, layers.clean_sessions())
    return stores.merge_stores(
        store, silver.customer_sessions(layers.delivery(SESSIONS).accepted(SESSIONS))
    )


def session_state_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write every version of each session with its validity interval."""
    versions_df = history.build_session_history(Layers(spark, folder).sessions)
    return TableStore.temporary(spark).replace(history.SESSION_HISTORY, versions_df)


def bronze_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Write a copy of the bronze sessions with redelivered rows deduplicated."""
    compacted_df = history.compact(Layers(spark, folder).sessions, SESSIONS)
    return TableStore.temporary(spark).replace(
        history.compacted_table(SESSIONS), compacted_df
    )


def gold_quarter_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the star schema for the reporting quarter and both adjacent quarters; return metrics for each."""
    reporting_df = open_layers(spark, folder).stored_reporting()
    metrics_df = backfill.backfill_periods(
        reporting_df, create_scratch_folder(spark), BACKFILL_QUARTERS
    )
    return metrics_df.withColumnRenamed("period_start", "quarter_start")


def gold_star_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the star schema as monthly CSV extracts and return the rows as read back."""
    star_schema = open_layers(spark, folder).star()
    return export.read_export(
        spark, export.export_star_schema(create_scratch_folder(spark), *star_schema)
    )


def _create_scratch_warehouse(layers: Layers) -> Warehouse:
    """Create a warehouse in scratch space from the existing loads, without copying or modifying them."""
    warehouse = Warehouse.temporary(layers.spark)
    register_existing_bronze(warehouse.bronze, layers.raw_paths())
    nightly.update_silver(warehouse)
    return warehouse
