"""Predefined queries that run the layers over a folder of tables. All writes go to scratch space."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.concurrency import run_concurrently
from tillhouse.operators.stack import count_rows_by_table
from tillhouse.plans import bronze, drills, gold, silver
from tillhouse.plans import silver_load as loads
from tillhouse.plans.full_run import run_warehouse
from tillhouse.plans.layers import Layers, open_layers
from tillhouse.plans.warehouse import Warehouse
from tillhouse.schemas import EFFECTS, FEEDS, SESSIONS, SESSIONS_WITH_DISCOUNTS, Feed
from tillhouse.sources.dataset import NEXT_LOAD_TIME
from tillhouse.storage.scratch import materialize
from tillhouse.storage.store import Snapshot, TableStore


def warehouse_full_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline from the CSV files and return the published order fact table."""
    warehouse = Warehouse.temporary(spark)
    run_warehouse(_prepare_csv_paths(spark, folder, *FEEDS), warehouse, NEXT_LOAD_TIME)
    return warehouse.table("gold.fact_orders")


def warehouse_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupt a full run during the silver load, restart it, and count the visible rows after each attempt."""
    return drills.run_restart_drill(
        _prepare_csv_paths(spark, folder, *FEEDS),
        Warehouse.temporary(spark),
        NEXT_LOAD_TIME,
    )


def warehouse_space_reclaim(spark: SparkSession, folder: str) -> DataFrame:
    """Load a warehouse twice, abort a third load, vacuum the obsolete data, and report row counts."""
    layers = Layers(spark, folder)
    batches = [
        {feed: read_feed(feed) for feed in FEEDS}
        for read_feed in (layers.raw, layers.raw_with_delivery)
    ]
    return drills.run_vacuum_drill(Warehouse.temporary(spark), *batches)


def bronze_load(spark: SparkSession, folder: str) -> DataFrame:
    """Reload bronze from both CSV feeds; count the rows ingested and the files loaded and rejected."""
    return bronze.summarize_load(_load_csv(spark, folder, *FEEDS), FEEDS)


def bronze_load_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the valid session CSV files as strings, with lineage columns."""
    return _load_csv(spark, folder, SESSIONS).read(SESSIONS.raw)


def bronze_load_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the valid effect CSV files with lineage columns, preserving quoted commas and newlines."""
    return _load_csv(spark, folder, EFFECTS).read(EFFECTS.raw)


def bronze_land_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Append the staged delivery to the existing bronze tables and report ingestion counts."""
    layers = Layers(spark, folder)
    store = TableStore.temporary(spark)
    snapshot_before = bronze.register_existing_bronze(store, layers.raw_paths())
    snapshot_after = bronze.ingest_delivery(store, layers.delivery())
    return bronze.summarize_ingestion(snapshot_before, snapshot_after, FEEDS)


def silver_load(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the three silver tables atomically and report their row counts and control totals."""
    layers = Layers(spark, folder)
    return loads.compute_control_totals(
        loads.load_silver(TableStore.temporary(spark), layers.sessions, layers.effects)
    )


def silver_load_rollback(spark: SparkSession, folder: str) -> DataFrame:
    """Publish silver, then attempt a strict reload from the delivery, which rolls back on any invalid row."""
    layers = Layers(spark, folder)
    store = TableStore.temporary(spark)
    loads.load_silver(store, layers.sessions, layers.effects)
    delivery = layers.delivery()
    return drills.attempt_strict_reload(
        store, delivery.accepted(SESSIONS), delivery.accepted(EFFECTS)
    )


def gold_build(spark: SparkSession, folder: str) -> DataFrame:
    """Define the gold views once, and count their rows before and after a later silver load."""
    layers = Layers(spark, folder)
    warehouse = Warehouse.temporary(spark)
    loads.load_silver(warehouse.silver, layers.sessions, layers.effects)
    gold.build_gold(warehouse)
    counts_before_df = materialize(
        count_rows_by_table(warehouse.tables(*gold.VIEWS), "view_name", "rows_before")
    )
    loads.load_silver(warehouse.silver, *map(layers.raw_with_delivery, FEEDS))
    return counts_before_df.join(
        count_rows_by_table(warehouse.tables(*gold.VIEWS), "view_name", "rows_after"),
        "view_name",
    )


def typed_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the timestamp, total and item count of every raw session row; invalid values become null."""
    parsed_df = silver.parse_raw_sessions(Layers(spark, folder).sessions)
    return parsed_df.select(
        "session_id", "created_at", "total_usd", "number_of_cart_items", "_load_ts"
    )


def silver_customer_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Write the latest record for each session, with typed columns and a derived channel."""
    return loads.load_customer_sessions(
        TableStore.temporary(spark), Layers(spark, folder).sessions
    )


def silver_effects_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Write one discount total per session, using the latest effect of each type."""
    return loads.load_effects_summary(
        TableStore.temporary(spark), Layers(spark, folder).effects
    )


def silver_sessions_with_discounts(spark: SparkSession, folder: str) -> DataFrame:
    """Write the reporting table: each session with its discount, net revenue and discount depth."""
    layers = Layers(spark, folder)
    reporting_df = silver.sessions_with_discounts(layers.sessions, layers.effects)
    return TableStore.temporary(spark).replace(SESSIONS_WITH_DISCOUNTS, reporting_df)


def silver_caseless_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Build the reporting table, ignoring case and trailing spaces in keys and effect types."""
    layers = Layers(spark, folder)
    return silver.sessions_with_discounts(
        layers.sessions, layers.effects, silver.Rules(caseless=True)
    )


def silver_effect_details(spark: SparkSession, folder: str) -> DataFrame:
    """Write the latest record for each effect, with typed columns."""
    return loads.load_effect_details(
        TableStore.temporary(spark), Layers(spark, folder).effects
    )


def gold_dim_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return the store dimension for the reporting period, including the synthetic member for online orders."""
    layers = open_layers(spark, folder)
    return gold.build_dim_store(layers.clean_sessions(), layers.period)


def gold_fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order fact table for the reporting period."""
    return open_layers(spark, folder).fact()


def gold_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the period's order count, closed order count, GMV, discount and net revenue."""
    return gold.compute_kpis(open_layers(spark, folder).fact())


def _prepare_csv_paths(
    spark: SparkSession, folder: str, *feeds: Feed
) -> dict[Feed, str]:
    layers = Layers(spark, folder)
    return dict(
        zip(
            feeds,
            run_concurrently(
                spark, *(partial(layers.csv_files, feed) for feed in feeds)
            ),
        )
    )


def _load_csv(spark: SparkSession, folder: str, *feeds: Feed) -> Snapshot:
    return bronze.load_bronze(
        TableStore.temporary(spark),
        _prepare_csv_paths(spark, folder, *feeds),
        NEXT_LOAD_TIME,
    )
