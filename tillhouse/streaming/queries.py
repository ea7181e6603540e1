"""Streaming query entry points that replay a folder's tables in batches, restarting after each batch."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.retail import CUSTOMER_COL
from tillhouse.schemas import EFFECTS
from tillhouse.sources.dataset import Dataset
from tillhouse.storage.store import TableStore
from tillhouse.streaming import (
    hourly,
    ingest,
    matches,
    messages,
    monitor,
    orders,
    reporting,
    visits,
)
from tillhouse.streaming.replay import FileReplay, TableReplay, run_replay


def stream_bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest effect CSV files into bronze as they arrive in a watched folder."""
    store = TableStore.temporary(spark)
    replay = FileReplay(Dataset(spark, folder).archive(EFFECTS))
    run_replay(ingest.ingest_files(store, EFFECTS, replay.watched), [replay])
    return store.read(EFFECTS.raw)


def stream_sessions_with_discounts(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the reporting table from the session and effect streams."""
    dataset = Dataset(spark, folder)
    store = TableStore.temporary(spark)
    replays = _create_replays(dataset.sessions, dataset.effects)
    run_replay(
        reporting.maintain_reporting(store, *(replay.stream for replay in replays)),
        replays,
    )
    return reporting.live_reporting(store)


def stream_daily_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain daily order metrics per channel using the latest record for each session."""
    store = TableStore.temporary(spark)
    replay = TableReplay(Dataset(spark, folder).sessions)
    run_replay(orders.maintain_daily_orders(store, replay.stream), [replay])
    return store.read(orders.DAILY_ORDERS)


def stream_effect_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate redelivered effects while still emitting corrections."""
    store = TableStore.temporary(spark)
    replay = TableReplay(Dataset(spark, folder).effects)
    run_replay(messages.pass_new_messages(store, replay.stream), [replay])
    return store.read(messages.MESSAGES)


def stream_hourly_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate effect counts and discounts by hour and type, tracking late arrivals separately."""
    store = TableStore.temporary(spark)
    replay = TableReplay(Dataset(spark, folder).effects)
    run_replay(hourly.count_hourly(store, replay.stream), [replay])
    return store.read(hourly.HOURLY_EFFECTS)


def stream_session_effect_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join each session's start to the effects created in its first 30 minutes."""
    dataset = Dataset(spark, folder)
    store = TableStore.temporary(spark)
    replays = _create_replays(
        dataset.sessions.select("session_id", "created", "_load_ts"),
        dataset.effects.select("session_fk", "effect_id", "created_ts", "_load_ts"),
    )
    run_replay(
        matches.match_early_effects(store, *(replay.stream for replay in replays)),
        replays,
    )
    return store.read(matches.EARLY_EFFECTS)


def stream_customer_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each customer's effects into visits using a 30-minute inactivity gap."""
    store = TableStore.temporary(spark)
    replay = TableReplay(
        Dataset(spark, folder).effects.select(CUSTOMER_COL, "created_ts", "_load_ts")
    )
    run_replay(visits.track_visits(store, replay.stream), [replay])
    return store.read(visits.VISITS)


def stream_load_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Count invalid rows per session load as they arrive, and alert when they exceed 3% of the load."""
    store = TableStore.temporary(spark)
    replay = TableReplay(
        Dataset(spark, folder).sessions.select(
            "session_id", "created", "total_usd", "_load_ts"
        )
    )
    run_replay(monitor.monitor_loads(store, replay.stream), [replay])
    return store.read(monitor.LOAD_QUALITY)


def _create_replays(*tables: DataFrame) -> list[TableReplay]:
    return run_concurrently(
        tables[0].sparkSession, *(partial(TableReplay, df) for df in tables)
    )
