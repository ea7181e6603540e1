"""Monitor the data quality of each session load as its rows arrive."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.parsing import parse_amount, parse_precise_time
from tillhouse.schemas import TIME
from tillhouse.storage.store import Draft, TableStore
from tillhouse.storage.table import Field, Table
from tillhouse.streaming.sink import publish_batches

logger = logging.getLogger("tillhouse")

_COUNT_COLUMNS = (
    "row_count",
    "null_key_rows",
    "bad_time_rows",
    "bad_total_rows",
    "bad_rows",
)
LOAD_QUALITY = Table(
    "load_quality",
    (
        Field("_load_ts", TIME),
        *(Field(name, "bigint") for name in _COUNT_COLUMNS),
        Field("alert", "boolean"),
    ),
    key=("_load_ts",),
)


def compute_load_quality(sessions: DataFrame, alert_percent: int = 3) -> DataFrame:
    """Count raw rows without a valid key, timestamp or total per load, and flag loads above `alert_percent`."""
    checks_df = sessions.select(
        "_load_ts",
        F.isnull("session_id").alias("null_key"),
        F.isnull(parse_precise_time("created")).alias("bad_time"),
        F.isnull(parse_amount("total_usd")).alias("bad_total"),
    )
    counts_df = checks_df.groupBy("_load_ts").agg(
        F.count("*").alias("row_count"),
        F.count_if("null_key").alias("null_key_rows"),
        F.count_if("bad_time").alias("bad_time_rows"),
        F.count_if("bad_total").alias("bad_total_rows"),
        F.count_if(F.expr("null_key OR bad_time OR bad_total")).alias("bad_rows"),
    )
    return counts_df.withColumn(
        "alert", F.col("bad_rows") * 100 > F.col("row_count") * alert_percent
    )


def log_alert(load: Row) -> None:
    logger.warning(
        "session load %s: %d of %d rows so far are bad",
        load["_load_ts"],
        load.bad_rows,
        load.row_count,
    )


def monitor_loads(
    store: TableStore,
    sessions: DataFrame,
    alert_percent: int = 3,
    on_alert: Callable[[Row], None] = log_alert,
) -> DataStreamWriter:
    """Publish the `compute_load_quality` metrics of a raw stream after each micro-batch.

    `on_alert` is called with a load's metrics when it crosses the threshold, and may be called again after a crash.
    """

    def publish_metrics(draft: Draft, metrics_df: DataFrame) -> None:
        # With one row per load, the table is small enough to rewrite in full and to collect alerts from.
        alerted_df = draft.read(LOAD_QUALITY).filter("alert")
        draft.replace(LOAD_QUALITY, metrics_df)
        for load in (
            draft.read(LOAD_QUALITY)
            .filter("alert")
            .join(alerted_df, "_load_ts", "left_anti")
            .collect()
        ):
            on_alert(load)

    return publish_batches(
        compute_load_quality(sessions, alert_percent),
        store,
        LOAD_QUALITY.name,
        publish_metrics,
        mode="complete",
    )
