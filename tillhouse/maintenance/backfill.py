"""Backfill one star schema per period, each of which can be rebuilt independently."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.concurrency import run_concurrently
from tillhouse.operators.stack import row_count, union_all
from tillhouse.period import Period
from tillhouse.plans import gold
from tillhouse.storage.store import Snapshot, TableStore
from tillhouse.storage.table import Table

DIM_DATE = Table("dim_date")
DIM_STORE = Table("dim_store")
FACT_ORDERS = Table("fact_orders")


def get_period_folder(root: str, period: Period) -> str:
    return f"{root}/{period.start}_{period.end}"


def backfill_periods(
    reporting: DataFrame, root: str, periods: Sequence[Period], rebuild: bool = False
) -> DataFrame:
    """Write each period's star schema from the stored reporting table and return per-period metrics.

    Each period is published independently. Already published periods are skipped, so an interrupted
    backfill resumes where it left off. Set `rebuild` to overwrite the given periods instead.
    """
    spark = reporting.sparkSession

    def backfill_period(period: Period) -> Snapshot:
        store = TableStore(spark, get_period_folder(root, period))
        snapshot = store.snapshot()
        if snapshot.version and not rebuild:
            return snapshot
        return store.replace_all(
            {
                DIM_DATE: gold.build_dim_date(spark, period),
                DIM_STORE: gold.build_dim_store(reporting, period),
                FACT_ORDERS: gold.fact_orders(reporting, period),
            }
        )

    snapshots = run_concurrently(
        spark, *(partial(backfill_period, period) for period in periods)
    )
    return union_all(map(_compute_period_metrics, periods, snapshots))


def _compute_period_metrics(period: Period, star: Snapshot) -> DataFrame:
    return gold.compute_kpis(star.read(FACT_ORDERS)).select(
        F.lit(period.start).alias("period_start"),
        row_count(star.read(DIM_DATE)).alias("day_count"),
        row_count(star.read(DIM_STORE)).alias("store_count"),
        "*",
    )
