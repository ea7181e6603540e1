"""Reports on a warehouse's published tables. They reflect what consumers see and never read bronze."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.gold import compute_kpis
from tillhouse.plans.layers import PublishedLayers
from tillhouse.quality.peek import preview_latest_sessions
from tillhouse.quality.profile import count_by_value
from tillhouse.quality.silver import (
    find_net_revenue_mismatches,
    find_implausible_discounts,
)
from tillhouse.schemas import CUSTOMER_SESSIONS, SESSIONS_WITH_DISCOUNTS

REPORTS: dict[str, Callable[[PublishedLayers], DataFrame]] = {
    "kpis": lambda layers: compute_kpis(layers.fact()),
    "state_mix": lambda layers: count_by_value(
        layers.silver(CUSTOMER_SESSIONS), "state", "channel"
    ),
    "newest": lambda layers: preview_latest_sessions(
        layers.silver(SESSIONS_WITH_DISCOUNTS), "created_at"
    ),
    "discount_sanity": lambda layers: find_implausible_discounts(
        layers.silver(SESSIONS_WITH_DISCOUNTS)
    ),
    "drift": lambda layers: find_net_revenue_mismatches(
        layers.silver(SESSIONS_WITH_DISCOUNTS), count=None
    ),
}


def run_published_report(spark: SparkSession, root: str, report_name: str) -> DataFrame:
    """Run one of `REPORTS` on the warehouse at `root`, using its stored reporting period. Read-only."""
    layers = PublishedLayers(spark, root)
    if not layers.published_silver.version:
        raise LookupError(f"no silver has been published in {root}")
    return REPORTS[report_name](layers)
