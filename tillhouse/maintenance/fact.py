"""Order fact table partitioned by day, with incremental refresh for late-arriving and corrected rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import sum_or_zero
from tillhouse.operators.stack import union_with_label
from tillhouse.period import DEFAULT_PERIOD, Period
from tillhouse.plans.gold import fact_orders
from tillhouse.storage.merge import MergeMatch
from tillhouse.storage.store import Snapshot, TableStore, slice_of
from tillhouse.storage.table import Table

# session_id is stored as the merge key, so a refresh can find the rows that a delivery replaces.
DAILY_FACT = Table("fact_orders", key=("session_id",), slice_by="date_key")


def initialize_fact(
    store: TableStore, reporting_df: DataFrame, period: Period = DEFAULT_PERIOD
) -> None:
    """Build and write the fact table from the full reporting table."""
    store.replace_all(
        {DAILY_FACT: fact_orders(reporting_df, period, carry=DAILY_FACT.key)}
    )


def refresh_fact(
    store: TableStore, changes_df: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Replace the fact rows for the sessions in `changes_df` and return a summary of the changed days.

    `changes_df` holds the reporting rows recomputed by a nightly merge, so no history is read. Only
    partitions that contained one of these sessions are rewritten, and only those that now contain one
    receive rows. The refresh is idempotent.
    """
    before = store.snapshot()
    with store.publishing() as after:
        session_ids_df = after.scratch.lookup(changes_df.select("session_id")).rows
        MergeMatch(after, DAILY_FACT, session_ids_df).replace_with(
            fact_orders(changes_df, period, carry=DAILY_FACT.key)
        )
    return find_changed_days(before, after)


def find_changed_days(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return row counts and net revenue for each day whose fact rows differ, as multisets, between snapshots."""
    rewritten_days = set(
        map(slice_of, set(before.folders(DAILY_FACT)) ^ set(after.folders(DAILY_FACT)))
    )

    def read_rewritten_partitions(snapshot: Snapshot) -> DataFrame:
        return snapshot.read(
            DAILY_FACT, snapshot.folders(DAILY_FACT, rewritten_days)
        ).drop("session_id")

    combined_df = union_with_label(
        {
            "before": read_rewritten_partitions(before),
            "after": read_rewritten_partitions(after),
        },
        "version",
    )
    row_counts_df = combined_df.groupBy(*combined_df.drop("version").columns).agg(
        F.expr("count_if(version = 'before')").alias("before"),
        F.expr("count_if(version = 'after')").alias("after"),
    )
    daily_df = row_counts_df.groupBy("date_key").agg(
        F.sum("before").alias("rows_before"),
        F.sum("after").alias("rows_after"),
        sum_or_zero(F.expr("net_revenue * before")).alias("net_before"),
        sum_or_zero(F.expr("net_revenue * after")).alias("net_after"),
        F.expr("bool_or(before != after)").alias("differs"),
    )
    return daily_df.filter("differs").drop("differs")
