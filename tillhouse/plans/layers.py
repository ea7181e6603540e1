"""Silver and gold data for the predefined queries, read from a warehouse or derived on the fly."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.parsing import add_pushdown_barrier
from tillhouse.functions.retail import CUSTOMER_COL
from tillhouse.period import DEFAULT_PERIOD, Period
from tillhouse.plans import gold, silver
from tillhouse.plans.delivery import Delivery
from tillhouse.plans.silver import DEFAULT_RULES, Rules
from tillhouse.plans.silver_load import load_silver, get_stored_rules
from tillhouse.schemas import (
    CUSTOMER_SESSIONS,
    EFFECTS_SUMMARY,
    FEEDS,
    SESSIONS_WITH_DISCOUNTS,
    Feed,
)
from tillhouse.sources.csv_archive import restore_files
from tillhouse.sources.dataset import NEXT_LOAD_TIME, Dataset
from tillhouse.storage.scratch import materialize, create_scratch_folder
from tillhouse.storage.store import Snapshot, TableStore
from tillhouse.storage.table import Table

# Raw columns that silver does not keep, but that customer and duration reports need.
EXTRA_SESSION_COLUMNS = (CUSTOMER_COL, "closedat", "cancelledat")

# Spark config key that overrides the period for reports and models, in a format accepted by `Period.parse`.
PERIOD_SETTING = "spark.tillhouse.period"


class Layers(Dataset):
    """Silver and gold layers derived from a dataset using the default rules and period."""

    period = DEFAULT_PERIOD
    rules = DEFAULT_RULES

    @cached_property
    def published_silver(self) -> Snapshot:
        """A snapshot of the three silver tables, loaded into scratch space on first access."""
        return load_silver(
            TableStore.temporary(self.spark), self.sessions, self.effects
        )

    def silver(self, table: Table) -> DataFrame:
        """Return one of the three silver tables."""
        if table is CUSTOMER_SESSIONS:
            return silver.customer_sessions(self.sessions)
        if table is EFFECTS_SUMMARY:
            return silver.effects_summary(self.effects)
        return silver.sessions_with_discounts(self.sessions, self.effects)

    def clean_sessions(self) -> DataFrame:
        """Return cleaned sessions with the customer and end times from the record kept by deduplication."""
        return add_pushdown_barrier(
            silver.customer_sessions(self.sessions, carry=EXTRA_SESSION_COLUMNS),
            "created_at",
        )

    def reporting(self) -> DataFrame:
        """Return `clean_sessions` with discount, net revenue and discount depth."""
        sessions_df = silver.customer_sessions(
            self.sessions, carry=EXTRA_SESSION_COLUMNS
        )
        return add_pushdown_barrier(
            silver.with_discounts(sessions_df, self.effects), "created_at"
        )

    def discounts(self) -> DataFrame:
        """Return the discount amount of every discounted session. Other sessions may also be included."""
        return silver.compute_session_discounts(self.effects)

    def effect_details(self) -> DataFrame:
        return silver.effect_details(self.effects, self.rules)

    def draws(self) -> DataFrame:
        """Return `assignments` with session keys normalized to match silver."""
        return self.assignments.withColumn(
            "session_fk", self.rules.compared("session_fk")
        )

    def fact(self) -> DataFrame:
        return gold.fact_orders(self.reporting(), self.period)

    def calendar(self) -> DataFrame:
        return gold.build_dim_date(self.spark, self.period)

    def star(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the date dimension, store dimension and order fact, using one version of the reporting table."""
        reporting_df = self.stored_reporting()
        return (
            self.calendar(),
            gold.build_dim_store(reporting_df, self.period),
            gold.fact_orders(reporting_df, self.period),
        )

    def stored_reporting(self) -> DataFrame:
        """Materialize the `reporting` columns gold needs, for queries that read both the fact and store dimension."""
        return materialize(self.reporting().drop("session_id", *EXTRA_SESSION_COLUMNS))

    def raw_paths(self) -> dict[Feed, str]:
        """Return the path of each feed's raw table, which holds the previous loads."""
        return {feed: self.path(feed.raw.name) for feed in FEEDS}

    def delivery(self, *feeds: Feed) -> Delivery:
        """Build the next delivery from the staged rows of `feeds` (both feeds by default)."""
        staged_dfs = {feed: self.stage(feed) for feed in feeds or FEEDS}
        return Delivery(staged_dfs, NEXT_LOAD_TIME, name=f"stage of {NEXT_LOAD_TIME}")

    def raw_with_delivery(self, feed: Feed) -> DataFrame:
        """Return the rows bronze would contain after ingesting the staged delivery."""
        return self.raw(feed).unionByName(self.delivery(feed).accepted(feed))

    def csv_files(self, feed: Feed) -> str:
        """Restore the archived files of a feed to scratch space and return their folder."""
        folder = f"{create_scratch_folder(self.spark)}/{feed.stem}"
        restore_files(self.archive(feed), folder)
        return folder


class PublishedLayers(Layers):
    """Layers backed by a warehouse's published silver tables, using its stored rules and period."""

    @cached_property
    def period(self) -> Period:
        return gold.get_stored_period(
            TableStore(self.spark, f"{self.folder}/gold").snapshot()
        )

    @cached_property
    def rules(self) -> Rules:
        return get_stored_rules(self.published_silver)

    @cached_property
    def published_silver(self) -> Snapshot:
        return TableStore(self.spark, f"{self.folder}/silver").snapshot()

    def silver(self, table: Table) -> DataFrame:
        return self.published_silver.read(table)

    def clean_sessions(self) -> DataFrame:
        return self._with_report_columns(self.silver(CUSTOMER_SESSIONS))

    def reporting(self) -> DataFrame:
        return self._with_report_columns(self.silver(SESSIONS_WITH_DISCOUNTS))

    def discounts(self) -> DataFrame:
        return self.silver(EFFECTS_SUMMARY).select("session_id", "discount_amount_usd")

    def fact(self) -> DataFrame:
        month_partitions = self.published_silver.folders(
            SESSIONS_WITH_DISCOUNTS, self.period.months
        )
        return gold.fact_orders(
            self.published_silver.read(SESSIONS_WITH_DISCOUNTS, month_partitions),
            self.period,
        )

    def stored_reporting(self) -> DataFrame:
        return self.silver(SESSIONS_WITH_DISCOUNTS)

    def _with_report_columns(self, df: DataFrame) -> DataFrame:
        """Join `EXTRA_SESSION_COLUMNS` from bronze. Queries that use none of them skip the bronze scan."""
        latest_sessions_df = silver.deduplicate_sessions(self.sessions, self.rules)
        return df.join(
            latest_sessions_df.select("session_id", *EXTRA_SESSION_COLUMNS),
            "session_id",
            "left",
        )


def open_layers(spark: SparkSession, folder: str) -> Layers:
    """Return the published layers if `folder` is a warehouse with silver data, else derive them from its tables.

    If `PERIOD_SETTING` is set in the Spark config, it overrides the reporting period.
    """
    published_layers = PublishedLayers(spark, folder)
    layers = (
        published_layers
        if published_layers.published_silver.version
        else Layers(spark, folder)
    )
    if period_override := spark.conf.get(PERIOD_SETTING, None):
        layers.period = Period.parse(period_override)
    return layers
