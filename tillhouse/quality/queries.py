"""Predefined data quality checks over a folder of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.stack import union_with_label
from tillhouse.plans.layers import PublishedLayers, open_layers
from tillhouse.quality import bronze as bronze_checks
from tillhouse.quality import gold as gold_checks
from tillhouse.quality import intake, peek, profile
from tillhouse.quality import silver as silver_checks
from tillhouse.schemas import (
    CUSTOMER_SESSIONS,
    EFFECTS,
    FEEDS,
    SESSIONS,
    SESSIONS_WITH_DISCOUNTS,
    SILVER_TABLES,
)
from tillhouse.sources.csv_archive import data_records
from tillhouse.storage.store import TableStore


def bronze_check_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Run all bronze checks and return the results in one row."""
    layers = open_layers(spark, folder)
    return bronze_checks.check_bronze(layers.sessions, layers.effects)


def silver_check_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Run all silver checks on the published tables, building them in scratch storage if the folder has none."""
    layers = open_layers(spark, folder)
    return silver_checks.check_silver(layers.published_silver, layers.sessions)


def gold_check_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Return the KPIs and the counts of fact rows with no match in the date or store dimension."""
    return gold_checks.check_gold(*open_layers(spark, folder).star())


def latest_rows_peek(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five latest rows of each bronze and silver table."""
    layers = open_layers(spark, folder)
    bronze_dfs = layers.sessions, layers.effects
    silver_dfs = (
        map(layers.silver, SILVER_TABLES)
        if isinstance(layers, PublishedLayers)
        else peek.build_silver_preview(*bronze_dfs)
    )
    return peek.preview_tables(*bronze_dfs, *silver_dfs)


def bronze_schema_listing(spark: SparkSession, folder: str) -> DataFrame:
    """List the columns of both bronze tables with their length limits, maximum observed lengths and null counts."""
    layers = open_layers(spark, folder)
    schema_profiles = {
        feed.raw.name: profile.profile_schema(layers.raw_as_stored(feed), feed.raw)
        for feed in FEEDS
    }
    return union_with_label(schema_profiles, "table_name")


def bronze_state_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count raw session rows by state, lowercased but not trimmed."""
    return profile.count_by_value(
        open_layers(spark, folder).sessions, F.lower("state").alias("state")
    )


def bronze_top_effect_types(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most frequent effect types, without normalizing them."""
    return profile.get_most_frequent_values(
        open_layers(spark, folder).effects, "effect_type", 10
    )


def bronze_orphan_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the session keys referenced by effects but missing from the session feed."""
    layers = open_layers(spark, folder)
    return bronze_checks.find_orphan_effects(layers.sessions, layers.effects)


def bronze_duplicate_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the session IDs that are duplicated in bronze."""
    return profile.find_duplicate_keys(
        open_layers(spark, folder).sessions, "session_id"
    )


def bronze_delivery_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Return each feed's distribution of event-to-load delay in days, with the cumulative share of rows loaded."""
    layers = open_layers(spark, folder)
    delays = {
        SESSIONS.name: bronze_checks.compute_delivery_delays(
            layers.sessions, "created"
        ),
        EFFECTS.name: bronze_checks.compute_delivery_delays(
            layers.effects, "created_ts"
        ),
    }
    return union_with_label(delays, "feed")


def silver_delivery_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize how loading the staged delivery would change the reporting table, by row and by column."""
    layers = open_layers(spark, folder)
    return intake.compute_delivery_impact(
        {feed: layers.raw(feed) for feed in FEEDS}, layers.delivery(), layers.rules
    )


def silver_state_channel_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count cleaned sessions by state and channel."""
    return profile.count_by_value(
        open_layers(spark, folder).silver(CUSTOMER_SESSIONS), "state", "channel"
    )


def silver_discount_sanity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the twenty latest sessions whose discount is negative or exceeds the total of a closed order."""
    return silver_checks.find_implausible_discounts(
        open_layers(spark, folder).silver(SESSIONS_WITH_DISCOUNTS)
    )


def silver_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Count the quarantined, retained and superseded bronze rows per table and load."""
    layers = open_layers(spark, folder)
    return silver_checks.reconcile_loads(layers.sessions, layers.effects, layers.rules)


def discount_understatement(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sessions whose discount is misstated because effects are deduplicated to one per type."""
    layers = open_layers(spark, folder)
    return silver_checks.find_discount_mismatches(
        layers.discounts(), layers.effect_details()
    )


def csv_rejected_records(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the invalid CSV records of both feeds, validating each record independently."""
    layers = open_layers(spark, folder)
    records = {feed: data_records(layers.archive(feed)) for feed in FEEDS}
    return intake.quarantine_invalid_records(TableStore.temporary(spark), records)


def stage_constraint_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Report the staged delivery's key and length constraint violations, and whether they block the load."""
    layers = open_layers(spark, folder)
    return intake.validate_staged_delivery(
        layers.stage(SESSIONS), layers.stage(EFFECTS)
    )


def parse_failure_report(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize, per column, the values that lenient parsing converts to null."""
    layers = open_layers(spark, folder)
    return bronze_checks.summarize_parse_failures(layers.sessions, layers.effects)


def gold_dimension_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report the orders and revenue that a join to the store dimension drops or attributes to another channel."""
    _, stores, fact = open_layers(spark, folder).star()
    return gold_checks.compute_dimension_coverage(fact, stores)
