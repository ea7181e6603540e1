"""Data quality checks on incoming data before it is loaded."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.constraints import count_violations
from tillhouse.operators.stack import row_count, union_with_label
from tillhouse.plans import silver
from tillhouse.plans.delivery import Delivery, bronze_length_rules
from tillhouse.plans.silver import DEFAULT_RULES, QUARANTINE_RULES, Rules
from tillhouse.quality.profile import compare_versions
from tillhouse.schemas import EFFECTS, FEEDS, SESSIONS, SESSIONS_WITH_DISCOUNTS, Feed
from tillhouse.sources.csv_records import faulty_records
from tillhouse.storage.scratch import broadcast_if_small, materialize
from tillhouse.storage.store import TableStore
from tillhouse.storage.table import Table

REJECTED_RECORDS = Table("csv_quarantine")


def validate_staged_delivery(
    sessions_df: DataFrame, effects_df: DataFrame
) -> DataFrame:
    """Validate a staged delivery against all bronze and silver rules, returning one row per rule.

    Duplicate session IDs are also counted, but never block a load because silver deduplicates them.
    """
    session_violations_df = count_violations(
        sessions_df, _ingestion_rules(SESSIONS), key=("session_id",)
    )
    violations_df = session_violations_df.unionByName(
        count_violations(effects_df, _ingestion_rules(EFFECTS))
    )
    return violations_df.selectExpr(
        "*", "violations > 0 AND rule != 'session_id_repeated' AS blocks_load"
    )


def compute_delivery_impact(
    raw_dfs: Mapping[Feed, DataFrame], delivery: Delivery, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare the reporting table before and after a delivery using `compare_versions`.

    Only sessions referenced by the delivery are recomputed. All others are counted as unchanged.
    """
    incoming_dfs = {feed: delivery.accepted(feed) for feed in FEEDS}
    affected_ids_df = broadcast_if_small(
        silver.get_distinct_session_ids(incoming_dfs, rules)
    )
    existing_dfs = {
        feed: materialize(
            silver.filter_by_session_ids(raw_dfs[feed], feed, affected_ids_df, rules)
        )
        for feed in FEEDS
    }
    before_df = silver.sessions_with_discounts(*existing_dfs.values(), rules)
    after_df = silver.sessions_with_discounts(
        *(existing_dfs[feed].unionByName(incoming_dfs[feed]) for feed in FEEDS), rules
    )

    existing_ids_df = silver.get_distinct_session_ids(
        {SESSIONS: silver.get_accepted_rows(raw_dfs[SESSIONS], SESSIONS, rules)}, rules
    )
    unaffected_count = F.when(
        F.col("change") == "unchanged",
        row_count(existing_ids_df.join(affected_ids_df, "session_id", "left_anti")),
    )
    changes_df = compare_versions(before_df, after_df, SESSIONS_WITH_DISCOUNTS)
    return changes_df.withColumn(
        "key_count", F.col("key_count") + unaffected_count.otherwise(0)
    )


def quarantine_invalid_records(
    store: TableStore, records_by_feed: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Quarantine each invalid data record with its location and reason, so the source file can be fixed."""
    invalid_df = union_with_label(
        {feed.name: faulty_records(df, feed) for feed, df in records_by_feed.items()},
        "feed",
    )
    return store.replace(
        REJECTED_RECORDS, invalid_df.selectExpr("* EXCEPT (record_text)", "record_text")
    )


def _ingestion_rules(feed: Feed) -> dict[str, str]:
    return QUARANTINE_RULES[feed] | bronze_length_rules(feed)
