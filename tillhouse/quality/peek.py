"""Preview the latest rows of each table after a load."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.concurrency import run_concurrently
from tillhouse.operators.latest import get_top_n_rows
from tillhouse.operators.stack import union_with_label
from tillhouse.plans import silver
from tillhouse.schemas import EFFECTS, SESSIONS
from tillhouse.storage.scratch import materialize


def preview_latest_sessions(df: DataFrame, time_col: str, count: int = 5) -> DataFrame:
    """Return the latest `count` rows of a silver table, ordered by `time_col` and then session ID."""
    return df.orderBy(F.desc(time_col), F.desc("session_id")).limit(count)


def preview_latest_rows(
    df: DataFrame, time_col: str, key_col: str, count: int = 5
) -> DataFrame:
    """Return the latest `count` rows by `time_col` and then `key_col`, each serialized as JSON in `row_text`."""
    row_json = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
    return get_top_n_rows(df, [F.desc(time_col), F.desc(key_col)], count).select(
        "position",
        F.col(key_col).alias("row_key"),
        F.col(time_col).alias("sort_ts"),
        row_json.alias("row_text"),
    )


def preview_tables(
    raw_sessions: DataFrame,
    raw_effects: DataFrame,
    sessions: DataFrame,
    summary: DataFrame,
    reporting: DataFrame,
    count: int = 5,
) -> DataFrame:
    """Union the `preview_latest_rows` output of both bronze tables and the three silver tables."""
    tables = {
        SESSIONS.raw.name: (raw_sessions, "_load_ts", "session_id"),
        EFFECTS.raw.name: (raw_effects, "_load_ts", "effect_id"),
        "silver.customer_sessions": (sessions, "created_at", "session_id"),
        "silver.effects_summary": (summary, "_src_load_ts", "session_id"),
        "silver.sessions_with_discounts": (reporting, "created_at", "session_id"),
    }
    return union_with_label(
        {name: preview_latest_rows(*args, count) for name, args in tables.items()},
        "table_name",
    )


def build_silver_preview(
    raw_sessions: DataFrame, raw_effects: DataFrame, count: int = 5
) -> tuple[DataFrame, ...]:
    """Build the subset of the three silver tables needed to preview their latest rows when none are stored.

    The latest sessions can be identified before ranking any effects, so only their effects are aggregated.
    """
    effects_by_session = silver.get_accepted_rows(raw_effects, EFFECTS).groupBy(
        F.col("session_fk").alias("session_id")
    )
    sessions, last_loaded = run_concurrently(
        raw_sessions.sparkSession,
        partial(
            materialize,
            preview_latest_sessions(
                silver.customer_sessions(raw_sessions), "created_at", count
            ),
        ),
        partial(
            materialize,
            preview_latest_sessions(
                effects_by_session.agg(F.max("_load_ts").alias("last_load")),
                "last_load",
                count,
            ),
        ),
    )
    # Safe to broadcast: there are at most 2 * `count` keys.
    preview_keys = F.broadcast(
        sessions.select("session_id")
        .union(last_loaded.select("session_id"))
        .toDF("session_fk")
    )
    summary = silver.effects_summary(
        raw_effects.join(preview_keys, "session_fk", "left_semi")
    )
    return sessions, summary, silver.join_discounts(sessions, summary)
