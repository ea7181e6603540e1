"""Data quality checks on the raw bronze feeds, before any cleaning."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import total
from tillhouse.functions.parsing import parse_amount, parse_integer, parse_precise_time
from tillhouse.functions.retail import DISCOUNT_TYPES, is_discount
from tillhouse.schemas import EFFECTS, SESSIONS, Feed

# The parser for each column parsed by silver and the reports.
PARSERS = {
    SESSIONS: {
        "created": parse_precise_time,
        "closedat": parse_precise_time,
        "cancelledat": parse_precise_time,
        "total_usd": parse_amount,
        "number_of_cart_items": parse_integer,
    },
    EFFECTS: {"created_ts": parse_precise_time, "value": parse_amount},
}


def check_bronze(sessions_df: DataFrame, effects_df: DataFrame) -> DataFrame:
    """Return all bronze checks in one row: counts, totals, date range, value coverage, orphans, duplicates.

    Both tables are scanned once, unioned and aggregated by session key. This avoids a join, and
    partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    session_values_df = sessions_df.select(
        "session_id",
        F.lit(True).alias("is_session"),
        F.lower("state").alias("state"),
        parse_amount("total_usd").alias("total_usd"),
        parse_precise_time("created").alias("created_at"),
    )
    effect_values_df = effects_df.select(
        F.col("session_fk").alias("session_id"),
        F.lit(False).alias("is_session"),
        F.col("effect_type").isin(*DISCOUNT_TYPES).alias("is_discount"),
        parse_amount("value").isNotNull().alias("is_numeric"),
    )
    session_stats_df = (
        session_values_df.unionByName(effect_values_df, allowMissingColumns=True)
        .groupBy("session_id")
        .agg(
            F.expr("count_if(is_session)").alias("reports"),
            F.expr("count_if(NOT is_session)").alias("effects"),
            F.expr("count_if(state = 'closed')").alias("closed"),
            F.expr("count_if(state = 'open')").alias("still_open"),
            F.expr("count_if(is_discount AND is_numeric)").alias("numeric_discounts"),
            F.expr("count_if(NOT is_numeric)").alias("non_numeric"),
            F.sum("total_usd").alias("total_usd"),
            F.min("created_at").alias("earliest"),
            F.max("created_at").alias("latest"),
        )
    )
    return session_stats_df.agg(
        _sum_counts("reports").alias("session_rows"),
        _sum_counts("effects").alias("effect_rows"),
        _sum_counts("closed").alias("orders_closed"),
        _sum_counts("still_open").alias("sessions_open"),
        total("total_usd").alias("sum_total_usd"),
        F.min("earliest").alias("min_created"),
        F.max("latest").alias("max_created"),
        F.expr("count_if(reports > 1)").alias("duplicate_session_ids"),
        F.expr("count_if(effects > 0 AND session_id IS NOT NULL)").alias(
            "distinct_sessions_referenced"
        ),
        _sum_counts("numeric_discounts").alias("discount_rows_numeric"),
        _sum_counts("non_numeric").alias("non_numeric_value_rows"),
        _sum_counts("if(reports = 0 OR session_id IS NULL, effects, 0)").alias(
            "effects_without_matching_session"
        ),
    )


def find_orphan_effects(sessions_df: DataFrame, effects_df: DataFrame) -> DataFrame:
    """Return the session keys of effects with no matching session; a null key never matches.

    Both sides are reduced to one row per key first, so hot keys do not skew the join.
    """
    effect_stats_df = effects_df.groupBy("session_fk").agg(
        F.count("*").alias("effect_rows"),
        F.min("_load_ts").alias("first_load_ts"),
        F.max("_load_ts").alias("last_load_ts"),
    )
    return effect_stats_df.join(
        sessions_df.selectExpr("session_id AS session_fk").distinct(),
        "session_fk",
        "left_anti",
    )


def compute_delivery_delays(raw_df: DataFrame, event_time_column: str) -> DataFrame:
    """Count a feed's rows by calendar days from event time to load, with the cumulative share loaded.

    Use this to decide how long to wait before closing a period. Rows without a valid event time
    have null `days_late` and `share_loaded`; a source clock that runs ahead gives negative days.
    """
    days_late = F.datediff(
        F.col("_load_ts").cast("date"),
        parse_precise_time(event_time_column).cast("date"),
    )
    # Aggregate first so the window functions process only one row per day of delay.
    delay_counts_df = raw_df.groupBy(days_late.alias("days_late")).agg(
        F.count("*").alias("row_count")
    )
    window = Window.partitionBy(F.isnull("days_late"))
    cumulative_share = F.sum("row_count").over(window.orderBy("days_late")) / F.sum(
        "row_count"
    ).over(window)
    return delay_counts_df.withColumn(
        "share_loaded", F.when(F.isnotnull("days_late"), cumulative_share)
    )


def summarize_parse_failures(
    sessions_df: DataFrame, effects_df: DataFrame
) -> DataFrame:
    """Count null, parsed and failed values per parsed column, and report the most frequent failed value.

    An effect's value is only expected to be an amount when the effect is a discount.
    """
    # Non-discount values are set to null and then filtered out, so they are neither parsed nor counted.
    masked_effects_df = effects_df.withColumns(
        {"is_discount": is_discount(), "value": F.when(is_discount(), F.col("value"))}
    )
    effect_outcomes_df = _parse_outcomes(masked_effects_df, EFFECTS).filter(
        "column_name != 'value' OR is_discount"
    )
    outcome_columns = ["column_name", "parsed", "failed_text"]
    counts_df = (
        _parse_outcomes(sessions_df, SESSIONS)
        .select(outcome_columns)
        .union(effect_outcomes_df.select(outcome_columns))
    )
    counts_df = counts_df.groupBy(outcome_columns).agg(F.count("*").alias("cells"))

    column_names = [name for parsers in PARSERS.values() for name in parsers]
    all_columns_df = sessions_df.sparkSession.range(1).select(
        F.explode(F.lit(column_names)).alias("column_name")
    )
    most_frequent_failure = F.expr(
        "min_by(failed_text, (-cells, failed_text)) FILTER (WHERE failed_text IS NOT NULL)"
    )
    return (
        counts_df.unionByName(all_columns_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            _sum_counts("if(NOT parsed AND failed_text IS NULL, cells, 0)").alias(
                "null_count"
            ),
            _sum_counts("if(parsed, cells, 0)").alias("parsed_count"),
            _sum_counts("if(failed_text IS NOT NULL, cells, 0)").alias("failed_count"),
            most_frequent_failure.alias("top_failed_text"),
        )
    )


def _parse_outcomes(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Unpivot the parsed columns to one row per value, with its parse outcome.

    `failed_text` is only set for failures, so the other values aggregate into very few groups.
    """
    outcome_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.isnotnull(parse(name)).alias("parsed"),
            F.col(name).alias("text"),
        )
        for name, parse in PARSERS[feed].items()
    ]
    return raw_df.select("*", F.inline(F.array(*outcome_structs))).withColumn(
        "failed_text", F.expr("if(parsed, NULL, text)")
    )


def _sum_counts(count_expr: str) -> Column:
    return F.expr(f"coalesce(sum({count_expr}), 0)")
