"""Silver layer transformations: one typed row per session, enriched with promotion discounts.

`silver_load` publishes the results. Raw rows are always deduplicated first, so only the retained
rows are parsed.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import retail
from tillhouse.functions.money import cast_or_fail
from tillhouse.functions.parsing import (
    blank_to_null,
    collation_key,
    parse_amount,
    parse_integer,
    parse_time,
)
from tillhouse.operators.constraints import get_invalid_rows, null_rules, get_valid_rows
from tillhouse.operators.latest import latest_per_key, latest_per_key_as_of
from tillhouse.operators.stack import union_all
from tillhouse.schemas import (
    CUSTOMER_SESSIONS,
    EFFECT_DETAILS,
    EFFECTS,
    MAX_STATE_LENGTH,
    MONEY,
    SESSIONS,
    SESSIONS_WITH_DISCOUNTS,
    Feed,
)

# Conditions that exclude a raw row from silver, keyed by feed and quarantine reason.
QUARANTINE_RULES = {
    SESSIONS: null_rules(["session_id"])
    | {"state_too_long": f"length(trim(state)) > {MAX_STATE_LENGTH}"},
    EFFECTS: null_rules(["session_fk"]),
}
DETAIL_QUARANTINE_RULES = null_rules(["effect_id", "session_fk"])


@dataclass(frozen=True)
class Rules:
    """Configuration for the silver transformations.

    discount_types: the effect types that count as a discount.
    effect_identity: the columns used to deduplicate effects within a session, keeping the latest.
        With the default, two discounts of the same type are duplicates; ("effect_id",) keeps both.
    caseless: ignore case and trailing spaces when comparing session keys and effect types.
    strict: disable quarantining, so an invalid row fails the constraints and aborts the load.
    """

    discount_types: tuple[str, ...] = retail.DISCOUNT_TYPES
    effect_identity: tuple[str, ...] = ("effect_type",)
    caseless: bool = False
    strict: bool = False

    def quarantine_rules(self, feed: Feed) -> dict[str, str]:
        return {} if self.strict else QUARANTINE_RULES[feed]

    def key(self, feed: Feed) -> list[str]:
        """Return the feed's deduplication key columns."""
        return [feed.session_key, *(self.effect_identity if feed is EFFECTS else ())]

    def compared(self, column: str) -> Column:
        """Return a key or type column for comparison, normalised if `caseless` is set."""
        return collation_key(column) if self.caseless else F.col(column)


DEFAULT_RULES = Rules()


def get_accepted_rows(
    raw_df: DataFrame, feed: Feed, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the raw rows that pass validation, with the feed's columns and the load timestamp."""
    return get_valid_rows(raw_df, rules.quarantine_rules(feed)).select(
        *feed.columns, "_load_ts"
    )


def get_quarantined_rows(
    raw_df: DataFrame, feed: Feed, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the raw rows that fail validation, with all their columns and a `reason`."""
    return get_invalid_rows(raw_df, rules.quarantine_rules(feed))


def get_distinct_session_ids(
    raw_dfs: Mapping[Feed, DataFrame], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the distinct non-null `session_id`s referenced by the given feeds."""
    key_dfs = (
        df.select(rules.compared(feed.session_key).alias("session_id"))
        for feed, df in raw_dfs.items()
    )
    return union_all(key_dfs).dropna().distinct()


def filter_by_session_ids(
    raw_df: DataFrame,
    feed: Feed,
    session_ids_df: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Filter raw rows to the sessions in `session_ids_df`, as returned by `get_distinct_session_ids`."""
    return raw_df.join(
        session_ids_df.toDF("named"),
        rules.compared(feed.session_key) == F.col("named"),
        "left_semi",
    )


def deduplicate_sessions(raw_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the latest accepted raw row for each session."""
    return _deduplicate_feed(raw_df, SESSIONS, rules)


def deduplicate_effects(raw_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the latest accepted raw effect for each session and effect identity.

    By default, effect types are compared as received, so padded and unpadded values stay distinct.
    """
    return _deduplicate_feed(raw_df, EFFECTS, rules)


def deduplicate_as_of(
    raw_df: DataFrame,
    feed: Feed,
    cut_offs: Sequence[Column],
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the latest row per key as of each of `cut_offs`, with the cut-off's index in `cut_off`."""
    return _deduplicate_feed(
        raw_df, feed, rules, partial(latest_per_key_as_of, cut_offs=cut_offs)
    )


def parse_raw_sessions(raw_df: DataFrame) -> DataFrame:
    """Parse and normalise raw session values; all other columns pass through."""
    return raw_df.withColumns(
        {
            "created_at": parse_time("created"),
            "state": F.lower(F.trim("state")),
            "total_usd": parse_amount("total_usd"),
            "number_of_cart_items": parse_integer("number_of_cart_items"),
            "store_integration_id": blank_to_null("store_integration_id"),
            "channel": retail.sales_channel(),
            "_src_load_ts": F.col("_load_ts"),
        }
    )


def customer_sessions(
    raw_df: DataFrame, rules: Rules = DEFAULT_RULES, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Build one cleaned row per session. `carry` lists additional raw columns to pass through."""
    return parse_raw_sessions(deduplicate_sessions(raw_df, rules)).select(
        *CUSTOMER_SESSIONS.columns, *carry
    )


def aggregate_effects(
    deduplicated_df: DataFrame, rules: Rules = DEFAULT_RULES, *extra_aggs: Column
) -> DataFrame:
    """Aggregate the output of `deduplicate_effects` per session, including any `extra_aggs`."""
    discount = F.sum(retail.effect_discount(rules.discount_types, rules.caseless))
    return deduplicated_df.groupBy(F.col("session_fk").alias("session_id")).agg(
        cast_or_fail(discount, MONEY, "discount_amount_usd").alias(
            "discount_amount_usd"
        ),
        F.max(F.trim("effect_type")).alias("representative_effect_type"),
        F.max("_load_ts").alias("_src_load_ts"),
        *extra_aggs,
    )


def effects_summary(raw_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build one discount total per session key in the effects, whether or not the session exists."""
    return aggregate_effects(deduplicate_effects(raw_df, rules), rules)


def compute_session_discounts(raw_df: DataFrame) -> DataFrame:
    """Return the `effects_summary` amounts for sessions that have a discount.

    Other effect types cannot change an amount, so they are filtered out before the shuffle.
    """
    return effects_summary(raw_df.filter(retail.is_discount())).select(
        "session_id", "discount_amount_usd"
    )


def with_metrics(sessions_df: DataFrame) -> DataFrame:
    """Fill null discounts with 0 and add the net revenue and discount depth columns."""
    return sessions_df.withColumns(
        {
            "discount_amount_usd": F.zeroifnull("discount_amount_usd"),
            "net_revenue": retail.net_revenue(),
            "discount_depth": retail.discount_depth(),
        }
    )


def join_discounts(
    sessions_df: DataFrame, summary_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join cleaned sessions to the effects summary; extra columns follow the reporting columns."""
    joined_df = (
        _join_discounts_with_metrics(
            sessions_df,
            summary_df.withColumnRenamed("_src_load_ts", "_effects_load_ts"),
            how,
        )
        .withColumn("_src_load_ts", F.coalesce("_effects_load_ts", "_src_load_ts"))
        .drop("representative_effect_type", "_effects_load_ts")
    )
    schema_columns = SESSIONS_WITH_DISCOUNTS.columns
    return joined_df.select(
        *schema_columns,
        *(name for name in joined_df.columns if name not in schema_columns),
    )


def sessions_with_discounts(
    raw_sessions_df: DataFrame, raw_effects_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the reporting table. Both sides of the join are already partitioned by session."""
    return join_discounts(
        customer_sessions(raw_sessions_df, rules),
        effects_summary(raw_effects_df, rules),
    )


def with_discounts(sessions_df: DataFrame, raw_effects_df: DataFrame) -> DataFrame:
    """Add discounts and metrics to cleaned sessions, using a cheaper plan that omits `_src_load_ts`."""
    return _join_discounts_with_metrics(
        sessions_df.drop("_src_load_ts"),
        compute_session_discounts(raw_effects_df),
        "left",
    )


def effect_details(raw_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the latest parsed row for each `effect_id`, with its silver `session_id`."""
    valid_df = get_valid_rows(raw_df, DETAIL_QUARANTINE_RULES).select(
        *EFFECTS.columns, "_load_ts"
    )
    parsed_df = latest_per_key(valid_df, ["effect_id"], "_load_ts").withColumns(
        {
            "session_id": rules.compared("session_fk"),
            "created_at": parse_time("created_ts"),
            "effect_type": blank_to_null("effect_type"),
            "name": blank_to_null("name"),
            "discount_usd": retail.effect_discount(
                rules.discount_types, rules.caseless
            ),
            "_src_load_ts": F.col("_load_ts"),
        }
    )
    return parsed_df.select(EFFECT_DETAILS.columns)


def _join_discounts_with_metrics(
    sessions_df: DataFrame, discounts_df: DataFrame, how: str
) -> DataFrame:
    """Join discounts to sessions and add the derived metrics.

    Both sides grow with the data, so the merge hint prevents a broadcast based on a low size estimate.
    """
    return with_metrics(sessions_df.join(discounts_df.hint("merge"), "session_id", how))


def _deduplicate_feed(
    raw_df: DataFrame,
    feed: Feed,
    rules: Rules,
    deduplicate_fn: Callable[..., DataFrame] = latest_per_key,
) -> DataFrame:
    """Return the latest accepted row per key. Ties are broken on the original, unnormalised values."""
    accepted_df = get_accepted_rows(raw_df, feed, rules)
    keys = rules.key(feed)
    if not rules.caseless:
        return deduplicate_fn(accepted_df, keys, "_load_ts")
    collation_keys = {f"folded_{name}": collation_key(name) for name in keys}
    latest_df = deduplicate_fn(
        accepted_df.withColumns(collation_keys), list(collation_keys), "_load_ts"
    )
    return latest_df.withColumn(
        feed.session_key, F.col(f"folded_{feed.session_key}")
    ).drop(*collation_keys)
