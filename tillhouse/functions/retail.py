"""Shared business rules for channels, stores, discounts and order metrics."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.money import cast_or_fail
from tillhouse.functions.parsing import blank_to_null, parse_amount
from tillhouse.schemas import MONEY, RATIO

CUSTOMER_COL = "customer_profile_fk"
STORE_COL = "store_integration_id"

# Effect types whose value is a monetary discount on the cart.
DISCOUNT_TYPES = ("setDiscountPerItem", "setDiscountPerAdditionalCost")

ONLINE = "Online"
OFFLINE = "Offline"
CHANNELS = (ONLINE, OFFLINE)
# Maps keywords in the feed's free-text channel field to channels. The first match takes precedence.
CHANNEL_KEYWORDS = {"store": OFFLINE, "ecom": ONLINE}

# Synthetic store key for online sessions that have no store ID.
ONLINE_STORE = "ONLINE"
STORE_KEY_SQL = (
    f"coalesce(store_integration_id, if(channel = '{ONLINE}', '{ONLINE_STORE}', NULL))"
)


def sales_channel() -> Column:
    """Derive a raw session's channel from keywords, defaulting to offline if it has a store ID, else online."""
    channel_text = F.lower("channel")
    keyword_matches = [
        F.when(channel_text.contains(keyword), channel)
        for keyword, channel in CHANNEL_KEYWORDS.items()
    ]
    fallback = F.when(blank_to_null("store_integration_id").isNull(), ONLINE).otherwise(
        OFFLINE
    )
    return F.coalesce(*keyword_matches, fallback)


def explode_channels() -> Column:
    """Explode each row into one row per channel."""
    return F.explode(F.lit(list(CHANNELS))).alias("channel")


def store_key() -> Column:
    """Return a cleaned session's reporting store key, or null if it is offline and has no store ID."""
    return F.expr(STORE_KEY_SQL)


def is_closed() -> Column:
    """Return whether a cleaned session became an order, or null if its state is unknown."""
    return F.expr("state = 'closed'")


def if_closed(column: str) -> Column:
    return F.when(is_closed(), F.col(column))


def is_discount(
    types: Sequence[str] = DISCOUNT_TYPES, ignore_case: bool = False
) -> Column:
    """Return whether a raw effect's trimmed type is one of `types`."""
    if ignore_case:
        return F.lower(F.trim("effect_type")).isin([name.lower() for name in types])
    return F.trim("effect_type").isin(list(types))


def effect_discount(
    types: Sequence[str] = DISCOUNT_TYPES, ignore_case: bool = False
) -> Column:
    """Return a raw effect's discount amount, or 0 for other effect types and unparsable values."""
    return F.coalesce(
        F.when(is_discount(types, ignore_case), parse_amount("value")), F.lit(0)
    )


def net_revenue() -> Column:
    """Return the order total minus its discount, or null for sessions that are not closed."""
    net_amount = F.expr("total_usd - coalesce(discount_amount_usd, 0)")
    return F.when(is_closed(), cast_or_fail(net_amount, MONEY, "net_revenue"))


def discount_depth() -> Column:
    """Return the ratio of discount to order total, or null unless the session closed with a positive total."""
    ratio = F.expr("try_divide(coalesce(discount_amount_usd, 0), total_usd)")
    return F.when(
        is_closed() & F.expr("total_usd > 0"),
        cast_or_fail(ratio, RATIO, "discount_depth"),
    )
