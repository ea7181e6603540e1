"""KPI reports by month, day and store, including point-in-time restatements.

`month` is the month of the year, so the monthly reports require a fact table spanning at most one year.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import TOTAL_TYPE, sum_or_zero
from tillhouse.functions.parsing import add_pushdown_barrier
from tillhouse.functions.retail import (
    STORE_COL,
    explode_channels,
    effect_discount,
    is_discount,
)
from tillhouse.functions.times import month_from_key, timestamp_literal
from tillhouse.period import DEFAULT_PERIOD, Period
from tillhouse.plans import silver
from tillhouse.plans.gold import (
    KPI_AMOUNTS,
    KPI_COUNTS,
    fact_orders,
    compute_kpis,
    kpi_rollup_aggregates,
)
from tillhouse.plans.silver import DEFAULT_RULES, Rules
from tillhouse.schemas import EFFECTS, SESSIONS

# The SQL expression summed for each KPI bridge column.
_BRIDGE_MEASURES = {
    "gmv": "if(state = 'closed', total_usd, NULL)",
    "discount": "discount_amount_usd",
    "discount_not_closed": "if(state = 'closed', NULL, discount_amount_usd)",
    "discount_without_total": "if(state = 'closed' AND total_usd IS NULL, discount_amount_usd, NULL)",
    "discount_realised": "if(state = 'closed' AND total_usd IS NOT NULL, discount_amount_usd, NULL)",
    "net": "net_revenue",
}


def compute_kpi_bridge(fact: DataFrame) -> DataFrame:
    """Bridge monthly GMV to net revenue, splitting discounts into the part that reduced it and the two that did not."""
    aggregates = (
        sum_or_zero(F.expr(expression)).alias(name)
        for name, expression in _BRIDGE_MEASURES.items()
    )
    return fact.groupBy(month_from_key().alias("month")).agg(*aggregates)


def compute_kpi_cube(fact: DataFrame) -> DataFrame:
    """Compute KPIs for every grouping set of month, channel and store; `total_level` is the grouping ID bitmask.

    The fact table is pre-aggregated to the cube's finest grain to avoid expanding each fact row eightfold.
    """
    dimensions = ["month", "channel", STORE_COL]
    base_kpis = compute_kpis(fact.withColumn("month", month_from_key()), *dimensions)
    cube = base_kpis.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("total_level"), *kpi_rollup_aggregates()
    )
    return cube.select("total_level", *dimensions, *KPI_COUNTS, *KPI_AMOUNTS)


def compute_daily_kpis(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Compute KPIs for every calendar day and channel, with cumulative and rolling seven-day net revenue.

    The fact table is aggregated by day first, so window size depends on the number of days rather than orders.
    """
    date_spine = dim_date.select("date_key", "full_date", explode_channels())
    daily_totals = date_spine.join(
        compute_kpis(fact, "date_key", "channel"), ["date_key", "channel"], "left"
    ).fillna(0)
    channel_window = Window.partitionBy("channel").orderBy("full_date")
    return daily_totals.select(
        "full_date",
        "channel",
        *KPI_COUNTS,
        *KPI_AMOUNTS,
        F.sum("net").over(channel_window).alias("net_to_date"),
        F.sum("net").over(channel_window.rowsBetween(-6, 0)).alias("net_7d"),
    )


def get_month_end_close_dates(period: Period) -> list[date]:
    """Return the close date (the 2nd of the following month) for each month in `period` and the month after it."""
    first_month, last_month = (
        12 * day.year + day.month for day in (period.start, period.last_day)
    )
    return [
        date(month // 12, month % 12 + 1, 2)
        for month in range(first_month, last_month + 2)
    ]


def compute_restated_kpis(
    raw_sessions: DataFrame,
    raw_effects: DataFrame,
    close_dates: Sequence[date],
    period: Period = DEFAULT_PERIOD,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute monthly KPIs from the raw rows loaded before each close date, with the change in net revenue.

    Bronze is scanned and shuffled only once for all close dates.
    """
    close_dates = sorted(close_dates)
    cut_offs = [timestamp_literal(day) for day in close_dates]
    sessions = (
        silver.parse_raw_sessions(
            silver.deduplicate_as_of(raw_sessions, SESSIONS, cut_offs, rules)
        )
        .join(_discounts_as_of(raw_effects, cut_offs, rules), "session_id", "left")
        .withColumn("discount_amount_usd", F.get("discounts", "cut_off"))
    )
    fact = fact_orders(
        add_pushdown_barrier(silver.with_metrics(sessions), "created_at"),
        period,
        carry=("cut_off",),
    )
    previous_net = F.max("net").over(
        Window.partitionBy("month").orderBy("cut_off").rangeBetween(-1, -1)
    )
    return compute_kpis(fact, "cut_off", month_from_key().alias("month")).select(
        F.get(F.lit(close_dates), "cut_off").alias("as_of"),
        "month",
        *KPI_COUNTS,
        *KPI_AMOUNTS,
        (F.col("net") - previous_net).cast(TOTAL_TYPE).alias("net_change"),
    )


def _discounts_as_of(
    raw_effects: DataFrame, cut_offs: list[Column], rules: Rules
) -> DataFrame:
    """Return a `discounts` array per session, holding its total discount as of each cut-off."""
    if "effect_type" in rules.effect_identity:
        # The deduplication key includes the type, so other types cannot supersede a discount and need not be shuffled.
        raw_effects = raw_effects.filter(
            is_discount(rules.discount_types, rules.caseless)
        )
    deduplicated = silver.deduplicate_as_of(raw_effects, EFFECTS, cut_offs, rules)
    discount = effect_discount(rules.discount_types, rules.caseless)
    discount_totals = (
        F.sum(F.when(F.col("cut_off") == index, discount))
        for index in range(len(cut_offs))
    )
    return deduplicated.groupBy(F.col("session_fk").alias("session_id")).agg(
        F.array(*discount_totals).alias("discounts")
    )
