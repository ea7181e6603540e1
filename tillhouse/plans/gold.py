"""Gold layer: a star schema with date and store dimensions and an order fact for one reporting period.

Each table is defined once in SQL and exposed both as a catalog view and as a DataFrame.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import total
from tillhouse.functions.retail import ONLINE_STORE, STORE_KEY_SQL, if_closed, is_closed
from tillhouse.functions.times import date_key_sql
from tillhouse.period import DEFAULT_PERIOD, Period
from tillhouse.plans.warehouse import Warehouse
from tillhouse.storage.store import Snapshot
from tillhouse.storage.table import DAY_INDEX, SLICE

SOURCE_TABLE = "silver.sessions_with_discounts_by_day"
VIEWS = ("gold.dim_date", "gold.dim_store", "gold.fact_orders")
KPI_COUNTS = ("order_count", "closed_count")
KPI_AMOUNTS = ("gmv", "discount", "net")


def build_gold(warehouse: Warehouse, period: Period | None = None) -> None:
    """Create the three gold views. They are not materialized, so they reflect later silver loads.

    `period` is persisted in the warehouse so another Spark session can recreate the views without it.
    The store dimension and order fact both read the reporting table, which holds every cleaned session,
    so they switch to a new load atomically.
    """
    stored_period = get_stored_period(warehouse.gold.snapshot())
    period = period or stored_period
    if period != stored_period:
        with warehouse.gold.publishing() as draft:
            draft.notes["period"] = [period.start.isoformat(), period.end.isoformat()]
    source = _in_period_sql(warehouse.name(SOURCE_TABLE), period, is_indexed=True)
    queries = (_dim_date_sql(period), _dim_store_sql(source), _fact_orders_sql(source))
    warehouse.define_views(dict(zip(VIEWS, queries)))


def build_dim_date(spark: SparkSession, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Build the date dimension, with one row per day of the period."""
    return spark.sql(_dim_date_sql(period))


def build_dim_store(
    sessions_df: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Build the store dimension from the period's cleaned sessions, including the synthetic online store."""
    source = _in_period_sql("{rows}", period, DAY_INDEX in sessions_df.columns)
    return sessions_df.sparkSession.sql(_dim_store_sql(source), rows=sessions_df)


def fact_orders(
    reporting_df: DataFrame,
    period: Period = DEFAULT_PERIOD,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Return one row per session created in the period, in any state, passing through the `carry` columns."""
    source = _in_period_sql("{rows}", period, DAY_INDEX in reporting_df.columns)
    return reporting_df.sparkSession.sql(
        _fact_orders_sql(source, carry), rows=reporting_df
    )


def compute_kpis(fact_df: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute the headline KPIs, overall or per group.

    `discount` covers sessions in every state while `gmv` and `net` cover closed sessions only, so gmv minus
    discount does not equal net; `reports.kpis.compute_kpi_bridge` reconciles the difference.
    """
    return fact_df.groupBy(*group_cols).agg(
        F.count("*").alias("order_count"),
        F.count_if(is_closed()).alias("closed_count"),
        total(if_closed("total_usd")).alias("gmv"),
        total("discount_amount_usd").alias("discount"),
        total(if_closed("net_revenue")).alias("net"),
    )


def kpi_rollup_aggregates() -> list[Column]:
    """Return aggregate expressions that roll up `compute_kpis` output to a coarser grain."""
    counts = [F.zeroifnull(F.sum(name)).alias(name) for name in KPI_COUNTS]
    return counts + [total(name).alias(name) for name in KPI_AMOUNTS]


def get_stored_period(snapshot: Snapshot) -> Period:
    """Return the reporting period stored in a gold snapshot, or the default if there is none."""
    bounds = snapshot.notes.get("period")
    return Period(*map(date.fromisoformat, bounds)) if bounds else DEFAULT_PERIOD


def _dim_date_sql(period: Period) -> str:
    return f"""
        SELECT {date_key_sql("full_date")} AS date_key, full_date,
               year(full_date) AS year, quarter(full_date) AS quarter, month(full_date) AS month,
               date_format(full_date, 'MMMM') AS month_name, day(full_date) AS day_of_month
        FROM explode({period.days()}) AS days(full_date)
    """


def _in_period_sql(table: str, period: Period, is_indexed: bool) -> str:
    """Build a subquery for sessions created in the period, pruning month partitions if the table is indexed."""
    partition_filter = f"{SLICE} BETWEEN {period.months[0]} AND {period.months[-1]}"
    condition = (
        f"{partition_filter} AND {period.covers_day(DAY_INDEX)}"
        if is_indexed
        else period.covers("created_at")
    )
    return f"(SELECT * FROM {table} WHERE {condition})"


def _dim_store_sql(source: str) -> str:
    return f"""
        SELECT store_key AS store_integration_id, store_key = '{ONLINE_STORE}' AS is_online
        FROM (SELECT {STORE_KEY_SQL} AS store_key FROM {source})
        WHERE store_key IS NOT NULL
        GROUP BY store_key
    """


def _fact_orders_sql(source: str, carry: tuple[str, ...] = ()) -> str:
    measures = ("total_usd", "discount_amount_usd", "net_revenue", "discount_depth")
    return f"""
        SELECT {date_key_sql("created_at")} AS date_key, {STORE_KEY_SQL} AS store_integration_id,
               channel, state, number_of_cart_items AS items, {", ".join(measures + carry)}
        FROM {source}
    """
