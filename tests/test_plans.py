"""Test the physical plan properties that the jobs rely on to scale."""

import re
from datetime import date
from functools import partial
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from tests.comparison import get_physical_plan
from tests.rows import make_effect, report
from tests.warehouses import delivery
from tillhouse.maintenance.nightly import update_silver
from tillhouse.period import Period
from tillhouse.plans import gold, silver
from tillhouse.plans.bronze import ingest_delivery
from tillhouse.plans.layers import Layers
from tillhouse.plans.silver_load import load_silver
from tillhouse.plans.warehouse import Warehouse
from tillhouse.quality.bronze import check_bronze
from tillhouse.quality.intake import compute_delivery_impact
from tillhouse.reports.queries import kpi_restatement
from tillhouse.schemas import EFFECTS, SESSIONS


@pytest.fixture
def data(spark, configure, awkward_folder):
    """Return the edge-case tables with automatic broadcast joins disabled, so they are planned like large tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    return Layers(spark, awkward_folder)


def get_shuffle_inputs(plan: str) -> list[str]:
    """Return the child operator of each Exchange in the plan."""
    return re.findall(r"Exchange .*\n(.*)", plan)


def make_raw_history(spark, days: int, effects_per_session: int = 1) -> dict:
    """Generate raw feeds with 100 sessions per day for the last `days` days of 2024; the newest have the lowest IDs."""

    def make_feed_df(feed, template: dict, rows_per_session: int):
        day = F.expr(
            f"date_sub(DATE '2024-12-31', int(id div {100 * rows_per_session}))"
        )
        overrides = {
            feed.session_key: F.expr(f"id div {rows_per_session}"),
            "created": day,
            "_load_ts": day,
        }
        columns = {
            name: F.lit(template.get(name)) for name in feed.raw.columns
        } | overrides
        columns["effect_type"] = F.expr(f"id % {rows_per_session}")
        return feed.raw.conform(
            spark.range(days * 100 * rows_per_session, numPartitions=4).withColumns(
                columns
            )
        )

    return {
        SESSIONS: make_feed_df(SESSIONS, report(), 1),
        EFFECTS: make_feed_df(EFFECTS, make_effect(), effects_per_session),
    }


def count_shuffled_and_written_rows(spark, action) -> tuple[int, int]:
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, sc.statusTracker().getJobIdsForGroup(job_group)
    )
    # Spark evicts skipped stages from the status store first, so their info may be missing.
    stage_ids = filter(
        sc.statusTracker().getStageInfo,
        {stage_id for job in jobs for stage_id in job.stageIds},
    )
    stages = [
        sc._jsc.sc().statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    ]
    return sum(stage.shuffleWriteRecords() for stage in stages), sum(
        stage.outputRecords() for stage in stages
    )


def test_reporting_table_shuffles_only_partial_aggregates_with_no_join_shuffle(data):
    shuffle_inputs = get_shuffle_inputs(
        get_physical_plan(silver.sessions_with_discounts(data.sessions, data.effects))
    )
    assert len(shuffle_inputs) == 3
    assert all("partial_" in operator for operator in shuffle_inputs)


def test_date_filter_does_not_reparse_timestamps(data):
    unfiltered_plan = get_physical_plan(silver.customer_sessions(data.sessions))
    assert (
        get_physical_plan(data.fact()).count("regexp_extract")
        == unfiltered_plan.count("regexp_extract")
        > 0
    )


def test_gold_view_prunes_partitions_and_columns(spark, warehouse, tmp_path):
    load_silver(warehouse.silver, *make_raw_history(spark, 200).values())
    gold.build_gold(warehouse, Period(date(2024, 10, 1), date(2024, 11, 1)))

    revenue_df = warehouse.table("gold.fact_orders").select("net_revenue")
    assert len(revenue_df.collect()) == 3100
    scans = revenue_df._jdf.queryExecution().executedPlan().collectLeaves()
    file_count, row_count = (
        scans.head().metrics().apply(name).value()
        for name in ("numFiles", "numOutputRows")
    )
    assert (scans.size(), file_count, row_count) == (
        1,
        len(list(tmp_path.rglob("slice=202410/*.parquet"))),
        3100,
    )
    assert "session_id" not in get_physical_plan(revenue_df, "formatted")


def test_merge_shuffle_and_write_counts_do_not_grow_with_history(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    keys = [str(i) for i in range(-20, 20)]

    def measure_merge_cost(days: int) -> tuple[int, int]:
        warehouse = Warehouse.temporary(spark)
        warehouse.bronze.replace_all(
            {feed.raw: df for feed, df in make_raw_history(spark, days).items()}
        )
        update_silver(warehouse)
        batch = delivery(
            spark,
            1,
            [report(key) for key in keys],
            [make_effect(key, effect_type="0") for key in keys],
        )
        ingest_delivery(warehouse.bronze, batch)
        return count_shuffled_and_written_rows(spark, partial(update_silver, warehouse))

    shuffled_count, written_count = measure_merge_cost(40)
    assert 0 < shuffled_count < 20 * len(keys)
    assert measure_merge_cost(400) == (shuffled_count, written_count)


def test_delivery_impact_ranks_only_affected_session_rows(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    raw_dfs = make_raw_history(spark, 10, effects_per_session=20)
    batch = delivery(spark, 1, [report("1")], [make_effect("2")])
    shuffled_count, _ = count_shuffled_and_written_rows(
        spark, lambda: compute_delivery_impact(raw_dfs, batch).collect()
    )
    assert shuffled_count < 1.2 * raw_dfs[SESSIONS].count()


def test_bronze_checks_scan_each_table_once(data):
    plan = get_physical_plan(check_bronze(data.sessions, data.effects))
    assert plan.count("FileScan") == 2
    assert "Join" not in plan


def test_kpi_restatement_scans_each_table_once(data):
    assert (
        get_physical_plan(kpi_restatement(data.spark, data.folder)).count("FileScan")
        == 2
    )
