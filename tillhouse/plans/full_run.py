"""End-to-end warehouse pipeline: load CSV files through bronze, silver and gold, then run the quality checks."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from tillhouse.functions.times import load_time
from tillhouse.period import Period
from tillhouse.plans import gold
from tillhouse.plans.bronze import is_loaded, load_bronze
from tillhouse.plans.layers import PublishedLayers
from tillhouse.plans.silver import DEFAULT_RULES, Rules
from tillhouse.plans.silver_load import load_silver
from tillhouse.plans.steps import StepLog
from tillhouse.plans.warehouse import Warehouse
from tillhouse.quality.bronze import check_bronze
from tillhouse.quality.gold import check_gold
from tillhouse.quality.silver import check_silver
from tillhouse.schemas import EFFECTS, SESSIONS, Feed
from tillhouse.storage.store import Snapshot
from tillhouse.storage.table import Table

BRONZE_CHECKS = Table("bronze_checks")
SILVER_CHECKS = Table("silver_checks")
GOLD_CHECKS = Table("gold_checks")
CHECK_TABLES = (BRONZE_CHECKS, SILVER_CHECKS, GOLD_CHECKS)
RUN_STEPS = Table("run_steps")


def run_warehouse(
    source_paths: Mapping[Feed, str],
    warehouse: Warehouse,
    load_ts: datetime | None = None,
    period: Period | None = None,
    rules: Rules = DEFAULT_RULES,
    resume: bool = False,
    log: StepLog | None = None,
) -> DataFrame:
    """Reload every layer of `warehouse` from the CSV files in `source_paths` and return the step log.

    Each layer is published atomically, so an interrupted run can safely be rerun. With `resume`, the
    bronze load is skipped if these paths were already loaded at this load timestamp. Gold covers `period`,
    which defaults to the stored period. Check results and the step log are written to the audit store.
    """
    load_ts = load_time(load_ts)
    log = log or StepLog()
    with log.step("total"):
        bronze = warehouse.bronze.snapshot()
        if not (resume and is_loaded(bronze, source_paths, load_ts)):
            bronze = load_bronze(
                warehouse.bronze, source_paths, load_ts, rules.strict, log
            )
        load_silver(
            warehouse.silver,
            bronze.read(SESSIONS.raw),
            bronze.read(EFFECTS.raw),
            rules,
            log,
        )
        with log.step("gold.fact_orders") as step:
            gold.build_gold(warehouse, period)
            step.row_count = (
                PublishedLayers(warehouse.spark, warehouse.root).fact().count()
            )
        with log.step("checks"):
            run_checks(warehouse)
    return warehouse.audit.replace(RUN_STEPS, log.to_frame(warehouse.spark))


def run_checks(warehouse: Warehouse) -> Snapshot:
    """Run quality checks on the three published layers and write one row per layer to the audit store."""
    bronze = warehouse.bronze.snapshot()
    sessions_df = bronze.read(SESSIONS.raw)
    effects_df = bronze.read(EFFECTS.raw)
    layers = PublishedLayers(warehouse.spark, warehouse.root)
    return warehouse.audit.replace_all(
        {
            BRONZE_CHECKS: check_bronze(sessions_df, effects_df),
            SILVER_CHECKS: check_silver(layers.published_silver, sessions_df),
            GOLD_CHECKS: check_gold(*layers.star()),
        }
    )
