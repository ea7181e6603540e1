"""CLI subcommand handlers. Each takes a SparkSession and parsed options; its docstring is used as the help text."""

import inspect
from argparse import Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.maintenance import queries as maintenance_queries
from tillhouse.maintenance.backfill import backfill_periods
from tillhouse.maintenance.export import export_star_schema
from tillhouse.maintenance.nightly import run_nightly, update_silver
from tillhouse.maintenance.removal import erase_customers, roll_back_loads
from tillhouse.models import queries as model_queries
from tillhouse.plans import gold
from tillhouse.plans import queries as layer_queries
from tillhouse.plans.bronze import ingest_new_files, get_rejected_files
from tillhouse.plans.delivery import Delivery
from tillhouse.plans.full_run import CHECK_TABLES, run_checks, run_warehouse
from tillhouse.plans.layers import PERIOD_SETTING
from tillhouse.plans.silver import DEFAULT_RULES, Rules
from tillhouse.plans.silver_load import compute_control_totals
from tillhouse.plans.warehouse import Warehouse
from tillhouse.quality import queries as quality_queries
from tillhouse.quality.published import run_published_report
from tillhouse.reports import queries as report_queries
from tillhouse.schemas import FEEDS, Feed
from tillhouse.session import with_settings
from tillhouse.storage.space import Unused
from tillhouse.streaming import queries as streaming_queries

_QUERY_MODULES = (
    layer_queries,
    quality_queries,
    maintenance_queries,
    report_queries,
    model_queries,
    streaming_queries,
)


def run(spark: SparkSession, options: Namespace) -> None:
    """Reload every layer from CSV files, then run all checks."""
    warehouse = Warehouse(spark, options.warehouse, options.prefix)
    rules = _build_rules(options) or DEFAULT_RULES
    steps_df = run_warehouse(
        _get_feed_paths(options),
        warehouse,
        options.load_time,
        options.period,
        rules,
        options.resume,
    )
    steps_df.show(truncate=False)
    _print_rejected_files(warehouse)


def nightly(spark: SparkSession, options: Namespace) -> None:
    """Ingest a staged delivery into bronze and merge it into silver."""
    staged_dfs = {
        feed: spark.read.schema(feed.stage.ddl).parquet(path)
        for feed, path in _get_feed_paths(options).items()
    }
    delivery = Delivery(staged_dfs, options.load_time)
    silver_snapshot = run_nightly(
        _open_warehouse(spark, options),
        delivery,
        _build_rules(options),
        check_layers=not options.skip_checks,
    )
    compute_control_totals(silver_snapshot).show(truncate=False)


def ingest(spark: SparkSession, options: Namespace) -> None:
    """Ingest CSV files added or corrected since the last run and merge them into silver."""
    warehouse = _open_warehouse(spark, options)
    ingest_new_files(warehouse.bronze, _get_feed_paths(options))
    compute_control_totals(update_silver(warehouse, _build_rules(options))).show(
        truncate=False
    )
    _print_rejected_files(warehouse)


def withdraw(spark: SparkSession, options: Namespace) -> None:
    """Roll back the bronze and silver loads for the given dates."""
    compute_control_totals(
        roll_back_loads(_open_warehouse(spark, options), options.nights)
    ).show(truncate=False)


def erase(spark: SparkSession, options: Namespace) -> None:
    """Erase customers from all tables, and list the replaced folders that must still be removed."""
    _print_folders(
        erase_customers(
            _open_warehouse(spark, options), spark.read.parquet(options.requests)
        )
    )


def unused(spark: SparkSession, options: Namespace) -> None:
    """List the size in bytes and path of each unused folder left by overwritten or aborted loads."""
    _print_folders(Warehouse(spark, options.warehouse, options.prefix).unused_folders())


def report(spark: SparkSession, options: Namespace) -> None:
    """Run a report against the published tables visible to downstream consumers."""
    _write_or_show(
        run_published_report(spark, options.warehouse, options.name), options
    )


def check(spark: SparkSession, options: Namespace) -> None:
    """Run data quality checks on all three layers, then save and print the results."""
    results = run_checks(_open_warehouse(spark, options))
    for table in CHECK_TABLES:
        print(table.name)
        results.read(table).show(truncate=False, vertical=True)


def sql(spark: SparkSession, options: Namespace) -> None:
    """Run Spark SQL over the bronze, silver and gold tables."""
    _open_warehouse(spark, options)
    _write_or_show(spark.sql(options.statement), options)


def export(spark: SparkSession, options: Namespace) -> None:
    """Export the star schema as monthly CSV extracts and print the output path."""
    print(
        export_star_schema(
            options.target,
            *_open_warehouse(spark, options).tables(*gold.VIEWS).values(),
        )
    )


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill the star schema for the given periods, each of which can be rebuilt independently."""
    source_df = _open_warehouse(spark, options).table(gold.SOURCE_TABLE)
    backfill_periods(source_df, options.target, options.periods, options.rebuild).show(
        len(options.periods)
    )


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a built-in load, check, report, model or streaming job against a directory of tables."""
    with with_settings(
        spark, {PERIOD_SETTING: str(options.period)} if options.period else {}
    ):
        _write_or_show(discover_queries()[options.name](spark, options.tables), options)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in each package's `queries` module, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _open_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    warehouse = Warehouse(spark, options.warehouse, options.prefix)
    gold.build_gold(warehouse, options.period)
    return warehouse


def _get_feed_paths(options: Namespace) -> dict[Feed, str]:
    return {feed: getattr(options, feed.name) for feed in FEEDS}


def _build_rules(options: Namespace) -> Rules | None:
    """Build silver rules from the CLI options, or return None if they match the defaults."""
    dedup_key = "effect_id" if options.every_effect else "effect_type"
    rules = Rules(
        effect_identity=(dedup_key,), caseless=options.caseless, strict=options.strict
    )
    return None if rules == DEFAULT_RULES else rules


def _print_rejected_files(warehouse: Warehouse) -> None:
    for file in (
        get_rejected_files(warehouse.bronze.snapshot())
        .select("file_path", "reason")
        .distinct()
        .toLocalIterator()
    ):
        print(f"Refused ({file.reason}): {file.file_path}")


def _print_folders(folders: list[Unused]) -> None:
    for folder in folders:
        print(f"{folder.bytes}\t{folder.path}")


def _write_or_show(result_df: DataFrame, options: Namespace) -> None:
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=False)
