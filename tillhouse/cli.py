"""The command line: one subcommand per job. `commands` holds what each of them does."""

import logging
from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from tillhouse import commands
from tillhouse.operators.constraints import ConstraintViolation
from tillhouse.period import Period
from tillhouse.quality.published import REPORTS
from tillhouse.session import build_session

logger = logging.getLogger("tillhouse")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command. The exit status is 1 if a load was stopped for breaking a constraint."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    # Spark warns of every glob path with a stack trace, which would bury the report.
    spark = spark or build_session(
        settings={"spark.log.level": "ERROR", **dict(options.conf)}
    )
    try:
        options.command(spark, options)
    except ConstraintViolation as violation:
        logger.error("the load was stopped, and silver is as it was: %s", violation)
        return 1
    return 0


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tillhouse", description="A retail warehouse in three layers, on Spark."
    )
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting, as KEY=VALUE",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable, *shared: ArgumentParser) -> ArgumentParser:
        summary = command.__doc__
        subparser = subparsers.add_parser(
            command.__name__, help=summary, description=summary, parents=shared
        )
        subparser.set_defaults(command=command)
        return subparser

    warehouse = _build_warehouse_parser()
    run = add(commands.run, warehouse, _build_load_parser("a CSV file, folder or glob"))
    run.add_argument(
        "--resume",
        action="store_true",
        help="keep bronze if it holds this source and load time",
    )
    nightly = add(
        commands.nightly, warehouse, _build_load_parser("the staged Parquet table")
    )
    nightly.add_argument(
        "--skip-checks",
        action="store_true",
        help="leave out the checks that read all history",
    )
    for timed in (run, nightly):
        timed.add_argument(
            "--load-time",
            type=datetime.fromisoformat,
            help="in UTC; by default the present",
        )
    add(
        commands.ingest,
        warehouse,
        _build_load_parser("the folder in which CSV files appear"),
    )
    add(commands.withdraw, warehouse).add_argument(
        "nights", nargs="+", type=date.fromisoformat
    )
    add(commands.erase, warehouse).add_argument(
        "requests", help="a Parquet table with customer_profile_fk"
    )
    add(commands.unused, warehouse)
    add(commands.check, warehouse)
    add(commands.sql, warehouse, _build_output_parser()).add_argument("statement")
    add(commands.export, warehouse).add_argument(
        "--target", required=True, help="the folder of the exports"
    )

    report = add(commands.report, _build_output_parser())
    report.add_argument("name", choices=REPORTS)
    report.add_argument(
        "--warehouse", required=True, help="the folder of the warehouse"
    )

    backfill = add(commands.backfill, warehouse)
    backfill.add_argument("periods", nargs="+", type=parse_period)
    backfill.add_argument(
        "--target", required=True, help="the folder of the stored star schemas"
    )
    backfill.add_argument(
        "--rebuild", action="store_true", help="replace periods that are stored already"
    )

    query = add(commands.query, _build_output_parser())
    query.add_argument(
        "name",
        choices=commands.discover_queries(),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query.add_argument(
        "--tables", required=True, help="a folder of Parquet tables, or a warehouse"
    )
    query.add_argument(
        "--period",
        type=parse_period,
        help="the days that a report or model covers, for this run only",
    )
    return parser


def parse_period(text: str) -> Period:
    try:
        return Period.parse(text)
    except ValueError as error:
        raise ArgumentTypeError(
            f"expected a period like 2025Q1 or 2025-01-01/2025-02-01: {error}"
        ) from error


def _setting(text: str) -> tuple[str, str]:
    key, equals, value = text.partition("=")
    if not equals:
        raise ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _build_warehouse_parser() -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    options.add_argument(
        "--warehouse", required=True, help="the folder of the warehouse"
    )
    options.add_argument(
        "--prefix",
        default="",
        help="put before the catalog names bronze, silver and gold",
    )
    options.add_argument(
        "--period",
        type=parse_period,
        help="the days that gold shows from now on, such as 2025Q1",
    )
    return options


def _build_load_parser(source: str) -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    options.add_argument(
        "--sessions", required=True, help=f"the session feed: {source}"
    )
    options.add_argument("--effects", required=True, help=f"the effect feed: {source}")
    options.add_argument(
        "--strict",
        action="store_true",
        help="abort on a bad row instead of quarantining it",
    )
    options.add_argument(
        "--caseless",
        action="store_true",
        help="ignore case and trailing spaces in keys and types",
    )
    options.add_argument(
        "--every-effect",
        action="store_true",
        help="count all discounts, not one per type",
    )
    return options


def _build_output_parser() -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    options.add_argument(
        "--output",
        help="a new folder for the whole result as Parquet; else a preview is printed",
    )
    return options
