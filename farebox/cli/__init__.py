"""Command-line interface. Each command is a function in this package whose keyword-only parameters become options."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from farebox.cli import checks, loading, streams, tables, warehouse
from farebox.cli.options import add_command, to_kebab_case, setting
from farebox.errors import DataError, UsageError
from farebox.names import get_public_functions
from farebox.plans import Plan, discover_plans
from farebox.session import build_session

MAX_DISPLAY_ROWS = 50


def get_commands() -> dict[str, Callable]:
    """Return the command functions, keyed by CLI command name."""
    modules = (loading, warehouse, tables, checks, streams)
    return {
        to_kebab_case(name): command
        for module in modules
        for name, command in get_public_functions(module).items()
    }


def make_parser() -> argparse.ArgumentParser:
    """Build the top-level argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="farebox", description="Jobs of the taxi-trip warehouse."
    )
    parser.add_argument(
        "--cores",
        type=int,
        help="run on this many local cores instead of the configured master",
    )
    parser.add_argument(
        "--conf",
        type=setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting; repeatable",
    )
    parser.add_argument(
        "--metastore",
        choices=("hive", "in-memory"),
        default="hive",
        help="where table names are kept; in memory they last for one command (default: hive)",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command", dest="title")
    _add_plan_commands(subparsers)
    for name, command in get_commands().items():
        add_command(subparsers, name, command)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and show the first rows of its result. Return 1 for data errors and 2 for usage errors."""
    options = vars(make_parser().parse_args(argv))
    spark_conf = {
        "spark.sql.catalogImplementation": options.pop("metastore"),
        **dict(options.pop("conf")),
    }
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("farebox").setLevel(logging.INFO)
    spark = build_session(
        f"farebox {options.pop('title')}", options.pop("cores"), spark_conf
    )
    command = options.pop("command")
    try:
        result = command(spark, **options)
    except (DataError, UsageError) as error:
        print(f"farebox: {error}", file=sys.stderr)
        return 1 if isinstance(error, DataError) else 2
    if result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=40)
    return 0


def _add_plan_commands(subparsers) -> None:
    help_text = "Run a ready-made plan over a data folder."
    plan_subparsers = subparsers.add_parser(
        "run", help=help_text, description=help_text
    ).add_subparsers(required=True, metavar="plan")
    for name, plan in discover_plans().items():
        parser = add_command(plan_subparsers, name, plan)
        parser.add_argument("--data-dir", required=True)
        parser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
        # A plan's tables are deleted with its workspace, so use the in-memory catalog to avoid stale entries.
        parser.set_defaults(command=partial(_run_plan, plan), metastore="in-memory")


def _run_plan(
    plan: Plan, spark: SparkSession, data_dir: str, output: str | None, **parameters
) -> DataFrame | None:
    result = plan(spark, data_dir, **parameters)
    return result.write.parquet(output) if output else result
