"""Run a report, model or job on a directory of recorded tables."""

from argparse import ArgumentParser, Namespace
from functools import partial

from pyspark.sql import SparkSession

from gaugeline.cli.arguments import add_subcommands, deliver, get_keyword_arguments
from gaugeline.plans.catalog import Plan, all_plans


def add_commands(group: ArgumentParser) -> None:
    for parser, plan in add_subcommands(group, all_plans()):
        parser.add_argument("--data", required=True, help="folder of recorded tables")
        parser.add_argument(
            "--output", help="new Parquet folder; without it, rows are printed"
        )
        parser.set_defaults(run=partial(_run_plan, plan))


def _run_plan(plan: Plan, spark: SparkSession, options: Namespace) -> None:
    deliver(
        plan(spark, options.data, **get_keyword_arguments(plan, options)),
        options.output,
    )
