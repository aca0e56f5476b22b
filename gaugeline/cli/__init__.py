"""The ``gaugeline`` CLI: ``stream JOB``, ``maintain TASK`` and ``plan NAME``."""

from argparse import ArgumentParser
from collections.abc import Sequence

import gaugeline
from gaugeline.cli import jobs, plans, tasks
from gaugeline.session import build_session


def build_parser() -> ArgumentParser:
    """Build the CLI parser. Each subcommand sets a ``run(spark, options)`` handler."""
    parser = ArgumentParser(prog="gaugeline", description=gaugeline.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, module in {"stream": jobs, "maintain": tasks, "plan": plans}.items():
        group = subparsers.add_parser(
            name, help=module.__doc__, description=module.__doc__
        )
        module.add_commands(group)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. All failures, including sink failures, propagate as exceptions."""
    options = build_parser().parse_args(argv)
    spark = build_session(
        f"gaugeline {options.command}", options.local_cores, dict(options.conf)
    )
    options.run(spark, options)
