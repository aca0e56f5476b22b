"""Map keyword-only parameters to CLI options, and parsed options back to keyword arguments."""

import inspect
import json
from argparse import (
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

from pyspark.sql import DataFrame

from gaugeline.operators.windows import TimeWindowSpec
from gaugeline.records.routes import Route, route_from_settings


def add_subcommands(
    group: ArgumentParser, functions: Mapping[str, Callable]
) -> Iterator[tuple[ArgumentParser, Callable]]:
    """Add a subcommand per function, with its docstring as help; yield ``(parser, function)``."""
    subparsers = group.add_subparsers(dest="command", required=True, metavar="NAME")
    for name, function in functions.items():
        description = inspect.getdoc(function).replace("``", "")
        parser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=RawDescriptionHelpFormatter,
        )
        for parameter in _get_keyword_parameters(function):
            _add_option(parser, parameter)
        _add_session_options(parser)
        yield parser, function


def get_keyword_arguments(function: Callable, options: Namespace) -> dict[str, object]:
    """Build a function's keyword-only arguments from the parsed options."""

    def get_value(parameter: inspect.Parameter) -> object:
        if parameter.annotation is TimeWindowSpec:
            return TimeWindowSpec(
                options.window, options.slide or None, options.lateness or None
            )
        return getattr(options, parameter.name)

    return {
        parameter.name: get_value(parameter)
        for parameter in _get_keyword_parameters(function)
    }


def deliver(df: DataFrame, output: str | None) -> None:
    """Write to a new Parquet directory, or show the first rows if ``output`` is None."""
    if output is None:
        df.show(truncate=False)
    else:
        df.write.parquet(output)


def _get_keyword_parameters(function: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _add_option(parser: ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    arg_type = parameter.annotation if parameter.annotation in (int, float) else str
    hint = "default: %(default)s"
    if parameter.annotation is TimeWindowSpec:
        parser.add_argument("--window", default=default.size, help=hint)
        parser.add_argument(
            "--slide", default=default.slide, help=f"'' for none; {hint}"
        )
        parser.add_argument(
            "--lateness", default=default.lateness, help=f"'' for none; {hint}"
        )
    elif parameter.annotation is bool:
        parser.add_argument(flag, action="store_true")
    elif parameter.annotation is dict:
        parser.add_argument(
            flag, type=json.loads, default=json.dumps(default), help=hint
        )
    elif parameter.name == "routes":
        parser.add_argument(
            flag, type=_read_routes, default=default, help="JSON file of routes"
        )
    elif default is parameter.empty:
        parser.add_argument(flag, type=arg_type, required=True)
    else:
        parser.add_argument(
            flag, type=arg_type, default=default, help=hint if default else None
        )


def _add_session_options(parser: ArgumentParser) -> None:
    session_group = parser.add_argument_group("session")
    session_group.add_argument(
        "--local-cores", type=int, metavar="N", help="run on this machine"
    )
    session_group.add_argument(
        "--conf",
        type=_parse_spark_conf,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )


def _parse_spark_conf(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, got {text}")
    return name, value


def _read_routes(path: str) -> list[Route]:
    try:
        return [
            route_from_settings(settings)
            for settings in json.loads(Path(path).read_bytes())
        ]
    except (OSError, TypeError, ValueError) as exc:
        raise ArgumentTypeError(f"cannot use the routes in {path}: {exc}") from exc
