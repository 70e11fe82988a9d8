"""The command line: run a job, or a ready-made query over a folder of landed data.

Commands and options are generated from the library's function signatures, which keeps the CLI in
sync with the API.
"""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tidegauge.functions.labels import Matcher
from tidegauge.jobs import (
    events,
    metrics,
    panels,
    points,
    rollups,
    sql,
    structured_logs,
    traces,
    upkeep,
    web_logs,
)
from tidegauge.operators.relabel import DropRule, RenameRule
from tidegauge.plans import catalog
from tidegauge.reports.model_calls import Prices
from tidegauge.reports.rollups import STANDARD_ROLLUPS
from tidegauge.session import build_session
from tidegauge.sources.landed import During
from tidegauge.sources.log_spec_yaml import log_spec_from_yaml
from tidegauge.streaming.runner import Pace, await_queries
from tidegauge.tables import Table

JOB_MODULES = (
    events,
    metrics,
    panels,
    points,
    rollups,
    sql,
    structured_logs,
    traces,
    upkeep,
    web_logs,
)

# Options that are not plain strings or numbers: parameter name -> (format hint, parser).
STRUCTURED_OPTIONS: dict[str, tuple[str, Callable[[str], object]]] = {
    "spec": ("YAML_FILE", lambda path: log_spec_from_yaml(Path(path).read_text())),
    "rollup": ("|".join(STANDARD_ROLLUPS), lambda name: STANDARD_ROLLUPS[name]()),
    "pace": ('{"every":"1m"}', lambda text: Pace(**json.loads(text))),
    "drop": ('{"labels":[..],"pattern":..}', lambda text: DropRule(**json.loads(text))),
    "rename": (
        '{"pattern":..,"replacement":..}',
        lambda text: RenameRule(**json.loads(text)),
    ),
    "matchers": (
        '[["job","=","node"],..]',
        lambda text: [Matcher(*m) for m in json.loads(text)],
    ),
    "prices": ('{"input":..,"output":..}', lambda text: Prices(**json.loads(text))),
    "tables": ('{"source":"table",..}', json.loads),
    **dict.fromkeys(
        ("also_echo", "fields", "point", "promote"), ("JSON_LIST", json.loads)
    ),
    **dict.fromkeys(("by", "percentiles", "trace_ids"), ("JSON_LIST", json.loads)),
    **dict.fromkeys(
        ("field_types", "fixed_labels", "insert", "options"), ("JSON_MAP", json.loads)
    ),
}

# Omitted time parameters default to the current time minus these offsets.
DEFAULT_TIME_OFFSETS = {
    "now": timedelta(0),
    "start": timedelta(hours=1),
    "end": timedelta(0),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the command, and show or write its result."""
    options = vars(build_parser().parse_args(argv))
    function = options.pop("function")
    output_path = options.pop("output")
    num_rows = options.pop("rows")
    spark = SparkSession.getActiveSession() or build_session(
        local_cores=options["local_cores"]
    )
    del options["local_cores"]
    result = _invoke_command(function, spark, options)
    if "checkpoint" in options:
        await_queries(result)
    elif isinstance(result, DataFrame) and output_path:
        result.write.parquet(output_path)
    elif isinstance(result, DataFrame):
        result.show(num_rows, truncate=60)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for ``job <name> ...`` and ``query <name> ...``."""
    parser = argparse.ArgumentParser("tidegauge", description=__doc__.splitlines()[0])
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine, on so many cores"
    )
    parser.add_argument("--output", help="write a result to this new Parquet folder")
    parser.add_argument(
        "--rows", type=int, default=20, help="otherwise, show so many of its rows"
    )
    subparsers = parser.add_subparsers(required=True)
    for group_name, summary, modules in (
        ("job", "read a source and write tables", JOB_MODULES),
        ("query", "run a ready-made query over a data folder", catalog.MODULES),
    ):
        group_parser = subparsers.add_parser(group_name, help=summary)
        commands = group_parser.add_subparsers(required=True, metavar="NAME")
        for function in discover_commands(modules):
            docstring = inspect.getdoc(function)
            command_parser = commands.add_parser(
                function.__name__, help=docstring.splitlines()[0], description=docstring
            )
            _add_options(command_parser, function)
            if group_name == "query":
                command_parser.add_argument(
                    "--since", help="read only data from this UTC time on"
                )
                command_parser.add_argument(
                    "--until", help="read only data up to this UTC time"
                )
    return parser


def discover_commands(modules: Sequence[ModuleType]) -> list[Callable]:
    """Find public functions defined in the modules that take a SparkSession or Table first."""
    return [
        function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _get_parameters(function)[0].annotation in (SparkSession, Table)
    ]


def _get_parameters(function: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(function).parameters.values())


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    parser.set_defaults(function=function)
    for parameter in _get_parameters(function):
        if parameter.annotation is SparkSession:
            continue
        kwargs = {
            "required": parameter.default is parameter.empty,
            "default": argparse.SUPPRESS,
        }
        if parameter.annotation is bool:
            kwargs["action"] = "store_true"
        elif parameter.annotation is int:
            kwargs["type"] = int
        elif parameter.name in STRUCTURED_OPTIONS:
            kwargs["help"] = STRUCTURED_OPTIONS[parameter.name][0]
        if parameter.name in DEFAULT_TIME_OFFSETS and isinstance(
            parameter.default, str
        ):
            kwargs["default"] = datetime.now(UTC) - DEFAULT_TIME_OFFSETS[parameter.name]
            kwargs["help"] = (
                f"a UTC time; default: {DEFAULT_TIME_OFFSETS[parameter.name]} ago"
            )
        elif isinstance(parameter.default, str | int) and parameter.default:
            kwargs["help"] = f"default: {parameter.default}".replace("%", "%%")
        parser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)


def _invoke_command(function: Callable, spark: SparkSession, options: dict) -> object:
    kwargs = {
        name: (
            STRUCTURED_OPTIONS[name][1](value) if name in STRUCTURED_OPTIONS else value
        )
        for name, value in options.items()
    }
    if "data_dir" in kwargs:
        kwargs["data_dir"] = During(
            kwargs["data_dir"], kwargs.pop("since"), kwargs.pop("until")
        )
    first_param = _get_parameters(function)[0]
    first_arg = (
        Table(spark, kwargs.pop(first_param.name))
        if first_param.annotation is Table
        else spark
    )
    return function(first_arg, **kwargs)
