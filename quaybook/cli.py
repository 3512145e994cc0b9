"""Command-line interface: one subcommand per query and job, with an option for each of its parameters."""

import argparse
import inspect
import json
import logging
import sys
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import UnionType

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from quaybook.catalog import discover_commands
from quaybook.functions.numbers import FAIL
from quaybook.jobs.auditing import kpi_gate
from quaybook.jobs.refresh import StageFailedError
from quaybook.session import build_session
from quaybook.settings import SettingsError
from quaybook.sources.output import Output
from quaybook.sources.tables import EmptyInputError

EXIT_OK, EXIT_CHECK_FAILED, EXIT_ERROR = range(3)

_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Mapping: json.loads,
    Sequence: json.loads,
}
_USER_ERRORS = (
    SettingsError,
    FileNotFoundError,
    FileExistsError,
    EmptyInputError,
    StageFailedError,
    AnalysisException,
)


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Callable] | None = None
) -> int:
    """Run one query or job and return the exit status; `offered` overrides the catalog's commands."""
    options = vars(_build_parser(offered or discover_commands()).parse_args(argv))
    command = options.pop("command")
    master = options.pop("master")
    rows_to_show = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quaybook").setLevel(logging.INFO)
    try:
        result = _run_command(command, master, options)
    except _USER_ERRORS as error:
        print(f"error: {error}", file=sys.stderr)
        return EXIT_ERROR
    if result is not None and rows_to_show:
        result.show(rows_to_show, truncate=40)
    if command is kpi_gate and not result.filter(result.status == FAIL).isEmpty():
        return EXIT_CHECK_FAILED
    return EXIT_OK


def _run_command(
    command: Callable, master: str | None, options: dict
) -> DataFrame | None:
    """Run a command. Jobs write their own output; query results are written here if `out_dir` is set."""
    spark = build_session(master)
    if _is_job(command):
        return command(spark, **options)
    out_dir = options.pop("out_dir")
    result = command(spark, **options)
    return (
        Output(spark, out_dir, "query").write(command.__name__, result)
        if out_dir
        else result
    )


def _is_job(command: Callable) -> bool:
    return "out_dir" in inspect.signature(command).parameters


def _build_parser(offered: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quaybook", description="Run a query or job on a folder of tables."
    )
    subcommands = parser.add_subparsers(metavar="COMMAND", required=True)
    for name, command in sorted(offered.items()):
        description = inspect.getdoc(command)
        subparser = subcommands.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(command=command)
        subparser.add_argument("data_dir", help="folder with the input tables")
        subparser.add_argument(
            "--out-dir", required=_is_job(command), help="folder to publish to"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print (default: 20)",
        )
        for parameter in inspect.signature(command).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        param_type = typing.get_args(param_type)[0]
    param_type = typing.get_origin(param_type) or param_type
    if param_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    else:
        parse = _PARSERS.get(param_type, param_type)
        kwargs = {
            "type": parse,
            "metavar": "JSON" if parse is json.loads else param_type.__name__.upper(),
        }
    flag = "--" + parameter.name.replace("_", "-")
    parser.add_argument(
        flag, default=parameter.default, help="default: %(default)s", **kwargs
    )
