"""Command-line interface. Subcommands and their arguments are generated from the function signatures in `commands`."""

import argparse
import inspect
import logging
import time
from collections.abc import Callable, Sequence
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from aneroid.cli import commands
from aneroid.jobs.ingest import MalformedReports
from aneroid.periods import Period
from aneroid.schemas import SchemaMismatch
from aneroid.session import build_session
from aneroid.sources.downloads import Downloads, open_downloads
from aneroid.warehouse import ConcurrentChange, Table, Warehouse, tables

log = logging.getLogger(__name__)

# Argument converters by parameter type. Parsers run during argument parsing; factories run once a SparkSession exists.
_ARGUMENT_PARSERS = {int: int, Period: Period.parse, Table: tables.named}
_RESOURCE_FACTORIES = {
    Warehouse: Warehouse,
    Downloads: open_downloads,
    SparkSession: lambda spark, _: spark,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. On errors the user can fix, exit with a message instead of a traceback."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("aneroid").setLevel(logging.INFO)
    spark = build_session(f"aneroid {arguments.command}", dict(arguments.conf))
    start = time.monotonic()
    try:
        _run_command(spark, arguments)
    except (
        ConcurrentChange,
        FileExistsError,
        FileNotFoundError,
        MalformedReports,
        SchemaMismatch,
    ) as error:
        raise SystemExit(f"{arguments.command} failed: {error}") from error
    log.info("%s took %.1f seconds", arguments.command, time.monotonic() - start)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    parser = argparse.ArgumentParser(
        prog="aneroid", description="Load, audit and analyse hourly weather reports."
    )
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting, as NAME=VALUE",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for function in commands.COMMANDS:
        docstring = inspect.getdoc(function)
        name = function.__name__.replace("_", "-")
        _add_arguments(
            subparsers.add_parser(
                name, help=docstring.splitlines()[0], description=docstring
            ),
            function,
        )
    return parser


def _add_arguments(parser: argparse.ArgumentParser, function: Callable) -> None:
    """Add the function's required parameters as positional arguments and the rest as options."""
    parser.set_defaults(function=function)
    signature = inspect.signature(function)
    for name, parameter in signature.parameters.items():
        annotation = parameter.annotation
        option = f"--{name.replace('_', '-')}"
        converter = _ARGUMENT_PARSERS.get(
            (get_args(annotation) or [annotation])[0], str
        )
        if annotation is bool:
            parser.add_argument(option, action="store_true")
        elif parameter.default is not parameter.empty:
            parser.add_argument(option, type=converter, default=parameter.default)
        elif annotation is not SparkSession:
            parser.add_argument(
                name, type=converter, nargs="*" if annotation == list[str] else None
            )
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--output", help="write the whole result as Parquet into this new folder"
        )
        parser.add_argument(
            "--rows",
            type=int,
            default=20,
            help="without --output, how many rows to print",
        )


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text} is not NAME=VALUE")
    return name, value


def _run_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Call the command's function, then show or write the resulting DataFrame, if any."""
    kwargs = {}
    for name, parameter in inspect.signature(arguments.function).parameters.items():
        value = getattr(arguments, name, None)
        factory = _RESOURCE_FACTORIES.get(parameter.annotation)
        kwargs[name] = factory(spark, value) if factory else value
    result = arguments.function(**kwargs)
    if result is None:
        return
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(arguments.rows, truncate=False)
