"""Command-line interface with one subcommand per job, stream and query, and one option per parameter."""

import argparse
import inspect
import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from pkgutil import resolve_name
from types import ModuleType, UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from modelyard.models.authorship import AuthorshipClassifier
from modelyard.models.shape_generator import ShapeGenerator
from modelyard.plans import (
    agents,
    assistants,
    authorship,
    books,
    cells,
    dialogues,
    digits,
    essays,
    goals,
    mail,
    prices,
    shapes,
    simulation,
    therapies,
    vectors,
)
from modelyard.session import build_session
from modelyard.sources.releases import get_latest_release
from modelyard.streaming.books import maintain_book_index
from modelyard.streaming.counters import count_unread, track_win_rates
from modelyard.streaming.dialogues import maintain_transcripts
from modelyard.streaming.essays import score_essays
from modelyard.streaming.feeds import read_parquet_stream
from modelyard.streaming.inbox import poll_inbox
from modelyard.streaming.late_mail import poll_recent_mail
from modelyard.streaming.prices import track_latest_windows, upsert_prices

COMMAND_MODULES = (
    agents,
    assistants,
    authorship,
    books,
    cells,
    dialogues,
    digits,
    essays,
    goals,
    mail,
    prices,
    shapes,
    simulation,
    therapies,
    vectors,
)

# Maps each streaming job to the raw table that defines the schema of its input files.
STREAM_SOURCE_TABLES = {
    upsert_prices: "price_bars",
    track_latest_windows: "price_bars",
    maintain_book_index: "book_pages",
    maintain_transcripts: "conversations",
    track_win_rates: "transitions",
    count_unread: "mail_messages",
    poll_inbox: "mail_messages",
    poll_recent_mail: "mail_messages",
    score_essays: "essays",
}

SAVED_MODELS = (AuthorshipClassifier, ShapeGenerator)


def discover_commands(
    modules: Sequence[ModuleType] = COMMAND_MODULES,
    streams: Iterable[Callable] = STREAM_SOURCE_TABLES,
) -> dict[str, Callable]:
    """Return all jobs (``run_...``), queries (``(spark, data_dir)``) and streams, keyed by subcommand name."""
    batch_commands = [
        function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith(("_", "read_"))
        if name.startswith("run_")
        or "data_dir" in inspect.signature(function).parameters
    ]
    return {
        function.__name__.replace("_", "-"): function
        for function in (*batch_commands, *streams)
    }


def _get_argument_options(parameter: inspect.Parameter) -> dict[str, Any] | None:
    """Return the ``add_argument`` options for a parameter, or None if its type has no CLI representation."""
    param_type = parameter.annotation
    if param_type is bool:
        return {"action": argparse.BooleanOptionalAction}
    if get_origin(param_type) is UnionType:
        param_type, _ = get_args(param_type)
    if param_type in (str, int, float):
        return {"type": param_type}
    if param_type is DataFrame:
        return {"metavar": "PARQUET", "help": "a Parquet file or folder"}
    if param_type in SAVED_MODELS:
        return {
            "metavar": "FOLDER",
            "help": "the output folder of the job that trained it",
        }
    if get_origin(param_type) is Callable:
        return {"type": resolve_name, "metavar": "MODULE:FUNCTION"}
    if get_origin(param_type) is Mapping:
        return {"type": json.loads, "metavar": "JSON"}
    return None


def _build_parser(available: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="modelyard", description="Run a Spark job, stream or query."
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for name, function in available.items():
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        subparser.set_defaults(function=function)
        for parameter in inspect.signature(function).parameters.values():
            if (arg_options := _get_argument_options(parameter)) is not None:
                flag = f"--{parameter.name.replace('_', '-')}"
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    flag, required=required, default=argparse.SUPPRESS, **arg_options
                )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the result to a new Parquet folder, not the screen",
        )
    return parser


def _invoke_command(
    spark: SparkSession, function: Callable, options: Mapping[str, Any]
) -> Any:
    kwargs = dict(options)
    for name, parameter in inspect.signature(function).parameters.items():
        if parameter.annotation is SparkSession:
            kwargs[name] = spark
        elif parameter.annotation is DataFrame and function in STREAM_SOURCE_TABLES:
            kwargs[name] = read_parquet_stream(
                spark, options[name], STREAM_SOURCE_TABLES[function]
            )
        elif parameter.annotation is DataFrame:
            kwargs[name] = spark.read.parquet(options[name])
        elif parameter.annotation in SAVED_MODELS:
            kwargs[name] = parameter.annotation.load(
                get_latest_release(spark, options[name])
            )
    return function(**kwargs)


def main(
    argv: Sequence[str] | None = None, available: Mapping[str, Callable] | None = None
) -> None:
    """Run one of the ``available`` subcommands. If it returns a DataFrame, save it or show its first rows."""
    options = vars(_build_parser(available or discover_commands()).parse_args(argv))
    function = options.pop("function")
    output_path = options.pop("save")
    result = _invoke_command(
        build_session(f"modelyard {function.__name__}"), function, options
    )
    if isinstance(result, DataFrame) and output_path:
        result.write.parquet(output_path)
    elif isinstance(result, DataFrame):
        result.show()
